"""DuckDB SQL for the expected results of the exact search jobs, using brute-force search."""

from cellgauge.plans.areas_sql import ENRICHED
from cellgauge.plans.inputs_sql import PROFILES, TOTAL_TRAFFIC, YEAR_AND_MONTH


def _term_counts_sql(table: str, key: str, text_col: str) -> str:
    return rf"""
    SELECT {key}, term, count(*) AS n
    FROM (
        SELECT {key}, unnest(letters[:-2]) || unnest(letters[2:]) AS term
        FROM (SELECT {key}, regexp_extract_all(lower({text_col}), '(?s).') AS letters FROM {table})
    )
    WHERE regexp_full_match(term, '[\pL\pN]{{2}}') GROUP BY ALL
"""


_TFIDF_WEIGHTS = f"""counts AS ({_term_counts_sql("profiles", "area_id", "search_text")}), idf AS (
    SELECT term, 1 + ln((1 + (SELECT count(*) FROM profiles)) / (1 + count(*))) AS idf
    FROM counts GROUP BY term
), area_weights AS (
    SELECT area_id, term, n * idf AS weight FROM counts JOIN idf USING (term)
), sizes AS (
    SELECT area_id, count(term) AS term_count, coalesce(sqrt(sum(weight ^ 2)), 0) AS vector_norm
    FROM profiles LEFT JOIN area_weights USING (area_id) GROUP BY area_id
), query_weights AS (
    SELECT request_id, term,
        n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY request_id)) AS weight
    FROM ({_term_counts_sql("search_requests", "request_id", "query_text")}) JOIN idf USING (term)
), scored AS (
    SELECT request_id, area_id, sum(q.weight * a.weight) / any_value(vector_norm) AS score
    FROM query_weights q JOIN area_weights a USING (term) JOIN sizes USING (area_id) GROUP BY ALL
)"""

_HIT_RANK = """(row_number() OVER (
    PARTITION BY request_id ORDER BY round(score, 9) DESC, area_id))::INT AS hit_rank"""

_FILTERED_HITS = f"""hits AS (
    SELECT request_id, {_HIT_RANK}, area_id, score, region_name, area_type
    FROM scored JOIN profiles USING (area_id) JOIN search_requests USING (request_id)
    WHERE (region_filter IS NULL OR region_name = region_filter)
        AND (type_filter IS NULL OR area_type = type_filter)
    QUALIFY hit_rank <= 10
)"""

BUILD_SEARCH_INDEX = f"""
WITH {PROFILES}, {_TFIDF_WEIGHTS}
SELECT area_id, area_name, region_name, region_code, area_type, area_description, search_text,
    term_count, vector_norm
FROM profiles JOIN sizes USING (area_id)
"""

REFRESH_SEARCH_INDEX = f"""
WITH {PROFILES}, {_TFIDF_WEIGHTS}, earlier AS (
    FROM area_profiles WHERE created_at < TIMESTAMP '2026-01-01'
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY area_id) AND NOT is_deleted
)
SELECT area_id,
    CASE WHEN o.revision_id IS NULL THEN 'added'
        WHEN n.revision_id IS NULL THEN 'removed'
        WHEN o.area_name IS DISTINCT FROM n.area_name
            OR o.region_name IS DISTINCT FROM n.region_name
            OR o.area_type IS DISTINCT FROM n.area_type
            OR o.area_description IS DISTINCT FROM n.area_description THEN 'changed'
        ELSE 'unchanged'
    END AS change,
    n.revision_id, term_count, vector_norm
FROM earlier o FULL JOIN profiles n USING (area_id) LEFT JOIN sizes USING (area_id)
"""

SEARCH_TEXT_TOPK = f"""
WITH {PROFILES}, {_TFIDF_WEIGHTS}
SELECT request_id, {_HIT_RANK}, area_id, score FROM scored QUALIFY hit_rank <= 10
"""

SEARCH_FILTERED = f"WITH {PROFILES}, {_TFIDF_WEIGHTS}, {_FILTERED_HITS} FROM hits"

SEARCH_ENRICHED_AREAS = f"""
WITH {ENRICHED}, profiles AS (
    SELECT *, concat(area_name, ' ', region_name, ' ', area_type, ' ', area_description)
        AS search_text
    FROM enriched
    QUALIFY row_number() OVER (
        PARTITION BY area_id ORDER BY area_name DESC, region_name DESC NULLS LAST
    ) = 1
), {_TFIDF_WEIGHTS}, {_FILTERED_HITS}
FROM hits
"""

SEARCH_THEN_METRICS = f"""
WITH {PROFILES}, {_TFIDF_WEIGHTS}, {_FILTERED_HITS}
SELECT request_id, {YEAR_AND_MONTH}, count(DISTINCT area_id) AS area_count,
    count(*) AS report_count, avg(avg_download_mbps) AS avg_download_speed,
    avg(avg_latency_ms) AS avg_latency, avg(call_drop_rate) AS avg_call_drop, {TOTAL_TRAFFIC}
FROM hits JOIN network_quality USING (area_id) GROUP BY 1, 2, 3
"""

_VALID_EMBEDDING_FILTER = """len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    AND len([x FOR x IN embedding IF x <> 0]) > 0"""

SEARCH_VECTOR_TOPK = f"""
WITH {PROFILES}, areas AS MATERIALIZED (
    SELECT area_id, embedding::DOUBLE[] AS vector FROM profiles WHERE {_VALID_EMBEDDING_FILTER}
), requests AS MATERIALIZED (
    SELECT request_id, embedding::DOUBLE[] AS vector FROM search_requests WHERE {_VALID_EMBEDDING_FILTER}
), scored AS (
    SELECT request_id, area_id, list_cosine_similarity(r.vector, a.vector) AS score
    FROM requests r, areas a
)
SELECT request_id, {_HIT_RANK}, area_id, score FROM scored QUALIFY hit_rank <= 10
"""


def _filtered_vector_hits_sql(areas_table: str) -> str:
    return f"""areas AS MATERIALIZED (FROM {areas_table} WHERE {_VALID_EMBEDDING_FILTER}),
requests AS MATERIALIZED (FROM search_requests WHERE {_VALID_EMBEDDING_FILTER}), scored AS (
    SELECT request_id, area_id, area_name, region_name, area_type,
        list_cosine_similarity(r.embedding::DOUBLE[], a.embedding::DOUBLE[]) AS score
    FROM requests r, areas a
    WHERE (region_filter IS NULL OR region_filter = region_name)
        AND (type_filter IS NULL OR type_filter = area_type)
), hits AS (
    SELECT request_id, {_HIT_RANK}, area_id, score, area_name, region_name, area_type
    FROM scored QUALIFY hit_rank <= 10
)"""


SEARCH_VECTOR_FILTERED = (
    f"WITH {PROFILES}, {_filtered_vector_hits_sql('profiles')} FROM hits"
)

REFRESH_VECTOR_INDEX = f"""
WITH {PROFILES}, changes AS (SELECT area_id, change, revision_id FROM ({REFRESH_SEARCH_INDEX})),
earlier AS (
    SELECT area_id, max(revision_id) AS old_id FROM area_profiles
    WHERE created_at < DATE '2026-01-01' GROUP BY 1
), embedded AS (
    SELECT changes.*, if(change = 'unchanged', old_id, revision_id) AS embedded_revision_id
    FROM changes LEFT JOIN earlier USING (area_id)
), indexed AS (
    SELECT p.* FROM area_profiles p JOIN embedded e ON p.revision_id = e.embedded_revision_id
), {_filtered_vector_hits_sql("indexed")}
SELECT e.*, e.area_id IN (SELECT area_id FROM areas) AS is_searchable,
    (SELECT count(*) FROM hits WHERE hits.area_id = e.area_id) AS hit_count,
    (SELECT max(score) FROM hits WHERE hits.area_id = e.area_id) AS best_score
FROM embedded e
"""

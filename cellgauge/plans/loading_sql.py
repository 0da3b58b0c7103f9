"""DuckDB SQL for the expected output of the loading jobs."""

from cellgauge.plans.inputs_sql import EQUIPMENT

_TABLE_NAME_EXPR = r"""upper(nullif(regexp_extract(
    file_path, '(?:^|/)(area_master|equipment_status|network_quality)[^/]*\.csv$', 1), ''))"""

_CSV_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",][^,]*|)"""

# Validation rules use 1-based field positions; numeric rules are [position, precision, scale].
CHECKED_LINES = rf"""rules(table_name, width, dated, lengths, numbers) AS (
    VALUES ('AREA_MASTER', 4, false, [[1, 20], [2, 200], [3, 50], [4, 20]], []),
        ('EQUIPMENT_STATUS', 8, true, [[2, 20], [3, 200], [4, 50], [8, 20]],
            [[5, 10, 0], [6, 10, 1], [7, 5, 1]]),
        ('NETWORK_QUALITY', 11, true, [[2, 20], [3, 200], [4, 50]],
            [[5, 10, 1], [6, 10, 1], [7, 10, 1], [8, 5, 2], [9, 5, 2], [10, 5, 2], [11, 10, 1]])
), selected AS (
    SELECT file_path, line_no, landed_at, {_TABLE_NAME_EXPR} AS table_name,
        regexp_replace(line_text, '\r$', '') AS line
    FROM stage_lines
), split AS (
    SELECT *, [
        nullif(nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), ''), 'NULL')
        FOR raw IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] AS f
    FROM selected JOIN rules USING (table_name) WHERE line_no <> 1 AND line <> ''
), checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') OR len(f) <> width
            THEN 'malformed'
        WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_required'
        WHEN dated AND (length(f[1]) <> 10 OR try_cast(f[1] AS DATE)::VARCHAR IS DISTINCT FROM f[1])
            THEN 'bad_date'
        WHEN list_bool_or([length(f[rule[1]]) > rule[2] FOR rule IN lengths]) THEN 'too_long'
        WHEN list_bool_or([
            NOT regexp_full_match(f[rule[1]], '-?[0-9]+(\.[0-9]+)?')
            OR length(ltrim(split_part(f[rule[1]], '.', 1), '-0')) > rule[2] - rule[3]
            OR regexp_matches(
                f[rule[1]],
                '^-?0*' || repeat('9', rule[2] - rule[3]) || '\.' || repeat('9', rule[3]) || '[5-9]'
            )
            FOR rule IN numbers
        ]) THEN 'bad_number'
    END AS reason
    FROM split
), delivered_reports AS (
    SELECT f[1]::DATE AS measure_date, f[2] AS area_id, f[3] AS area_name, f[4] AS region_name,
        f[5]::DECIMAL(10, 1)::DOUBLE AS avg_download_mbps,
        f[6]::DECIMAL(10, 1)::DOUBLE AS avg_upload_mbps,
        f[7]::DECIMAL(10, 1)::DOUBLE AS avg_latency_ms,
        f[8]::DECIMAL(5, 2)::DOUBLE AS connection_success_rate,
        f[9]::DECIMAL(5, 2)::DOUBLE AS call_drop_rate,
        f[10]::DECIMAL(5, 2)::DOUBLE AS packet_loss_rate,
        f[11]::DECIMAL(10, 1)::DOUBLE AS total_traffic_gb, landed_at, file_path, line_no
    FROM checked WHERE table_name = 'NETWORK_QUALITY' AND reason IS NULL
), delivered_areas AS (
    SELECT f[1] AS area_id, f[2] AS area_name, f[3] AS region_name, f[4] AS region_code,
        landed_at, file_path, line_no
    FROM checked WHERE table_name = 'AREA_MASTER' AND reason IS NULL
), delivered_equipment AS (
    SELECT f[1]::DATE AS snapshot_date, f[2] AS area_id, f[3] AS area_name, f[4] AS region_name,
        f[5]::DECIMAL(10, 0)::BIGINT AS base_station_count,
        f[6]::DECIMAL(10, 1)::DOUBLE AS max_capacity_gbps,
        f[7]::DECIMAL(5, 1)::DOUBLE AS current_load_pct, f[8] AS equipment_status,
        landed_at, file_path, line_no
    FROM checked WHERE table_name = 'EQUIPMENT_STATUS' AND reason IS NULL
)"""

_EXCLUDE_LINEAGE_COLUMNS = "* EXCLUDE (landed_at, file_path, line_no)"

CURRENT_REPORTS = """current_reports AS (
    SELECT measure_date, area_id, area_name, region_name,
        COLUMNS('_(mbps|ms|rate|gb)$')::DOUBLE, received_at
    FROM (
        FROM network_quality
        QUALIFY row_number() OVER (
            PARTITION BY area_id, measure_date
            ORDER BY received_at DESC, area_name DESC NULLS LAST, region_name DESC NULLS LAST,
                avg_download_mbps DESC NULLS LAST, avg_upload_mbps DESC NULLS LAST,
                avg_latency_ms DESC NULLS LAST, connection_success_rate DESC NULLS LAST,
                call_drop_rate DESC NULLS LAST, packet_loss_rate DESC NULLS LAST,
                total_traffic_gb DESC NULLS LAST
        ) = 1
    )
)"""

STAGE_MANIFEST = f"""
SELECT file_path, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
    max(landed_at)::DATE AS landed_date, ends_with(file_path, '.csv') AS is_csv,
    {_TABLE_NAME_EXPR} AS table_name
FROM stage_lines GROUP BY file_path
"""

LOAD_AREA_MASTER = (
    f"WITH {CHECKED_LINES} SELECT {_EXCLUDE_LINEAGE_COLUMNS} FROM delivered_areas"
)

LOAD_NETWORK_QUALITY = (
    f"WITH {CHECKED_LINES} SELECT {_EXCLUDE_LINEAGE_COLUMNS} FROM delivered_reports"
)

LOAD_EQUIPMENT_STATUS = (
    f"WITH {CHECKED_LINES} SELECT {_EXCLUDE_LINEAGE_COLUMNS} FROM delivered_equipment"
)

LOAD_ALL_TABLES = f"""
WITH {CHECKED_LINES}
SELECT r.table_name,
    (SELECT count(DISTINCT file_path) FROM selected s WHERE s.table_name = r.table_name)
        AS file_count,
    count(line) AS line_count, count(line) - count(reason) AS row_count,
    count(reason) AS rejected_count
FROM rules r LEFT JOIN checked c ON r.table_name = c.table_name GROUP BY 1 ORDER BY 1
"""

LOAD_REJECTS = f"""
WITH {CHECKED_LINES}
SELECT file_path, line_no, table_name, reason, line AS line_text
FROM checked WHERE reason IS NOT NULL
"""

MERGE_QUALITY_DELIVERY = f"""
WITH {CHECKED_LINES}, {CURRENT_REPORTS}, source AS (
    SELECT {_EXCLUDE_LINEAGE_COLUMNS} FROM delivered_reports
    QUALIFY row_number() OVER (
        PARTITION BY area_id, measure_date ORDER BY landed_at DESC, file_path DESC, line_no DESC
    ) = 1
)
SELECT source.*, if(received_at IS NULL, 'inserted', 'updated') AS action
FROM source LEFT JOIN current_reports USING (area_id, measure_date)
UNION ALL
SELECT * EXCLUDE (received_at), 'kept'
FROM current_reports ANTI JOIN source USING (area_id, measure_date)
"""

MERGE_EQUIPMENT_SNAPSHOT = f"""
WITH {CHECKED_LINES}, {EQUIPMENT}, source AS (
    SELECT {_EXCLUDE_LINEAGE_COLUMNS} FROM delivered_equipment
    QUALIFY row_number() OVER (
        PARTITION BY area_id
        ORDER BY snapshot_date DESC, landed_at DESC, file_path DESC, line_no DESC
    ) = 1
), applied AS (
    SELECT s.*, e.equipment_status AS previous_status,
        if(e.area_id IS NULL, 'inserted', 'updated') AS action
    FROM source s LEFT JOIN equipment e ON s.area_id = e.area_id
    WHERE e.area_id IS NULL OR s.snapshot_date >= e.snapshot_date
)
FROM applied
UNION ALL
SELECT *, equipment_status, 'kept' FROM equipment ANTI JOIN applied USING (area_id)
"""

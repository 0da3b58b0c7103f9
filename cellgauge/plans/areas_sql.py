"""DuckDB reference queries for the area jobs."""

from cellgauge.plans.inputs_sql import PROFILES
from cellgauge.text.enrich import (
    PROMPT,
    DEFAULT_DESCRIPTION_TEMPLATE,
    TYPICAL_DEMAND_BY_TYPE,
)
from cellgauge.text.labels import AREA_TYPES

_LABELS = ", ".join(
    f"({index}, '{label.name}', '{label.description}', '{TYPICAL_DEMAND_BY_TYPE[label.name]}')"
    for index, label in enumerate(AREA_TYPES)
)

ENRICHED = f"""labels(place, label, description, demand) AS (VALUES {_LABELS}), scores AS (
    SELECT area_name, place, label, demand, len([
        pair FOR pair IN list_distinct([rest[i:i + 1] FOR i IN range(1, length(rest))])
        IF contains(label, pair) OR contains(description, pair)
    ]) AS score
    FROM (SELECT DISTINCT area_name, replace(area_name, 'エリア', '') AS rest FROM area_master),
        labels
), winners AS (
    FROM scores
    QUALIFY row_number() OVER (
        PARTITION BY area_name ORDER BY score DESC, if(score = 0, -place, place)
    ) = 1
), enriched AS (
    SELECT area_master.*, label AS area_type,
        printf(
            '{DEFAULT_DESCRIPTION_TEMPLATE}',
            trim(area_name, ' '), trim(coalesce(region_name, '不明'), ' '), demand
        ) AS area_description
    FROM area_master JOIN winners USING (area_name)
)"""

ENRICH_AREAS = f"WITH {ENRICHED} FROM enriched"

CLASSIFY_AREAS_BY_MODEL = (
    f"WITH {ENRICHED} SELECT * EXCLUDE (area_description) FROM enriched"
)

DESCRIBE_AREAS_BY_MODEL = f"WITH {ENRICHED} SELECT * EXCLUDE (area_type) FROM enriched"

AREA_TYPE_DISTRIBUTION = f"""
WITH {ENRICHED}
SELECT area_type, count(*) AS area_count,
    (row_number() OVER (ORDER BY count(*) DESC, area_type))::INT AS type_rank
FROM enriched GROUP BY area_type
"""

AREA_PROMPTS = f"""
SELECT printf('{PROMPT}', area_name, coalesce(region_name, '不明')) AS prompt,
    count(*) AS area_count, min(area_id) AS first_area_id
FROM area_master GROUP BY 1
"""

REGION_PROFILE = f"""
WITH {PROFILES}
SELECT area_id, area_name, region_code, area_type, area_description
FROM profiles WHERE region_name = '央環'
"""

"""DuckDB reference queries for the update job outputs that can be expressed in SQL."""

from cellgauge.plans.areas_sql import ENRICH_AREAS
from cellgauge.plans.features_sql import DAILY_KPIS
from cellgauge.plans.loading_sql import CHECKED_LINES, MERGE_QUALITY_DELIVERY

_AREA_COLUMNS = "area_id, area_name, region_name, region_code"

REFRESH_ENRICHED_AREAS = f"""
WITH {CHECKED_LINES}, target AS (
    FROM area_master
    QUALIFY row_number() OVER (
        PARTITION BY area_id
        ORDER BY area_name DESC, region_name DESC NULLS LAST, region_code DESC NULLS LAST
    ) = 1
), source AS (
    SELECT {_AREA_COLUMNS} FROM delivered_areas
    QUALIFY row_number() OVER (
        PARTITION BY area_id ORDER BY landed_at DESC, file_path DESC, line_no DESC
    ) = 1
), merged AS (FROM source UNION ALL FROM target ANTI JOIN source USING (area_id))
SELECT n.*, o.area_type AS previous_type,
    CASE WHEN o.area_id IS NULL THEN 'inserted'
        WHEN n.area_name = o.area_name AND n.region_name IS NOT DISTINCT FROM o.region_name
            AND n.region_code IS NOT DISTINCT FROM o.region_code THEN 'kept'
        ELSE 'changed' END AS action,
    n.area_name IS DISTINCT FROM o.area_name
        OR n.region_name IS DISTINCT FROM o.region_name AS is_reenriched
FROM (WITH area_master AS (FROM merged) FROM ({ENRICH_AREAS})) n
LEFT JOIN (WITH area_master AS (FROM target) FROM ({ENRICH_AREAS})) o ON n.area_id = o.area_id
"""

# National daily aggregates after a daily update, excluding anomaly scores.
DAYS_AFTER_DELIVERY = f"""
WITH merged AS ({MERGE_QUALITY_DELIVERY})
FROM (WITH network_quality AS (FROM merged) FROM ({DAILY_KPIS}))
"""

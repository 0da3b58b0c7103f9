"""DuckDB SQL for the expected results of the exact profiling jobs."""


def _duplicate_keys_sql(check_name: str, table: str, key: str) -> str:
    return f"""
SELECT '{check_name}' AS check_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
    count(*) FILTER (n > 1) AS bad_keys, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS bad_rows
FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})
"""


def _orphan_keys_sql(check_name: str, key: str, parent_keys_sql: str) -> str:
    return f"""
SELECT '{check_name}', (SELECT count(*) FROM network_quality), count(DISTINCT {key}), count(*)
FROM network_quality WHERE {key} NOT IN ({parent_keys_sql})
"""


KEY_AUDIT = "UNION ALL".join(
    [
        _duplicate_keys_sql("area_master_repeated", "area_master", "area_id"),
        _duplicate_keys_sql("equipment_repeated", "equipment_status", "area_id"),
        _duplicate_keys_sql(
            "network_repeated", "network_quality", "area_id, measure_date"
        ),
        _orphan_keys_sql(
            "network_without_area", "area_id", "SELECT area_id FROM area_master"
        ),
        _orphan_keys_sql(
            "network_without_equipment",
            "area_id",
            "SELECT area_id FROM equipment_status",
        ),
        _orphan_keys_sql(
            "network_without_weather",
            "measure_date",
            "SELECT date_valid_std FROM station_weather WHERE country = 'JP'",
        ),
    ]
)

AREA_SERIES_GAPS = """
SELECT area_id, measure_date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - measure_date - 1)::INT AS missing_days
FROM (
    SELECT area_id, measure_date,
        lead(measure_date) OVER (PARTITION BY area_id ORDER BY measure_date) AS next_date
    FROM network_quality
)
WHERE next_date - measure_date > 1
"""

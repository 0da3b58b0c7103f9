"""DuckDB SQL for the expected results of the metric queries."""

from cellgauge.plans.inputs_sql import (
    EQUIPMENT,
    KPI_MEANS,
    TOTAL_TRAFFIC,
    WEATHER,
    YEAR_AND_MONTH,
)

_EQUIPMENT_METRICS = """sum(base_station_count)::BIGINT AS total_base_stations,
    sum(max_capacity_gbps) AS total_capacity, avg(current_load_pct) AS avg_load"""

_WEATHER_METRICS = """avg(avg_temperature) AS period_avg_temperature,
    max(max_temperature) AS period_max_temperature, min(min_temperature) AS period_min_temperature,
    avg(avg_rainfall) AS period_avg_rainfall, avg(avg_humidity) AS period_avg_humidity,
    avg(avg_sunlight_hours) AS period_avg_sunlight, sum(total_snowfall) AS period_total_snowfall,
    avg(avg_wind_speed) AS period_avg_wind_speed"""


def _all_metrics_sql(reports_sql: str) -> str:
    """Build CTEs that compute all metrics, grouped by the ``grain`` struct in ``reports_sql``."""
    return f"""{EQUIPMENT}, {WEATHER}, reports AS ({reports_sql}), all_metrics AS (
    FROM (SELECT grain, {KPI_MEANS}, {TOTAL_TRAFFIC} FROM reports GROUP BY grain)
    JOIN (
        SELECT grain, {_EQUIPMENT_METRICS}
        FROM (SELECT DISTINCT grain, area_id FROM reports) LEFT JOIN equipment USING (area_id)
        GROUP BY grain
    ) USING (grain)
    JOIN (
        SELECT grain, {_WEATHER_METRICS}
        FROM (SELECT DISTINCT grain, measure_date FROM reports)
        LEFT JOIN weather ON measure_date = weather_date
        GROUP BY grain
    ) USING (grain)
)"""


STAR_FACTS = f"""
WITH {EQUIPMENT}, {WEATHER}
SELECT measure_date, q.area_id, q.area_name, q.region_name, {YEAR_AND_MONTH},
    avg_download_mbps::DOUBLE AS download_speed_fact, avg_upload_mbps::DOUBLE AS upload_speed_fact,
    avg_latency_ms::DOUBLE AS latency_fact,
    connection_success_rate::DOUBLE AS connection_success_fact,
    call_drop_rate::DOUBLE AS call_drop_fact, packet_loss_rate::DOUBLE AS packet_loss_fact,
    total_traffic_gb::DOUBLE AS traffic_fact, snapshot_date, equipment_status,
    base_station_count AS base_station_count_fact, max_capacity_gbps AS max_capacity_fact,
    current_load_pct AS current_load_fact, weather_date, avg_temperature AS avg_temperature_fact,
    max_temperature AS max_temperature_fact, min_temperature AS min_temperature_fact,
    avg_rainfall AS avg_rainfall_fact, avg_humidity AS avg_humidity_fact,
    avg_sunlight_hours AS avg_sunlight_hours_fact, total_snowfall AS total_snowfall_fact,
    avg_wind_speed AS avg_wind_speed_fact
FROM network_quality q
LEFT JOIN equipment e ON q.area_id = e.area_id LEFT JOIN weather ON measure_date = weather_date
"""

NETWORK_METRICS = f"""
SELECT area_id, {YEAR_AND_MONTH}, {KPI_MEANS}, {TOTAL_TRAFFIC} FROM network_quality GROUP BY 1, 2, 3
"""

EQUIPMENT_METRICS = f"""
WITH {EQUIPMENT}
SELECT region_name, equipment_status, {_EQUIPMENT_METRICS} FROM equipment GROUP BY 1, 2
"""

WEATHER_METRICS = f"""
WITH {WEATHER}
SELECT year(weather_date)::INT AS weather_year, month(weather_date)::INT AS weather_month,
    {_WEATHER_METRICS}
FROM weather GROUP BY 1, 2
"""

METRICS_BY_RELATED = f"""
WITH {EQUIPMENT}, {WEATHER}
SELECT equipment_status, year(weather_date)::INT AS weather_year,
    month(weather_date)::INT AS weather_month, count(*) AS report_count, {KPI_MEANS},
    {TOTAL_TRAFFIC}
FROM network_quality LEFT JOIN equipment USING (area_id)
LEFT JOIN weather ON measure_date = weather_date
GROUP BY 1, 2, 3
"""

_BY_REGION_AND_YEAR = """
    SELECT *, {region_name: region_name, measure_year: year(measure_date)::INT} AS grain
    FROM network_quality
"""

METRICS_MIXED_GRAIN = f"""
WITH {_all_metrics_sql(_BY_REGION_AND_YEAR)}
SELECT unnest(grain), * EXCLUDE (grain) FROM all_metrics
"""

_HIGH_CALL_DROP = """
    SELECT q.*,
        {equipment_status: equipment_status, measure_month: month(measure_date)::INT} AS grain
    FROM network_quality q LEFT JOIN equipment USING (area_id) WHERE call_drop_rate >= 1
"""

METRICS_FILTERED_BY_FACTS = f"""
WITH {_all_metrics_sql(_HIGH_CALL_DROP)}
SELECT unnest(grain), avg_call_drop, total_base_stations, avg_load, period_avg_rainfall,
    period_avg_wind_speed
FROM all_metrics
"""

METRICS_BY_SYNONYM = f"""
SELECT region_name, year(measure_date)::INT AS measure_year,
    avg(avg_download_mbps) AS avg_download_speed, avg(packet_loss_rate) AS avg_packet_loss,
    {TOTAL_TRAFFIC}
FROM network_quality GROUP BY 1, 2
"""

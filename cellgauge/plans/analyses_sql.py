"""DuckDB reference queries for the business analysis jobs."""

from cellgauge.operators.kpis import KPIS
from cellgauge.operators.weather import WEATHER_FEATURES, WEATHER_MEASURES
from cellgauge.plans.inputs_sql import (
    EQUIPMENT,
    KPI_MEANS,
    PROFILES,
    TOTAL_TRAFFIC,
    WEATHER,
    YEAR_AND_MONTH,
    mean,
)

_CORRELATION_AGGREGATES = """count(x + y) AS paired_days,
    CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
        AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN round(corr(x, y), 6)
    END AS correlation"""


def _daily_kpi_values_sql(by: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {by}, '{kpi}' AS kpi, {mean(kpi)} AS y FROM network_quality GROUP BY {by}"
        for kpi in KPIS
    )


MONTHLY_SPEED_TREND = f"""
WITH {WEATHER}, days AS (
    SELECT measure_date, sum(avg_download_mbps) AS total, count(avg_download_mbps) AS n,
        {mean("avg_download_mbps")} AS x
    FROM network_quality
    WHERE year(measure_date) = 2025 AND area_id IN (
        SELECT area_id FROM area_master WHERE region_name = '央環' AND contains(area_name, '都心')
    )
    GROUP BY 1
)
SELECT month(measure_date)::INT AS measure_month, sum(total)::DOUBLE / sum(n) AS avg_download_speed,
    avg(y) AS period_avg_temperature, {_CORRELATION_AGGREGATES}
FROM days LEFT JOIN (SELECT measure_date, avg_temperature_c AS y FROM day_weather)
    USING (measure_date)
GROUP BY 1
"""

PEAK_TRAFFIC_MONTH = f"""
WITH totals AS (
    SELECT {YEAR_AND_MONTH}, area_id, sum(total_traffic_gb) AS own
    FROM network_quality WHERE total_traffic_gb IS NOT NULL GROUP BY 1, 2, 3
), peak AS (
    SELECT measure_year, measure_month, sum(own) AS total
    FROM totals GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 1
)
SELECT measure_year, measure_month, total::DOUBLE AS month_traffic,
    (row_number() OVER (ORDER BY own DESC, area_id))::INT AS area_rank, area_id,
    own::DOUBLE AS area_traffic, own::DOUBLE / nullif(total, 0)::DOUBLE AS share
FROM peak JOIN totals USING (measure_year, measure_month) QUALIFY area_rank <= 10
"""

CONGESTED_AREA_HISTORY = f"""
WITH {EQUIPMENT}
SELECT e.area_id, e.area_name, current_load_pct, {YEAR_AND_MONTH},
    count(measure_date) AS report_count, {TOTAL_TRAFFIC}, avg(total_traffic_gb) AS avg_daily_traffic
FROM equipment e LEFT JOIN network_quality q ON e.area_id = q.area_id
WHERE equipment_status = '逼迫' GROUP BY 1, 2, 3, 4, 5
"""

TRAFFIC_GROWTH_TOPK = """
WITH totals AS (
    SELECT area_id, sum(total_traffic_gb) FILTER (year(measure_date) = 2024) AS earlier,
        sum(total_traffic_gb) FILTER (year(measure_date) = 2025) AS later
    FROM network_quality GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY later - earlier DESC, area_id))::INT AS growth_rank, area_id,
    earlier::DOUBLE AS traffic_2024, later::DOUBLE AS traffic_2025,
    (later - earlier)::DOUBLE AS growth_gb, 100 * growth_gb / nullif(traffic_2024, 0) AS growth_pct
FROM totals WHERE later - earlier IS NOT NULL QUALIFY growth_rank <= 5
"""

RAIN_IMPACT = f"""
WITH {WEATHER}
SELECT CASE WHEN precipitation_mm IS NULL THEN 'unknown'
        WHEN precipitation_mm >= 1 THEN 'wet' ELSE 'dry' END AS rain_class,
    count(DISTINCT measure_date) AS day_count, count(*) AS report_count, {KPI_MEANS}
FROM network_quality LEFT JOIN day_weather USING (measure_date) GROUP BY 1
"""

SEASON_IMPACT = f"""
SELECT if(month(measure_date) IN (8, 9), 'typhoon', 'other') AS season,
    count(DISTINCT measure_date) AS day_count, count(*) AS report_count, {KPI_MEANS}
FROM network_quality GROUP BY 1
"""

AREAS_BY_STATUS = f"""
WITH {EQUIPMENT}
SELECT row_number() OVER (ORDER BY current_load_pct DESC NULLS LAST, area_id) AS load_rank, area_id,
    area_name, region_name, snapshot_date, base_station_count, max_capacity_gbps, current_load_pct
FROM equipment WHERE equipment_status = '注意'
"""

AREA_TYPE_TREND = f"""
WITH {PROFILES}
SELECT {YEAR_AND_MONTH}, count(DISTINCT area_id) AS area_count, {KPI_MEANS}, {TOTAL_TRAFFIC}
FROM network_quality
WHERE area_id IN (SELECT area_id FROM profiles WHERE area_type = '観光・ウォーターフロント')
GROUP BY 1, 2
"""

WEATHER_CORRELATIONS = f"""
WITH {WEATHER}, kpi_values AS ({_daily_kpi_values_sql("measure_date")}), weather_values AS (
    SELECT weather_date AS measure_date, unnest({list(WEATHER_MEASURES)}) AS weather_measure,
        unnest([{", ".join(WEATHER_MEASURES)}]) AS x
    FROM weather
), pairs AS (
    FROM unnest({list(WEATHER_MEASURES)}) m(weather_measure), unnest({list(KPIS)}) k(kpi)
)
SELECT weather_measure, kpi, {_CORRELATION_AGGREGATES}
FROM pairs LEFT JOIN kpi_values USING (kpi)
LEFT JOIN weather_values USING (weather_measure, measure_date)
GROUP BY 1, 2
"""

AREA_WEATHER_CORRELATIONS = f"""
WITH {WEATHER}, kpi_values AS ({_daily_kpi_values_sql("area_id, measure_date")})
SELECT area_id, weather_measure, kpi, {_CORRELATION_AGGREGATES}
FROM (
    SELECT area_id, kpi, y, unnest({list(WEATHER_FEATURES)}) AS weather_measure,
        unnest([{", ".join(WEATHER_FEATURES)}]) AS x
    FROM kpi_values LEFT JOIN day_weather USING (measure_date)
)
GROUP BY 1, 2, 3
"""

AREA_KPI_CYCLES = f"""
WITH kpi_values AS (
    FROM ({_daily_kpi_values_sql("area_id, measure_date")})
    WHERE kpi IN ('total_traffic_gb', 'call_drop_rate')
), lagged AS (
    SELECT area_id, kpi, lag::INT AS lag_days, measure_date - lag::INT AS measure_date, y AS x
    FROM kpi_values, range(1, 8) lags(lag)
)
SELECT area_id, kpi, lag_days, {_CORRELATION_AGGREGATES}
FROM lagged LEFT JOIN kpi_values USING (area_id, kpi, measure_date) GROUP BY 1, 2, 3
"""

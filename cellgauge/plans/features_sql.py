"""DuckDB SQL for the daily tables and the time-series features."""

from cellgauge.plans.inputs_sql import WEATHER, mean, rounded_mean_sql

_SPLIT = "if(measure_date < DATE '2025-01-01', 'train', 'test') AS split"

_DAYS = f"""{WEATHER}, days AS (
    FROM (
        SELECT measure_date, count(*) AS report_count, avg(call_drop_rate) AS call_drop_rate,
            avg(total_traffic_gb) AS total_traffic_gb, avg(avg_download_mbps) AS avg_download_mbps,
            avg(avg_latency_ms) AS avg_latency_ms, avg(packet_loss_rate) AS packet_loss_rate
        FROM network_quality GROUP BY 1
    ) LEFT JOIN day_weather USING (measure_date)
), complete AS (
    SELECT * EXCLUDE (report_count), {_SPLIT} FROM days WHERE COLUMNS(*) IS NOT NULL
)"""

_AREA_TRAFFIC = """area_traffic AS (
    SELECT area_id, measure_date, count(*) AS report_count,
        avg(total_traffic_gb) AS total_traffic_gb
    FROM network_quality GROUP BY 1, 2
)"""

_AREA_DAYS = f"""{WEATHER}, {_AREA_TRAFFIC}, area_days AS (
    FROM area_traffic LEFT JOIN day_weather USING (measure_date)
)"""

_HISTORY = """measure_date, total_traffic_gb,
    lag(total_traffic_gb, 1) OVER series AS traffic_lag_1,
    lag(total_traffic_gb, 3) OVER series AS traffic_lag_3,
    lag(total_traffic_gb, 7) OVER series AS traffic_lag_7,
    avg(total_traffic_gb) OVER (series ROWS 6 PRECEDING) AS traffic_ma_7"""

_FEATURES = f"""{_HISTORY}, (isodow(measure_date) - 1)::INT AS day_of_week,
    month(measure_date)::INT AS month, avg_temperature_c, precipitation_mm, wind_speed_kmh"""

_NATIONAL_WINDOW = "WINDOW series AS (ORDER BY measure_date)"
_AREA_WINDOW = "WINDOW series AS (PARTITION BY area_id ORDER BY measure_date)"
_LOOKBACK_FILTER = "measure_date BETWEEN DATE '2026-01-10' AND DATE '2026-02-24'"
_RECENT_FILTER = "measure_date >= DATE '2026-01-25' AND traffic_lag_7 IS NOT NULL"

DAILY_WEATHER = f"WITH {WEATHER} FROM weather"

DAILY_KPIS = f"WITH {_DAYS} FROM days"

TRAINING_DAYS = f"WITH {_DAYS} FROM complete"

SPLIT_SUMMARY = f"""
WITH {_DAYS}, marked AS (
    SELECT {_SPLIT}, measure_date,
        if(measure_date IN (SELECT measure_date FROM complete), measure_date, NULL) AS kept
    FROM days
)
SELECT split, count(kept) AS day_count, count(measure_date) - count(kept) AS dropped_days,
    min(kept) AS first_date, max(kept) AS last_date
FROM (VALUES ('train'), ('test')) splits(split) LEFT JOIN marked USING (split) GROUP BY 1
"""

TRAFFIC_FEATURES = f"""
WITH {_DAYS}
SELECT {_FEATURES}, split FROM complete {_NATIONAL_WINDOW} QUALIFY row_number() OVER series > 7
"""

AREA_TRAFFIC_FEATURES = f"""
WITH {_AREA_DAYS}
SELECT area_id, {_FEATURES}, {_SPLIT} FROM area_days WHERE COLUMNS(*) IS NOT NULL
{_AREA_WINDOW} QUALIFY row_number() OVER series > 7
"""

RECENT_FEATURES = f"""
WITH {_DAYS} SELECT {_FEATURES} FROM days WHERE {_LOOKBACK_FILTER} {_NATIONAL_WINDOW} QUALIFY {_RECENT_FILTER}
"""

AREA_RECENT_FEATURES = f"""
WITH {_AREA_DAYS}
SELECT area_id, {_FEATURES} FROM area_days WHERE {_LOOKBACK_FILTER} {_AREA_WINDOW} QUALIFY {_RECENT_FILTER}
"""

AREA_TRAFFIC_WINDOWS = f"""
WITH {_AREA_TRAFFIC}
SELECT area_id, {_HISTORY},
    if(count(total_traffic_gb) OVER (series ROWS 6 PRECEDING) = 7, traffic_ma_7, NULL)
        AS traffic_ma_7_full,
    avg(total_traffic_gb) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        AS traffic_ma_7_prior
FROM area_traffic {_AREA_WINDOW}
"""

AREA_LATEST_DAYS = f"""
WITH {_AREA_TRAFFIC}
SELECT area_id, measure_date,
    (row_number() OVER (PARTITION BY area_id ORDER BY measure_date DESC))::INT AS recency,
    report_count, total_traffic_gb
FROM area_traffic WHERE total_traffic_gb IS NOT NULL QUALIFY recency <= 30
"""

BASELINE_FORECAST_ERRORS = f"""
WITH {_AREA_TRAFFIC}, errors AS (
    SELECT area_id, {_SPLIT}, total_traffic_gb - lag(total_traffic_gb, 7) OVER series AS miss
    FROM area_traffic WHERE total_traffic_gb IS NOT NULL {_AREA_WINDOW}
)
SELECT area_id, split, count(*) AS day_count, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse
FROM errors WHERE miss IS NOT NULL GROUP BY 1, 2
"""

_KPIS = (
    "call_drop_rate",
    "total_traffic_gb",
    "avg_download_mbps",
    "avg_latency_ms",
    "packet_loss_rate",
)
_WEATHER_VALUES = ("avg_temperature_c", "precipitation_mm", "wind_speed_kmh")
_DRIFT_VALUES = ", ".join(
    f"{{feature: '{name}', value: {value}, level: {level}}}"
    for name, value, level in [
        *[(kpi, mean(kpi), rounded_mean_sql(kpi, places=6)) for kpi in _KPIS],
        *[(name, f"max({name})", f"max({name})") for name in _WEATHER_VALUES],
    ]
)

FEATURE_DRIFT = f"""
WITH {WEATHER}, series_days AS (
    SELECT area_id, measure_date, [{_DRIFT_VALUES}] AS own
    FROM network_quality JOIN day_weather USING (measure_date)
    GROUP BY GROUPING SETS ((area_id, measure_date), (measure_date))
), marked AS (
    SELECT area_id, period, unnest(own, recursive := true),
        measure_date < DATE '2025-01-01' AS is_train,
        measure_date BETWEEN first_date::DATE AND last_date::DATE AS is_own
    FROM series_days, (
        VALUES ('test', '2025-01-01', '9999-12-31'), ('recent', '2026-01-25', '2026-02-24')
    ) periods(period, first_date, last_date)
    WHERE len([v FOR v IN own IF v.value IS NULL]) = 0
), shares AS (
    SELECT *, sum(is_train::INT) OVER up_to / sum(is_train::INT) OVER whole
        - sum(is_own::INT) OVER up_to / sum(is_own::INT) OVER whole AS gap
    FROM marked
    WINDOW whole AS (PARTITION BY area_id, feature, period),
        up_to AS (PARTITION BY area_id, feature, period ORDER BY level)
)
SELECT area_id, feature, period, count(*) FILTER (is_train) AS train_days,
    count(*) FILTER (is_own) AS period_days, avg(value) FILTER (is_train) AS train_mean,
    avg(value) FILTER (is_own) AS period_mean, max(abs(gap)) AS ks_distance
FROM shares GROUP BY 1, 2, 3 HAVING train_days > 0 AND period_days > 0
"""

"""DuckDB CTEs for the aggregates shared across jobs."""


def mean(column: str) -> str:
    """Return SQL for a decimal column's mean, computed as a single division of whole numbers."""
    return f"(sum({column}) * 100)::DOUBLE / (count({column}) * 100)"


def _rounded_ratio_sql(numerator: str, denominator: str, places: int = 1) -> str:
    """Return SQL for a ratio rounded half away from zero using integer arithmetic."""
    scaled_num = f"(({numerator}) * {10**places * 10**7})::HUGEINT"
    scaled_denom = f"(({denominator})::HUGEINT * {10**7})"
    return f"(sign({scaled_num}) * ((2 * abs({scaled_num}) + {scaled_denom}) // (2 * {scaled_denom})))::DOUBLE / {10**places}"


def rounded_mean_sql(column: str, factor: str = "1", places: int = 1) -> str:
    """Return SQL for a decimal column's mean times ``factor``, rounded half away from zero."""
    return _rounded_ratio_sql(f"sum({column}) * {factor}", f"count({column})", places)


WEATHER = f"""weather AS (
    SELECT date_valid_std AS weather_date,
        {_rounded_ratio_sql("sum(avg_temperature_air_2m_f - 32) * 5", "9 * count(avg_temperature_air_2m_f)")}
            AS avg_temperature,
        {_rounded_ratio_sql("max(max_temperature_air_2m_f - 32) * 5", "9")} AS max_temperature,
        {_rounded_ratio_sql("min(min_temperature_air_2m_f - 32) * 5", "9")} AS min_temperature,
        {rounded_mean_sql("tot_precipitation_in", "25.4")} AS avg_rainfall,
        {rounded_mean_sql("avg_humidity_relative_2m_pct")} AS avg_humidity,
        {rounded_mean_sql("avg_radiation_solar_total_wpm2", places=2)} AS avg_sunlight_hours,
        {_rounded_ratio_sql("sum(tot_snowfall_in) * 25.4", "1")} AS total_snowfall,
        {rounded_mean_sql("avg_wind_speed_10m_mph", "1.60934")} AS avg_wind_speed
    FROM station_weather WHERE country = 'JP' GROUP BY 1
), day_weather AS (
    SELECT weather_date AS measure_date, avg_temperature AS avg_temperature_c,
        avg_rainfall AS precipitation_mm, avg_wind_speed AS wind_speed_kmh
    FROM weather
)"""

EQUIPMENT = """equipment AS (
    SELECT snapshot_date, area_id, area_name, region_name,
        base_station_count::BIGINT AS base_station_count,
        max_capacity_gbps::DOUBLE AS max_capacity_gbps,
        current_load_pct::DOUBLE AS current_load_pct, e.equipment_status
    FROM equipment_status e
    QUALIFY row_number() OVER (
        PARTITION BY area_id
        ORDER BY snapshot_date DESC, area_name DESC NULLS LAST, region_name DESC NULLS LAST,
            e.base_station_count DESC NULLS LAST, e.max_capacity_gbps DESC NULLS LAST,
            e.current_load_pct DESC NULLS LAST, e.equipment_status DESC NULLS LAST
    ) = 1
)"""

PROFILES = """profiles AS (
    SELECT *, concat(area_name, ' ', region_name, ' ', area_type, ' ', area_description)
        AS search_text
    FROM area_profiles
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY area_id) AND NOT is_deleted
)"""

YEAR_AND_MONTH = """year(measure_date)::INT AS measure_year,
    month(measure_date)::INT AS measure_month"""

KPI_MEANS = """avg(avg_download_mbps) AS avg_download_speed,
    avg(avg_upload_mbps) AS avg_upload_speed, avg(avg_latency_ms) AS avg_latency,
    avg(connection_success_rate) AS avg_connection_success, avg(call_drop_rate) AS avg_call_drop,
    avg(packet_loss_rate) AS avg_packet_loss, avg(total_traffic_gb) AS avg_daily_traffic"""

TOTAL_TRAFFIC = "sum(total_traffic_gb)::DOUBLE AS total_traffic"

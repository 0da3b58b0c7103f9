"""Jobs that publish tables and models under stable names for SQL users."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellgauge.ml.anomaly import (
    ANOMALOUS_LABEL,
    ANOMALY_MODEL,
    NORMAL_LABEL,
    train_anomaly,
)
from cellgauge.ml.registry import FIRST_VERSION
from cellgauge.ml.traffic import TRAFFIC_MODEL, train_traffic
from cellgauge.operators.features import (
    split_complete_days,
    build_daily_table,
    build_training_features,
)
from cellgauge.plans.inputs import Inputs
from cellgauge.plans.modelling import get_registry
from cellgauge.session import checkpointed, new_folder, run_concurrently
from cellgauge.settings import LOOKBACK_DAYS, RECENT_DAYS, REPORTING_DATE
from cellgauge.sources.catalog import TableCatalog
from cellgauge.text.enrich import enrich

# As in training, compute each mean as a single division of scaled integers so the doubles match.
SCORE_RECENT_DAYS = f"""
WITH days AS (
    SELECT measure_date, count(*) AS report_count,
        try_divide(double(sum(call_drop_rate) * 100), count(call_drop_rate) * 100)
            AS call_drop_rate,
        try_divide(double(sum(packet_loss_rate) * 100), count(packet_loss_rate) * 100) AS loss,
        try_divide(double(sum(avg_download_mbps) * 10), count(avg_download_mbps) * 10) AS download,
        try_divide(double(sum(avg_latency_ms) * 10), count(avg_latency_ms) * 10) AS latency,
        try_divide(double(sum(total_traffic_gb) * 10), count(total_traffic_gb) * 10) AS traffic
    FROM analytics.network_quality
    WHERE measure_date BETWEEN date_sub(:as_of, {LOOKBACK_DAYS}) AND :as_of
    GROUP BY measure_date
), features AS (
    SELECT days.*, double(avg_temperature) AS temperature,
        double(avg_rainfall) AS precipitation_mm, double(avg_wind_speed) AS wind_speed_kmh,
        lag(traffic, 1) OVER series AS lag_1,
        lag(traffic, 3) OVER series AS lag_3,
        lag(traffic, 7) OVER series AS lag_7,
        avg(traffic) OVER (ORDER BY measure_date ROWS 6 PRECEDING) AS week_mean
    FROM days LEFT JOIN analytics.daily_weather ON weather_date = measure_date
    WINDOW series AS (ORDER BY measure_date)
)
SELECT measure_date, report_count, call_drop_rate, precipitation_mm, wind_speed_kmh,
    nq_anomaly_v1(
        call_drop_rate, download, latency, loss, precipitation_mm, wind_speed_kmh
    ).output_feature_0 AS prediction,
    if(prediction = -1, '{ANOMALOUS_LABEL}', '{NORMAL_LABEL}') AS anomaly_label,
    if(lag_7 IS NULL, NULL, traffic) AS actual_gb,
    nq_traffic_v1(
        lag_1, lag_3, lag_7, week_mean, weekday(measure_date), month(measure_date),
        temperature, precipitation_mm, wind_speed_kmh
    ).output_feature_0 AS predicted_gb,
    abs(actual_gb - predicted_gb) AS error_gb
FROM features
WHERE measure_date >= date_sub(:as_of, {RECENT_DAYS})
ORDER BY measure_date DESC
"""


def publish_loaded_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish the areas, reports and equipment snapshots as they were loaded."""
    inputs = Inputs(spark, data_dir)
    # Cluster and sort by date so queries for recent days can skip most of each file.
    clustered_reports = (
        inputs.reports()
        .hint("rebalance", "measure_date")
        .sortWithinPartitions("measure_date")
    )
    tables = {
        "raw.area_master": inputs.areas(),
        "analytics.network_quality": clustered_reports,
        "analytics.equipment_status": inputs.snapshots(),
    }
    return _publish(spark, output_dir, tables)


def publish_derived_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Compute and publish the enriched areas and daily weather, overwriting existing tables."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "analytics.enriched_areas": enrich(inputs.areas()).drop("created_at"),
        "analytics.daily_weather": inputs.weather(),
    }
    return _publish(spark, output_dir, tables)


def run_sql(
    spark: SparkSession, output_dir: str, statement: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run SQL against the published tables and stored models without recomputing them.

    Each model is registered as the SQL function ``<name>_<version>``, and the reporting date is
    bound to the ``:as_of`` parameter.
    """
    _get_published_tables(spark, output_dir).attach()
    registry = get_registry(spark, output_dir)
    for name, version in registry.catalog().select("model_name", "version").collect():
        registry.load(name, version).register_sql(spark)
    return spark.sql(statement, {"as_of": as_of})


def publish_and_score_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish all five tables, train any missing models, and score recent days in SQL.

    The derived tables are published twice to simulate a rerun; the operation is idempotent.
    """
    output_dir = output_dir or new_folder(spark, "published")
    for job in (publish_loaded_tables, publish_derived_tables, publish_derived_tables):
        job(spark, data_dir, output_dir)
    reports, weather = map(
        spark.table, ("analytics.network_quality", "analytics.daily_weather")
    )
    daily_table = checkpointed(split_complete_days(build_daily_table(reports, weather)))
    registry = get_registry(spark, output_dir)
    if not registry.has(ANOMALY_MODEL, FIRST_VERSION):
        train_anomaly(daily_table, registry)
    if not registry.has(TRAFFIC_MODEL, FIRST_VERSION):
        train_traffic(checkpointed(build_training_features(daily_table)), registry)
    return run_sql(spark, output_dir, SCORE_RECENT_DAYS, as_of)


def _get_published_tables(spark: SparkSession, output_dir: str) -> TableCatalog:
    return TableCatalog(spark, f"{output_dir}/tables")


def _publish(
    spark: SparkSession, output_dir: str, tables: dict[str, DataFrame]
) -> DataFrame:
    publish = _get_published_tables(spark, output_dir).publish
    run_concurrently(
        spark, *[partial(publish, name, df) for name, df in tables.items()]
    )
    return spark.createDataFrame([(name,) for name in tables], "table_name string")

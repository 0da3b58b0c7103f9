"""Model operations jobs: catalog listing, versioning, drift monitoring and parity checks."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, explode_outer, lit

from cellgauge.functions.dates import TEST
from cellgauge.ml import monitoring, traffic
from cellgauge.ml.anomaly import ANOMALY_MODEL, score_split, train_anomaly
from cellgauge.ml.registry import DEFAULT_VERSION_ALIAS, FIRST_VERSION, ModelRegistry
from cellgauge.ml.traffic import TRAFFIC_MODEL
from cellgauge.ml.trees import TreeModel
from cellgauge.operators.drift import compute_feature_drift
from cellgauge.operators.features import (
    HOLIDAY_FEATURE,
    TRAFFIC_FEATURES,
    filter_by_split,
    with_holidays,
)
from cellgauge.plans.inputs import Inputs
from cellgauge.plans.modelling import ModellingContext, get_registry
from cellgauge.session import checkpointed, run_concurrently
from cellgauge.settings import REPORTING_DATE

HOLIDAY_VERSION = "v2"


def model_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both models and list the registry with one row per model, version and metric.

    The anomaly model is registered twice to simulate a rerun; the operation is idempotent.
    """
    job = ModellingContext(spark, data_dir, output_dir)
    _train_anomaly_and_traffic_models(spark, job)
    stored = job.registry.load(ANOMALY_MODEL)
    job.registry.replace(
        stored.name, stored.version, stored.model, stored.comment, stored.metrics
    )
    return _explode_metrics(job.registry.catalog())


def list_models(
    spark: SparkSession, output_dir: str, name: str | None = None
) -> DataFrame:
    """List all registered models, or one model's versions, with their metrics. Does not train."""
    return _explode_metrics(get_registry(spark, output_dir).catalog(name))


def set_default_version(
    spark: SparkSession, output_dir: str, name: str, version: str
) -> DataFrame:
    """Set the model version used when none is specified, for example to roll back."""
    get_registry(spark, output_dir).set_default(name, version)
    return list_models(spark, output_dir, name)


def score_table(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    name: str,
    version: str = DEFAULT_VERSION_ALIAS,
) -> DataFrame:
    """Add a stored model's predictions to any Parquet table that has its feature columns."""
    return (
        get_registry(spark, output_dir)
        .load(name, version)
        .run(spark.read.parquet(table_path))
    )


def stored_model_parity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check prediction parity across freshly trained models, stored models and SQL functions."""
    job = ModellingContext(spark, data_dir, output_dir)
    anomaly_model, traffic_model = _train_anomaly_and_traffic_models(spark, job)
    anomaly_parity = monitoring.check_prediction_parity(
        filter_by_split(job.days, TEST), anomaly_model, job.stored_anomaly()
    )
    traffic_parity = monitoring.check_prediction_parity(
        filter_by_split(job.features, TEST), traffic_model, job.stored_traffic()
    )
    return anomaly_parity.unionByName(traffic_parity)


def switch_default_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register a holiday-aware traffic model, promote it to default, and score before and after."""
    job = ModellingContext(spark, data_dir, output_dir)
    features = checkpointed(with_holidays(job.features, job.inputs.special_days()))
    _, holiday_model = run_concurrently(
        spark,
        partial(traffic.train_traffic, features, job.registry),
        partial(traffic.fit_traffic, features, (*TRAFFIC_FEATURES, HOLIDAY_FEATURE)),
    )
    comment = f"As {FIRST_VERSION}, with a flag for national holidays"
    holdout_metrics = traffic.evaluate_holdout(holiday_model, features)
    job.registry.register(
        TRAFFIC_MODEL, HOLIDAY_VERSION, holiday_model, comment, holdout_metrics
    )
    baseline_forecasts = _score_with_default_version(
        job.registry, filter_by_split(features, TEST), "before"
    )
    job.registry.set_default(TRAFFIC_MODEL, HOLIDAY_VERSION)
    return baseline_forecasts.unionByName(
        _score_with_default_version(
            job.registry, filter_by_split(features, TEST), "after"
        )
    )


def model_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Compare the anomaly rate and forecast error across the train, test and recent periods."""
    job = ModellingContext(spark, data_dir, output_dir)
    daily_table, features = job.days, job.features
    anomaly_model, traffic_model = run_concurrently(
        spark, job.anomaly_model, job.traffic_model
    )
    return monitoring.drift_report(
        anomaly_model.transform(daily_table),
        traffic.with_forecast(traffic_model, features),
        as_of,
    )


def feature_drift(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report feature drift from the training distribution, nationally and by area."""
    inputs = Inputs(spark, data_dir)
    return compute_feature_drift(inputs.reports(), inputs.weather(), as_of)


def error_vs_anomaly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join holdout days that have large traffic forecast errors to their anomaly flags."""
    job = ModellingContext(spark, data_dir, output_dir)
    daily_table = job.days
    test_features = filter_by_split(job.features, TEST)
    anomaly_model, traffic_model = run_concurrently(
        spark, job.anomaly_model, job.traffic_model
    )
    forecasts = traffic.with_forecast(
        traffic_model, traffic_model.scorable(test_features)
    )
    return monitoring.compare_errors_with_anomalies(
        forecasts, score_split(anomaly_model, daily_table, TEST)
    )


def _explode_metrics(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "model_name",
        "version",
        "is_default",
        array_join("features", ",").alias("features"),
        "comment",
        explode_outer("metrics").alias("metric_name", "metric_value"),
    )


def _train_anomaly_and_traffic_models(
    spark: SparkSession, job: ModellingContext
) -> list[TreeModel]:
    return run_concurrently(
        spark,
        partial(train_anomaly, job.days, job.registry),
        partial(traffic.train_traffic, job.features, job.registry),
    )


def _score_with_default_version(
    registry: ModelRegistry, rows: DataFrame, phase: str
) -> DataFrame:
    stored = registry.load(TRAFFIC_MODEL)
    return traffic.with_forecast(stored.model, stored.model.scorable(rows)).select(
        lit(phase).alias("phase"),
        "measure_date",
        lit(stored.version).alias("version"),
        HOLIDAY_FEATURE,
        "actual_gb",
        "predicted_gb",
    )

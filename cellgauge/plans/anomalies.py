"""Jobs that train and apply the anomaly models. See ``ModellingContext`` for ``output_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellgauge.functions.dates import TEST, TRAIN
from cellgauge.ml import anomaly
from cellgauge.ml.anomaly import AREA_ANOMALY_MODEL, DEFAULT_FOREST
from cellgauge.ml.explain import explain_scores
from cellgauge.ml.registry import FIRST_VERSION
from cellgauge.operators.current import AREA_KEY, AREA_DAY_KEY
from cellgauge.operators.features import (
    ANOMALY_FEATURES,
    ANOMALY_KPIS,
    split_complete_days,
)
from cellgauge.plans.inputs import Inputs
from cellgauge.plans.modelling import ModellingContext
from cellgauge.session import checkpointed
from cellgauge.settings import RECENT_DAYS, REPORTING_DATE

_AREA_REPORT_COLUMNS = (
    *AREA_DAY_KEY,
    "split",
    *ANOMALY_FEATURES,
    "anomaly_score",
    "is_anomaly",
)


def train_anomaly_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the isolation forest on the national training split, register it, and score that split."""
    context = ModellingContext(spark, data_dir, output_dir)
    model = anomaly.train_anomaly(context.days, context.registry)
    return anomaly.score_split(model, context.days, TRAIN).drop("is_anomaly")


def score_anomaly_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Score the national holdout split with the registered anomaly model."""
    context = ModellingContext(spark, data_dir, output_dir)
    return anomaly.score_split(
        context.stored_anomaly(version).model, context.days, TEST
    )


def recent_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Score complete national daily rows from the last 30 days with the registered anomaly model."""
    context = ModellingContext(spark, data_dir, output_dir)
    daily_df = context.inputs.recent_days(as_of, RECENT_DAYS, ANOMALY_KPIS)
    return anomaly.score_recent(context.stored_anomaly(version).model, daily_df, as_of)


def recent_anomalies_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Label the last 30 days as normal or anomalous by calling the registered model from SQL."""
    context = ModellingContext(spark, data_dir, output_dir)
    daily_df = context.inputs.recent_days(as_of, RECENT_DAYS, ANOMALY_KPIS)
    return anomaly.label_in_sql(daily_df, context.stored_anomaly(version))


def top_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten most anomalous holdout days, with their call-drop rate and weather."""
    return anomaly.get_top_anomalies(_score_holdout(spark, data_dir, output_dir))


def anomaly_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count anomalous holdout days and compare their call-drop rate with that of normal days."""
    return anomaly.summarize_call_drops(_score_holdout(spark, data_dir, output_dir))


def anomaly_weather_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize holdout anomalies by weather: strong wind, heavy rain, both or neither."""
    return anomaly.summarize_by_weather(_score_holdout(spark, data_dir, output_dir))


def explain_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Compute feature attributions for each holdout day's anomaly score."""
    context = ModellingContext(spark, data_dir, output_dir)
    return explain_scores(context.stored_anomaly(version).model, context.days)


def area_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one forest on all area-days and score them to find faults masked by national means."""
    context = ModellingContext(spark, data_dir, output_dir)
    daily_df = checkpointed(_build_area_days(context.inputs))
    anomaly.train_anomaly(daily_df, context.registry, AREA_ANOMALY_MODEL, AREA_KEY)
    return (
        context.registry.load(AREA_ANOMALY_MODEL)
        .model.transform(daily_df)
        .select(*_AREA_REPORT_COLUMNS)
    )


def per_area_anomaly_models(
    spark: SparkSession, data_dir: str, min_train_days: int = 30
) -> DataFrame:
    """Train one forest per area and score each area against its own baseline."""
    daily_df = _build_area_days(Inputs(spark, data_dir)).withColumn(
        "is_train", col("split") == TRAIN
    )
    scored_df = DEFAULT_FOREST.score_each_series(
        daily_df, ANOMALY_FEATURES, AREA_KEY, "is_train", min_train_days
    )
    return scored_df.select(*_AREA_REPORT_COLUMNS)


def _score_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    context = ModellingContext(spark, data_dir, output_dir)
    return anomaly.score_split(context.anomaly_model(), context.days, TEST)


def _build_area_days(inputs: Inputs) -> DataFrame:
    return split_complete_days(
        inputs.days(ANOMALY_KPIS, AREA_KEY), ANOMALY_FEATURES, AREA_KEY
    )

"""Jobs that train and apply the traffic models. See ``ModellingContext`` for ``output_dir``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellgauge.functions.dates import TEST, TRAIN
from cellgauge.ml import traffic
from cellgauge.ml.area_traffic import (
    AREA_TRAFFIC_MODEL,
    build_forecast_features,
    fit_area_model,
    forecast_ahead,
)
from cellgauge.ml.registry import FIRST_VERSION
from cellgauge.operators.current import AREA_KEY, AREA_DAY_KEY
from cellgauge.operators.features import (
    HISTORY_FEATURES,
    split_complete_days,
    forecast_feature_columns,
    get_latest_complete_features,
    filter_by_split,
    build_scoring_features,
)
from cellgauge.operators.kpis import TRAFFIC, compute_daily_means
from cellgauge.operators.series import DAYS_PER_WEEK
from cellgauge.operators.weather import WEATHER_FEATURES
from cellgauge.plans.inputs import Inputs
from cellgauge.plans.modelling import ModellingContext
from cellgauge.session import materialize_as_parquet
from cellgauge.settings import LOOKBACK_DAYS, REPORTING_DATE, SPLIT_DATE


def train_traffic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and register the national daily traffic model, then evaluate it on the test set."""
    context = ModellingContext(spark, data_dir, output_dir)
    model = traffic.train_traffic(context.features, context.registry)
    return traffic.build_forecast_report(model, filter_by_split(context.features, TEST))


def recent_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Compare the stored model's predictions with actual traffic for the last 30 complete days."""
    context = ModellingContext(spark, data_dir, output_dir)
    features_df = get_latest_complete_features(
        context.inputs.recent_days(as_of, LOOKBACK_DAYS, [TRAFFIC]), as_of
    )
    stored_model = context.stored_traffic(version)
    return traffic.build_rounded_report(
        stored_model.model, context.with_calendar_of(stored_model.model, features_df)
    )


def recent_forecast_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Predict the last 30 days' national traffic by calling the stored model from SQL."""
    context = ModellingContext(spark, data_dir, output_dir)
    features_df = build_scoring_features(
        context.inputs.recent_days(as_of, LOOKBACK_DAYS, [TRAFFIC]), as_of
    )
    stored_model = context.stored_traffic(version)
    return traffic.forecast_in_sql(
        context.with_calendar_of(stored_model.model, features_df), stored_model
    )


def traffic_loss_by_round(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the traffic model's train and test loss by boosting round."""
    context = ModellingContext(spark, data_dir, output_dir)
    return traffic.compute_loss_by_round(context.traffic_model(), context.features)


def traffic_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the traffic model's features by gain (the error reduction from their splits)."""
    return traffic.rank_feature_importance(
        spark, ModellingContext(spark, data_dir, output_dir).traffic_model()
    )


def tune_traffic_model(
    spark: SparkSession, data_dir: str, validation_year: int = SPLIT_DATE.year - 1
) -> DataFrame:
    """Grid-search the traffic model's tree count, depth and learning rate.

    The validation year defaults to the last year of the training set.
    """
    return traffic.run_grid_search(
        ModellingContext(spark, data_dir, None).features, validation_year
    )


def area_traffic_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model on all areas and predict each test day's traffic without target leakage."""
    context = ModellingContext(spark, data_dir, output_dir)
    daily_df = split_complete_days(
        context.inputs.days([TRAFFIC], AREA_KEY), (TRAFFIC, *WEATHER_FEATURES), AREA_KEY
    )
    features_df = materialize_as_parquet(
        daily_df.withColumns(forecast_feature_columns(AREA_KEY)).dropna(),
        "area_days",
        "split",
    )
    model = fit_area_model(
        filter_by_split(features_df, TRAIN), (*HISTORY_FEATURES, *WEATHER_FEATURES)
    )
    comment = "Boosted trees for an area's next day, relative to its previous week"
    context.registry.replace(AREA_TRAFFIC_MODEL, FIRST_VERSION, model, comment, {})
    stored_model = context.registry.load(AREA_TRAFFIC_MODEL).model
    forecasts = traffic.with_forecast(
        stored_model, stored_model.scorable(filter_by_split(features_df, TEST))
    )
    columns = (*AREA_DAY_KEY, "actual_gb", "traffic_lag_1", "predicted_gb", "error_gb")
    forecasts = materialize_as_parquet(forecasts.select(*columns), "area_forecasts")
    error_metrics = traffic.compute_error_metrics(forecasts)
    context.registry.record_metrics(AREA_TRAFFIC_MODEL, FIRST_VERSION, error_metrics)
    return forecasts


def area_week_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = REPORTING_DATE - timedelta(days=DAYS_PER_WEEK),
) -> DataFrame:
    """Recursively forecast each area's traffic for the seven days after ``origin``."""
    daily_df = compute_daily_means(
        Inputs(spark, data_dir).reports(), [TRAFFIC], AREA_KEY
    )
    features_df = materialize_as_parquet(
        build_forecast_features(daily_df.drop("report_count").dropna(), origin),
        "area_days",
    )
    model = fit_area_model(
        features_df.where(col("measure_date") <= origin), HISTORY_FEATURES
    )
    return forecast_ahead(model, features_df, origin)

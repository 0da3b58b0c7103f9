"""Out-of-sample traffic forecasts for every area, using a single global model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    date_add,
    get,
    lit,
    posexplode,
    when,
)

from cellgauge.functions.aggregates import error_metrics
from cellgauge.functions.dates import train_test_label
from cellgauge.ml.boosting import BoostedModel, BoostSettings, fit_relative
from cellgauge.operators.current import AREA_KEY
from cellgauge.operators.features import (
    LAGS,
    PRIOR_WEEKLY_MOVING_AVG,
    forecast_feature_columns,
)
from cellgauge.operators.kpis import TRAFFIC
from cellgauge.operators.series import DAYS_PER_WEEK, lag_by_rows

AREA_TRAFFIC_MODEL = "area_traffic"

AREA_BOOST_SETTINGS = BoostSettings(trees=40, depth=5, learning_rate=0.1)


def fit_area_model(
    train_df: DataFrame,
    features: Sequence[str],
    settings: BoostSettings = AREA_BOOST_SETTINGS,
) -> BoostedModel:
    """Fit boosted trees to daily traffic relative to the area's prior weekly moving average."""
    return fit_relative(
        train_df,
        features,
        TRAFFIC,
        settings,
        PRIOR_WEEKLY_MOVING_AVG,
        relative=tuple(LAGS),
    )


def seasonal_naive_errors(series_df: DataFrame) -> DataFrame:
    """Compute error metrics per area and split for a seasonal naive baseline (seven-row lag)."""
    errors_df = series_df.withColumn(
        "error", lag_by_rows(TRAFFIC, DAYS_PER_WEEK, AREA_KEY) - col(TRAFFIC)
    )
    return (
        errors_df.dropna(subset="error")
        .groupBy("area_id", train_test_label().alias("split"))
        .agg(count("*").alias("day_count"), *error_metrics(col("error")))
    )


def build_forecast_features(series_df: DataFrame, origin: date) -> DataFrame:
    """Add historical features to a traffic series with one row per area and date.

    The row at the forecast origin also gets a ``week`` array holding the six preceding values
    followed by its own. It reuses the same window sort as the other features.
    """
    week = array(
        *[lag_by_rows(TRAFFIC, lag, AREA_KEY) for lag in reversed(range(DAYS_PER_WEEK))]
    )
    origin_week = when(col("measure_date") == origin, week)
    return series_df.withColumns(
        {**forecast_feature_columns(AREA_KEY), "week": origin_week}
    )


def forecast_ahead(
    model: BoostedModel,
    features_df: DataFrame,
    origin: date,
    num_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast ``num_days`` past ``origin`` for each area with seven observations ending on it.

    ``features_df`` is the output of ``build_forecast_features``. The forecasts use no data after
    the origin; later observations are only joined to the result as ``actual_gb``.
    """
    origin_df = features_df.where(get("week", 0).isNotNull())

    def forecast_batch(weeks: pa.Array) -> pa.Array:
        history = weeks.flatten().to_numpy().reshape(-1, DAYS_PER_WEEK)
        return pa.array(
            list(_forecast_recursively(model, history, origin, num_days)),
            pa.list_(pa.float64()),
        )

    predictions = arrow_udf(forecast_batch, "array<double>")("week")
    steps_df = origin_df.select(
        "area_id", "week", posexplode(predictions).alias("step", "predicted_gb")
    )
    horizon = col("step") + 1
    forecasts_df = steps_df.select(
        "area_id",
        horizon.alias("horizon"),
        date_add(lit(origin), horizon).alias("forecast_date"),
        get("week", DAYS_PER_WEEK - 1).alias("origin_gb"),
        "predicted_gb",
    )
    actuals_df = features_df.where(col("measure_date") > origin).select(
        "area_id",
        col("measure_date").alias("forecast_date"),
        col(TRAFFIC).alias("actual_gb"),
    )
    return forecasts_df.join(actuals_df, ["area_id", "forecast_date"], "left").select(
        "area_id", "horizon", "forecast_date", "origin_gb", "actual_gb", "predicted_gb"
    )


def _forecast_recursively(
    model: BoostedModel, history: np.ndarray, origin: date, num_days: int
) -> np.ndarray:
    """Forecast each row of ``history`` one day at a time, feeding predictions back in as lags."""
    for horizon in range(1, num_days + 1):
        forecast_date = origin + timedelta(days=horizon)
        inputs = {name: history[:, -lag] for name, lag in LAGS.items()}
        inputs[PRIOR_WEEKLY_MOVING_AVG] = history[:, -DAYS_PER_WEEK:].mean(axis=1)
        inputs.update(day_of_week=forecast_date.weekday(), month=forecast_date.month)
        features = np.column_stack(
            np.broadcast_arrays(*[inputs[name] for name in model.features])
        )
        predictions = (
            model.predict(features)
            if len(model.trees)
            else inputs[PRIOR_WEEKLY_MOVING_AVG]
        )
        history = np.column_stack([history, predictions])
    return history[:, DAYS_PER_WEEK:]

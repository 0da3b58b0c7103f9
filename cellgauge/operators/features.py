"""Daily tables and features for training and scoring the anomaly and traffic models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    forall,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cellgauge.functions.dates import (
    TEST,
    TRAIN,
    calendar_features,
    train_test_label,
    in_trailing_days,
)
from cellgauge.operators.joins import join_by_day
from cellgauge.operators.kpis import TRAFFIC, compute_daily_means
from cellgauge.operators.series import (
    DAYS_PER_WEEK,
    get_latest_rows,
    moving_average,
    lag_by_rows,
)
from cellgauge.operators.weather import WEATHER_FEATURES, with_weather
from cellgauge.settings import LOOKBACK_DAYS, RECENT_DAYS, SPLIT_DATE

DAILY_KPIS = (
    "call_drop_rate",
    TRAFFIC,
    "avg_download_mbps",
    "avg_latency_ms",
    "packet_loss_rate",
)
DAILY_VALUE_COLUMNS = (*DAILY_KPIS, *WEATHER_FEATURES)

LAGS = {"traffic_lag_1": 1, "traffic_lag_3": 3, "traffic_lag_7": 7}
WEEKLY_MOVING_AVG = "traffic_ma_7"
PRIOR_WEEKLY_MOVING_AVG = "traffic_ma_7_prior"
CALENDAR_FEATURES = ("day_of_week", "month")
HOLIDAY_FEATURE = "is_holiday"

# Model input features. Order matters because the SQL UDFs take them by position.
ANOMALY_KPIS = (
    "call_drop_rate",
    "avg_download_mbps",
    "avg_latency_ms",
    "packet_loss_rate",
)
ANOMALY_FEATURES = (*ANOMALY_KPIS, "precipitation_mm", "wind_speed_kmh")
TRAFFIC_FEATURES = (*LAGS, WEEKLY_MOVING_AVG, *CALENDAR_FEATURES, *WEATHER_FEATURES)
HISTORY_FEATURES = (*LAGS, PRIOR_WEEKLY_MOVING_AVG, *CALENDAR_FEATURES)


def build_daily_table(
    reports_df: DataFrame,
    weather_df: DataFrame,
    kpis: Sequence[str] = DAILY_KPIS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute daily KPI means per series and join weather, keeping days without weather data."""
    return with_weather(compute_daily_means(reports_df, kpis, group_cols), weather_df)


def split_complete_days(
    daily_df: DataFrame,
    value_cols: Sequence[str] = DAILY_VALUE_COLUMNS,
    group_cols: Sequence[str] = (),
    cutoff: date = SPLIT_DATE,
) -> DataFrame:
    """Drop days missing any of ``value_cols`` and add a ``split`` label, ``train`` or ``test``."""
    complete_df = daily_df.dropna(subset=list(value_cols))
    return complete_df.select(
        *group_cols,
        "measure_date",
        *value_cols,
        train_test_label(cutoff).alias("split"),
    )


def summarize_splits(daily_df: DataFrame, cutoff: date = SPLIT_DATE) -> DataFrame:
    """Return the complete-day count, date range and dropped-day count per split, even if empty."""
    is_complete = forall(array(*DAILY_VALUE_COLUMNS), isnotnull)
    summaries = []
    for split in (TRAIN, TEST):
        in_split = train_test_label(cutoff) == split
        complete_date = when(in_split & is_complete, col("measure_date"))
        summaries.append(
            struct(
                lit(split).alias("split"),
                count(complete_date).alias("day_count"),
                count_if(in_split & ~is_complete).alias("dropped_days"),
                F.min(complete_date).alias("first_date"),
                F.max(complete_date).alias("last_date"),
            )
        )
    return daily_df.agg(array(*summaries).alias("splits")).select(inline("splits"))


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split (train or test)."""
    return df.where(col("split") == split)


def traffic_lag_columns(group_cols: Sequence[str] = ()) -> dict[str, Column]:
    """Return traffic columns lagged by one, three and seven rows."""
    return {
        name: lag_by_rows(TRAFFIC, offset, group_cols) for name, offset in LAGS.items()
    }


def traffic_history_columns(
    group_cols: Sequence[str] = (), *, full: bool = False
) -> dict[str, Column]:
    """Return the lags and seven-row moving average (current row included). All share one sort."""
    return {
        **traffic_lag_columns(group_cols),
        WEEKLY_MOVING_AVG: moving_average(
            TRAFFIC, DAYS_PER_WEEK, group_cols, full=full
        ),
    }


def _with_traffic_features(
    daily_df: DataFrame, group_cols: Sequence[str], *, full: bool
) -> DataFrame:
    features_df = daily_df.withColumns(
        {**traffic_history_columns(group_cols, full=full), **calendar_features()}
    )
    return features_df.select(*group_cols, "measure_date", TRAFFIC, *TRAFFIC_FEATURES)


def build_training_features(
    daily_df: DataFrame, group_cols: Sequence[str] = (), cutoff: date = SPLIT_DATE
) -> DataFrame:
    """Build traffic features from complete days, dropping the first seven rows of each series.

    Features are computed before the split, so the first test days keep their history. The moving
    average includes the current day's target, so a model trained on these features is explanatory.
    Use ``forecast_feature_columns`` for forecasting.
    """
    features_df = _with_traffic_features(daily_df, group_cols, full=False)
    return features_df.dropna(subset="traffic_lag_7").withColumn(
        "split", train_test_label(cutoff)
    )


def forecast_feature_columns(group_cols: Sequence[str] = ()) -> dict[str, Column]:
    """Return the ``HISTORY_FEATURES`` columns, which use only the calendar and past traffic."""
    prior_avg = {
        PRIOR_WEEKLY_MOVING_AVG: moving_average(
            TRAFFIC, DAYS_PER_WEEK, group_cols, include_current=False
        )
    }
    return {**traffic_lag_columns(group_cols), **prior_avg, **calendar_features()}


def build_scoring_features(
    daily_df: DataFrame, as_of: date, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build traffic features for recent dates that have ``traffic_lag_7``; other nulls are kept."""
    lookback_df = daily_df.where(in_trailing_days(as_of, LOOKBACK_DAYS))
    features_df = _with_traffic_features(lookback_df, group_cols, full=False)
    return features_df.where(in_trailing_days(as_of, RECENT_DAYS)).dropna(
        subset="traffic_lag_7"
    )


def get_latest_complete_features(
    daily_df: DataFrame, as_of: date, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest traffic feature rows in the lookback window with no missing values."""
    lookback_df = daily_df.where(in_trailing_days(as_of, LOOKBACK_DAYS))
    complete_df = _with_traffic_features(lookback_df, group_cols, full=True).dropna()
    return get_latest_rows(complete_df, RECENT_DAYS, group_cols).drop("recency")


def with_holidays(df: DataFrame, special_days_df: DataFrame) -> DataFrame:
    """Add an ``is_holiday`` flag for dates listed as holidays in the calendar."""
    holidays_df = special_days_df.where(col("day_kind") == "holiday").select(
        col("special_date").alias("measure_date"), lit(True).alias(HOLIDAY_FEATURE)
    )
    return join_by_day(df, holidays_df.distinct()).fillna({HOLIDAY_FEATURE: False})

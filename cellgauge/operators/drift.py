"""Feature drift relative to the models' training data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cellgauge.functions.dates import TEST, TRAIN, train_test_label, in_trailing_days
from cellgauge.operators.current import AREA_KEY, AREA_DAY_KEY
from cellgauge.operators.features import DAILY_KPIS, DAILY_VALUE_COLUMNS
from cellgauge.operators.kpis import KPI_ACCUMULATORS, aggregate_daily_kpis
from cellgauge.operators.weather import with_weather
from cellgauge.session import repartition_by_key
from cellgauge.settings import RECENT_DAYS

RECENT = "recent"

# Daily values that are equal when rounded to this many decimal places are treated as ties.
VALUE_DECIMALS = 6


def compute_feature_drift(
    reports_df: DataFrame, weather_df: DataFrame, as_of: date
) -> DataFrame:
    """Compare each feature's test and recent distributions with the train split, per series.

    The national series has a null ``area_id``. ``ks_distance`` is the two-sample Kolmogorov-Smirnov
    statistic. After the reports are aggregated, a single shuffle by area covers all features and
    periods, and each window partition has one row per day.
    """
    period_filters = {
        TEST: train_test_label() == TEST,
        RECENT: in_trailing_days(as_of, RECENT_DAYS),
    }
    is_train = train_test_label() == TRAIN
    cumulative_window = Window.partitionBy("area_id", "feature").orderBy("level")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def empirical_cdf(in_period: Column) -> Column:
        return try_divide(
            count_if(in_period).over(cumulative_window),
            count_if(in_period).over(full_window),
        )

    cdf_diffs = {
        period: F.abs(empirical_cdf(in_period) - empirical_cdf(is_train))
        for period, in_period in period_filters.items()
    }
    summaries = [
        struct(
            lit(period).alias("period"),
            count_if(is_train).alias("train_days"),
            count_if(in_period).alias("period_days"),
            avg(when(is_train, col("value"))).alias("train_mean"),
            avg(when(in_period, col("value"))).alias("period_mean"),
            F.max(period).alias("ks_distance"),
        )
        for period, in_period in period_filters.items()
    ]
    return (
        _unpivot_daily_features(reports_df, weather_df)
        .withColumns(cdf_diffs)
        .groupBy("area_id", "feature")
        .agg(array(*summaries).alias("periods"))
        .select("area_id", "feature", inline("periods"))
        .dropna(subset="ks_distance")
    )


def _unpivot_daily_features(reports_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Return the ``value`` and rounded ``level`` for each series, complete day and ``feature``."""
    area_df = aggregate_daily_kpis(reports_df, DAILY_KPIS, AREA_KEY)
    national_df = aggregate_daily_kpis(reports_df, DAILY_KPIS).withColumn(
        "area_id", lit(None).cast("string")
    )
    # Only the aggregates are shuffled, but partitions must be sized to sort the unpivoted rows.
    estimated_rows = reports_df.count() * len(DAILY_VALUE_COLUMNS)
    daily_df = with_weather(
        repartition_by_key(
            area_df.unionByName(national_df), *AREA_KEY, size=estimated_rows
        ),
        weather_df,
    )
    daily_df = daily_df.withColumns(
        {kpi: KPI_ACCUMULATORS[kpi].mean() for kpi in DAILY_KPIS}
    )

    def build_feature_struct(name: str) -> Column:
        rounded = F.round(
            KPI_ACCUMULATORS[name].exact_mean() if name in KPI_ACCUMULATORS else name,
            VALUE_DECIMALS,
        )
        value = col(name).alias("value")
        level = rounded.cast("double").alias("level")
        return struct(lit(name).alias("feature"), value, level)

    complete_df = daily_df.dropna(subset=list(DAILY_VALUE_COLUMNS))
    return complete_df.select(
        *AREA_DAY_KEY, inline(array(*map(build_feature_struct, DAILY_VALUE_COLUMNS)))
    )

"""Tests for the relational operators, checked against pandas and hand-computed results."""

import random
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, spark_partition_id

from cellgauge.functions.dates import calendar_features, in_trailing_days
from cellgauge.operators.correlation import ColumnPair, correlate
from cellgauge.operators.features import traffic_history_columns
from cellgauge.operators.joins import is_broadcastable, join_dimension, probe_join
from cellgauge.operators.kpis import TRAFFIC, compute_daily_means
from cellgauge.operators.quantiles import exact_quantile
from cellgauge.operators.ranking import rank_all
from cellgauge.operators.series import lag_by_days, moving_average
from cellgauge.operators.weather import roll_up_weather
from cellgauge.sources.schemas import NETWORK_QUALITY, STATION_WEATHER
from cellgauge.sources.tables import cast_decimals
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    make_report,
    collect_sorted_tuples,
)

DAY = date(2026, 2, 24)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, 40), st.none() | st.floats(0, 1e4), min_size=1, max_size=35
    )
)
def test_window_functions_match_pandas_with_gaps_and_nulls(spark, values):
    rows = [
        (DAY + timedelta(days=offset), value)
        for offset, value in sorted(values.items())
    ]
    feature_columns = {
        **traffic_history_columns(),
        **calendar_features(),
        "full": moving_average(TRAFFIC, full=True),
        "prior": moving_average(TRAFFIC, include_current=False),
        "two_days_back": lag_by_days(TRAFFIC, 2),
    }
    daily_df = spark.createDataFrame(rows, f"measure_date date, {TRAFFIC} double")
    actual = daily_df.withColumns(feature_columns).orderBy("measure_date").toPandas()

    series = pd.Series(
        [v for _, v in rows], pd.to_datetime([d for d, _ in rows]), dtype=float
    )
    expected = {
        **{f"traffic_lag_{lag}": series.shift(lag) for lag in (1, 3, 7)},
        "traffic_ma_7": series.rolling(7, min_periods=1).mean(),
        "day_of_week": series.index.dayofweek,
        "month": series.index.month,
        "full": series.rolling(7).mean(),
        "prior": series.shift(1).rolling(7, min_periods=1).mean(),
        "two_days_back": series.shift(2, freq="D").reindex(series.index),
    }
    for name, column in expected.items():
        assert list(actual[name]) == pytest.approx(
            list(column), abs=1e-6, nan_ok=True
        ), name


def test_trailing_days_include_both_bounds_and_exclude_future_dates(spark):
    dates_df = spark.range(-32, 3).withColumn(
        "measure_date", lit(DAY) + col("id").cast("int")
    )
    bounds_df = dates_df.where(in_trailing_days(DAY, 30)).agg(F.min("id"), F.max("id"))
    assert collect_sorted_tuples(bounds_df) == [(-30, 0)]


def test_weather_is_converted_and_rounded_half_away_from_zero(spark):
    station = {
        "station_id": 1,
        "date_valid_std": DAY,
        "received_at": datetime(2026, 3, 1),
    }
    readings = [
        ("JP", 31.1, 212, -40, 0.5, 0.25, 50, 0.1, 10),
        ("JP", 32, None, 32, 0, None, 51, 0, 10),
        ("jp", 99, 99, 99, 99, 99, 99, 99, 99),
    ]
    rows = [
        station | dict(zip(STATION_WEATHER.column_names[2:], values))
        for values in readings
    ]
    weather_df = cast_decimals(roll_up_weather(make_df(spark, STATION_WEATHER, rows)))
    assert collect_sorted_tuples(weather_df) == [
        (DAY, -0.3, 100.0, -40.0, 6.4, 50.5, 0.05, 6.4, 16.1)
    ]


def test_equal_means_are_identical_doubles_regardless_of_row_count(spark):
    rows = [
        make_report("A", day, call_drop_rate=0.1)
        for day in range(1, 13)
        for _ in range(day)
    ]
    means_df = compute_daily_means(
        make_df(spark, NETWORK_QUALITY, rows).repartition(5), ["call_drop_rate"]
    )
    assert collect_sorted_tuples(means_df.select("call_drop_rate").distinct()) == [
        (0.1,)
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    df = spark.range(0, 100, 1, 7).selectExpr(
        "id", "-2 * id AS falling", "0.1d AS flat", "if(id = 3, 1, null) AS lone"
    )
    pairs = [
        ColumnPair("id", other, {"other": other})
        for other in ("falling", "flat", "lone")
    ]
    expected = [("falling", 100, -1.0), ("flat", 100, None), ("lone", 1, None)]
    assert collect_sorted_tuples(correlate(df, pairs)) == expected


def test_ranks_are_consecutive_across_partitions_with_many_ties(spark):
    rng = random.Random(2)
    rows = [(row_id, rng.choice([5, 5, rng.randrange(10)])) for row_id in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = rank_all(
            spark.createDataFrame(rows, "id int, v int"), [desc("v"), "id"], "rank"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_sorted_tuples(ranked_df) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 600
    )


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 50 > 1 THEN string(id) END AS key"
    )
    return spark.range(0, 90_000, 1, 6).selectExpr(key_expr, "id")


def test_large_dimension_join_preserves_rows_and_distributes_hot_key(
    spark, skewed, without_broadcasts
):
    dim_df = spark.range(60_000).selectExpr(
        "if(id = 0, 'hub', string(id)) AS key", "-id AS v"
    )
    spark.conf.set("spark.cellgauge.broadcastBytes", 1_000_000)
    assert not is_broadcastable(dim_df)
    joined_df = join_dimension(skewed, dim_df, "key")
    assert_same_rows(joined_df, skewed.join(dim_df, "key", "left"))
    partitions_df = (
        joined_df.withColumn("task", spark_partition_id())
        .where("key = 'hub'")
        .select("task")
    )
    assert partitions_df.distinct().count() == 6


def test_salted_probe_join_matches_inner_join(spark, skewed, without_broadcasts):
    probes_df = spark.createDataFrame(
        [("hub", 1), ("hub", 2), ("7", 3), (None, 4)], ["key", "n"]
    )
    assert_same_rows(
        probe_join(skewed, probes_df, "key", "id"), skewed.join(probes_df, "key")
    )


@pytest.mark.parametrize("share", [0, 0.4, 0.95, 1])
def test_quantile_is_exact_with_few_bins(spark, share):
    values = pd.Series(
        [0.25] * 300 + [random.Random(n).random() ** 3 for n in range(700)]
    )
    df = spark.createDataFrame(values.to_frame("score"))
    actual = exact_quantile(df, "score", share, bins=8)
    assert actual == pytest.approx(values.quantile(share), 1e-12)


def test_oversized_hot_key_rows_are_salted_instead_of_broadcast(
    spark, without_broadcasts
):
    fact_df = spark.range(90).selectExpr("id", "id % 3 AS key")
    dim_df = spark.range(2).selectExpr("id AS key", "array(repeat('x', 600)) AS texts")
    spark.conf.set("spark.cellgauge.broadcastBytes", 1000)
    joined_df = join_dimension(fact_df, dim_df, "key")
    assert is_broadcastable(
        dim_df.limit(1)
    ) and "BroadcastHashJoin LeftOuter" not in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df, "id", isnull("texts")) == [
        (n, n % 3 == 2) for n in range(90)
    ]

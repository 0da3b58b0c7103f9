"""Tests that task sizes stay bounded as report volume grows and plans avoid extra shuffles."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from cellgauge.operators.current import AREA_DAY_KEY, current_reports
from cellgauge.operators.history import get_keyed_reports
from cellgauge.operators.kpis import KPIS
from cellgauge.operators.ranges import reduce_in_range_partitions
from cellgauge.plans import (
    analyses,
    analyses_sql,
    features,
    features_sql,
    following,
    loading,
    model_ops,
    updates,
)
from cellgauge.session import checkpointed
from cellgauge.sources.schemas import NETWORK_QUALITY, STATION_WEATHER
from cellgauge.sources.tables import BY_MONTH, StoredTable
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    make_report,
    run_sql,
    write_tables,
)

DAYS = [date(2024, 11, 1) + timedelta(n) for n in range(100)]
REPORTS = [
    make_report(f"A{n % 30}", DAYS[n // 30], **dict.fromkeys(KPIS, n % 97))
    for n in range(3000)
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Lower the target rows per task so that the test reports span 30 tasks."""
    spark.conf.set("spark.cellgauge.taskRows", 100)
    yield
    spark.conf.unset("spark.cellgauge.taskRows")


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    station = {"station_id": 1, "country": "JP", "received_at": datetime(2026, 1, 1)}
    weather_rows = [
        dict.fromkeys(STATION_WEATHER.column_names, n % 13)
        | station
        | {"date_valid_std": day}
        for n, day in enumerate(DAYS)
    ]
    tables = {"network_quality": REPORTS, "station_weather": weather_rows}
    return write_tables(tmp_path_factory.mktemp("reports"), tables)


@pytest.fixture
def monthly_writes(monkeypatch):
    """Capture the output path and physical plan of each month-partitioned write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **options):
        if "part" in writer._df.columns:
            plans.append((args[0], get_physical_plan(writer._df)))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def get_shuffles(plan):
    """Return (partitioning type, has 30+ partitions) for each report shuffle, from the scan up."""
    matches = re.findall(r"Arguments: (range|hash)partitioning\((.*), (\d+)\), ", plan)
    return [
        (kind, int(num_partitions) >= 30)
        for kind, key, num_partitions in matches
        if re.search("area_|part", key)
    ]


def test_hot_key_is_reduced_without_partition_skew(spark):
    duplicates = [make_report("A7", DAYS[50], n, late_days=n % 9) for n in range(2000)]
    reports_df = make_df(spark, NETWORK_QUALITY, REPORTS + duplicates)
    reducer_inputs = []

    def deduplicate_spy(df):
        reducer_inputs.append(df)
        return current_reports(df)

    assert_same_rows(
        reduce_in_range_partitions(reports_df, AREA_DAY_KEY, deduplicate_spy),
        current_reports(reports_df),
    )
    partition_sizes = [
        size
        for _, size in reducer_inputs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(REPORTS) - 1 and max(partition_sizes) < 200


def test_upsert_shuffles_once_and_read_shuffles_only_affected_months(
    spark, data, tmp_path, monthly_writes, without_broadcasts
):
    history_df = spark.read.parquet(f"{data}/network_quality.parquet")
    late_reports = [
        make_report(f"A{n}", DAYS[70], 500, late_days=n % 3) for n in range(40)
    ]
    table = get_keyed_reports(StoredTable(spark, str(tmp_path))).create(
        history_df.schema, BY_MONTH
    )
    table.upsert(history_df)
    table.upsert(make_df(spark, NETWORK_QUALITY, late_reports))
    assert [get_shuffles(plan) for _, plan in monthly_writes] == [[("range", True)]]
    current_df = table.read()
    assert len(
        get_shuffles(get_physical_plan(current_df))
    ) == 1 and "Join" not in get_physical_plan(current_df)
    assert_same_rows(
        current_df,
        current_reports(make_df(spark, NETWORK_QUALITY, REPORTS + late_reports)),
    )


def test_large_feature_batch_is_aggregated_and_updated_in_small_tasks(
    spark, data, tmp_path, monkeypatch, monthly_writes
):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(
        "cellgauge.streaming.area_features.checkpointed", checkpoint_spy
    )
    make_df(spark, NETWORK_QUALITY, REPORTS).write.parquet(f"{tmp_path}/feed")
    result_df = following.follow_area_features(
        spark, f"{tmp_path}/feed", f"{tmp_path}/output"
    )
    assert get_shuffles(plans[0]) == [("range", True)] and get_shuffles(plans[-1]) == [
        ("hash", True)
    ]
    assert [get_shuffles(plan) for _, plan in monthly_writes] == [[("range", True)]]
    expected = run_sql(data, features_sql.AREA_TRAFFIC_WINDOWS)
    assert_same_rows(result_df, expected.select(result_df.columns))


def test_feature_drift_scales_partitions_to_sort_eight_values_per_day(spark, data):
    drift_df = model_ops.feature_drift(spark, data)
    assert re.search(
        r"hashpartitioning\(area_id#\d+, 240\)", get_physical_plan(drift_df)
    )
    assert get_shuffles(get_physical_plan(drift_df)) == [
        ("range", True),
        ("hash", True),
    ]
    assert_same_rows(drift_df, run_sql(data, features_sql.FEATURE_DRIFT))


def test_area_weather_correlations_are_computed_in_small_tasks(spark, data):
    correlations_df = analyses.area_weather_correlations(spark, data)
    assert get_shuffles(get_physical_plan(correlations_df)) == [
        ("range", True),
        ("hash", True),
    ]
    assert_same_rows(
        correlations_df, run_sql(data, analyses_sql.AREA_WEATHER_CORRELATIONS)
    )


@pytest.mark.parametrize(
    "job", [loading.merge_quality_delivery, updates.run_daily_update]
)
def test_initial_history_load_runs_in_small_tasks(
    spark, data, tmp_path, monthly_writes, job
):
    job(spark, data, str(tmp_path))
    history_table = StoredTable(spark, f"{tmp_path}/quality_history")
    first_plan, *_ = (
        plan for path, plan in monthly_writes if "quality_history" in path
    )
    assert get_shuffles(first_plan) == [("range", True)]
    assert_same_rows(history_table.read(), make_df(spark, NETWORK_QUALITY, REPORTS))


def test_area_latest_days_uses_small_range_partitions(spark, data):
    latest_df = features.area_latest_days(spark, data)
    assert get_shuffles(get_physical_plan(latest_df))[0] == ("range", True)
    assert "rangepartitioning(area_id" in get_physical_plan(latest_df)
    assert_same_rows(latest_df, run_sql(data, features_sql.AREA_LATEST_DAYS))

"""Tests for stored tables, upserts and the shared working directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import assert_true, col, lit

from cellgauge.operators import merge
from cellgauge.operators.current import get_latest_per_key
from cellgauge.operators.merge import KeyedTable, merge_into
from cellgauge.plans.analyses import season_impact
from cellgauge.session import (
    PARTITIONS_SETTING,
    build_session,
    new_folder,
    get_shared_folder,
    run_concurrently,
    with_shuffle_partitions,
)
from cellgauge.sources.tables import BY_MONTH, StoredTable
from cellgauge.sources.versions import Versions
from tests.support import assert_same_rows, collect_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2026, month, 5) for month in (1, 2, 3))


def days(spark, *rows):
    return spark.createDataFrame(rows, "measure_date date, value int")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_after_table_is_replaced(spark, table):
    before_df = table.replace(days(spark, (JANUARY, 1))).read()
    after_df = table.replace(spark.range(2)).read()
    assert collect_sorted_tuples(before_df) == [(JANUARY, 1)]
    assert collect_sorted_tuples(after_df) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2), notes={"batch": 1})
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df, {"batch": 2})
    assert table.read().count() == 2 and table.notes() == {"batch": 1}


def test_commit_based_on_stale_version_is_rejected(spark, tmp_path):
    version_store = Versions(spark, str(tmp_path))
    for value in range(11):
        version_store.publish({"value": value})
    base_version = version_store.current()
    version_store.publish({**base_version, "value": "first writer"})
    with pytest.raises(FileExistsError):
        version_store.publish({**base_version, "value": "second writer"})
    assert (base_version["value"], version_store.current()["value"]) == (
        10,
        "first writer",
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.replace(days(spark, (JANUARY, 1), (FEBRUARY, 2)), BY_MONTH)
    january_dirs = table.folders(["2026-01-01"])
    february_dirs = table.folders(["2026-02-01"])
    merge_report_df = merge_into(
        table, days(spark, (FEBRUARY, None), (MARCH, 3)), ["measure_date"]
    )
    assert collect_sorted_tuples(table.read()) == [
        (JANUARY, 1),
        (FEBRUARY, None),
        (MARCH, 3),
    ]
    assert collect_sorted_tuples(
        merge_report_df, "measure_date", "previous.value", "action"
    ) == [
        (JANUARY, 1, "kept"),
        (FEBRUARY, 2, "updated"),
        (MARCH, None, "inserted"),
    ]
    assert table.folders(["2026-01-01"]) == january_dirs
    assert table.folders(["2026-02-01"]) != february_dirs


def test_reads_inputs_from_catalog(spark, awkward_data):
    reports_df = spark.read.parquet(f"{awkward_data}/network_quality.parquet")
    reordered_df = reports_df.select(
        lit(1).alias("extra"), *reversed(reports_df.columns)
    )
    reordered_df.createOrReplaceGlobalTempView("network_quality")
    result_df = season_impact(spark, "catalog:global_temp")
    assert_same_rows(result_df, season_impact(spark, awkward_data))


def test_working_dirs_are_unique_and_under_shared_dir(spark):
    assert new_folder(spark, "job").startswith(get_shared_folder(spark))
    assert new_folder(spark, "job") != new_folder(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_with_shuffle_partitions_inherits_config_without_mutating_parent(
    spark, without_broadcasts
):
    child_session = with_shuffle_partitions(spark, 3)
    assert child_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert [
        session.conf.get(PARTITIONS_SETTING) for session in (child_session, spark)
    ] == ["3", "8"]
    assert build_session() is spark
    assert SparkSession.getActiveSession().conf.get(PARTITIONS_SETTING) == "8"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_keyed_table_buffers_small_batches_and_compacts_large_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_RECENT_FOLDERS", 2)
    base_table = StoredTable(spark, str(tmp_path))
    table = KeyedTable(
        base_table, ["id"], lambda df: get_latest_per_key(df, ["id"], ["version"])
    )
    expected, recent_dir_counts = {}, []
    for num_keys, version in [(40, 5), (3, 6), (2, 1), (1, 7), (9, 6)]:
        batch_df = spark.range(num_keys).withColumn("version", lit(version))
        table.create(batch_df.schema).upsert(batch_df)
        expected |= {key: max(version, expected.get(key, 0)) for key in range(num_keys)}
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        recent_dir_counts.append(len(table.recent.folders()))
    assert recent_dir_counts == [0, 1, 2, 1, 0]

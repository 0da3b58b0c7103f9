"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import os
import random
import uuid
from datetime import date, datetime, timedelta
from fractions import Fraction
from math import floor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellgauge.ml.isolation_forest import AnomalyModel
from cellgauge.ml.registry import ModelRegistry
from cellgauge.ml.trees import Trees
from cellgauge.operators.current import current_reports
from cellgauge.operators.features import ANOMALY_FEATURES, DAILY_KPIS
from cellgauge.plans import features, following, loading, searching
from cellgauge.plans.following_sql import REGIONAL_DAYS
from cellgauge.plans.inputs import Inputs
from cellgauge.sources.loader import LoadTarget
from cellgauge.sources.schemas import AREA_PROFILES, NETWORK_QUALITY, STATION_WEATHER
from cellgauge.sources.tables import StoredTable, cast_decimals
from cellgauge.sources.versions import Versions
from cellgauge.streaming.sinks import build_batch_metadata, is_batch_applied
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_report,
    make_revision,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


class StreamHarness:
    """Test harness that writes files to a landing directory and runs a streaming job on it."""

    def __init__(self, spark, folder, job):
        self.spark, self.job = spark, job
        self.folder = folder / "feed"
        self.output_dir = str(folder / "output")
        self.folder.mkdir()

    def land(self, table, rows):
        pq.write_table(
            make_arrow_table(table, rows), self.folder / f"{uuid.uuid4()}.parquet"
        )
        return self

    def catch_up(self):
        return self.job(self.spark, str(self.folder), self.output_dir)

    def crash_after_storing(self, table_name):
        """Fail the job after it writes a batch but before Spark commits it to the checkpoint."""
        original_publish = Versions.publish

        def publish_then_fail(version_store, record):
            original_publish(version_store, record)
            if version_store.root == f"{self.output_dir}/{table_name}":
                raise ConnectionError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Versions, "publish", publish_then_fail)
            self.catch_up()


def regional_kpis(spark, data_dir):
    return spark.createDataFrame(run_sql(data_dir, REGIONAL_DAYS))


def keyed_reports(spark, data_dir):
    return cast_decimals(current_reports(Inputs(spark, data_dir).reports()))


STREAMS = {
    "daily_weather": (
        following.follow_weather,
        STATION_WEATHER,
        features.daily_weather,
    ),
    "regional_kpis": (following.follow_regional_kpis, NETWORK_QUALITY, regional_kpis),
    "quality_history": (following.follow_reports, NETWORK_QUALITY, keyed_reports),
    "area_features": (
        following.follow_area_features,
        NETWORK_QUALITY,
        features.area_traffic_windows,
    ),
    "search_corpus": (
        following.follow_profiles,
        AREA_PROFILES,
        searching.build_search_index,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_crash(spark, awkward_data, tmp_path, name):
    stream_job, source, batch_job = STREAMS[name]
    rows = generate_edge_case_tables()[source.name]
    random.Random(4).shuffle(rows)
    harness = StreamHarness(spark, tmp_path, stream_job)
    harness.land(source, rows[::3]).catch_up()
    harness.land(source, rows[1::3]).crash_after_storing(name)
    result_df = harness.land(source, rows[2::3]).catch_up().drop("revision_id")
    assert_same_rows(
        result_df, batch_job(spark, awkward_data).select(result_df.columns)
    )


@pytest.mark.parametrize(
    "name, rows_per_row",
    [("quality_history", 1), ("search_corpus", 1), ("area_features", 9)],
)
def test_small_batch_writes_only_affected_rows(spark, tmp_path, name, rows_per_row):
    stream_job, source, batch_job = STREAMS[name]
    sampled_ids = random.Random(5).sample(range(6000), 50)
    if source is AREA_PROFILES:
        history = [make_revision(10_000 + n, f"A{n}", "old") for n in range(6000)]
        batch = [
            make_revision(n + n % 2 * 20_000, f"A{n}", "new", is_deleted=n % 3 < 1)
            for n in sampled_ids
        ]
    else:
        history = [make_report(f"A{n % 50}", n // 50, n % 97) for n in range(6000)]
        batch = [
            make_report(f"A{n % 51}", n // 50, 500, late_days=n % 3)
            for n in sampled_ids
        ]
    harness = StreamHarness(spark, tmp_path, stream_job)

    def count_rows_written():
        return sum(
            pq.read_metadata(f).num_rows
            for f in Path(harness.output_dir).rglob("*.parquet")
        )

    harness.land(source, history).catch_up()
    initial_row_count = count_rows_written()
    harness.land(source, batch).crash_after_storing(f"{name}/recent")
    result_df = harness.catch_up().drop("revision_id")
    # The batch is processed twice: once before the crash and again on restart.
    assert count_rows_written() - initial_row_count <= 2 * rows_per_row * len(batch)
    full_data_dir = write_tables(tmp_path / "all", {source.name: history + batch})
    assert_same_rows(
        result_df, batch_job(spark, full_data_dir).select(result_df.columns)
    )


def test_unit_converted_means_round_half_up_in_batch_and_stream(spark, tmp_path):
    # Averaged over 127 stations, each of these totals in inches converts to exactly x.x5 mm.
    totals_inches = {
        date(2025, 1, 1) + timedelta(n): Fraction(2 * n + 1, 4) for n in range(100)
    }
    station = {"country": "JP", "received_at": datetime(2026, 1, 1)}
    rows = [
        {
            **station,
            "station_id": n,
            "date_valid_std": day,
            "tot_precipitation_in": precipitation,
        }
        for day, total in totals_inches.items()
        for n, precipitation in enumerate([float(total), *[0] * 126])
    ]
    expected_tenths_mm = {
        day: floor(total * 254 / 127 + Fraction(1, 2))
        for day, total in totals_inches.items()
    }
    harness = StreamHarness(spark, tmp_path, following.follow_weather)
    stream_result_df = harness.land(STATION_WEATHER, rows).catch_up()
    data_dir = write_tables(tmp_path / "all", {"station_weather": rows})
    for weather_df in (stream_result_df, features.daily_weather(spark, data_dir)):
        actual = dict(collect_sorted_tuples(weather_df, "weather_date", "avg_rainfall"))
        assert actual == {
            day: tenths / 10 for day, tenths in expected_tenths_mm.items()
        }


def test_is_batch_applied_raises_after_checkpoint_loss(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(
        spark.range(1), notes=build_batch_metadata(5)
    )
    assert is_batch_applied(table, 5) and not is_batch_applied(table, 6)
    with pytest.raises(RuntimeError, match="holds batch 5"):
        is_batch_applied(table, 0)


def test_late_report_updates_windows_across_gaps_and_skips_unaffected_partitions(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, following.follow_area_features)
    sparse_dates = [
        date(2025, month, day)
        for month in (1, 2, 4, 6, 8, 10, 12)
        for day in (3, 9, 17, 28)
    ]
    harness.land(
        NETWORK_QUALITY,
        [make_report("A", day, n) for n, day in enumerate(sparse_dates)],
    ).catch_up()
    table = StoredTable(spark, f"{harness.output_dir}/area_features")
    unaffected_partitions = ["2025-01-01", "2025-12-01"]
    original_dirs = table.folders(unaffected_partitions)

    result_df = harness.land(
        NETWORK_QUALITY, [make_report("A", date(2025, 6, 1), 700)]
    ).catch_up()
    traffic = [*range(12), 700, *range(12, 28)]
    rows = result_df.orderBy("measure_date").collect()
    assert [row.traffic_lag_7 for row in rows] == [None] * 7 + traffic[:-7]
    moving_averages = [
        sum(traffic[end - 7 : end]) / 7 for end in range(7, len(traffic) + 1)
    ]
    assert [row.traffic_ma_7 for row in rows[6:]] == pytest.approx(moving_averages)
    assert table.folders(unaffected_partitions) == original_dirs


def test_files_are_loaded_exactly_once_despite_late_arrival_and_crash(
    spark, awkward_data, tmp_path
):
    pending_files = {}
    for line in generate_edge_case_tables()["stage_lines"]:
        pending_files[line["file_path"]] = (
            pending_files.get(line["file_path"], "") + line["line_text"] + "\n"
        )
    harness = StreamHarness(spark, tmp_path, following.follow_delivery)

    def write_files(*paths):
        for path in paths:
            (harness.folder / path).parent.mkdir(parents=True, exist_ok=True)
            (harness.folder / path).write_bytes(pending_files.pop(path).encode())

    write_files("csv/network_quality.csv")
    harness.catch_up()
    write_files("csv/network_quality 100%+.csv")
    harness.crash_after_storing("network_quality")
    write_files(*pending_files)
    os.utime(harness.folder / "csv/network_quality_late.csv", (1e9, 1e9))
    assert harness.catch_up().count() == 4

    target = LoadTarget(spark, harness.output_dir, NETWORK_QUALITY)
    loaded_df = cast_decimals(target.rows().select(NETWORK_QUALITY.column_names))
    assert_same_rows(loaded_df, loading.load_network_quality(spark, awkward_data))
    rejects_df = loading.load_rejects(spark, awkward_data).where(
        "table_name = 'NETWORK_QUALITY'"
    )
    assert_same_rows(target.rejects(), rejects_df)


def test_late_reports_create_update_and_retract_alerts(spark, sample_data, tmp_path):
    harness = StreamHarness(spark, tmp_path, following.follow_alerts)
    features.daily_weather(spark, sample_data, harness.output_dir)
    # Build a single-split forest that flags days with a call-drop rate above 1.
    trees = Trees.unsplit(1, 1)
    trees.threshold[0, 0], trees.leaf[0] = 1, [2, 0]
    model = AnomalyModel(ANOMALY_FEATURES, trees, threshold=0.5)
    ModelRegistry(spark, f"{harness.output_dir}/models").replace(
        "nq_anomaly", "v1", model, "test", {}
    )
    day1, day2, day3 = (date(2025, 3, day) for day in (3, 4, 5))

    def ingest_and_collect_alerts(*drop_rates):
        default_kpis = dict.fromkeys(DAILY_KPIS, 1)
        rows = [
            make_report("A", day) | default_kpis | {"call_drop_rate": rate}
            for day, rate in drop_rates
        ]
        alerts_df = harness.land(NETWORK_QUALITY, rows).catch_up()
        return collect_sorted_tuples(
            alerts_df, "measure_date", "report_count", "call_drop_rate"
        )

    training_report = (date(2024, 3, 3), 9)
    no_weather_report = (date(2030, 1, 1), 9)
    initial_alerts = ingest_and_collect_alerts(
        (day1, 2), (day2, 2), (day3, 0), training_report, no_weather_report
    )
    assert initial_alerts == [(day1, 1, 2), (day2, 1, 2)]
    assert ingest_and_collect_alerts((day1, 0), (day3, 6)) == [
        (day2, 1, 2),
        (day3, 2, 3),
    ]
    assert ingest_and_collect_alerts((day2, 4)) == [(day2, 2, 3), (day3, 2, 3)]

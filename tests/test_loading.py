"""Tests for CSV parsing, file loading, quarantining invalid lines, and merging deliveries."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, get_json_object, lit, spark_partition_id, year

from cellgauge.functions.csv import split_fields
from cellgauge.plans import following, loading, metrics
from cellgauge.plans.loading_sql import CHECKED_LINES
from cellgauge.sources.delivery import FolderDelivery
from cellgauge.sources.loader import parse_and_validate_lines
from cellgauge.sources.schemas import EQUIPMENT_STATUS, STAGE_LINES
from cellgauge.sources.tables import StoredTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted_tuples

# Synthetic equipment lines, mostly invalid, mapped to the expected reject reason (None if valid).
LINES = {
    "2026-03-03,A,name,region,1,2.5,3.5,正常": None,
    '"2026-03-03","A","a,""b""",NULL,"",,"NULL",null\r': None,
    '2024-02-29, A ,say "hi",,-0.5,0.05,9999.94,': None,
    f"2026-03-03,{'𠮷' * 20},,,,,,": None,
    '2026-03-03,A,"open,region,1,2,3,x': "malformed",
    '2026-03-03,A,"a" ,region,1,2,3,x': "malformed",
    "2026-03-03,A,name,region,1,2,3": "malformed",
    "2026-03-03,A,name,region,1,2,3,x,": "malformed",
    " ": "malformed",
    '2026-02-30,"",name,region,x,2,3,x': "missing_required",
    f"2026-02-30,{'A' * 21},name,region,1,2,3,x": "bad_date",
    "2026,A,name,region,1,2,3,x": "bad_date",
    "0000-01-01,A,name,region,1,2,3,x": "bad_date",
    f"2026-03-03,{'A' * 21},name,region,x,2,3,x": "too_long",
    '2026-03-03,A,name,region,"1,2",2,3,x': "bad_number",
    "2026-03-03,A,name,region,１,2,3,x": "bad_number",
    "2026-03-03,A,name,region,1,2,9999.95,x": "bad_number",
}


@pytest.fixture(scope="module")
def checked(spark):
    staged_rows = [
        {
            "file_path": "f.csv",
            "line_no": n,
            "line_text": text,
            "landed_at": datetime(2026, 3, 4),
        }
        for n, text in enumerate(["header", *LINES, "", "\r"], start=1)
    ]
    lines_df = make_df(spark, STAGE_LINES, staged_rows)
    return (
        parse_and_validate_lines(lines_df, EQUIPMENT_STATUS)
        .orderBy("line_no")
        .collect()
    )


@pytest.fixture(scope="module")
def delivery_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("a delivery 納品")
    for line in generate_edge_case_tables()["stage_lines"]:
        path = folder / line["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as file:
            file.write(line["line_text"].encode() + b"\n")
    return str(folder)


def test_assigns_first_matching_reject_reason(checked):
    assert [line.reason for line in checked] == list(LINES.values())


def test_fields_are_unquoted_and_rounded_but_not_trimmed(checked):
    assert checked[1][:8] == (
        date(2026, 3, 3),
        "A",
        'a,"b"',
        None,
        None,
        None,
        None,
        "null",
    )
    numbers = (Decimal("-1"), Decimal("0.1"), Decimal("9999.9"))
    assert checked[2][:8] == (
        date(2024, 2, 29),
        " A ",
        'say "hi"',
        None,
        *numbers,
        None,
    )


def reference_parse_fields(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state != "quoted" and char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices('"",,a𠮷\r', k=rng.randrange(9))) for _ in range(3000)]
    lines += ['"' + 'a""' * 100_000 + '",b', '"' + "a," * 100_000]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in df.select("line", split_fields(col("line"))).collect():
        assert fields == reference_parse_fields(line)


@pytest.mark.parametrize(
    "job", [loading.load_all_tables, loading.load_rejects, loading.load_network_quality]
)
def test_load_from_files_matches_staged_lines(
    spark, awkward_data, delivery_folder, job
):
    assert_same_rows(job(spark, delivery_folder), job(spark, awkward_data))


def test_manifest_from_files_matches_staged_lines(spark, awkward_data, delivery_folder):
    manifests = [
        loading.stage_manifest(spark, path) for path in (delivery_folder, awkward_data)
    ]
    assert_same_rows(*[manifest.drop("landed_date") for manifest in manifests])


def test_file_pattern_is_configurable(spark, delivery_folder):
    matched_df = loading.stage_manifest(
        spark, delivery_folder, r"master\.CSV$"
    ).dropna()
    assert collect_sorted_tuples(matched_df, "file_path", "table_name") == [
        ("csv/area_master.CSV", "AREA_MASTER")
    ]


def test_non_utf8_line_is_quarantined(spark, tmp_path):
    lines = [b"header", "A,港,,".encode("shift_jis"), "B,港,,".encode()]
    (tmp_path / "area_master.csv").write_bytes(b"\r\n".join(lines))
    assert collect_sorted_tuples(loading.load_area_master(spark, str(tmp_path))) == [
        ("B", "港", None, None)
    ]
    rejects = loading.load_rejects(spark, str(tmp_path)).toArrow().to_pylist()
    assert [(line["line_no"], line["reason"]) for line in rejects] == [(2, "malformed")]


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 5001))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        delivery = FolderDelivery(spark, f"file://{tmp_path}/")
        rows = (
            delivery.lines(lit(True)).withColumn("task", spark_partition_id()).collect()
        )
        assert collect_sorted_tuples(delivery.record_counts(lit(True))) == [
            ("a.csv", 4999),
            ("b.csv", 4999),
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 10_000 and len({row.task for row in rows}) > 10
    assert all(row.line_no == int(row.line_text) for row in rows)


def test_load_is_idempotent_and_readable_downstream(spark, awkward_data, tmp_path):
    first_load = loading.load_all_tables(spark, awkward_data, str(tmp_path)).collect()
    assert (
        loading.load_all_tables(spark, awkward_data, str(tmp_path)).collect()
        == first_load
    )
    assert all(
        row.row_count + row.rejected_count == row.line_count for row in first_load
    )
    metrics_df = metrics.query_metrics(
        spark, str(tmp_path), ["total_traffic"], count_as="reports"
    )
    assert metrics_df.first().reports == first_load[-1].row_count


def test_previews_show_first_ten_valid_lines_per_table(spark, awkward_data):
    expected_sql = f"""
        WITH {CHECKED_LINES}
        SELECT table_name, file_path, line_no, f[if(table_name = 'AREA_MASTER', 1, 2)] AS area_id
        FROM checked WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY file_path, line_no) <= 10
    """
    previews_df = loading.load_previews(spark, awkward_data)
    actual_df = previews_df.withColumn(
        "area_id", get_json_object("row_json", "$.area_id")
    )
    assert_same_rows(actual_df.drop("row_json"), run_sql(awkward_data, expected_sql))


def test_no_lines_are_lost_when_parallelism_changes_during_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 60_001))
    )
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    open_cost_key = "spark.sql.files.openCostInBytes"
    try:
        spark.conf.set(open_cost_key, 1)
        spark.conf.set(parallelism_key, 4)
        lines_df = FolderDelivery(spark, str(tmp_path)).lines(lit(True))
        spark.conf.set(parallelism_key, 6)
        assert lines_df.where("line_no = bigint(line_text)").count() == 60_000
    finally:
        spark.conf.unset(parallelism_key)
        spark.conf.unset(open_cost_key)


def test_manifest_lists_empty_files_and_files_without_trailing_newline(spark, tmp_path):
    (tmp_path / "area_master.csv").write_text("")
    (tmp_path / ".メモ 1%").write_text("one\ntwo")
    arrival_rows = [("area_master.csv", datetime(2020, 1, 2))]
    arrivals_df = spark.createDataFrame(
        arrival_rows, "file_path string, landed_at timestamp_ntz"
    )
    manifest_df = loading.stage_manifest(spark, str(tmp_path), arrivals=arrivals_df)
    file_stats = collect_sorted_tuples(
        manifest_df,
        "file_path",
        "line_count",
        "size_bytes",
        year("landed_date") == 2020,
    )
    assert file_stats == [(".メモ 1%", 2, 7, False), ("area_master.csv", 0, 0, True)]


@pytest.mark.parametrize(
    "job, table",
    [
        (loading.merge_quality_delivery, "quality_history"),
        (loading.merge_equipment_snapshot, "current_equipment"),
    ],
)
def test_merge_is_idempotent(spark, awkward_data, tmp_path, job, table):
    merged_df = job(spark, awkward_data, str(tmp_path))
    target_table = StoredTable(spark, f"{tmp_path}/{table}")
    before_df = target_table.read()
    rerun_df = job(spark, awkward_data, str(tmp_path))
    assert_same_rows(target_table.read(), before_df)
    assert before_df.count() == merged_df.count()
    assert rerun_df.where("action = 'inserted'").isEmpty()


def test_parts_arriving_separately_are_loaded_as_one_file(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    line = "2026-03-03,A,name,region,1,1,1,1,1,1,1\n"
    feed_dir.mkdir()
    for suffix, content in ((".from-line-3", line * 2), ("", f"header\n{line}")):
        (feed_dir / f"network_quality.csv{suffix}").write_text(content)
        files_df = following.follow_delivery(spark, str(feed_dir), f"{tmp_path}/out")
    counts = collect_sorted_tuples(
        files_df, "file_path", "loaded_rows", "rejected_rows"
    )
    assert counts == [("network_quality.csv", 3, 0)]

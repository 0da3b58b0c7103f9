"""Tests for the semantic model and metric queries."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from cellgauge.metrics.model import (
    AmbiguousName,
    Dimension,
    Fact,
    Metric,
    ModelError,
    SemanticModel,
    Table,
    UnknownName,
)
from cellgauge.metrics.network import EQUIPMENT, QUALITY, build_network_model
from cellgauge.plans.inputs import Inputs
from cellgauge.plans.metrics import define_semantic_model, query_metrics
from cellgauge.sources.tables import StoredTable
from tests.support import (
    get_physical_plan,
    make_report,
    collect_sorted_tuples,
    write_tables,
)

MODEL = build_network_model()


@pytest.fixture(scope="module")
def star(tmp_path_factory):
    """Write a small star schema and return its directory.

    Area A has three reports, B has one, X has no equipment, and IDLE has no reports.
    """
    reports = [
        make_report("A", 0, 1, region_name="north"),
        make_report("A", 0, 2, region_name="north"),
        make_report("A", 1, 4, region_name="north"),
        make_report("B", 1, 8, region_name=None),
        make_report("X", 2, 16, region_name="south"),
    ]
    equipment = [
        {
            "snapshot_date": date(2026, 2, 24),
            "area_id": area_id,
            "region_name": "north",
            "base_station_count": station_count,
            "equipment_status": status,
        }
        for area_id, station_count, status in [
            ("A", 1, "正常"),
            ("B", 10, "注意"),
            ("IDLE", 100, "注意"),
        ]
    ]
    weather = [
        {
            "station_id": 1,
            "date_valid_std": date(2026, 1, day),
            "country": "JP",
            "tot_snowfall_in": inches,
            "received_at": datetime(2026, 2, 1),
        }
        for day, inches in [(1, 10), (2, 100)]
    ]
    tables = {QUALITY: reports, EQUIPMENT: equipment, "station_weather": weather}
    return write_tables(tmp_path_factory.mktemp("star"), tables)


@pytest.fixture(scope="module")
def view(spark, star):
    return Inputs(spark, star).metrics()


def test_parent_rows_are_counted_once_per_group(view):
    metrics = ["total_traffic", "total_base_stations", "period_total_snowfall"]
    assert collect_sorted_tuples(view.query(metrics, [f"{QUALITY}.region_name"])) == [
        (None, 8.0, 10, 2540.0),
        ("north", 7.0, 1, 2794.0),
        ("south", 16.0, None, None),
    ]


def test_unmatched_parent_rows_are_counted_unless_query_joins_through_reports(view):
    assert collect_sorted_tuples(
        view.query(["total_traffic", "total_base_stations"])
    ) == [(31.0, 111)]
    assert collect_sorted_tuples(
        view.query(["total_base_stations"], ["measure_year"])
    ) == [(2026, 11)]


def test_grouping_across_parent_tables_joins_through_reports(view):
    snowfall_df = view.query(["period_total_snowfall"], ["equipment_status"])
    assert collect_sorted_tuples(snowfall_df) == [
        (None, None),
        ("正常", 2794.0),
        ("注意", 2540.0),
    ]


def test_filters_accept_scalars_lists_dataframes_and_predicates(spark, view):
    def query_traffic(**filters):
        return view.query(["total_traffic"], where=filters).first()[0]

    assert query_traffic(region_name=None) == 8
    assert query_traffic(equipment_status="正常") == 7
    assert query_traffic(area_id=["B", "X"]) == 24
    assert (
        query_traffic(area_id=spark.createDataFrame([("A",), ("A",)], "id string")) == 7
    )
    assert query_traffic(total_snowfall_fact=lambda snowfall: snowfall > 1000) == 12


def test_same_named_dimensions_are_prefixed_with_table_name(view):
    result_df = view.query(["total_traffic"], ["通信品質.地方", "設備.地方"])
    assert result_df.columns[:2] == [
        "network_quality_region_name",
        "equipment_status_region_name",
    ]


def test_query_scans_only_required_tables(view):
    plan = get_physical_plan(view.query(["avg_load"], ["region_name"]))
    assert (
        "network_quality.parquet" not in plan and "station_weather.parquet" not in plan
    )


@pytest.mark.parametrize("kind", [Table, Dimension, Metric])
def test_synonyms_resolve_to_their_definitions(kind):
    for definition in MODEL.all(kind):
        for name in (definition.name.upper(), *definition.synonyms):
            assert MODEL.find(kind, name, prefer=[definition.table]) == definition


def test_rejects_unknown_and_ambiguous_names(view):
    with pytest.raises(UnknownName):
        view.query(["no_such_metric"])
    with pytest.raises(AmbiguousName) as exc_info:
        view.query(["total_traffic", "avg_load"], ["地方"])
    assert exc_info.value.candidates == [
        f"{QUALITY}.region_name",
        f"{EQUIPMENT}.region_name",
    ]


@pytest.mark.parametrize(
    "change",
    [{}, {"name": "new", "fact": "missing"}, {"name": "new", "aggregation": "median"}],
)
def test_rejects_invalid_metric_definition(change):
    with pytest.raises(ModelError):
        SemanticModel(
            [*MODEL.definitions, replace(MODEL.find(Metric, "avg_load"), **change)]
        )


@pytest.mark.parametrize("expression", ["no_such_column", "area_name"])
def test_rejects_unresolved_or_non_numeric_fact(spark, star, expression):
    fact = Fact(table=QUALITY, name="new_fact", expression=expression, comment="broken")
    with pytest.raises(ModelError):
        Inputs(spark, star).metrics(SemanticModel([*MODEL.definitions, fact])).check()


def test_model_is_listed_and_round_trips_through_storage(spark, star, tmp_path):
    definitions_df = define_semantic_model(spark, star, str(tmp_path))
    expected_counts = {
        "table": 3,
        "relationship": 2,
        "fact": 18,
        "dimension": 14,
        "metric": 19,
    }
    assert (
        dict(
            definitions_df.where("definition <> ''")
            .groupBy("object_kind")
            .count()
            .collect()
        )
        == expected_counts
    )
    assert definitions_df.where(
        "(object_kind = 'metric') = (aggregation IS NULL)"
    ).isEmpty()
    stored_df = StoredTable(spark, f"{tmp_path}/semantic_model").read()
    assert SemanticModel.from_frame(stored_df).definitions == MODEL.definitions
    assert collect_sorted_tuples(
        query_metrics(spark, star, ["総通信量"], model_dir=str(tmp_path))
    ) == [(31,)]
    non_null_counts = dict(stored_df.select("name", "filled_rows").collect())
    assert (non_null_counts["traffic_fact"], non_null_counts["latency_fact"]) == (5, 0)

"""Jobs that define the semantic model and run predefined metric queries against it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, concat, concat_ws, lit

from cellgauge.metrics.model import Fact, Metric, SemanticModel
from cellgauge.metrics.network import EQUIPMENT, QUALITY, WEATHER, build_network_model
from cellgauge.plans.inputs import Inputs
from cellgauge.session import output_path
from cellgauge.sources.tables import StoredTable, cast_decimals


def define_semantic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the semantic model against the input tables, save it and list its objects.

    The stored table also includes ``filled_rows``, the non-null count for each fact and dimension.
    """
    view = Inputs(spark, data_dir).metrics()
    validated_df = view.model.to_frame(spark).join(
        view.check(), ["table", "name"], "left"
    )
    model_table = _get_semantic_model_table(spark, output_dir).replace(validated_df)
    key = concat(lit("("), array_join("key", ", "), lit(")"))
    formula = coalesce(
        "expression",
        concat("aggregation", lit("("), "fact", lit(")")),
        concat(key, lit(" points at "), "parent"),
        concat(lit("keyed by "), key),
    )
    return model_table.read().select(
        col("kind").alias("object_kind"),
        col("table").alias("table_name"),
        col("name").alias("object_name"),
        "aggregation",
        concat_ws(": ", "comment", formula).alias("definition"),
    )


def star_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named facts for each quality report, joined with equipment and daily weather."""
    columns = [
        *(
            "measure_date",
            "area_id",
            "area_name",
            "region_name",
            "measure_year",
            "measure_month",
        ),
        *_get_definition_names(Fact, QUALITY),
        *("snapshot_date", "equipment_status", *_get_definition_names(Fact, EQUIPMENT)),
        *("weather_date", *_get_definition_names(Fact, WEATHER)),
    ]
    return Inputs(spark, data_dir).metrics().rows(QUALITY, columns)


def query_metrics(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Any] | None = None,
    count_as: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Query metrics grouped by dimensions, each referenced by name or synonym.

    Definitions are read from ``model_dir`` if given; otherwise the built-in model is used.
    """
    model = (
        SemanticModel.from_frame(_get_semantic_model_table(spark, model_dir).read())
        if model_dir
        else None
    )
    return cast_decimals(
        Inputs(spark, data_dir).metrics(model).query(metrics, by, where, count_as)
    )


def network_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight network metrics by area, year and month."""
    dimensions = ["area_id", "measure_year", "measure_month"]
    return query_metrics(
        spark, data_dir, _get_definition_names(Metric, QUALITY), dimensions
    )


def equipment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three equipment metrics by region and status."""
    dimensions = ["region_name", "equipment_status"]
    return query_metrics(
        spark, data_dir, _get_definition_names(Metric, EQUIPMENT), dimensions
    )


def weather_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight weather metrics by year and month."""
    dimensions = ["weather_year", "weather_month"]
    return query_metrics(
        spark, data_dir, _get_definition_names(Metric, WEATHER), dimensions
    )


def metrics_by_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network metrics by dimensions from the equipment and weather tables."""
    dimensions = ["equipment_status", "weather_year", "weather_month"]
    return query_metrics(
        spark,
        data_dir,
        _get_definition_names(Metric, QUALITY),
        dimensions,
        count_as="report_count",
    )


def metrics_mixed_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 19 metrics by region and year, counting each table's rows once per group."""
    dimensions = [f"{QUALITY}.region_name", "measure_year"]
    return query_metrics(spark, data_dir, _get_definition_names(Metric), dimensions)


def metrics_filtered_by_facts(
    spark: SparkSession, data_dir: str, min_call_drop: Decimal = Decimal("1.00")
) -> DataFrame:
    """Compute call-drop, equipment and weather metrics for reports with a high call-drop rate."""
    metrics = [
        "avg_call_drop",
        "total_base_stations",
        "avg_load",
        "period_avg_rainfall",
        "period_avg_wind_speed",
    ]
    filters = {"call_drop_fact": lambda rate: rate >= min_call_drop}
    return query_metrics(
        spark, data_dir, metrics, ["equipment_status", "measure_month"], filters
    )


def metrics_by_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query speed, packet loss and traffic by region and year using their Japanese synonyms."""
    metrics = ["平均通信速度", "パケロス平均", "総通信量"]
    return query_metrics(spark, data_dir, metrics, ["地方", "年"])


def _get_semantic_model_table(spark: SparkSession, folder: str | None) -> StoredTable:
    return StoredTable(spark, output_path(spark, folder, "semantic_model"))


def _get_definition_names(
    kind: type[Fact | Metric], table: str | None = None
) -> list[str]:
    return [definition.name for definition in build_network_model().all(kind, table)]

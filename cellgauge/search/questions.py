"""Batch answering of free-text questions using area search, metrics and prepared analyses."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    size,
    struct,
    to_json,
)

from cellgauge.metrics.model import Metric
from cellgauge.metrics.network import EQUIPMENT, WEATHER
from cellgauge.metrics.view import SemanticView
from cellgauge.operators.combine import stack
from cellgauge.operators.joins import join_dimension, probe_join
from cellgauge.search.corpus import REQUEST_FILTERS
from cellgauge.search.glossary import DIMENSIONS, Glossary
from cellgauge.search.routing import BOTH, BY_FILTERS, BY_TEXT, route
from cellgauge.search.text_index import TextIndex
from cellgauge.session import checkpointed, run_concurrently

# Dimensions defined directly on equipment and weather. Others require a join through the reports.
_NATIVE_DIMENSIONS = {
    EQUIPMENT: {name: name for name in ("area_id", "region_name", "equipment_status")},
    WEATHER: {"measure_year": "weather_year", "measure_month": "weather_month"},
}
_RESULT_TYPES = {name: data_type for name, (_, data_type) in DIMENSIONS.items()}
_RESULT_TYPES |= {"value": "double", "row_json": "string"}


def answer_requests(
    requests: DataFrame,
    glossary: Glossary,
    index: TextIndex,
    view: SemanticView,
    analyses: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    """Answer every question, returning one row per matched area, breakdown group and metric.

    Search questions return areas, metrics questions return values, and combined questions return
    values for each matched area. Prepared analyses return their rows as ``row_json``. Columns that
    do not apply are null, and an unanswered question still produces one row.

    Questions with the same route and breakdown share one metrics query per table, so the number of
    queries is bounded regardless of batch size.
    """
    metrics = [metric.name for metric in view.model.all(Metric)]
    questions = checkpointed(route(requests, glossary, metrics, analyses))
    areas = _resolve_question_areas(questions, index, view).withColumnRenamed(
        "area_id", "found_id"
    )
    request_items = questions.join(areas, "request_id", "left")
    request_items = request_items.withColumn("metric", explode_outer("metrics"))
    request_items = checkpointed(
        request_items.withColumn("key", struct("request_id", "found_id", "metric"))
    )

    metric_groups = defaultdict(list)
    analysis_names = set()
    for row in (
        request_items.select("route", "breakdown", "metric", "analysis")
        .distinct()
        .collect()
    ):
        if row.metric:
            table = view.model.find(Metric, row.metric).table
            metric_groups[row.route, tuple(row.breakdown), table].append(row.metric)
        elif row.analysis:
            analysis_names.add(row.analysis)
    # Checkpoint each result separately: in one plan, Spark would replan them all after every stage.
    tasks = [partial(_build_empty_results, request_items)]
    tasks += [
        partial(_run_prepared_analysis, request_items, name, analyses[name])
        for name in analysis_names
    ]
    tasks += [
        partial(_compute_metric_values, request_items, view, *key, names)
        for key, names in metric_groups.items()
    ]
    results = stack(run_concurrently(requests.sparkSession, *tasks))

    answers = request_items.join(results, "key", "left")
    answers = answers.withColumn("area_id", coalesce("area_id", "found_id"))
    area_lookup = index.documents().select("area_id", "area_name", "area_type")
    return join_dimension(answers, area_lookup, "area_id").select(
        *(
            "request_id",
            "route",
            "hit_rank",
            "area_id",
            "area_name",
            "area_type",
            "score",
        ),
        *[name for name in DIMENSIONS if name != "area_id"],
        *("metric", "value", "analysis", "row_json"),
    )


def _matches_dimension_filter(dimension: str) -> Column:
    filter_values = col("wanted")[dimension]
    return (size(filter_values) == 0) | array_contains(
        filter_values, col(dimension).cast("string")
    )


def _resolve_question_areas(
    questions: DataFrame, index: TextIndex, view: SemanticView
) -> DataFrame:
    text_hits = index.search(
        questions.where(col("areas_by") == BY_TEXT), filters=REQUEST_FILTERS
    )
    matches = [text_hits.drop(*REQUEST_FILTERS)]
    filter_questions = questions.where(col("areas_by") == BY_FILTERS)
    if not filter_questions.isEmpty():
        statuses = view.rows(EQUIPMENT, ["area_id", "equipment_status"])
        matches.append(
            _match_areas_to_filters(
                filter_questions, index.documents().join(statuses, "area_id", "full")
            )
        )
    return stack(matches)


def _match_areas_to_filters(questions: DataFrame, areas: DataFrame) -> DataFrame:
    """Return all areas that match each question's filters, treating a null filter as a wildcard.

    Each area is exploded into every filter combination it satisfies, so matching can use an
    equi-join.
    """
    filter_options = [
        (col(name), lit(None)) for name in (*REQUEST_FILTERS, "equipment_status")
    ]
    join_keys = array_distinct(
        array(*[array(*combination) for combination in product(*filter_options)])
    )
    keyed_areas = areas.select(
        "area_id", "region_name", explode(join_keys).alias("filters")
    )
    keyed_questions = questions.withColumn(
        "status", explode_outer("wanted.equipment_status")
    ).select(
        "request_id",
        "wanted",
        array(*REQUEST_FILTERS.values(), "status").alias("filters"),
    )
    joined = probe_join(keyed_areas, keyed_questions, "filters", spread_by="area_id")
    return joined.where(_matches_dimension_filter("region_name")).select(
        "request_id", "area_id"
    )


def _build_empty_results(wanted: DataFrame) -> DataFrame:
    null_columns = [
        lit(None).cast(data_type).alias(name)
        for name, data_type in _RESULT_TYPES.items()
    ]
    return wanted.limit(0).select("key", *null_columns)


def _run_prepared_analysis(
    wanted: DataFrame, name: str, job: Callable[[], DataFrame]
) -> DataFrame:
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    results = job().select(lit(name).alias("analysis"), row_json.alias("row_json"))
    request_keys = wanted.select("analysis", "key")
    return probe_join(checkpointed(results), request_keys, "analysis", "row_json").drop(
        "analysis"
    )


def _compute_metric_values(
    wanted: DataFrame,
    view: SemanticView,
    way: str,
    breakdown: tuple[str, ...],
    table: str,
    metrics: list[str],
) -> DataFrame:
    """Compute one table's metrics for the questions with the given route and breakdown."""
    is_in_group = (col("route") == way) & (col("breakdown") == lit(list(breakdown)))
    request_items = wanted.where(is_in_group).select(
        "key", "metric", "wanted", "found_id"
    )
    native_dimensions = _NATIVE_DIMENSIONS.get(table, {})
    if native_dimensions.keys() >= set(breakdown):
        group_by = {name: f"{table}.{native_dimensions[name]}" for name in breakdown}
    else:
        group_by = {name: f"{DIMENSIONS[name][0]}.{name}" for name in breakdown}
    filters = (
        {group_by["area_id"]: request_items.select("found_id")} if way == BOTH else {}
    )
    wide_metrics = view.query(metrics, list(group_by.values()), filters).toDF(
        *breakdown, *metrics
    )
    cast_metrics = wide_metrics.withColumns(
        {name: col(name).cast("double") for name in metrics}
    )
    long_metrics = cast_metrics.unpivot(list(breakdown), metrics, "metric", "value")
    if way == BOTH:
        joined = long_metrics.join(
            request_items.withColumnRenamed("found_id", "area_id"),
            ["metric", "area_id"],
        )
    else:
        joined = probe_join(
            long_metrics, request_items, "metric", spread_by=struct("*")
        )
    matches_filters = reduce(and_, map(_matches_dimension_filter, breakdown), lit(True))
    return checkpointed(
        joined.where(matches_filters).select("key", *breakdown, "value")
    )

"""Translate metric requests into joins and aggregations for Spark to plan and execute."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    lit,
    struct,
)
from pyspark.sql.types import DateType, NumericType

from cellgauge.functions.aggregates import SumCountAggregate
from cellgauge.metrics.model import (
    Dimension,
    Fact,
    Field,
    Metric,
    ModelError,
    Relationship,
    SemanticModel,
    Table,
)
from cellgauge.operators.combine import combine_by_group, stack
from cellgauge.operators.joins import broadcast_if_small, join_dimension
from cellgauge.session import checkpointed
from cellgauge.sources.tables import cast_decimals


class _AggregationPlan:
    """Metric expressions for the partial, merge and final phases of an aggregation."""

    def __init__(
        self, rows: DataFrame, metrics: Sequence[Metric], count_as: str | None = None
    ):
        self.start: list[Column] = []
        self.merge: list[Column] = []
        self.values: list[Column] = []
        for metric in metrics:
            name = _column_name(metric)
            if metric.aggregation in ("max", "min"):
                min_max_exprs = [expr(f"{metric.aggregation}(`{name}`) AS `{name}`")]
                self._add(name, min_max_exprs, min_max_exprs, col(name))
            else:
                sum_count = SumCountAggregate.of(name, rows.schema[name].dataType)
                final_expr = (
                    sum_count.mean()
                    if metric.aggregation == "avg"
                    else sum_count.total()
                )
                self._add(name, sum_count.start(), sum_count.merge(), final_expr)
        if count_as:
            partial_count = count("*").alias(count_as)
            merged_count = F.sum(count_as).alias(count_as)
            self._add(
                count_as, [partial_count], [merged_count], coalesce(count_as, lit(0))
            )

    def _add(
        self,
        name: str,
        partial_exprs: list[Column],
        merge_exprs: list[Column],
        final_expr: Column,
    ) -> None:
        self.start += partial_exprs
        self.merge += merge_exprs
        self.values.append(final_expr.alias(name))


@dataclass(frozen=True)
class _ResolvedRequest:
    """A request's dimensions and filters, with names resolved to model definitions."""

    dimensions: Sequence[Dimension]
    filters: Sequence[tuple[Field, Column]]
    value_tables: Sequence[tuple[Field, DataFrame]]

    @property
    def fields(self) -> list[Field]:
        return [
            *self.dimensions,
            *(field for field, _ in (*self.filters, *self.value_tables)),
        ]

    @property
    def tables(self) -> set[str]:
        return {field.table for field in self.fields}

    @property
    def groups(self) -> list[str]:
        return [_column_name(dimension) for dimension in self.dimensions]

    def filtered(self, rows: DataFrame, table: str) -> DataFrame:
        for field, condition in self.filters:
            if field.table == table:
                rows = rows.where(condition)
        return rows


class SemanticView:
    """A semantic model bound to its tables, each loaded lazily by a loader function."""

    def __init__(
        self, model: SemanticModel, table_loaders: Mapping[str, Callable[[], DataFrame]]
    ):
        self.model = model
        self._frame = cache(lambda table: table_loaders[table]())

    def query(
        self,
        metrics: Sequence[str],
        by: Sequence[str] = (),
        where: Mapping[str, Any] | None = None,
        count_as: str | None = None,
    ) -> DataFrame:
        """Compute metrics grouped by dimensions, each specified by name or synonym.

        ``where`` maps a dimension or fact to a value, a list of values, a single-column DataFrame
        of values, or a function that builds a condition from the column. ``count_as`` adds a column
        with the input row count of the first metric.

        Each table is aggregated at its own grain to avoid join fan-out: an area's equipment or a
        day's weather counts once per group, however many reports reference it. Only the required
        tables are read, and reports with no matching parent row are kept with nulls. Reports are
        scanned once: if several grains are needed, this call computes them together and checkpoints
        the result.
        """
        if not metrics:
            raise ModelError("A request needs at least one metric")
        resolved_metrics = list(
            dict.fromkeys(self.model.find(Metric, name) for name in metrics)
        )
        metric_tables = list(dict.fromkeys(metric.table for metric in resolved_metrics))
        request = self._request(by, where or {}, metric_tables)
        metrics_by_base_table = defaultdict(list)
        for metric in resolved_metrics:
            base_table, _ = self.model.centre(request.tables | {metric.table})
            metrics_by_base_table[base_table].append(metric)
        results = [
            result
            for base_table, star_metrics in metrics_by_base_table.items()
            for result in self._star_metrics(
                base_table, star_metrics, request, {metric_tables[0]: count_as}
            )
        ]
        return combine_by_group(results, request.groups).select(
            *_output_columns(request.dimensions),
            *([count_as] if count_as else []),
            *_output_columns(resolved_metrics),
        )

    def rows(self, table: str, field_names: Sequence[str]) -> DataFrame:
        """Return all rows of a table with the given facts and dimensions from it or its parents.

        Decimals are cast to primitive numeric types. Parent columns are cast before the join, so
        each value is converted only once.
        """
        table = self.model.find(Table, table).name
        fields = [self.model.find(Field, name, [table]) for name in field_names]
        base_table, relationships = self.model.centre(
            {table, *(field.table for field in fields)}
        )
        if base_table != table:
            raise ModelError(f"A row of {table} has no single row of {base_table}")
        rows = self._fields(table)
        for rel in relationships:
            parent_df = cast_decimals(self._parent(rel, fields))
            if self._is_daily(rel.parent):
                rows = rows.join(broadcast(parent_df), rel.name, "left")
            else:
                rows = join_dimension(rows, parent_df, rel.name)
        return cast_decimals(rows.select(_output_columns(fields)))

    def check(self) -> DataFrame:
        """Validate every definition against its table and count the non-null values per field.

        Raises ``ModelError`` immediately if a definition references a missing column or a fact is
        not numeric. The counts, keyed by ``table`` and ``name``, reveal fields that resolve but
        contain only nulls.
        """
        counts = []
        for table in self.model.all(Table):
            try:
                rows = self._fields(table.name)
                self._frame(table.name).select(*table.key)
            except AnalysisException as error:
                raise ModelError(
                    f"{table.name} does not fit its definitions: {error}"
                ) from error
            for fact in self.model.all(Fact, table.name):
                if not isinstance(
                    rows.schema[_column_name(fact)].dataType, NumericType
                ):
                    raise ModelError(f"The fact {fact.full_name} is not a number")
            table_fields = self.model.all(Field, table.name)
            non_null_counts_df = rows.agg(
                lit(table.name).alias("table"),
                *[
                    count(_column_name(field)).alias(field.name)
                    for field in table_fields
                ],
            )
            counts.append(
                non_null_counts_df.unpivot("table", None, "name", "filled_rows")
            )
        return stack(counts)

    def _request(
        self, by: Sequence[str], where: Mapping[str, Any], metric_tables: list[str]
    ) -> _ResolvedRequest:
        dimensions = dict.fromkeys(
            self.model.find(Dimension, name, metric_tables) for name in by
        )
        filters, value_tables = [], []
        for name, filter_spec in where.items():
            field = self.model.find(Field, name, metric_tables)
            if isinstance(filter_spec, DataFrame):
                value_tables.append(
                    (field, broadcast_if_small(filter_spec.toDF(_column_name(field))))
                )
            else:
                filters.append(
                    (field, _filter_condition(col(_column_name(field)), filter_spec))
                )
        return _ResolvedRequest(list(dimensions), filters, value_tables)

    def _star_metrics(
        self,
        base_table: str,
        metrics: Sequence[Metric],
        request: _ResolvedRequest,
        count_as: Mapping[str, str | None],
    ) -> Iterator[DataFrame]:
        """Yield each table's metrics by the requested dimensions, scanning the base table once."""
        facts = {m: self.model.find(Fact, f"{m.table}.{m.fact}") for m in metrics}

        def prepare_aggregation(
            rows: DataFrame, table: str
        ) -> tuple[DataFrame, _AggregationPlan]:
            table_metrics = [metric for metric in metrics if metric.table == table]
            inputs = [
                col(_column_name(facts[metric])).alias(_column_name(metric))
                for metric in table_metrics
            ]
            rows = rows.select("*", *inputs)
            return rows, _AggregationPlan(
                rows, table_metrics, count_as.get(table) if table_metrics else None
            )

        metric_tables = list(dict.fromkeys(metric.table for metric in metrics))
        _, relationships = self.model.centre(
            {base_table, *metric_tables, *request.tables}
        )
        request_rels = [rel for rel in relationships if rel.parent in request.tables]
        rel_by_parent = {rel.parent: rel for rel in relationships}
        join_keys = [
            [] if table == base_table else [rel_by_parent[table].name]
            for table in metric_tables
        ]
        rows, base_plan = prepare_aggregation(self._fields(base_table), base_table)
        grouped_dfs = self._grouped(
            rows, base_table, request_rels, request, base_plan, join_keys
        )
        for metric_table, grouped_df in zip(metric_tables, grouped_dfs):
            plan = base_plan
            if metric_table != base_table:
                # Join on each group's distinct parent keys so a parent row counts once per group.
                rel = rel_by_parent[metric_table]
                parent_df = grouped_df.select(*request.groups, rel.name)
                parent_df = parent_df.join(
                    self._parent(rel, facts.values()), rel.name, "left"
                )
                parent_df, plan = prepare_aggregation(parent_df, metric_table)
                grouped_df = _aggregate_by_grain(parent_df, request.groups, plan.start)
            yield grouped_df.select(*request.groups, *plan.values)

    def _grouped(
        self,
        rows: DataFrame,
        base_table: str,
        relationships: Sequence[Relationship],
        request: _ResolvedRequest,
        plan: _AggregationPlan,
        join_keys: Sequence[Sequence[str]],
    ) -> Iterator[DataFrame]:
        """Join and filter the base table, then group by the requested dimensions and each join key.

        Date-keyed parent tables are broadcast. Before joining any other parent or a table of filter
        values, rows are pre-aggregated by the join key to keep the join small and avoid skew.
        """
        non_daily_rels = [
            rel for rel in relationships if not self._is_daily(rel.parent)
        ]
        rows = request.filtered(rows, base_table)
        for rel in relationships:
            if rel not in non_daily_rels:
                rows = rows.join(
                    broadcast(self._parent(rel, request.fields)), rel.name, "left"
                )
                rows = request.filtered(rows, rel.parent)
        semi_join_columns = [_column_name(field) for field, _ in request.value_tables]
        available_columns = [
            name
            for name in (*request.groups, *semi_join_columns)
            if name in rows.columns
        ]
        grains = [
            [*available_columns, *key, *(rel.name for rel in non_daily_rels)]
            for key in join_keys
        ]
        for key, grouped_df in zip(
            join_keys, _aggregate_grouping_sets(rows, grains, plan.start)
        ):
            for rel in non_daily_rels:
                grouped_df = grouped_df.join(
                    self._parent(rel, request.fields), rel.name, "left"
                )
                grouped_df = request.filtered(grouped_df, rel.parent)
            for field, values_df in request.value_tables:
                grouped_df = grouped_df.join(values_df, _column_name(field), "semi")
            if non_daily_rels or semi_join_columns:
                grouped_df = _aggregate_by_grain(
                    grouped_df, [*request.groups, *key], plan.merge
                )
            yield grouped_df

    def _fields(self, table: str) -> DataFrame:
        """Select a table's join keys and fields, aliasing fields to be unique across the model."""
        join_keys = [
            _key(rel.key).alias(rel.name) for rel in self.model.all(Relationship, table)
        ]
        return self._frame(table).select(
            *join_keys, *_field_columns(self.model.all(Field, table))
        )

    def _parent(self, rel: Relationship, fields: Iterable[Field]) -> DataFrame:
        """Select the ``fields`` that belong to the parent, plus its key aliased to the relationship name."""
        parent_fields = [
            field for field in dict.fromkeys(fields) if field.table == rel.parent
        ]
        join_key = _key(self.model.find(Table, rel.parent).key).alias(rel.name)
        return self._frame(rel.parent).select(join_key, *_field_columns(parent_fields))

    def _is_daily(self, table: str) -> bool:
        """Return whether a table is keyed by a single date column, limiting it to one row per day."""
        key = self.model.find(Table, table).key
        return [self._frame(table).schema[name].dataType for name in key] == [
            DateType()
        ]


def _column_name(definition: Field | Metric) -> str:
    return f"{definition.table}_{definition.kind}_{definition.name}"


def _field_columns(fields: Sequence[Field]) -> list[Column]:
    return [expr(field.expression).alias(_column_name(field)) for field in fields]


def _key(columns: Sequence[str]) -> Column:
    if len(columns) == 1:
        return col(columns[0])
    return struct(
        *[col(name).alias(f"part_{index}") for index, name in enumerate(columns)]
    )


def _output_columns(definitions: Sequence[Field | Metric]) -> list[Column]:
    """Alias columns to their model names, prefixing duplicate names with the table name."""
    name_counts = Counter(definition.name for definition in definitions)
    return [
        col(_column_name(d)).alias(
            d.name if name_counts[d.name] == 1 else f"{d.table}_{d.name}"
        )
        for d in definitions
    ]


def _filter_condition(column: Column, filter_spec: Any) -> Column:
    if isinstance(filter_spec, (list, tuple, set)):
        return column.isin(list(filter_spec))
    return (
        filter_spec(column) if callable(filter_spec) else column.eqNullSafe(filter_spec)
    )


def _aggregate_by_grain(
    rows: DataFrame, grain: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    grain = list(dict.fromkeys(grain))
    return (
        rows.groupBy(grain).agg(*aggregates)
        if aggregates
        else rows.select(grain).distinct()
    )


def _aggregate_grouping_sets(
    rows: DataFrame, grains: Sequence[Sequence[str]], aggregates: Sequence[Column]
) -> list[DataFrame]:
    """Aggregate rows at each grain in a single pass, using grouping sets if the grains differ."""
    names = list(dict.fromkeys(name for grain in grains for name in grain))
    # A grouping ID sets one bit per column excluded from the set; the last column is the lowest bit.
    grouping_ids = [
        sum(1 << bit for bit, name in enumerate(names[::-1]) if name not in grain)
        for grain in grains
    ]
    grouping_sets = {
        gid: [name for name in names if name in grain]
        for gid, grain in zip(grouping_ids, grains)
    }
    if len(grouping_sets) == 1:
        return [_aggregate_by_grain(rows, names, aggregates)] * len(grains)
    grouped = rows.groupingSets(list(grouping_sets.values()), *names)
    grouped = checkpointed(grouped.agg(grouping_id().alias("grain"), *aggregates))
    return [
        grouped.where(col("grain") == gid).drop(
            "grain", *{*names} - {*grouping_sets[gid]}
        )
        for gid in grouping_ids
    ]

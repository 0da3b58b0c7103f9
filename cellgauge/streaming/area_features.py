"""Incrementally update per-area traffic lags and moving averages from out-of-order reports.

A report affects its own day and the area's next seven rows, each of which depends on the seven
before it. Date gaps can put those rows in any month. A small coverage table tracks the days on
which each area reported in each month, which determines the area-months a batch must read. Only
rows whose features may have changed are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, desc, expr, least, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cellgauge.operators.combine import stack
from cellgauge.operators.current import (
    AREA_KEY,
    AREA_DAY_KEY,
    DAY_AREA_KEY,
    get_latest_per_key,
)
from cellgauge.operators.features import (
    LAGS,
    WEEKLY_MOVING_AVG,
    traffic_history_columns,
)
from cellgauge.operators.joins import broadcast_if_small
from cellgauge.operators.kpis import (
    KPI_ACCUMULATORS,
    TRAFFIC,
    aggregate_daily_kpis,
    roll_up,
    aggregate_kpis,
)
from cellgauge.operators.merge import KeyedTable
from cellgauge.operators.series import series_window
from cellgauge.session import checkpointed, repartition_by_key
from cellgauge.sources.tables import BY_MONTH, StoredTable
from cellgauge.streaming.sinks import (
    build_batch_metadata,
    for_each_batch,
    is_batch_applied,
)

FEATURES = (*LAGS, WEEKLY_MOVING_AVG)

# Maximum feature lookback, in rows.
MAX_LAG_ROWS = max(LAGS.values())

_AREA_MONTH_KEY = ("area_id", "month")
_MAX_DAYS_IN_MONTH = 31


def maintain_area_features(reports: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Maintain one row per area and day with its traffic accumulators and features."""
    null_features = {name: lit(None).cast("double") for name in FEATURES}
    template_df = aggregate_kpis(reports, AREA_DAY_KEY, [TRAFFIC]).withColumns(
        null_features | _batch_id_column(0)
    )
    feature_table = _keyed_area_days(table).create(template_df.schema, BY_MONTH)
    coverage_table = KeyedTable(
        StoredTable(table.spark, f"{table.path}/coverage"),
        _AREA_MONTH_KEY,
        _merge_day_bitmasks,
    )
    coverage_table.create(_build_day_bitmasks(reports, 0).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(feature_table.settled, batch_id) | is_batch_applied(
            feature_table.recent, batch_id
        ):
            return
        updates = checkpointed(aggregate_daily_kpis(batch_df, [TRAFFIC], AREA_KEY))
        # Bitwise OR is idempotent, so the coverage table is safe to update first.
        bitmasks = checkpointed(
            _merge_day_bitmasks(_build_day_bitmasks(updates, batch_id))
        )
        coverage_table.upsert(bitmasks)
        updated_areas = broadcast_if_small(bitmasks.select("area_id"))
        coverage = coverage_table.read(
            only=lambda rows: rows.join(updated_areas, "area_id", "semi")
        )
        affected_months = checkpointed(_find_affected_months(coverage, batch_id))
        estimated_rows = affected_months.count() * _MAX_DAYS_IN_MONTH
        recomputed = _recompute_affected_rows(
            _read_area_months(feature_table, affected_months), updates, estimated_rows
        ).withColumns(_batch_id_column(batch_id))
        feature_table.upsert(
            checkpointed(recomputed.select(template_df.columns)),
            build_batch_metadata(batch_id),
        )

    return for_each_batch(reports, table, process_batch)


def area_features(table: StoredTable) -> DataFrame:
    """Read each area's daily mean traffic and features from the feature table."""
    area_days = _keyed_area_days(table).read()
    return area_days.select(
        *AREA_DAY_KEY, KPI_ACCUMULATORS[TRAFFIC].mean().alias(TRAFFIC), *FEATURES
    )


def _keyed_area_days(table: StoredTable) -> KeyedTable:
    return KeyedTable(
        table,
        DAY_AREA_KEY,
        lambda rows: get_latest_per_key(rows, AREA_DAY_KEY, ["last_batch"]),
    )


def _batch_id_column(batch_id: int) -> dict[str, Column]:
    return {"last_batch": lit(batch_id).cast("bigint")}


def _read_area_months(feature_table: KeyedTable, area_months: DataFrame) -> DataFrame:
    partitions = feature_table.settled.partitions_of(
        area_months.select(col("month").alias("measure_date"))
    )
    join_keys = broadcast_if_small(area_months)
    month = expr(BY_MONTH.expression)

    def filter_area_months(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("month", month)
            .join(join_keys, list(_AREA_MONTH_KEY), "semi")
            .drop("month")
        )

    return feature_table.read(partitions, filter_area_months)


def _build_day_bitmasks(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.selectExpr(
        "area_id",
        f"{BY_MONTH.expression} AS month",
        "shiftleft(1, day(measure_date) - 1) AS days",
        f"bigint({batch_id}) AS last_batch",
    )


def _merge_day_bitmasks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("area_id", "month").agg(
        bit_or("days").alias("days"), F.max("last_batch").alias("last_batch")
    )


def _find_affected_months(coverage: DataFrame, batch_id: int) -> DataFrame:
    """Return each area's months within ``MAX_LAG_ROWS`` rows of a month with new reports."""
    asc_window = Window.partitionBy("area_id").orderBy("month")
    desc_window = Window.partitionBy("area_id").orderBy(desc("month"))
    months = coverage.withColumn(
        "rows_through", F.sum(bit_count("days")).over(asc_window)
    )
    end_offset = col("rows_through")
    is_updated = col("last_batch") == batch_id
    start_offset = end_offset - bit_count("days")
    rows_since_update = start_offset - F.max(when(is_updated, end_offset)).over(
        asc_window
    )
    rows_until_update = (
        F.min(when(is_updated, start_offset)).over(desc_window) - end_offset
    )
    distances = months.withColumn(
        "rows_between", least(rows_since_update, rows_until_update)
    )
    return distances.where(col("rows_between") < MAX_LAG_ROWS).select(
        "area_id", "month"
    )


def _recompute_affected_rows(
    existing: DataFrame, updates: DataFrame, estimated_rows: int
) -> DataFrame:
    """Merge updates into the stored accumulators and return affected rows with new features."""
    combined = stack(
        [existing.select(updates.columns), updates.withColumn("touched", lit(True))]
    )
    area_days = roll_up(
        repartition_by_key(combined, *AREA_KEY, size=estimated_rows),
        AREA_DAY_KEY,
        [TRAFFIC],
        touched=F.max("touched"),
    )
    is_affected = F.max("touched").over(
        series_window(AREA_KEY).rowsBetween(-MAX_LAG_ROWS, 0)
    )
    area_days = area_days.withColumn(TRAFFIC, KPI_ACCUMULATORS[TRAFFIC].mean())
    return area_days.withColumns(
        {**traffic_history_columns(AREA_KEY), "is_reached": is_affected}
    ).where("is_reached")

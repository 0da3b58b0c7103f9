"""The persisted quality report history, written by both batch deliveries and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellgauge.operators.current import (
    AREA_DAY_KEY,
    DAY_AREA_KEY,
    current_reports,
    get_latest_per_key,
)
from cellgauge.operators.merge import KeyedTable, merge_into
from cellgauge.operators.ranges import reduce_in_range_partitions
from cellgauge.sources.loader import LINEAGE_COLUMNS
from cellgauge.sources.tables import BY_MONTH, StoredTable


def get_keyed_reports(history: StoredTable) -> KeyedTable:
    """Return the history as a keyed table that keeps the latest received report per area and day."""
    return KeyedTable(history, DAY_AREA_KEY, current_reports)


def start_history(history: StoredTable, reports: DataFrame) -> None:
    """Create the month-partitioned history, if missing, from the current report per area and day."""
    if not history.exists():
        current_df = reduce_in_range_partitions(reports, DAY_AREA_KEY, current_reports)
        history.replace(current_df, BY_MONTH, ranged_by="measure_date")


def merge_reports(history: StoredTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert the latest incoming row per area and day into the history; see ``merge_into``."""
    get_keyed_reports(history).compact()
    latest_df = get_latest_per_key(incoming_df, AREA_DAY_KEY, LINEAGE_COLUMNS)
    return merge_into(
        history, latest_df.withColumnRenamed("landed_at", "received_at"), AREA_DAY_KEY
    )

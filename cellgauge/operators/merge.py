"""Upserts into stored tables that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, struct, when
from pyspark.sql.types import StructType

from cellgauge.operators.joins import is_broadcastable
from cellgauge.operators.ranges import reduce_in_range_partitions
from cellgauge.session import materialize_as_parquet
from cellgauge.sources.tables import Partitioning, StoredTable

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# A keyed table is compacted once its pending rows exceed this fraction of the base table, which
# amortizes the rewrite cost. Until then, they are consolidated whenever they hit the folder limit.
COMPACTION_RATIO = 0.25
MAX_RECENT_FOLDERS = 64


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update_condition: Column | None = None,
) -> DataFrame:
    """Merge two DataFrames that each have one row per key.

    A source row overwrites the entire matching target row, nulls included, or is inserted if there
    is no match. ``update_condition`` can restrict updates with a predicate on the ``previous`` and
    ``incoming`` structs. The result has the target's columns, the ``previous`` struct and the
    ``action`` taken.
    """
    value_cols = [name for name in target.columns if name not in key]
    joined_df = target.select(*key, struct(*value_cols).alias("previous")).join(
        source.select(*key, struct(*value_cols).alias("incoming")), list(key), "full"
    )
    should_update = (
        isnotnull("incoming")
        if update_condition is None
        else isnotnull("incoming") & update_condition
    )
    action = (
        when(isnull("previous"), INSERTED).when(should_update, UPDATED).otherwise(KEPT)
    )
    selected_row = when(action == KEPT, col("previous")).otherwise(col("incoming"))
    merged_df = joined_df.withColumns({name: selected_row[name] for name in value_cols})
    return merged_df.select(*target.columns, "previous", action.alias("action"))


def merge_into(
    table: StoredTable,
    source: DataFrame,
    key: Sequence[str],
    update_condition: Column | None = None,
) -> DataFrame:
    """Upsert into a stored table using ``merge_rows`` and return every row with its merge action.

    The table's partitioning must be derived from its key. The merge is atomic and idempotent: an
    interrupted run changes nothing, and a rerun writes the same values.
    """
    affected_partitions = table.partitions_of(source)
    merged_df = materialize_as_parquet(
        merge_rows(table.read(affected_partitions), source, key, update_condition),
        "merged",
    )
    unaffected_df = table.read(set(table.partitions()) - set(affected_partitions))
    table.replace_partitions(merged_df, affected_partitions)
    return merged_df.unionByName(merge_rows(unaffected_df, source.limit(0), key))


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    New rows are staged in ``recent`` until they are compacted into the base table ``settled``, and
    reads deduplicate only the keys with pending rows. ``deduplicate`` reduces rows to one per key.
    Its result must not depend on row order or duplicates, which makes an interruption between any
    two writes safe. A table partitioned by month avoids a shuffle if its key begins with the date.
    """

    def __init__(
        self,
        base_table: StoredTable,
        key: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ):
        self.settled = base_table
        self.recent = StoredTable(base_table.spark, f"{base_table.path}/recent")
        self._key = list(key)
        self._winners = deduplicate

    def create(
        self, schema: StructType, partition_by: Partitioning | None = None
    ) -> KeyedTable:
        """Create an empty table if none exists. Its partitioning must be derived from its key."""
        self.settled.create(schema, partition_by)
        self.recent.create(schema)
        return self

    def read(
        self,
        partitions: Collection[str] | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return deduplicated rows, optionally for the keys in ``partitions`` that pass ``only``."""
        if not self._waiting():
            return only(self.settled.read(partitions))
        # Read `recent` first so that a concurrent compaction can duplicate a row but never hide it.
        recent_df = only(self.recent.read())
        base_df = only(self.settled.read(partitions))
        if is_broadcastable(recent_df.select(self._key)):
            recent_keys_df = broadcast(recent_df.select(self._key))
            unaffected_df = base_df.join(recent_keys_df, self._key, "anti")
            deduplicated_df = self._winners(
                base_df.join(recent_keys_df, self._key, "semi").unionByName(recent_df)
            )
        else:
            # Non-broadcast joins would shuffle the whole table, so deduplicate affected partitions.
            requested_partitions = set(
                self.settled.partitions() if partitions is None else partitions
            )
            affected_partitions = requested_partitions.intersection(
                self.settled.partitions_of(recent_df)
            )
            unaffected_df = only(
                self.settled.read(requested_partitions - affected_partitions)
            )
            deduplicated_df = self._ranged_winners(
                only(self.settled.read(affected_partitions)).unionByName(recent_df)
            )
        return unaffected_df.unionByName(deduplicated_df).select(base_df.columns)

    def upsert(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Upsert rows. ``notes`` are committed with them, to either ``recent`` or ``settled``."""
        pending_count = self._waiting() + rows.count()
        if pending_count > COMPACTION_RATIO * self._settled_rows():
            self.compact(rows, notes)
            return
        notes = {**(notes or {}), "rows": pending_count}
        if len(self.recent.folders()) < MAX_RECENT_FOLDERS:
            self.recent.append(self._ranged_winners(rows), notes)
        else:
            consolidated_df = self._ranged_winners(self.recent.read().unionByName(rows))
            self.recent.replace(consolidated_df, notes=notes)

    def compact(
        self, rows: DataFrame | None = None, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Merge pending rows and ``rows`` into ``settled``, rewriting only affected partitions."""
        has_pending_rows = self._waiting() > 0
        if has_pending_rows:
            rows = (
                self.recent.read()
                if rows is None
                else self.recent.read().unionByName(rows)
            )
        if rows is not None:
            affected_partitions = self.settled.partitions_of(rows)
            deduplicated_df = self._ranged_winners(
                self.settled.read(affected_partitions).unionByName(rows)
            )
            self.settled.replace_partitions(
                deduplicated_df, affected_partitions, notes, ranged_by=self._key[0]
            )
        if has_pending_rows:
            self.recent.clear()

    def _ranged_winners(self, rows: DataFrame) -> DataFrame:
        return reduce_in_range_partitions(rows, self._key, self._winners)

    def _waiting(self) -> int:
        return self.recent.notes().get("rows", 0)

    def _settled_rows(self) -> int:
        """Return the base table's row count. Parquet footers store it, so no column is scanned."""
        return self.settled.read().count() if self.settled.partitions() else 0

"""Sinks that apply each micro-batch to a stored table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from cellgauge.operators.current import get_latest_per_key
from cellgauge.sources.tables import StoredTable

_BATCH_ID_KEY = "batch"


def catch_up(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def for_each_batch(
    stream: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each batch's new or updated rows to ``process_batch``.

    Spark may replay the last batch after a restart. ``process_batch`` must either be idempotent, or
    check ``is_batch_applied`` first and commit ``build_batch_metadata`` together with its data.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/checkpoint")


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Build the commit metadata that records a batch ID atomically with its rows."""
    return {_BATCH_ID_KEY: batch_id}


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch has already been committed to the table.

    Spark replays only the last batch. An earlier ID means the stream's checkpoint was lost, so it
    raises an error: neither skipping nor reapplying the batch would be correct.
    """
    last_batch_id = table.notes().get(_BATCH_ID_KEY, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} holds batch {last_batch_id}, but its stream is at {batch_id}"
        )
    return batch_id == last_batch_id


def upsert_aggregate(
    aggregate: DataFrame, table: StoredTable, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Upsert a small streaming aggregate (a few rows per day) into a table.

    Each batch contains the new totals for its updated keys, which replace the stored totals.
    """
    table.create(aggregate.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = table.read().withColumn("is_update", lit(False))
        combined = existing.unionByName(batch_df.withColumn("is_update", lit(True)))
        table.replace(
            get_latest_per_key(combined, key_columns, ["is_update"]).drop("is_update")
        )

    return for_each_batch(aggregate, table, upsert_batch)

"""Streaming upserts that keep the latest row per key.

Deduplication selects the maximum row for each key. This is order-independent and idempotent, so
late and replayed batches need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cellgauge.operators.current import AREA_KEY, latest_revisions
from cellgauge.operators.history import get_keyed_reports
from cellgauge.operators.merge import KeyedTable
from cellgauge.search.corpus import ATTRIBUTES, search_text
from cellgauge.sources.tables import BY_MONTH, Partitioning, StoredTable
from cellgauge.streaming.sinks import for_each_batch


def keyed_revisions(table: StoredTable) -> KeyedTable:
    """Return a keyed table of each area's latest revision, as ``TextIndex.refresh`` expects."""
    return KeyedTable(table, AREA_KEY, latest_revisions)


def maintain_current_reports(
    reports: DataFrame, table: StoredTable, partition_by: Partitioning = BY_MONTH
) -> DataStreamWriter:
    """Upsert a stream of reports into the ``get_keyed_reports`` table."""
    return _build_upsert_writer(
        reports, get_keyed_reports(table).create(reports.schema, partition_by)
    )


def maintain_search_corpus(
    revisions: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Upsert a stream of revisions into the ``keyed_revisions`` table.

    Tombstones are retained so that a late-arriving older revision cannot restore a deleted area.
    """
    documents = revisions.select("area_id", "revision_id", "is_deleted", *ATTRIBUTES)
    return _build_upsert_writer(
        documents, keyed_revisions(table).create(documents.schema)
    )


def read_searchable_areas(table: StoredTable) -> DataFrame:
    """Read the non-deleted areas from the corpus table and add ``search_text``."""
    active_areas = keyed_revisions(table).read().where(~col("is_deleted"))
    return active_areas.withColumn("search_text", search_text()).select(
        "area_id", "revision_id", "area_name", "region_name", "area_type", "search_text"
    )


def _build_upsert_writer(stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    return for_each_batch(
        stream, table.settled, lambda batch_df, batch_id: table.upsert(batch_df)
    )

"""Deduplication to the latest record per key, for tables with unenforced primary keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

AREA_KEY = ("area_id",)
AREA_DAY_KEY = ("area_id", "measure_date")

# AREA_DAY_KEY in the column order used by tables partitioned by month.
DAY_AREA_KEY = ("measure_date", "area_id")


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_cols`` values.

    Ties are broken by the highest values of the remaining columns in schema order, nulls lowest,
    so the result is independent of row order. Map-side aggregation means each task emits one row
    per key, regardless of how many duplicates it reads.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *other_cols)).alias("winner")
    )
    return latest_df.select(*key_cols, "winner.*").select(df.columns)


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the most recently received report for each area and day."""
    return get_latest_per_key(reports, AREA_DAY_KEY, ["received_at"])


def current_equipment(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest equipment snapshot for each area."""
    return get_latest_per_key(snapshots_df, AREA_KEY, ["snapshot_date"])


def latest_revisions(profiles: DataFrame) -> DataFrame:
    """Return the latest profile revision for each area, including soft deletes."""
    return get_latest_per_key(profiles, AREA_KEY, ["revision_id"])


def get_current_profiles(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``area_id``, ``revision_id`` and ``columns`` for each current, non-deleted profile.

    Only these columns are read and shuffled, because descriptions and embeddings are large.
    """
    latest_df = latest_revisions(
        profiles.select("area_id", "revision_id", "is_deleted", *columns)
    )
    return latest_df.where(~col("is_deleted")).drop("is_deleted")

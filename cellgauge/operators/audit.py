"""Key uniqueness and referential integrity checks.

All checks on a table reuse ``count_rows_by_key``, so Spark scans and shuffles it only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when


def count_rows_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row ``count`` for each key."""
    return df.groupBy(*key_cols).count()


def check_duplicate_keys(check_name: str, key_counts_df: DataFrame) -> DataFrame:
    """Return a summary row counting duplicate keys and all rows with those keys."""
    return _summarize_check(check_name, key_counts_df, col("count") > 1)


def check_orphan_keys(
    check_name: str,
    key_counts_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return a summary row counting foreign key values with no parent and the affected rows.

    Both sides are reduced to one row per join key before the join.
    """
    parent_keys_df = parent_df.select(col(parent_key).alias("parent_key")).distinct()
    child_counts_df = key_counts_df.groupBy(foreign_key).agg(
        F.sum("count").alias("count")
    )
    joined_df = child_counts_df.join(
        parent_keys_df, col(foreign_key) == col("parent_key"), "left"
    )
    return _summarize_check(check_name, joined_df, isnull("parent_key"))


def _summarize_check(
    check_name: str, key_counts_df: DataFrame, is_violation: Column
) -> DataFrame:
    return key_counts_df.agg(
        lit(check_name).alias("check_name"),
        F.sum("count").alias("checked_rows"),
        count_if(is_violation).alias("bad_keys"),
        F.sum(when(is_violation, col("count"))).alias("bad_rows"),
    ).fillna(0)

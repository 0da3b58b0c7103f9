"""Top-N and ranking operators that avoid sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cellgauge.session import checkpointed

SortOrder = Sequence[Column | str]


def get_top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows in the given order, ranked from 1."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark limits each group to ``n`` rows per task before the shuffle, so a skewed group costs no
    more than any other.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def rank_all(df: DataFrame, order_by: SortOrder, rank_col: str) -> DataFrame:
    """Assign every row a global rank starting at 1. The sort order must have no ties.

    Rows are sorted into range partitions and numbered within each. A running sum of the partition
    sizes gives the offsets that convert those numbers to global ranks. Range boundaries come from
    a sample, so the sorted rows are checkpointed before they are counted.
    """
    position_cols = {
        "range_id": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    sorted_df = checkpointed(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats_df = sorted_df.groupBy("range_id").agg(
        count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    last_rank = F.sum("size").over(Window.orderBy("range_id"))
    offsets_df = partition_stats_df.select(
        "range_id", (last_rank - col("last_id")).alias("shift")
    )
    return sorted_df.join(broadcast(offsets_df), "range_id").select(
        (col("row_id") + col("shift")).alias(rank_col), *df.columns
    )

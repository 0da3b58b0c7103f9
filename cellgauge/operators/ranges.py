"""Aggregation on high-cardinality keys, with task sizes independent of the table size.

Spark partially aggregates each input split before shuffling. With nearly unique keys this barely
reduces the data, and the task buffers or spills its whole split. This module range-partitions the
rows to a target partition size first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cellgauge.session import get_rows_per_task, get_task_count

# Expected number of rows sampled per full task when detecting hot keys.
_SAMPLES_PER_TASK = 100


def reduce_in_range_partitions(
    df: DataFrame, key_cols: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range-partition by ``key_cols`` and apply ``reduce_fn``, which must group by those columns.

    Hot keys that would fill a task on their own use normal map-side aggregation, so their rows are
    not shuffled to one partition. Sampling only selects a key's path; both give the same result.
    """
    spark, row_count = df.sparkSession, df.count()
    num_partitions = get_task_count(spark, row_count)
    hot_key_hashes = (
        _find_hot_key_hashes(df, key_cols)
        if row_count > get_rows_per_task(spark)
        else []
    )
    if not hot_key_hashes:
        return reduce_fn(df.repartitionByRange(num_partitions, *key_cols))
    is_hot_key = xxhash64(*key_cols).isin(hot_key_hashes)
    non_skewed_df = df.where(~is_hot_key).repartitionByRange(num_partitions, *key_cols)
    return reduce_fn(non_skewed_df).unionByName(reduce_fn(df.where(is_hot_key)))


def _find_hot_key_hashes(df: DataFrame, key_cols: Sequence[str]) -> list[int]:
    """Return the hashes of keys estimated to fill a task each, so at most about one per task."""
    rows_per_task = get_rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_df = df.select(*key_cols).sample(fraction=fraction, seed=0)
    counts_df = sample_df.groupBy(xxhash64(*key_cols).alias("hash")).count()
    return [
        row.hash
        for row in counts_df.where(col("count") >= fraction * rows_per_task).collect()
    ]

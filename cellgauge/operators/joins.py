"""Joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cellgauge.session import checkpointed

# Default maximum estimated size for a broadcast, and the session config key that overrides it.
BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
BROADCAST_SETTING = "spark.cellgauge.broadcastBytes"

# A key is hot if it has at least this fraction of the rows, so there are at most 10,000 hot keys.
HOT_KEY_FRACTION = 1e-4

_WORD_BYTES = 8


def is_broadcastable(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_THRESHOLD_BYTES))
    )
    size_bytes = df.agg(
        F.sum(lit(_estimate_size_bytes(struct("*"), df.schema)))
    ).first()[0]
    return (size_bytes or 0) <= threshold


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return _WORD_BYTES + zeroifnull(octet_length(value)).cast("bigint")
    if isinstance(data_type, StructType):
        return _WORD_BYTES + sum(
            _estimate_size_bytes(value[f.name], f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        overhead = lit(_WORD_BYTES).cast("bigint")
        element_type = data_type.elementType
        total = aggregate(
            value, overhead, lambda acc, x: acc + _estimate_size_bytes(x, element_type)
        )
        return coalesce(total, overhead)
    return _WORD_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise the join shuffles as usual."""
    return broadcast(df) if is_broadcastable(df) else df


def join_by_day(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Left-join a table with one row per ``measure_date``.

    A daily table has at most 36,525 rows per century regardless of source data volume, so it is
    always broadcast to avoid shuffling ``df``.
    """
    return df.join(broadcast(daily_df), "measure_date", "left").select(
        *df.columns, *daily_df.drop("measure_date").columns
    )


def join_dimension(fact_df: DataFrame, dim_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a dimension table of any size that has one row per join key.

    A small dimension is broadcast. For a large one, only the hot-key rows are broadcast, with a
    fallback to a salted join if those also exceed the threshold. The remaining keys use a shuffle
    join, as none is frequent enough to cause a straggler task. Spark's built-in skew join handling
    does not apply when a join input comes directly from an aggregation, as these inputs do.
    """
    if is_broadcastable(dim_df):
        return fact_df.join(broadcast(dim_df), join_key, "left")
    # Identify hot keys by hash, which has a fixed size regardless of key width.
    frequent_df = fact_df.select(xxhash64(join_key).alias("hash")).freqItems(
        ["hash"], HOT_KEY_FRACTION
    )
    hot_keys_df = broadcast(
        checkpointed(frequent_df.select(explode("hash_freqItems").alias("hot")))
    )

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(hot_keys_df, xxhash64(df[join_key]) == hot_keys_df["hot"], how)

    hot_df = probe_join(
        filter_by_hot_keys(fact_df, "semi"),
        filter_by_hot_keys(dim_df, "semi"),
        join_key,
        struct("*"),
        how="left",
    )
    return hot_df.unionByName(
        filter_by_hot_keys(fact_df, "anti").join(
            filter_by_hot_keys(dim_df, "anti"), join_key, "left"
        )
    )


def probe_join(
    index_df: DataFrame,
    probes_df: DataFrame,
    join_key: str,
    spread_by: Column | str,
    num_shards: int = 64,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join index rows to a request batch's probes; both may have duplicate keys.

    The probes are broadcast if small enough. Otherwise the index rows are salted into
    ``num_shards`` shards by hashing ``spread_by``, and each probe is replicated to every shard.
    """
    if is_broadcastable(probes_df):
        return index_df.join(broadcast(probes_df), join_key, how)
    salted_df = index_df.withColumn("shard", pmod(F.hash(spread_by), lit(num_shards)))
    replicated_df = probes_df.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "shard"], how).drop("shard")


def filter_by_areas(df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Semi-join to ``areas_df`` on ``area_id``; duplicate ids there do not duplicate output rows.

    Call this after grouping by area. If the area list is small, Spark pushes the broadcast filter
    below the aggregation; otherwise the aggregation has already removed the skew from the shuffle.
    """
    return df.join(broadcast_if_small(areas_df.select("area_id")), "area_id", "semi")

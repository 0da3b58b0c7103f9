"""Row and feature sampling for gradient boosting.

Uses Spark's own random number generators, seeded the same way as in ``GBTRegressor``, so that a
given seed produces the same model whether or not the rows are packed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import rand

_RNG_CLASS = "org.apache.spark.util.random.XORShiftRandom"


def sample_for_quantiles(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows used to estimate feature quantiles."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    sample_seed = getattr(spark._jvm, _RNG_CLASS)(seed).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )


def is_in_subsample(fraction: float, seed: int) -> Column:
    """Return a boolean column marking the rows sampled for the tree with this seed."""
    return rand(seed + 1) < fraction


def sample_node_features(
    spark: SparkSession, num_features: int, fraction: float, seed: int
) -> Iterator[list[int]]:
    """Yield the candidate split features for each successive node, using reservoir sampling."""
    seed_rng = getattr(spark._jvm, "java.util.Random")(seed)
    rng_class = getattr(spark._jvm, _RNG_CLASS)
    while True:
        reservoir = list(range(math.ceil(fraction * num_features)))
        rng = rng_class(seed_rng.nextLong())
        for feature in range(len(reservoir), num_features):
            index = int(rng.nextDouble() * (feature + 1))
            if index < len(reservoir):
                reservoir[index] = feature
        yield reservoir

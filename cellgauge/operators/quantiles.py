"""Exact quantiles of any number of rows, without sorting or collecting them."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor


def exact_quantile(
    df: DataFrame, column: str, probability: float, bins: int = 100_000
) -> float:
    """Return the interpolated quantile of a column in [0, 1]. Requires at least one value.

    Builds a distributed histogram with each bin's min, max and count. If the target rank falls
    strictly inside a bin, only that bin is refined recursively. ``bins`` therefore affects the
    number of passes but not the result.
    """
    value = col(column)

    @cache
    def compute_histogram(low: float, high: float) -> list[np.ndarray]:
        in_range_df = df.where(value.between(low, high))
        histogram_df = in_range_df.groupBy(
            floor((value - low) / (high - low) * bins)
        ).agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("size"),
        )
        return [
            array.to_numpy()
            for array in histogram_df.toArrow().sort_by("low").columns[1:]
        ]

    def find_value_at_rank(rank: int, low: float = 0.0, high: float = 1.0) -> float:
        bin_mins, bin_maxes, counts = compute_histogram(low, high)
        bin_idx = np.searchsorted(counts.cumsum(), rank, "right")
        rank = rank - counts[:bin_idx].sum()
        low = float(bin_mins[bin_idx])
        high = float(bin_maxes[bin_idx])
        if rank == 0 or low == high:
            return low
        return (
            high if rank == counts[bin_idx] - 1 else find_value_at_rank(rank, low, high)
        )

    rank = probability * (int(compute_histogram(0.0, 1.0)[2].sum()) - 1)
    lower = find_value_at_rank(math.floor(rank))
    upper = find_value_at_rank(math.ceil(rank))
    return lower + (upper - lower) * (rank - math.floor(rank))

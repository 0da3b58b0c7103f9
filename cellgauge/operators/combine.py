"""Helpers for combining multiple aggregation results into one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_by_group(dfs: Sequence[DataFrame], group_cols: Sequence[str]) -> DataFrame:
    """Merge DataFrames that each have one row per group and share only the grouping columns.

    Unlike a full outer join, this needs one shuffle for any number of inputs, matches null keys,
    and works without grouping columns.
    """
    if len(dfs) == 1:
        return dfs[0]
    union_df = stack(dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in union_df.columns if name not in group_cols
    ]
    return union_df.groupBy(*group_cols).agg(*agg_exprs)

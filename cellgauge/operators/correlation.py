"""Single-pass correlation of multiple column pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cellgauge.functions.aggregates import correlation


class ColumnPair(NamedTuple):
    """Two columns to correlate and the labels for their output row."""

    left: str
    right: str
    labels: Mapping[str, str | int]


def correlate(
    df: DataFrame, pairs: Sequence[ColumnPair], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the labels, ``paired_days`` and ``correlation`` for each group and column pair.

    The input is unpivoted to one row per column pair, since aggregating all pairs as separate
    columns would be too wide for code generation. Partition the input by ``group_cols`` so that
    each task aggregates the unpivoted rows locally, without shuffling them.
    """
    stack_args = ", ".join(
        f"{index}, double(`{pair.left}`), double(`{pair.right}`)"
        for index, pair in enumerate(pairs)
    )
    unpivoted_df = df.select(
        *group_cols, expr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
    )
    if not group_cols:
        # Match global aggregate semantics: return a row per pair even when the input is empty.
        placeholder_df = df.sparkSession.range(0, len(pairs), 1, 1).selectExpr(
            "int(id) AS pair"
        )
        unpivoted_df = unpivoted_df.unionByName(
            placeholder_df, allowMissingColumns=True
        )
    results_df = unpivoted_df.groupBy(*group_cols, "pair").agg(
        correlation(col("x"), col("y")).alias("result")
    )
    label_cols = [
        lit([pair.labels[name] for pair in pairs])[col("pair")].alias(name)
        for name in pairs[0].labels
    ]
    return results_df.select(*group_cols, *label_cols, "result.*")

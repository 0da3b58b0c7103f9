"""Isolation forests (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Random splits part an unusual row from the rest sooner than an ordinary one. A row's isolation score
is ``2 ** -(mean path length / expected path length)``. The reported ``anomaly_score`` is the
training threshold minus that, so **negative means anomalous**.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, explode, lit, pmod, sequence, when, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from cellgauge.ml.trees import (
    TREE_SCHEMA,
    TreeModel,
    Trees,
    cast_to_doubles,
    as_matrix,
    gather,
    level_nodes,
)
from cellgauge.operators.quantiles import exact_quantile
from cellgauge.session import checkpointed, repartition_by_key

ANOMALOUS, NORMAL = -1, 1

# Trees that one task grows together.
_TREES_PER_TASK = 25


@dataclass(frozen=True)
class AnomalyModel(TreeModel):
    """A fitted forest. Its leaves are scaled so that their sum is the exponent of the score."""

    kind = "isolation_forest"
    output_type = pa.int32()

    threshold: float | None = None
    train_anomaly_ratio: float | None = None

    def isolation(self, rows: np.ndarray) -> np.ndarray:
        """The isolation score, from 0 to 1; higher is more unusual."""
        return np.exp2(-self.trees.total(rows))

    def decision(self, rows: np.ndarray) -> np.ndarray:
        """The anomaly score; negative is anomalous."""
        return self.threshold - self.isolation(rows)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.where(self.decision(rows) < 0, ANOMALOUS, NORMAL)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, and from it ``prediction`` and ``is_anomaly``."""
        score = self._column(rows, self.decision, pa.float64())
        return _with_prediction(rows.withColumn("anomaly_score", score))

    def calibrated(self, rows: DataFrame, contamination: float) -> AnomalyModel:
        """This forest with the exact threshold that the given share of ``rows`` exceeds."""
        scored = rows.select(
            self._column(rows, self.isolation, pa.float64()).alias("score")
        )
        scored = checkpointed(scored)
        threshold = exact_quantile(scored, "score", 1 - contamination)
        ratio = scored.agg(avg((col("score") > threshold).cast("int"))).first()[0]
        return replace(self, threshold=threshold, train_anomaly_ratio=ratio)


@dataclass(frozen=True)
class IsolationForest:
    """The settings of a forest, and the two ways to fit it."""

    trees: int = 200
    rows_per_tree: int = 256
    feature_share: float = 0.8
    contamination: float = 0.05
    seed: int = 42

    def fit(
        self, rows: DataFrame, features: Sequence[str], key: Sequence[str]
    ) -> AnomalyModel:
        """Fit one forest on all complete rows; ``key`` must identify a row.

        The rows are read three times: to count them, to deal each tree its sample, and to set the
        threshold. Samples follow from hashes of the key, so neither partitioning nor a retried
        task changes the forest.
        """
        rows = rows.select(
            xxhash64(*key).alias("row_key"), *cast_to_doubles(features)
        ).dropna()
        count = rows.count()
        if count < 2:
            return AnomalyModel(tuple(features), Trees.unsplit(0, 0))
        sample_size = min(self.rows_per_tree, count)

        def grow(dealt: pa.Table) -> pa.Table:
            dealt = dealt.sort_by([("tree", "ascending"), ("draw", "ascending")])
            numbers, starts, tree = np.unique(
                dealt["tree"], return_index=True, return_inverse=True
            )
            drawn = np.flatnonzero(np.arange(len(tree)) - starts[tree] < sample_size)
            hands = as_matrix([dealt[name] for name in features])
            random = np.random.default_rng([self.seed, numbers[0]])
            return self._grow(hands, drawn, tree[drawn], sample_size, random).to_arrow(
                numbers
            )

        tasks = math.ceil(self.trees / _TREES_PER_TASK)
        dealt = self._deal(rows, count).withColumn("task", col("tree") % tasks)
        by_task = dealt.repartitionById(tasks, "task").groupBy("task")
        trees = Trees.from_arrow(by_task.applyInArrow(grow, TREE_SCHEMA).toArrow())
        return AnomalyModel(tuple(features), trees).calibrated(rows, self.contamination)

    def score_each_series(
        self,
        days: DataFrame,
        features: Sequence[str],
        by: Sequence[str],
        is_train: str,
        min_train_days: int,
    ) -> DataFrame:
        """Fit a forest to the train days of each series, and score all of its days with it.

        ``days`` has one complete row per series and ``measure_date``, so the calendar bounds a
        group. Series with too few train days get null scores.
        """

        def fit_and_score(series: pa.Table) -> pa.Table:
            series = series.sort_by("measure_date")
            rows = as_matrix([series[name].cast(pa.float64()) for name in features])
            training = series[is_train].to_numpy()
            if training.sum() < max(2, min_train_days):
                return series.append_column(
                    "anomaly_score", pa.nulls(len(rows), pa.float64())
                )
            isolation = AnomalyModel(
                tuple(features), self._grow_on(rows[training])
            ).isolation(rows)
            threshold = np.quantile(isolation[training], 1 - self.contamination)
            return series.append_column(
                "anomaly_score", pa.array(threshold - isolation)
            )

        schema = StructType([*days.schema, StructField("anomaly_score", DoubleType())])
        return _with_prediction(
            repartition_by_key(days, *by)
            .groupBy(*by)
            .applyInArrow(fit_and_score, schema)
        )

    def _deal(self, rows: DataFrame, count: int) -> DataFrame:
        """Deal each tree a random hand of two to four times the rows that it needs.

        A large table is dealt once, into more hands than there are trees, and only the trees' hands
        leave the scan. A small one is dealt as often as it takes to serve every tree.
        """
        hands = max(1, count // (2 * self.rows_per_tree))
        deals = sequence(lit(0), lit(math.ceil(self.trees / hands) - 1))
        luck = xxhash64("row_key", "deal", lit(self.seed))
        tree = col("deal").cast("bigint") * hands + pmod(luck, lit(hands))
        dealt = rows.withColumn("deal", explode(deals)).where(tree < self.trees)
        placed = dealt.withColumns({"tree": tree.cast("int"), "draw": xxhash64(luck)})
        return placed.drop("row_key", "deal")

    def _grow_on(self, rows: np.ndarray) -> Trees:
        """Grow the whole forest on one series."""
        random = np.random.default_rng(self.seed)
        size = min(self.rows_per_tree, len(rows))
        drawn = [
            random.choice(len(rows), size, replace=False) for _ in range(self.trees)
        ]
        tree = np.repeat(np.arange(self.trees), size)
        return self._grow(rows, np.concatenate(drawn), tree, size, random)

    def _grow(
        self,
        rows: np.ndarray,
        drawn: np.ndarray,
        tree: np.ndarray,
        sample_size: int,
        random: np.random.Generator,
    ) -> Trees:
        """Grow trees a level at a time; row ``drawn[i]`` is in the sample of ``tree[i]``."""
        count, width = tree[-1] + 1, rows.shape[1]
        depth = math.ceil(math.log2(sample_size))
        trees = Trees.unsplit(count, depth)
        shuffled = random.random((count, width)).argsort(axis=1)
        allowed = shuffled[:, : max(1, int(self.feature_share * width))]
        values, starts = rows.ravel(), drawn * width
        node = tree.astype(np.intp)
        path_length = np.zeros(count)
        for level in range(depth):
            choices = np.repeat(allowed, 2**level, axis=0)
            feature, threshold = _sample_splits(values, starts, node, choices, random)
            trees.feature[:, level_nodes(level)] = feature.reshape(count, -1)
            trees.threshold[:, level_nodes(level)] = threshold.reshape(count, -1)
            goes_right = gather(values, starts + gather(feature, node)) > gather(
                threshold, node
            )
            node = 2 * node + goes_right
            path_length = np.repeat(path_length + np.isfinite(threshold), 2)
        path_length += expected_path_length(
            np.bincount(node, minlength=len(path_length))
        )
        scale = self.trees * expected_path_length(np.array(sample_size))
        trees.leaf[:] = path_length.reshape(count, -1) / scale
        return trees


def expected_path_length(size: np.ndarray) -> np.ndarray:
    """How many more splits it would take on average to isolate one of ``size`` rows."""
    several = np.maximum(size, 3)
    harmonic = np.log(several - 1) + np.euler_gamma
    return np.where(size > 2, 2 * harmonic - 2 * (several - 1) / several, size == 2)


def _sample_splits(
    values: np.ndarray,
    starts: np.ndarray,
    node: np.ndarray,
    choices: np.ndarray,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, one of its ``choices`` of feature that varies, and a uniform cut through it.

    A node starts with a random choice. Only the rows of the few nodes where that is constant are
    looked at again for the next.
    """
    nodes, options = choices.shape
    feature = np.zeros(nodes, np.intp)
    threshold = np.full(nodes, np.inf)
    is_open = np.bincount(node, minlength=nodes) > 1
    first_choice = random.integers(options, size=nodes)
    for attempt in range(options):
        trying = np.flatnonzero(is_open)
        feature[trying] = choices[trying, (first_choice[trying] + attempt) % options]
        own = gather(values, starts + gather(feature, node))
        low = np.full(nodes, np.inf)
        high = np.full(nodes, -np.inf)
        np.minimum.at(low, node, own)
        np.maximum.at(high, node, own)
        splits = trying[low[trying] < high[trying]]
        threshold[splits] = random.uniform(low[splits], high[splits])
        if len(splits) == len(trying):
            break
        is_open[splits] = False
        left_over = np.flatnonzero(gather(is_open, node))
        node, starts = node[left_over], starts[left_over]
    return feature, threshold


def _with_prediction(scored: DataFrame) -> DataFrame:
    is_anomaly = col("anomaly_score") < 0
    prediction = when(is_anomaly, ANOMALOUS).when(~is_anomaly, NORMAL)
    return scored.withColumns({"prediction": prediction, "is_anomaly": is_anomaly})

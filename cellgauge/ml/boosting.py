"""Gradient-boosted regression trees with squared error loss, always fitted on the full dataset.

MLlib bins each feature by quantile and runs one Spark job for each level of every tree, so a fit
takes a minute or more for 300 trees of depth 6 even on a thousand rows. For tables with many
series, the same trees are trained from packed rows, which need far less memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asinh, col

from cellgauge.ml.packed_fit import fit_packed
from cellgauge.ml.trees import TreeModel, Trees, cast_to_doubles
from cellgauge.session import checkpointed, new_folder, run_concurrently

# The task count depends only on the row count, so the model is independent of the cluster.
# Every task reports to the driver at each level of each tree. Past the target task count,
# partitions therefore get larger instead, up to a size that can still be cached comfortably.
_ROWS_PER_TASK = 50_000
_TARGET_TASKS = 24
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters, including tree count, depth, and row and feature sampling rates."""

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    bins: int = 64


@dataclass(frozen=True)
class BoostedModel(TreeModel):
    """A fitted tree ensemble that predicts by summing leaf values.

    If ``level`` names a baseline feature, the target and the ``relative`` features are expressed as
    differences from it on an asinh scale, which is log-like but defined at zero. This lets one
    small ensemble model series of different magnitudes.
    """

    kind = "boosted_trees"
    output_type = pa.float64()

    importances: tuple[float, ...] = ()
    level: str | None = None
    relative: tuple[str, ...] = ()

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return self._in_target_units(self.trees.total(self._as_trees_see(rows)), rows)

    def staged(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's prediction after every boosting iteration."""
        raw_predictions = self.trees.running_totals(self._as_trees_see(rows))
        return self._in_target_units(raw_predictions.T, rows).T

    def with_staged_predictions(
        self, rows: DataFrame, name: str = "predictions"
    ) -> DataFrame:
        """Add the staged predictions as an array column."""
        return rows.withColumn(
            name, self._column(rows, self.staged, pa.list_(pa.float64()))
        )

    def _level_of(self, rows: np.ndarray) -> np.ndarray:
        return np.arcsinh(rows[:, self.features.index(self.level)])

    def _as_trees_see(self, rows: np.ndarray) -> np.ndarray:
        if self.level is None:
            return rows
        differences = np.arcsinh(rows) - self._level_of(rows)[:, None]
        return np.where(np.isin(self.features, self.relative), differences, rows)

    def _in_target_units(
        self, raw_predictions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return (
            raw_predictions
            if self.level is None
            else np.sinh(self._level_of(rows) + raw_predictions)
        )


def num_training_tasks(size: int) -> int:
    """Return the number of Spark tasks used to train on ``size`` rows."""
    preferred_tasks = min(math.ceil(size / _ROWS_PER_TASK), _TARGET_TASKS)
    return max(preferred_tasks, math.ceil(size / _MAX_ROWS_PER_TASK))


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    candidates: Sequence[BoostSettings],
    *,
    packed: bool = False,
) -> list[BoostedModel]:
    """Fit one model per candidate, dropping rows with a missing feature or target.

    Candidates that differ only in tree count share one fit, and the fits run concurrently. Rows are
    partitioned and sorted deterministically first, so that random sampling is reproducible.
    ``packed`` produces the same models, with training time that scales linearly on large tables.
    """
    spark = rows.sparkSession
    columns = [*features, target]
    rows = rows.select(cast_to_doubles(columns)).dropna()
    num_rows = rows.count()
    num_tasks = num_training_tasks(num_rows)
    if num_tasks == 0:
        empty_model = BoostedModel(
            tuple(features), Trees.unsplit(0, 0), (0.0,) * len(features)
        )
        return [empty_model] * len(candidates)
    sorted_df = rows.repartition(num_tasks, *columns).sortWithinPartitions(columns)
    if packed:
        fit = partial(fit_packed, sorted_df, num_rows)
    else:
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(sorted_df)
        fit = partial(
            _fit,
            checkpointed(assembled_df.select("features", col(target).alias("label"))),
        )

    by_tree_count = sorted(candidates, key=lambda settings: settings.trees)
    largest_by_config = {
        replace(settings, trees=0): settings for settings in by_tree_count
    }
    fits = run_concurrently(
        spark, *[partial(fit, candidate) for candidate in largest_by_config.values()]
    )
    fits_by_config = dict(zip(largest_by_config, fits))
    models = []
    for settings in candidates:
        trees, gains = fits_by_config[replace(settings, trees=0)]
        feature_gains = gains[: settings.trees].sum(axis=0)
        importances = tuple((feature_gains / (feature_gains.sum() or 1)).tolist())
        models.append(
            BoostedModel(tuple(features), trees.first(settings.trees), importances)
        )
    return models


def fit_relative(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    settings: BoostSettings,
    level: str,
    relative: Sequence[str],
) -> BoostedModel:
    """Fit one model on the complete rows of many series, normalised by the ``level`` feature."""
    differences = {name: asinh(name) - asinh(level) for name in (*relative, target)}
    [model] = fit_boosted(
        rows.withColumns(differences), features, target, [settings], packed=True
    )
    return replace(model, level=level, relative=tuple(relative))


def _fit(examples: DataFrame, settings: BoostSettings) -> tuple[Trees, np.ndarray]:
    model = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=settings.bins,
        seed=settings.seed,
    ).fit(examples)
    spark = examples.sparkSession
    return extract_trees(spark, model, new_folder(spark, "boosted_trees"))


def extract_trees(
    spark: SparkSession, model: GBTRegressionModel, folder: str
) -> tuple[Trees, np.ndarray]:
    """Extract the trees and per-tree feature gains from an MLlib model with numeric features.

    The model is saved to ``folder`` first, because node data is only exposed in the saved files.
    """
    model.write().save(folder)
    node_rows = (
        spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    trees = Trees.unsplit(model.getNumTrees, model.getMaxDepth())
    gains = np.zeros((len(trees), model.numFeatures))
    num_internal_nodes = trees.feature.shape[1]
    for tree_id, weight in enumerate(model.treeWeights):
        stack = [(0, nodes[tree_id, 0])]
        while stack:
            node_index, node = stack.pop()
            if node_index >= num_internal_nodes:
                trees.leaf[tree_id, node_index - num_internal_nodes] = (
                    weight * node.prediction
                )
            elif node.leftChild < 0:
                stack.append((2 * node_index + 1, node))
            else:
                gains[tree_id, node.split.featureIndex] += (
                    weight * node.gain * node.rawCount
                )
                trees.feature[tree_id, node_index] = node.split.featureIndex
                trees.threshold[tree_id, node_index] = (
                    node.split.leftCategoriesOrThreshold[0]
                )
                stack.append((2 * node_index + 1, nodes[tree_id, node.leftChild]))
                stack.append((2 * node_index + 2, nodes[tree_id, node.rightChild]))
    return trees, gains

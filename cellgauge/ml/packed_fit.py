"""Gradient boosting for large tables: builds the same trees as ``GBTRegressor`` from packed rows.

MLlib caches several objects per row and reads them at every level of every tree, which gets very
slow once they exceed executor memory. A packed row with nine features takes 30 bytes. Binning,
random sampling and split selection all match MLlib.

``stats`` arrays hold the count, sum and sum of squares along the first axis.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cellgauge.ml import draws
from cellgauge.ml.packed_rows import (
    RowBlock,
    Splits,
    histograms,
    pack_rows,
    update_predictions,
)
from cellgauge.ml.trees import Trees, as_matrix

if TYPE_CHECKING:
    from cellgauge.ml.boosting import BoostSettings

# As in MLlib, bin edges are estimated from about this many rows. Training still uses all rows.
_QUANTILE_SAMPLE_ROWS = 10_000

# Recompute predictions from the checkpoint after this many trees to keep the RDD lineage short.
_TREES_PER_LINEAGE = 10

_EPSILON = np.finfo(float).eps


def fit_packed(
    examples: DataFrame, size: int, settings: BoostSettings
) -> tuple[Trees, np.ndarray]:
    """Train on ``size`` rows of features and a label; return the trees and their feature gains."""
    trees = Trees.unsplit(settings.trees, settings.depth)
    cuts, packed_rdd = _bin_features(examples, size, settings)
    gains = np.zeros((len(trees), len(cuts)))
    fitted_trees = []
    cached_rdds = []
    try:
        for tree in range(len(trees)):
            if tree % _TREES_PER_LINEAGE:
                blocks = update_predictions(cached_rdds[-1], fitted_trees[-1:])
            else:
                blocks = update_predictions(packed_rdd, tuple(fitted_trees))
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            splits, means, feature_gains = _grow(
                examples.sparkSession, blocks, tree, cuts, settings
            )
            if tree:
                cached_rdds.pop(0).unpersist()
            weight = settings.learning_rate if tree else 1.0
            fitted_trees.append((splits, weight * means))
            gains[tree] = weight * feature_gains
            _store_complete_tree(trees, tree, *fitted_trees[-1], cuts)
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees, gains


def _bin_features(
    examples: DataFrame, size: int, settings: BoostSettings
) -> tuple[list[np.ndarray], RDD[RowBlock]]:
    """Return each feature's bin edges and all rows, binned and packed into blocks."""
    bins = min(settings.bins, size)
    fraction = min(1.0, max(bins**2, _QUANTILE_SAMPLE_ROWS) / size)
    seeds = range(settings.seed, settings.seed + settings.trees)
    sample_flags = [draws.is_in_subsample(settings.row_share, seed) for seed in seeds]
    examples.persist(StorageLevel.DISK_ONLY)
    try:
        sample = as_matrix(
            draws.sample_for_quantiles(examples, fraction, settings.seed)
            .toArrow()
            .columns
        )
        cuts = [
            _compute_bin_edges(values, fraction * size, bins)
            for values in sample.T[:-1]
        ]
        return cuts, pack_rows(examples, cuts, sample_flags)
    finally:
        examples.unpersist()


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Pick midpoints as equal-frequency bin edges, zero-padding the sample to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    num_zeros = expected_size - counts.sum()
    if num_zeros > 100 * _EPSILON * counts.sum():
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = counts.cumsum()
    if len(midpoints) < bins:
        return midpoints
    cuts, target_count = [], expected_size / bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            cuts.append(midpoint)
            target_count += expected_size / bins
    return np.array(cuts)


def _grow(
    spark: SparkSession,
    blocks: RDD[RowBlock],
    tree: int,
    cuts: Sequence[np.ndarray],
    settings: BoostSettings,
) -> tuple[Splits, np.ndarray, np.ndarray]:
    """Build a tree with one Spark job per level; return its splits, node means and feature gains."""
    feature_subsets = draws.sample_node_features(
        spark, len(cuts), settings.feature_share, settings.seed + tree
    )
    shape = (len(cuts), max(map(len, cuts)) + 1)
    splits = {}
    stats = {}
    feature_gains = np.zeros(len(cuts))
    active_nodes = [0]
    for _ in range(max(1, settings.depth)):
        if not active_nodes:
            break
        node_histograms, children = (
            histograms(blocks, tree, splits, active_nodes, *shape),
            [],
        )
        for node in active_nodes:
            stats.setdefault(node, node_histograms[node][:, 0].sum(axis=1))
            features = next(feature_subsets)
            candidates = [
                (feature, cut)
                for feature in features
                for cut in range(len(cuts[feature]))
            ]
            if not candidates:
                continue
            left, right = _split_totals(node_histograms[node], candidates)
            if node == 0:
                stats[node] = left[:, 0] + right[:, 0]
            split_gains = _variance_reduction(stats[node], left, right)
            best = split_gains.argmax()
            if split_gains[best] > 0 and settings.depth:
                splits[node] = candidates[best]
                feature_gains[candidates[best][0]] += split_gains[best] * stats[node][0]
                stats[2 * node + 1], stats[2 * node + 2] = left[:, best], right[:, best]
                children += [2 * node + 1, 2 * node + 2]
        active_nodes = [
            node
            for node in reversed(children)
            if abs(_variance(stats[node])) >= _EPSILON
        ]
    means = np.zeros(2 ** (settings.depth + 1) - 1)
    for node, (count, total, _) in stats.items():
        means[node] = total / count if count else 0
    return splits, means, feature_gains


def _split_totals(
    histogram: np.ndarray, candidates: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right child stats for each candidate ``(feature, cut)`` split."""
    features, cuts = np.transpose(candidates)
    cumulative_stats = histogram.cumsum(axis=2)
    left = cumulative_stats[:, features, cuts]
    return left, cumulative_stats[:, features, -1] - left


def _variance_reduction(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the variance reduction of each split, or zero if either child is empty."""
    gain = _variance(parent)
    for child in (left, right):
        gain = gain - child[0] / max(parent[0], 1) * _variance(child)
    return np.where((left[0] > 0) & (right[0] > 0), gain, 0)


def _variance(stats: np.ndarray) -> np.ndarray:
    count = np.maximum(stats[0], 1)
    total = stats[1]
    sum_squares = stats[2]
    return (sum_squares - total * total / count) / count


def _store_complete_tree(
    trees: Trees,
    tree: int,
    splits: Splits,
    values: np.ndarray,
    cuts: Sequence[np.ndarray],
) -> None:
    """Store a tree as a complete binary tree; unsplit nodes pass their value to the left child."""
    values = values.copy()
    num_internal_nodes = trees.feature.shape[1]
    for node in range(num_internal_nodes):
        if node in splits:
            feature, cut = splits[node]
            trees.feature[tree, node], trees.threshold[tree, node] = (
                feature,
                cuts[feature][cut],
            )
        else:
            values[2 * node + 1] = values[node]
    trees.leaf[tree] = values[num_internal_nodes:]

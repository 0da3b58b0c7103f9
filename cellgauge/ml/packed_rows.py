"""Compact block storage for training rows, and the Spark operations on those blocks.

Each row takes one byte per feature and one bit per tree, plus its label and prediction. Tasks
process one block at a time, and the driver collects only one histogram per tree node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row

from cellgauge.ml.trees import gather
from cellgauge.session import checkpointed

_BLOCK_BYTES = 2_000_000
_HISTOGRAMS_PER_TASK = 250

# Maps each internal node to its split feature and the last bin that goes left. Parents must precede
# their children. The root is 0, and the children of node n are 2n + 1 and 2n + 2.
Splits = Mapping[int, tuple[int, int]]


class RowBlock(NamedTuple):
    """A block of consecutive rows, indexed along the last axis of each array."""

    bins: np.ndarray
    drawn: np.ndarray
    labels: np.ndarray
    predicted: np.ndarray

    def nodes(self, splits: Splits) -> np.ndarray:
        """Return the ID of the deepest node that each row reaches."""
        node_ids = np.zeros(
            len(self.labels), np.min_scalar_type(2 * max(splits, default=0) + 2)
        )
        for node, (feature, split_bin) in splits.items():
            child_offset = (self.bins[feature] > split_bin).astype(node_ids.dtype) + (
                node + 1
            )
            node_ids += child_offset * (node_ids == node)
        return node_ids


def pack_rows(
    examples: DataFrame, cuts: Sequence[np.ndarray], sample_flags: Sequence[Column]
) -> RDD[RowBlock]:
    """Pack rows (features, then label) into blocks and checkpoint them to shared storage.

    ``cuts`` holds each feature's bin edges, and ``sample_flags`` marks the rows sampled per tree.
    """
    num_features = len(cuts)
    bin_dtype = np.min_scalar_type(max(map(len, cuts)))
    bitmasks = [
        sum(
            flag.cast("int") * 2**bit
            for bit, flag in enumerate(sample_flags[start : start + 8])
        )
        for start in range(0, len(sample_flags), 8)
    ]
    rows_per_block = math.ceil(
        _BLOCK_BYTES / (num_features * bin_dtype.itemsize + len(bitmasks) + 16)
    )

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, rows_per_block):
            columns = [column.to_numpy() for column in table.columns]
            arrays = {
                "bins": np.array(list(map(np.searchsorted, cuts, columns)), bin_dtype),
                "drawn": np.array(columns[num_features + 1 :], np.uint8),
                "labels": columns[num_features],
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def decode_block(row: Row) -> RowBlock:
        labels = np.frombuffer(row.labels)
        bins = np.frombuffer(row.bins, bin_dtype).reshape(-1, len(labels))
        sample_bits = np.frombuffer(row.drawn, np.uint8).reshape(-1, len(labels))
        return RowBlock(bins, sample_bits, labels, np.zeros(len(labels)))

    flagged_df = examples.select("*", *bitmasks)
    flagged_df = flagged_df.toDF(
        *[f"column_{index}" for index in range(len(flagged_df.columns))]
    )
    packed_df = flagged_df.mapInArrow(
        encode_blocks, "bins binary, drawn binary, labels binary"
    )
    return checkpointed(packed_df).rdd.map(decode_block)


def _rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= rows:
            yield table.slice(0, rows)
            table = table.slice(rows)
        pending = table.to_batches() if table.num_rows else []
    if pending:
        yield pa.Table.from_batches(pending)


def update_predictions(
    blocks: RDD[RowBlock], trees: Sequence[tuple[Splits, np.ndarray]]
) -> RDD[RowBlock]:
    """Add each tree's output to the predictions; ``trees`` holds (splits, node values) pairs."""

    def update_block(block: RowBlock) -> RowBlock:
        predictions = block.predicted
        for splits, node_values in trees:
            predictions = predictions + gather(node_values, block.nodes(splits))
        return block._replace(predicted=predictions)

    return blocks.map(update_block)


def histograms(
    blocks: RDD[RowBlock],
    tree: int,
    splits: Splits,
    nodes: Sequence[int],
    features: int,
    bins: int,
) -> dict[int, np.ndarray]:
    """Aggregate the count, sum and sum of squares of a tree's targets by node, feature and bin.

    The first tree fits the labels; later trees fit the negative gradient of the squared error. Sums
    accumulate in row order, then partition order, so rounding and tie-breaking are deterministic.
    """
    # Each node gets a contiguous range of bins. An extra range at the end collects excluded rows.
    discard_offset = len(nodes) * bins
    offsets = np.full(2 * max(splits, default=0) + 3, discard_offset)
    offsets[list(nodes)] = range(0, discard_offset, bins)

    def aggregate_partition(
        index: int, partition: Iterable[RowBlock]
    ) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        counts = np.zeros((features, discard_offset + bins))
        # One complex number holds both the sum and the sum of squares, which saves a pass.
        sums = np.zeros(counts.shape, complex)
        for block in partition:
            is_sampled = block.drawn[tree // 8] & 2 ** (tree % 8)
            row_offsets = np.where(
                is_sampled, gather(offsets, block.nodes(splits)), discard_offset
            )
            targets = 2 * (block.labels - block.predicted) if tree else block.labels
            target_powers = targets.astype(complex)
            target_powers.imag = targets * targets
            for feature, feature_bins in enumerate(block.bins):
                bin_indices = row_offsets + feature_bins
                counts[feature] += np.bincount(
                    bin_indices, minlength=discard_offset + bins
                )
                np.add.at(sums[feature], bin_indices, target_powers)
        stats = np.stack([counts, sums.real, sums.imag])
        return (
            (node, (index, stats[..., offsets[node] : offsets[node] + bins]))
            for node in nodes
        )

    num_tasks = math.ceil(blocks.getNumPartitions() * len(nodes) / _HISTOGRAMS_PER_TASK)
    by_node = blocks.mapPartitionsWithIndex(aggregate_partition).groupByKey(num_tasks)
    return by_node.mapValues(
        lambda partials: sum(partial for _, partial in sorted(partials))
    ).collectAsMap()

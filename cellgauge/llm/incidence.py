"""Build a reduced sparse incidence matrix of documents by word n-grams for computing overlaps.

A column that occurs in only one document contributes to no overlap and is dropped. Columns that
occur in the same documents are merged into one, weighted by their count. This preserves the
off-diagonal product of the matrix with its transpose, and makes a passage of any length one entry.

Entries are shuffled in packed binary tiles, at about nine bytes each; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cellgauge.llm.arrays import (
    TextBuffer,
    combine_hashes,
    find_equal_runs,
    find_sorted,
    hash_spans,
    mix64,
    lengths_to_offsets,
    sum_runs,
    iter_slices,
    hash_windows,
)
from cellgauge.session import materialize_as_parquet

# Target entries per block reduced by a task, so the block count scales with the corpus.
BLOCK_ENTRIES = 1_000_000

# A column is hot if it occurs this often in one slice. The hottest are broadcast (16 MB at most)
# and spread over all blocks to avoid skew. Every other column is counted in the block it hashes to.
HOT_SHINGLE_THRESHOLD = 8
MAX_HOT_COLUMNS = 1_000_000

_SLICE_BYTES = 4 << 20
_TILE_SCHEMA = "block int, tile binary"
_ROW_SCHEMA = "doc_id long, columns array<long>, weights array<long>"


def build_incidence_rows(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` per document, and the matrix rows of documents that share a shingle.

    ``texts`` must have a unique ``doc_id`` and a ``text``, and is scanned twice. Each row lists its
    merged ``columns`` and their ``weights`` in the same global order, with rare columns first.
    """
    sc = texts.sparkSession.sparkContext
    stats = texts.mapInArrow(
        partial(_compute_shingle_stats, width), "doc_id long, column long, n long"
    )
    stats = materialize_as_parquet(stats, "shingle_census")
    sizes = stats.where("doc_id IS NOT NULL").select(
        "doc_id", col("n").alias("n_shingles")
    )
    hot_columns = (
        stats.where("doc_id IS NULL")
        .groupBy("column")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "column")
        .limit(MAX_HOT_COLUMNS)
        .toArrow()
        .sort_by("column")
    )
    hot = sc.broadcast((hot_columns["column"].to_numpy(), hot_columns["n"].to_numpy()))
    n_entries = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    n_blocks = max(n_entries // BLOCK_ENTRIES, 4 * sc.defaultParallelism)

    def merge_columns(tiles: pa.Table) -> pa.Table:
        return _merge_columns(tiles, hot, n_blocks)

    tiles = texts.mapInArrow(
        partial(_partition_by_column, width, hot, n_blocks), _TILE_SCHEMA
    )
    merged = tiles.groupBy("block").applyInArrow(merge_columns, _TILE_SCHEMA)
    return sizes, merged.groupBy("block").applyInArrow(_assemble_rows, _ROW_SCHEMA)


def shingle_sets(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
    texts = TextBuffer.of(pc.ascii_lower(strings))
    words = texts.words()
    word_counts = np.bincount(words.owners, minlength=texts.size)
    # Zero padding between texts completes the single shingle of a text with too few words.
    padded = np.zeros(len(words.starts) + texts.size * width, np.uint64)
    padded[np.arange(len(words.starts)) + words.owners * width] = hash_spans(
        texts.data, words
    )
    windows = hash_windows(padded, width).view(np.int64)
    lengths = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = lengths_to_offsets(word_counts + width)
    hashes = np.concatenate(
        [np.sort(windows[start : start + n]) for start, n in zip(starts, lengths)]
    )
    text_idx = np.repeat(np.arange(texts.size), lengths)
    run_starts, _ = find_equal_runs(hashes, text_idx)
    return hashes[run_starts], np.bincount(text_idx[run_starts], minlength=texts.size)


def _iter_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            rows = batch[row_slice].sort_by("doc_id")
            yield rows["doc_id"].to_numpy(), *shingle_sets(rows["text"], width)


def _compute_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count and the frequencies of each slice's hot columns."""
    for ids, columns, sizes in _iter_shingle_sets(width, batches):
        columns = np.sort(columns)
        run_starts, counts = find_equal_runs(columns)
        is_hot = counts >= HOT_SHINGLE_THRESHOLD
        null_ids = pa.nulls(is_hot.sum(), pa.int64())
        null_columns = pa.nulls(len(ids), pa.int64())
        field_names = ["doc_id", "column", "n"]
        yield pa.record_batch([ids, null_columns, sizes], field_names)
        yield pa.record_batch(
            [null_ids, columns[run_starts[is_hot]], counts[is_hot]], field_names
        )


def _partition_by_column(
    width: int, hot: Broadcast, blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition entries by column, or by document id for hot columns."""
    for ids, columns, sizes in _iter_shingle_sets(width, batches):
        ids = np.repeat(ids, sizes)
        is_hot = pc.is_in(columns, pa.array(hot.value[0])).to_numpy(
            zero_copy_only=False
        )
        yield _pack_tiles(
            _hash_partition(np.where(is_hot, ids, columns), blocks), ids, [columns]
        )


def _merge_columns(tiles: pa.Table, hot: Broadcast, blocks: int) -> pa.Table:
    """Merge shared columns by a hash of their document set, then repartition by document id."""
    ids, columns = _unpack_tiles(tiles)
    order = np.argsort(columns)
    ids, columns = ids[order], columns[order]
    run_starts, local_counts = find_equal_runs(columns)
    keys, doc_freq = (
        mix64(sum_runs(mix64(ids), local_counts)).view(np.int64),
        local_counts.copy(),
    )
    # A block holds only part of a hot column, so hot columns keep their original key.
    is_hot, hot_idx = find_sorted(hot.value[0], columns[run_starts])
    keys[is_hot], doc_freq[is_hot] = hot.value[0][hot_idx], hot.value[1][hot_idx]

    is_shared = doc_freq > 1
    ids = ids[np.repeat(is_shared, local_counts)]
    keys = np.repeat(keys[is_shared], local_counts[is_shared])
    freq_bins = np.repeat(
        (4 * np.log2(doc_freq[is_shared])).astype(np.int64), local_counts[is_shared]
    )
    order = np.lexsort((keys, ids))
    run_starts, weights = find_equal_runs(ids[order], keys[order])
    ids, keys, freq_bins = (
        values[order[run_starts]] for values in (ids, keys, freq_bins)
    )
    return pa.table(
        _pack_tiles(_hash_partition(ids, blocks), ids, [keys, freq_bins, weights])
    )


def _assemble_rows(tiles: pa.Table) -> pa.Table:
    """Build matrix rows by summing the partial weights for each document and merged column."""
    ids, keys, freq_bins, weights = _unpack_tiles(tiles)
    order = np.lexsort((keys, freq_bins, ids))
    run_starts, run_lengths = find_equal_runs(ids[order], keys[order])
    ids, keys, weights = (
        ids[order[run_starts]],
        keys[order[run_starts]],
        sum_runs(weights[order], run_lengths),
    )
    keys = combine_hashes(keys.view(np.uint64), weights).view(np.int64)
    run_starts, row_lengths = find_equal_runs(ids)
    offsets = pa.array(lengths_to_offsets(row_lengths), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (keys, weights)
    ]
    return pa.table([ids[run_starts], *list_arrays], ["doc_id", "columns", "weights"])


def _hash_partition(keys: np.ndarray, blocks: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(blocks)).astype(np.min_scalar_type(blocks))


def _pack_tiles(
    blocks: np.ndarray, ids: np.ndarray, values: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Serialize entries into one binary tile per block. Entries must be in ascending id order.

    A tile stores its first id, the field count and byte widths, and then the fields: the
    delta-encoded ids followed by each array in ``values``.
    """
    order = np.argsort(blocks, kind="stable")
    blocks, ids = blocks[order], ids[order]
    run_starts, run_lengths = find_equal_runs(blocks)
    deltas = np.diff(ids, prepend=ids[:1])
    deltas[run_starts] = 0
    fields = [
        field.view(np.uint64) for field in (deltas, *(value[order] for value in values))
    ]
    fields = [
        field.astype(np.min_scalar_type(field.max(initial=0))) for field in fields
    ]
    header = bytes([len(fields), *(field.itemsize for field in fields)])
    tiles = [
        b"".join(
            [
                ids[start : start + 1],
                header,
                *(field[start : start + n] for field in fields),
            ]
        )
        for start, n in zip(run_starts.tolist(), run_lengths.tolist())
    ]
    columns = [pa.array(blocks[run_starts], pa.int32()), pa.array(tiles, pa.binary())]
    return pa.record_batch(columns, ["block", "tile"])


def _unpack_tiles(tiles: pa.Table) -> list[np.ndarray]:
    """Deserialize tiles into concatenated arrays of ids and values."""
    unpacked = []
    for tile in tiles["tile"].to_pylist():
        offset = 9 + tile[8]
        widths = tile[9:offset]
        n_entries = (len(tile) - offset) // sum(widths)
        fields = []
        for width in widths:
            fields.append(
                np.frombuffer(tile, f"u{width}", n_entries, offset).astype(np.int64)
            )
            offset += width * n_entries
        unpacked.append(
            [np.frombuffer(tile, np.int64, 1) + fields[0].cumsum(), *fields[1:]]
        )
    return [np.concatenate(field) for field in zip(*unpacked)]

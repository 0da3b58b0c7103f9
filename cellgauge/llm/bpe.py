"""Byte-level BPE encoding and decoding using the vocabulary from a ``tokenizer.json`` file.

Each pre-tokenized piece gets a segment tree whose leaves are its adjacent pairs, keyed by merge
rank and then position. The root is the leftmost pair with the lowest rank. Merging it updates three
leaves, and each update propagates in logarithmic time, which avoids quadratic cost on long pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellgauge.llm.arrays import (
    TextBuffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)
from cellgauge.llm.frames import sanitize_text, with_arrow_columns
from cellgauge.llm.pieces import character_classes, pretokenize

# Pieces up to this length are merged in vectorized batches, with one tree per array row.
_BATCHED_BYTES = 64
# Total number of leaves per batch, chosen so that the trees fit in the CPU cache.
_BATCH_LEAVES = 1 << 16
# Larger slices contain more duplicate pieces, and each distinct piece is merged only once.
_SLICE_BYTES = 4 << 20


class Vocabulary(NamedTuple):
    """Array-backed tokenizer vocabulary. Its size depends on the tokenizer file, not the corpus.

    A pair is encoded as ``left * vocab_size + right``. ``pairs`` and ``merged`` are in rank order
    and end with a "no merge" sentinel. ``slots`` is an open-addressing hash table from pair to
    rank. ``classes`` identifies letters, digits and whitespace by code point.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    slots: np.ndarray
    spellings: pa.Array
    added: dict[str, int]
    classes: np.ndarray

    @property
    def no_merge(self) -> int:
        return len(self.pairs) - 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of token ids. A negative id means no token."""
        pairs = np.where(
            (left < 0) | (right < 0), -1, left * len(self.spellings) + right
        )
        indices = _initial_hash_slots(pairs, len(self.slots))
        ranks = self.slots[indices]
        pending = np.flatnonzero(
            (ranks != self.no_merge) & (self.pairs[ranks] != pairs)
        )
        while len(pending):
            indices[pending] = (indices[pending] + 1) % len(self.slots)
            ranks[pending] = probed = self.slots[indices[pending]]
            pending = pending[
                (probed != self.no_merge) & (self.pairs[probed] != pairs[pending])
            ]
        return ranks


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE ``tokenizer.json``, raising ``ValueError`` on unsupported settings."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _check_supported(config)
    ids = config["model"]["vocab"]
    added = {token["content"]: token["id"] for token in config.get("added_tokens", [])}
    byte_chars = _bytes_to_unicode()
    to_bytes = {ord(char): byte for byte, char in enumerate(byte_chars)}
    token_bytes = [b""] * (max(chain(ids.values(), added.values())) + 1)
    for token, token_id in ids.items():
        token_bytes[token_id] = token.translate(to_bytes).encode("latin-1", "replace")
    for token, token_id in added.items():
        token_bytes[token_id] = token.encode()

    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    pairs = np.array(
        [ids[left] * len(token_bytes) + ids[right] for left, right in merges] + [-1]
    )
    slots = np.full(8 << len(merges).bit_length(), len(merges), np.int32)
    for rank, slot in enumerate(_initial_hash_slots(pairs[:-1], len(slots)).tolist()):
        while slots[slot] != len(merges):
            slot = (slot + 1) % len(slots)
        slots[slot] = rank
    merged = np.array([ids[left + right] for left, right in merges] + [-1])
    byte_ids = np.array([ids[char] for char in byte_chars])
    token_bytes = pa.array(token_bytes, pa.binary())
    return Vocabulary(
        byte_ids, pairs, merged, slots, token_bytes, added, character_classes()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize text into ``token_ids`` without a shuffle, replacing any column with that name.

    Special tokens are never inserted, but any that appear in the text are encoded. Null or empty
    text produces no tokens. Long texts are not truncated, and all rows are kept, even duplicates.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [encode_texts(texts, Vocabulary(*vocab_bc.value))]

    inputs = [sanitize_text(text_column)]
    return with_arrow_columns(
        docs, inputs, "token_ids array<int>", encode_batch, _SLICE_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, replacing any column with that name.

    Special tokens are included in the output. Null and unknown ids are skipped, a null list decodes
    to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokens_bc = df.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens_bc.value)))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = pa.LargeListArray.from_arrays(
            offsets, tokens_bc.value.take(valid_ids).fill_null(b"")
        )
        return [
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ]
        ]

    return with_arrow_columns(df, [col(ids_column)], "decoded string", decode_batch)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    pieces, counts = pretokenize(texts, vocabulary.classes, vocabulary.added)
    dict_encoded = pieces.dictionary_encode()
    tokens, starts, lengths = _encode_pieces(dict_encoded.dictionary, vocabulary)
    indices = dict_encoded.indices.to_numpy()
    offsets = pa.array(
        lengths_to_offsets(sum_runs(lengths[indices], counts)), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, tokens[concat_ranges(starts[indices], lengths[indices])]
    )


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode distinct pieces, returning a flat token array and each piece's start and length."""
    data, offsets = TextBuffer.of(pieces)
    sizes = np.diff(offsets)
    symbols = vocabulary.byte_ids[data]
    added_indices = pc.index_in(pieces, pa.array(list(vocabulary.added), pa.string()))
    added_indices = added_indices.fill_null(-1).to_numpy()
    starts = added_indices.astype(np.int64)
    lengths = np.ones(len(sizes), np.int64)
    tokens = [np.array(list(vocabulary.added.values()), np.int64)]

    widths = np.where(
        added_indices < 0, 1 << np.ceil(np.log2(sizes)).astype(np.int64), 0
    )
    for width, rows in _batch_by_width(widths):
        merge = _merge_vectorized if width <= _BATCHED_BYTES else _merge_sequential
        ids = symbols[concat_ranges(offsets[rows], sizes[rows])]
        ids, lengths[rows] = merge(ids, sizes[rows], width, vocabulary)
        starts[rows] = sum(map(len, tokens)) + lengths_to_offsets(lengths[rows])[:-1]
        tokens.append(ids)
    return np.concatenate(tokens).astype(np.int32), starts, lengths


def _batch_by_width(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield batches of piece indices grouped by tree width, skipping pieces that need no tree."""
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        batch_size = max(1, _BATCH_LEAVES // width)
        for start in range(0, len(rows), batch_size):
            yield width, rows[start : start + batch_size]


def _build_merge_trees(
    ids: np.ndarray, sizes: np.ndarray, width: int, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Build a symbol row and a segment tree for each piece, both of length ``2 * width``.

    Symbols occupy the second half, each at the leaf index of the pair it starts, padded with -1.
    Node ``n`` has children ``2n`` and ``2n + 1``, and each key is ``rank * width + position``.
    """
    symbols = np.full((len(sizes), 2 * width), -1)
    leaves = symbols[:, width:]
    leaves[np.arange(width) < sizes[:, None]] = ids
    next_symbols = np.roll(symbols, -1, axis=1)[:, width:]
    ranks = vocabulary.ranks(leaves.ravel(), next_symbols.ravel()).astype(np.int64)
    trees = np.zeros_like(symbols)
    trees[:, width:] = ranks.reshape(-1, width) * width + np.arange(width)
    level = width
    while level > 1:
        children = trees[:, level : 2 * level]
        trees[:, level // 2 : level] = np.minimum(children[:, 0::2], children[:, 1::2])
        level //= 2
    return symbols, trees


def _build_leaf_links(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Build previous and next pointers for the leaves. Node 0 is a sentinel with no symbol."""
    nodes = np.arange(2 * width)
    return np.where(nodes > width, nodes - 1, 0), (nodes + 1) % (2 * width)


def _merge_vectorized(
    ids: np.ndarray, sizes: np.ndarray, width: int, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE to short pieces in bulk, merging the root of every unfinished tree per iteration."""
    symbols, trees = (
        array.ravel() for array in _build_merge_trees(ids, sizes, width, vocabulary)
    )
    prev_leaf, next_leaf = (
        np.tile(links, len(sizes)) for links in _build_leaf_links(width)
    )
    no_merge_key = vocabulary.no_merge * width
    rows = np.arange(len(sizes)) * 2 * width
    while len(rows := rows[trees[rows + 1] < no_merge_key]):
        ranks, left = np.divmod(trees[rows + 1], width)
        left += width
        right = next_leaf[rows + left]
        before = prev_leaf[rows + left]
        after = next_leaf[rows + right]
        symbols[rows + left], symbols[rows + right] = vocabulary.merged[ranks], -1
        next_leaf[rows + left], prev_leaf[rows + after] = after, left

        offsets = np.concatenate([rows, rows, rows[before > 0]])
        nodes = np.concatenate([left, right, before[before > 0]])
        indices = offsets + nodes
        ranks = vocabulary.ranks(
            symbols[indices], symbols[offsets + next_leaf[indices]]
        )
        trees[indices] = ranks * width + nodes - width
        for _ in range(width.bit_length() - 1):
            nodes >>= 1
            children = offsets + 2 * nodes
            trees[offsets + nodes] = np.minimum(trees[children], trees[children + 1])
    return symbols[symbols >= 0], (symbols >= 0).reshape(len(sizes), -1).sum(axis=1)


def _merge_sequential(
    ids: np.ndarray, sizes: np.ndarray, width: int, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE to long pieces one at a time, as there are too few to amortize NumPy overhead."""
    rank_by_pair = dict(zip(vocabulary.pairs[:-1].tolist(), range(vocabulary.no_merge)))
    vocab_size = len(vocabulary.spellings)
    no_merge = vocabulary.no_merge
    pieces, trees = _build_merge_trees(ids, sizes, width, vocabulary)
    for symbols, tree in zip(map(memoryview, pieces), map(memoryview, trees)):
        prev_leaf, next_leaf = map(memoryview, _build_leaf_links(width))
        while tree[1] < no_merge * width:
            rank = tree[1] // width
            left = tree[1] % width + width
            right = next_leaf[left]
            symbols[left], symbols[right] = int(vocabulary.merged[rank]), -1
            next_leaf[left], prev_leaf[next_leaf[right]] = next_leaf[right], left
            for node in filter(None, (left, right, prev_leaf[left])):
                first = symbols[node]
                second = symbols[next_leaf[node]]
                pair = first * vocab_size + second if min(first, second) >= 0 else None
                tree[node] = rank_by_pair.get(pair, no_merge) * width + node - width
                while node > 1 and tree[node >> 1] != (
                    key := min(tree[node], tree[node ^ 1])
                ):
                    node >>= 1
                    tree[node] = key
    return pieces[pieces >= 0], (pieces >= 0).sum(axis=1)


def _initial_hash_slots(pairs: np.ndarray, num_slots: int) -> np.ndarray:
    return mix64(pairs).view(np.int64) & (num_slots - 1)


def _bytes_to_unicode() -> list[str]:
    """Map bytes to characters: printable bytes to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in options)
        or any(
            token.get(flag)
            for token in config.get("added_tokens", [])
            for flag in flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")

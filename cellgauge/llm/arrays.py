"""Array helpers for the work inside tasks: slices of text, word boundaries, hashes and runs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size, so memory does not follow the Arrow batch size.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LANE_BYTES = 8
_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges of some texts, in order, and the number of the text that each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class TextBuffer(NamedTuple):
    """UTF-8 texts back to back: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """View Arrow strings as bytes; a null is an empty text."""
        strings = strings.fill_null("").cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def is_space(self) -> np.ndarray:
        """Mark ASCII white space: the blank, and tab to carriage return."""
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def runs(self, is_inside: np.ndarray) -> Spans:
        """The longest runs of marked bytes; none crosses from one text into the next."""
        continues = np.zeros(len(self.data) + 1, bool)
        continues[1:-1] = is_inside[1:] & is_inside[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(is_inside & ~continues[:-1])
        ends = np.flatnonzero(is_inside & ~continues[1:]) + 1
        per_text = np.diff(np.searchsorted(starts, self.offsets))
        return Spans(starts, ends, np.repeat(np.arange(self.size), per_text))

    def words(self) -> Spans:
        return self.runs(~self.is_space())

    def count(self, is_marked: np.ndarray) -> np.ndarray:
        """The number of marked bytes in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(is_marked), self.offsets))


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut values into ranges of rows of about ``limit`` bytes or list items; none is split."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(length(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        reach = limit + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = values.astype(np.uint64)
    values += _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Extend hashes by one more value each; the order matters."""
    return first * _INCREMENT + second.astype(np.uint64, copy=False)


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each non-empty span, read eight at a time."""
    lengths = spans.ends - spans.starts
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def lane_at(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            combine_hashes(
                mix64(lanes[starts] & _LANE_MASKS[np.minimum(left, _LANE_BYTES)]), left
            )
        )

    hashes = lane_at(spans.starts, lengths)
    longer = np.flatnonzero(lengths > _LANE_BYTES)
    further = (lengths[longer] - 1) // _LANE_BYTES
    of_span = np.repeat(longer, further)
    skipped = _LANE_BYTES * concat_ranges(1, further)
    rest = lane_at(spans.starts[of_span] + skipped, lengths[of_span] - skipped)
    hashes[longer] += sum_runs(rest, further)
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each value with the ``width - 1`` after it; past the end, zeros follow."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    windows = hashes
    for step in range(1, width):
        windows = combine_hashes(windows, padded[step : step + len(hashes)])
    return mix64(windows)


def iter_ngram_buckets(
    data: np.ndarray, longest: int, bits: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``longest``, the bucket of the n bytes that start at each position."""
    padded = np.concatenate([data, np.full(longest, 32, np.uint8)])
    rolling = np.ones(len(data), np.uint32)
    for step in range(longest):
        rolling += padded[step : step + len(data)]
        rolling *= np.uint32(_INCREMENT >> np.uint64(32))
        yield rolling >> np.uint32(32 - bits)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid back to back, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, back to back."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_equal_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of rows that are equal in all ``keys``."""
    is_new = np.zeros(len(keys[0]), bool)
    is_new[:1] = True
    for key in keys:
        is_new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_new)
    return starts, np.diff(starts, append=len(is_new))


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of rows; an empty run gives zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    if len(values):
        sums[lengths > 0] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][lengths > 0]
        )
    return sums


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` occur in the sorted ``keys``, and at which places these do."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    is_found = keys[places] == wanted
    return is_found, places[is_found]

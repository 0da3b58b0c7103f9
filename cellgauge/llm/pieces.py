r"""Pre-tokenize texts for a byte-level BPE tokenizer. Merges never cross piece boundaries.

The pieces (pre-tokens) are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a piece starts at a character depends only on nearby characters, so boundary detection is
vectorized across a batch of texts and no piece is materialized as a Python object.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from cellgauge.llm.arrays import TextBuffer, concat_ranges

# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and digits added to Unicode since version 16. The regex module recognizes them, but the
# tokenizers library does not yet and treats them as symbols.
RECENT_UNICODE_RANGES = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F "
    "12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 "
    "1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)

_SYMBOL, _LETTER, _DIGIT, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, digit, whitespace or symbol."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "replace")
    classes = np.full(len(code_points), _SYMBOL, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    for hex_range in RECENT_UNICODE_RANGES.split():
        first, _, last = hex_range.partition("-")
        classes[int(first, 16) : int(last or first, 16) + 1] = _SYMBOL
    return classes


def pretokenize(
    strings: pa.Array, classes: np.ndarray, added_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order and the piece count per text. Each added token is one piece."""
    data, offsets = TextBuffer.of(strings)
    joined_text = data.tobytes().decode()
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_boundaries = np.searchsorted(char_byte_offsets, offsets)
    starts, ends = _find_added_token_spans(joined_text, text_boundaries, added_tokens)

    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[np.concatenate([text_boundaries, starts, ends])] = True
    is_boundary = _find_piece_boundaries(
        code_points, classes[code_points], is_hard_boundary
    )
    is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
    piece_offsets = char_byte_offsets[is_boundary]
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pieces, np.diff(np.searchsorted(piece_offsets, offsets))


def _find_added_token_spans(
    joined_text: str, text_boundaries: np.ndarray, added_tokens: Collection[str]
) -> np.ndarray:
    """Return start and end offsets of added tokens, taking the longest match at each position."""
    present_tokens = sorted(
        (token for token in added_tokens if token in joined_text), key=len, reverse=True
    )
    finditer = re.compile("|".join(map(re.escape, present_tokens))).finditer
    text_spans = pairwise(text_boundaries.tolist()) if present_tokens else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in finditer(joined_text, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _find_piece_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of piece starts and the end of input. No piece crosses a hard boundary."""
    is_boundary = is_hard_boundary.copy()
    is_space = char_classes == _SPACE
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; a plain space attaches to the word.
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary

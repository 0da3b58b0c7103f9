"""Detect and redact secrets using known patterns and statistical randomness tests.

The tests have low power on short tokens and high power on long ones, so a p-value threshold is
fitted per encoding and length band. Random tokens have uniform p-values, while those of words and
identifiers cluster near 0. The density of high p-values therefore estimates how many tokens above a
threshold are truly random (Storey, "A direct approach to false discovery rates", 2002). The lowest
threshold that keeps false positives within the target false discovery rate is selected.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    inline,
    make_valid_utf8,
    transform,
)
from xxhash import xxh3_64_digest

from cellgauge.llm.frames import sanitize_text, with_arrow_columns
from cellgauge.llm.randomness import infer_encoding, randomness_p_value

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

# Candidate tokens for the randomness tests, and candidate p-value thresholds.
MIN_TOKEN_LENGTH = 16
TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
THRESHOLDS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1)

# Either "+/" or "_-" may be part of a key's alphabet while the other pair acts as delimiters.
_TOKEN_PART_REGEXES = [
    re.compile(rf"[A-Za-z0-9{symbols}]{{{MIN_TOKEN_LENGTH},}}")
    for symbols in ("+/", "_-")
]

# The fractional digits of a floating-point number look random but are not secrets.
_FRACTION_DIGITS_RE = re.compile(r"(?<=[0-9]\.)0{0,3}[0-9]{1,17}")

Thresholds = Mapping[tuple[str, int], float]
_SPANS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int>>"
_TOKENS_SCHEMA = (
    "tokens array<struct<encoding: string, band: int, level: int, digest: binary>>"
)


def fit_thresholds(
    docs: DataFrame, text_column: str = "text", false_discovery_rate: float = 0.05
) -> Thresholds:
    """Fit a p-value threshold per encoding and length band from all tokens in the corpus.

    Tokens are deduplicated before counting. Only a fixed-size histogram is collected to the driver.
    """

    def extract_tokens(texts: pa.Array) -> list[list]:
        tokens = [[] for _ in range(len(texts))]
        for row, match, stratum, p_value in _score_candidate_tokens(texts):
            level = bisect_right(THRESHOLDS, p_value) - 1
            tokens[row].append(
                (*stratum, level, xxh3_64_digest(match.group().encode()))
            )
        return [tokens]

    tokens_df = with_arrow_columns(
        docs.select(text_column),
        [sanitize_text(text_column)],
        _TOKENS_SCHEMA,
        extract_tokens,
    )
    grouped = (
        tokens_df.select(inline("tokens"))
        .distinct()
        .groupBy("encoding", "band", "level")
    )
    histograms = defaultdict(lambda: [0] * len(THRESHOLDS))
    for encoding, band, level, count in grouped.count().collect():
        histograms[encoding, band][level] = count
    return {
        stratum: select_threshold(histogram, false_discovery_rate)
        for stratum, histogram in histograms.items()
    }


def select_threshold(histogram: list[int], false_discovery_rate: float) -> float:
    """Select from ``THRESHOLDS``, given a p-value histogram that uses them as lower bin edges."""
    estimated_random = histogram[-1] / (1 - THRESHOLDS[-1])
    for level, threshold in enumerate(THRESHOLDS[:-1]):
        if estimated_random * (1 - threshold) >= (1 - false_discovery_rate) * sum(
            histogram[level:]
        ):
            return threshold
    return THRESHOLDS[-1]


def find_secrets(
    docs: DataFrame, thresholds: Thresholds, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``secrets``, an array of (``kind``, ``start``, ``end``) structs.

    Offsets are zero-based, end-exclusive and measured in code points. Spans of different kinds may
    overlap, and are sorted by start, then in ``SECRET_KINDS`` order. An assignment's span includes
    the key name. An encoding and length band missing from ``thresholds`` uses the strictest
    threshold. Null and empty texts have no spans, long texts are scanned in full, all rows are
    preserved, and no shuffle is required.

    A token that is not clearly random as a whole, such as a path, is also split on delimiters and
    tested part by part. Overlapping random parts are merged into one span.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [_find_secret_spans(texts, thresholds)]

    return with_arrow_columns(
        docs, [sanitize_text(text_column)], _SPANS_SCHEMA, scan_batch
    )


def redact_secrets(
    docs: DataFrame,
    thresholds: Thresholds,
    text_column: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans. Null texts remain null."""

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        spans_by_row = _find_secret_spans(texts.fill_null(""), thresholds)
        pairs = zip(texts, spans_by_row)
        redacted = [
            _redact_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in pairs
        ]
        return [pc.coalesce(pa.array(redacted, texts.type), texts)]

    return with_arrow_columns(
        docs, [make_valid_utf8(text_column)], f"`{text_column}` string", redact_batch
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row, match), prefiltering to the few matching rows with Arrow's linear-time regex."""
    finditer = re.compile(pattern, re.ASCII).finditer
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(has_match).tolist():
        for match in finditer(texts[row].as_py()):
            yield row, match


def _score_candidate_tokens(
    texts: pa.Array,
) -> Iterator[tuple[int, re.Match, tuple[str, int], float]]:
    """Yield (row, match, stratum, p-value) for each token that meets the lowest threshold."""
    for row, candidate in _iter_matches(texts, TOKEN_PATTERN):
        if _FRACTION_DIGITS_RE.fullmatch(candidate.string, *candidate.span()):
            continue
        stack, seen = [candidate], {candidate.span()}
        while stack:
            match = stack.pop()
            token, p_value = match.group(), 0.0
            is_word = token.isalpha() and (token[1:].islower() or token.isupper())
            if not is_word and (encoding := infer_encoding(token)):
                p_value = randomness_p_value(token, encoding)
                if p_value >= THRESHOLDS[0]:
                    yield row, match, (
                        encoding,
                        (len(token) ** 2).bit_length(),
                    ), p_value
            # No need to split a token that meets the strictest threshold: it is reported in full.
            if p_value < THRESHOLDS[-1]:
                for pattern in _TOKEN_PART_REGEXES:
                    for part in pattern.finditer(match.string, *match.span()):
                        if part.span() not in seen:
                            seen.add(part.span())
                            stack.append(part)


def _find_secret_spans(
    texts: pa.Array, thresholds: Thresholds
) -> list[list[tuple[str, int, int]]]:
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match.group(group)) >= min_length:
                spans[row].append((kind, *match.span()))
    random_spans = sorted(
        (row, *match.span())
        for row, match, stratum, p_value in _score_candidate_tokens(texts)
        if p_value >= thresholds.get(stratum, THRESHOLDS[-1])
    )
    for row, start, end in random_spans:
        if (
            spans[row]
            and spans[row][-1][0] == RANDOM_KIND
            and start < spans[row][-1][2]
        ):
            _, start, prev_end = spans[row].pop()
            end = max(end, prev_end)
        spans[row].append((RANDOM_KIND, start, end))
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])

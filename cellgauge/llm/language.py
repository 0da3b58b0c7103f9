"""Language identification with support for multilingual documents.

A document is modelled as a sequence of short monolingual spans, each scored by its byte n-grams.
Expectation-maximisation (EM) estimates the language proportions. Languages are then selected
greedily, largest proportion first, while the penalised likelihood improves. Based on Lui, Lau
and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cellgauge.llm.arrays import (
    TextBuffer,
    iter_ngram_buckets,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
    iter_slices,
)
from cellgauge.llm.frames import sanitize_text, with_arrow_columns

UNDETERMINED = "und"

# Byte n-grams of 2 to 4 bytes are hashed to 2^17 buckets: half a megabyte per language.
SHORTEST_GRAM = 2
LONGEST_GRAM = 4
BUCKET_BITS = 17
MAX_LANGUAGES = 256

SPAN_BYTES = 24
# Weight of the mean distribution over all languages when smoothing each one. This keeps unseen
# n-grams from favouring any language, regardless of how much training text it had.
_BACKGROUND_WEIGHT = 0.02
_EM_STEPS, _EM_TOLERANCE = 30, 1e-3

# Map ASCII digits, punctuation and whitespace to spaces.
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """Languages in code point order, with a log-probability per language and hash bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang"
) -> LanguageModel:
    """Fit a model on all labelled rows, pre-aggregating n-gram counts before the shuffle.

    Rows are not deduplicated. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.where(col(lang_column).isNotNull()).select(
        col(lang_column).alias("lang"), sanitize_text(text_column).alias("text")
    )
    languages_df = (
        labelled.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages in {lang_column}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_ngrams(batches, languages)

    sparse_counts = (
        labelled.mapInArrow(count_partition, "cell int, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.ravel()[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    has_text = counts.any(axis=1)
    frequencies = counts[has_text] / counts[has_text].sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / frequencies.shape[1]) / (
        len(frequencies) + 1
    )
    smoothed = (1 - _BACKGROUND_WEIGHT) * frequencies + _BACKGROUND_WEIGHT * background
    log_probabilities = np.log(smoothed).astype(np.float32)
    log_probabilities[:, _blank_buckets()] = 0
    return LanguageModel(
        [language for language, has_ngrams in zip(languages, has_text) if has_ngrams],
        log_probabilities,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    penalty: float = 4.0,
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``languages`` columns.

    ``languages`` lists the selected languages by descending share, and ``lang_pred`` is the first;
    ties are broken by code point order. Each additional language must improve the log-likelihood
    by ``penalty * log(1 + spans)``. ``score`` is the expected share of ``lang_pred`` among all
    languages, so it is lower for multilingual and very short texts.

    Null texts, texts without letters, and all texts under an empty model get ``und``, score 0 and
    an empty list. Texts are not truncated, all rows are preserved, and no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> list:
        return _identify_batch(
            texts, has_letter, LanguageModel(*broadcast_model.value), penalty
        )

    has_letter = coalesce(col(text_column).rlike(r"\p{L}"), lit(False))
    inputs = [sanitize_text(text_column), has_letter & lit(bool(model.languages))]
    return with_arrow_columns(docs, inputs, _RESULT_SCHEMA, predict_batch)


def _normalize_texts(strings: pa.Array) -> TextBuffer:
    """Lowercase, replace ASCII non-letters with spaces, and pad so n-grams stay within a text."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(strings), " " * (LONGEST_GRAM - 1), ""
    )
    data, offsets = TextBuffer.of(padded)
    return TextBuffer(_LETTER_BYTES.take(data), offsets)


def _hash_ngrams(texts: TextBuffer) -> Iterator[np.ndarray]:
    """Yield per-byte hash buckets for each n-gram length; trailing padding gets the blank bucket."""
    padding_positions = (texts.offsets[1:, None] - np.arange(1, LONGEST_GRAM)).ravel()
    ngram_buckets = islice(
        iter_ngram_buckets(texts.data, LONGEST_GRAM, BUCKET_BITS),
        SHORTEST_GRAM - 1,
        None,
    )
    for buckets, blank_bucket in zip(ngram_buckets, _blank_buckets()):
        buckets[padding_positions] = blank_bucket
        yield buckets.astype(np.intp)


def _blank_buckets() -> list[int]:
    """Return the buckets of whitespace-only n-grams, which carry no language signal."""
    ngram_buckets = iter_ngram_buckets(
        np.array([32], np.uint8), LONGEST_GRAM, BUCKET_BITS
    )
    return [int(buckets[0]) for buckets in ngram_buckets][SHORTEST_GRAM - 1 :]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            strings = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_slices(strings):
                for buckets in _hash_ngrams(_normalize_texts(strings[chunk])):
                    counts[language.as_py()] += np.bincount(
                        buckets, minlength=1 << BUCKET_BITS
                    )
    for language, bucket_counts in counts.items():
        bucket_counts[_blank_buckets()] = 0
        nonzero_buckets = np.flatnonzero(bucket_counts)
        flat_indices = nonzero_buckets + (languages.index(language) << BUCKET_BITS)
        yield pa.record_batch(
            {"cell": flat_indices.astype(np.int32), "n": bucket_counts[nonzero_buckets]}
        )


def _identify_batch(
    strings: pa.Array, is_valid: pa.Array, model: LanguageModel, penalty: float
) -> list:
    valid_rows = np.flatnonzero(is_valid.to_numpy(zero_copy_only=False))
    shares = np.zeros((len(strings), len(model.languages) + 1))
    predictions = np.full(len(strings), len(model.languages))
    scores = np.zeros(len(strings))
    if len(valid_rows):
        likelihoods, span_counts = _span_likelihoods(
            _normalize_texts(strings.take(valid_rows)), model
        )
        full_mixture, _ = _fit_mixture(
            likelihoods, span_counts, np.ones((len(valid_rows), len(model.languages)))
        )
        shares[valid_rows, :-1] = _select_languages(
            likelihoods, span_counts, full_mixture, penalty
        )
        predictions[valid_rows] = shares[valid_rows].argmax(axis=1)
        # Smooth with a uniform prior: one pseudo-span split across all languages.
        expected_spans = (
            full_mixture[np.arange(len(valid_rows)), predictions[valid_rows]]
            * span_counts
        )
        scores[valid_rows] = (expected_spans + 1 / len(model.languages)) / (
            span_counts + 1
        )

    labels = pa.array([*model.languages, UNDETERMINED])
    rows, language_ids = np.nonzero(shares)
    sort_indices = np.lexsort((-shares[rows, language_ids], rows))
    language_shares = pa.StructArray.from_arrays(
        [
            labels.take(language_ids[sort_indices]),
            shares[rows, language_ids][sort_indices],
        ],
        ["lang", "share"],
    )
    offsets = pa.array(lengths_to_offsets(np.count_nonzero(shares, axis=1)), pa.int32())
    return [
        labels.take(predictions),
        scores,
        pa.ListArray.from_arrays(offsets, language_shares),
    ]


def _span_likelihoods(
    texts: TextBuffer, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's language likelihoods, scaled by their maximum, and span counts per text."""
    span_counts = np.maximum(np.diff(texts.offsets) // SPAN_BYTES, 1)
    span_starts = np.repeat(
        texts.offsets[:-1], span_counts
    ) + SPAN_BYTES * concat_ranges(0, span_counts)
    log_likelihoods = np.zeros((len(model.languages), len(span_starts)))
    for buckets in _hash_ngrams(texts):
        for span_totals, log_probs in zip(log_likelihoods, model.log_probabilities):
            span_totals += np.add.reduceat(log_probs.take(buckets), span_starts)
    # Overlapping n-grams count each byte several times; rescale so it contributes once.
    log_likelihoods /= sum(range(SHORTEST_GRAM, LONGEST_GRAM + 1))
    return np.exp(log_likelihoods - log_likelihoods.max(axis=0)).T.copy(), span_counts


def _fit_mixture(
    likelihoods: np.ndarray, span_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return the proportions and log-likelihoods.

    Convergence is checked per text, so results do not depend on other texts in the batch.
    """
    shares = language_mask / language_mask.sum(axis=1, keepdims=True)
    log_likelihoods = np.zeros(len(span_counts))
    active = np.arange(len(span_counts))
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares[active], span_counts, axis=0)
        evidence = joint.sum(axis=1, keepdims=True)
        log_likelihoods[active] = sum_runs(np.log(evidence[:, 0]), span_counts)
        new_shares = sum_runs(joint / evidence, span_counts) / span_counts[:, None]
        not_converged = np.abs(new_shares - shares[active]).max(axis=1) > _EM_TOLERANCE
        shares[active] = new_shares
        likelihoods = likelihoods[np.repeat(not_converged, span_counts)]
        active = active[not_converged]
        span_counts = span_counts[not_converged]
        if not len(active):
            break
    return shares, log_likelihoods


def _select_languages(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    full_mixture: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Greedily select each text's languages by penalised likelihood and return their proportions."""
    ranks = np.argsort(np.argsort(-full_mixture, axis=1, kind="stable"), axis=1)
    best_shares = np.zeros_like(full_mixture)
    best_scores = np.full(len(span_counts), -np.inf)
    active = np.arange(len(span_counts))
    for num_languages in range(1, full_mixture.shape[1] + 1):
        shares, scores = _fit_mixture(
            likelihoods, span_counts, ranks[active] < num_languages
        )
        scores -= num_languages * penalty * np.log1p(span_counts)
        is_better = scores > best_scores[active]
        likelihoods = likelihoods[np.repeat(is_better, span_counts)]
        active = active[is_better]
        span_counts = span_counts[is_better]
        best_shares[active], best_scores[active] = shares[is_better], scores[is_better]
        if not len(active):
            break
    return best_shares

"""Quality filters based on word, symbol and repetition counts and on n-gram perplexity bands.

Unusually high perplexity for a language indicates noise or a different language; unusually low
perplexity indicates templated or repetitive text. Perplexity is measured both per byte and per
word, because predictable padding can mask an outlier in the first metric but not in the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    median,
    octet_length,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cellgauge.llm.arrays import (
    Spans,
    TextBuffer,
    find_equal_runs,
    hash_spans,
    mix64,
    hash_windows,
)
from cellgauge.llm.frames import sanitize_text, with_arrow_columns
from cellgauge.llm.kneser_ney import NgramModel, fit_ngram_model, compute_perplexity
from cellgauge.session import materialize_as_parquet

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW, MOST_REPEATED_PERCENT = 5, 20
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Languages with fewer distinct texts than this use the deviation pooled across all languages.
MIN_BAND_TEXTS = 20
# Word count at which sampling noise and writing style contribute equally to log-perplexity variance.
_NOISE_WORDS = 300
# Floor on each language's log-perplexity deviation, however similar its texts are.
_MIN_DEVIATIONS = {"byte_entropy": 0.01, "word_entropy": 0.06}
_MAD_TO_DEVIATION = 1.4826

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def with_text_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``TEXT_METRICS`` and ``base_failed`` columns, replacing any that already exist.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a repeated 5-gram. A text fails
    if it has fewer than ten words or over 20% of them are repeated. Null text is treated as empty.
    """
    schema = ", ".join(f"{name} long" for name in TEXT_METRICS)
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    has_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words
    )
    metrics_df = with_arrow_columns(
        docs, [sanitize_text(text_column)], schema, _compute_text_metrics
    )
    return metrics_df.withColumn("base_failed", has_failed)


def quality_report(
    docs: DataFrame, model: NgramModel | None = None, n_deviations: float = 4.0
) -> DataFrame:
    """Evaluate rows of ``doc_id``, ``text`` and ``lang`` using ``model`` or one fitted on them.

    Returns ``doc_id``, ``TEXT_METRICS``, ``base_failed``, ``kept``, the per-byte ``perplexity`` with
    its ``lower_bound`` and ``upper_bound``, and ``word_entropy`` (per-word log-perplexity) with its
    ``word_lower_bound`` and ``word_upper_bound``. A text must fall within both bands to be kept.
    Each band extends ``n_deviations`` robust standard deviations around the median log-perplexity
    of the language's distinct texts that pass the base rules, and is wider for short texts. A
    language with fewer than ``MIN_BAND_TEXTS`` such texts uses its own median and the deviation
    pooled across all languages.

    Bounds are inclusive, and are null only if all texts in the language fail the base rules. Null
    and empty texts fail the base rules, long texts are not truncated, and a null language forms its
    own group. Each input row produces one output row, including duplicates and rows with null ids.
    Other columns are ignored.
    """
    docs = docs.select(
        "doc_id", sanitize_text("text").alias("text"), col("lang").cast("string")
    )
    hashed_df = docs.withColumns(
        {"digest": xxhash64("text"), "n_bytes": octet_length("text")}
    )
    scored_df = compute_perplexity(
        with_text_metrics(hashed_df), model or fit_ngram_model(docs)
    )
    # The model predicts every byte plus an end-of-text marker.
    predictions_per_word = (col("n_bytes") + 1) / greatest("n_words", lit(1))
    scored_df = scored_df.withColumns(
        {
            "language": struct("lang"),
            "byte_entropy": log("perplexity"),
            "word_entropy": log("perplexity") * predictions_per_word,
        }
    )
    lower, upper = map(exp, _entropy_bounds("byte_entropy", n_deviations))
    word_lower, word_upper = _entropy_bounds("word_entropy", n_deviations)
    in_bounds = col("perplexity").between(lower, upper)
    in_bounds &= col("word_entropy").between(word_lower, word_upper)
    return scored_df.join(
        broadcast(_compute_entropy_bands(scored_df)), "language", "left"
    ).select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        (~col("base_failed") & coalesce(in_bounds, lit(True))).alias("kept"),
        "perplexity",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        "word_entropy",
        word_lower.alias("word_lower_bound"),
        word_upper.alias("word_upper_bound"),
    )


def _entropy_bounds(entropy_column: str, n_deviations: float) -> tuple[Column, Column]:
    margin = n_deviations * col(f"{entropy_column}_deviation") * _band_width_factor()
    return (
        col(f"{entropy_column}_median") - margin,
        col(f"{entropy_column}_median") + margin,
    )


def _band_width_factor() -> Column:
    return sqrt(1 + _NOISE_WORDS / greatest("n_words", lit(1)))


def _compute_entropy_bands(scored_df: DataFrame) -> DataFrame:
    """Return one row per language with the median and robust deviation of both entropy metrics.

    Medians are exact over values rounded to three decimals, which bounds the aggregation state.
    """

    def rounded_median(values: Column | str) -> Column:
        return median(F.round(values, 3))

    def robust_stddev(entropy_column: str) -> Column:
        abs_deviation = (
            F.abs(col(entropy_column) - col(f"{entropy_column}_median"))
            / _band_width_factor()
        )
        return greatest(
            _MAD_TO_DEVIATION * rounded_median(abs_deviation),
            lit(_MIN_DEVIATIONS[entropy_column]),
        )

    entropy_columns = list(_MIN_DEVIATIONS)
    texts = scored_df.where(~col("base_failed")).groupBy(
        "language", "digest", "n_words"
    )
    texts = materialize_as_parquet(
        texts.agg(*[F.min(name).alias(name) for name in entropy_columns]),
        "distinct_texts",
    )
    medians_df = texts.groupBy("language").agg(
        count("*").alias("texts"),
        *[rounded_median(name).alias(f"{name}_median") for name in entropy_columns],
    )
    joined_df = texts.join(broadcast(medians_df), "language")
    per_language_df = joined_df.groupBy(medians_df.columns).agg(
        *[robust_stddev(name).alias(name) for name in entropy_columns]
    )
    # Exclude single-text languages: the text equals its median and says nothing about dispersion.
    pooled_df = joined_df.where(col("texts") > 1).agg(
        *[robust_stddev(name).alias(f"pooled_{name}") for name in entropy_columns]
    )
    has_enough_texts = col("texts") >= MIN_BAND_TEXTS
    deviation_columns = {
        f"{name}_deviation": when(has_enough_texts, col(name)).otherwise(
            col(f"pooled_{name}")
        )
        for name in entropy_columns
    }
    return (
        per_language_df.crossJoin(broadcast(pooled_df))
        .withColumns(deviation_columns)
        .select(*medians_df.columns, *deviation_columns)
    )


def _compute_text_metrics(strings: pa.Array) -> list[np.ndarray]:
    texts = TextBuffer.of(strings)
    words = texts.words()
    is_space_or_continuation = texts.is_space() | (texts.data & 0xC0 == 0x80)
    return [
        np.bincount(words.owners, minlength=texts.size),
        np.diff(texts.offsets) - texts.count(is_space_or_continuation),
        texts.count(_IS_SYMBOL.take(texts.data)),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
    ]


def _count_duplicate_lines(texts: TextBuffer, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    lines = Spans(*(field[has_word] for field in lines))
    _, first_indices = np.unique(
        hash_spans(texts.data, lines) ^ mix64(lines.owners), return_index=True
    )
    return np.bincount(np.delete(lines.owners, first_indices), minlength=texts.size)


def _count_repeated_words(texts: TextBuffer, words: Spans) -> np.ndarray:
    ngram_hashes = hash_windows(hash_spans(texts.data, words), REPEAT_WINDOW) ^ mix64(
        words.owners
    )
    last_word_rows = words.owners[REPEAT_WINDOW - 1 :]
    valid_starts = np.flatnonzero(words.owners[: len(last_word_rows)] == last_word_rows)
    valid_starts = valid_starts[np.argsort(ngram_hashes[valid_starts])]
    _, counts = find_equal_runs(ngram_hashes[valid_starts])
    is_repeated = np.zeros(len(ngram_hashes), bool)
    is_repeated[
        valid_starts[np.repeat(counts > 1, counts), None] + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(words.owners[is_repeated], minlength=texts.size)

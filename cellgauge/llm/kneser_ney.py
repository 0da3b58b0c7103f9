"""Interpolated modified Kneser-Ney byte n-gram models, one per language.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). Spark counts every n-gram in the corpus without pruning. Tasks score against a broadcast
sorted hash array of the most frequent n-grams; misses are joined to the full table, so the array
size affects cost but never the result. Byte-level models need no tokenizer or vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cellgauge.llm.arrays import (
    TextBuffer,
    find_equal_runs,
    find_sorted,
    mix64,
    lengths_to_offsets,
    sum_runs,
    iter_slices,
)
from cellgauge.llm.frames import unique_column_name, sanitize_text, with_arrow_columns
from cellgauge.operators.joins import join_dimension
from cellgauge.session import materialize_as_parquet

# An n-gram is packed into one integer: 12 bits for the language, 3 for the order, and up to six
# bytes, with the last byte least significant.
_ORDER_SHIFT, _LANGUAGE_SHIFT = 48, 51
MAX_ORDER, MAX_LANGUAGES = 6, 4095

# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
_START, _END = 0xFF, 0xFE
_ALPHABET_SIZE = 255

# Maximum number of n-grams in the broadcast lookup array, at 16 bytes each.
MAX_ARRAY_ENTRIES = 4_000_000
# Above this many buffered counts, a task merges them and flushes if the buffer is still large.
_MAX_BUFFERED_COUNTS = 2_000_000


class NgramModel(NamedTuple):
    """A fitted model: ``counts`` has ``n`` per highest-order ``gram``; ``weights`` is by ``key``.

    The weight of an n-gram is its discounted probability given its context. The weight of a context,
    whose key ends in the start byte, is its backoff weight for the next lower order.
    """

    order: int
    languages: list[str | None]
    counts: DataFrame
    weights: DataFrame


def fit_ngram_model(docs: DataFrame, order: int = 5) -> NgramModel:
    """Fit a model on the ``text`` and ``lang`` of all rows, treating null as a separate language."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 2 to {MAX_ORDER}")
    languages_df = (
        docs.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_ngrams(batches, languages, order)

    texts = docs.select(sanitize_text("text").alias("text"), "lang")
    counts = (
        texts.mapInArrow(count_partition, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize_as_parquet(counts, "ngram_counts")
    return NgramModel(
        order,
        languages,
        counts,
        materialize_as_parquet(_compute_weights(counts, order), "ngram_weights"),
    )


def compute_perplexity(
    docs: DataFrame, model: NgramModel, max_array_entries: int = MAX_ARRAY_ENTRIES
) -> DataFrame:
    """Replace ``text`` with its per-byte ``perplexity`` under the model for its ``lang``.

    The end-of-text marker is also scored, so null and empty texts have a perplexity. Unseen
    languages use a uniform byte distribution. Scores are materialized in the shared directory.
    """
    top_ngrams = model.counts
    if top_ngrams.count() > max_array_entries:
        top_ngrams = top_ngrams.orderBy(desc("n"), "gram").limit(max_array_entries)
    lookup_table = log_probabilities(top_ngrams.select("gram"), model).toArrow()
    hashes = mix64(lookup_table["gram"].to_numpy())
    sort_indices = np.argsort(hashes)
    lookup_arrays = (
        hashes[sort_indices],
        lookup_table["log_probability"].to_numpy()[sort_indices],
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup_arrays)
    languages, order = model.languages, model.order

    def score_batch(texts: pa.Array, langs: pa.Array) -> list:
        return _score_ngrams(
            *_extract_ngrams(texts, langs, languages, order), *broadcast_lookup.value
        )

    row_id_col, total_col, size_col, misses_col = (
        unique_column_name(docs, name) for name in ("row", "total", "size", "rest")
    )
    schema = f"{total_col} double, {size_col} long, {misses_col} array<long>"
    scored = with_arrow_columns(
        docs, [sanitize_text("text"), col("lang")], schema, score_batch
    ).drop("text")
    scored = materialize_as_parquet(
        scored.withColumn(row_id_col, monotonically_increasing_id()), "ngram_scores"
    )
    log_probability = col(total_col)
    rare_ngrams = scored.select(row_id_col, explode(misses_col).alias("gram"))
    if rare_ngrams.count():
        rare_log_probs = materialize_as_parquet(
            log_probabilities(rare_ngrams.select("gram").distinct(), model),
            "rare_ngrams",
        )
        rare_totals = (
            join_dimension(rare_ngrams, rare_log_probs, "gram")
            .groupBy(row_id_col)
            .agg(F.sum("log_probability").alias(misses_col))
        )
        scored = scored.drop(misses_col).join(rare_totals, row_id_col, "left")
        log_probability += zeroifnull(misses_col)
    perplexity = exp(-log_probability / col(size_col))
    return scored.withColumn("perplexity", perplexity).drop(
        row_id_col, total_col, size_col, misses_col
    )


def log_probabilities(ngrams: DataFrame, model: NgramModel) -> DataFrame:
    """Return the ``log_probability`` of each distinct ``gram``'s last byte given its context."""
    suffixes = [_suffix_key(col("gram"), order) for order in range(1, model.order + 1)]
    keys = [key for suffix in suffixes for key in (suffix, _context_key(suffix))]
    ngram_keys = ngrams.select("gram", explode(array(*keys)).alias("key"))
    # Join separately: low-order keys are few and skewed, while high-order keys are many and not hot.
    is_low_order = shiftright("key", _ORDER_SHIFT) % 8 <= model.order - 2
    joined = join_dimension(
        ngram_keys.where(is_low_order), model.weights.where(is_low_order), "key"
    )
    joined = joined.unionByName(
        ngram_keys.where(~is_low_order).join(model.weights, "key", "left")
    )
    weights = [F.max(when(col("key") == key, col("weight"))) for key in keys]
    probability = lit(1 / _ALPHABET_SIZE)
    for ngram_weight, backoff_weight in zip(weights[::2], weights[1::2]):
        probability = (
            zeroifnull(ngram_weight) + coalesce(backoff_weight, lit(1.0)) * probability
        )
    return joined.groupBy("gram").agg(log(probability).alias("log_probability"))


def _suffix_key(ngram: Column, order: int) -> Column:
    mask = (MAX_LANGUAGES << _LANGUAGE_SHIFT) | ((1 << 8 * order) - 1)
    return ngram.bitwiseAND(mask).bitwiseOR(order << _ORDER_SHIFT)


def _context_key(key: Column) -> Column:
    return key.bitwiseOR(_START)


def _compute_weights(counts: DataFrame, order: int) -> DataFrame:
    """Compute discounted n-gram probabilities and context backoff weights.

    Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    """
    ngram = col("gram")
    key = col("key")
    n = col("n")
    extensions = [
        struct(
            _suffix_key(ngram, length).alias("key"),
            _suffix_key(ngram, length + 1).alias("longer"),
        )
        for length in range(1, order)
    ]
    continuation_counts = (
        counts.select(inline(array(*extensions))).distinct().groupBy("key").count()
    )
    adjusted = materialize_as_parquet(
        counts.union(continuation_counts).toDF("key", "n"), "adjusted_counts"
    )
    adjusted = adjusted.withColumn("table", shiftright(key, _ORDER_SHIFT))
    # The broadcast has one row per language and order; collect_list has at most 255 continuations
    # per context.
    discounts = broadcast(
        adjusted.groupBy("table").agg(_estimate_discounts(n).alias("discounts"))
    )
    discount = get("discounts", (least(n, lit(3)) - 1).cast("int"))
    continuations = collect_list(struct(key, (n - discount).alias("weight")))
    backoff = struct(col("context").alias("key"), F.sum(discount).alias("weight"))
    return (
        adjusted.join(discounts, "table")
        .withColumn("context", _context_key(key))
        .groupBy("context")
        .agg(
            array_append(continuations, backoff).alias("shares"),
            F.sum(n).alias("total"),
        )
        .select(inline("shares"), "total")
        .select("key", (col("weight") / col("total")).alias("weight"))
    )


def _estimate_discounts(n: Column) -> Column:
    """Estimate discounts for counts 1, 2 and 3+, falling back to half the count on sparse data."""
    count_of_counts = {count: count_if(n == count) for count in (1, 2, 3, 4)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        k: k - (k + 1) * ratio * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    return array(
        *[when((d > 0) & (d < k), d).otherwise(k / 2) for k, d in estimates.items()]
    )


def _extract_ngrams(
    strings: pa.Array, langs: pa.Array, languages: list[str | None], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte or end marker, and the n-gram count per text."""
    start = bytes([_START] * (order - 1))
    end = bytes([_END])
    padded = pc.binary_join_element_wise(start, strings.cast(pa.binary()), end, b"")
    data, offsets = TextBuffer.of(padded.view(pa.string()))
    windows = np.ndarray(len(data), ">u8", np.pad(data, (7, 0)), strides=(1,))
    ngrams = windows[data != _START].astype(np.int64) & ((1 << 8 * order) - 1)
    language_ids = pc.index_in(langs, pa.array(languages, langs.type)).fill_null(
        MAX_LANGUAGES
    )
    key_prefixes = (
        language_ids.to_numpy().astype(np.int64) << _LANGUAGE_SHIFT
        | order << _ORDER_SHIFT
    )
    sizes = np.diff(offsets) - len(start)
    return ngrams | np.repeat(key_prefixes, sizes), sizes


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str | None], order: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            ngrams = np.sort(
                _extract_ngrams(
                    batch["text"][chunk], batch["lang"][chunk], languages, order
                )[0]
            )
            run_starts, counts = find_equal_runs(ngrams)
            buffer.append(pa.table({"gram": ngrams[run_starts], "n": counts}))
            buffered_rows += len(run_starts)
            if buffered_rows > _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                buffered_rows = len(buffer[0])
                if buffered_rows > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
                    buffered_rows = 0
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    ngrams, counts = (
        column.to_numpy() for column in pa.concat_tables(partial_counts).columns
    )
    sort_indices = np.argsort(ngrams, kind="stable")
    run_starts, run_lengths = find_equal_runs(ngrams[sort_indices])
    return pa.table(
        {
            "gram": ngrams[sort_indices[run_starts]],
            "n": sum_runs(counts[sort_indices], run_lengths),
        }
    )


def _score_ngrams(
    ngrams: np.ndarray,
    sizes: np.ndarray,
    lookup_hashes: np.ndarray,
    lookup_log_probs: np.ndarray,
) -> list:
    """Return each text's log-probability sum over lookup hits, its size, and its lookup misses."""
    encoded = pa.array(ngrams).dictionary_encode()
    query_hashes = mix64(encoded.dictionary.to_numpy())
    dictionary_indices = encoded.indices.to_numpy()
    sort_indices = np.argsort(query_hashes)
    is_found, positions = find_sorted(lookup_hashes, query_hashes[sort_indices])
    log_probs = np.full(len(query_hashes), np.nan)
    log_probs[sort_indices[is_found]] = lookup_log_probs[positions]
    log_probs = log_probs.take(dictionary_indices)
    miss_indices = np.flatnonzero(np.isnan(log_probs))
    log_probs[miss_indices] = 0
    offsets = pa.array(
        np.searchsorted(miss_indices, lengths_to_offsets(sizes)), pa.int32()
    )
    return [
        sum_runs(log_probs, sizes),
        sizes,
        pa.ListArray.from_arrays(offsets, ngrams[miss_indices]),
    ]

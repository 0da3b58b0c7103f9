"""A fastText-style text classifier using averaged subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words and their
character n-grams are hashed to learned embeddings, a document is the mean of its embeddings, and a
softmax layer outputs class probabilities. Each task runs stochastic gradient descent on its own
shard of the examples, and the parameters are averaged after every pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from cellgauge.llm.arrays import (
    TextBuffer,
    iter_ngram_buckets,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
    iter_slices,
)
from cellgauge.llm.frames import sanitize_text, with_arrow_columns
from cellgauge.session import materialize_as_parquet

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
BUCKET_BITS, DIMENSIONS = 17, 8
_NUM_PARAMETERS = (DIMENSIONS << BUCKET_BITS) + 2 * DIMENSIONS + 2

# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 20_000

_MAX_SHARDS, _SHARD_EXAMPLES = 8, 250
# Keeps early updates small for features that are too rare to be informative.
_ADAGRAD_INITIAL_ACCUMULATOR = 1e-5
# Any word that repeats the previous word gets this bucket as its only feature.
_REPEAT_BUCKET = 0


class SubwordModel(NamedTuple):
    """Per-bucket embeddings and a softmax layer, totalling 4 MB regardless of corpus size."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def over(cls, parameters: np.ndarray) -> SubwordModel:
        """Create a model whose fields are views into a flat parameter array."""
        vectors, output, bias = np.split(parameters, [DIMENSIONS << BUCKET_BITS, -2])
        return cls(vectors.reshape(-1, DIMENSIONS), output.reshape(DIMENSIONS, 2), bias)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``text`` and ``label`` for the ``max_examples`` labelled ids with the lowest hashes.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the minimum label and the
    maximum text. The sampled ids are broadcast so that only the sampled texts are shuffled.
    """
    valid_labels = labels.where(col(label_column).isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min(label_column).cast("int").alias("label"))
    sampled = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled = sampled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return (
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")).drop("doc_id")
    )


def fit_classifier(
    examples: DataFrame,
    passes: int = 3,
    steps: int = 2500,
    lr: float = 0.3,
    seed: int = 0,
) -> SubwordModel:
    """Train a binary classifier on a bounded DataFrame of ``text`` and ``label``.

    Each shard processes ``steps`` examples per pass, and the learning rate decays linearly from
    ``lr`` to 0 over all ``passes``. The model depends on the data and seed, but not on row order.
    Only rows labelled 0 or 1 are used. If there are none, the model scores every text 0.5.
    """
    sc = examples.sparkSession.sparkContext
    examples = examples.where(col("label").isin(0, 1))
    examples = materialize_as_parquet(
        examples.select(sanitize_text("text").alias("text"), "label"), "examples"
    )
    num_examples = examples.count()
    num_shards = min(_MAX_SHARDS, max(1, num_examples // _SHARD_EXAMPLES))
    examples = examples.withColumn("shard", pmod(F.hash("text"), num_shards))
    parameters = np.zeros(_NUM_PARAMETERS, np.float32)
    output = SubwordModel.over(parameters).output
    output[:] = np.random.default_rng(seed).normal(0, DIMENSIONS**-0.5, output.shape)
    lrs = np.linspace(lr, 0, passes * steps, endpoint=False).reshape(passes, steps)
    for i in range(passes if num_examples else 0):
        params_bc = sc.broadcast(parameters)
        parameters = _train_and_average_shards(
            examples, num_shards, params_bc, lrs[i], [seed, i]
        )
        params_bc.destroy()
    return SubwordModel.over(parameters)


def score_texts(
    docs: DataFrame, model: SubwordModel, text_column: str = "text", name: str = "score"
) -> DataFrame:
    """Add the probability of class 1 as column ``name``, replacing it if it exists.

    Null, empty or blank text has a zero embedding, so its score depends only on the bias. Texts are
    not truncated, and identical texts get the same score. All rows are kept, with no shuffle.
    """
    # Averaging and the output layer are both linear, so precompute each embedding's projection.
    margins = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    margins_bc = docs.sparkSession.sparkContext.broadcast(margins)
    bias = model.bias[1] - model.bias[0]

    def score_batch(strings: pa.Array) -> list[np.ndarray]:
        totals = np.zeros(len(strings))
        num_features = np.zeros(len(strings))
        for buckets, counts in _extract_features(strings):
            totals += sum_runs(margins_bc.value.take(buckets), counts)
            num_features += counts
        return [(1 + np.tanh((totals / np.maximum(num_features, 1) + bias) / 2)) / 2]

    return with_arrow_columns(
        docs, [sanitize_text(text_column)], f"{name} double", score_batch
    )


def _extract_features(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ordered hash buckets and per-text counts, for words and then for each n-gram length.

    N-grams are computed over UTF-8 bytes, with a space marking each word boundary.
    """
    texts = TextBuffer.of(pc.binary_join_element_wise(" ", strings, " ", ""))
    is_space, words = texts.is_space(), texts.words()
    hashes = hash_spans(texts.data, words)
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)
    repeats = 1 + np.flatnonzero((np.diff(hashes) == 0) & (np.diff(words.owners) == 0))
    buckets[repeats] = _REPEAT_BUCKET
    is_space[
        concat_ranges(words.starts[repeats], (words.ends - words.starts)[repeats])
    ] = True
    yield buckets, np.bincount(words.owners, minlength=texts.size)

    size = len(texts.data)
    is_word_byte = np.concatenate([~is_space, np.zeros(LONGEST_GRAM, bool)])
    is_ngram_start = is_word_byte[:size] | is_word_byte[1 : size + 1]
    ngrams = iter_ngram_buckets(
        np.where(is_space, np.uint8(32), texts.data), LONGEST_GRAM, BUCKET_BITS
    )
    for length, buckets in islice(enumerate(ngrams, 1), 1, None):
        if length > 2:
            is_ngram_start &= is_word_byte[length - 2 : size + length - 2]
        if length >= SHORTEST_GRAM:
            starts = np.flatnonzero(is_ngram_start)
            yield buckets.take(starts), np.diff(np.searchsorted(starts, texts.offsets))


def _iter_feature_bags(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for batch in iter_slices(strings):
        groups = [
            np.split(b, lengths_to_offsets(counts)[1:-1])
            for b, counts in _extract_features(strings[batch])
        ]
        for features in zip(*groups):
            buckets, counts = np.unique(np.concatenate(features), return_counts=True)
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _train_and_average_shards(
    examples: DataFrame,
    num_shards: int,
    params_bc: Broadcast,
    lrs: np.ndarray,
    seed: list[int],
) -> np.ndarray:
    """Train each shard from ``params_bc``, then average the parameters in chunks on executors."""

    def train_shard(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        parameters = params_bc.value.copy()
        table = table.sort_by([("text", "ascending"), ("label", "ascending")])
        _run_sgd(
            SubwordModel.over(parameters),
            table,
            lrs,
            np.random.default_rng([*seed, shard]),
        )
        parts = [part.tobytes() for part in np.array_split(parameters, num_shards)]
        return pa.table(
            {"shard": [shard] * num_shards, "part": range(num_shards), "values": parts}
        )

    def average_part(table: pa.Table) -> pa.Table:
        buffers = table.sort_by("shard")["values"].to_pylist()
        mean = np.mean(
            [np.frombuffer(buffer, np.float32) for buffer in buffers], axis=0
        )
        return pa.table({"part": table["part"][:1], "values": [mean.tobytes()]})

    by_shard = examples.repartitionById(num_shards, "shard").groupBy("shard")
    fitted = by_shard.applyInArrow(train_shard, "shard long, part long, values binary")
    means = (
        fitted.groupBy("part")
        .applyInArrow(average_part, "part long, values binary")
        .collect()
    )
    return np.concatenate(
        [np.frombuffer(buffer, np.float32) for _, buffer in sorted(means)]
    )


def _run_sgd(
    model: SubwordModel, table: pa.Table, lrs: np.ndarray, rng: np.random.Generator
) -> None:
    """Update the model in place with one single-example SGD step per learning rate in ``lrs``.

    Each embedding has a tiny weight in the document mean, so its updates are scaled by its own
    accumulated gradients (AdaGrad).
    """
    vectors, output, bias = model
    grad_sq = np.full(len(vectors), _ADAGRAD_INITIAL_ACCUMULATOR, np.float32)
    bags = list(_iter_feature_bags(table["text"].combine_chunks()))
    labels = table["label"].to_numpy()
    epochs = [rng.permutation(len(bags)) for _ in range(1 + len(lrs) // len(bags))]
    for lr, index in zip(lrs, np.concatenate(epochs)):
        buckets, weights = bags[index]
        embeddings = vectors.take(buckets, axis=0)
        mean = weights @ embeddings
        logits = mean @ output + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[index]] -= 1
        grad = (output @ error).astype(np.float32)
        grad_sq[buckets] = accum = grad_sq.take(buckets) + weights * weights * (
            grad @ grad
        )
        vectors[buckets] = embeddings - np.outer(
            float(lr) * weights / np.sqrt(accum), grad
        )
        output -= lr * np.outer(mean, error) / (1 + mean @ mean)
        bias -= lr * error / DIMENSIONS

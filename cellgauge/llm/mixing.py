"""Mix sources to target weights on a low-discrepancy schedule, using only Spark SQL.

Each source is a stream of documents, reshuffled every epoch and split into fixed-size blocks.
Slot ``k`` of ``K`` maps to the golden-ratio point ``k * g mod K``, with ``g / K`` close to 0.618,
and is assigned to the source whose cumulative weight range contains that point. The points form a
permutation, so every source gets exactly its quota of slots, spread evenly over any interval of the
schedule. A source's n-th slot is joined to its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from cellgauge.llm.frames import (
    WORD_PATTERN,
    count_below,
    sanitize_text,
    with_running_total,
)
from cellgauge.operators.joins import broadcast_if_small
from cellgauge.session import materialize_as_parquet

# Weights are configuration, so the source list is collected to the driver; more than this is an error.
MAX_SOURCES = 100_000

# Approximate limit on one source's documents or slots per window partition.
STRIPE_ROWS = 100_000
_MIN_STRIPES = 1024

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


class MixPlan(NamedTuple):
    """The per-document allocation and slot schedule of a source mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
    ``schedule`` has the word ranges that fill each slot: ``slot``, ``position`` (within the slot),
    ``source``, ``epoch``, ``doc_id``, ``first_word`` (zero-based) and ``n_words``.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` maps sources to weights (0 if missing), or is a callable that takes the sources in
    code point order, null last. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed by weight. Each source contributes its target, rounded to whole words, so one
    of its documents may be truncated. The plan depends on the rows and seed, not on partitioning.

    Null is treated as a separate source. Null or empty texts have size 0 and are not scheduled;
    long texts span several blocks. Rows with the same id (including null) and source are merged
    into one document with their total size. Other columns are ignored; empty input gives an empty mix.
    """
    spark = docs.sparkSession
    word_count = regexp_count(sanitize_text("text"), lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize_as_parquet(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size")), "sizes"
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("docs")
    )
    totals = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    source_names = [row.source for row in totals]
    source_sizes = [row.words for row in totals]
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    targets = compute_capped_targets(source_sizes, source_weights, budget, max_epochs)
    quotas = [round(target) for target in targets]
    sources = spark.createDataFrame(
        list(
            zip(
                source_names,
                range(len(source_names)),
                source_sizes,
                map(float, targets),
                quotas,
            )
        ),
        "name string, number int, source_size long, target double, quota long",
    )
    docs_with_quotas = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )

    num_stripes = max(
        _MIN_STRIPES, max((row.docs for row in totals), default=0) // STRIPE_ROWS
    )
    slots = rank_slots(spark, [-(-quota // block_words) for quota in quotas])
    schedule = _split_into_blocks(
        docs_with_quotas, block_words, num_stripes, seed
    ).join(slots, ["number", "rank"])
    schedule = schedule.select(
        "slot", "position", "source", "epoch", "doc_id", "first_word", "n_words"
    )
    scheduled_words = schedule.groupBy(struct("doc_id", "source").alias("key")).sum(
        "n_words"
    )
    documents = docs_with_quotas.join(
        scheduled_words, struct("doc_id", "source") == col("key"), "left"
    )
    documents = documents.select(
        *doc_sizes.columns,
        "source_size",
        "target",
        zeroifnull("sum(n_words)").alias("taken"),
    )
    return MixPlan(documents, schedule)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each row of ``docs`` by its planned number of copies, rounding partial copies half up."""
    num_copies = F.round(try_divide("taken", "size")).cast("int")
    copy_counts = plan.documents.select(
        struct("doc_id", "source").alias("key"), num_copies.alias("copies")
    )
    copy_counts = broadcast_if_small(
        materialize_as_parquet(copy_counts.where("copies > 0"), "copies")
    )
    joined = docs.join(
        copy_counts, struct(docs["doc_id"], docs["source"]) == copy_counts["key"]
    )
    return joined.select(inline(array_repeat(struct(docs["*"]), copy_counts["copies"])))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``budget * sum(sizes)`` by weight, capping each source at ``max_epochs * size``."""
    if min([budget, max_epochs, *weights]) < 0:
        raise ValueError("Weights, budget and epochs cannot be negative")
    weights = [Fraction(weight) for weight in weights]
    remaining_budget = Fraction(budget) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    active_sources = [i for i in range(len(sizes)) if weights[i]]
    # Process sources in the order they hit their cap, so the excess is redistributed to the rest.
    for i in sorted(active_sources, key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(
            remaining_budget * weights[i] / remaining_weight,
            Fraction(max_epochs * sizes[i]),
        )
        remaining_budget = remaining_budget - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def rank_slots(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``rank`` among that source's slots."""
    num_slots = sum(block_counts)
    point = (
        col("id").cast("decimal(19,0)")
        * _golden_ratio_step(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    slots_per_stripe = max(1, min(STRIPE_ROWS, num_slots // _MIN_STRIPES))
    slots = spark.range(num_slots).select(
        col("id").alias("slot"),
        count_below(list(accumulate(block_counts)), point + 1).alias("number"),
        expr(f"id div {slots_per_stripe}").alias("stripe"),
    )
    return with_running_total(slots, "rank", lit(1), "number", "stripe", ["slot"]).drop(
        "stripe"
    )


def _golden_ratio_step(num_slots: int) -> int:
    """Return a low-discrepancy step near ``num_slots / phi`` that is coprime with ``num_slots``.

    Lattice discrepancy is estimated by summing the continued fraction terms of ``step / num_slots``.
    """

    def estimate_discrepancy(step: int) -> float:
        dividend, quotient_sum = num_slots, 0
        while step:
            quotient_sum, dividend, step = (
                quotient_sum + dividend // step,
                step,
                dividend % step,
            )
        return quotient_sum if dividend == 1 else math.inf

    golden_step = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(1, golden_step - 256), golden_step + 257)
    return min(
        candidates,
        key=lambda step: (estimate_discrepancy(step), abs(step - golden_step)),
    )


def _split_into_blocks(
    docs_with_quotas: DataFrame, block_words: int, num_stripes: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split them into blocks."""
    last_epoch = expr("(quota - 1) div source_size")
    doc_epochs = docs_with_quotas.where("size > 0 AND quota > 0").select(
        "doc_id",
        "source",
        "number",
        "size",
        "quota",
        explode(sequence(lit(0), last_epoch)).alias("epoch"),
    )
    sort_hash = xxhash64("doc_id", "epoch", lit(seed))
    doc_epochs = doc_epochs.withColumns(
        {
            "draw": sort_hash,
            "stripe": col("epoch") * num_stripes + pmod(sort_hash, num_stripes),
        }
    )
    doc_epochs = with_running_total(
        doc_epochs, "start", col("size"), "number", "stripe", ["draw", "doc_id"]
    )
    doc_epochs = doc_epochs.where("start < quota").withColumn(
        "end", least(col("start") + col("size"), "quota")
    )
    block_indices = expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    block_start = col("rank") * block_words
    segment_start = greatest("start", block_start)
    return doc_epochs.withColumn("rank", explode(block_indices)).withColumns(
        {
            "position": segment_start - block_start,
            "first_word": segment_start - col("start"),
            "n_words": least("end", block_start + block_words) - segment_start,
        }
    )

"""Tests for source mixing: per-source targets, slot scheduling and block packing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cellgauge.llm.mixing import compute_capped_targets, mix_sources, rank_slots
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import collect_sorted_tuples


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets([10, 100, 290, 0], [5, 2, 1, 5], 1.5, 2) == [
        20,
        200,
        380,
        0,
    ]
    assert compute_capped_targets([100, 100, 100], [3, 1, 0], 0.5, 2) == [
        112.5,
        37.5,
        0,
    ]
    assert compute_capped_targets([1, 2], [1, 1], 10, 2) == [2, 4]
    with pytest.raises(ValueError):
        compute_capped_targets([1], [-1], 1, 1)


def test_every_schedule_prefix_approximates_source_weights(spark):
    block_counts = [3000, 0, 1201, 599, 1]
    schedule = collect_sorted_tuples(
        rank_slots(spark, block_counts), "slot", "number", "rank"
    )
    slots, source_ids, ranks = np.array(schedule).T
    assert list(slots) == list(range(sum(block_counts)))
    for source_id, count in enumerate(block_counts):
        assert list(ranks[source_ids == source_id]) == list(range(count))
        assert (
            np.abs(
                np.cumsum(source_ids == source_id)
                - (slots + 1) * count / sum(block_counts)
            ).max()
            < 4
        )


def test_blocks_are_full_and_every_source_meets_its_target(spark):
    regular_texts = ["word " * (n % 37) for n in range(150)]
    texts = [*EDGE_CASE_TEXTS, *regular_texts, "long " * 2000, "a b", "a b", "c"]
    sources = [["big", "big", "big", "mid", None][n % 5] for n in range(157)] + [
        "tiny"
    ] * 3
    ids = [*range(157), 900, 900, None]
    docs_df = documents(spark, texts, ids, sources=sources).withColumn(
        "size", lit("clash")
    )
    weights = {"big": 2, "mid": 1, None: 0.1, "tiny": 5}
    mix = mix_sources(docs_df, weights, 1.5, 2, block_words=50)
    doc_rows = mix.documents.collect()
    schedule = mix.schedule.collect()

    sizes = [
        sum(len(split_words(t)) for t, s in zip(texts, sources) if s == source)
        for source in weights
    ]
    targets = compute_capped_targets(sizes, list(weights.values()), 1.5, 2)
    assert len(doc_rows) == len(texts) - 1 and all(
        row.taken <= 2 * row.size for row in doc_rows
    )
    for source, size, target in zip(weights, sizes, targets):
        source_rows = [row for row in doc_rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_rows) == round(target)
        assert (
            sum(row.taken not in (0, row.size, 2 * row.size) for row in source_rows)
            <= 1
        )

    words_per_block = Counter()
    for row in sorted(schedule, key=lambda row: row[:2]):
        assert row.position == words_per_block[row.slot, row.source]
        words_per_block[row.slot, row.source] += row.n_words
    assert [slot for slot, _ in words_per_block] == list(range(len(words_per_block)))
    assert sum(num_words != 50 for num_words in words_per_block.values()) <= len(
        weights
    )
    repartitioned_schedule = mix_sources(
        docs_df.repartition(5), weights, 1.5, 2, block_words=50
    ).schedule.collect()
    assert set(repartitioned_schedule) == set(schedule)

"""Test SpotSigs signatures against reference word chains built in pure Python."""

from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col, lit, size

from cellgauge.llm import spotsigs
from tests.llm.support import EDGE_CASE_TEXTS, documents, mutate_text, prose, table
from tests.support import get_physical_plan, collect_sorted_tuples


def reference_spot_signatures(text, chain=2, distance=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    for i, word in enumerate(words):
        content_words = [
            token for token in words[i : i + 80] if token not in spotsigs.ANCHORS
        ]
        if word in spotsigs.ANCHORS and (
            chain_words := content_words[distance - 1 :: distance][:chain]
        ):
            signatures.add((word, *chain_words))
    return frozenset(signatures or ([text] if text else []))


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_one_signature_per_distinct_chain(spark, chain, distance):
    texts = [
        *EDGE_CASE_TEXTS,
        "the of a",
        "The rally, to kick off a week",
        prose(1),
        prose(2, 20_000),
    ]
    signatures = spotsigs.signatures(col("text"), chain=chain, distance=distance)
    sizes = collect_sorted_tuples(
        documents(spark, texts).select("doc_id", size(signatures))
    )
    assert sizes == [
        (n, len(reference_spot_signatures(text, chain, distance)))
        for n, text in enumerate(texts)
    ]


def test_signatures_ignore_case_punctuation_and_navigation_menus(spark):
    texts = ["the cat sat on a red mat", "Home | News | THE cat, sat on a red mat!"] * 2
    signatures_df = spotsigs.with_signatures(
        documents(spark, texts).withColumn("spots", lit(0))
    )
    assert [row[1] for row in signatures_df.groupBy("spots").count().collect()] == [4]
    assert "Python" not in get_physical_plan(signatures_df)
    assert spotsigs.with_signatures(documents(spark, [])).collect() == []


def test_jaccard_similarity_is_exact_unless_pruned_by_length(spark):
    pairs = [
        ([], []),
        ([], [1]),
        ([1, 2], [1, 2, 3, 4]),
        ([1], [1, 2, 3]),
        ([1, 2], [2, 3]),
    ]
    df = table(spark, pairs, "a array<long>, b array<long>")
    actual = df.select(spotsigs.jaccard_similarity(col("a"), col("b"), 0.5)).collect()
    assert [row[0] for row in actual] == [1, 0, 0.5, 0, 1 / 3]


@pytest.mark.parametrize("tile_rows", [2, spotsigs.TILE_ROWS])
def test_pruned_search_finds_all_similar_pairs(spark, tile_rows):
    texts = [
        mutate_text(prose(n % 5, 40 + 3 * n), n % 7, n) for n in range(45)
    ] + EDGE_CASE_TEXTS
    texts += texts[:4]
    ids = [*range(len(texts)), None, 0]
    docs = documents(spark, [*texts, texts[1], ""], ids)
    members_df, edges_df = spotsigs.find_similar_documents(
        docs, 0.5, tile_rows=tile_rows
    )
    sig_sets = [reference_spot_signatures(text) for text in texts]
    assert collect_sorted_tuples(members_df) == [
        (n, sig_sets.index(sigs)) for n, sigs in enumerate(sig_sets)
    ]
    canonical_ids = sorted({sig_sets.index(sigs) for sigs in sig_sets if sigs})
    pairs = [
        (a, b, len(sig_sets[a] & sig_sets[b]) / len(sig_sets[a] | sig_sets[b]))
        for a, b in combinations(canonical_ids, 2)
    ]
    assert (
        collect_sorted_tuples(edges_df)
        == [pair for pair in pairs if pair[2] >= 0.5]
        != []
    )

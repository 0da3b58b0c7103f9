"""Tests for the Jaccard join and connected components against a brute-force reference."""

import string
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from cellgauge.llm import incidence
from cellgauge.llm.components import connected_components
from cellgauge.llm.jaccard import jaccard_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    prose,
    table,
    split_words,
)
from tests.support import collect_sorted_tuples

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard(texts_by_id, width=5, percent=75):
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = split_words((text or "").translate(LOWER))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {n: {n} for n in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return sorted(
        (n, len(shingles[n]), min(components[n]), degrees[n]) for n in shingles
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_matches_brute_force_on_duplicates_chains_ties_and_edge_cases(spark):
    base_text = prose(0, 150)
    passage = prose(1, 60)
    long_text = prose(2, 150_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Too Few words", "too\tfew  WORDS", "É", "é", "a b c d", "a b c d e"],
        *["go " * 9, "GO " * 5],
        *[base_text] * 20,
        *[mutate_text(base_text, n % 6, n) for n in range(60)],
        *[f"{base_text} page{n}" for n in range(12)],
        *[f"{passage} {prose(100 + n, n)}" for n in range(40)],
        *[
            f"{make_numbered_words(5000, 5040)} {prose(200 + n, 9, 'de')}"
            for n in range(3)
        ],
        *[make_numbered_words(10 * n, 10 * n + 104) for n in range(15)],
        *[
            make_numbered_words(1000, 1079),
            make_numbered_words(1000, 1104),
            make_numbered_words(2000, 2078),
            make_numbered_words(2000, 2104),
        ],
        *[
            long_text,
            long_text[: len(long_text) * 9 // 10],
            long_text[: len(long_text) // 2] + prose(3, 75_000),
        ],
    ]
    ids = [
        -(2**63),
        2**63 - 1,
        *Random(1).sample(range(-(10**12), 10**12), len(texts) - 2),
    ][::-1]
    docs_df = documents(spark, texts, ids).withColumn("n_shingles", lit("clash"))
    assert collect_sorted_tuples(
        jaccard_components(docs_df, block_rows=16)
    ) == brute_force_jaccard(dict(zip(ids, texts)))


def test_dense_overlaps_without_broadcasts_and_with_few_hot_columns(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(incidence, "MAX_HOT_COLUMNS", 5)
    rng = Random(2)
    words = [f"w{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 7))) for _ in range(600)
    ]
    result_df = jaccard_components(documents(spark, texts), width=1, percent=60)
    assert collect_sorted_tuples(result_df) == brute_force_jaccard(
        dict(enumerate(texts)), 1, 60
    )


def test_shuffled_path_forms_single_component(spark):
    path = Random(3).sample(range(12), 12)
    edges_df = table(
        spark, [*zip(path, path[1:]), (50, 50), (61, 60), (60, 61)], "a long, b long"
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        *[(n, 0) for n in range(1, 12)],
        (61, 60),
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), percent=0)

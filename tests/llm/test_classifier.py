"""Tests for the subword classifier on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cellgauge.llm.classifier import (
    fit_classifier,
    sample_labelled_documents,
    score_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    table,
)
from tests.support import collect_sorted_tuples


def spoiled(seed):
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    return ["### ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60][
        seed % 3
    ]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(prose(n, 10 + n % 90), 1) for n in range(420)] + [
        (spoiled(n), 0) for n in range(120)
    ]
    return table(
        spark, [*rows, (None, 1), ("unlabelled", None)], "text string, label int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_classifier(examples, steps=800)


def test_classifies_held_out_texts(spark, model):
    texts = [make_text(n) for make_text in (prose, spoiled) for n in range(1000, 1030)]
    actual = collect_by_doc_id(score_texts(documents(spark, texts), model))
    assert [actual[n].score >= 0.7 for n in range(60)] == [True] * 30 + [False] * 30


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 2000) + spoiled(0) * 2000, "x"]
    actual = collect_by_doc_id(
        score_texts(documents(spark, texts).withColumn("score", lit("x")), model)
    )
    assert all(0 <= row.score <= 1 for row in actual.values()) and actual[6].score < 0.3
    assert (
        actual[0].score == actual[1].score == actual[2].score
        and actual[3].score == actual[7].score
    )


def test_training_is_independent_of_row_order(examples, model):
    assert np.array_equal(
        fit_classifier(examples.repartition(3), steps=800).vectors, model.vectors
    )


def test_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs_df = documents(spark, list("abcdef"), ids=[1, 1, 2, 3, 4, None])
    label_rows = [(1, 1), (2, 1), (2, 0), (3, None), (4, 7), (9, 1), (None, 1)]
    labels_df = table(spark, label_rows, "doc_id long, quality int")
    assert collect_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df, "quality")
    ) == [(0, "c"), (1, "b")]
    assert (
        sample_labelled_documents(docs_df, labels_df, "quality", max_examples=1).count()
        == 1
    )


def test_empty_training_set_gives_neutral_score(spark, examples):
    empty_model = fit_classifier(examples.limit(0))
    assert score_texts(documents(spark, ["a"]), empty_model).first().score == 0.5

"""Tests for language identification on held-out and mixed-language texts."""

import pytest
from pyspark.sql.functions import lit

from cellgauge.llm.language import fit_languages, identify_languages
from tests.llm.support import SYLLABLES, collect_by_doc_id, documents, prose
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 20
    texts = [prose(n, 100, lang) for n, lang in enumerate(langs)]
    return fit_languages(
        documents(spark, [*texts, "no label", None], langs=[*langs, None, "xx"])
    )


def test_identifies_language_of_held_out_monolingual_texts(spark, model):
    langs = [*SYLLABLES] * 10
    texts = [prose(f"new{n}", 4 + n**3, lang) for n, lang in enumerate(langs)]
    docs_df = documents(spark, texts).withColumn("score", lit("clash"))
    actual = collect_by_doc_id(identify_languages(docs_df, model))
    assert model.languages == sorted(SYLLABLES)
    assert [actual[n].languages for n in range(30)] == [[(lang, 1)] for lang in langs]
    assert [actual[n].lang_pred for n in range(30)] == langs
    assert 0.5 < actual[0].score < actual[29].score < 1


def test_estimates_language_proportions_in_mixed_text(spark, model):
    segments = {
        lang: prose("mixed", num_words, lang)
        for lang, num_words in (("fr", 600), ("de", 200))
    }
    row = identify_languages(
        documents(spark, [f"{segments['de']} {segments['fr']}"]), model
    ).first()
    proportions = {
        lang: len(segment.encode()) / len(row.text.encode())
        for lang, segment in segments.items()
    }
    assert row.lang_pred == row.languages[0].lang == "fr"
    assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
    assert row.score == pytest.approx(proportions["fr"], abs=0.02)


def test_only_texts_without_letters_are_undetermined(spark, model):
    actual = collect_by_doc_id(
        identify_languages(documents(spark, [None, "", " 12 €😀", "漢", "q"]), model)
    )
    assert [actual[n][-3:] for n in range(3)] == [("und", 0, [])] * 3
    assert {actual[3].lang_pred, actual[4].lang_pred} <= set(SYLLABLES)


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(spark, ["same words"] * 2, langs=["b", "a"])
    result_df = identify_languages(docs_df, fit_languages(docs_df))
    assert collect_sorted_tuples(result_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_languages(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )

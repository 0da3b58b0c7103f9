"""Tests for area classification, descriptions and embeddings, with default and custom models."""

import uuid
from datetime import datetime

import numpy as np
import pytest

from cellgauge.plans import areas, searching
from cellgauge.sources.schemas import AREA_MASTER
from cellgauge.sources.tables import StoredTable
from cellgauge.text.enrich import get_distinct_prompts, enrich, with_area_type
from cellgauge.text.labels import BUSINESS, RESIDENTIAL, RURAL, TOURIST, Label
from cellgauge.text.models import CallPolicy
from tests.support import make_df, make_revision, collect_sorted_tuples, write_tables


def named(spark, *area_names):
    return make_df(
        spark, AREA_MASTER, [{"area_id": "A", "area_name": name} for name in area_names]
    )


def test_classifies_area_type_by_lexical_match(spark):
    expected = {
        "湾岸リゾートエリア": TOURIST,
        "商業エリア": BUSINESS,
        "住エリア宅": RESIDENTIAL,
        "ﾘｿﾞｰﾄエリア": RURAL,
        "エリア": RURAL,
    }
    classified_df = with_area_type(named(spark, *expected))
    assert dict(classified_df.select("area_name", "area_type").collect()) == expected


def test_prompt_includes_name_and_region_verbatim(spark):
    [(prompt, count, _)] = get_distinct_prompts(
        named(spark, " 5%s港 ", " 5%s港 ")
    ).collect()
    assert prompt.split("\n" + " " * 9)[1:] == [
        "エリア名:  5%s港 ",
        "地方: 不明",
        "説明文:",
    ]
    assert count == 2


def test_custom_models_process_each_distinct_text_once(spark, tmp_path):
    labels = [Label("sea", "coast"), Label("hill", "slope")]
    # Stubbed model responses.
    responses = {
        "bay": ["sea", "hill"],
        "peak": ["hill"],
        "void": [],
        "odd": ["invented"],
    }

    def fake_classifier(texts, candidate_labels, task):
        assert [label.name for label in candidate_labels] == ["sea", "hill"] and task
        for text in texts:
            (tmp_path / f"{text}-{uuid.uuid4()}").touch()
        return [responses[text] for text in texts]

    def fake_text_generator(prompts):
        return [
            f"\n\u3000{prompt.splitlines()[1].split()[-1]} text \n"
            for prompt in prompts
        ]

    enriched_df = enrich(
        named(spark, "bay", *responses), labels, fake_classifier, fake_text_generator
    )
    assert collect_sorted_tuples(
        enriched_df, "area_name", "area_type", "area_description"
    ) == [
        ("bay", "sea", "bay text"),
        ("bay", "sea", "bay text"),
        ("odd", None, "odd text"),
        ("peak", "hill", "peak text"),
        ("void", None, "void text"),
    ]
    assert len(list(tmp_path.iterdir())) == len(responses)


def test_model_calls_are_batched_and_retried():
    calls = []

    def flaky_model(texts):
        calls.append(texts)
        if len(calls) == 1:
            raise ConnectionError
        return [text.upper() for text in texts]

    policy = CallPolicy(batch_size=2, first_wait_seconds=0)
    assert policy.call(flaky_model, ["a", "b", "c"]) == ["A", "B", "C"]
    assert calls == [["a", "b"], ["a", "b"], ["c"]]


def test_model_call_raises_on_exhausted_retries_or_missing_responses():
    policy = CallPolicy(first_wait_seconds=0)
    with pytest.raises(ZeroDivisionError):
        policy.call(lambda texts: 1 / 0, ["a"])
    with pytest.raises(ValueError, match="1 replies to 2"):
        policy.call(lambda texts: texts[:1], ["a", "b"])


def test_enriched_rows_share_same_created_at(spark, awkward_data, tmp_path):
    areas.enrich_areas(spark, awkward_data, str(tmp_path))
    stored_df = StoredTable(spark, f"{tmp_path}/enrich_areas").read()
    assert stored_df.select("created_at").dropna().distinct().count() == 1


def test_texts_are_embedded_without_truncation(spark, awkward_data):
    def length_embedder(texts):
        return np.array([[len(text), 1] for text in texts], dtype=np.float64)

    rows = searching.embed_search_texts(spark, awkward_data, length_embedder).collect()
    assert {row.kind for row in rows} == {"area", "request"}
    assert all(
        row.embedding == (None if row.text is None else [len(row.text), 1])
        for row in rows
    )


def labelled_profiles(test_label):
    texts_by_label = {
        TOURIST: "海辺の旅館街",
        RESIDENTIAL: "戸建てと小学校",
        BUSINESS: "本社ビルと会議場",
    }
    train_examples = [
        (f"train {label} {n}", text, label)
        for label, text in texts_by_label.items()
        for n in range(4)
    ]
    train_examples.append(("train wrong", texts_by_label[TOURIST], RURAL))
    unlabelled_examples = [
        ("blank", None, None),
        ("unsorted", "会議場の近く", "未分類"),
    ]
    rows = [
        make_revision(revision_id, area_id, text, area_type=label)
        for revision_id, (area_id, text, label) in enumerate(
            train_examples + unlabelled_examples
        )
    ]
    holdout_row = make_revision(
        99, "test", "旅館が多い", created_at=datetime(2025, 7, 1)
    )
    return {"area_profiles": [*rows, holdout_row | {"area_type": test_label}]}


@pytest.mark.parametrize("test_label", [TOURIST, RURAL])
def test_classifier_fits_on_training_labels_only(spark, tmp_path, test_label):
    predictions_df = areas.learn_area_types(
        spark, write_tables(tmp_path, labelled_profiles(test_label))
    )
    rows_by_area = {row.area_id: row[1:] for row in predictions_df.collect()}
    assert rows_by_area["test"] == (test_label, "test", TOURIST)
    assert rows_by_area["unsorted"] == (None, "unlabelled", BUSINESS)
    assert rows_by_area["train wrong"] == (RURAL, "train", TOURIST)
    assert rows_by_area["blank"][2] is not None


def test_classifier_meets_holdout_accuracy_threshold(spark, large_data):
    holdout_df = areas.learn_area_types(spark, large_data).where("split = 'test'")
    assert (
        holdout_df.selectExpr("avg(int(given_type = predicted_type))").first()[0]
        >= 0.85
    )


def test_classifier_predicts_fallback_type_without_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"area_profiles": [make_revision(1, "A", "海辺")]}
    )
    assert collect_sorted_tuples(areas.learn_area_types(spark, data_dir)) == [
        ("A", None, "unlabelled", RURAL)
    ]

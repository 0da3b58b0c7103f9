"""Tests for the built-in jobs and the corpus pipeline on sample, edge-case and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from cellgauge.llm import bpe, jobs, stages
from tests.llm.support import EDGE_CASE_TEXTS, documents, mutate_text, prose, table
from tests.support import collect_sorted_tuples

CONFLICTING_COLUMNS = (
    "score",
    "results",
    "copies",
    "key",
    "size",
    "row",
    "component_id",
    "secrets",
    "count",
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    pages_df = table(spark, [], "page_id long, url string, html string")
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Edge-case texts, a near-duplicate, duplicate rows and ids, null ids, and a fake password."""
    texts = [*EDGE_CASE_TEXTS, prose(1), mutate_text(prose(1), 1, 1)]
    texts += [prose(2), prose(2), "a", "b", prose(3), prose(3)]
    texts.append(f"{prose(4, 30_000)} password=made-up-1")
    ids = [*range(8), 8, 8, 9, 9, None, None, 10]
    docs_df = documents(spark, texts, ids, [None] * 15, [None, "a", "b"] * 5)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def assert_preserves_columns(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    assert collect_sorted_tuples(result_df.select(*CONFLICTING_COLUMNS).distinct()) == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.page_texts,
        jobs.document_languages,
        jobs.token_digests,
        jobs.quality_verdicts,
        jobs.secret_report,
        jobs.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_predicts_language_and_quality_on_held_out_documents(spark, sample_data):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    languages_df = (
        jobs.document_languages(spark, sample_data)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert languages_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
    quality_df = (
        jobs.quality_scores(spark, sample_data)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = quality_df.groupBy("quality").agg(expr("avg(int(quality = predicted))"))
    assert dict(recall_df.collect()) == pytest.approx({0: 1, 1: 1}, abs=0.1)


def test_quality_stage_only_filters_rows(spark, odd_docs, tiny_data, empty_corpus):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    sample_df = jobs.read_table(spark, tiny_data, "documents").withColumns(
        extra_columns
    )
    docs_df = odd_docs.union(sample_df)
    filtered_df = stages.keep_good_quality(spark, docs_df, tiny_data)
    assert_preserves_columns(filtered_df, docs_df)
    assert Counter(filtered_df.collect()) < Counter(docs_df.collect())
    assert stages.keep_good_quality(spark, docs_df, empty_corpus) is docs_df


def test_deduplication_stage_keeps_one_row_per_group(spark, odd_docs):
    deduplicated_df = stages.drop_near_duplicates(spark, odd_docs, "")
    assert_preserves_columns(deduplicated_df, odd_docs)
    assert [n for (n,) in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        None,
        *range(7),
        8,
        9,
        10,
    ]
    assert deduplicated_df.where("doc_id = 9").first().text == "b"


def test_redaction_stage_only_changes_texts_with_secrets(spark, odd_docs):
    redacted_df = stages.redact_secrets(spark, odd_docs, "")
    assert_preserves_columns(redacted_df, odd_docs)
    *other_rows, redacted_row = redacted_df.collect()
    assert other_rows == odd_docs.collect()[:-1]
    assert redacted_row.text.endswith(" [SECRET]") and redacted_row.n_chars == len(
        redacted_row.text
    )


def test_mix_stage_upsamples_whole_rows(spark, odd_docs):
    mixed_df = stages.mix_sources(spark, odd_docs, "")
    assert_preserves_columns(mixed_df, odd_docs)
    row_counts = Counter(mixed_df.collect())
    expected = {row for row in odd_docs.collect() if (row.text or "").strip()}
    assert set(row_counts) == expected and set(row_counts.values()) == {1, 2}
    assert all(count == 2 for row, count in row_counts.items() if row.source != "b")


def test_tokenize_stage_counts_tokens_for_every_row(spark, odd_docs):
    rows = stages.tokenize(
        spark, odd_docs.withColumn("n_tokens", lit("mine")), ""
    ).collect()
    assert [row.n_tokens > 0 for row in rows] == [False, False, *[True] * 13]


def test_pipeline_applies_all_stages(spark, sample_data):
    result_df = bpe.decode(
        corpus_pipeline.run(spark, sample_data), jobs.load_default_vocabulary()
    )
    rows = result_df.select("doc_id", "decoded").collect()
    texts = dict(rows)
    labels = dict(
        jobs.read_table(spark, sample_data, "labels")["doc_id", "quality"].collect()
    )
    output_counts = Counter(labels[n] for n in texts if n in labels)
    input_counts = Counter(labels.values())
    assert (
        output_counts[0] < 0.1 * input_counts[0]
        and output_counts[1] > 0.7 * input_counts[1]
    )
    assert len(set(texts.values())) == len(texts) and 1.3 < len(rows) / len(texts) < 1.7
    assert any("[SECRET]" in text for text in texts.values())
    assert not any('token = "' in text for text in texts.values())

"""Predefined jobs over a data directory with the tables ``documents``, ``pages`` and ``labels``."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, to_json

from cellgauge.llm import (
    bpe,
    classifier,
    jaccard,
    language,
    main_text,
    mixing,
    quality_rules,
    secret_scan,
)

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.7

# Default mix: weights cycled over the sources in name order, the word budget as a multiple of the
# corpus size, and the maximum number of epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, ads, notices and reader comments."""
    pages = read_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_block_labeller(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and the proportion of each detected language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~is_held_out()))
    )
    languages_json = to_json("languages").alias("languages")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", languages_json
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.load_vocabulary(os.path.join(vocabulary_dir, TOKENIZER_FILE))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparison with another tokenizer."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, perplexity and whether it passes the quality rules."""
    return quality_rules.quality_report(read_table(spark, data_dir, "documents"))


def build_default_mix(docs: DataFrame) -> mixing.MixPlan:
    def assign_weights(sources: Sequence[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mixing.mix_sources(docs, assign_weights, MIX_BUDGET, MIX_EPOCHS)


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples per document, with its source's target."""
    mix = build_default_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, counts by kind and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(docs, secret_scan.fit_thresholds(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.SECRET_KINDS
    ]
    pattern_spans = secret_scan.format_spans(filter_by_kind(*secret_scan.PATTERNS))
    return scanned.select(
        "doc_id",
        *counts[:-1],
        sha2(pattern_spans, 256).alias("base_sha256"),
        secret_scan.format_spans(col("secrets")).alias("spans"),
        counts[-1],
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> classifier.SubwordModel:
    """Train a classifier on ``labels.quality``, excluding the held-out documents."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    docs = read_table(spark, data_dir, "documents")
    return classifier.fit_classifier(
        classifier.sample_labelled_documents(docs, labels, "quality")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = classifier.score_texts(docs, fit_quality_model(spark, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)

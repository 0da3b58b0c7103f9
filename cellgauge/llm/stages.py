"""Pipeline stages that convert documents into token ids, and a runner that chains them.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except ``tokenize`` preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from cellgauge.llm import bpe, classifier, jaccard, jobs, mixing, secret_scan
from cellgauge.llm.frames import unique_column_name
from cellgauge.session import materialize_as_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``data_dir``.

    The threshold is inclusive, null text is scored as empty, and duplicate rows are kept or dropped
    together. If there are no usable training labels, all documents are kept.
    """
    model = jobs.fit_quality_model(spark, data_dir)
    score_column = unique_column_name(docs, "score")
    if not model.vectors.any():
        return docs
    scored_df = classifier.score_texts(docs, model, name=score_column)
    return scored_df.where(col(score_column) >= jobs.QUALITY_THRESHOLD).drop(
        score_column
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest id per group.

    Rows with a null id or no words are not grouped and are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept and null texts remain null."""
    redacted_df = secret_scan.redact_secrets(docs, secret_scan.fit_thresholds(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the default source mix, emitting each row unchanged zero, one or two times.

    A null source forms its own group, and texts with no words are dropped.
    """
    return mixing.apply_mix(docs, jobs.build_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = bpe.encode(docs, jobs.load_default_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on ``documents``, materializing each result in the shared directory."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = materialize_as_parquet(stage(spark, docs, data_dir), name)
    return docs

"""Convert raw documents to token ids: filter, deduplicate, redact, mix and tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("secret_scan", stages.redact_secrets),
    ("source_mix", stages.mix_sources),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in the data directory ``sf_dir``."""
    return stages.run_stages(spark, sf_dir, STAGES)

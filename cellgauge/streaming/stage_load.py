"""Streaming ingestion of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from cellgauge.operators.combine import stack
from cellgauge.operators.kpis import TRAFFIC
from cellgauge.sources.delivery import CSV_FILE_PATTERN, matches_table, add_line_numbers
from cellgauge.sources.loader import BY_OUTCOME, LoadTarget, parse_and_validate_lines
from cellgauge.streaming.sinks import (
    build_batch_metadata,
    for_each_batch,
    is_batch_applied,
)


def load_arriving_files(
    stream: DataFrame, target: LoadTarget, pattern: str = CSV_FILE_PATTERN
) -> DataStreamWriter:
    """Append valid lines from ``read_delivery_stream`` to a typed table and quarantine the rest."""
    template_df = stream.withColumn("line_no", lit(None).cast("bigint"))
    table = target.stored.create(
        parse_and_validate_lines(template_df, target.spec).schema, BY_OUTCOME
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            table.append(
                parse_and_validate_lines(add_line_numbers(batch_df), target.spec),
                build_batch_metadata(batch_id),
            )

    return for_each_batch(
        stream.where(matches_table(target.spec, pattern)), table, load_batch
    )


def summarize_quality_files(target: LoadTarget) -> DataFrame:
    """Summarize loaded and quarantined network quality rows per source file."""
    lines = stack([target.rows(), target.rejects()])
    return lines.groupBy("file_path").agg(
        count("measure_date").alias("loaded_rows"),
        count("reason").alias("rejected_rows"),
        F.min("measure_date").alias("first_date"),
        F.max("measure_date").alias("last_date"),
        F.sum(TRAFFIC).cast("double").alias("total_traffic"),
    )

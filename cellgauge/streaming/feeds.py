"""Streaming file sources for landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.session import with_shuffle_partitions
from cellgauge.sources.delivery import TEXT_OPTIONS, with_file_path
from cellgauge.sources.file_tree import FileTree
from cellgauge.sources.schemas import TableSpec

# By default Spark ignores files more than a week older than the newest file it has seen, which
# would drop late files copied with their original modification time.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36525d"}

DAILY_STATE_PARTITIONS = 4

# A running stream discovers hidden directories up to this many levels below the maximum depth at
# startup. Deeper ones are picked up on the next restart.
EXTRA_DIRECTORY_LEVELS = 2


def read_table_stream(
    spark: SparkSession, folder: str, table: TableSpec, **options: str
) -> DataFrame:
    """Stream incoming Parquet files. Options such as ``maxBytesPerTrigger`` control batch size."""
    reader = spark.readStream.schema(table.schema).options(
        **_NO_AGE_LIMIT_OPTIONS | options
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def read_daily_stream(
    spark: SparkSession, folder: str, table: TableSpec, **options: str
) -> DataFrame:
    """Call ``read_table_stream`` with few shuffle partitions, for daily aggregation jobs.

    Spark keeps one state store per shuffle partition and commits each in every batch. A session
    sized for the report volume would create thousands of stores for only a few thousand dates.
    """
    return read_table_stream(
        with_shuffle_partitions(spark, DAILY_STATE_PARTITIONS), folder, table, **options
    )


def read_delivery_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Recursively stream lines from incoming UTF-8 CSV files, with their source file paths."""
    tree = FileTree(spark, folder, EXTRA_DIRECTORY_LEVELS)
    lines = spark.readStream.options(
        **TEXT_OPTIONS | _NO_AGE_LIMIT_OPTIONS | options
    ).text(tree.pattern())
    return with_file_path(lines, tree)

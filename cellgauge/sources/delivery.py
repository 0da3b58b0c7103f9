"""Read a delivery of CSV files as numbered lines.

A delivery is either a folder of files or a staging table of their lines. Both expose the columns
``file_path``, ``line_no``, ``line_text`` and ``landed_at``, so one loader handles both.

A large file may be split into part files on line boundaries so that it can be written in parallel:
``a.csv.from-line-500`` contains the lines of ``a.csv`` starting at line 500. Part files are listed
and loaded as a single logical file.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    substring_index,
    to_date,
    when,
)

from cellgauge.operators.joins import broadcast_if_small
from cellgauge.session import checkpointed, repartition_by_key, materialize_as_parquet
from cellgauge.sources.file_tree import FileTree, inspect_files
from cellgauge.sources.schemas import DELIVERED_TABLES, STAGE_LINES, TableSpec
from cellgauge.sources.tables import read_table
from cellgauge.sources.versions import Location

CSV_FILE_PATTERN = r"\.csv\z"

# Only LF ends a line: a CR inside a field must not start another record.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# File extensions that Spark's text reader decompresses automatically.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

_PART_MARKER = ".from-line-"
_PART_SUFFIX_PATTERN = rf"{re.escape(_PART_MARKER)}([0-9]{{1,18}})"


def build_part_path(file_path: str, first_line: int) -> str:
    """Return the path of the part file that starts at ``first_line``."""
    omit_suffix = first_line == 1 and not re.search(
        rf"{_PART_SUFFIX_PATTERN}\Z", file_path
    )
    return file_path if omit_suffix else f"{file_path}{_PART_MARKER}{first_line}"


def _strip_part_suffix(part_path: Column) -> Column:
    base_path = regexp_replace(part_path, rf"{_PART_SUFFIX_PATTERN}\z", "")
    return when(part_path.contains(_PART_MARKER), base_path).otherwise(part_path)


def _parse_first_line_number() -> Column:
    line_number = regexp_extract("part_path", rf"{_PART_SUFFIX_PATTERN}\z", 1)
    return coalesce(line_number.try_cast("bigint"), lit(1))


def matches_table(table: TableSpec, pattern: str = CSV_FILE_PATTERN) -> Column:
    """True where ``file_path`` matches the pattern and the file name starts with the table name."""
    path = col("file_path")
    return substring_index(path, "/", -1).startswith(table.name) & path.rlike(pattern)


def target_table(pattern: str = CSV_FILE_PATTERN) -> Column:
    """Return the upper-case target table name for ``file_path``, or null if no table matches."""
    return coalesce(
        *[
            when(matches_table(table, pattern), table.name.upper())
            for table in DELIVERED_TABLES
        ]
    )


def is_blank() -> Column:
    """True where ``line_text`` is empty or contains only a CR."""
    return col("line_text").isin("", "\r")


def is_record() -> Column:
    """True for data lines, excluding the header and blank lines."""
    return (col("line_no") != 1) & ~is_blank()


class Delivery(ABC):
    """The input files for a single load."""

    @abstractmethod
    def lines(self, file_filter: Column) -> DataFrame:
        """Return the numbered lines of files whose ``file_path`` matches the filter."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return ``file_path``, ``line_count``, ``size_bytes`` and ``landed_at`` for every file."""

    @abstractmethod
    def record_counts(self, file_filter: Column) -> DataFrame:
        """Return ``file_path`` and the ``records`` count for each file that matches the filter."""

    def manifest(
        self, pattern: str = CSV_FILE_PATTERN, arrivals: DataFrame | None = None
    ) -> DataFrame:
        """List each file, whether it matches the pattern, and its target table.

        Copying a file changes its modification time. ``arrivals``, a collector's log of
        ``file_path`` and ``landed_at``, overrides the timestamps of the files it lists.
        """
        files = self.files()
        if arrivals is not None:
            latest_arrivals = arrivals.groupBy("file_path").agg(
                F.max("landed_at").alias("logged_at")
            )
            files = files.join(latest_arrivals, "file_path", "left")
            files = files.withColumn("landed_at", coalesce("logged_at", "landed_at"))
        return files.select(
            "file_path",
            "line_count",
            "size_bytes",
            to_date("landed_at").alias("landed_date"),
            col("file_path").rlike(pattern).alias("is_csv"),
            target_table(pattern).alias("table_name"),
        )


class StagedDelivery(Delivery):
    """A delivery whose lines a collector has already written to a staging table."""

    def __init__(self, staged_lines: DataFrame):
        self._staged = staged_lines

    def lines(self, file_filter: Column) -> DataFrame:
        return self._staged.where(file_filter)

    def files(self) -> DataFrame:
        return self._staged.groupBy("file_path").agg(
            count("*").alias("line_count"),
            F.sum(octet_length("line_text") + len("\n")).alias("size_bytes"),
            F.max("landed_at").alias("landed_at"),
        )

    def record_counts(self, file_filter: Column) -> DataFrame:
        by_file = self.lines(file_filter).groupBy("file_path")
        return by_file.agg(count_if(is_record()).alias("records"))


class FolderDelivery(Delivery):
    """A delivery of UTF-8 files read recursively from a folder. Large files are read in parallel."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tree = FileTree(spark, folder)
        self._scan = spark.read.options(**TEXT_OPTIONS).text(self._tree.pattern())
        self._text = with_file_path(self._scan, self._tree)

    def lines(self, file_filter: Column) -> DataFrame:
        return add_line_numbers(self._text.where(file_filter))

    def files(self) -> DataFrame:
        """Return stats for every listed file. Lines are counted in raw bytes, without decompressing."""
        part_path = col("part_path")
        uncompressed = self._text.where(~part_path.rlike(_COMPRESSED_FILE_PATTERN))
        counts = uncompressed.groupBy(
            part_path.alias("file_path"), "size_bytes", "landed_at"
        ).count()
        scanned = checkpointed(counts.withColumnRenamed("count", "line_count"))
        unscanned = self._tree.listing(self._scan).join(scanned, "file_path", "anti")
        parts = scanned.unionByName(
            inspect_files(repartition_by_key(unscanned, "file_path"))
        )
        return parts.groupBy(
            _strip_part_suffix(col("file_path")).alias("file_path")
        ).agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.max("landed_at").alias("landed_at"),
            F.sum("line_count").alias("line_count"),
        )

    def record_counts(self, file_filter: Column) -> DataFrame:
        # The header is the first line of the first block, so line numbering is unnecessary.
        lines = self._text.where(file_filter).withColumn(
            "row_id", monotonically_increasing_id()
        )
        is_non_blank = (~is_blank()).cast("int")
        header_count = min_by(
            is_non_blank, when(col("block_start") == 0, col("row_id"))
        )
        record_count = F.sum(is_non_blank) - when(
            _parse_first_line_number() == 1, header_count
        ).otherwise(0)
        parts = lines.groupBy("file_path", "part_path").agg(
            record_count.alias("records")
        )
        return parts.groupBy("file_path").agg(F.sum("records").alias("records"))


def open_delivery(spark: SparkSession, location: str) -> Delivery:
    """Open the ``stage_lines`` table at ``location`` if it exists, otherwise the files under it."""
    if Location(spark, f"{location}/{STAGE_LINES.name}.parquet").exists():
        return StagedDelivery(read_table(spark, location, STAGE_LINES))
    return FolderDelivery(spark, location)


def with_file_path(text_df: DataFrame, tree: FileTree) -> DataFrame:
    """Add file metadata to a batch or streaming text scan, with paths relative to the tree's root."""
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    part_path = tree.relative_path(col("_metadata.file_path"))
    return text_df.select(
        _strip_part_suffix(part_path).alias("file_path"),
        part_path.alias("part_path"),
        col("value").alias("line_text"),
        convert_timezone(None, lit("UTC"), modified_at).alias("landed_at"),
        col("_metadata.file_size").alias("size_bytes"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the lines of each file from 1 without shuffling the whole file into one task.

    A task reads each file block in order, so row IDs are consecutive within a block, and a running
    sum of line counts gives each block's first line. Block boundaries can change between scans
    with the number of available cores, so the scan is materialized once in the shared folder.
    Each part file is numbered independently, starting from the line number in its name.
    """
    lines = materialize_as_parquet(
        text_df.withColumn("row_id", monotonically_increasing_id()), "lines"
    )
    block_keys = ["part_path", "block_start"]
    block_stats = lines.groupBy(*block_keys, "size_bytes").agg(
        F.min("row_id").alias("first_id"),
        count("*").alias("lines"),
        F.sum(octet_length("line_text") + len("\n")).alias("read_bytes"),
    )
    part_window = Window.partitionBy("part_path")
    running_window = part_window.orderBy("block_start")
    first_line = (
        F.sum("lines").over(running_window) - col("lines") + _parse_first_line_number()
    )
    # Spark strips a leading byte-order mark (BOM) from each part, but mid-file it is data.
    is_bom_stripped = (F.sum("read_bytes").over(part_window) < col("size_bytes")) & (
        _parse_first_line_number() > 1
    )
    bom_row_id = when(
        is_bom_stripped & (col("block_start") == 0), col("first_id")
    ).alias("marked_id")
    offsets = block_stats.select(
        *block_keys, (first_line - col("first_id")).alias("shift"), bom_row_id
    )
    bom = when(col("row_id") == col("marked_id"), "\ufeff").otherwise("")
    offset = coalesce(
        "shift", raise_error(lit("A stored line belongs to no counted block"))
    )
    return lines.join(
        broadcast_if_small(checkpointed(offsets)), block_keys, "left"
    ).select(
        "file_path",
        (col("row_id") + offset).alias("line_no"),
        concat(bom, "line_text").alias("line_text"),
        "landed_at",
    )

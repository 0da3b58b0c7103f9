"""Load CSV lines into typed tables, quarantining invalid lines instead of failing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    when,
)
from pyspark.sql.types import DateType, DecimalType

from cellgauge.functions import csv
from cellgauge.operators.combine import combine_by_group
from cellgauge.session import ensure_min_parallelism, run_concurrently
from cellgauge.sources.delivery import (
    CSV_FILE_PATTERN,
    Delivery,
    matches_table,
    is_record,
    target_table,
)
from cellgauge.sources.schemas import DELIVERED_TABLES, ColumnSpec, TableSpec
from cellgauge.sources.tables import Partitioning, StoredTable

# Loaded rows keep these lineage columns so that merges can prefer the latest delivery.
LINEAGE_COLUMNS = ("landed_at", "file_path", "line_no")
PREVIEW_ROWS = 10

_TYPED, _QUARANTINE = "typed", "quarantine"
BY_OUTCOME = Partitioning(
    f"if(reason IS NULL, '{_TYPED}', '{_QUARANTINE}')", shuffle=False
)


def parse_and_validate_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Parse each data line into typed columns and validate it against the table schema.

    Invalid lines get a ``reason`` and keep their ``line_text``. Lines are parsed independently, so
    an unclosed quote cannot affect subsequent lines and no shuffle is needed.
    """
    records = lines.where(is_record()).select(
        *LINEAGE_COLUMNS, csv.strip_carriage_return(col("line_text")).alias("line_text")
    )
    raw_columns = {
        _raw_column_name(column): csv.get_field(col("fields"), position)
        for position, column in enumerate(table.columns)
    }
    validated = (
        records.withColumn("fields", csv.split_fields(col("line_text")))
        .withColumns(raw_columns)
        .withColumns({column.name: _cast_column(column) for column in table.columns})
        .withColumn("reason", _rejection_reason(table))
    )
    rejected_line = when(isnotnull("reason"), make_valid_utf8("line_text")).alias(
        "line_text"
    )
    return validated.select(
        *table.column_names, *LINEAGE_COLUMNS, "reason", rejected_line
    )


def _raw_column_name(column: ColumnSpec) -> str:
    return f"{column.name}_text"


def _cast_column(column: ColumnSpec) -> Column:
    raw_value = col(_raw_column_name(column))
    if isinstance(column.data_type, DateType):
        return csv.parse_strict_date(raw_value)
    if isinstance(column.data_type, DecimalType):
        return csv.parse_strict_decimal(raw_value, column.data_type)
    return raw_value


def _rejection_reason(table: TableSpec) -> Column:
    def any_of(conditions: Iterable[Column]) -> Column:
        return reduce(or_, conditions, lit(False))

    def has_parse_error(data_type: type) -> Column:
        return any_of(
            isnotnull(_raw_column_name(column)) & isnull(column.name)
            for column in table.columns
            if isinstance(column.data_type, data_type)
        )

    missing_required = any_of(
        isnull(_raw_column_name(column)) for column in table.columns if column.required
    )
    too_long = any_of(
        length(c.name) > c.max_length for c in table.columns if c.max_length
    )
    is_well_formed = array_size("fields").eqNullSafe(
        len(table.columns)
    ) & is_valid_utf8("line_text")
    return (
        when(~is_well_formed, "malformed")
        .when(missing_required, "missing_required")
        .when(has_parse_error(DateType), "bad_date")
        .when(too_long, "too_long")
        .when(has_parse_error(DecimalType), "bad_number")
    )


class LoadTarget:
    """Destination for one table's typed rows and quarantined lines.

    These are two partitions of the same stored table. Both are written in a single pass and
    published atomically, so they always reflect the same input lines.
    """

    def __init__(self, spark: SparkSession, output_dir: str, table: TableSpec):
        self.spec = table
        self.stored = StoredTable(spark, f"{output_dir}/{table.name}")
        self.label = lit(table.name.upper()).alias("table_name")

    def load(self, delivery: Delivery, pattern: str = CSV_FILE_PATTERN) -> LoadTarget:
        """Overwrite both partitions with the delivery's data for this table."""
        lines = ensure_min_parallelism(
            delivery.lines(matches_table(self.spec, pattern)), "file_path", "line_no"
        )
        self.stored.replace(parse_and_validate_lines(lines, self.spec), BY_OUTCOME)
        return self

    def rows(self) -> DataFrame:
        """Return the typed rows with their lineage columns."""
        return self.stored.read([_TYPED]).select(
            *self.spec.column_names, *LINEAGE_COLUMNS
        )

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their source location and rejection reason."""
        quarantine = self.stored.read([_QUARANTINE])
        return quarantine.select(
            "file_path", "line_no", self.label, "reason", "line_text"
        )

    def preview(self, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first ``num_rows`` loaded rows, ordered by file path and line number."""
        return self.rows().orderBy("file_path", "line_no").limit(num_rows)


def load_tables(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    pattern: str = CSV_FILE_PATTERN,
) -> list[LoadTarget]:
    """Load every table that is delivered as CSV files."""
    targets = [LoadTarget(spark, output_dir, table) for table in DELIVERED_TABLES]
    return run_concurrently(
        spark, *[partial(target.load, delivery, pattern) for target in targets]
    )


def reconcile_load_counts(
    delivery: Delivery, targets: Sequence[LoadTarget], pattern: str = CSV_FILE_PATTERN
) -> DataFrame:
    """Return source file and line counts alongside loaded and rejected row counts per table.

    Source and target are counted independently, so dropped or duplicated lines show as a mismatch.
    """
    table_name = target_table(pattern)
    source_counts = (
        delivery.record_counts(table_name.isNotNull())
        .groupBy(table_name.alias("table_name"))
        .agg(count("*").alias("file_count"), F.sum("records").alias("line_count"))
    )
    loaded_count = count_if(isnull("reason"))
    rejected_count = count("reason")
    count_exprs = [
        loaded_count.alias("row_count"),
        rejected_count.alias("rejected_count"),
    ]
    target_counts = [
        target.stored.read().agg(target.label, *count_exprs) for target in targets
    ]
    return (
        combine_by_group([source_counts, *target_counts], ["table_name"])
        .fillna(0)
        .orderBy("table_name")
    )

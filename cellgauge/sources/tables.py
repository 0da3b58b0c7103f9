"""Read input tables and store results as Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DecimalType, StructType

from cellgauge.sources.schemas import TableSpec
from cellgauge.sources.versions import Location, Versions

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class Partitioning(NamedTuple):
    """A partition spec based on a low-cardinality, non-null SQL expression.

    With ``shuffle``, rows are rebalanced into a few files per partition, and partitions too large
    for one task are split. Without it, every task writes its own files for each partition.
    """

    expression: str
    shuffle: bool = True


# Partition fact tables by month so that a delivery rewrites only the affected months.
BY_MONTH = Partitioning("trunc(measure_date, 'month')")


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory using the declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")


def read_catalog_table(
    spark: SparkSession, database: str, spec: TableSpec
) -> DataFrame:
    """Read a table from the session catalog and conform it to the declared schema."""
    return spark.table(f"{database}.{spec.name}").to(spec.schema)


def cast_decimals(rows: DataFrame) -> DataFrame:
    """Cast decimals to ``bigint`` or ``double`` for reporting. Stored tables keep the decimals."""
    return rows.withColumns(
        {
            field.name: col(field.name).cast(
                "double" if field.dataType.scale else "bigint"
            )
            for field in rows.schema
            if isinstance(field.dataType, DecimalType)
        }
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


class StoredTable:
    """A versioned Parquet table with atomic commits.

    Each commit can include metadata in ``notes``, such as the streaming batch ID. It is published
    atomically with the data, so a restarted job can detect changes it has already committed.

    ``ranged_by`` names a column by which the input is already range-partitioned. Date ranges
    already produce few files per month, so they are not shuffled again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = Versions(spark, path)
        self.path = self._versions.root

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions.current_file() is not None

    def notes(self) -> dict[str, Any]:
        """Return the latest commit metadata per key since the table was last replaced."""
        return self._versions.current()["notes"] if self.exists() else {}

    def partitions(self) -> list[str]:
        """List the partitions that contain data."""
        return sorted(self._versions.current()["folders"])

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """List the target partitions for ``rows``, including any that don't exist yet."""
        partition_by = _parse_partitioning(self._versions.current())
        if partition_by is None:
            return [_DEFAULT_PARTITION]
        values = rows.select(
            expr(partition_by.expression).alias(_PARTITION_COLUMN)
        ).distinct()
        return sorted(
            row[0]
            for row in values.select(col(_PARTITION_COLUMN).cast("string")).collect()
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the active Parquet directories. Others under ``data`` belong to earlier versions."""
        return self._paths(self._versions.current(), partitions)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later commits are not visible."""
        manifest = self._versions.current()
        schema = StructType.fromJson(manifest["schema"])
        paths = self._paths(manifest, partitions)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def create(
        self, schema: StructType, partition_by: Partitioning | None = None
    ) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._versions.publish(_create_empty_manifest(schema, partition_by))
        return self

    def replace(
        self,
        rows: DataFrame,
        partition_by: Partitioning | None = None,
        notes: Mapping[str, Any] | None = None,
        ranged_by: str | None = None,
    ) -> StoredTable:
        """Replace the whole table."""
        return self._add(
            _create_empty_manifest(rows.schema, partition_by), rows, notes, ranged_by
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        notes: Mapping[str, Any] | None = None,
        ranged_by: str | None = None,
    ) -> StoredTable:
        """Replace the given partitions with ``rows`` without rewriting other partitions."""
        manifest = self._versions.current()
        retained = {
            name: folders
            for name, folders in manifest["folders"].items()
            if name not in partitions
        }
        return self._add({**manifest, "folders": retained}, rows, notes, ranged_by)

    def append(
        self, rows: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> StoredTable:
        """Append rows to the table."""
        return self._add(self._versions.current(), rows, notes)

    def clear(self) -> None:
        """Truncate the table by publishing a version with no data or commit metadata."""
        self._versions.publish({**self._versions.current(), "folders": {}, "notes": {}})

    def _paths(
        self, manifest: dict[str, Any], partitions: Collection[str] | None
    ) -> list[str]:
        return [
            self._versions.path(folder)
            for name, folders in manifest["folders"].items()
            if partitions is None or name in partitions
            for folder in folders
        ]

    def _add(
        self,
        manifest: dict[str, Any],
        rows: DataFrame,
        notes: Mapping[str, Any] | None,
        ranged_by: str | None = None,
    ) -> StoredTable:
        columns = StructType.fromJson(manifest["schema"]).names
        partition_by = _parse_partitioning(manifest)
        if partition_by == BY_MONTH and ranged_by == "measure_date":
            partition_by = BY_MONTH._replace(shuffle=False)
        for name, folder in self._write(rows.select(columns), partition_by).items():
            manifest["folders"].setdefault(name, []).append(folder)
        manifest["notes"].update(notes or {})
        self._versions.publish(manifest)
        return self

    def _write(
        self, rows: DataFrame, partition_by: Partitioning | None
    ) -> dict[str, str]:
        folder = self._versions.new_folder()
        path = self._versions.path(folder)
        if partition_by is None:
            rows.write.parquet(path)
            return {_DEFAULT_PARTITION: folder}
        output_df = rows.withColumn(_PARTITION_COLUMN, expr(partition_by.expression))
        if partition_by.shuffle:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in Location(self.spark, path).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }


def _parse_partitioning(manifest: dict[str, Any]) -> Partitioning | None:
    return manifest["partition_by"] and Partitioning(*manifest["partition_by"])


def _create_empty_manifest(
    schema: StructType, partition_by: Partitioning | None
) -> dict[str, Any]:
    return {
        "schema": schema.jsonValue(),
        "partition_by": partition_by,
        "folders": {},
        "notes": {},
    }

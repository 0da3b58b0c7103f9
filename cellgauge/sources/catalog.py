"""Expose stored tables under stable SQL names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cellgauge.sources.tables import StoredTable
from cellgauge.sources.versions import Location

_TABLE_NAME_PATTERN = re.compile(r"([a-z]\w*)\.[a-z]\w*", re.ASCII)


class TableCatalog:
    """Catalog of tables published under a root folder, each named ``database.table``.

    Each table is registered in the session catalog as a view over its current files. With a
    metastore, all sessions share the views; without one, each new session must call ``attach``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def publish(self, name: str, df: DataFrame) -> None:
        """Write a new table version, then update the view; until then it serves the previous one."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not of the form database.table")
        # Clear column metadata: Spark rejects views with columns marked as auto-generated aliases.
        for column in df.columns:
            df = df.withMetadata(column, {})
        self._point(name, self._table(name).replace(df))

    def attach(self) -> list[str]:
        """Register a view over each table's latest committed version and return the table names."""
        names = filter(
            _TABLE_NAME_PATTERN.fullmatch, Location(self._spark, self._root).names()
        )
        published_names = [name for name in names if self._table(name).exists()]
        for name in published_names:
            self._point(name, self._table(name))
        return published_names

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._root}/{name}")

    def _point(self, name: str, table: StoredTable) -> None:
        database, [folder] = name.partition(".")[0], table.folders()
        database_path = f"{self._root}/{database}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_path}'"
        )
        command = "ALTER" if self._spark.catalog.tableExists(name) else "CREATE"
        escaped_folder = folder.replace("`", "``")
        self._spark.sql(
            f"{command} VIEW {name} AS SELECT * FROM parquet.`{escaped_folder}`"
        )

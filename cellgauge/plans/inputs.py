"""Readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellgauge.functions.dates import in_trailing_days
from cellgauge.metrics.model import SemanticModel
from cellgauge.metrics.network import EQUIPMENT, QUALITY, WEATHER, build_network_model
from cellgauge.metrics.view import SemanticView
from cellgauge.operators.current import current_equipment
from cellgauge.operators.features import DAILY_KPIS, build_daily_table
from cellgauge.operators.weather import roll_up_weather
from cellgauge.sources import schemas
from cellgauge.sources.loader import LoadTarget
from cellgauge.sources.tables import read_catalog_table, read_table
from cellgauge.sources.versions import Location

CATALOG_PREFIX = "catalog:"


class Inputs:
    """Lazy DataFrames for the input tables and the aggregates shared across jobs.

    Each table is read from the loader's output at ``<data_dir>/<name>``, falling back to
    ``<name>.parquet``. Pass ``catalog:<database>`` as ``data_dir`` to use the session catalog.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def reports(self) -> DataFrame:
        """Read the daily network quality reports as loaded."""
        return self._read(schemas.NETWORK_QUALITY)

    def areas(self) -> DataFrame:
        """Read the service areas as loaded."""
        return self._read(schemas.AREA_MASTER)

    def snapshots(self) -> DataFrame:
        """Read all equipment snapshots, including historical ones."""
        return self._read(schemas.EQUIPMENT_STATUS)

    def stations(self) -> DataFrame:
        """Read daily weather station observations for all countries, in US units."""
        return self._read(schemas.STATION_WEATHER)

    def profiles(self) -> DataFrame:
        """Read all area profile revisions."""
        return self._read(schemas.AREA_PROFILES)

    def requests(self) -> DataFrame:
        """Read analysts' search requests and questions."""
        return self._read(schemas.SEARCH_REQUESTS)

    def questions(self) -> DataFrame:
        """Read analysts' free-text questions."""
        return self._read(schemas.ANALYST_QUESTIONS)

    def question_terms(self) -> DataFrame:
        """Read the lookup table that maps phrases in analysts' questions to their meanings."""
        return self._read(schemas.QUESTION_TERMS)

    def special_days(self) -> DataFrame:
        """Read the calendar of holidays and events."""
        return self._read(schemas.SPECIAL_DAYS)

    def equipment(self) -> DataFrame:
        """Return the latest equipment snapshot for each area."""
        return current_equipment(self.snapshots())

    def weather(self) -> DataFrame:
        """Return national daily weather aggregates."""
        return roll_up_weather(self.stations())

    def days(
        self, kpis: Sequence[str] = DAILY_KPIS, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return daily KPI means joined with weather, nationally or per ``by`` group."""
        return build_daily_table(self.reports(), self.weather(), kpis, by)

    def recent_days(
        self,
        as_of: date,
        lookback_days: int,
        kpis: Sequence[str] = DAILY_KPIS,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return daily KPI means joined with weather for the last ``lookback_days`` days.

        The date filter is pushed down to both scans.
        """
        reports = self.reports().where(in_trailing_days(as_of, lookback_days))
        weather = self.weather().where(
            in_trailing_days(as_of, lookback_days, "weather_date")
        )
        return build_daily_table(reports, weather, kpis, by)

    def metrics(self, model: SemanticModel | None = None) -> SemanticView:
        """Build a semantic view over these tables using ``model`` or the default network model."""
        tables = {
            QUALITY: self.reports,
            EQUIPMENT: self.equipment,
            WEATHER: self.weather,
        }
        return SemanticView(model or build_network_model(), tables)

    def has(self, table: schemas.TableSpec) -> bool:
        """Return whether the table exists."""
        if self._data_dir.startswith(CATALOG_PREFIX):
            database = self._data_dir.removeprefix(CATALOG_PREFIX)
            return self._spark.catalog.tableExists(f"{database}.{table.name}")
        paths = (
            f"{self._data_dir}/{table.name}{suffix}" for suffix in ("", ".parquet")
        )
        return any(Location(self._spark, path).exists() for path in paths)

    def _read(self, table: schemas.TableSpec) -> DataFrame:
        if self._data_dir.startswith(CATALOG_PREFIX):
            return read_catalog_table(
                self._spark, self._data_dir.removeprefix(CATALOG_PREFIX), table
            )
        target = LoadTarget(self._spark, self._data_dir, table)
        if not target.stored.exists():
            return read_table(self._spark, self._data_dir, table)
        df = target.rows().withColumnRenamed(
            "landed_at", table.arrival_stamp or "landed_at"
        )
        return df.select(table.schema.names)

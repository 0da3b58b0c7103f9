"""Schema definitions for all input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its validation constraints."""

    name: str
    data_type: DataType = StringType()
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered source columns and an optional ingestion timestamp column."""

    name: str
    columns: tuple[ColumnSpec, ...]
    arrival_stamp: str | None = None

    @property
    def column_names(self) -> list[str]:
        """The source column names, in order."""
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        """The stored schema, including the ingestion timestamp if configured."""
        fields = [StructField(column.name, column.data_type) for column in self.columns]
        if self.arrival_stamp:
            fields.append(StructField(self.arrival_stamp, TimestampNTZType()))
        return StructType(fields)


AREA_MASTER = TableSpec(
    "area_master",
    (
        ColumnSpec("area_id", required=True, max_length=20),
        ColumnSpec("area_name", required=True, max_length=200),
        ColumnSpec("region_name", max_length=50),
        ColumnSpec("region_code", max_length=20),
    ),
)

KPI_COLUMNS = (
    ColumnSpec("avg_download_mbps", DecimalType(10, 1)),
    ColumnSpec("avg_upload_mbps", DecimalType(10, 1)),
    ColumnSpec("avg_latency_ms", DecimalType(10, 1)),
    ColumnSpec("connection_success_rate", DecimalType(5, 2)),
    ColumnSpec("call_drop_rate", DecimalType(5, 2)),
    ColumnSpec("packet_loss_rate", DecimalType(5, 2)),
    ColumnSpec("total_traffic_gb", DecimalType(10, 1)),
)

NETWORK_QUALITY = TableSpec(
    "network_quality",
    (
        ColumnSpec("measure_date", DateType(), required=True),
        ColumnSpec("area_id", required=True, max_length=20),
        ColumnSpec("area_name", max_length=200),
        ColumnSpec("region_name", max_length=50),
        *KPI_COLUMNS,
    ),
    arrival_stamp="received_at",
)

EQUIPMENT_STATUS = TableSpec(
    "equipment_status",
    (
        ColumnSpec("snapshot_date", DateType(), required=True),
        ColumnSpec("area_id", required=True, max_length=20),
        ColumnSpec("area_name", max_length=200),
        ColumnSpec("region_name", max_length=50),
        ColumnSpec("base_station_count", DecimalType(10, 0)),
        ColumnSpec("max_capacity_gbps", DecimalType(10, 1)),
        ColumnSpec("current_load_pct", DecimalType(5, 1)),
        ColumnSpec("equipment_status", max_length=20),
    ),
)

STATION_WEATHER = TableSpec(
    "station_weather",
    (
        ColumnSpec("station_id", LongType(), required=True),
        ColumnSpec("date_valid_std", DateType(), required=True),
        ColumnSpec("country"),
        ColumnSpec("avg_temperature_air_2m_f", DecimalType(4, 1)),
        ColumnSpec("max_temperature_air_2m_f", DecimalType(4, 1)),
        ColumnSpec("min_temperature_air_2m_f", DecimalType(4, 1)),
        ColumnSpec("tot_precipitation_in", DecimalType(5, 2)),
        ColumnSpec("tot_snowfall_in", DecimalType(5, 2)),
        ColumnSpec("avg_humidity_relative_2m_pct", DecimalType(3, 0)),
        ColumnSpec("avg_radiation_solar_total_wpm2", DecimalType(5, 1)),
        ColumnSpec("avg_wind_speed_10m_mph", DecimalType(4, 1)),
    ),
    arrival_stamp="received_at",
)

STAGE_LINES = TableSpec(
    "stage_lines",
    (
        ColumnSpec("file_path", required=True),
        ColumnSpec("line_no", LongType(), required=True),
        ColumnSpec("line_text", required=True),
    ),
    arrival_stamp="landed_at",
)

AREA_PROFILES = TableSpec(
    "area_profiles",
    (
        ColumnSpec("revision_id", LongType(), required=True),
        ColumnSpec("area_id", required=True),
        ColumnSpec("area_name"),
        ColumnSpec("region_name"),
        ColumnSpec("region_code"),
        ColumnSpec("area_type"),
        ColumnSpec("area_description"),
        ColumnSpec("embedding", ArrayType(FloatType())),
        ColumnSpec("created_at", TimestampNTZType(), required=True),
        ColumnSpec("is_deleted", BooleanType(), required=True),
    ),
)

SEARCH_REQUESTS = TableSpec(
    "search_requests",
    (
        ColumnSpec("request_id", LongType(), required=True),
        ColumnSpec("asked_at", TimestampNTZType(), required=True),
        ColumnSpec("query_text"),
        ColumnSpec("region_filter"),
        ColumnSpec("type_filter"),
        ColumnSpec("embedding", ArrayType(FloatType())),
    ),
)

SPECIAL_DAYS = TableSpec(
    "special_days",
    (
        ColumnSpec("special_date", DateType(), required=True),
        ColumnSpec("day_kind", required=True),
        ColumnSpec("day_name"),
        ColumnSpec("region_name"),
    ),
)

QUESTION_TERMS = TableSpec(
    "question_terms",
    (
        ColumnSpec("term_id", LongType(), required=True),
        ColumnSpec("phrase", required=True),
        ColumnSpec("term_kind", required=True),
        ColumnSpec("target"),
        ColumnSpec("filter_value"),
    ),
)

ANALYST_QUESTIONS = TableSpec(
    "analyst_questions",
    (
        ColumnSpec("question_id", LongType(), required=True),
        ColumnSpec("asked_at", TimestampNTZType(), required=True),
        ColumnSpec("question_text"),
    ),
)

# The tables that arrive as CSV files.
DELIVERED_TABLES = (AREA_MASTER, EQUIPMENT_STATUS, NETWORK_QUALITY)

"""Semantic model for network quality reports, per-area equipment and daily weather."""

from __future__ import annotations

from cellgauge.metrics.model import (
    Dimension,
    Fact,
    Metric,
    Relationship,
    SemanticModel,
    Table,
)
from cellgauge.metrics.synonyms import (
    DIMENSION_SYNONYMS,
    METRIC_SYNONYMS,
    TABLE_SYNONYMS,
)

QUALITY = "network_quality"
EQUIPMENT = "equipment_status"
WEATHER = "weather"

# Entries are (name, key, comment).
_TABLES = (
    (
        QUALITY,
        ("area_id", "measure_date"),
        "Daily speed, latency, reliability and traffic by area",
    ),
    (
        EQUIPMENT,
        ("area_id",),
        "Stations, capacity and load of each area at its latest snapshot",
    ),
    (WEATHER, ("weather_date",), "The national weather of each day, in metric units"),
)

# Relationships from the quality table. Entries are (name, foreign key, parent, comment).
_RELATIONSHIPS = (
    (
        "nq_equipment",
        ("area_id",),
        EQUIPMENT,
        "The present equipment of a report's area",
    ),
    ("nq_weather", ("measure_date",), WEATHER, "The weather on the day of a report"),
)

# Entries are (name, expression, comment).
_FACTS = {
    QUALITY: (
        ("download_speed_fact", "avg_download_mbps", "Download speed in Mbps"),
        ("upload_speed_fact", "avg_upload_mbps", "Upload speed in Mbps"),
        ("latency_fact", "avg_latency_ms", "Latency in ms"),
        (
            "connection_success_fact",
            "connection_success_rate",
            "Connections that succeed, in %",
        ),
        ("call_drop_fact", "call_drop_rate", "Calls that drop, in %"),
        ("packet_loss_fact", "packet_loss_rate", "Packets that are lost, in %"),
        ("traffic_fact", "total_traffic_gb", "Traffic of one report in GB"),
    ),
    EQUIPMENT: (
        ("base_station_count_fact", "base_station_count", "Base stations of the area"),
        ("max_capacity_fact", "max_capacity_gbps", "Capacity in Gbps"),
        ("current_load_fact", "current_load_pct", "Load in % of capacity"),
    ),
    WEATHER: (
        (
            "avg_temperature_fact",
            "avg_temperature",
            "Mean temperature of the stations in °C",
        ),
        (
            "max_temperature_fact",
            "max_temperature",
            "Highest temperature at any station in °C",
        ),
        (
            "min_temperature_fact",
            "min_temperature",
            "Lowest temperature at any station in °C",
        ),
        ("avg_rainfall_fact", "avg_rainfall", "Mean rainfall of the stations in mm"),
        ("avg_humidity_fact", "avg_humidity", "Mean relative humidity in %"),
        (
            "avg_sunlight_hours_fact",
            "avg_sunlight_hours",
            "Mean solar radiation in W/m²",
        ),
        (
            "total_snowfall_fact",
            "total_snowfall",
            "Snowfall of all stations together in mm",
        ),
        ("avg_wind_speed_fact", "avg_wind_speed", "Mean wind speed in km/h"),
    ),
}

# Entries are (name, expression, comment).
_DIMENSIONS = {
    QUALITY: (
        ("area_id", "area_id", "The reporting area"),
        ("area_name", "area_name", "The area's name as reported"),
        ("region_name", "region_name", "The area's region as reported"),
        ("measure_date", "measure_date", "The day measured"),
        ("measure_year", "year(measure_date)", "The year measured"),
        (
            "measure_month",
            "month(measure_date)",
            "The month measured, 1 to 12 in any year",
        ),
    ),
    EQUIPMENT: (
        ("area_id", "area_id", "The equipped area"),
        ("area_name", "area_name", "The area's name in the snapshot"),
        ("region_name", "region_name", "The area's region in the snapshot"),
        ("snapshot_date", "snapshot_date", "The day of the snapshot"),
        (
            "equipment_status",
            "equipment_status",
            "正常 normal, 注意 caution or 逼迫 congested",
        ),
    ),
    WEATHER: (
        ("weather_date", "weather_date", "The day observed"),
        ("weather_year", "year(weather_date)", "The year observed"),
        (
            "weather_month",
            "month(weather_date)",
            "The month observed, 1 to 12 in any year",
        ),
    ),
}

# Entries are (name, aggregation, fact, comment).
_METRICS = {
    QUALITY: (
        (
            "avg_download_speed",
            "avg",
            "download_speed_fact",
            "Mean download speed in Mbps",
        ),
        ("avg_upload_speed", "avg", "upload_speed_fact", "Mean upload speed in Mbps"),
        ("avg_latency", "avg", "latency_fact", "Mean latency in ms"),
        (
            "avg_connection_success",
            "avg",
            "connection_success_fact",
            "Mean success rate in %",
        ),
        ("avg_call_drop", "avg", "call_drop_fact", "Mean call-drop rate in %"),
        ("avg_packet_loss", "avg", "packet_loss_fact", "Mean packet-loss rate in %"),
        ("avg_daily_traffic", "avg", "traffic_fact", "Mean traffic of a report in GB"),
        ("total_traffic", "sum", "traffic_fact", "Traffic of all reports in GB"),
    ),
    EQUIPMENT: (
        (
            "total_base_stations",
            "sum",
            "base_station_count_fact",
            "Base stations of all areas",
        ),
        ("total_capacity", "sum", "max_capacity_fact", "Capacity of all areas in Gbps"),
        ("avg_load", "avg", "current_load_fact", "Mean load of the areas in %"),
    ),
    WEATHER: (
        (
            "period_avg_temperature",
            "avg",
            "avg_temperature_fact",
            "Mean daily temperature in °C",
        ),
        (
            "period_max_temperature",
            "max",
            "max_temperature_fact",
            "Highest temperature in °C",
        ),
        (
            "period_min_temperature",
            "min",
            "min_temperature_fact",
            "Lowest temperature in °C",
        ),
        (
            "period_avg_rainfall",
            "avg",
            "avg_rainfall_fact",
            "Mean daily rainfall in mm",
        ),
        ("period_avg_humidity", "avg", "avg_humidity_fact", "Mean daily humidity in %"),
        (
            "period_avg_sunlight",
            "avg",
            "avg_sunlight_hours_fact",
            "Mean daily radiation in W/m²",
        ),
        (
            "period_total_snowfall",
            "sum",
            "total_snowfall_fact",
            "Snowfall of all days in mm",
        ),
        (
            "period_avg_wind_speed",
            "avg",
            "avg_wind_speed_fact",
            "Mean daily wind speed in km/h",
        ),
    ),
}


def build_network_model() -> SemanticModel:
    """Build the network model: 3 tables, 2 relationships, 18 facts, 14 dimensions and 19 metrics."""
    tables = [
        Table(
            table=name,
            name=name,
            key=key,
            comment=comment,
            synonyms=TABLE_SYNONYMS[name],
        )
        for name, key, comment in _TABLES
    ]
    relationships = [
        Relationship(table=QUALITY, name=name, key=key, parent=parent, comment=comment)
        for name, key, parent, comment in _RELATIONSHIPS
    ]
    facts = [
        Fact(table=table, name=name, expression=expression, comment=comment)
        for table, entries in _FACTS.items()
        for name, expression, comment in entries
    ]
    dimensions = [
        Dimension(
            table=table,
            name=name,
            expression=expression,
            comment=comment,
            synonyms=DIMENSION_SYNONYMS[table][name],
        )
        for table, entries in _DIMENSIONS.items()
        for name, expression, comment in entries
    ]
    metrics = [
        Metric(
            table=table,
            name=name,
            aggregation=aggregation,
            fact=fact,
            comment=comment,
            synonyms=METRIC_SYNONYMS[name],
        )
        for table, entries in _METRICS.items()
        for name, aggregation, fact, comment in entries
    ]
    return SemanticModel([*tables, *relationships, *facts, *dimensions, *metrics])

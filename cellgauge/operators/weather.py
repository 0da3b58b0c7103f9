"""National daily weather from the station feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellgauge.functions.aggregates import decimal_mean
from cellgauge.functions.units import fahrenheit_to_celsius, km_per_hour, millimetres
from cellgauge.operators.joins import join_by_day
from cellgauge.settings import COUNTRY

WEATHER_MEASURES = (
    "avg_temperature",
    "max_temperature",
    "min_temperature",
    "avg_rainfall",
    "avg_humidity",
    "avg_sunlight_hours",
    "total_snowfall",
    "avg_wind_speed",
)

# Maps each model feature name to its source weather measure.
WEATHER_FEATURES = {
    "avg_temperature_c": "avg_temperature",
    "precipitation_mm": "avg_rainfall",
    "wind_speed_kmh": "avg_wind_speed",
}


def roll_up_weather(stations_df: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Aggregate a country's batch or streaming station data to one row per day in metric units.

    Units are converted after aggregation (once per day instead of once per row) using decimal
    arithmetic, so every result is rounded exactly once. Two misleading column names are kept for
    downstream reports: ``avg_sunlight_hours`` is radiation in W/m², and snowfall is in mm.
    """
    measures = (
        F.round(fahrenheit_to_celsius(decimal_mean("avg_temperature_air_2m_f")), 1),
        F.round(fahrenheit_to_celsius(F.max("max_temperature_air_2m_f")), 1),
        F.round(fahrenheit_to_celsius(F.min("min_temperature_air_2m_f")), 1),
        F.round(decimal_mean("tot_precipitation_in", millimetres), 1),
        F.round(decimal_mean("avg_humidity_relative_2m_pct"), 1),
        F.round(decimal_mean("avg_radiation_solar_total_wpm2"), 2),
        F.round(millimetres(F.sum("tot_snowfall_in")), 1),
        F.round(decimal_mean("avg_wind_speed_10m_mph", km_per_hour), 1),
    )
    daily_df = (
        stations_df.where(col("country") == country)
        .groupBy("date_valid_std")
        .agg(*measures)
    )
    return daily_df.toDF("weather_date", *WEATHER_MEASURES)


def with_weather(df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add the day's temperature, rain and wind to each row; null on days without weather data."""
    features = [
        col(measure).cast("double").alias(name)
        for name, measure in WEATHER_FEATURES.items()
    ]
    return join_by_day(
        df, weather_df.select(col("weather_date").alias("measure_date"), *features)
    )

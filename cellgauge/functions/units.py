"""Conversions from US to metric units. Decimal inputs stay decimal to preserve exactness."""

from decimal import Decimal

from pyspark.sql import Column

# Conversion factors.
MM_PER_INCH = Decimal("25.4")
KM_PER_MILE = Decimal("1.60934")


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """Convert degrees Fahrenheit to degrees Celsius."""
    return (fahrenheit - 32) * 5 / 9


def millimetres(inches: Column) -> Column:
    """Convert inches to millimetres."""
    return inches * MM_PER_INCH


def km_per_hour(miles_per_hour: Column) -> Column:
    """Convert mph to km/h."""
    return miles_per_hour * KM_PER_MILE

"""Date predicates and calendar columns. Predicates use simple ranges to allow pushdown."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, to_date, weekday, when

from cellgauge.settings import SPLIT_DATE

TRAIN, TEST = "train", "test"


def in_trailing_days(as_of: date, days: int, column: str = "measure_date") -> Column:
    """Match dates from ``as_of - days`` through ``as_of``, so backtests exclude future data."""
    return col(column).between(as_of - timedelta(days=days), as_of)


def in_year(year: int, column: str = "measure_date") -> Column:
    """Match dates in the given calendar year."""
    return col(column).between(date(year, 1, 1), date(year, 12, 31))


def train_test_label(cutoff: date = SPLIT_DATE, column: str = "measure_date") -> Column:
    """Label rows ``train`` before the cutoff date and ``test`` on or after it."""
    return when(to_date(column) < cutoff, TRAIN).otherwise(TEST)


def year_and_month() -> list[Column]:
    """Derive ``measure_year`` and ``measure_month`` from ``measure_date``."""
    return [
        F.year("measure_date").alias("measure_year"),
        month("measure_date").alias("measure_month"),
    ]


def calendar_features(column: str = "measure_date") -> dict[str, Column]:
    """Return ``day_of_week`` (Monday = 0, Sunday = 6) and ``month`` (1 to 12) columns."""
    return {"day_of_week": weekday(column), "month": month(column)}

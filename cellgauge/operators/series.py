"""Window functions over daily time series.

Every function expects one row per series and ``measure_date``. The ``by`` columns identify the
series; without them there is one national series. A series has at most one row per day, so window
partitions stay small regardless of the number of underlying reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    unix_date,
    when,
)

from cellgauge.operators.ranking import get_top_n_per_group, get_top_n

DAYS_PER_WEEK = 7


def series_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*by).orderBy("measure_date")


def lag_by_rows(column: str, offset: int, by: Sequence[str] = ()) -> Column:
    """Lag ``column`` by ``offset`` rows, which spans more days if the series has gaps."""
    return lag(column, offset).over(series_window(by))


def lag_by_days(column: str, days: int, by: Sequence[str] = ()) -> Column:
    """Lag ``column`` by exactly ``days`` calendar days, returning null if that date is missing."""
    day_window = Window.partitionBy(*by).orderBy(unix_date("measure_date"))
    return F.max(column).over(day_window.rangeBetween(-days, -days))


def moving_average(
    column: str,
    window_size: int = DAYS_PER_WEEK,
    by: Sequence[str] = (),
    *,
    include_current: bool = True,
    full: bool = False,
) -> Column:
    """Return the mean of ``column`` over the trailing ``window_size`` rows.

    Including the current row causes target leakage, so a true forecast must exclude it. With
    ``full``, the mean is null unless the frame contains ``window_size`` non-null values.
    """
    frame_end = 0 if include_current else -1
    frame = series_window(by).rowsBetween(frame_end - window_size + 1, frame_end)
    mean = avg(column).over(frame)
    return when(count(column).over(frame) == window_size, mean) if full else mean


def get_latest_rows(df: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``n`` rows of each series, with ``recency`` 1 for the most recent."""
    newest_first = [desc("measure_date")]
    if by:
        return get_top_n_per_group(df, by, newest_first, n, "recency")
    return get_top_n(df, newest_first, n, "recency")


def find_date_gaps(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per run of missing days between the first and last date of each series."""
    lagged_df = df.withColumn("previous_date", lag_by_rows("measure_date", 1, by))
    return lagged_df.select(
        *by,
        date_add("previous_date", 1).alias("gap_start"),
        date_sub("measure_date", 1).alias("gap_end"),
        (datediff("measure_date", "previous_date") - 1).alias("missing_days"),
    ).where(col("missing_days") > 0)

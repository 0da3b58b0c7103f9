"""Aggregates whose results do not depend on how the rows were partitioned."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType

CORRELATION_PLACES = 6

# Decimals up to this precision are summed as 64-bit integers. That leaves room for 10**15 reports
# of a few hundred GB in one group, and ANSI mode raises on overflow instead of wrapping around.
UNIT_DIGITS = 10


@dataclass(frozen=True)
class SumCountAggregate:
    """Partial sum and count of a column that can be rolled up to a coarser grain.

    A decimal column with scale ``places`` is multiplied by ``10 ** places`` and summed as
    integers. This is exact, like a decimal sum, and about twice as fast. The mean is then a single
    division of two integers, so equal means produce identical doubles. If ``places`` is None, the
    column is summed as is.
    """

    column: str
    places: int | None = None

    @classmethod
    def of(cls, column: str, data_type: DataType) -> SumCountAggregate:
        """Create the aggregate for a column based on its data type."""
        fits_in_long = (
            isinstance(data_type, DecimalType) and data_type.precision <= UNIT_DIGITS
        )
        return cls(column, data_type.scale if fits_in_long else None)

    @property
    def _sum(self) -> str:
        return f"{self.column}_sum"

    @property
    def _count(self) -> str:
        return f"{self.column}_count"

    @property
    def _units_per_one(self) -> int:
        return 10 ** (self.places or 0)

    def start(self) -> list[Column]:
        """Return expressions that aggregate raw rows into a partial sum and count."""
        value = f"`{self.column}`"
        if self.places is not None:
            value = f"bigint(rint(double({value}) * {self._units_per_one}))"
        return [
            expr(f"sum({value}) AS `{self._sum}`"),
            expr(f"count(`{self.column}`) AS `{self._count}`"),
        ]

    def merge(self) -> list[Column]:
        """Return expressions that merge partial sums and counts."""
        return [expr(f"sum(`{name}`) AS `{name}`") for name in (self._sum, self._count)]

    def total(self) -> Column:
        """Return the sum in the column's original units, or null if there are no values."""
        if not self.places:
            return col(self._sum)
        return expr(f"double(`{self._sum}`) / {self._units_per_one}")

    def mean(self) -> Column:
        """Return the mean as a double, or null if there are no values."""
        return expr(
            f"try_divide(double(`{self._sum}`), `{self._count}` * {self._units_per_one})"
        )

    def exact_mean(self) -> Column:
        """Return the mean as a decimal with enough precision to round correctly later."""
        total = col(self._sum).cast("decimal(19,0)")
        return try_divide(total, col(self._count) * self._units_per_one)


def decimal_mean(
    column: str, convert: Callable[[Column], Column] = lambda total: total
) -> Column:
    """Return the mean of a decimal column with enough precision to round correctly later.

    Spark's ``avg`` adds only four decimal places, so rounding its result would round twice. For
    the same reason, the unit conversion ``convert`` is applied to the sum before dividing.
    """
    return try_divide(convert(F.sum(column)), count(column))


def correlation(left: Column, right: Column) -> Column:
    """Compute ``struct(paired_days, correlation)`` over rows where both columns are non-null.

    The Pearson coefficient is null if either column is constant. Spark's ``corr`` raises on such
    input in ANSI mode, and a variance merged across partitions may not be exactly zero.
    """
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return struct(
        count(x).alias("paired_days"),
        when(both_vary, F.round(pearson, CORRELATION_PLACES)).alias("correlation"),
    )


def mean_absolute_error(error: Column) -> Column:
    """Compute the mean absolute error (MAE) from an error column."""
    return avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    """Compute the root mean squared error (RMSE) from an error column."""
    return sqrt(avg(error * error))


def error_metrics(error: Column) -> list[Column]:
    """Return the ``mae`` and ``rmse`` aggregates for an error column.

    RMSE is clamped to at least MAE. When all errors are equal, floating-point rounding could
    otherwise make it smaller.
    """
    mae = mean_absolute_error(error)
    return [
        mae.alias("mae"),
        greatest(root_mean_squared_error(error), mae).alias("rmse"),
    ]

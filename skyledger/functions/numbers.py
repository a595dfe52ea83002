"""Decimal-exact arithmetic on doubles.

Values are summed as integer millionths, so sums do not depend on row order or partitioning and rounding
ties are detected exactly. Only the sums are cast to DECIMAL, which is several times faster than
casting every value, and no finite reading overflows, however large.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1e6

# Nudges an exact half away from zero, so that rint() does not round it to the nearest even integer.
_TIE_BREAK_FACTOR = math.nextafter(1.0, 2.0)


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. Returns false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return F.when(is_finite(col_name), F.col(col_name))


def to_millionths(value: Column) -> Column:
    """Scale ``value`` to a whole number of millionths, rounding half away from zero."""
    return F.rint(value * MILLION * _TIE_BREAK_FACTOR)


def abs_exceeds(value: Column, limit: float) -> Column:
    """Check whether ``abs(value)`` exceeds ``limit``, comparing at six decimals to ignore floating-point error."""
    return to_millionths(F.abs(value)) > round(limit * MILLION)


def split_for_exact_sum(value: Column) -> tuple[Column, Column]:
    """Split a finite value into two parts that each sum exactly: BIGINT millionths, and whole units as a double.

    The second part is zero unless the value is so large that its millionths could overflow a sum.
    """
    units = F.when(F.abs(value) < MILLION, 0.0).otherwise(F.rint(value))
    return to_millionths(value - units).cast("long"), units


def rounded_quotient(millionths_sum: str, units_sum: str, divisor: str = "1") -> Column:
    """Divide the summed ``split_for_exact_sum`` parts by a count, rounding half away from zero to two decimals."""
    total = f"(CAST({units_sum} AS DECIMAL(20, 0)) * 1000000 + {millionths_sum})"
    hundredths = (
        f"({total} + bigint(sign({total})) * 5000 * {divisor}) div (10000 * {divisor})"
    )
    # A double of 1e16 or more has no fractional precision, so plain division is enough.
    return F.expr(
        f"if(abs({units_sum}) < 1e16, ({hundredths}) / 100, {units_sum} / {divisor})"
    )


def round_reading(value: Column | str) -> Column:
    """Round a single reading to six decimals, then to two."""
    return F.round(F.round(value, 6), 2)


def percentile_rank(count: Column, percent: int) -> Column:
    """Compute the 1-based rank ``ceil(count * percent / 100)`` using integer arithmetic."""
    return F.call_function("div", count.cast("long") * percent + 99, F.lit(100))


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson_correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation aggregate, or null if a column is constant. Both must be null in the same rows."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )

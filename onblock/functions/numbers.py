"""Numeric helpers for missing values, ratios and partition-independent rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from onblock.functions.columns import ColumnOrName, as_column


def is_missing(measure: ColumnOrName) -> Column:
    """Return true where ``measure`` is null or NaN."""
    return F.isnull(measure) | F.isnan(measure)


def null_if_nan(measure: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(measure, F.lit(None))


def zero_if_missing(measure: ColumnOrName) -> Column:
    """Replace null and NaN with 0."""
    return zero_if_null(null_if_nan(measure))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(amount))))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Compute exactly ``round(value, 2)`` with plain arithmetic, for per-record expressions.

    Spark's ``round`` formats each double as a string and parses it as a decimal, which dominates
    scan time. That string is at or above a midpoint such as 9.995 exactly when the double is at or
    above the double nearest to the midpoint, so one comparison gives the same result as long as
    the double has three decimal places of precision. Adding 0 normalises negative zero.
    """
    magnitude = F.abs(value)
    floor_hundredths = F.rint(magnitude * 100 - 0.5)
    rounds_up = magnitude >= (floor_hundredths + 0.5) / 100
    rounded = (
        F.signum(value) * (floor_hundredths + rounds_up.cast("double")) / 100 + 0.0
    )
    return F.when(magnitude < 1e12, rounded).otherwise(F.round(value, 2))


def to_hundredths(two_decimal_value: ColumnOrName) -> Column:
    """Scale a two-decimal value to a whole number of hundredths.

    Integer-valued doubles sum exactly in any order up to 2**53, so their means do not depend on
    partitioning. Beyond that they lose only the sixteenth digit, whereas integers would overflow.
    """
    return F.rint(as_column(two_decimal_value) * 100)


def mean_of_hundredths(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the two-decimal mean of summed `to_hundredths` values, rounding half away from zero."""
    return F.round(F.try_divide(total, count)) / 100


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))

"""Column expressions for individual flight reports in the live arrival feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from onblock.functions.columns import is_true
from onblock.functions.numbers import zero_if_null
from onblock.functions.periods import HOUR, micros_between

LATE_THRESHOLD_MINUTES = 15
OVERDUE_THRESHOLD_HOURS = 24

OUTCOMES = ("landed", "cancelled", "diverted")


def has_outcome(*outcomes: str) -> Column:
    """True if the flight's outcome exactly matches one of ``outcomes``; never null."""
    return is_true(F.col("outcome").isin(*outcomes))


def is_late() -> Column:
    """True for a flight that landed at least 15 minutes behind schedule; never null."""
    return has_outcome("landed") & is_true(F.col("arr_delay") >= LATE_THRESHOLD_MINUTES)


def late_minutes(column: str = "arr_delay") -> Column:
    """Return the minutes in ``column`` for late flights, else 0, as in the monthly statistics."""
    return zero_if_null(F.when(is_late(), F.col(column).cast("bigint")))


def report_lag() -> Column:
    """Return microseconds from scheduled arrival to report time; negative if reported earlier."""
    return micros_between("scheduled_at", "reported_at")


def is_overdue() -> Column:
    """True for a report sent more than 24 hours after schedule; null without a schedule."""
    return report_lag() > OVERDUE_THRESHOLD_HOURS * HOUR

"""Date arithmetic on reporting months and UTC timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from onblock.functions.columns import ColumnOrName, as_column
from onblock.functions.numbers import floor_div

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def is_valid_month() -> Column:
    """Return true where ``month`` is between 1 and 12."""
    return F.col("month").between(1, 12)


def month_index(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Return a sequential month index, so that December and the following January differ by 1."""
    return as_column(year).cast("bigint") * 12 + as_column(month) - 1


def year_month() -> Column:
    """Combine ``year`` and ``month`` into a YYYYMM integer, e.g. 202403."""
    return F.col("year").cast("bigint") * 100 + F.col("month")


def month_index_to_year_month(index: Column) -> Column:
    """Convert a `month_index` to a `year_month`."""
    return floor_div(index, 12) * 100 + F.pmod(index, 12) + 1


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, comparable with `SECOND`, `MINUTE`, `HOUR` and `DAY`."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(timestamp: ColumnOrName, micros: int) -> Column:
    """Add a duration in microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), HOUR)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), DAY).cast("int"))


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time.min, UTC)


def ingested_before(day: date | None) -> Column:
    """Return true for rows ingested before ``day`` (UTC), or for all rows if it is None."""
    return F.col("ingested_at") < utc_midnight(day) if day else F.lit(True)


def ingested_between(since: date | None, until: date | None) -> Column:
    """Return true for rows ingested in the UTC date range ``[since, until)``; None is unbounded."""
    return (
        ingested_before(until) & ~ingested_before(since)
        if since
        else ingested_before(until)
    )

"""Silver aggregations and window helpers shared by the flight-weighted reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from onblock.functions.columns import all_not_null
from onblock.functions.periods import is_valid_month, month_index


def aggregate_flights(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate totals and unrounded ``delay`` per flight by ``keys``, excluding null keys."""
    return (
        silver.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.sum("arr_flights").alias("flights"),
            F.sum("arr_del15").alias("late_flights"),
            F.sum("arr_cancelled").alias("cancellations"),
            F.sum("arr_delay").alias("delay_mins"),
        )
        .withColumn("delay", F.col("delay_mins") / F.col("flights"))
    )


def aggregate_flights_by_month(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate flights by ``keys`` and valid calendar month, adding a sequential ``month_no``."""
    monthly = aggregate_flights(
        silver.filter(is_valid_month()), [*keys, "year", "month"]
    )
    return monthly.withColumn("month_no", month_index())


def log_delay() -> Column:
    """Log-transform ``delay`` to reduce the influence of outlier months."""
    return F.log1p(F.greatest("delay", F.lit(0)))


def monthly_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over monthly aggregates, partitioned by ``keys`` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_no")


def month_range_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a window spanning month offsets ``start`` to ``end``, where 0 is the row's month.

    The frame is range-based, so missing months do not extend it.
    """
    return monthly_window(keys).rangeBetween(start, end)


def weighted_delay_over(window: WindowSpec) -> Column:
    """Compute the flight-weighted average delay over a window of `aggregate_flights` rows."""
    return F.sum("delay_mins").over(window) / F.sum("flights").over(window)

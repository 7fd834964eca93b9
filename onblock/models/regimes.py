"""Detect persistent level shifts in airport delay, such as after a runway opens or closes.

Each airport's log delay is first adjusted for the network-wide monthly mean, its own seasonality
and single-month outliers. Each month is then tested as a change point by comparing the preceding
two years with the two years starting at that month.
"""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from onblock.analytics.cells import (
    weighted_delay_over,
    monthly_window,
    log_delay,
    aggregate_flights_by_month,
    month_range_window,
)
from onblock.analytics.services import MAD_TO_SIGMA
from onblock.functions.periods import year_month
from onblock.operators.joins import as_lookup
from onblock.sources.scratch import materialize

WINDOW_MONTHS = 24
MIN_MONTHS_PER_SIDE = 12

# Minimum fraction of a shift that must appear in the onset months and persist in the second year.
MIN_SHIFT_FRACTION = 0.5
ONSET_MONTHS = 6

# Lower bound on the noise estimate, so a constant series does not get an infinite score.
MIN_NOISE = 0.01


def detect_level_shifts(
    silver: DataFrame, min_change: float = 0.2, min_score: float = 5
) -> DataFrame:
    """Return one row per airport and ``change_period``, the first month at a new delay level.

    ``delay_before`` and ``delay_after`` are the unadjusted delays per flight on each side.
    ``shift_pct`` is the airport-specific part of that change, at least ``min_change`` in either
    direction. ``shift_score`` is its magnitude in standard errors, at least ``min_score``.
    """
    shift = F.col("shift")
    months_before = F.col("months_before")
    months_after = F.col("months_after")
    standard_error = F.col("noise") * F.sqrt(1 / months_before + 1 / months_after)
    peak_window = _month_window(1 - WINDOW_MONTHS, WINDOW_MONTHS - 1)
    return (
        _candidate_change_points(_adjusted_airport_levels(silver))
        .filter(F.least(months_before, months_after) >= MIN_MONTHS_PER_SIDE)
        .withColumn("shift_score", F.abs(shift) / standard_error)
        .filter(
            (F.col("shift_score") >= min_score)
            & (F.abs(shift) >= math.log1p(min_change))
        )
        .withColumn(
            "clearest_nearby", F.max_by("month_no", "shift_score").over(peak_window)
        )
        .filter(F.col("month_no") == F.col("clearest_nearby"))
        .filter(F.col("onset_shift") / shift >= MIN_SHIFT_FRACTION)
        .filter(F.col("lasting_shift") / shift >= MIN_SHIFT_FRACTION)
        .select(
            "airport",
            year_month().alias("change_period"),
            F.when(shift > 0, "worse").otherwise("better").alias("direction"),
            months_before.cast("int"),
            months_after.cast("int"),
            "delay_before",
            "delay_after",
            (F.expm1(shift) * 100).alias("shift_pct"),
            "shift_score",
        )
    )


def _month_window(start: int, end: int) -> WindowSpec:
    return month_range_window(["airport"], start, end)


def _candidate_change_points(levels: DataFrame) -> DataFrame:
    """Compare the window before each month with the window starting at that month.

    ``onset_shift`` compares only the months nearest the change point, and ``lasting_shift`` only the
    outer halves of the windows. A transient shift does not appear in both.
    """
    half_window = WINDOW_MONTHS // 2
    mean_level = F.avg("level")
    before = _month_window(-WINDOW_MONTHS, -1)
    after = _month_window(0, WINDOW_MONTHS - 1)
    onset_before = _month_window(-ONSET_MONTHS, -1)
    onset_after = _month_window(0, ONSET_MONTHS - 1)
    outer_before = _month_window(-WINDOW_MONTHS, -half_window - 1)
    outer_after = _month_window(half_window, WINDOW_MONTHS - 1)
    return levels.withColumns(
        {
            "months_before": F.count("*").over(before),
            "months_after": F.count("*").over(after),
            "delay_before": weighted_delay_over(before),
            "delay_after": weighted_delay_over(after),
            "shift": mean_level.over(after) - mean_level.over(before),
            "onset_shift": mean_level.over(onset_after) - mean_level.over(onset_before),
            "lasting_shift": mean_level.over(outer_after)
            - mean_level.over(outer_before),
        }
    )


def _adjusted_airport_levels(silver: DataFrame) -> DataFrame:
    """Compute each airport's adjusted monthly ``level`` and its month-to-month ``noise``."""
    monthly = materialize(
        aggregate_flights_by_month(silver, ["airport"]).drop(
            "late_flights", "cancellations"
        )
    )
    network_means = monthly.groupBy("month_no").agg(F.avg(log_delay()).alias("network"))
    relative_delay = log_delay() - F.col("network")
    deseasonalized = F.col("own")
    airport_window = monthly_window(["airport"])
    neighbours = [
        F.coalesce(offset_fn(deseasonalized).over(airport_window), deseasonalized)
        for offset_fn in (F.lag, F.lead)
    ]
    median_abs_diff = F.median(F.abs("step")).over(Window.partitionBy("airport"))
    noise = MAD_TO_SIGMA * median_abs_diff / math.sqrt(2)
    return (
        monthly.join(as_lookup(network_means), "month_no")
        .repartition("airport")
        .withColumn(
            "own",
            relative_delay
            - F.avg(relative_delay).over(Window.partitionBy("airport", "month")),
        )
        .withColumn("level", F.sort_array(F.array(deseasonalized, *neighbours))[1])
        .withColumn("step", deseasonalized - F.lag(deseasonalized).over(airport_window))
        .withColumn("noise", F.greatest(noise, F.lit(MIN_NOISE)))
    )

"""Monthly time series analysis per service (one airline at one airport)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onblock.analytics.cells import (
    monthly_window,
    aggregate_flights_by_month,
    month_range_window,
)
from onblock.functions.kpis import HIGH_DELAY_THRESHOLD, severity
from onblock.functions.numbers import percent, ratio, round_to_hundredths
from onblock.functions.periods import month_index_to_year_month
from onblock.schema import RECORD_KEY, SERVICE_KEY

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def compute_trailing_year_metrics(silver: DataFrame) -> DataFrame:
    """Compute delay and on-time percentage over a rolling 12-month window to smooth seasonality."""
    window = month_range_window(SERVICE_KEY, -11, 0)
    rolling_sums = {
        name: F.sum(name).over(window)
        for name in ("flights", "delay_mins", "late_flights")
    }
    flights = F.col("flights")
    return (
        aggregate_flights_by_month(silver, SERVICE_KEY)
        .withColumns(
            {**rolling_sums, "months_present": F.count("*").over(window).cast("int")}
        )
        .select(
            *RECORD_KEY,
            "months_present",
            F.col("delay").alias("delay_per_flight"),
            flights.alias("rolling_flights"),
            ratio("delay_mins", flights).alias("rolling_delay"),
            percent(flights - F.col("late_flights"), flights).alias(
                "rolling_on_time_pct"
            ),
        )
    )


def find_high_delay_streaks(silver: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months in the High or Severe band."""
    return (
        aggregate_flights_by_month(silver, SERVICE_KEY)
        .filter(F.col("delay") >= HIGH_DELAY_THRESHOLD)
        # Gaps and islands: month index minus row number is constant within a streak.
        .withColumn(
            "streak",
            F.col("month_no") - F.row_number().over(monthly_window(SERVICE_KEY)),
        )
        .groupBy(*SERVICE_KEY, "streak")
        .agg(
            month_index_to_year_month(F.min("month_no")).alias("start_period"),
            month_index_to_year_month(F.max("month_no")).alias("end_period"),
            F.count("*").cast("int").alias("streak_months"),
            F.sum("flights").alias("total_flights"),
            F.sum("delay_mins").alias("total_delay_mins"),
            F.max("delay").alias("peak_delay"),
        )
        .filter(F.col("streak_months") >= min_months)
        .drop("streak")
    )


def compute_band_transitions(silver: DataFrame) -> DataFrame:
    """Compute month-to-month severity transition counts and probabilities per airline."""
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("carrier", "from_category")
    )
    return (
        aggregate_flights_by_month(silver, SERVICE_KEY)
        .withColumn("from_category", severity(round_to_hundredths("delay")))
        .withColumn(
            "to_category", F.lead("from_category").over(monthly_window(SERVICE_KEY))
        )
        .withColumn(
            "next_month_no", F.lead("month_no").over(monthly_window(SERVICE_KEY))
        )
        .filter(F.col("next_month_no") == F.col("month_no") + 1)
        .groupBy("carrier", "from_category", "to_category")
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )


def find_outlier_months(
    silver: DataFrame, min_months: int = 12, max_score: float = 3.5
) -> DataFrame:
    """Find each service's outlier months by median absolute deviation, which is robust to outliers."""
    service_window = Window.partitionBy(*SERVICE_KEY)
    deviation = F.col("delay_per_flight") - F.col("median_delay")
    return (
        aggregate_flights_by_month(silver, SERVICE_KEY)
        .select(
            *RECORD_KEY,
            F.col("delay").alias("delay_per_flight"),
            F.median("delay").over(service_window).alias("median_delay"),
            F.count("*").over(service_window).alias("months"),
        )
        .filter(F.col("months") >= min_months)
        .withColumn(
            "typical_deviation", F.median(F.abs(deviation)).over(service_window)
        )
        .withColumn(
            "outlier_score", ratio(deviation, MAD_TO_SIGMA * F.col("typical_deviation"))
        )
        .filter(F.abs("outlier_score") > max_score)
        .drop("months")
    )

"""Data latency metrics, used to decide how long a job should wait for late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.flights import report_lag
from onblock.functions.numbers import percent
from onblock.functions.periods import HOUR, is_valid_month, month_index, utc_date

LATENCY_THRESHOLD_HOURS = (1, 6, 24, 72)


def compute_load_lag_distribution(bronze_df: DataFrame) -> DataFrame:
    """Return the record count and cumulative percentage for each load lag in months."""
    load_date = utc_date("ingested_at")
    lag_months = month_index(F.year(load_date), F.month(load_date)) - month_index()
    row_count_sum = F.sum("row_count")
    loaded_pct = percent(
        row_count_sum.over(Window.orderBy("months_after")),
        row_count_sum.over(Window.partitionBy()),
    )
    return (
        bronze_df.filter(is_valid_month() & F.isnotnull("year"))
        .groupBy(lag_months.alias("months_after"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("loaded_pct", loaded_pct)
    )


def compute_reporting_latency(arrivals_df: DataFrame) -> DataFrame:
    """Return each carrier's percentage of flights reported within `LATENCY_THRESHOLD_HOURS`."""
    flight_count, lag = F.count("*"), F.col("lag")
    within_threshold_pcts = [
        percent(F.count_if(lag <= hours * HOUR), flight_count).alias(
            f"within_{hours}h_pct"
        )
        for hours in LATENCY_THRESHOLD_HOURS
    ]
    return (
        arrivals_df.filter(F.isnotnull("scheduled_at"))
        .select("flight_id", "carrier", report_lag().alias("lag"))
        .distinct()
        .groupBy("carrier")
        .agg(
            flight_count.alias("flights"),
            *within_threshold_pcts,
            (F.max(lag) / HOUR).alias("longest_lag_hours"),
        )
    )

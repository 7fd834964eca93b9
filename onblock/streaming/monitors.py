"""Windowed monitors for the live feed: airport metrics, airline alerts and baseline comparisons.

A window's metrics are written as soon as its first flight is reported and updated as more reports
arrive, in any order. Only flights reported within 24 hours of their scheduled time are included.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from onblock.analytics.cells import aggregate_flights
from onblock.functions.flights import has_outcome, is_late, is_overdue, late_minutes
from onblock.functions.kpis import HIGH_DELAY_THRESHOLD, severity
from onblock.functions.numbers import percent, ratio
from onblock.functions.periods import utc_date
from onblock.operators.joins import as_lookup
from onblock.operators.merges import upsert
from onblock.schema import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, build_schema
from onblock.sources.scratch import ScratchSpace
from onblock.sources.versioned import VersionedTable
from onblock.streaming.feed import processed_flights_table, process_flights_exactly_once
from onblock.streaming.sinks import BatchMarker
from onblock.streaming.tallies import RunningTotals

_SUM_COLUMNS = ("flights", "late_flights", "cancelled_flights", "delay_mins")
_WINDOW_FIELDS = {
    "flight_date": DATE,
    "window_start": TIMESTAMP,
    **dict.fromkeys(_SUM_COLUMNS, BIGINT),
}

AIRPORT_HOURS_SCHEMA = build_schema(
    airport=STRING, **_WINDOW_FIELDS, avg_delay_per_flight=DOUBLE, on_time_pct=DOUBLE
)
AIRPORT_DAYS_SCHEMA = build_schema(
    airport=STRING,
    **_WINDOW_FIELDS,
    live_delay=DOUBLE,
    baseline_delay=DOUBLE,
    delay_ratio=DOUBLE,
)
AIRLINE_WINDOWS_SCHEMA = build_schema(carrier=STRING, **_WINDOW_FIELDS)
AIRLINE_ALERTS_SCHEMA = build_schema(
    carrier=STRING,
    window_start=TIMESTAMP,
    flights=BIGINT,
    late_flights=BIGINT,
    avg_delay_per_flight=DOUBLE,
    delay_category=STRING,
    flight_date=DATE,
)


def monitor_airport_hours(arrivals: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain delay, on-time and cancellation metrics per airport and UTC hour."""
    hourly_totals = _window_totals(arrivals.sparkSession, folder, AIRPORT_HOURS_SCHEMA)
    on_time_pct = percent(F.col("flights") - F.col("late_flights"), "flights")

    def upsert_windows(updates_df: DataFrame, marker: BatchMarker) -> None:
        hourly_totals.upsert(updates_df.withColumn("on_time_pct", on_time_pct), marker)

    return _build_window_monitor(
        arrivals, folder, hourly_totals, upsert_windows, "1 hour"
    )


def read_airport_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics written by `monitor_airport_hours`, including incomplete hours."""
    return (
        _window_totals(spark, folder, AIRPORT_HOURS_SCHEMA).read().drop("flight_date")
    )


def alert_on_airlines(
    arrivals: DataFrame, folder: str, min_flights: int = 3
) -> DataStreamWriter:
    """Maintain one alert per airline and three-hour sliding window with High or Severe delay.

    Alerts are raised immediately and deleted if later reports bring the delay below the threshold.
    """
    spark = arrivals.sparkSession
    avg_delay = F.col("avg_delay_per_flight")
    totals = _window_totals(spark, folder, AIRLINE_WINDOWS_SCHEMA)
    is_alert = (F.col("flights") >= min_flights) & (avg_delay >= HIGH_DELAY_THRESHOLD)

    def upsert_windows(updates_df: DataFrame, marker: BatchMarker) -> None:
        with ScratchSpace(spark) as scratch:
            classified_df = scratch.store(
                updates_df.withColumn("delay_category", severity(avg_delay))
            )
            upsert(
                _alerts_table(spark, folder),
                classified_df,
                ["carrier", "window_start"],
                keep=is_alert,
            )
            totals.upsert(classified_df, marker)

    return _build_window_monitor(
        arrivals, folder, totals, upsert_windows, "3 hours", slide="1 hour"
    )


def read_airline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active alerts written by `alert_on_airlines`."""
    return _alerts_table(spark, folder).read().drop("flight_date")


def compare_with_baseline(
    arrivals: DataFrame, folder: str, silver: DataFrame
) -> DataStreamWriter:
    """Compare each airport's delay per UTC day with its calendar-month baseline from ``silver``.

    The baseline is computed once at job setup rather than for every batch.
    """
    daily_totals = _window_totals(arrivals.sparkSession, folder, AIRPORT_DAYS_SCHEMA)
    baseline_delay = F.col("delay").alias("baseline_delay")
    baseline = as_lookup(
        aggregate_flights(silver, ["airport", "month"]).select(
            "airport", "month", baseline_delay
        )
    )

    def upsert_windows(updates_df: DataFrame, marker: BatchMarker) -> None:
        comparison_df = (
            updates_df.withColumn("month", F.month("flight_date"))
            .withColumnRenamed("avg_delay_per_flight", "live_delay")
            .join(baseline, ["airport", "month"], "left")
            .withColumn("delay_ratio", ratio("live_delay", "baseline_delay"))
        )
        daily_totals.upsert(comparison_df, marker)

    return _build_window_monitor(
        arrivals, folder, daily_totals, upsert_windows, "1 day"
    )


def read_airport_days(spark: SparkSession, folder: str) -> DataFrame:
    """Read the comparisons written by `compare_with_baseline`, including incomplete days."""
    return (
        _window_totals(spark, folder, AIRPORT_DAYS_SCHEMA)
        .read()
        .drop("window_start", *_SUM_COLUMNS[1:])
    )


def _alerts_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/alerts", AIRLINE_ALERTS_SCHEMA, partition_by="flight_date"
    )


def _window_totals(
    spark: SparkSession, folder: str, schema: StructType
) -> RunningTotals:
    """Return running totals keyed by window and the schema's first column."""
    table = VersionedTable(
        spark, f"{folder}/windows", schema, partition_by="flight_date"
    )
    return RunningTotals(
        table, [schema.names[0], "flight_date", "window_start"], _SUM_COLUMNS
    )


def _build_window_monitor(
    arrivals: DataFrame,
    folder: str,
    totals: RunningTotals,
    upsert_windows: Callable[[DataFrame, BatchMarker], None],
    window_duration: str,
    slide: str | None = None,
) -> DataStreamWriter:
    """Build a writer that passes each batch's updated window totals to ``upsert_windows``.

    Map-side partial aggregation prevents hub airports from causing skew.
    """
    group_key = totals.keys[0]
    processed_table = processed_flights_table(
        arrivals.sparkSession, folder, [group_key, "outcome", "arr_delay"]
    )

    def merge_flights(flights: DataFrame, marker: BatchMarker) -> None:
        increments_df = flights.select(
            group_key,
            F.window("scheduled_at", window_duration, slide)["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("flights"),
            is_late().cast("int").alias("late_flights"),
            has_outcome("cancelled").cast("int").alias("cancelled_flights"),
            late_minutes().alias("delay_mins"),
        )
        updates_df = totals.plus(
            increments_df.withColumn("flight_date", utc_date("window_start"))
        )
        upsert_windows(
            updates_df.withColumn(
                "avg_delay_per_flight", ratio("delay_mins", "flights")
            ),
            marker,
        )

    return process_flights_exactly_once(
        arrivals,
        F.isnotnull(group_key) & ~is_overdue(),
        processed_table,
        totals.table,
        merge_flights,
    )

"""Aggregate the live feed into monthly records with the same schema as the CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onblock.functions.columns import all_not_null, row_sum
from onblock.functions.flights import has_outcome, is_late, late_minutes
from onblock.functions.numbers import ratio, zero_if_null
from onblock.functions.periods import year_month, utc_date
from onblock.operators.joins import broadcast_if_small
from onblock.schema import (
    AIRLINE_COLUMNS,
    AIRPORT_COLUMNS,
    BIGINT,
    CAUSE_COUNTS,
    CAUSE_MINUTES,
    MEASURES,
    RECORD_KEY,
    SERVICE_KEY,
    SOURCE_SCHEMA,
    build_schema,
)
from onblock.sources.versioned import VersionedTable
from onblock.streaming.feed import processed_flights_table, process_flights_exactly_once
from onblock.streaming.sinks import BatchMarker
from onblock.streaming.tallies import RunningTotals


def aggregate_monthly_measures(flights: DataFrame) -> DataFrame:
    """Aggregate deduplicated flights into the 15 measures per airline, airport and UTC month.

    Each late flight is allocated to the cause counts in proportion to each cause's delay minutes.
    """
    flight_date = utc_date("scheduled_at")
    per_flight_columns = {
        "year": F.year(flight_date),
        "month": F.month(flight_date),
        "arr_flights": F.lit(1),
        "arr_del15": is_late(),
        "arr_cancelled": has_outcome("cancelled"),
        "arr_diverted": has_outcome("diverted"),
        **{
            minutes_col: late_minutes(minutes_col)
            for minutes_col in ("arr_delay", *CAUSE_MINUTES)
        },
    }
    cause_fractions = {
        count_col: zero_if_null(ratio(minutes_col, row_sum(CAUSE_MINUTES)))
        for count_col, minutes_col in zip(CAUSE_COUNTS, CAUSE_MINUTES)
    }
    return (
        flights.withColumns(per_flight_columns)
        .withColumns({**cause_fractions, "period": year_month()})
        .groupBy(*RECORD_KEY, "period")
        .agg(
            *(
                F.sum(F.col(measure).cast("double")).alias(measure)
                for measure in MEASURES
            )
        )
    )


def maintain_monthly_records(
    arrivals: DataFrame, folder: str, carriers: DataFrame, airports: DataFrame
) -> DataStreamWriter:
    """Add each flight to its monthly record exactly once, despite late or duplicate reports.

    Only records affected by a batch are aggregated, enriched with names and upserted.
    """
    spark = arrivals.sparkSession
    totals = _monthly_totals(spark, folder)
    processed_table = processed_flights_table(
        spark, folder, [*SERVICE_KEY, "outcome", "arr_delay", *CAUSE_MINUTES]
    )
    carrier_lookup = broadcast_if_small(carriers.select(*AIRLINE_COLUMNS))
    airport_lookup = broadcast_if_small(airports.select(*AIRPORT_COLUMNS))

    def merge_flights(flights: DataFrame, marker: BatchMarker) -> None:
        updates_df = totals.plus(aggregate_monthly_measures(flights))
        enriched_df = updates_df.join(carrier_lookup, "carrier", "left").join(
            airport_lookup, "airport", "left"
        )
        totals.upsert(enriched_df, marker)

    return process_flights_exactly_once(
        arrivals,
        all_not_null(*SERVICE_KEY),
        processed_table,
        totals.table,
        merge_flights,
    )


def read_monthly_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current monthly records in the 21-column export schema."""
    return _monthly_totals(spark, folder).read().drop("period")


def _monthly_totals(spark: SparkSession, folder: str) -> RunningTotals:
    schema = build_schema(SOURCE_SCHEMA, period=BIGINT)
    table = VersionedTable(spark, f"{folder}/records", schema, partition_by="period")
    return RunningTotals(table, [*RECORD_KEY, "period"], MEASURES)

"""Pair each late flight with the aircraft's next flight, regardless of which is reported first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onblock.functions.flights import has_outcome, is_late, is_overdue
from onblock.functions.periods import HOUR, micros_between, add_micros, utc_date
from onblock.operators.joins import LookupTable, broadcast_if_small, join_skew_aware
from onblock.schema import BIGINT, INT, STRING, build_schema
from onblock.sources.scratch import ScratchSpace
from onblock.sources.versioned import VersionedTable
from onblock.streaming.feed import processed_flights_table, process_flights_exactly_once
from onblock.streaming.sinks import BatchMarker, compact_if_needed

MAX_TURNAROUND = 12 * HOUR

_COLUMNS = ("inbound_flight_id", "carrier", "outcome", "arr_delay")

DELAY_PAIRS_SCHEMA = build_schema(
    flight_id=BIGINT,
    inbound_flight_id=BIGINT,
    carrier=STRING,
    outcome=STRING,
    inbound_delay=INT,
    arr_delay=INT,
    recovered_mins=BIGINT,
)


def store_delay_pairs(arrivals: DataFrame, folder: str) -> DataStreamWriter:
    """Store each flight whose inbound flight was late, with the minutes of delay it recovered.

    A pair is emitted once, in the batch containing the later of its two reports. The join tolerates
    any skew in ``inbound_flight_id`` by broadcasting the late flights or salting the hot keys.
    """
    spark = arrivals.sparkSession
    pairs_table = _pairs_table(spark, folder)
    processed_table = processed_flights_table(spark, folder, _COLUMNS)

    def append_pairs(flights_df: DataFrame, marker: BatchMarker) -> None:
        with ScratchSpace(spark) as scratch:
            pairs_table.append(
                _find_new_pairs(flights_df, processed_table, scratch), marker
            )
        compact_if_needed(pairs_table)

    can_pair = ~is_overdue() & (F.isnotnull("inbound_flight_id") | is_late())
    return process_flights_exactly_once(
        arrivals, can_pair, processed_table, pairs_table, append_pairs
    )


def read_delay_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay pairs stored so far."""
    return _pairs_table(spark, folder).read()


def _pairs_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/pairs", DELAY_PAIRS_SCHEMA)


def _find_new_pairs(
    flights_df: DataFrame, processed_table: VersionedTable, scratch: ScratchSpace
) -> DataFrame:
    """Pair new flights with each other and with processed flights in nearby date partitions."""
    boundary_dates = (
        utc_date(add_micros("scheduled_at", sign * MAX_TURNAROUND)) for sign in (-1, 1)
    )
    partitions = processed_table.partitions_in(
        flights_df.select(F.explode(F.array(*boundary_dates)).alias("flight_date"))
    )
    folders = processed_table.snapshot().folders_in(partitions)
    processed_df = processed_table.read_folders(folders)
    new_inbound_pairs_df = _join_inbound_flights(
        flights_df.unionByName(processed_df), _select_late_inbound(flights_df), scratch
    )
    if not folders:
        return new_inbound_pairs_df
    inbound_ids_df = broadcast_if_small(
        flights_df.select("inbound_flight_id").distinct()
    )
    referenced_inbound_df = _select_late_inbound(processed_df).join(
        inbound_ids_df, "inbound_flight_id", "semi"
    )
    return new_inbound_pairs_df.unionByName(
        _join_inbound_flights(flights_df, referenced_inbound_df, scratch)
    )


def _select_late_inbound(flights_df: DataFrame) -> DataFrame:
    return flights_df.filter(is_late()).select(
        F.col("flight_id").alias("inbound_flight_id"),
        F.col("scheduled_at").alias("inbound_at"),
        F.col("arr_delay").alias("inbound_delay"),
    )


def _join_inbound_flights(
    onward_df: DataFrame, inbound_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    recovered_mins = F.col("inbound_delay").cast("bigint") - F.col("arr_delay")
    return (
        join_skew_aware(
            onward_df, LookupTable.of(inbound_df, scratch), "inbound_flight_id"
        )
        .filter(micros_between("inbound_at", "scheduled_at").between(1, MAX_TURNAROUND))
        .withColumn("recovered_mins", F.when(has_outcome("landed"), recovered_mins))
        .select(*DELAY_PAIRS_SCHEMA.names)
    )

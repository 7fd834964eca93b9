"""Sessionise each airport's late and cancelled flights into episodes split by gaps over an hour.

A streaming session window would emit an episode only after the watermark passes, a day after it
ends. Instead, each batch is sessionised together with the stored episodes in the affected date
partitions, so ongoing episodes are visible immediately and no report is dropped by a watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onblock.functions.columns import sum_columns
from onblock.functions.flights import has_outcome, is_late, is_overdue, late_minutes
from onblock.functions.periods import (
    MINUTE,
    SECOND,
    epoch_hour,
    micros_between,
    add_micros,
    utc_date,
)
from onblock.operators.joins import LookupTable
from onblock.schema import BIGINT, DATE, STRING, TIMESTAMP, build_schema
from onblock.sources.scratch import ScratchSpace
from onblock.sources.versioned import (
    StagedChange,
    Snapshot,
    VersionedTable,
    partition_name,
)
from onblock.streaming.feed import processed_flights_table, process_flights_exactly_once
from onblock.streaming.sinks import BatchMarker

# Maximum gap between consecutive disrupted flights in the same episode.
MAX_EPISODE_GAP = 60 * MINUTE

_COUNTS = ("late_flights", "cancelled_flights", "delay_mins")

EPISODES_SCHEMA = build_schema(
    airport=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    **dict.fromkeys(_COUNTS, BIGINT),
    last_date=DATE,
)


def track_episodes(arrivals: DataFrame, folder: str) -> DataStreamWriter:
    """Create, extend or merge episodes as disrupted flights are reported."""
    spark = arrivals.sparkSession
    table = _episodes_table(spark, folder)
    processed_table = processed_flights_table(
        spark, folder, ["airport", "outcome", "arr_delay"]
    )

    def merge_flights(flights: DataFrame, marker: BatchMarker) -> None:
        base = table.snapshot()
        with ScratchSpace(spark) as scratch:
            new_spans = LookupTable.of(_aggregate_hourly_spans(flights), scratch)
            affected_partitions = _find_affected_partitions(table, base, new_spans)
            existing_df = table.read_folders(base.folders_in(affected_partitions))
            merged_df = _merge_spans(existing_df.unionByName(new_spans.rows))
            table.commit(
                StagedChange(
                    base,
                    table.stage(merged_df),
                    replaced=affected_partitions,
                    marks=marker,
                )
            )

    is_disrupted = F.isnotnull("airport") & (is_late() | has_outcome("cancelled"))
    return process_flights_exactly_once(
        arrivals, is_disrupted & ~is_overdue(), processed_table, table, merge_flights
    )


def read_episodes(spark: SparkSession, folder: str, min_flights: int = 3) -> DataFrame:
    """Read episodes with at least ``min_flights`` flights.

    Smaller episodes remain in storage because later batches may extend them.
    """
    flight_count = F.col("late_flights") + F.col("cancelled_flights")
    return (
        _episodes_table(spark, folder)
        .read()
        .filter(flight_count >= min_flights)
        .drop("last_date")
    )


def _episodes_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/episodes", EPISODES_SCHEMA, partition_by="last_date"
    )


def _find_affected_partitions(
    table: VersionedTable, base: Snapshot, new_spans: LookupTable
) -> frozenset[str]:
    """Return the partitions containing an episode that merges with one of ``new_spans``."""
    if not base.folders:
        return frozenset()
    search_ranges = new_spans.select(
        F.col("airport").alias("reached"),
        add_micros("first_at", -MAX_EPISODE_GAP).alias("since"),
        add_micros("last_at", MAX_EPISODE_GAP).alias("until"),
    )
    min_date = partition_name(
        search_ranges.rows.agg(utc_date(F.min("since"))).first()[0]
    )
    candidate_partitions = {day for day in base.partitions if day >= min_date}
    candidates_df = table.read_folders(base.folders_in(candidate_partitions))
    overlap_conditions = [
        F.col("airport") == F.col("reached"),
        F.col("last_at") >= F.col("since"),
        F.col("first_at") <= F.col("until"),
    ]
    return table.partitions_in(
        candidates_df.join(search_ranges.hinted(), overlap_conditions, "semi")
    )


def _aggregate_hourly_spans(flights: DataFrame) -> DataFrame:
    """Pre-aggregate flights by airport and hour, so even a hub has few rows to merge.

    This is safe because an airport's flights in the same clock hour always share an episode.
    """
    flight_spans = flights.select(
        "airport",
        F.col("scheduled_at").alias("first_at"),
        F.col("scheduled_at").alias("last_at"),
        is_late().cast("int").alias("late_flights"),
        has_outcome("cancelled").cast("int").alias("cancelled_flights"),
        late_minutes().alias("delay_mins"),
    )
    return _aggregate_spans(flight_spans, epoch_hour("first_at"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each airport's spans that overlap or are at most `MAX_EPISODE_GAP` apart."""
    session_seconds = (micros_between("first_at", "last_at") + MAX_EPISODE_GAP).cast(
        "decimal(20, 0)"
    ) / SECOND
    return _aggregate_spans(
        spans, F.session_window("first_at", F.make_interval(secs=session_seconds))
    )


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("airport", group_key)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            utc_date(F.max("last_at")).alias("last_date"),
            *sum_columns(_COUNTS),
        )
        .select(*EPISODES_SCHEMA.names)
    )

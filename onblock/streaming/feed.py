"""Process each flight in the live feed exactly once, despite late or duplicate reports.

No watermark is used, because one bad timestamp could advance it past all future flights. Instead,
processed flights are stored in a table partitioned by day. Duplicates have the same timestamps as
the original, so each batch reads only the files within its own report time range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from onblock.functions.periods import utc_date
from onblock.operators.merges import find_new_rows
from onblock.schema import ARRIVALS_SCHEMA, BIGINT, DATE, build_schema
from onblock.sources.versioned import StagedChange, Snapshot, VersionedTable
from onblock.streaming.sinks import (
    BatchMarker,
    make_batch_marker,
    has_batch_marker,
    compact_if_needed,
)

# ``reported_at`` in epoch microseconds, so Parquet writes statistics regardless of session config.
REPORT_TIME_COLUMN = "reported_micros"


def with_report_time(arrivals: DataFrame) -> DataFrame:
    """Add `REPORT_TIME_COLUMN`, derived from ``reported_at``."""
    return arrivals.withColumn(REPORT_TIME_COLUMN, F.unix_micros("reported_at"))


def processed_flights_table(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> VersionedTable:
    """Return the processed flights table for the job in ``folder``, including its ``columns``."""
    flight_schema = StructType(
        [ARRIVALS_SCHEMA[name] for name in ("flight_id", "scheduled_at", *columns)]
    )
    schema = build_schema(
        flight_schema, **{REPORT_TIME_COLUMN: BIGINT}, flight_date=DATE
    )
    return VersionedTable(
        spark, f"{folder}/counted", schema, partition_by="flight_date"
    )


def process_flights_exactly_once(
    arrivals: DataFrame,
    condition: Column,
    processed_table: VersionedTable,
    target_table: VersionedTable,
    merge_flights: Callable[[DataFrame, BatchMarker], object],
) -> DataStreamWriter:
    """Call ``merge_flights`` on new flights that have a scheduled time and match ``condition``.

    The callback must commit its output and the batch marker to ``target_table`` together. Flights
    are recorded in ``processed_table`` afterwards, so a batch retried between the two commits finds
    the same new flights, sees its marker and skips the callback.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker = make_batch_marker(batch_df, batch_id)
        if staged := processed_table.stage(
            find_new_rows(processed_table, batch_df, "flight_id", [REPORT_TIME_COLUMN])
        ):
            if not has_batch_marker(target_table.snapshot(), marker):
                merge_flights(processed_table.read_folders(staged), marker)
            processed_table.commit(StagedChange(Snapshot(), staged))
            compact_if_needed(processed_table)

    return (
        with_report_time(arrivals.filter(F.isnotnull("scheduled_at") & condition))
        .withColumn("flight_date", utc_date("scheduled_at"))
        .select(*processed_table.schema.names)
        .writeStream.foreachBatch(process_batch)
    )

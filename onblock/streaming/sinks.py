"""Idempotent sinks for writing micro-batches to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from onblock.maintenance.compaction import CompactionTransform, compact
from onblock.sources import files
from onblock.sources.parquet import is_streamed
from onblock.sources.versioned import Snapshot, VersionedTable

# A partition that a stream appends to is compacted when it has this many writes.
WRITES_PER_COMPACTION = 30

BatchMarker = dict[str, int]


def append_to_parquet(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Append every row exactly once to a dedicated folder using Spark's file sink."""
    spark = stream_df.sparkSession
    is_non_sink_folder = files.exists(spark, folder) and not is_streamed(spark, folder)
    if is_non_sink_folder and files.get_folder_size(spark, folder).files:
        raise ValueError(f"{folder} already holds files, which a stream would hide")
    return stream_df.writeStream.format("parquet").option("path", folder)


def foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``write_batch`` per batch. It must be idempotent, as Spark retries after a crash."""
    return stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )


def compact_if_needed(
    table: VersionedTable, fold: CompactionTransform | None = None
) -> None:
    """Compact small files once enough batches have been appended; a no-op for most batches."""
    compact(table, min_writes=WRITES_PER_COMPACTION, fold=fold)


def make_batch_marker(batch_df: DataFrame, batch_id: int) -> BatchMarker:
    """Build the marker to commit with a non-idempotent write, such as incrementing totals.

    It includes the query ID, so a query with a fresh checkpoint is not mistaken for a retry.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return {f"last_batch_of_{query_id}": batch_id}


def has_batch_marker(snapshot: Snapshot, marker: BatchMarker) -> bool:
    """Return whether the snapshot already contains the batch marked by `make_batch_marker`."""
    return all(
        snapshot.marks.get(query_key, -1) >= batch_id
        for query_key, batch_id in marker.items()
    )

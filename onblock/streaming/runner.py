"""Read a landing folder as a stream and start streaming queries with suitable defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from onblock.session import is_local_mode
from onblock.sources import files

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

STREAM_SETTINGS = {
    # Keep state off-heap and upload only its changelog with each batch.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, Hadoop already writes checksums, and the default checkpoint file manager
# spawns several processes for every file that it renames.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def watch_folder(
    spark: SparkSession, landing: str, schema: StructType, **options: str | int
) -> DataFrame:
    """Read Parquet files arriving under ``landing`` as a stream with an explicit schema.

    ``options`` are passed to the source; ``maxBytesPerTrigger`` bounds the work of any one task.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(landing)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query, using ``trigger_interval`` if given, otherwise ``availableNow``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A stream copies the session's settings when it starts.
    with _temporary_defaults(spark, _default_settings(spark, checkpoint_dir)):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Process all data that has arrived since the last run and return the finished query."""
    query = start(spark, writer, checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def _default_settings(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    settings = dict(STREAM_SETTINGS)
    if files.is_mounted(spark, checkpoint_dir):
        settings.update(MOUNTED_CHECKPOINT_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state stores, and Spark never coalesces them.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

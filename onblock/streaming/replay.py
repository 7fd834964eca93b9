"""Replay a stored table through a streaming job to backfill its target or to test the job.

The rows are written unchanged as files in several batches, and the job resumes after each batch.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onblock.sources import files
from onblock.sources.csv_exports import restore_exports, watch_exports
from onblock.sources.scratch import create_scratch_folder, temporary_folder
from onblock.streaming.runner import run_available_now, watch_folder

StreamingJob = Callable[[DataFrame], DataStreamWriter]

MIN_BATCHES = 2

# Limits the size of a micro-batch, and therefore the number of rows it can hold for a single key.
MAX_ROWS_PER_BATCH = 2_000_000_000


def replay(
    df: DataFrame,
    job: StreamingJob,
    timestamp_col: str | None = None,
    deliveries: int | None = None,
) -> None:
    """Replay ``df`` as Parquet batches, ordered by ``timestamp_col`` if it is given."""
    spark = df.sparkSession
    deliveries = deliveries or _compute_num_batches(df)
    batch_number = (
        _assign_batch_by_time(df, timestamp_col, deliveries)
        if timestamp_col
        else _assign_batch_randomly(deliveries)
    )
    batched_df = df.withColumn("delivery", batch_number)
    with temporary_folder(spark, "replay") as root:
        batched_df.write.parquet(f"{root}/waiting", partitionBy="delivery")
        _replay_batches(
            spark,
            root,
            lambda landing_dir: job(watch_folder(spark, landing_dir, df.schema)),
        )


def replay_exports(
    lines_df: DataFrame, job: StreamingJob, deliveries: int | None = None
) -> None:
    """Replay archived lines as their original CSV exports, keeping each export in one batch."""
    spark = lines_df.sparkSession
    batch_number = F.pmod(
        F.hash("file_name"), deliveries or _compute_num_batches(lines_df)
    )
    with temporary_folder(spark, "replay") as root:
        restore_exports(
            lines_df.withColumn("delivery", batch_number),
            f"{root}/waiting",
            ["delivery"],
        )
        _replay_batches(
            spark, root, lambda landing_dir: job(watch_exports(spark, landing_dir))
        )


def _compute_num_batches(df: DataFrame) -> int:
    return max(MIN_BATCHES, math.ceil(df.count() / MAX_ROWS_PER_BATCH))


def _assign_batch_by_time(df: DataFrame, timestamp_col: str, deliveries: int) -> Column:
    """Bucket rows into equal time intervals, clamping outliers to the first or last batch."""
    epoch_micros = F.unix_micros(timestamp_col)
    start, end = df.agg(F.percentile_approx(epoch_micros, [0.02, 0.98], 100)).first()[
        0
    ] or (0, 0)
    bucket = F.width_bucket(epoch_micros, F.lit(start), F.lit(end + 1), deliveries)
    return F.least(F.greatest(bucket, F.lit(1)), F.lit(deliveries))


def _assign_batch_randomly(deliveries: int) -> Column:
    """Split each task's rows randomly between two batches, so the task writes only two files."""
    return F.pmod(F.spark_partition_id() + F.floor(F.rand(0) * 2), deliveries)


def _replay_batches(
    spark: SparkSession, root: str, build_writer: Callable[[str], DataStreamWriter]
) -> None:
    """Move the staged batches into the landing folder in order, running the job after each one."""
    staging_dir = f"{root}/waiting"
    landing_dir = f"{root}/landing"
    files.make_folder(spark, landing_dir)
    writer = build_writer(landing_dir)
    checkpoint_dir = create_scratch_folder(spark, "checkpoint")
    partition_names = files.list_partition_folders(spark, staging_dir)
    for name in sorted(
        partition_names, key=lambda name: int(name.removeprefix("delivery="))
    ):
        files.move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
        run_available_now(spark, writer, checkpoint_dir)

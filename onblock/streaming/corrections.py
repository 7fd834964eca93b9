"""Apply out-of-order revisions using merge-on-read.

Each batch appends its latest revision per key, so the write cost is independent of table size.
Reads and compaction then deduplicate across batches. Deletes are retained as tombstones, so an
older upsert that arrives late has no effect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from onblock.maintenance.revisions import (
    is_upsert,
    set_aside_unusable,
    open_revision_quarantine,
    winning_revisions,
)
from onblock.schema import REVISIONS_SCHEMA
from onblock.session import run_concurrently
from onblock.sources.versioned import VersionedTable
from onblock.streaming.sinks import foreach_batch, compact_if_needed


def apply_revisions(revisions: DataFrame, folder: str) -> DataStreamWriter:
    """Append each batch's latest revision per key and quarantine invalid revisions."""
    spark = revisions.sparkSession
    latest_table = _latest_revisions_table(spark, folder)
    rejected_table = _rejected_revisions_table(spark, folder)

    def process_batch(batch_df: DataFrame) -> None:
        jobs = [
            partial(latest_table.append, winning_revisions(batch_df)),
            partial(set_aside_unusable, batch_df, rejected_table),
        ]
        run_concurrently(spark, jobs)
        compact_if_needed(latest_table, winning_revisions)
        compact_if_needed(rejected_table)

    return foreach_batch(revisions, process_batch)


def read_revised_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current revised records with ``revision_id`` and ``revised_at``; omit deletes."""
    return (
        winning_revisions(_latest_revisions_table(spark, folder).read())
        .filter(is_upsert())
        .drop("change_type")
    )


def read_rejected_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined revisions."""
    return _rejected_revisions_table(spark, folder).read()


def _latest_revisions_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/winners", REVISIONS_SCHEMA, partition_by="year"
    )


def _rejected_revisions_table(spark: SparkSession, folder: str) -> VersionedTable:
    return open_revision_quarantine(spark, f"{folder}/unusable")

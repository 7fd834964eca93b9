"""Bronze layer: raw exports with a schema and an ingestion timestamp, but no cleaning."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.schema import BRONZE_SCHEMA
from onblock.sources.csv_exports import read_exports
from onblock.sources.parquet import verify_write, write_table
from onblock.sources.versioned import VersionedTable, check_overwrite_allowed

log = logging.getLogger(__name__)

SAMPLE_ROWS = 3


def to_bronze(df: DataFrame) -> DataFrame:
    """Add an ``ingested_at`` timestamp, constant within a run or streaming micro-batch."""
    return df.withColumn("ingested_at", F.current_timestamp())


def load_bronze(
    spark: SparkSession, landing_path: str, folder: str, verify: bool = False
) -> int:
    """Overwrite Bronze with the exports at ``landing_path`` in one pass; return the row count."""
    check_overwrite_allowed(spark, folder)
    row_count = write_table(to_bronze(read_exports(spark, landing_path)), folder)
    log.info("bronze: %d rows written to %s", row_count, folder)
    if verify:
        verify_write(spark, folder, BRONZE_SCHEMA, row_count, SAMPLE_ROWS)
    return row_count


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Bronze table, whether plain or versioned."""
    return VersionedTable(
        spark, folder, BRONZE_SCHEMA, partition_by="year"
    ).read_or_plain()

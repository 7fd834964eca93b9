"""Streaming Bronze, Silver and airline ranking jobs that reuse the batch transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from onblock.operators.rollup import aggregate_totals
from onblock.plans.bronze import to_bronze
from onblock.plans.gold import SCHEMAS, airline_performance
from onblock.plans.silver import to_silver
from onblock.schema import (
    AIRLINE_COLUMNS,
    SOURCE_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from onblock.sources.csv_exports import export_name
from onblock.sources.parquet import empty_table, read_table
from onblock.sources.releases import ReleaseStore
from onblock.streaming.sinks import append_to_parquet, foreach_batch

STREAMED_BRONZE_SCHEMA = build_schema(
    SOURCE_SCHEMA, file_name=STRING, ingested_at=TIMESTAMP
)

_RANKING_TABLE = "airline_performance"


def append_to_bronze(exports: DataFrame, folder: str) -> DataStreamWriter:
    """Append each export from `watch_exports` to Bronze once, with file name and ingestion time."""
    return append_to_parquet(
        to_bronze(exports.withColumn("file_name", export_name())), folder
    )


def read_streamed_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Bronze table written by `append_to_bronze`, including ``file_name``."""
    return read_table(spark, folder, STREAMED_BRONZE_SCHEMA)


def append_to_silver(bronze: DataFrame, folder: str) -> DataStreamWriter:
    """Clean, enrich and append records, partitioned by year. Late data is never dropped."""
    return append_to_parquet(to_silver(bronze), folder).partitionBy("year")


def publish_airline_ranking(bronze: DataFrame, folder: str) -> DataStreamWriter:
    """Publish the full Gold airline ranking as a new release after each batch.

    Streaming state holds one row of totals per airline, and the batch sink ranks those totals.
    """
    release_store = ReleaseStore(bronze.sparkSession, folder)

    def publish_ranking(totals: DataFrame) -> None:
        release_store.publish({_RANKING_TABLE: airline_performance(totals)})

    return foreach_batch(
        aggregate_totals(to_silver(bronze), AIRLINE_COLUMNS),
        publish_ranking,
        mode="complete",
    )


def read_airline_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published ranking, or return an empty DataFrame before the first batch."""
    release = ReleaseStore(spark, folder).latest()
    return (
        release.read(_RANKING_TABLE)
        if release
        else empty_table(spark, SCHEMAS[_RANKING_TABLE])
    )

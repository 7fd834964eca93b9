"""Readers for the six input tables, stored as ``<data_dir>/<name>.parquet`` (file or folder)."""

from pyspark.sql import DataFrame, SparkSession

from onblock import schema
from onblock.sources.parquet import read_table


def monthly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw Bronze archive of totals per carrier, airport and month."""
    return read_table(spark, f"{data_dir}/monthly_delays.parquet", schema.BRONZE_SCHEMA)


def delay_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV exports as received, one row per line."""
    return read_table(
        spark, f"{data_dir}/delay_csv_lines.parquet", schema.CSV_LINES_SCHEMA
    )


def delay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrections to monthly records; redelivered revisions are exact duplicates."""
    return read_table(
        spark, f"{data_dir}/delay_revisions.parquet", schema.REVISIONS_SCHEMA
    )


def flight_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed, one report per flight; redelivered reports are exact duplicates."""
    return read_table(
        spark, f"{data_dir}/flight_arrivals.parquet", schema.ARRIVALS_SCHEMA
    )


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current name, location and hub class for each airport code."""
    return read_table(spark, f"{data_dir}/airports.parquet", schema.AIRPORTS_SCHEMA)


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current name, type and acquirer for each carrier code."""
    return read_table(spark, f"{data_dir}/carriers.parquet", schema.CARRIERS_SCHEMA)

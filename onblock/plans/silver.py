"""Silver layer: records with flights, with missing measures filled and KPIs added, partitioned by year.

All transformations are narrow, so Silver is built without a shuffle in both batch and streaming.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from onblock.functions import kpis
from onblock.schema import MEASURES, SHARED_CAUSES, SILVER_SCHEMA
from onblock.sources import tables
from onblock.sources.parquet import verify_write, write_table
from onblock.sources.versioned import VersionedTable, check_overwrite_allowed

log = logging.getLogger(__name__)

VIEW_NAME = "silver_flights"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SilverCounts:
    """Input and output row counts for one Silver build."""

    rows_read: int
    rows_written: int

    @property
    def rows_removed(self) -> int:
        """Number of Bronze rows that were filtered out."""
        return self.rows_read - self.rows_written


def fill_measures(records: DataFrame) -> DataFrame:
    """Fill null and NaN measures with 0, since a missing value means there was nothing to report."""
    return records.fillna(
        0.0, [measure for measure in MEASURES if measure in records.columns]
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Keep records with flights and fill missing measures. Filtering first allows predicate pushdown."""
    return fill_measures(records.filter(kpis.has_flights()))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Clean Bronze and add rates, severity, dominant cause, cause shares and ``processed_at``."""
    return (
        clean_records(bronze)
        .select("*", *_rate_columns())
        .select("*", *_delay_analysis_columns())
    )


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Silver lazily from the archive in ``data_dir``. Spark prunes any unused columns."""
    return to_silver(tables.monthly_delays(spark, data_dir))


def open_versioned_silver(spark: SparkSession, folder: str) -> VersionedTable:
    """Silver as a versioned table, the form that incremental loads and backfills maintain."""
    return VersionedTable(spark, folder, SILVER_SCHEMA, partition_by="year")


def rebalance_by_year(silver: DataFrame) -> DataFrame:
    """Rebalance by year into evenly sized partitions before a write, splitting skewed years.

    Each task writes one file per year it contains, so this shuffle avoids many small files when
    years are spread across all Bronze partitions.
    """
    return silver.hint("rebalance", "year")


def write_silver(silver: DataFrame, folder: str, full_refresh: bool = False) -> int:
    """Write Silver partitioned by year and return the number of rows written.

    By default, only the partitions present in ``silver`` are overwritten. With ``full_refresh``,
    the whole table is overwritten so that no stale partitions remain.
    """
    check_overwrite_allowed(silver.sparkSession, folder)
    return write_table(
        silver, folder, partition_by="year", keep_other_partitions=not full_refresh
    )


def build_silver(
    bronze: DataFrame,
    folder: str,
    full_refresh: bool = False,
    verify: bool = False,
    before_write: Transform | None = None,
) -> SilverCounts:
    """Build and write Silver, counting input and output rows in the same pass.

    ``before_write`` is an optional final transformation, such as `rebalance_by_year`.
    """
    observation = Observation()
    silver = to_silver(bronze.observe(observation, F.count("*").alias("rows")))
    written = write_silver(
        before_write(silver) if before_write else silver, folder, full_refresh
    )
    counts = SilverCounts(observation.get["rows"], written)
    log.info(
        "silver: %d rows read, %d removed, %d written to %s",
        counts.rows_read,
        counts.rows_removed,
        counts.rows_written,
        folder,
    )
    if verify:
        verify_write(
            bronze.sparkSession,
            folder,
            SILVER_SCHEMA,
            written,
            at_least=not full_refresh,
        )
    return counts


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Silver table, whether plain or versioned. Filters on year use partition pruning."""
    return open_versioned_silver(spark, folder).read_or_plain()


def query_silver(silver: DataFrame, query: str) -> DataFrame:
    """Register ``silver`` as the temporary view ``silver_flights`` and run the SQL ``query``."""
    silver.createOrReplaceTempView(VIEW_NAME)
    return silver.sparkSession.sql(query)


# Cache these column expressions: nearly every job uses them, and building them takes hundreds of
# JVM calls.
@cache
def _rate_columns() -> list[Column]:
    return [
        kpis.on_time_pct().alias("on_time_pct"),
        kpis.cancellation_rate().alias("cancellation_rate"),
        kpis.delay_per_flight().alias("avg_delay_per_flight"),
    ]


@cache
def _delay_analysis_columns() -> list[Column]:
    return [
        kpis.severity("avg_delay_per_flight").alias("delay_category"),
        kpis.dominant_cause().alias("dominant_cause"),
        *(
            kpis.cause_share(cause).alias(f"pct_{cause}_delay")
            for cause in SHARED_CAUSES
        ),
        F.current_timestamp().alias("processed_at"),
    ]

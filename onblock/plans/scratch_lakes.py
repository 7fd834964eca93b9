"""Temporary lakes seeded from input tables, for running jobs without modifying a real lake.

The seeded layer is as large as the input, so it is deleted when the ``with`` block exits.
Layers that jobs derive from it are kept until the application ends.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import SparkSession

from onblock.plans.medallion import Lake
from onblock.plans.silver import build_silver
from onblock.sources import tables
from onblock.sources.csv_exports import restore_exports
from onblock.sources.scratch import create_scratch_folder, temporary_folder


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty scratch lake."""
    return Lake.under(create_scratch_folder(spark, "lake"))


@contextmanager
def lake_with_exports(spark: SparkSession, data_dir: str) -> Iterator[Lake]:
    """Yield a scratch lake seeded with the raw CSV files."""
    with temporary_folder(spark, "exports") as folder:
        lake = replace(create_scratch_lake(spark), raw=f"{folder}/raw")
        restore_exports(tables.delay_csv_lines(spark, data_dir), lake.raw)
        yield lake


@contextmanager
def lake_with_silver(spark: SparkSession, data_dir: str) -> Iterator[Lake]:
    """Yield a scratch lake seeded with a Silver table built from the archive."""
    with temporary_folder(spark, "silver") as folder:
        lake = replace(create_scratch_lake(spark), silver=f"{folder}/silver")
        build_silver(
            tables.monthly_delays(spark, data_dir), lake.silver, full_refresh=True
        )
        yield lake

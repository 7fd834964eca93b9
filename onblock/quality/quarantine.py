"""Quarantine invalid records and rejected loads to keep them out of Silver.

Both jobs fully overwrite their output tables, so reruns do not create duplicates.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import any_of
from onblock.functions.labels import all_matching_labels
from onblock.operators.joins import broadcast_if_small
from onblock.plans.silver import build_silver
from onblock.quality.rules import error_rules, is_invalid
from onblock.schema import BRONZE_SCHEMA, STRING, build_schema
from onblock.session import run_concurrently
from onblock.sources.parquet import overwrite_and_read, write_table
from onblock.sources.versioned import check_overwrite_allowed

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = build_schema(BRONZE_SCHEMA, reasons=STRING)

MAX_INVALID_FRACTION = Fraction(1, 10)


@dataclass(frozen=True)
class QuarantineCounts:
    """Record counts for a quarantine run. ``published`` excludes valid records without flights."""

    valid: int
    quarantined: int
    published: int


def quarantine_invalid_records(
    bronze: DataFrame, silver_folder: str, quarantine_folder: str
) -> QuarantineCounts:
    """Build Silver from valid records and quarantine the rest, unchanged, with rejection reasons."""
    check_overwrite_allowed(bronze.sparkSession, silver_folder, quarantine_folder)
    return _write_silver_and_quarantine(
        bronze, error_rules(), silver_folder, quarantine_folder
    )


def validate_loads(
    bronze: DataFrame, max_invalid_fraction: Fraction = MAX_INVALID_FRACTION
) -> DataFrame:
    """Return total and invalid row counts and an ``accepted`` flag for each load (``ingested_at``)."""
    numerator, denominator = max_invalid_fraction.as_integer_ratio()
    return (
        bronze.groupBy("ingested_at")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_invalid()).alias("faulty_rows"),
        )
        .withColumn(
            "accepted",
            F.col("faulty_rows") * denominator <= F.col("row_count") * numerator,
        )
    )


def apply_load_quality_gate(
    bronze: DataFrame,
    silver_folder: str,
    quarantine_folder: str,
    verdict_folder: str,
    max_invalid_fraction: Fraction = MAX_INVALID_FRACTION,
) -> DataFrame:
    """Like `quarantine_invalid_records`, but also reject entire loads above ``max_invalid_fraction``.

    When that many records fail validation, the rest of the load cannot be trusted either, so all
    of it is quarantined as ``rejected_load``. Returns the stored results of `validate_loads`.
    """
    check_overwrite_allowed(
        bronze.sparkSession, silver_folder, quarantine_folder, verdict_folder
    )
    load_results = overwrite_and_read(
        validate_loads(bronze, max_invalid_fraction), verdict_folder
    )
    load_status = broadcast_if_small(load_results.select("ingested_at", "accepted"))
    flagged_records = bronze.join(load_status, "ingested_at")
    _write_silver_and_quarantine(
        flagged_records, quarantine_conditions(), silver_folder, quarantine_folder
    )
    return load_results


def quarantine_conditions() -> dict[str, Column]:
    """Return the quarantine conditions keyed by reason. Requires the load's ``accepted`` column."""
    return {"rejected_load": ~F.col("accepted"), **error_rules()}


def split_valid_invalid(
    records: DataFrame, conditions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid ones, which match no condition, and invalid ones with ``reasons``."""
    is_rejected = any_of(conditions.values())
    invalid = records.filter(is_rejected).select(
        *BRONZE_SCHEMA.names, all_matching_labels(conditions).alias("reasons")
    )
    return records.filter(~is_rejected).select(*BRONZE_SCHEMA.names), invalid


def with_published_row_counts(load_results: DataFrame, silver: DataFrame) -> DataFrame:
    """Add each load's actual Silver row count to its validation result."""
    published_counts = silver.groupBy("ingested_at").agg(
        F.count("*").alias("published_rows")
    )
    return load_results.join(published_counts, "ingested_at", "left").fillna(
        0, "published_rows"
    )


def _write_silver_and_quarantine(
    records: DataFrame,
    conditions: Mapping[str, Column],
    silver_folder: str,
    quarantine_folder: str,
) -> QuarantineCounts:
    valid, invalid = split_valid_invalid(records, conditions)
    jobs = [
        partial(build_silver, valid, silver_folder, full_refresh=True),
        partial(write_table, invalid, quarantine_folder),
    ]
    silver_counts, quarantined_count = run_concurrently(records.sparkSession, jobs)
    log.info(
        "%d records valid, %d quarantined", silver_counts.rows_read, quarantined_count
    )
    return QuarantineCounts(
        silver_counts.rows_read, quarantined_count, silver_counts.rows_written
    )

"""Detect problems in CSV exports that a permissive, positional load would hide.

These jobs read a table of lines (see `onblock.sources.csv_exports.archive_exports`), so even a
single large file is processed in parallel.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.functions.csv_text import column_name, fits_schema, is_blank, split_fields
from onblock.functions.labels import first_matching_label
from onblock.operators.joins import as_lookup
from onblock.plans.bronze import to_bronze
from onblock.schema import (
    CSV_LINES_SCHEMA,
    INT,
    SOURCE_SCHEMA,
    SOURCE_COLUMNS,
    STRING,
    build_schema,
)
from onblock.session import run_concurrently
from onblock.sources.csv_exports import parse_records
from onblock.sources.parquet import WriteVerificationError, write_table
from onblock.sources.versioned import check_overwrite_allowed

log = logging.getLogger(__name__)

MALFORMED_LINES_SCHEMA = build_schema(CSV_LINES_SCHEMA, field_count=INT, reason=STRING)


@dataclass(frozen=True)
class StrictLoadCounts:
    """Counts of loaded and malformed data lines for a strict load."""

    loaded: int
    malformed: int


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header (its first non-blank line) and its number of data lines."""
    header = split_fields(F.min_by("line_text", "line_no"))
    return (
        lines.filter(~is_blank("line_text"))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.transform(header, column_name).alias("names"),
            (F.count("*") - 1).alias("data_lines"),
        )
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the expected columns.

    ``header_status`` is ``ok``, ``reordered``, ``missing`` (no expected names, so probably a data
    row) or ``changed``. ``first_mismatch`` is the first position that would be loaded incorrectly.
    """
    names = F.col("names")
    expected = F.lit(list(SOURCE_COLUMNS))
    statuses = {
        "ok": names == expected,
        "reordered": F.sort_array(names) == F.sort_array(expected),
        "missing": ~F.arrays_overlap(names, expected),
    }
    matches = F.zip_with(
        names, expected, lambda name, expected_name: name.eqNullSafe(expected_name)
    )
    return extract_file_headers(lines).select(
        "file_name",
        first_matching_label(statuses, "changed").alias("header_status"),
        F.size(names).alias("field_count"),
        F.nullifzero(F.array_position(matches, False))
        .cast("int")
        .alias("first_mismatch"),
        "data_lines",
    )


def load_csv_strict(
    lines: DataFrame, bronze_folder: str, quarantine_folder: str
) -> StrictLoadCounts:
    """Overwrite Bronze with the well-formed lines and quarantine the rest with a rejection reason."""
    check_overwrite_allowed(lines.sparkSession, bronze_folder)
    headers = as_lookup(extract_file_headers(lines).drop("names"))
    data_lines = _filter_data_lines(lines, headers)
    is_well_formed = fits_schema("line_text", SOURCE_SCHEMA)
    records = parse_records(data_lines.filter(is_well_formed), "line_text")
    jobs = [
        partial(write_table, to_bronze(records), bronze_folder),
        partial(
            write_table,
            _with_rejection_reason(data_lines.filter(~is_well_formed)),
            quarantine_folder,
        ),
        lambda: headers.agg(F.sum("data_lines")).first()[0] or 0,
    ]
    loaded, malformed, line_count = run_concurrently(lines.sparkSession, jobs)
    if loaded + malformed != line_count:
        raise WriteVerificationError(
            f"{loaded} loaded and {malformed} set aside of {line_count} data lines"
        )
    log.info("%d lines loaded, %d set aside", loaded, malformed)
    return StrictLoadCounts(loaded, malformed)


def _filter_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    is_header = F.col("line_no").eqNullSafe(F.col("header_no"))
    return lines.join(headers, "file_name").filter(~is_blank("line_text") & ~is_header)


def _with_rejection_reason(malformed_lines: DataFrame) -> DataFrame:
    field_count = F.col("field_count")
    reasons = {
        "too_few_fields": field_count < len(SOURCE_SCHEMA),
        "too_many_fields": field_count > len(SOURCE_SCHEMA),
    }
    return (
        malformed_lines.select(*CSV_LINES_SCHEMA.names)
        .withColumn("field_count", F.size(split_fields("line_text")))
        .withColumn("reason", first_matching_label(reasons, "bad_number"))
    )

"""Profiling, validation and quarantine queries that run on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from onblock.functions.periods import ingested_before
from onblock.operators.correlation import pairwise_correlations
from onblock.operators.profiling import profile_columns
from onblock.plans.bronze import to_bronze
from onblock.plans.silver import read_silver
from onblock.quality import (
    coverage,
    csv_checks,
    expectations,
    quarantine,
    rules,
    timeliness,
)
from onblock.quality.csv_layouts import parse_records_by_header
from onblock.schema import MEASURES
from onblock.sources import tables
from onblock.sources.parquet import read_table, overwrite_and_read
from onblock.sources.scratch import create_scratch_folder


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: nulls, NaNs, distinct values, range, mean and string length."""
    return profile_columns(tables.monthly_delays(spark, data_dir).drop("ingested_at"))


def missing_measure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measures are missing together, to check whether a null really means no flights."""
    return coverage.find_missing_value_patterns(tables.monthly_delays(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the 15 measures in the raw archive."""
    return pairwise_correlations(tables.monthly_delays(spark, data_dir), MEASURES)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's header for mismatches that would misalign columns in a positional load."""
    return csv_checks.check_headers(tables.delay_csv_lines(spark, data_dir))


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports with strict validation and return the quarantined malformed lines."""
    root = create_scratch_folder(spark, "strict-load")
    lines = tables.delay_csv_lines(spark, data_dir)
    csv_checks.load_csv_strict(lines, f"{root}/bronze", f"{root}/quarantine")
    return read_table(spark, f"{root}/quarantine", csv_checks.MALFORMED_LINES_SCHEMA)


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into Bronze, mapping fields by header name to handle reordered columns."""
    records = parse_records_by_header(tables.delay_csv_lines(spark, data_dir))
    folder = f"{create_scratch_folder(spark, 'lake')}/bronze"
    return overwrite_and_read(to_bronze(records), folder).drop("ingested_at")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each of ten rules on completeness, ranges, keys and codes."""
    return rules.build_rule_report(
        tables.monthly_delays(spark, data_dir),
        tables.carriers(spark, data_dir),
        tables.airports(spark, data_dir),
    )


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the valid records and return the quarantined ones with their reasons."""
    root = create_scratch_folder(spark, "quarantine")
    bronze = tables.monthly_delays(spark, data_dir)
    quarantine.quarantine_invalid_records(
        bronze, f"{root}/silver", f"{root}/quarantine"
    )
    return read_table(spark, f"{root}/quarantine", quarantine.QUARANTINE_SCHEMA)


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude loads with over 10% invalid records from Silver and return per-load validation results."""
    root = create_scratch_folder(spark, "gate")
    load_results = quarantine.apply_load_quality_gate(
        tables.monthly_delays(spark, data_dir),
        silver_folder=f"{root}/silver",
        quarantine_folder=f"{root}/quarantine",
        verdict_folder=f"{root}/verdicts",
    )
    return quarantine.with_published_row_counts(
        load_results, read_silver(spark, f"{root}/silver")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months between the reported months of each carrier-airport pair."""
    return coverage.find_reporting_gaps(tables.monthly_delays(spark, data_dir))


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all names of each airline and airport code, since each name gets its own row in Gold."""
    return coverage.build_name_history(tables.monthly_delays(spark, data_dir))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest bounds for row counts, null rates and value ranges, backtested on later loads."""
    return expectations.suggest_checks(tables.monthly_delays(spark, data_dir))


def apply_learned_quality_checks(
    spark: SparkSession, data_dir: str, learned_until: date = date(2023, 1, 1)
) -> DataFrame:
    """Store bounds learned from loads before ``learned_until`` and validate the rest against them."""
    root = create_scratch_folder(spark, "checks")
    bronze = tables.monthly_delays(spark, data_dir)
    is_training = ingested_before(learned_until)
    learned_bounds = expectations.learn_tight_bounds(
        expectations.compute_load_metrics(bronze.filter(is_training))
    )
    bounds = overwrite_and_read(learned_bounds, f"{root}/bounds")
    results = expectations.check_results_table(spark, f"{root}/results")
    expectations.check_new_loads(bronze.filter(~is_training), bounds, results)
    return results.read()


def load_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of load lag in months, to show when a month is nearly complete."""
    return timeliness.compute_load_lag_distribution(
        tables.monthly_delays(spark, data_dir)
    )


def feed_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting latency per airline, to show how much late data a cutoff would exclude."""
    return timeliness.compute_reporting_latency(tables.flight_arrivals(spark, data_dir))

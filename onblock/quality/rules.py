"""Data quality rules for monthly records, and a report of failure counts per rule."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import (
    alias_columns,
    all_not_null,
    any_of,
    is_true,
    row_sum,
)
from onblock.functions.numbers import (
    is_missing,
    sum_where,
    zero_if_missing,
    zero_if_null,
)
from onblock.functions.periods import is_valid_month
from onblock.operators.joins import broadcast_if_small
from onblock.schema import (
    CAUSE_COUNTS,
    CAUSE_MINUTES,
    MEASURES,
    RECORD_KEY,
    SERVICE_KEY,
)

# The source rounds delay causes to whole minutes and to hundredths of a flight.
MINUTES_TOLERANCE = 0.5
COUNTS_TOLERANCE = 0.055

_OUTCOMES = ("arr_del15", "arr_cancelled", "arr_diverted")


def error_rules() -> dict[str, Column]:
    """Return the conditions that exclude a record from Silver, in reporting order (never null)."""
    return {
        "missing_key": ~all_not_null(*RECORD_KEY),
        "bad_month": is_true(~is_valid_month()),
        "negative_measure": is_true(F.least(*MEASURES) < 0),
        "too_many_outcomes": _sum_measures(_OUTCOMES) > zero_if_missing("arr_flights"),
        "minutes_mismatch": _abs_diff_from_total(CAUSE_MINUTES, "arr_delay")
        > MINUTES_TOLERANCE,
    }


def warning_rules() -> dict[str, Column]:
    """Return the conditions that are reported but do not exclude a record."""
    return {
        "counts_mismatch": _abs_diff_from_total(CAUSE_COUNTS, "arr_del15")
        > COUNTS_TOLERANCE,
        "missing_measure": any_of(map(is_missing, MEASURES)),
    }


def is_invalid() -> Column:
    """Return a condition that is true when a record fails any of the `error_rules`."""
    return any_of(error_rules().values())


def filter_valid_records(bronze_df: DataFrame) -> DataFrame:
    """Return the records that pass all `error_rules`."""
    return bronze_df.filter(~is_invalid())


def build_rule_report(
    bronze_df: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count the records failing each rule, including duplicate keys and unknown lookup codes.

    Row-level rules are aggregated per carrier and airport before the lookup joins, and the
    duplicate check shuffles only the four key columns.
    """
    record_count = F.count("*").alias("records")
    rule_counts = {
        rule: F.count_if(condition)
        for rule, condition in {**error_rules(), **warning_rules()}.items()
    }
    service_counts_df = bronze_df.groupBy(*SERVICE_KEY).agg(
        record_count, *alias_columns(rule_counts)
    )
    failure_counts = {rule: zero_if_null(F.sum(rule)) for rule in rule_counts}
    for join_key, lookup_df in (("carrier", carriers), ("airport", airports)):
        known_codes_df = broadcast_if_small(
            lookup_df.select(join_key, F.lit(True).alias(f"{join_key}_listed"))
        )
        service_counts_df = service_counts_df.join(known_codes_df, join_key, "left")
        is_unknown = F.isnotnull(join_key) & F.isnull(f"{join_key}_listed")
        failure_counts[f"unknown_{join_key}"] = sum_where(is_unknown, "records")

    key_counts_df = bronze_df.groupBy(*RECORD_KEY).agg(record_count)
    is_duplicate = (F.col("records") > 1) & all_not_null(*RECORD_KEY)
    duplicate_counts = {"repeated_key": sum_where(is_duplicate, "records")}
    return _aggregate_rule_failures(service_counts_df, failure_counts).unionByName(
        _aggregate_rule_failures(key_counts_df, duplicate_counts)
    )


def _sum_measures(measures: Iterable[str]) -> Column:
    return row_sum(map(zero_if_missing, measures))


def _abs_diff_from_total(component_cols: Iterable[str], total_col: str) -> Column:
    return F.abs(_sum_measures(component_cols) - zero_if_missing(total_col))


def _aggregate_rule_failures(
    counts_df: DataFrame, failure_counts: Mapping[str, Column]
) -> DataFrame:
    return (
        counts_df.agg(
            zero_if_null(F.sum("records")).alias("checked_rows"),
            *alias_columns(failure_counts),
        )
        .unpivot("checked_rows", list(failure_counts), "rule_name", "failed_rows")
        .select("rule_name", "checked_rows", "failed_rows")
        .withColumn("passed", F.col("failed_rows") == 0)
    )

"""Completeness and consistency checks on the archive: missing measures, reporting gaps, name changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import (
    alias_columns,
    all_not_null,
    explode_rows,
    row_sum,
    sum_columns,
)
from onblock.functions.kpis import has_flights
from onblock.functions.numbers import is_missing, sum_where
from onblock.functions.periods import (
    is_valid_month,
    month_index,
    year_month,
    month_index_to_year_month,
)
from onblock.schema import AIRLINE_COLUMNS, AIRPORT_COLUMNS, MEASURES, SERVICE_KEY


def find_missing_value_patterns(bronze: DataFrame) -> DataFrame:
    """Summarize which measures are missing together, as one digit each in schema order (``1`` = missing).

    A nonzero ``rows_with_flights`` means Silver fills the missing values with 0 even though there
    were flights. Patterns are shuffled as bitmasks and only formatted as strings in the result.
    """
    mask = row_sum(
        is_missing(measure).cast("int") * 2**bit
        for bit, measure in enumerate(reversed(MEASURES))
    )
    totals = {
        "row_count": F.count("*"),
        "rows_with_flights": F.count_if(has_flights()),
        "total_flights": sum_where(has_flights(), "arr_flights"),
    }
    return (
        bronze.withColumn("mask", mask)
        .groupBy("mask", "carrier")
        .agg(*alias_columns(totals))
        .groupBy("mask")
        .agg(*sum_columns(totals), F.count("carrier").alias("carrier_count"))
        .select(
            F.lpad(F.bin("mask"), len(MEASURES), "0").alias("missing_pattern"),
            F.bit_count("mask").alias("missing_measures"),
            *totals,
            "carrier_count",
        )
    )


def find_reporting_gaps(bronze: DataFrame) -> DataFrame:
    """Return each range of missing months between two reported months of a carrier-airport pair."""
    service_window = Window.partitionBy(*SERVICE_KEY).orderBy("reported")
    reported = F.col("reported")
    next_reported = F.col("next_reported")
    return (
        bronze.filter(is_valid_month() & all_not_null(*SERVICE_KEY, "year"))
        .select(*SERVICE_KEY, month_index().alias("reported"))
        .distinct()
        .withColumn("next_reported", F.lead(reported).over(service_window))
        .filter(next_reported > reported + 1)
        .select(
            *SERVICE_KEY,
            month_index_to_year_month(reported + 1).alias("gap_start"),
            month_index_to_year_month(next_reported - 1).alias("gap_end"),
            (next_reported - reported - 1).alias("months_missing"),
        )
    )


def build_name_history(bronze: DataFrame) -> DataFrame:
    """Return every name of each airline and airport code, with its period range and a current flag."""
    code_labels = explode_rows(
        {"dimension": F.lit(code), "code": F.col(code), "label": F.col(name)}
        for code, name in (AIRLINE_COLUMNS, AIRPORT_COLUMNS)
    )
    code_window = Window.partitionBy("dimension", "code")
    latest_first = code_window.orderBy(
        F.desc_nulls_last("last_period"), F.desc("row_count"), "label"
    )
    return (
        bronze.select(
            code_labels, F.when(is_valid_month(), year_month()).alias("period")
        )
        .filter(all_not_null("code", "label"))
        .groupBy("dimension", "code", "label")
        .agg(
            F.count("*").alias("row_count"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .withColumn("label_count", F.count("*").over(code_window))
        .withColumn("is_current", F.row_number().over(latest_first) == 1)
    )

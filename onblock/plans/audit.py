"""Audit and reconciliation metrics for the medallion layers."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import (
    ColumnOrName,
    alias_columns,
    any_of,
    explode_rows,
    is_true,
)
from onblock.functions.kpis import has_flights
from onblock.functions.labels import first_matching_label
from onblock.functions.numbers import is_missing, null_if_nan, sum_where, zero_if_null
from onblock.operators.stacking import with_labels, union_by_name

# Maps each Gold key column to its name in the long-format output of `unpivot_gold_metrics`.
_METRIC_KEY_RENAMES = {
    "carrier": "code",
    "airport": "code",
    "carrier_name": "label",
    "airport_name": "label",
    "year": "year",
}
METRIC_KEY = ("table_name", "code", "label", "year", "metric")

# Gold totals are rounded to whole numbers.
ROUNDING_TOLERANCE = 0.5


def sum_or_zero(measure: ColumnOrName) -> Column:
    """Sum a measure, ignoring nulls and NaNs. Empty input sums to 0."""
    return zero_if_null(F.sum(null_if_nan(measure)))


def control_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate row count, flights and delay minutes by ``keys`` for reconciliation."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        sum_or_zero("arr_flights").alias("total_flights"),
        sum_or_zero("arr_delay").alias("total_delay_mins"),
    )


def audit_row_counts(bronze: DataFrame) -> DataFrame:
    """Summarize cleaning in one row: rows kept, rows removed by reason, delay minutes removed."""
    is_valid = is_true(has_flights())
    return bronze.agg(
        F.count("*").alias("rows_in"),
        F.count_if(is_missing("arr_flights")).alias("removed_missing"),
        F.count_if(F.col("arr_flights") == 0).alias("removed_zero"),
        F.count_if(F.col("arr_flights") < 0).alias("removed_negative"),
        F.count_if(~is_valid).alias("rows_removed"),
        F.count_if(is_valid).alias("rows_out"),
        sum_or_zero(F.when(~is_valid, F.col("arr_delay"))).alias("removed_delay_mins"),
    )


def audit_columns(df: DataFrame) -> DataFrame:
    """Profile the data type, row count and null count of every column in a single pass."""
    row_count = F.count("*")
    return df.select(
        explode_rows(
            {
                "column_name": F.lit(name),
                "data_type": F.lit(dtype),
                "row_count": row_count,
                "null_count": row_count - F.count(name),
            }
            for name, dtype in df.dtypes
        )
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, yearly_trends: DataFrame
) -> DataFrame:
    """Compare yearly totals across Bronze (records with flights only), Silver and Gold.

    ``status`` is ``ok`` or names the first layer to rebuild: ``silver_differs`` (e.g. after
    late-arriving rows or when a year was removed from Bronze) or ``gold_differs``.
    """
    layers = [
        with_labels(
            control_totals(bronze.filter(has_flights()), ["year"]), layer="bronze"
        ),
        with_labels(control_totals(silver, ["year"]), layer="silver"),
        with_labels(yearly_trends, layer="gold"),
    ]
    measures = ("flights", "delay_mins")
    totals = {
        f"{layer}_rows": _sum_for_layer(layer, "row_count")
        for layer in ("bronze", "silver")
    }
    for measure, layer in product(measures, ("bronze", "silver", "gold")):
        totals[f"{layer}_{measure}"] = _sum_for_layer(layer, f"total_{measure}")

    def totals_differ(left: str, right: str) -> Column:
        diffs = (
            F.col(f"{left}_{measure}") - F.col(f"{right}_{measure}")
            for measure in measures
        )
        return any_of(F.abs(diff) > ROUNDING_TOLERANCE for diff in diffs)

    row_counts_differ = F.col("bronze_rows") != F.col("silver_rows")
    mismatches = {
        "silver_differs": row_counts_differ | totals_differ("bronze", "silver"),
        "gold_differs": totals_differ("silver", "gold"),
    }
    by_year = (
        union_by_name(layers, fill_missing=True)
        .groupBy("year")
        .agg(*alias_columns(totals))
    )
    return by_year.withColumn("status", first_matching_label(mismatches, "ok"))


def build_gold_manifest(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and total delay minutes of each Gold table.

    The delay totals should match across all tables except the airport rankings.
    """
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            sum_or_zero("total_delay_mins").alias("total_delay_mins"),
        )
        for name, df in gold.items()
    )


def unpivot_gold_metrics(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the four Gold tables to long format, with one ``metric_value`` per row and metric."""
    unpivoted = [
        with_labels(_unpivot_metrics(df), table_name=name) for name, df in gold.items()
    ]
    return union_by_name(unpivoted, fill_missing=True).select(
        *METRIC_KEY, "metric_value"
    )


def _sum_for_layer(layer: str, measure: str) -> Column:
    return sum_where(F.col("layer") == layer, measure)


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    keys = [
        _METRIC_KEY_RENAMES[name] for name in df.columns if name in _METRIC_KEY_RENAMES
    ]
    return df.withColumnsRenamed(_METRIC_KEY_RENAMES).unpivot(
        keys, None, "metric", "metric_value"
    )

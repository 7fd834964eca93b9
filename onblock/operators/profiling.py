"""Exact per-column statistics for any DataFrame of numeric and string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from onblock.functions.columns import alias_columns
from onblock.functions.numbers import null_if_nan, sum_where
from onblock.operators.stacking import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null, NaN and distinct counts, range, mean and max text length.

    All statistics are derived from value counts, which tasks pre-aggregate before the shuffle.
    Multiple distinct counts in one aggregation would need far wider rows to do the same. Numeric
    and text columns use separate scans, so each column is still read only once.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    text_cols = [name for name in df.columns if name not in numeric_cols]
    column_groups = [
        (numeric_cols, "double", _numeric_statistics()),
        (text_cols, "string", _text_statistics()),
    ]
    return union_by_name(
        _profile_value_counts(
            _value_counts(df, columns, data_type), columns, statistics
        )
        for columns, data_type, statistics in column_groups
        if columns
    )


def _value_counts(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Count the occurrences (``times``) of each ``value`` per column index (``place``)."""
    values = F.array(*(F.col(column).cast(data_type) for column in columns))
    counts = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .agg(F.count("*").alias("times"))
    )
    # A null placeholder with a zero count keeps each column in the result when the input is empty.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("times")
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)


def _profile_value_counts(
    value_counts: DataFrame, columns: Sequence[str], statistics: Mapping[str, Column]
) -> DataFrame:
    column_name = F.get(F.lit(list(columns)), "place").alias("column_name")
    return value_counts.groupBy(column_name).agg(
        F.sum("times").alias("row_count"),
        _count_where(F.isnull("value")).alias("null_count"),
        *alias_columns(statistics),
    )


def _numeric_statistics() -> dict[str, Column]:
    value = null_if_nan("value")
    return {
        "nan_count": _count_where(F.isnan("value")),
        "distinct_count": F.count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": F.try_divide(
            F.sum(value * F.col("times")), _count_where(value.isNotNull())
        ),
        "max_length": F.lit(None).cast("int"),
    }


def _text_statistics() -> dict[str, Column]:
    return {
        "nan_count": F.lit(0).cast("bigint"),
        "distinct_count": F.count("value"),
        **dict.fromkeys(
            ("min_value", "max_value", "mean_value"), F.lit(None).cast("double")
        ),
        "max_length": F.max(F.length("value")),
    }


def _count_where(condition: Column) -> Column:
    return sum_where(condition, "times")

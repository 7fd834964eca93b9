"""Helpers for labeling and unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_labels(df: DataFrame, **labels: Any) -> DataFrame:
    """Prepend literal columns to ``df`` that identify the source of its rows."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name.

    With ``fill_missing``, columns missing from a DataFrame are filled with nulls.
    """
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)

"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. An aggregation shuffles only one candidate per key and task, whereas a window
    would send all rows of a hot key to one task. ``count_as`` adds each key's row count as a column.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    output_cols = [name if name in keys else f"winner.{name}" for name in df.columns]
    count_cols = [F.col("versions").alias(count_as)] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*sort_cols)).alias("winner"), F.count("*").alias("versions")
        )
        .select(*output_cols, *count_cols)
    )

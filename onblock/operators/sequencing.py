"""Skew-resistant running counts and next-row values per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.numbers import zero_if_null
from onblock.operators.joins import join_null_safe
from onblock.session import get_shuffle_partitions
from onblock.sources.scratch import materialize


def with_running_count_and_successor(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_condition: Column,
    successor_cols: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Add a running count and next-row values per key, ordered by ``order_by``, which must have no ties.

    ``running_count`` is the cumulative count of rows matching ``count_condition``. ``successor`` is
    a struct of the ``successor_cols`` from the key's next row, or null for its last row.

    A plain window would send all rows of a key to one task. Instead, rows are range-partitioned into
    even slices, by default one per shuffle partition, and the window runs within each slice. Only a
    slice's first and last keys can span slices, so two rows per slice suffice to correct the results.
    """
    num_slices = num_slices or get_shuffle_partitions(df.sparkSession)
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    slice_results = materialize(
        df.repartitionByRange(num_slices, *keys, *order_by)
        .withColumn("slice", F.spark_partition_id())
        # Without this, the window would hash-partition the slices and some would share a task.
        .repartitionById(num_slices, "slice")
        .withColumn("count_in_slice", F.count_if(count_condition).over(slice_window))
        .withColumn(
            "next_in_slice", F.lead(F.struct(*successor_cols)).over(slice_window)
        )
    )
    # Safe to broadcast: at most two rows per slice, regardless of the input size.
    boundary_corrections = F.broadcast(
        _resolve_slice_boundaries(slice_results, keys, order_by, successor_cols)
    )
    return join_null_safe(
        slice_results, boundary_corrections, [*keys, "slice"], "left"
    ).select(
        *df.columns,
        (F.col("count_in_slice") + zero_if_null("count_before")).alias("running_count"),
        F.coalesce("next_in_slice", "next_slice_start").alias("successor"),
    )


def _resolve_slice_boundaries(
    slice_results: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    successor_cols: Sequence[str],
) -> DataFrame:
    """Return each boundary key's count from earlier slices and its first row in the next slice."""
    row = F.struct(
        *keys, *order_by, F.struct(*successor_cols).alias("carried"), "count_in_slice"
    )
    boundary_rows = (
        slice_results.groupBy("slice")
        .agg(F.array(F.min(row), F.max(row)).alias("ends"))
        .select("slice", F.posexplode("ends").alias("is_last", "row"))
        .select("slice", "is_last", "row.*")
    )
    key_window = Window.partitionBy(*keys).orderBy("slice")
    return (
        boundary_rows.groupBy(*keys, "slice")
        .agg(
            F.min_by("carried", "is_last").alias("start"),
            F.max("count_in_slice").alias("total"),
        )
        .select(
            *keys,
            "slice",
            (F.sum("total").over(key_window) - F.col("total")).alias("count_before"),
            F.lead("start").over(key_window).alias("next_slice_start"),
        )
    )

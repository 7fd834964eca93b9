"""Distributed prefix sums over tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import ColumnOrName
from onblock.session import get_shuffle_partitions
from onblock.sources.scratch import ScratchSpace


def with_offset(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[ColumnOrName],
    scratch: ScratchSpace,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an ``offset`` column: the sum of ``amount`` over preceding rows with the same ``keys``.

    Keys must be non-null and low-cardinality. A key may have any number of rows, since rows are
    range-partitioned and each partition is summed separately. The result is backed by a table in
    ``scratch``.
    """
    partition_window = Window.partitionBy("slice", *keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned = scratch.store(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("slice", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), "slice")
        .withColumn("in_slice", F.sum(amount).over(running_window) - amount)
    )
    running_total = F.sum(F.sum(amount)).over(
        Window.partitionBy(*keys).orderBy("slice")
    )
    # Safe to broadcast: at most one row per partition plus one per key, regardless of table size.
    partition_offsets = partitioned.groupBy("slice", *keys).agg(
        (running_total - F.sum(amount)).alias("before")
    )
    return partitioned.join(F.broadcast(partition_offsets), ["slice", *keys]).select(
        *df.columns, (F.col("before") + F.col("in_slice")).alias("offset")
    )

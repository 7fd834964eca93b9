"""Ranking and top-k operators.

`rank_few` sorts the rows directly and suits low-cardinality data, such as airlines. The other ranking
functions work on distinct two-decimal values and scale to larger data, such as airports or records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import ColumnOrName
from onblock.operators.joins import join_null_safe

# A block of this width holds at most 10,000 distinct two-decimal values.
BLOCK_WIDTH = 100


def rank_few(
    groups: DataFrame, name: str, order: ColumnOrName, within: Sequence[str] = ()
) -> DataFrame:
    """Add the rank by ``order`` as column ``name``; ties share a rank and leave gaps (1, 1, 3)."""
    return groups.withColumn(
        name, F.rank().over(Window.partitionBy(*within).orderBy(order))
    )


def dense_rank_distributed(
    df: DataFrame, name: str, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the descending dense rank (1, 1, 2) of the two-decimal ``value_col`` as column ``name``.

    The window sorts only distinct values: at most 100 per unit of their range, regardless of the
    row count. ``df`` is read twice, so materialize it first.
    """
    rank_window = Window.partitionBy(*within).orderBy(F.desc(value_col))
    distinct_values = df.select(*within, value_col).distinct()
    ranks = distinct_values.withColumn(name, F.dense_rank().over(rank_window))
    return join_null_safe(df, ranks, [*within, value_col])


def value_positions(
    histogram: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the sort position of each two-decimal value in a histogram of any range.

    ``histogram`` has one row per ``within`` and ``value_col``, with its ``row_count``. Returns the
    number of rows with a greater value (``rows_above``) and the group total (``rows_in_all``).
    Cumulative counts are computed per block in parallel; only one row per block goes to a single task.
    """
    with_block = histogram.withColumn("block", F.floor(F.col(value_col) / BLOCK_WIDTH))
    group_window = Window.partitionBy(*within)
    cumulative_rows = F.sum("block_rows").over(group_window.orderBy(F.desc("block")))
    block_offsets = (
        with_block.groupBy(*within, "block")
        .agg(F.sum("row_count").alias("block_rows"))
        .withColumn("rows_in_higher_blocks", cumulative_rows - F.col("block_rows"))
        .withColumn("rows_in_all", F.sum("block_rows").over(group_window))
    )
    block_window = Window.partitionBy(*within, "block").orderBy(F.desc(value_col))
    rows_above_in_block = F.sum("row_count").over(block_window) - F.col("row_count")
    return join_null_safe(with_block, block_offsets, [*within, "block"]).select(
        *within,
        value_col,
        (F.col("rows_in_higher_blocks") + rows_above_in_block).alias("rows_above"),
        "rows_in_all",
    )


def top_n(
    df: DataFrame, n: int, order: Sequence[ColumnOrName], output_cols: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows by ``order``. Each task keeps its own top ``n``, avoiding a full sort.

    End ``order`` with enough tie-breaker columns, or the result is nondeterministic.
    """
    return df.orderBy(*order).limit(n).select(*output_cols)

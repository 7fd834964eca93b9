"""Two-stage sketch aggregation that scales to any number of tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import alias_columns

TASKS_PER_MERGE = 500

SketchMergeFn = Callable[[str], Column]


def aggregate_in_tiers(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[Column, SketchMergeFn]],
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Aggregate by ``keys`` in two stages, given each aggregate's expression and merge function.

    A plain aggregation sends a key's partial result from every task to one reducer. That is negligible
    for sums, but 100 KB sketches from a million tasks total 100 GB, so partial results from adjacent
    tasks are merged first.
    """
    partial_aggs = {name: aggregate for name, (aggregate, _) in aggregates.items()}
    final_aggs = {name: merge_fn(name) for name, (_, merge_fn) in aggregates.items()}
    return (
        rows.withColumn("tasks", F.floor(F.spark_partition_id() / tasks_per_merge))
        .groupBy(*keys, "tasks")
        .agg(*alias_columns(partial_aggs))
        .groupBy(*keys)
        .agg(*alias_columns(final_aggs))
    )

"""Resolve parent-child links to their root nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.functions.numbers import zero_if_null
from onblock.operators.stacking import union_by_name
from onblock.sources.scratch import ScratchSpace, passes


def resolve_roots(
    edges: DataFrame,
    node_col: str,
    parent_col: str,
    parent_attribute_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace each node's ``parent_col`` with its root, the first ancestor that has no parent.

    ``edges`` has one row per node. In the result, ``parent_attribute_cols`` describe the root and
    ``hops`` counts the edges traversed. All of these are null for a chain that leads into a cycle.

    Pointer jumping doubles the distance covered in each iteration, so a chain of a million edges
    takes twenty iterations. Only resolved nodes are retained on disk. While any unresolved chain
    has a root, each iteration resolves at least one node; any nodes left after that lead to cycles.
    """
    inherited_cols = [parent_col, *parent_attribute_cols]
    is_unresolved = ~F.col("settled")
    initial_state = {"hops": F.lit(1).cast("bigint"), "settled": F.lit(False)}
    result_scratch = ScratchSpace(edges.sparkSession)
    results = []
    with passes(edges.sparkSession) as checkpoints:
        unresolved = next(checkpoints).store(edges.withColumns(initial_state))
        while True:
            advanced = _pointer_jump(
                unresolved,
                union_by_name([unresolved, *results]),
                node_col,
                inherited_cols,
            )
            current, metrics = next(checkpoints).store_and_measure(
                advanced, settled=F.count_if("settled"), open=F.count_if(is_unresolved)
            )
            if not (metrics["settled"] and metrics["open"]):
                results.append(result_scratch.store(current))
                break
            results.append(result_scratch.store(current.filter("settled")))
            unresolved = current.filter(is_unresolved)
    null_if_cyclic = {
        name: F.when(F.col("settled"), F.col(name))
        for name in (*inherited_cols, "hops")
    }
    return union_by_name(results).withColumns(null_if_cyclic).drop("settled")


def _pointer_jump(
    unresolved: DataFrame,
    all_nodes: DataFrame,
    node_col: str,
    inherited_cols: Sequence[str],
) -> DataFrame:
    """Advance each node's parent pointer, ``inherited_cols[0]``, to its parent's current ancestor.

    Both join sides are materialized, so adaptive query execution can split a skewed parent key.
    """
    ancestors = all_nodes.select(
        F.col(node_col).alias("ancestor"),
        F.struct(*inherited_cols, "hops", "settled").alias("up"),
    )
    parent_state = F.col("up")
    at_root = F.isnull("up")
    updates = {
        name: F.when(at_root, F.col(name)).otherwise(parent_state[name])
        for name in inherited_cols
    }
    return (
        unresolved.join(
            ancestors, F.col(inherited_cols[0]) == F.col("ancestor"), "left"
        )
        .withColumns(
            {
                **updates,
                "hops": F.col("hops") + zero_if_null(parent_state["hops"]),
                "settled": at_root | parent_state["settled"],
            }
        )
        .drop("ancestor", "up")
    )

"""Connected components via iterative joins, using minimum-neighbour hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.operators.joins import LookupTable, join_skew_aware
from onblock.sources.scratch import ScratchSpace, passes


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots have no row.

    ``edges`` has the columns ``node`` and ``lower``, with ``lower < node``. A node's parent is its
    smallest neighbour. Each iteration redirects parent edges to the grandparent and moves all other
    edges to the parents of their endpoints. The edge count never grows, and path lengths halve
    until every component is a star graph. The result is stored in ``scratch``.
    """
    with passes(edges.sparkSession) as scratch_spaces:
        edges = next(scratch_spaces).store(edges)
        while True:
            iteration_scratch = next(scratch_spaces)
            parents = LookupTable.of(
                edges.groupBy("node").agg(F.min("lower").alias("parent")),
                iteration_scratch,
            )
            edges, metrics = iteration_scratch.store_and_measure(
                _contract_edges(edges.select("node", "lower"), parents),
                moved=F.count_if("moved"),
            )
            if not metrics["moved"]:
                return scratch.store(edges.select("node", F.col("lower").alias("root")))


def _contract_edges(edges: DataFrame, parents: LookupTable) -> DataFrame:
    lower_parents = parents.select(
        F.col("node").alias("lower"), F.col("parent").alias("lower_parent")
    )
    new_src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    new_dst = F.coalesce("lower_parent", "lower")
    return (
        join_skew_aware(
            join_skew_aware(edges, parents, "node"), lower_parents, "lower", "left"
        )
        .filter(new_src != new_dst)
        .select(
            F.greatest(new_src, new_dst).alias("node"),
            F.least(new_src, new_dst).alias("lower"),
            ((new_src != F.col("node")) | (new_dst != F.col("lower"))).alias("moved"),
        )
        .groupBy("node", "lower")
        .agg(F.bool_or("moved").alias("moved"))
    )

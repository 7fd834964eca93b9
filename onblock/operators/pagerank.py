"""Weighted PageRank."""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.functions.numbers import sum_where
from onblock.operators.joins import estimate_size_bytes, with_join_hint
from onblock.sources.scratch import ScratchSpace, materialize, passes

# Iterations planned as a single query, within which the edges are shuffled at most once.
STEPS_PER_CHECKPOINT = 6
MAX_CHECKPOINTS = 100


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank for the nodes of ``edges`` (``source``, ``target``, positive ``weight``).

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Scores sum to 1 and each is within
    the relative ``tolerance`` of its exact value. A dangling node distributes its score evenly
    across all nodes. Only a few aggregates per checkpoint are collected to the driver.
    """
    with ScratchSpace(edges.sparkSession) as scratch, passes(
        edges.sparkSession
    ) as checkpoints:
        return materialize(
            _run_power_iteration(
                scratch.store(edges), damping, tolerance, scratch, checkpoints
            )
        )


def _run_power_iteration(
    edges: DataFrame,
    damping: float,
    tolerance: float,
    scratch: ScratchSpace,
    checkpoints: Iterator[ScratchSpace],
) -> DataFrame:
    nodes = _weighted_degrees(edges)
    nodes, metrics = scratch.store_and_measure(
        nodes,
        all=F.count("*"),
        passed_on=F.count_if(F.col("weight_out") > 0),
        size=estimate_size_bytes(nodes),
    )
    node_count = metrics["all"]
    size_bytes = metrics["size"]
    score = F.col("score")
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    if not node_count:
        return nodes.join(scores, "node")

    # Range partitioning lets tasks pre-aggregate by target and splits a hub's edges across tasks.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    transitions = scratch.store(
        _transition_probabilities(edges, nodes).repartitionByRange(
            num_partitions, "target", "source"
        )
    )
    threshold = _convergence_threshold(node_count, damping, tolerance)
    for checkpoint in islice(checkpoints, MAX_CHECKPOINTS):
        # Teleport and dangling-node mass is distributed uniformly. Its amount only scales the
        # solution, so it need not be recomputed in every iteration.
        teleport_score = (metrics["all"] - damping * metrics["passed_on"]) / node_count
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = _update_scores(
                transitions, with_join_hint(scores, size_bytes), damping, teleport_score
            )
        scores, metrics = checkpoint.store_and_measure(
            scores,
            all=F.sum(score),
            passed_on=F.sum(F.when(F.col("has_links"), score)),
            change=F.max(F.abs(score / F.col("previous") - 1)),
        )
        if metrics["change"] <= threshold:
            return nodes.join(
                scores.select("node", (score / metrics["all"]).alias("score")), "node"
            )
    raise ArithmeticError(f"PageRank still changes by {metrics['change']:.1e} per step")


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted in-degree and out-degree of every source or target node."""
    is_target = F.col("end") == "target"
    return (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            sum_where(is_target, "weight").alias("weight_in"),
            sum_where(~is_target, "weight").alias("weight_out"),
        )
    )


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge's transition probability, plus zero-weight self-loops so no node is dropped.

    ``has_links`` is non-null only on the added self-loops.
    """
    sources = nodes.withColumnRenamed("node", "source")
    weight_out = F.col("weight_out")
    transitions = edges.join(sources, "source").select(
        "source", "target", (F.col("weight") / weight_out).alias("share")
    )
    self_loops = sources.select(
        "source",
        F.col("source").alias("target"),
        F.lit(0.0).alias("share"),
        (weight_out > 0).alias("has_links"),
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _update_scores(
    transitions: DataFrame, scores: DataFrame, damping: float, teleport_score: float
) -> DataFrame:
    score = F.col("score")
    return (
        transitions.join(scores.select(F.col("node").alias("source"), score), "source")
        .groupBy(F.col("target").alias("node"))
        .agg(
            (teleport_score + damping * F.sum(F.col("share") * score)).alias("score"),
            F.max(F.when(F.isnotnull("has_links"), score)).alias("previous"),
            F.bool_or("has_links").alias("has_links"),
        )
    )


def _convergence_threshold(node_count: int, damping: float, tolerance: float) -> float:
    """Return the relative change per iteration below which every score is within ``tolerance``.

    The remaining error is at most the change times the mean length of the paths contributing to a
    score, and damping bounds that length. Normalising the scores can double the error.
    """
    max_mean_path_length = math.log(node_count) / -math.log(damping) + 1 / (1 - damping)
    return tolerance / (2 * max_mean_path_length)

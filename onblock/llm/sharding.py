"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start evenly distributed. In each pass, every one proposes a move to the shard with
most of its neighbours. Moves are accepted in order of gain per byte, subject to each shard's inbound
and outbound byte quotas. Unlinked documents are then assigned to even out the shard sizes.
"""

from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import explode_rows
from onblock.functions.numbers import sum_where, zero_if_null
from onblock.llm.corpus import text_or_empty
from onblock.llm.offsets import with_offset
from onblock.operators.joins import LookupTable, join_skew_aware
from onblock.sources.scratch import ScratchSpace, passes

DEFAULT_NUM_SHARDS = 16
IMBALANCE_TOLERANCE = 0.01
MAX_PASSES = 10

_NULL_ID_SENTINEL = -(1 << 63)


def shard_documents(
    docs: DataFrame,
    links: DataFrame | None = None,
    shards: int = DEFAULT_NUM_SHARDS,
    slack: float = IMBALANCE_TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and consecutive ``slot`` within it.

    ``links`` contains (``doc_id``, ``other_id``) pairs that should share a shard; by default, exact
    duplicates are linked. Duplicate links count once. Self-links and links to null or unknown IDs are
    ignored. A document's size is its UTF-8 byte length plus 1, and null text is treated as empty.

    A shard deviates from the mean size by at most the fraction ``slack`` plus one document, or by just
    one document if about ``slack`` of the bytes are unlinked. Groups too large to fit are split.
    Each pass reduces the edge cut. Iteration stops when nothing moves or after ``max_passes``.

    Rows that share a ``doc_id``, including null, move as one document but get separate slots. Ties are
    broken by ID, so the result does not depend on input partitioning.
    """
    spark = docs.sparkSession
    content = text_or_empty().cast("binary")
    with ScratchSpace(spark) as scratch:
        doc_metadata = scratch.store(
            docs.select(
                "doc_id",
                F.coalesce(
                    F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)
                ).alias("node"),
                (F.octet_length(content).cast("long") + 1).alias("size"),
                F.crc32(content).alias("text_crc32"),
                F.unhex(F.sha2(content, 256)).alias("digest"),
            )
        )
        pairs = (
            _exact_duplicate_edges(doc_metadata, scratch)
            if links is None
            else links.select("doc_id", "other_id")
        )
        edges = scratch.store(_symmetrize_edges(pairs.toDF("node", "neighbour")))
        node_sizes = doc_metadata.groupBy("node").agg(F.sum("size").alias("size"))
        assignments = _assign_shards(
            node_sizes, edges, shards, slack, max_passes, scratch
        )
        sharded = doc_metadata.drop("digest").join(
            assignments.select("node", "shard"), "node"
        )
        sort_keys = ["node", "text_crc32", "size"]
        with_slots = with_offset(
            sharded, F.lit(1), sort_keys, ScratchSpace(spark), keys=["shard"]
        )
    return with_slots.select(
        "doc_id", "size", "text_crc32", "shard", F.col("offset").alias("slot")
    )


def _exact_duplicate_edges(doc_metadata: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Link exact duplicates to their smallest node ID, so a group has no more edges than members."""
    groups = doc_metadata.groupBy("digest").agg(
        F.min("node").alias("first"), F.count("*").alias("copies")
    )
    canonical_nodes = LookupTable.of(
        groups.filter(F.col("copies") > 1).drop("copies"), scratch
    )
    return join_skew_aware(
        doc_metadata.select("node", "digest"), canonical_nodes, "digest"
    ).select("node", "first")


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    src = F.col("node").cast("long")
    dst = F.col("neighbour").cast("long")
    directions = [{"node": src, "neighbour": dst}, {"node": dst, "neighbour": src}]
    return pairs.filter(src != dst).select(explode_rows(directions)).distinct()


def _assign_shards(
    node_sizes: DataFrame,
    edges: DataFrame,
    shards: int,
    slack: float,
    max_passes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each ``node`` to a ``shard``."""
    has_links = F.isnotnull("count")
    nodes, totals = scratch.store_and_measure(
        node_sizes.join(edges.groupBy("node").count(), "node", "left"),
        linked=sum_where(has_links, "size"),
        all=zero_if_null(F.sum("size")),
    )
    mean = totals["all"] / shards
    linked_mean = totals["linked"] / shards
    # Allow as much imbalance among linked documents as the unlinked ones can offset.
    tolerance = max(mean - linked_mean, slack * mean)
    min_load = linked_mean - tolerance
    max_load = linked_mean + tolerance

    assignments = scratch.store(
        _assign_by_capacity(nodes.filter(has_links), [linked_mean] * shards, scratch)
    )
    loads = _shard_sizes(assignments, shards)
    with passes(nodes.sparkSession) as scratch_spaces:
        for pass_scratch in islice(scratch_spaces, max_passes):
            proposals = LookupTable.of(
                _propose_moves(assignments, edges, pass_scratch), pass_scratch
            )
            if not proposals.count:
                break
            quotas = [
                *(max_load - load for load in loads),
                *(load - min_load for load in loads),
            ]
            moves = LookupTable.of(
                _filter_moves_by_quota(
                    pass_scratch.store(_drop_conflicting_moves(proposals, edges)),
                    quotas,
                    pass_scratch,
                ),
                pass_scratch,
            )
            if not moves.count:
                break
            with_moves = assignments.join(moves.hinted(), "node", "left")
            new_shard = F.coalesce("target", "shard").alias("shard")
            assignments = pass_scratch.store(
                with_moves.select("node", "size", new_shard)
            )
            loads = _shard_sizes(assignments, shards)
        unlinked_assignments = _assign_by_capacity(
            nodes.filter(~has_links),
            _balanced_capacities(loads, totals["all"]),
            scratch,
        )
        return scratch.store(assignments.unionByName(unlinked_assignments))


def _assign_by_capacity(
    nodes: DataFrame, capacities: list[float], scratch: ScratchSpace
) -> DataFrame:
    """Order nodes by hash and split them into consecutive shards sized by ``capacities``, in bytes."""
    nodes_with_offsets = with_offset(
        nodes, F.col("size"), [F.xxhash64("node"), "node"], scratch
    )
    midpoint = F.col("offset") + F.col("size") / 2
    boundaries = F.lit(list(accumulate(capacities))[:-1]).cast("array<double>")
    return nodes_with_offsets.select(
        "node",
        "size",
        F.size(F.filter(boundaries, lambda b: b <= midpoint)).alias("shard"),
    )


def _shard_sizes(assignments: DataFrame, shards: int) -> list[int]:
    size_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [size_by_shard.get(shard, 0) for shard in range(shards)]


def _balanced_capacities(loads: list[int], total_bytes: int) -> list[float]:
    """Return the bytes to add to each shard to distribute ``total_bytes`` as evenly as possible."""
    remaining = total_bytes - sum(loads)
    target_load = min(
        (prefix_sum + remaining) / count
        for count, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(target_load - load, 0.0) for load in loads]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their own; ``gain`` is the difference."""
    neighbour_shards = LookupTable.of(
        assignments.select("node", "shard").toDF("neighbour", "target"), scratch
    )
    neighbour_counts = (
        join_skew_aware(edges, neighbour_shards, "neighbour")
        .groupBy("node", "target")
        .count()
    )
    gain = F.max("count") - sum_where(F.col("target") == F.col("shard"), "count")
    return (
        neighbour_counts.join(assignments, "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.max_by("target", F.struct("count", F.xxhash64("node", "target"))).alias(
                "target"
            ),
            gain.alias("gain"),
            F.sum("count").alias("degree"),
        )
        .filter(F.col("gain") > 0)
    )


def _drop_conflicting_moves(proposals: LookupTable, edges: DataFrame) -> DataFrame:
    """Drop one of two neighbours' moves if either targets the shard that the other is leaving.

    Otherwise they could swap indefinitely. The higher-degree node is deferred, so groups converge on hubs.
    """

    def alias_proposals(endpoint: str) -> LookupTable:
        prefixed_cols = (
            F.col(name).alias(f"{endpoint}_{name}")
            for name in ("shard", "target", "degree")
        )
        return proposals.select(F.col("node").alias(endpoint), *prefixed_cols)

    def rank(endpoint: str) -> Column:
        return F.array(f"{endpoint}_degree", F.xxhash64(endpoint), endpoint)

    def targets_shard_of(src: str, dst: str) -> Column:
        return F.col(f"{src}_target") == F.col(f"{dst}_shard")

    proposal_edges = join_skew_aware(edges, alias_proposals("node"), "node")
    deferred = (
        join_skew_aware(proposal_edges, alias_proposals("neighbour"), "neighbour")
        .filter(
            targets_shard_of("node", "neighbour")
            | targets_shard_of("neighbour", "node")
        )
        .filter(rank("node") > rank("neighbour"))
    )
    return proposals.rows.join(deferred.select("node").distinct(), "node", "left_anti")


def _filter_moves_by_quota(
    proposals: DataFrame, quotas: list[float], scratch: ScratchSpace
) -> DataFrame:
    """Keep moves that fit ``quotas``, which lists the inbound byte limits per shard, then the outbound ones."""
    quota_indices = F.array("target", F.col("shard") + len(quotas) // 2)
    quota = F.lit(quotas)[F.col("gate")]
    quota_requests = proposals.withColumn("gate", F.explode(quota_indices)).filter(
        F.col("size") <= quota
    )
    priority_order = [F.col("size") / F.col("gain"), "node"]
    return (
        with_offset(
            quota_requests, F.col("size"), priority_order, scratch, keys=["gate"]
        )
        .filter(F.col("offset") + F.col("size") <= quota)
        .groupBy("node", "target")
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )

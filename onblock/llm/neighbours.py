"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so clustered vectors cannot cause skew.
The index is a regular table with one row per shard. Each query block is searched against every
shard and the results are merged.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import is_true
from onblock.llm.batches import to_single_list_array, lengths_to_offsets
from onblock.llm.hnsw import BATCH_SIZE, build_neighbours, open_graph, search_graph
from onblock.sources.scratch import materialize

SHARD_ROWS = 10_000
QUERY_BLOCK_ROWS = 2048
DEGREE = 16
BUILD_BEAM_WIDTH = 100
SEARCH_BEAM_WIDTH = 200


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM_WIDTH,
) -> DataFrame:
    """Index the valid ``vec_id`` and ``embedding`` pairs in shards of about ``shard_rows`` rows.

    Each shard is one row of flat arrays: the distinct ``vectors``, their ``neighbours``, and each
    vector's ascending ``vec_ids``, delimited by ``offsets``. The table can be saved as Parquet and
    searched later.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if degree < 2:
        raise ValueError("a node needs at least two neighbours")
    sharded, num_shards = _assign_blocks(embeddings, shard_rows)
    schema = (
        f"shard int, dimension int, degree int, vectors {dict(sharded.dtypes)['embedding']}, "
        "neighbours array<int>, vec_ids array<long>, offsets array<long>"
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        return _build_shard_row(rows, degree, beam)

    by_shard = sharded.repartitionById(max(num_shards, 1), "block").groupBy("block")
    return materialize(by_shard.applyInArrow(build_shard, schema))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM_WIDTH,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the same schema and rules as the input to `build_index`. Each is searched against
    vectors of the same dimension, excluding its own id. Scores are exact in double precision, and
    ties are broken by ascending id.
    """
    query_blocks = (
        _assign_blocks(queries, block_rows)[0]
        .groupBy("block", F.size("embedding").alias("dimension"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    )
    # Small enough to broadcast: one row per embedding dimension.
    shard_ranges = index.groupBy("dimension").agg(
        F.min("shard").alias("lo"), F.max("shard").alias("hi")
    )
    shard_queries = query_blocks.join(F.broadcast(shard_ranges), "dimension").select(
        F.explode(F.sequence("lo", "hi")).alias("shard"), "queries"
    )
    search = partial(_search_shards, k=k, beam=max(beam, k + 1))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        index.join(shard_queries.hint("merge"), "shard")
        .mapInArrow(search, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _assign_blocks(embeddings: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return valid, deduplicated rows with a per-dimension ``block`` id, and the block count."""
    is_finite = F.forall(
        "embedding", lambda value: is_true(F.abs(value) < float("inf"))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_embeddings = embeddings.filter(is_valid)
    dimension = F.size("embedding")
    block_id, num_blocks = F.when(F.lit(False), 0), 0
    for length, row_count in sorted(
        valid_embeddings.groupBy(dimension).count().collect()
    ):
        blocks_needed = ceil(row_count / block_rows)
        block_id = block_id.when(
            dimension == length,
            num_blocks + F.pmod(F.xxhash64("vec_id"), blocks_needed),
        )
        num_blocks += blocks_needed
    by_id = valid_embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduplicated = by_id.agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("block", block_id.cast("int")), num_blocks


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_shard_row(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build the index row for one shard.

    Duplicate vectors share a node; otherwise they would fill each other's neighbour lists.
    """
    vectors = _to_matrix(rows["embedding"].combine_chunks())
    vec_ids = rows["vec_id"].to_numpy()
    unique_vectors, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    nodes = np.argsort(permutation)[inverse_indices]
    return pa.table(
        {
            "shard": rows["block"][:1],
            "dimension": pa.array([vectors.shape[1]], pa.int32()),
            "degree": pa.array([degree], pa.int32()),
            "vectors": to_single_list_array(vectors.ravel()),
            "neighbours": to_single_list_array(build_neighbours(vectors, degree, beam)),
            "vec_ids": to_single_list_array(vec_ids[np.lexsort((vec_ids, nodes))]),
            "offsets": to_single_list_array(lengths_to_offsets(np.bincount(nodes))),
        }
    )


def _search_shards(
    visits: Iterator[pa.RecordBatch], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    for shard_row in (row for batch in visits for row in batch.to_struct_array()):
        array_columns = ("vectors", "neighbours", "vec_ids", "offsets")
        vectors, neighbours, vec_ids, offsets = (
            shard_row[name].values.to_numpy() for name in array_columns
        )
        vectors = vectors.reshape(-1, shard_row["dimension"].as_py())
        graph = open_graph(vectors, neighbours, shard_row["degree"].as_py())
        query_block = shard_row["queries"].values
        for start in range(0, len(query_block), BATCH_SIZE):
            query_ids, embeddings = query_block.slice(start, BATCH_SIZE).flatten()
            queries = _to_matrix(embeddings)
            nodes = search_graph(graph, queries, beam)
            scores = np.zeros(nodes.shape)
            # Sum one component at a time so identical vectors get identical scores in every shard.
            for node_components, query_components in zip(
                vectors.T, queries.T.astype(float)
            ):
                scores += node_components[nodes] * query_components[:, None]
            yield _select_top_k_rows(
                query_ids.to_numpy(), nodes, scores, vec_ids, offsets, k
            )


def _select_top_k_rows(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    vec_ids: np.ndarray,
    offsets: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the top ``k`` rows for each query, excluding self-matches.

    Only the first ``k + 1`` ids of each of the top ``k + 1`` nodes need to be considered.
    """
    top_indices = np.lexsort((vec_ids[offsets[:-1][nodes]], -scores, nodes < 0))[
        :, : k + 1
    ]
    nodes, scores = (
        np.take_along_axis(matrix, top_indices, axis=1).ravel()
        for matrix in (nodes, scores)
    )
    id_counts = np.where(nodes < 0, 0, np.minimum(np.diff(offsets)[nodes], k + 1))
    hit_indices = np.repeat(np.arange(len(nodes)), id_counts)
    hit_vec_ids = vec_ids[
        offsets[nodes[hit_indices]]
        + np.arange(len(hit_indices))
        - lengths_to_offsets(id_counts)[hit_indices]
    ]
    hit_query_ids, scores = (
        query_ids[hit_indices // top_indices.shape[1]],
        scores[hit_indices],
    )
    order = np.lexsort((hit_vec_ids, -scores, hit_query_ids))
    order = order[hit_vec_ids[order] != hit_query_ids[order]]
    order = order[
        np.arange(len(order))
        - np.searchsorted(hit_query_ids[order], hit_query_ids[order])
        < k
    ]
    columns = [hit_query_ids[order], hit_vec_ids[order], scores[order]]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])

"""Per-shard HNSW graph (Malkov and Yashunin) for inner-product search.

Nodes are randomly ordered and each layer contains a prefix of them, so a layer is an adjacency
array with one row per node, padded with -1, and node 0 is the entry point. Searches run in batches
so that NumPy can vectorise them, and nodes are therefore inserted in batches too.
"""

from typing import NamedTuple

import numpy as np

BATCH_SIZE = 256

_NO_NODE = -1
_UPPER_LAYER_BEAM_WIDTH = 8
_EXPANSION_BATCH_SIZE = 8
_REVERSE_LINK_BATCH_SIZE = 8


class HnswGraph(NamedTuple):
    """Node vectors as float32 and one adjacency array per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def open_graph(vectors: np.ndarray, neighbours: np.ndarray, degree: int) -> HnswGraph:
    """Return a graph whose layers are views of the flat array from `build_neighbours`."""
    shapes = _layer_shapes(len(vectors), degree)
    flat_layers = np.split(
        neighbours, np.cumsum([num_nodes * width for num_nodes, width in shapes])
    )
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    return HnswGraph(
        scaled, [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]
    )


def build_neighbours(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build a graph over distinct, shuffled vectors and return its layers as one flat array.

    Each node has up to ``degree`` neighbours per layer, or twice as many in the bottom layer.
    """
    num_slots = sum(
        num_nodes * width for num_nodes, width in _layer_shapes(len(vectors), degree)
    )
    neighbours = np.full(num_slots, _NO_NODE, np.int32)
    graph = open_graph(vectors, neighbours, degree)
    num_inserted = 1
    for top_layer in reversed(graph.layers):
        while num_inserted < len(top_layer):
            end = min(2 * num_inserted, num_inserted + BATCH_SIZE, len(top_layer))
            _insert_nodes(graph, np.arange(num_inserted, end), degree, beam)
            num_inserted = end
    return neighbours


def search_graph(graph: HnswGraph, queries: np.ndarray, beam: int) -> np.ndarray:
    """Return the top ``beam`` nodes found for each query, unsorted and padded with -1."""
    scaled = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32)
    entry_points = np.zeros((len(queries), 1), np.int32)
    for layer in graph.layers[:0:-1]:
        entry_points = _search_layer(
            graph.vectors, layer, scaled, entry_points, _UPPER_LAYER_BEAM_WIDTH
        )
    return _search_layer(graph.vectors, graph.layers[0], scaled, entry_points, beam)


def _layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree)]
    while num_nodes := num_nodes // degree:
        shapes.append((num_nodes, degree))
    return shapes


def _insert_nodes(graph: HnswGraph, nodes: np.ndarray, degree: int, beam: int) -> None:
    """Insert a batch of consecutive nodes that share the same top layer."""
    batch_vectors = graph.vectors[nodes]
    # Nodes in this batch are not reachable by search yet, so compare them pairwise.
    pairwise_scores = np.where(
        np.eye(len(nodes), dtype=bool),
        -np.inf,
        np.einsum("ad,bd->ab", batch_vectors, batch_vectors),
    )
    batch_neighbours = nodes[
        _top_k_indices(pairwise_scores, min(degree, len(nodes) - 1))
    ]
    candidates = np.zeros((len(nodes), 1), np.int32)
    for layer in reversed(graph.layers):
        is_in_layer = nodes[0] < len(layer)
        candidates = _search_layer(
            graph.vectors,
            layer,
            batch_vectors,
            candidates,
            beam if is_in_layer else _UPPER_LAYER_BEAM_WIDTH,
        )
        if is_in_layer:
            neighbours = _select_neighbours(
                graph.vectors, nodes, np.hstack([candidates, batch_neighbours]), degree
            )
            layer[nodes, : neighbours.shape[1]] = neighbours
            _add_reverse_links(graph.vectors, layer, nodes, neighbours)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run beam search on one layer until each query's top ``beam`` nodes have all been expanded."""
    beam_nodes = np.full((len(queries), beam), _NO_NODE, np.int32)
    scores = np.full(beam_nodes.shape, -np.inf, np.float32)
    in_frontier = np.zeros(beam_nodes.shape, bool)
    is_visited = np.zeros((len(queries), len(layer) + 1), bool)
    is_visited[:, _NO_NODE] = True
    active = np.arange(len(queries))[:, None]
    candidates = entry_points
    while len(active):
        candidates = np.sort(candidates, axis=1)
        is_new = ~is_visited[active, candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        query_indices = np.broadcast_to(active, candidates.shape)[is_new]
        new_nodes = candidates[is_new]
        is_visited[query_indices, new_nodes] = True
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        new_scores[is_new] = np.einsum(
            "nd,nd->n", vectors.take(new_nodes, 0), queries.take(query_indices, 0)
        )

        rows = active[:, 0]
        top_indices = _top_k_indices(np.hstack([scores[rows], new_scores]), beam)
        updates = (np.where(is_new, candidates, _NO_NODE), new_scores, is_new)
        for state, update in zip((beam_nodes, scores, in_frontier), updates):
            state[rows] = np.take_along_axis(
                np.hstack([state[rows], update]), top_indices, axis=1
            )

        rows = rows[in_frontier[rows].any(axis=1)]
        active = rows[:, None]
        to_expand = _top_k_indices(
            np.where(in_frontier[rows], scores[rows], -np.inf),
            min(_EXPANSION_BATCH_SIZE, beam),
        )
        neighbours = np.where(
            in_frontier[active, to_expand, None],
            layer[beam_nodes[active, to_expand]],
            _NO_NODE,
        )
        candidates = neighbours.reshape(len(rows), to_expand.shape[1] * layer.shape[1])
        in_frontier[active, to_expand] = False
    return beam_nodes


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select up to ``max_neighbours`` neighbours for each node from its distinct candidates.

    To diversify the links, prefer candidates that are closer to the node than to any neighbour
    already selected. Fill the remaining slots with the nearest pruned candidates.
    """
    scores = np.einsum("ncd,nd->nc", vectors[candidates], vectors[nodes])
    scores[candidates == _NO_NODE] = -np.inf
    nearest_first = np.argsort(-scores, axis=1)
    candidates = np.take_along_axis(candidates, nearest_first, axis=1)
    scores = np.take_along_axis(scores, nearest_first, axis=1)
    candidate_vectors = vectors[candidates]
    dominates = np.triu(
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :], 1
    )
    is_pruned = candidates == _NO_NODE
    for rank in range(candidates.shape[1]):
        is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
    selected_indices = np.argsort(is_pruned, axis=1, kind="stable")[:, :max_neighbours]
    return np.take_along_axis(candidates, selected_indices, axis=1)


def _add_reverse_links(
    vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
) -> None:
    """Link neighbours back to the new nodes, pruning any adjacency lists that overflow."""
    sources = np.repeat(nodes, neighbours.shape[1])
    targets = neighbours.ravel()
    is_new_link = (targets != _NO_NODE) & ~(layer[targets] == sources[:, None]).any(
        axis=1
    )
    order = np.argsort(targets[is_new_link], kind="stable")
    sources = sources[is_new_link][order]
    targets = targets[is_new_link][order]
    max_neighbours = layer.shape[1]
    rank_in_target = np.arange(len(targets)) - np.searchsorted(targets, targets)
    batch_ids, slots = np.divmod(rank_in_target, _REVERSE_LINK_BATCH_SIZE)
    for batch_id in np.unique(batch_ids):
        batch_targets, rows = np.unique(
            targets[batch_ids == batch_id], return_inverse=True
        )
        new_links = np.full(
            (len(batch_targets), _REVERSE_LINK_BATCH_SIZE), _NO_NODE, np.int32
        )
        new_links[rows, slots[batch_ids == batch_id]] = sources[batch_ids == batch_id]
        candidates = -np.sort(-np.hstack([layer[batch_targets], new_links]), axis=1)
        has_overflow = candidates[:, max_neighbours] != _NO_NODE
        layer[batch_targets] = candidates[:, :max_neighbours]
        layer[batch_targets[has_overflow]] = _select_neighbours(
            vectors,
            batch_targets[has_overflow],
            candidates[has_overflow],
            max_neighbours,
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` highest scores in each row, unsorted."""
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]

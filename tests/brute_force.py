"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import numpy as np


def exact_pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank for (source, target, weight) edges by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, np.full(len(nodes), 1 - damping))
            / len(nodes),
        )
    )


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    """Return the probability that a positive example outscores a negative one; ties count half."""
    positive_scores = np.array([score for label, score in labeled_scores if label])
    negative_scores = np.array([score for label, score in labeled_scores if not label])
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2

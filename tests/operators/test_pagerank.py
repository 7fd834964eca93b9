import pytest

from onblock.operators.pagerank import weighted_pagerank
from tests.brute_force import exact_pagerank
from tests.helpers import collect_tuples
from tests.samples import table


def test_scores_are_within_tolerance_with_dangling_node_rank_sink_and_hub(spark):
    rank_sink = [(0, 1, 5), (1, 0, 1), (2, 0, 1)]
    path_to_dangling_node = [(node, node + 1, 1) for node in range(2, 12)]
    hub_edges = [
        edge for node in range(21, 60) for edge in ((node, 20, 1), (20, node, node))
    ]
    edges = [*rank_sink, *path_to_dangling_node, *hub_edges, (20, 2, 400)]

    scores_df = weighted_pagerank(
        table(spark, "source int, target int, weight bigint", edges)
    )

    actual = dict(collect_tuples(scores_df, "node", "score"))
    assert actual == pytest.approx(exact_pagerank(edges), rel=1e-3)
    assert sum(actual.values()) == pytest.approx(1)

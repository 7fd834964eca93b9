from random import Random

from onblock.operators.chains import resolve_roots
from tests.helpers import collect_tuples
from tests.samples import table


def walk_to_root(parents, start):
    node, hops = start, 0
    while node in parents and hops <= len(parents):
        node, hops = parents[node], hops + 1
    return (
        (start, None, None, None)
        if node in parents
        else (start, node, f"about {node}", hops)
    )


def test_resolved_roots_match_sequential_traversal(spark):
    rng = Random(1)
    long_chain = {node: node - 1 for node in range(1, 70)}
    cycle_with_tail = {100: 101, 101: 102, 102: 100, 103: 102, 104: 103, 105: 105}
    shared_parent = dict.fromkeys(range(200, 400), 40)
    random_graph = {node: rng.randrange(500, 620) for node in range(500, 600)}
    parents = {**long_chain, **cycle_with_tail, **shared_parent, **random_graph}
    edges = [(node, parent, f"about {parent}") for node, parent in parents.items()]

    roots_df = resolve_roots(
        table(spark, "node int, parent int, note string", edges),
        "node",
        "parent",
        ["note"],
    )

    assert collect_tuples(roots_df) == [
        walk_to_root(parents, node) for node in sorted(parents)
    ]

"""Test connected components against a pure-Python reference implementation."""

import random

from skymart.llm.components import connected_components
from tests.comparison import values
from tests.made_up import frame


def compute_expected_components(edges: list[tuple]) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def test_chains_stars_and_cycles_each_form_one_component(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(50), range(1, 51)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(999, leaf) for leaf in range(200, 300)],
        *[(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)],
    ]
    result_df = connected_components(
        frame(spark, "a int, b int", [*edges, *edges[:5], (7, None), (500, 500)])
    )
    assert values(result_df) == sorted(
        (node, root)
        for node, root in compute_expected_components(edges).items()
        if node != root
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(frame(spark, "a string, b string", [])).collect() == []

"""Test graph algorithms against pure Python reference implementations on small graphs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from songmart.operators.frames import create_literal_df
from songmart.operators.graphs import connected_components, subtree_totals, walk_scores
from songmart.storage.scratch import Scratch
from tests.support.shops import rows_of


def reference_component_roots(edges) -> list[tuple[int, int]]:
    """Return (node, root) for each non-root node, where root is its component's minimum id."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = list(pairwise(random.Random(1).sample(range(-60, 60), 120)))
    star = [(200, node) for node in range(150, 250)]
    edges = [*chain, *star, (301, 302), (302, 303), (303, 301), (302, 301), (400, 400)]
    with Scratch(spark) as scratch:
        actual = connected_components(
            create_literal_df(spark, edges, "a long, b long"), scratch
        )
        assert rows_of(actual) == reference_component_roots(edges)


@pytest.mark.parametrize(
    "parents",
    [
        {node: node + 1 if node < 32 else None for node in range(33)},
        {node: (node + 1) % 16 for node in range(16)},
        {0: 0, 1: 0, 2: 1, 3: 4, 4: 5, 5: 3, -6: 5, 7: -6, 8: None, 9: 8},
        {node: node - 1 if node else 10 for node in range(20)},
    ],
    ids=["chain", "ring", "mixed", "ring with a tail"],
)
def test_subtree_totals_count_each_node_once(spark, parents):
    expected = Counter()
    for start_node in parents:
        node, visited = start_node, set()
        while node is not None and node not in visited:
            visited.add(node)
            expected[node] += 2 ** abs(start_node)
            node = parents[node]
    rows = [(node, parent, 2 ** abs(node)) for node, parent in parents.items()]
    nodes = create_literal_df(spark, rows, "node long, parent long, value long")
    with Scratch(spark) as scratch:
        assert rows_of(subtree_totals(nodes, ["value"], scratch)) == sorted(
            expected.items()
        )


def test_random_walk_scores_match_power_iteration(spark):
    rng = random.Random(1)
    num_steps = 6
    restart_prob = 0.15
    edges = {(rng.randrange(12), rng.choice([0, rng.randrange(30)])) for _ in range(90)}
    degrees = Counter(item for _, item in edges)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(num_steps):
        contributions = defaultdict(list)
        for group, item in edges:
            contributions[group].append(scores[item] / degrees[item])
        scores = dict.fromkeys(degrees, restart_prob / len(degrees))
        for group, item in edges:
            scores[item] += (1 - restart_prob) * fmean(contributions[group])
    graph = create_literal_df(spark, edges, "group long, item long")
    with Scratch(spark) as scratch:
        rows = walk_scores(graph, num_steps, restart_prob, scratch).collect()
    assert {row.item: row.degree for row in rows} == degrees
    assert {row.item: row.score for row in rows} == pytest.approx(scores, rel=1e-12)

"""Tests for connected components with edges spread across partitions."""

import random
from itertools import pairwise

from shelfmark.llm.components import connected_components
from tests.comparing import assert_same_rows
from tests.llm.graphs import compute_degrees_and_components


def test_finds_components_in_chain_star_and_random_graphs(table, many_partitions):
    rng = random.Random(0)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *((200, leaf) for leaf in range(201, 300)),
        *((399, leaf) for leaf in range(300, 400)),
        *(rng.choices(range(400, 600), k=2) for _ in range(150)),
    ]
    edges_df = table(
        "node long, parent long", [(max(edge), min(edge)) for edge in edges * 2]
    )
    reference = compute_degrees_and_components(list(range(600)), edges)
    expected = [
        (node, root) for node, (_, root) in enumerate(reference) if root != node
    ]
    assert_same_rows(connected_components(edges_df), expected)

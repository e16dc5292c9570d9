"""Tests for connected components and PageRank against in-memory reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from lodesift.operators.graphs import label_components, pagerank
from tests import brute_force
from tests.helpers import collect_as_dict, rows, table


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(0).sample(range(150), 150)
    star_edges = [(300, leaf) for leaf in range(200, 260)]
    edges = [
        *pairwise(chain),
        *star_edges,
        (400, 400),
        (401, 402),
        (402, 401),
        (401, 402),
    ]
    nodes = sorted({node for edge in edges for node in edge} | {999})
    edges_df = table(spark, "a long, b long", edges)
    components_df = label_components(table(spark, "n long", zip(nodes)), edges_df)
    assert rows(components_df) == brute_force.connected_components(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    upper_triangle = np.triu(np.random.default_rng(0).integers(0, 4, (8, 8)), 1)
    weights = upper_triangle + upper_triangle.T
    scores = np.full(8, 1 / 8)
    for _ in range(7):
        scores = 0.15 / 8 + 0.85 * weights @ (scores / weights.sum(axis=0))
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    scores_df = pagerank(
        table(spark, "node long, other long, weight long", edges), iterations=7
    )
    assert collect_as_dict(scores_df, "node", "score") == pytest.approx(
        dict(enumerate(scores))
    )

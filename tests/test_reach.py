"""Tests for approximate reach with large k-hop neighbourhoods around a hub and with uniformly small ones."""

import pytest

from collabgraph.analytics.reach import approx_reach
from tests.brute_force import bfs_distances, build_adjacency
from tests.costs import TEAMS, run_with_stage_metric
from tests.helpers import assert_same_rows, make_graph, collect_rows


def test_hub_sketch_is_not_shuffled_once_per_coauthor(spark):
    network = make_graph(spark, [(0, leaf) for leaf in range(1, 2_001)]).network
    assert network.max_degree == 2_000
    sizes, n_shuffled = run_with_stage_metric(spark, lambda: approx_reach(network))
    assert all(
        row[2:] == pytest.approx((2_000, 2_000), rel=0.1) for row in collect_rows(sizes)
    )
    assert sizes.num_rows == 2_001 and n_shuffled < 4 * sizes.num_rows


def test_small_neighbourhoods_are_counted_exactly(spark):
    adjacency = build_adjacency(TEAMS)
    expected = [
        (vertex, len(neighbours), len(bfs_distances(adjacency, vertex, limit=2)) - 1)
        for vertex, neighbours in adjacency.items()
    ]
    assert_same_rows(
        approx_reach(make_graph(spark, TEAMS).network, depths=(2,)), expected
    )

"""Tests for the shuffle cost of PageRank iterations."""

from collabgraph.analytics.pagerank import compute_pagerank
from tests.costs import N_MEMBERS, TEAMS, run_with_stage_metric
from tests.helpers import make_graph


def test_tighter_tolerance_adds_less_than_one_shuffled_row_per_author(spark):
    network = make_graph(spark, TEAMS).network
    assert network.max_degree == 21
    (_, n_shuffled_loose), (_, n_shuffled_tight) = (
        run_with_stage_metric(spark, lambda: compute_pagerank(network, tolerance=tol))
        for tol in (0.9, 0.05)
    )
    assert 0 < n_shuffled_tight - n_shuffled_loose < N_MEMBERS

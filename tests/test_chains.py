"""Test minimum-cost paths when many searches pass through the same hub."""

from collabgraph.operators import partitioning
from collabgraph.operators.chains import MAX_EDGE_WEIGHT, find_min_cost_paths
from collabgraph.operators.network import Network
from tests.costs import run_with_stage_metric
from tests.helpers import assert_same_rows, make_df


def test_hub_candidate_paths_are_aggregated_across_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 100)
    star = Network(
        make_df(
            spark,
            [(0, leaf, leaf) for leaf in range(1, 101)],
            "u long, v long, weight long",
        )
    )
    search_rows = [(leaf, leaf + 10, 4) for leaf in range(1, 11)]
    searches = make_df(spark, search_rows, "source long, target long, depth_max long")
    paths, n_tasks = run_with_stage_metric(
        spark,
        lambda: find_min_cost_paths(star, searches, MAX_EDGE_WEIGHT),
        "numTasks",
        max,
    )
    assert_same_rows(paths, [(*search, search[1], 2) for search in search_rows])
    assert n_tasks >= 20

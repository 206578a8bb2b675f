"""Tests for shortest paths: single-pair queries, tie-breaking, and random graphs checked against brute force."""

from itertools import pairwise, product

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from collabgraph import (
    Graph,
    UnknownAuthorError,
    distance,
    distances_by_id,
    evidence,
    scratch,
)
from collabgraph.operators import network, steering, two_sided
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, make_graph

REQUEST_SCHEMA = "source_id long, target_id long, depth_max int"


def assert_all_pairs_match_brute_force(spark, edges, limits):
    neighbours = brute_force.build_adjacency(edges)
    ids = sorted({vertex for edge in edges for vertex in edge})
    requests = list(product(ids, ids, limits))
    with make_graph(spark, edges) as graph:
        result = distances_by_id(graph, make_df(spark, requests, REQUEST_SCHEMA))
    trees = {
        source: brute_force.lexicographic_shortest_paths(neighbours, source)
        for source in ids
    }
    assert_same_rows(
        result,
        [
            (*request, *brute_force.answer(trees[request[0]], *request[1:]))
            for request in requests
        ],
    )


@pytest.mark.parametrize(
    "source, target, depth, expected",
    [
        ("Ann", "Di", None, ("found", 2, [0, 1, 3])),
        ("Ann", "Di", 1, ("depth_limit", None, None)),
        ("Hal", "Ann", None, ("unreachable", None, None)),
        ("Cy", "Cy", 0, ("found", 0, [2])),
        (14, 5, None, ("found", 4, [14, 1, 0, 9, 5])),
    ],
)
def test_single_pair_distance(handmade, source, target, depth, expected):
    assert_same_rows(
        distance(handmade.graph(), source, target, depth).select(
            "status", "distance", "path"
        ),
        [expected],
    )


@pytest.mark.parametrize(
    "source, target, named",
    [("Ann", "Zed", "'Zed'"), ("ANN", "Bo", "'ANN'"), (0, 404, "404")],
)
def test_error_message_identifies_unknown_author(handmade, source, target, named):
    with pytest.raises(UnknownAuthorError, match=named):
        distance(handmade.graph(), source, target)


def test_evidence_preserves_author_order_and_duplicates_after_repartition(handmade):
    expected = [
        (1, "Di", "Bo", "LSTM forecasts", "p2v9"),
        (2, "Ann", "Bo", "Graph models", "p0v1"),
        (2, "Ann", "Bo", "Graph models", "p0v1"),
        (2, "Bo", "Ann", "Sparse graph tests", "p1v1"),
    ]
    assert_same_rows(
        evidence(
            Graph(handmade.authors(), handmade.collabs().repartition(5)), "Di", "Ann"
        ),
        expected,
    )


def test_ties_break_by_lexicographic_path_not_smallest_parent(spark):
    edges = [*pairwise([5, 9, 30, 40, 6]), *pairwise([5, 10, 2, 1, 6])]
    assert distance(make_graph(spark, edges), 5, 6).first().path == [5, 9, 30, 40, 6]


def test_supports_deep_searches_that_finish_at_successive_depths(spark):
    requests = [(0, target, 2**31 - 1) for target in range(41)]
    result = distances_by_id(
        make_graph(spark, pairwise(range(41))), make_df(spark, requests, REQUEST_SCHEMA)
    )
    assert_same_rows(
        result.select("target_id", "path"),
        [(target, list(range(target + 1))) for target in range(41)],
    )


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(-2, 11), st.integers(-2, 11)),
        min_size=12,
        max_size=20,
        unique=True,
    )
)
@example([*pairwise([0, 1, 2, 3, 4, 5, 6, 0]), (7, 7), (8, 9)])
def test_all_pairs_in_random_graph_match_brute_force(spark, edges):
    assert_all_pairs_match_brute_force(spark, edges, limits=range(5))


@pytest.mark.parametrize("tracked", [0, 10_000])
def test_results_match_brute_force_without_broadcast(spark, monkeypatch, tracked):
    monkeypatch.setattr(two_sided, "TRACKED_SEARCHES", tracked)
    monkeypatch.setattr(steering, "FREE_MESSAGES", 500)
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(network, "FEW_MESSAGES", -1)
    monkeypatch.setattr(network, "MAX_PARTITION_ROWS", 8)
    assert_all_pairs_match_brute_force(
        spark,
        [*pairwise(range(6)), *((2, leaf) for leaf in range(4, 12)), (20, 21)],
        limits=[1, 4],
    )


@pytest.mark.parametrize(
    "source_of, length", [(lambda n: 0, 2), (lambda n: 5000 + n % 500 + 1, 4)]
)
@pytest.mark.parametrize("tracked", [0, 10_000])
def test_hub_is_not_expanded_once_per_request(
    spark, monkeypatch, source_of, length, tracked
):
    monkeypatch.setattr(two_sided, "TRACKED_SEARCHES", tracked)
    edges = [
        *((0, leaf) for leaf in range(1, 2001)),
        *((leaf, 5000 + leaf) for leaf in range(1, 501)),
    ]
    requests = [(source_of(i), 5000 + i, 10) for i in range(1, 501)]
    requests_df = make_df(spark, requests, "source long, target long, depth_max int")
    search = two_sided.BidirectionalSearch(
        make_graph(spark, edges).network, requests_df
    )
    assert_same_rows(search.distances(), [(*request, length) for request in requests])
    assert max(level.count() for level in search.balls.levels) <= 2_500

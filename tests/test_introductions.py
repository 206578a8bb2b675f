"""Test that coauthor suggestions on graphs with large cliques are exact and avoid cost cubic in clique size."""

import random
from collections import Counter
from itertools import combinations

import pytest

from collabgraph.analytics.suggestions import suggest_coauthors
from collabgraph.operators import introductions, partitioning
from collabgraph.operators.circles import NeighbourhoodIndex
from tests.brute_force import build_adjacency
from tests.costs import run_with_stage_metric, run_with_shuffle_bytes
from tests.helpers import assert_same_rows, make_df, make_graph


def test_shuffle_bytes_scale_linearly_with_clique_edges(spark, settings):
    def measure_bytes_per_edge(clique_size: int) -> float:
        clique = random.Random(0).sample(range(2**62), clique_size)
        edges = [*combinations(clique, 2), (clique[0], -1)]
        index = NeighbourhoodIndex(make_graph(spark, edges).network, max_size=1_000)
        suggestions, n_bytes = run_with_stage_metric(
            spark, lambda: suggest_coauthors(index), "shuffleWriteBytes"
        )
        assert suggestions.num_rows == clique_size - 1 + 5
        return n_bytes / len(edges)

    # With few partitions, shuffle compression would mask the cost of duplicated neighbour lists.
    settings({"spark.sql.shuffle.partitions": "200"})
    assert measure_bytes_per_edge(400) < 1.25 * measure_bytes_per_edge(100)


def test_suggestions_are_exact_with_overlapping_cliques_hub_and_appeal_scores(spark):
    rng = random.Random(1)
    edges = [*combinations(range(90), 2), *combinations(range(80, 160), 2)]
    edges += [tuple(rng.sample(range(260), 2)) for _ in range(150)]
    edges += [(999, leaf) for leaf in range(40, 260)]
    adjacency, expected = build_adjacency(edges), []
    appeal_scores = {
        vertex: rng.randrange(8) / 4 for vertex in adjacency if vertex % 11
    }
    for vertex, neighbours in adjacency.items():
        shared_counts = Counter(
            candidate
            for neighbour in neighbours
            for candidate in adjacency[neighbour] - neighbours - {vertex}
        )
        top_candidates = sorted(
            (-shared_counts[candidate] - appeal_scores[candidate], candidate)
            for candidate in shared_counts.keys() & appeal_scores.keys()
        )[:5]
        expected += [
            (vertex, candidate, shared_counts[candidate], -neg_score, rank)
            for rank, (neg_score, candidate) in enumerate(top_candidates, 1)
        ]
    index = NeighbourhoodIndex(make_graph(spark, edges).network, max_size=200)
    appeal_df = make_df(
        spark, list(appeal_scores.items()), "candidate long, appeal double"
    )
    assert_same_rows(suggest_coauthors(index, appeal=appeal_df), expected)


def test_candidates_from_large_neighbourhood_are_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 15_000)
    leaves = random.Random(2).sample(range(2**62), 1_500)
    index = NeighbourhoodIndex(
        make_graph(spark, [(-1, leaf) for leaf in leaves]).network, max_size=len(leaves)
    )
    suggestions, shuffle_bytes = run_with_shuffle_bytes(
        spark, lambda: suggest_coauthors(index)
    )
    assert suggestions.num_rows == 5 * len(leaves)
    assert max(shuffle_bytes) < sum(shuffle_bytes) / 3


@pytest.mark.parametrize("piece_names", [1, 20])
def test_chunked_neighbourhoods_give_exact_suggestions_with_nulls_self_loops_and_duplicates(
    spark, monkeypatch, piece_names
):
    monkeypatch.setattr(introductions, "PIECE_NAMES", piece_names)
    rng = random.Random(3)
    edges = [
        *combinations(range(15), 2),
        *(tuple(rng.sample(range(60), 2)) for _ in range(80)),
    ]
    edges += [(99, leaf) for leaf in range(10, 50)]
    adjacency, expected = build_adjacency(edges), []
    for vertex, neighbours in adjacency.items():
        shared_counts = Counter(
            candidate
            for neighbour in neighbours
            for candidate in adjacency[neighbour] - neighbours - {vertex}
        )
        top_candidates = sorted(
            shared_counts, key=lambda candidate: (-shared_counts[candidate], candidate)
        )[:5]
        expected += [
            (vertex, candidate, shared_counts[candidate], rank)
            for rank, candidate in enumerate(top_candidates, 1)
        ]
    dirty_edges = [
        (None, 1),
        (2, None),
        (None, None),
        (3, 3),
        (70, 70),
        *edges[::3],
        *(pair[::-1] for pair in edges[::4]),
    ]
    index = NeighbourhoodIndex(
        make_graph(spark, edges + dirty_edges).network, max_size=30
    )
    assert_same_rows(suggest_coauthors(index).drop("score"), expected)

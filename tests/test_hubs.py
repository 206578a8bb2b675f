"""Test that results remain exact on graphs with hubs, long paths and other pathological topologies."""

import random
import uuid
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from collabgraph.analytics import suggestions
from collabgraph.analytics.components import find_graph_components
from collabgraph.analytics.similarity import similar_authors
from collabgraph.analytics.suggestions import suggest_coauthors
from collabgraph.operators import network
from collabgraph.operators.circles import NeighbourhoodIndex
from collabgraph.operators.nearby import short_distances
from tests.brute_force import bfs_distances, build_adjacency
from tests.helpers import assert_same_rows, make_df, make_graph

_RNG = random.Random(7)
EDGES = [
    *((hub, leaf) for hub in (3, 17, 40) for leaf in _RNG.sample(range(70), 25)),
    *((hub, leaf) for hub in (90, 91, 92) for leaf in range(60, 85)),
    *(tuple(_RNG.sample(range(60), 2)) for _ in range(50)),
    *combinations(range(100, 111), 2),
    *pairwise([5, 120, 121, 122, 123, 100]),
]
NEIGHBOURS = build_adjacency(EDGES)
PAIRS = list(combinations(sorted(NEIGHBOURS), 2))


@pytest.fixture(scope="module", params=[3, 12], ids=["many hubs", "few hubs"])
def circles(spark, request):
    with make_graph(spark, EDGES) as graph:
        yield NeighbourhoodIndex(graph.network, max_size=request.param)


@pytest.mark.parametrize("short_signature", [1, suggestions.SHORT_SIGNATURE])
def test_suggestions_count_hubs_as_common_neighbours(
    circles, monkeypatch, short_signature
):
    monkeypatch.setattr(suggestions, "SHORT_SIGNATURE", short_signature)
    expected = []
    for vertex, neighbours in NEIGHBOURS.items():
        shared_counts = Counter(
            candidate
            for neighbour in neighbours
            for candidate in NEIGHBOURS[neighbour] - neighbours - {vertex}
        )
        top_candidates = sorted(
            shared_counts, key=lambda candidate: (-shared_counts[candidate], candidate)
        )[:5]
        expected += [
            (vertex, rank, candidate, shared_counts[candidate])
            for rank, candidate in enumerate(top_candidates, 1)
        ]
    assert_same_rows(
        suggest_coauthors(circles).select("id", "place", "candidate", "shared"),
        expected,
    )


def test_similar_authors_include_hubs_and_authors_with_only_hub_neighbours(circles):
    jaccard_scores = (
        (a, b, len(NEIGHBOURS[a] & NEIGHBOURS[b]) / len(NEIGHBOURS[a] | NEIGHBOURS[b]))
        for a, b in PAIRS
    )
    expected = [
        row
        for row in jaccard_scores
        if row[2] >= 0.6 and min(len(NEIGHBOURS[vertex]) for vertex in row[:2]) >= 3
    ]
    assert_same_rows(similar_authors(circles, min_jaccard=0.6), expected)


def test_short_distances_include_paths_through_hubs(spark, circles):
    distances = {
        vertex: bfs_distances(NEIGHBOURS, vertex, limit=3) for vertex in NEIGHBOURS
    }
    actual = short_distances(circles, make_df(spark, PAIRS, "id_1 long, id_2 long"))
    assert_same_rows(
        actual, [(a, b, distances[a][b]) for a, b in PAIRS if b in distances[a]]
    )


def count_shuffled_rows(spark, job) -> int:
    """Run `job` and return the total number of shuffle records written across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    job().write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    )


@pytest.mark.parametrize("operator", [suggest_coauthors, similar_authors])
def test_shuffled_rows_scale_linearly_with_hub_edges(spark, operator):
    def measure_shuffled_rows(n_vertices: int) -> int:
        edges = [
            (hub, leaf)
            for leaf in range(30, n_vertices)
            for hub in random.Random(leaf).sample(range(30), 4)
        ]
        return count_shuffled_rows(
            spark,
            lambda: operator(
                NeighbourhoodIndex(make_graph(spark, edges).network, max_size=50)
            ),
        )

    assert measure_shuffled_rows(4_000) < 2.4 * measure_shuffled_rows(2_000)


def test_long_path_with_ascending_ids_is_one_component(spark):
    assert_same_rows(
        find_graph_components(make_graph(spark, pairwise(range(400)))),
        [(vertex, 0, 400) for vertex in range(400)],
    )


def test_hub_edges_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(network, "MAX_PARTITION_ROWS", 1_000)
    with make_graph(spark, [(0, leaf) for leaf in range(1, 4_001)]).network as star:
        partition_sizes = [
            size
            for _, size in star.send(spark.range(1))
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_500

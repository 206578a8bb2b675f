"""Tests for joining author names onto edges when the authors table is too large to broadcast."""

import random
from itertools import combinations

from collabgraph import Graph, schemas
from collabgraph.operators import lookup
from collabgraph.operators.lookup import named_edges
from collabgraph.scratch import BROADCAST_ROWS
from tests.costs import run_with_stage_metric
from tests.helpers import assert_same_rows, make_df, collect_rows


def test_titles_are_shuffled_per_paper_without_dropping_or_duplicating_edges(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = [(*pair, "large", "A title") for pair in combinations(range(100), 2)]
    edges += [
        (1, 1, "odd", None),
        (1, -5, "odd", None),
        (1, -5, "odd", None),
        (1, 2, "odd", ""),
        (-1, -2, None, None),
    ]
    random.Random(0).shuffle(edges)
    authors = spark.range(BROADCAST_ROWS + 1).selectExpr("id", "string(id) AS name")
    graph = Graph(authors, make_df(spark, edges, schemas.COLLABS))
    result, n_shuffled = run_with_stage_metric(spark, lambda: named_edges(graph))
    assert_same_rows(
        result,
        [
            (*edge, *(str(vertex) if vertex >= 0 else None for vertex in edge[:2]))
            for edge in edges
        ],
    )
    assert n_shuffled - authors.count() < len(edges) / 2


def test_name_lookup_avoids_shuffling_one_row_per_small_paper(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    collabs = spark.range(25_000, numPartitions=1).selectExpr(
        "id % 20 AS src",
        "id % 21 AS dest",
        "string(id div 2) AS paper_id",
        "md5(paper_id) AS title",
    )
    graph = Graph(spark.range(21).selectExpr("id", "string(id) AS name"), collabs)
    result, n_shuffled = run_with_stage_metric(spark, lambda: named_edges(graph))
    assert_same_rows(
        result, [(*edge, *map(str, edge[:2])) for edge in collect_rows(collabs)]
    )
    assert n_shuffled < 1_000


def test_batched_edges_resolve_names_within_their_own_harvest(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    authors = [
        (1, 0, "Al"),
        (1, 1, "Bo"),
        (2, 0, "Cy"),
        (None, 0, "Di"),
        (1, None, "Ed"),
    ]
    edges = [
        (1, 0, 1, "Al", "Bo"),
        (2, 0, 1, "Cy", None),
        (None, 0, 0, None, None),
        (1, None, 0, None, "Al"),
    ] * 2
    graph = Graph(
        make_df(spark, authors, "harvest_id long, id long, name string"),
        make_df(
            spark,
            [(*edge[:3], "p") for edge in edges],
            "harvest_id long, src long, dest long, paper_id string",
        ),
    )
    assert_same_rows(named_edges(graph).drop("paper_id"), edges)

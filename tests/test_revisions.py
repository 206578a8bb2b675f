"""Tests for applying revisions to a stored graph: rows scanned, edge cases, and the non-broadcast author lookup."""

from collabgraph import Graph, schemas
from collabgraph.jobs.updates import apply_revisions
from collabgraph.operators import lookup
from collabgraph.plans.building import collabs_apply_revisions
from collabgraph.sources.graph_store import GraphStore
from tests.costs import run_with_stage_metric
from tests.helpers import assert_same_rows, make_df, collect_rows


def create_graph_store(spark, path, authors, collabs) -> GraphStore:
    graph = Graph(
        make_df(spark, authors, schemas.AUTHORS),
        make_df(spark, collabs, schemas.COLLABS),
    )
    return GraphStore.create(graph, str(path))


def make_papers_df(spark, *papers):
    rows = [
        (seq, paper_id, None, None, None, names, None)
        for seq, (paper_id, names) in enumerate(papers)
    ]
    return make_df(spark, rows, schemas.PAPERS)


def test_revised_edges_are_identical_without_broadcast_lookup(
    spark, handmade, monkeypatch
):
    expected = collect_rows(collabs_apply_revisions(spark, handmade.folder))
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    assert_same_rows(collabs_apply_revisions(spark, handmade.folder), expected)


def test_apply_revisions_scans_stored_edges_once(spark, tmp_path):
    edges = [(0, 1, f"{i}v1", None) for i in range(5_000)]
    store = create_graph_store(spark, tmp_path, [(0, "A"), (1, "B")], edges)
    papers = make_papers_df(spark, ("7v2", ["A", "C"]))
    authors, n_read = run_with_stage_metric(
        spark, lambda: apply_revisions(store, papers).authors, "inputRecords"
    )
    assert_same_rows(authors, [(0, "A"), (1, "B"), (2, "C")])
    assert len(edges) <= n_read < 1.1 * len(edges)


def test_apply_revisions_handles_dirty_rows_and_assigns_ids_above_orphan_ids(
    spark, tmp_path
):
    # Synthetic test data. Author ID 90 appears only in an edge that no revision affects.
    authors = [(0, "A"), (1, "B"), (2, "B"), (3, None)]
    unchanged_edges = [
        (None, 90, "kept", None),
        (None, None, "bare", None),
        (0, 1, None, None),
        *2 * [(0, 1, "newv3", None)],
    ]
    superseded_edges = [
        (0, 1, "pv9", None),
        (0, 1, "p", None),
        (0, 1, "solev1", None),
        (0, 1, "tiev01", None),
    ]
    store = create_graph_store(
        spark, tmp_path, authors, unchanged_edges + superseded_edges
    )
    papers = make_papers_df(
        spark,
        ("pv10", ["B", None, "C"]),
        ("pv10", ["A", "D"]),
        ("newv2", ["A", "E"]),
        ("bare", ["A", "F"]),
        (None, ["A", "G"]),
        ("solev2", None),
        ("tiev1", ["H", "A"]),
    )
    for _ in range(2):
        revised = apply_revisions(store, papers)
        assert_same_rows(revised.authors, [*authors, (91, "C"), (92, "H")])
        assert_same_rows(
            revised.collabs,
            [*unchanged_edges, (1, 91, "pv10", None), (92, 0, "tiev1", None)],
        )

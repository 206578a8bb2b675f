"""Tests for batch job output, including idempotent reruns and recovery from partial failures."""

from itertools import combinations

import pytest
from pyspark.sql.functions import desc, lit

from collabgraph import (
    Graph,
    distance,
    evidence,
    in_category,
    schemas,
    title_has,
    unique_papers,
)
from collabgraph.cli import main
from collabgraph.jobs import builds, intake, updates
from collabgraph.jobs.harvest_distances import harvest_distances
from collabgraph.learning.namesakes import build_person_graph, disambiguate_authors
from collabgraph.sources.graph_store import (
    GraphStore,
    load_graph,
    load_harvest_graph,
    save_graph,
)
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, collect_rows, fail_writes_to
from tests.samples import BIG_ID, TABLES, utc_datetime


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "out")


def test_quarantine_preserves_every_page_and_body(handmade, root):
    accepted, rejected = intake.quarantine_pages(handmade.feed_pages(), root)
    assert_same_rows(accepted.union(rejected.drop("reason")), TABLES["feed_pages"])


def test_strict_mode_reports_rejected_page_and_writes_nothing(handmade, tmp_path, root):
    with pytest.raises(
        intake.UnreadablePageError, match="Page 4 of harvest 1 is unreadable: malformed"
    ):
        builds.build_harvest_graphs(
            handmade.feed_pages(), handmade.harvests(), root, strict=True
        )
    assert not any(tmp_path.iterdir())


def test_accepted_papers_are_deduplicated_and_normalized(spark, handmade, root):
    intake.validate_papers(handmade.papers(), root)
    expected = [
        (p.paper_id, p.names, p.categories or [])
        for p in brute_force.ReferenceData(handmade.folder).catalogue
    ]
    assert_same_rows(
        spark.read.parquet(f"{root}/accepted_papers").select(
            "paper_id", "authors", "categories"
        ),
        expected,
    )
    rejected = spark.read.parquet(f"{root}/rejected_papers").select(
        "paper_id", "problems"
    )
    assert_same_rows(
        rejected,
        [(None, ["no_paper_id", "repeated_row"]), ("p0v1", ["repeated_paper_id"])],
    )


def test_each_harvest_loads_as_separate_graph_and_rerun_overwrites(
    spark, handmade, root
):
    data = brute_force.ReferenceData(handmade.folder)
    builds.build_harvest_graphs(
        handmade.feed_pages(),
        handmade.harvests().withColumn("requested", lit(-1)),
        root,
    )
    builds.build_harvest_graphs(handmade.feed_pages(), handmade.harvests(), root)
    for harvest in data.harvests:
        papers = brute_force.papers_of_harvest(data, harvest)
        ids, graph = brute_force.assign_author_ids(papers), load_harvest_graph(
            spark, root, harvest.harvest_id
        )
        assert_same_rows(
            graph.authors, [(author_id, name) for name, author_id in ids.items()]
        )
        edges = [
            (ids[a], ids[b], paper.paper_id, paper.title)
            for paper in papers
            for a, b in combinations(paper.names, 2)
        ]
        assert_same_rows(graph.collabs, edges)


@pytest.mark.parametrize("as_text", [True, False])
def test_search_graph_respects_max_papers_and_reports_counts(
    spark, handmade, root, as_text
):
    search = (
        "ti:graph+ANDNOT+cat:stat.TH"
        if as_text
        else title_has("graph") & ~in_category("stat.TH")
    )
    build = builds.build_search_graph(handmade.papers(), search, root, max_papers=2)
    assert collect_rows(build.report) == [(2, 5, 7)]
    assert_same_rows(
        load_graph(spark, root).authors, enumerate(["Bo", "Ann", "ann", "", "Di"])
    )


def test_exported_neighbourhood_preserves_author_ids(spark, handmade, root):
    builds.export_neighbourhood(
        handmade.graph(), make_df(spark, [(20,), (6,)], "id long"), root
    )
    graph = load_graph(spark, root)
    assert_same_rows(
        graph.authors, [(6, "Gus"), (20, "K4"), (21, "K3"), (BIG_ID, "K2")]
    )
    assert_same_rows(graph.collabs.select("src", "dest"), [(BIG_ID, 21), (21, 20)])


def test_merge_case_variants_preserves_all_edges(spark, handmade, root):
    updates.merge_case_variants(handmade.graph(), root)
    merged, id_map = load_graph(spark, root), {9: 0}
    assert_same_rows(
        merged.authors,
        [author for author in TABLES["authors"] if author[0] not in id_map],
    )
    assert_same_rows(
        merged.collabs,
        [
            (id_map.get(a, a), id_map.get(b, b), *paper)
            for a, b, *paper in TABLES["collabs"]
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{root}/id_mapping")
        .where("id != merged_id")
        .select("id", "merged_id"),
        id_map.items(),
    )


def test_upsert_is_atomic_and_idempotent(handmade, root, monkeypatch):
    catalogue = updates.create_catalogue(handmade.papers(), root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_writes_to(patch, root)
        updates.upsert_papers(catalogue, handmade.feed_pages())
    assert_same_rows(catalogue.read(), collect_rows(unique_papers(handmade.papers())))
    merged = collect_rows(
        updates.upsert_papers(catalogue, handmade.feed_pages()).select(
            *schemas.PAPERS.names
        )
    )
    assert len({seq for seq, *_ in merged} - {None}) == len(merged)
    updates.upsert_papers(catalogue, handmade.feed_pages())
    assert_same_rows(catalogue.read(), merged)


def test_extend_authors_is_idempotent(handmade, root):
    authors = GraphStore.create(handmade.graph(), root).authors
    extended = collect_rows(updates.extend_authors(authors, handmade.papers()))
    assert_same_rows(
        updates.extend_authors(authors, handmade.papers()),
        [(*row[:2], False) for row in extended],
    )


@pytest.mark.parametrize("update", [updates.append_papers, updates.apply_revisions])
def test_graph_update_recovers_from_failure_between_writes_and_is_idempotent(
    handmade, root, monkeypatch, update
):
    baseline, store = (
        GraphStore.create(handmade.graph(), f"{root}/{name}") for name in "ab"
    )
    update(baseline, handmade.papers())
    authors = collect_rows(baseline.load().authors)
    collabs = collect_rows(baseline.load().collabs)
    assert set(TABLES["authors"]) < set(authors) and len(dict(authors)) == len(authors)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_writes_to(patch, "collabs")
        update(store, handmade.papers())
    assert_same_rows(store.load().collabs, TABLES["collabs"])
    for _ in range(2):
        update(store, handmade.papers())
        assert_same_rows(store.load().authors, authors)
        assert_same_rows(store.load().collabs, collabs)


def test_same_name_authors_are_split_unless_they_share_coauthors_or_recent_category(
    spark,
):
    records = [
        ("statistician", 2010, ["Lee", "Ann"], "stat.ML"),
        ("statistician", 2023, ["Ann", "Lee"], "math.ST"),
        ("statistician", 2013, ["Lee"], "stat.ML"),
        ("physicist", 2011, ["Bo", "Lee"], "phys.SK"),
        ("physicist", 2012, ["Cy", "Lee"], "phys.SK"),
        ("student", 2024, ["Lee", "Di"], "phys.SK"),
    ]
    papers = [
        (
            seq,
            f"{person} {seq}",
            None,
            None,
            utc_datetime(year, 6, 1),
            names,
            [category],
        )
        for seq, (person, year, names, category) in enumerate(records)
    ]
    papers = make_df(spark, papers, schemas.PAPERS)
    persons = disambiguate_authors(papers)
    lee_rows = persons.where("name = 'Lee'").collect()
    assert len({(row.paper_id.split()[0], row.person_id) for row in lee_rows}) == 3
    assert {row.n_persons for row in lee_rows} == {3}
    graph = build_person_graph(papers, persons)
    assert [
        distance(graph, "Bo", target).first().status for target in ("Cy", "Ann")
    ] == ["found", "unreachable"]


def test_cli_builds_graph_and_queries_distance(handmade, root, capsys, settings):
    settings({"spark.sql.session.timeZone": "UTC"})
    main(
        [
            "build",
            f"{handmade.folder}/papers.parquet",
            root,
            "--search",
            "cat:stat.TH+OR+cat:stat.ML",
        ]
    )
    main(["distance", root, "Ann", "Di"])
    assert "LSTM forecasts" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="Flo"):
        main(["distance", root, "Ann", "Flo"])


def test_cli_prints_or_writes_all_evidence(spark, root, capsys, settings):
    settings({"spark.sql.session.timeZone": "UTC"})
    collabs = make_df(
        spark, [(0, 1, f"p{i}", "Joint work") for i in range(1_200)], schemas.COLLABS
    )
    save_graph(
        Graph(make_df(spark, [(0, "Ann"), (1, "Bo")], schemas.AUTHORS), collabs), root
    )
    main(["distance", root, "Ann", "Bo"])
    assert capsys.readouterr().out.count("Joint work") == 1_200
    main(["distance", root, "1", "0", "--ids", "--output", f"{root}/answer"])
    assert spark.read.parquet(f"{root}/answer/evidence").count() == 1_200
    assert_same_rows(
        spark.read.parquet(f"{root}/answer/chain"), [(0, 1, "Bo"), (1, 0, "Ann")]
    )


def test_harvest_distances_evidence_matches_single_harvest_query(
    spark, handmade, root, capsys, settings
):
    settings({"spark.sql.session.timeZone": "UTC"})
    output = harvest_distances(
        handmade.feed_pages(), handmade.harvests(), handmade.name_requests(), root
    )
    longest = output.answers.orderBy(
        desc("distance"), "harvest_id", "request_id"
    ).first()
    actual = output.evidence.where(
        f"harvest_id = {longest.harvest_id} AND request_id = {longest.request_id}"
    )
    graph = load_harvest_graph(spark, root, longest.harvest_id)
    expected = collect_rows(evidence(graph, longest.chain[0], longest.chain[-1]))
    assert expected
    assert_same_rows(actual.drop("harvest_id", "request_id"), expected)
    main(
        [
            "distance",
            root,
            longest.chain[0],
            longest.chain[-1],
            "--harvest",
            str(longest.harvest_id),
        ]
    )
    assert f"found\t{longest.distance}\t{longest.path}" in capsys.readouterr().out

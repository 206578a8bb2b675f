"""Tests that streaming output after restarts, crashes and batch replays matches an uninterrupted run."""

import pytest
from pyspark.errors import StreamingQueryException

from collabgraph import load_graph, schemas
from collabgraph.plans import streams
from collabgraph.streaming.distances import CollaborationNumbers, DistanceAnswers
from collabgraph.streaming.ingest import GraphIngest
from collabgraph.streaming.monitors import (
    CategoryMonths,
    HarvestStatus,
    PairHistory,
    SearchAlerts,
)
from collabgraph.streaming.replay import read_parquet_stream
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, fail_writes_to
from tests.samples import TABLES, make_entry_xml, make_feed_xml, write_rows


class StreamingJobHarness:
    """Writes Parquet files to an input directory and runs streaming jobs against it."""

    def __init__(self, base_dir, table: str):
        self.folder = base_dir / "inbox"
        self.schema = getattr(schemas, table.upper())
        self.root = str(base_dir / "out")
        self.folder.mkdir()

    def deliver(self, rows) -> None:
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.schema,
            rows,
        )

    def run(self, job) -> None:
        job.start(
            read_parquet_stream(job.spark, str(self.folder), self.schema)
        ).awaitTermination()

    def crash_after_storing(self, job) -> None:
        """Fail the job after a micro-batch is written but before Spark commits it, so the next run replays it."""
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise InterruptedError

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            self.run(job)


def make_sql_runner(sql: str):
    return lambda reference_data: collect_rows(reference_data.sql(sql))


JOBS = {
    "status": (
        "feed_pages",
        lambda t, root: HarvestStatus(t.spark, root),
        brute_force.stream_harvest_progress,
    ),
    "pairs": (
        "papers",
        lambda t, root: PairHistory(t.spark, root),
        make_sql_runner(streams.STREAM_PAIR_HISTORY_SQL),
    ),
    "months": (
        "papers",
        lambda t, root: CategoryMonths(t.spark, root),
        make_sql_runner(streams.STREAM_CATEGORY_MONTHS_SQL),
    ),
    "alerts": (
        "papers",
        lambda t, root: SearchAlerts(t.searches(), root),
        brute_force.stream_search_alerts,
    ),
    "numbers": (
        "collabs",
        lambda t, root: CollaborationNumbers(t.authors(), "Tavrel Oskunde", root),
        make_sql_runner(streams.STREAM_COLLABORATION_NUMBER_SQL),
    ),
}


@pytest.mark.parametrize("table, make_job, expected", JOBS.values(), ids=JOBS)
def test_replayed_batch_and_late_rows_are_counted_exactly_once(
    handmade, tmp_path, table, make_job, expected
):
    harness = StreamingJobHarness(tmp_path, table)
    rows = TABLES[table]
    harness.deliver(rows[::2])
    harness.crash_after_storing(make_job(handmade, harness.root))
    harness.deliver(rows[1::2] if table == "feed_pages" else rows)
    job = make_job(handmade, harness.root)
    job.compact_every = 1
    harness.run(job)
    assert_same_rows(job.result(), expected(brute_force.ReferenceData(handmade.folder)))


def test_distance_requests_are_answered_exactly_once(handmade, tmp_path):
    harness = StreamingJobHarness(tmp_path, "name_requests")
    harness.deliver([(1, "Ann", "Di", 2), (2, "Zed", "Ann", None)])
    harness.crash_after_storing(DistanceAnswers(handmade.graph(), harness.root))
    harness.deliver([(1, "Ann", "Di", 2), (3, "Gus", "Ann", 1), (3, "Gus", "Ann", 1)])
    job = DistanceAnswers(handmade.graph(), harness.root)
    harness.run(job)
    assert_same_rows(
        job.result(),
        [(1, "found", 2), (2, "unknown_author", None), (3, "unreachable", None)],
    )


def test_ingest_streams_page_files_from_directory(spark, tmp_path):
    input_dir = tmp_path / "pages"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "page-9.xml").touch()
    for page_id, author_names in [(2, ["Bo", "Ann"]), (1, ["Cy", "Ann"])]:
        (input_dir / f"page-{page_id}.xml").write_text(
            make_feed_xml(make_entry_xml("1v1", *author_names))
        )
        GraphIngest(spark, output_dir).follow(str(input_dir)).awaitTermination()
    assert_same_rows(
        GraphIngest(spark, output_dir)
        .rejected_pages.read()
        .select("page_id", "reason"),
        [(9, "no_body")],
    )
    graph = load_graph(spark, output_dir)
    assert_same_rows(graph.authors, enumerate(["Bo", "Ann", "Cy"]))
    assert_same_rows(graph.collabs, [(2, 1, "1v1", "A title")])


def test_ingest_preserves_author_ids_after_crash_and_prefers_late_page_with_lower_id(
    spark, handmade, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(tmp_path, "feed_pages")
    reference_data = brute_force.ReferenceData(handmade.folder)
    job = GraphIngest(spark, harness.root)
    harness.deliver([page for page in TABLES["feed_pages"] if page[0] > 1])
    harness.run(job)
    initial_authors = collect_rows(job.graph().authors)
    initial_edges = collect_rows(job.result())

    harness.deliver([page for page in TABLES["feed_pages"] if page[0] <= 2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_writes_to(patch, "collabs")
        harness.run(job)
    assert_same_rows(job.result(), initial_edges)

    harness.run(GraphIngest(spark, harness.root))
    authors = collect_rows(job.graph().authors)
    assert set(initial_authors) < set(authors) and "Gus" in dict(authors).values()
    assert sorted(author_id for author_id, _ in authors) == list(
        range(len({name for _, name in authors}))
    )
    edges_df = job.result().select(
        "paper_id", "place_1", "place_2", "author_1", "author_2", "title"
    )
    assert_same_rows(edges_df, brute_force.ingested_edges(reference_data))
    assert job.rejected_pages.read().count() == len(
        brute_force.feed_quarantine(reference_data)
    )

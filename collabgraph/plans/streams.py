"""Queries that backfill a streaming job from a stored table, over several batches, and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from collabgraph.plans.common import ARCS
from collabgraph.scratch import new_scratch_path
from collabgraph.sources.tables import Tables
from collabgraph.streaming.distances import CollaborationNumbers, DistanceAnswers
from collabgraph.streaming.ingest import GraphIngest
from collabgraph.streaming.monitors import (
    CategoryMonths,
    HarvestStatus,
    PairHistory,
    SearchAlerts,
)
from collabgraph.streaming.replay import backfill

_FOLLOWED_AUTHOR = "Tavrel Oskunde"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph incrementally from a stream of feed pages and return its edges with author names."""
    edges = backfill(
        GraphIngest(spark, new_scratch_path(spark, "ingest")),
        Tables(spark, data_dir).feed_pages(),
    )
    return edges.select(
        "paper_id", "place_1", "place_2", "author_1", "author_2", "title", "src", "dest"
    )


def stream_harvest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the status of each harvest from a stream of feed pages."""
    return backfill(
        HarvestStatus(spark, new_scratch_path(spark, "status")),
        Tables(spark, data_dir).feed_pages(),
    )


def stream_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each co-author pair's paper count and first and last publication dates from a stream of papers."""
    papers = Tables(spark, data_dir).papers().select("paper_id", "published", "authors")
    return backfill(PairHistory(spark, new_scratch_path(spark, "pairs")), papers)


STREAM_PAIR_HISTORY_SQL = """
SELECT name_1, name_2, count(DISTINCT paper_id) AS n_papers,
       min(published) AS first_published, max(published) AS last_published
FROM (SELECT *, unnest(authors) AS name_2 FROM (SELECT *, unnest(authors) AS name_1 FROM papers))
WHERE paper_id IS NOT NULL AND name_1 < name_2 GROUP BY name_1, name_2"""


def stream_category_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain paper counts per category and month from a stream of papers."""
    papers = (
        Tables(spark, data_dir).papers().select("paper_id", "published", "categories")
    )
    return backfill(CategoryMonths(spark, new_scratch_path(spark, "months")), papers)


STREAM_CATEGORY_MONTHS_SQL = """
SELECT date_trunc('month', make_timestamp(epoch_us(published)))::DATE AS month_start, category,
       count(DISTINCT paper_id) AS n_papers
FROM (SELECT paper_id, published, unnest(categories) AS category FROM papers)
WHERE paper_id IS NOT NULL AND published IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the matches for each saved search from a stream of papers."""
    tables = Tables(spark, data_dir)
    return backfill(
        SearchAlerts(tables.searches(), new_scratch_path(spark, "alerts")),
        tables.papers(),
    )


def stream_distance_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a stream of distance requests and return the result log."""
    tables = Tables(spark, data_dir)
    with tables.graph() as graph:
        return backfill(
            DistanceAnswers(graph, new_scratch_path(spark, "answers")),
            tables.name_requests(),
        )


def stream_collaboration_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track all authors within three hops of a source author from a stream of edges."""
    tables = Tables(spark, data_dir)
    job = CollaborationNumbers(
        tables.authors(), _FOLLOWED_AUTHOR, new_scratch_path(spark, "numbers")
    )
    return backfill(job, tables.collabs().select("src", "dest"))


STREAM_COLLABORATION_NUMBER_SQL = f"""
WITH RECURSIVE {ARCS},
walk(id, distance) AS (
    SELECT id, 0 FROM authors WHERE name = '{_FOLLOWED_AUTHOR}'
    UNION SELECT v, distance + 1 FROM walk JOIN arcs ON u = id WHERE distance < 3)
SELECT id, name, min(distance) AS distance FROM walk LEFT JOIN authors USING (id) GROUP BY id, name"""

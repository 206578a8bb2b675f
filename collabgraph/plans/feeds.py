"""Queries over saved feed pages and the harvests that fetched them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from collabgraph.jobs import builds, intake, updates
from collabgraph.jobs.harvest_distances import harvest_distances
from collabgraph.operators import harvests
from collabgraph.operators.lookup import named_edges
from collabgraph.scratch import new_scratch_path, materialize
from collabgraph.sources.atom import parse_pages
from collabgraph.sources.tables import Tables


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per entry of the valid pages and return them with pipe-delimited authors and categories."""
    entries = intake.store_entries(
        Tables(spark, data_dir).feed_pages(), new_scratch_path(spark, "entries")
    )
    delimited_cols = (
        array_join(name, "|").alias(name) for name in ("authors", "categories")
    )
    return entries.select(
        "page_id",
        "seq",
        "harvest_id",
        "paper_id",
        "title",
        "summary",
        "published",
        *delimited_cols
    )


def feed_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid page's metadata: update time, total results and entry count."""
    valid_pages = parse_pages(Tables(spark, data_dir).feed_pages()).where(
        col("reason").isNull()
    )
    return valid_pages.select(
        "page_id", "harvest_id", "start_index", "updated", "total_results", "n_entries"
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected pages separately and return the rejected pages with their reasons."""
    validation_result = intake.quarantine_pages(
        Tables(spark, data_dir).feed_pages(), new_scratch_path(spark, "quarantine")
    )
    return validation_result.rejected.select(
        "page_id", "harvest_id", "start_index", "reason"
    )


def harvest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each harvest's progress by page: entries and papers received against the target count."""
    tables = Tables(spark, data_dir)
    return harvests.compute_harvest_progress(
        materialize(parse_pages(tables.feed_pages()).drop("body")), tables.harvests()
    )


def harvest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result ranges still missing from each harvest that was interrupted or has invalid pages."""
    tables = Tables(spark, data_dir)
    return harvests.find_harvest_gaps(
        materialize(parse_pages(tables.feed_pages()).drop("body", "entries")),
        tables.harvests(),
    )


def harvest_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers that appeared at multiple positions within the same harvest."""
    return harvests.find_order_drift(parse_pages(Tables(spark, data_dir).feed_pages()))


def harvest_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a graph for each harvest and return the build report."""
    tables = Tables(spark, data_dir)
    return builds.build_harvest_graphs(
        tables.feed_pages(), tables.harvests(), new_scratch_path(spark, "harvests")
    ).report


def harvest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a graph for each harvest and compute distances for requests with both authors in that graph."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "harvests")
    results = harvest_distances(
        tables.feed_pages(), tables.harvests(), tables.name_requests(), root
    ).answers
    path = array_join(col("path").cast("array<string>"), ">")
    return results.withColumns({"path": path, "chain": array_join("chain", "|")})


def first_page_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a graph from each harvest's first page and return the saved edges with author names."""
    build = builds.build_first_page_graphs(
        Tables(spark, data_dir).feed_pages(), new_scratch_path(spark, "first-pages")
    )
    return named_edges(build.graph).select(
        "harvest_id", "src", "dest", "author_1", "author_2", "paper_id", "title"
    )


def feed_archive_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a single graph from all harvests and return its authors with their paper and edge counts."""
    return builds.build_archive_graph(
        Tables(spark, data_dir).feed_pages(), new_scratch_path(spark, "archive")
    ).report


def papers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert harvested entries into a stored copy of the catalogue and return the action taken for each paper."""
    tables = Tables(spark, data_dir)
    catalogue = updates.create_catalogue(
        tables.papers(), new_scratch_path(spark, "catalogue")
    )
    merged = updates.upsert_papers(catalogue, tables.feed_pages())
    return merged.select(
        "paper_id", "action", "title", array_join("authors", "|").alias("authors")
    )

"""Updates to stored tables: adding papers, applying revisions and merging name variants.

Each job diffs its input against the stored data, and writes authors before the edges that reference them. This makes
the jobs idempotent: rerunning one after it completed, or after it failed between two writes, yields the same tables.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from collabgraph import schemas
from collabgraph.functions.paper_ids import strip_version, extract_version
from collabgraph.graph import Graph, next_id
from collabgraph.operators.build import build_collab_table, find_new_authors
from collabgraph.operators.catalogue import unique_papers
from collabgraph.operators.frames import union_all, with_group_totals
from collabgraph.operators.harvests import get_latest_entries
from collabgraph.operators.lookup import build_name_index
from collabgraph.operators.network import adjacency
from collabgraph.operators.ordering import with_row_index
from collabgraph.scratch import materialize
from collabgraph.sources.atom import parse_pages
from collabgraph.sources.batch_table import BatchTable
from collabgraph.sources.files import write_table
from collabgraph.sources.graph_store import GraphStore, save_graph


def open_catalogue(spark: SparkSession, path: str) -> BatchTable:
    """Open the catalogue at `path`, a table of papers keyed by `paper_id`."""
    return BatchTable(spark, path, schemas.PAPERS, key=["paper_id"])


def create_catalogue(papers: DataFrame, path: str) -> BatchTable:
    """Deduplicate `papers`, keeping the first row of each, and store them as the catalogue at `path`."""
    catalogue = open_catalogue(papers.sparkSession, path)
    catalogue.replace(unique_papers(papers))
    return catalogue


def upsert_papers(catalogue: BatchTable, pages: DataFrame) -> DataFrame:
    """Upsert the latest entry of each paper in `pages` into `catalogue`, writing only those papers.

    A replaced paper keeps its `seq`; new papers are appended. Returns the merged catalogue with an `action` of
    `inserted`, `replaced` or `kept`.
    """
    stored = catalogue.read().select("paper_id", "seq")
    incoming = materialize(
        get_latest_entries(parse_pages(pages))
        .drop("seq")
        .join(stored, "paper_id", "left")
    )
    is_new = col("seq").isNull()
    inserted = with_row_index(incoming.where(is_new), "position", ["page_id", "slot"])
    inserted = inserted.withColumn("seq", col("position") + next_id(stored, "seq"))
    catalogue.add(union_all([incoming.where(~is_new), inserted]))
    actions = incoming.select(
        "paper_id", when(is_new, "inserted").otherwise("replaced").alias("action")
    )
    return catalogue.read().join(actions, "paper_id", "left").fillna("kept", ["action"])


def extend_authors(authors: BatchTable, papers: DataFrame) -> DataFrame:
    """Append new authors from `papers` with ids above the current maximum. Returns the stored table with `is_new`."""
    existing_authors = authors.read()
    first_id = next_id(existing_authors)
    authors.add(find_new_authors(unique_papers(papers), existing_authors, first_id))
    return authors.read().withColumn("is_new", col("id") >= first_id)


def append_papers(store: GraphStore, papers: DataFrame) -> DataFrame:
    """Append the papers that have no edges in the graph yet. Returns the stored edges with `is_new`."""
    graph = store.load()
    new_papers = _select_bylines(papers).join(
        graph.collabs.select("paper_id").distinct(), "paper_id", "left_anti"
    )
    new_edges = store.collabs.add(
        _store_authors_and_build_edges(
            store, graph.authors, materialize(new_papers), graph.next_id()
        )
    )
    return graph.collabs.withColumn("is_new", lit(False)).union(
        new_edges.withColumn("is_new", lit(True))
    )


def apply_revisions(store: GraphStore, papers: DataFrame) -> Graph:
    """Keep only the latest version of each paper in the graph, whether already stored or incoming in `papers`.

    The new edges and the ids of the superseded papers are written as one batch; no stored edge is rewritten.
    """
    graph = store.load()
    changes, max_endpoint_id = _detect_version_changes(graph.collabs, papers)
    incoming = materialize(
        _select_bylines(papers).join(
            changes.where(~col("stored")), "paper_id", "left_semi"
        )
    )
    edges = _store_authors_and_build_edges(
        store, graph.authors, incoming, graph.next_id(max_endpoint_id)
    )
    store.collabs.add(edges, deleting=changes.where("stored"))
    return store.load()


def merge_case_variants(graph: Graph, root: str) -> DataFrame:
    """Merge names that differ only in case into their lowest id, and save the graph and `<root>/id_mapping`.

    Returns each author with `merged_id`, the group's `n_spellings` and the merged author's `n_coauthors`.
    """
    groups = with_group_totals(
        graph.authors.withColumn("lower_name", lower("name")),
        "lower_name",
        merged_id=(F.min, "id"),
        n_spellings=(F.sum, lit(1)),
    )
    mapping = write_table(groups.drop("lower_name"), f"{root}/id_mapping")
    is_canonical = col("id") == col("merged_id")
    collabs = graph.collabs
    for endpoint in ("src", "dest"):
        remapped_ids = mapping.where(~is_canonical).select(
            col("id").alias(endpoint), "merged_id"
        )
        collabs = (
            collabs.join(remapped_ids, endpoint, "left")
            .withColumn(endpoint, coalesce("merged_id", endpoint))
            .drop("merged_id")
        )
    merged = save_graph(Graph(mapping.where(is_canonical), collabs), root)
    degrees = (
        adjacency(merged.collabs)
        .groupBy(col("u").alias("merged_id"))
        .agg(count("*").alias("n_coauthors"))
    )
    return (
        mapping.join(materialize(degrees), "merged_id", "left")
        .fillna(0)
        .select(*mapping.columns, "n_coauthors")
    )


def _select_bylines(papers: DataFrame) -> DataFrame:
    return unique_papers(papers).select("seq", "paper_id", "title", "authors")


def _detect_version_changes(
    collabs: DataFrame, papers: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return the changed paper ids (`stored` but superseded, or latest but not stored) and the maximum endpoint id."""
    existing = collabs.select(
        "paper_id", lit(True).alias("stored"), greatest("src", "dest").alias("last_end")
    )
    incoming = papers.where(col("paper_id").isNotNull()).select(
        "paper_id", lit(False), lit(None)
    )
    versions = (
        existing.union(incoming)
        .groupBy("paper_id")
        .agg(F.max("stored").alias("stored"), F.max("last_end").alias("last_end"))
    )
    # Both sides of the join use all columns of `versions`, so they share a single scan of the edges.
    max_version = F.max(struct(extract_version("paper_id"), *versions.columns)).alias(
        "top"
    )
    latest = (
        versions.groupBy(strip_version("paper_id"))
        .agg(max_version)
        .select("top.paper_id", lit(True).alias("newest"))
    )
    observation = Observation()
    flagged = versions.join(latest, "paper_id", "left").observe(
        observation, F.max("last_end").alias("last_end")
    )
    changes = materialize(
        flagged.where(col("stored") == isnull("newest")).select("paper_id", "stored")
    )
    return changes, observation.get["last_end"]


def _store_authors_and_build_edges(
    store: GraphStore, authors: DataFrame, papers: DataFrame, first_id: int
) -> DataFrame:
    """Store names in `papers` missing from `authors`, with ids starting at `first_id`, and return the papers' edges."""
    names = papers.select(explode("authors").alias("name")).distinct()
    existing_authors = materialize(
        build_name_index(authors.join(names, "name", "left_semi"))
    )
    new_authors = store.authors.add(
        find_new_authors(papers, existing_authors, first_id)
    )
    return build_collab_table(papers, existing_authors.unionByName(new_authors))

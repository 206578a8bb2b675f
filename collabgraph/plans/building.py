"""Queries that build, save and update graphs from the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from collabgraph.jobs import builds, intake, updates
from collabgraph.operators import build
from collabgraph.operators.catalogue import unique_papers
from collabgraph.operators.frames import union_all
from collabgraph.operators.lookup import named_edges
from collabgraph.operators.pairing import explode_pairs
from collabgraph.operators.search import STATISTICS_CATEGORIES, in_category
from collabgraph.plans.common import (
    ALL_MENTIONS,
    BYLINE_PAIRS,
    CATALOGUE,
    FIRST_MENTIONS,
    IDS,
    IS_STATISTICS,
    MENTIONS,
    log_report,
)
from collabgraph.scratch import new_scratch_path
from collabgraph.sources.graph_store import GraphStore, save_graph
from collabgraph.sources.tables import Tables

_AUTHOR_IDS_CTE = f"""{FIRST_MENTIONS},
numbered AS (SELECT name, row_number() OVER (ORDER BY seq, place) - 1 AS id FROM first_mentions)"""
_PAIRS_WITH_IDS = "byline_pairs JOIN numbered a ON a.name = author_1 JOIN numbered b ON b.name = author_2"


def paper_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected papers separately and return all validation issues."""
    return intake.validate_papers(
        Tables(spark, data_dir).papers(), new_scratch_path(spark, "validation")
    )


PAPER_VALIDATION_SQL = """
WITH checked AS (
    SELECT *, coalesce(list_filter(authors, lambda name: name IS NOT NULL), []) AS names,
           count(*) OVER (PARTITION BY seq) AS copies,
           paper_id IS NOT NULL AND seq > min(seq) OVER (PARTITION BY paper_id) AS seen
    FROM papers QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT * FROM (
    SELECT seq,
           unnest([if(paper_id IS NULL, 'no_paper_id', NULL),
                   if(seen, 'repeated_paper_id', NULL),
                   if(copies > 1, 'repeated_row', NULL),
                   if(coalesce(title, '') = '', 'no_title', NULL),
                   if(len(names) = 0, 'no_authors', NULL),
                   if(len(names) < len(authors), 'null_author', NULL),
                   if(len(list_distinct(names)) < len(names), 'repeated_author', NULL)]) AS problem,
           paper_id, paper_id IS NULL OR seen AS rejected
    FROM checked)
WHERE problem IS NOT NULL"""


def author_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct author name a dense id in order of first appearance."""
    return build.build_author_table(
        unique_papers(Tables(spark, data_dir).papers())
    ).select("name", "id")


AUTHOR_TABLE_SQL = (
    f"WITH {ALL_MENTIONS}, {_AUTHOR_IDS_CTE} SELECT name, id FROM numbered"
)


def authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each paper's author list, with the author id."""
    papers = unique_papers(Tables(spark, data_dir).papers())
    return build.build_authorships(papers, build.build_author_table(papers))


AUTHORSHIPS_SQL = f"""
WITH {ALL_MENTIONS}, {_AUTHOR_IDS_CTE}
SELECT paper_id, place, name, id AS author_id FROM mentions JOIN numbered USING (name)"""


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of positions in each paper's author list, with both names."""
    pairs = explode_pairs(
        unique_papers(Tables(spark, data_dir).papers()).select("paper_id", "authors"),
        "authors",
    )
    return pairs.withColumnsRenamed({"item_1": "author_1", "item_2": "author_2"})


COAUTHOR_PAIRS_SQL = (
    f"WITH {ALL_MENTIONS}, {BYLINE_PAIRS} SELECT * EXCLUDE (title) FROM byline_pairs"
)


def collab_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table for the whole catalogue."""
    return build.build_graph(unique_papers(Tables(spark, data_dir).papers())).collabs


COLLAB_TABLE_SQL = f"""
WITH {ALL_MENTIONS}, {_AUTHOR_IDS_CTE}, {BYLINE_PAIRS}
SELECT a.id AS src, b.id AS dest, paper_id, title FROM {_PAIRS_WITH_IDS}"""


def search_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the graph of statistics papers, log its size and return the saved edges with author names."""
    papers = Tables(spark, data_dir).papers()
    graph, report = builds.build_search_graph(
        papers,
        in_category(*STATISTICS_CATEGORIES),
        new_scratch_path(spark, "statistics"),
    )
    log_report("Statistics graph", report)
    return named_edges(graph).select(
        "src", "dest", "author_1", "author_2", "paper_id", "title"
    )


SEARCH_GRAPH_BUILD_SQL = f"""
WITH {CATALOGUE}, chosen AS (FROM catalogue WHERE {IS_STATISTICS}), {MENTIONS}, {_AUTHOR_IDS_CTE}, {BYLINE_PAIRS}
SELECT a.id AS src, b.id AS dest, author_1, author_2, paper_id, title FROM {_PAIRS_WITH_IDS}"""


def graph_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the graph, then return the union of its author and edge tables."""
    saved = save_graph(
        Tables(spark, data_dir).graph(), new_scratch_path(spark, "graph")
    )
    authors = saved.authors.toDF("id_1", "label").withColumn("kind", lit("author"))
    edges = saved.collabs.toDF("id_1", "id_2", "paper_id", "label").withColumn(
        "kind", lit("edge")
    )
    return union_all([authors, edges]).select(
        "kind", "id_1", "id_2", "paper_id", "label"
    )


GRAPH_ROUNDTRIP_SQL = """
SELECT 'edge' AS kind, src AS id_1, dest AS id_2, paper_id, title AS label FROM collabs
UNION ALL SELECT 'author', id, NULL, NULL, name FROM authors"""


def authors_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new author names from the catalogue to a stored copy of the author table."""
    tables = Tables(spark, data_dir)
    authors = GraphStore(spark, new_scratch_path(spark, "graph")).authors
    authors.replace(tables.authors())
    return updates.extend_authors(authors, tables.papers()).select(
        "name", "id", "is_new"
    )


AUTHORS_EXTEND_SQL = f"""
WITH {ALL_MENTIONS}, {FIRST_MENTIONS}
SELECT name, id, false AS is_new FROM authors
UNION ALL
SELECT name, (SELECT coalesce(max(id), -1) FROM authors) + row_number() OVER (ORDER BY seq, place), true
FROM first_mentions ANTI JOIN authors USING (name)"""


def collabs_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new papers from the catalogue to a stored copy of the graph and return all its edges."""
    tables = Tables(spark, data_dir)
    return updates.append_papers(
        GraphStore.create(tables.graph(), new_scratch_path(spark, "graph")),
        tables.papers(),
    )


COLLABS_APPEND_SQL = f"""
WITH {CATALOGUE}, chosen AS (FROM catalogue ANTI JOIN collabs USING (paper_id)),
{MENTIONS}, {FIRST_MENTIONS}, {BYLINE_PAIRS}, {IDS},
numbered AS (
    SELECT name, id FROM authors
    UNION ALL
    SELECT name, (SELECT coalesce(max(id), -1) FROM ids) + row_number() OVER (ORDER BY seq, place)
    FROM first_mentions ANTI JOIN authors USING (name))
SELECT src, dest, paper_id, title, false AS is_new FROM collabs
UNION ALL SELECT a.id, b.id, paper_id, title, true FROM {_PAIRS_WITH_IDS}"""


def collabs_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a stored copy of the graph to each paper's latest version and return its edges with author names."""
    tables = Tables(spark, data_dir)
    revised = updates.apply_revisions(
        GraphStore.create(tables.graph(), new_scratch_path(spark, "graph")),
        tables.papers(),
    )
    return named_edges(revised).select("paper_id", "author_1", "author_2", "title")


COLLABS_APPLY_REVISIONS_SQL = f"""
WITH {CATALOGUE},
newest AS (
    FROM (SELECT paper_id FROM collabs UNION SELECT paper_id FROM catalogue)
    QUALIFY row_number() OVER (
        PARTITION BY regexp_replace(paper_id, 'v[0-9]{{1,9}}$', '')
        ORDER BY ('0' || regexp_extract(paper_id, 'v([0-9]{{1,9}})$', 1))::BIGINT DESC, paper_id DESC) = 1),
chosen AS (FROM catalogue SEMI JOIN newest USING (paper_id) ANTI JOIN collabs USING (paper_id)),
{MENTIONS}, {BYLINE_PAIRS}
SELECT paper_id, a.name AS author_1, b.name AS author_2, title
FROM collabs SEMI JOIN newest USING (paper_id) LEFT JOIN authors a ON a.id = src LEFT JOIN authors b ON b.id = dest
UNION ALL SELECT paper_id, author_1, author_2, title FROM byline_pairs"""


def merge_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge authors whose names differ only in case, save the graph and return the mapping to merged ids."""
    return updates.merge_case_variants(
        Tables(spark, data_dir).graph(), new_scratch_path(spark, "merged")
    )


# DuckDB lowercases each character independently, so results differ from Spark for a final sigma or a dotted capital I.
MERGE_CASE_VARIANTS_SQL = """
WITH mapping AS (
    SELECT id, name, min(id) OVER spelling AS merged_id, count(*) OVER spelling AS n_spellings
    FROM authors WINDOW spelling AS (PARTITION BY lower(name))),
merged AS (
    SELECT coalesce(a.merged_id, src) AS u, coalesce(b.merged_id, dest) AS v
    FROM collabs LEFT JOIN mapping a ON a.id = src LEFT JOIN mapping b ON b.id = dest),
degrees AS (
    SELECT u AS merged_id, count(*) AS n FROM (FROM merged UNION SELECT v, u FROM merged) WHERE u <> v GROUP BY u)
SELECT mapping.*, coalesce(n, 0) AS n_coauthors FROM mapping LEFT JOIN degrees USING (merged_id)"""

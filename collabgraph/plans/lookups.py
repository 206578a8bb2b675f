"""Queries that look up authors and edges in the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from collabgraph.operators import lookup, network
from collabgraph.plans.common import ARCS
from collabgraph.sources.tables import Tables


def author_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author id for each requested name, or null if the name is unknown."""
    tables = Tables(spark, data_dir)
    names = lookup.distinct_values(
        tables.name_requests(), "name", "source_name", "target_name"
    )
    return lookup.find_by_name(tables.authors(), names)


AUTHOR_BY_NAME_SQL = """
SELECT name, id
FROM (SELECT source_name AS name FROM name_requests UNION SELECT target_name FROM name_requests)
LEFT JOIN authors USING (name) WHERE name IS NOT NULL"""


def author_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author name for each requested id, or null if the id is unknown."""
    tables = Tables(spark, data_dir)
    return lookup.find_by_id(
        tables.authors(),
        lookup.distinct_values(tables.id_requests(), "id", "source_id", "target_id"),
    )


AUTHOR_BY_ID_SQL = """
SELECT id, name
FROM (SELECT source_id AS id FROM id_requests UNION SELECT target_id FROM id_requests)
LEFT JOIN authors USING (id) WHERE id IS NOT NULL"""


def authors_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors with ids below 10."""
    return lookup.filter_authors_below_id(Tables(spark, data_dir).authors(), below=10)


AUTHORS_ID_RANGE_SQL = "SELECT id, name FROM authors WHERE id < 10"


def incident_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges incident to the requested source authors, with their direction."""
    tables = Tables(spark, data_dir)
    return lookup.incident_edges(
        tables.collabs(),
        lookup.distinct_values(tables.id_requests(), "author_id", "source_id"),
    )


INCIDENT_EDGES_SQL = """
SELECT src AS author_id, if(src = dest, 'loop', 'out') AS direction, dest AS coauthor_id, paper_id, title
FROM collabs SEMI JOIN id_requests ON src = source_id
UNION ALL
SELECT dest, 'in', src, paper_id, title FROM collabs SEMI JOIN id_requests ON dest = source_id WHERE src <> dest"""


def out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from the requested source authors to co-authors listed after them."""
    tables = Tables(spark, data_dir)
    return lookup.filter_edges_by_endpoint(
        tables.collabs(),
        "src",
        tables.id_requests().select(col("source_id").alias("id")),
    )


OUT_EDGES_SQL = "SELECT src, dest, paper_id, title FROM collabs SEMI JOIN id_requests ON src = source_id"


def in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges to the requested source authors from co-authors listed before them."""
    tables = Tables(spark, data_dir)
    return lookup.filter_edges_by_endpoint(
        tables.collabs(),
        "dest",
        tables.id_requests().select(col("source_id").alias("id")),
    )


IN_EDGES_SQL = "SELECT src, dest, paper_id, title FROM collabs SEMI JOIN id_requests ON dest = source_id"


def joint_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between each request's source and target ids, in either direction."""
    tables = Tables(spark, data_dir)
    edges = lookup.joint_papers(tables.collabs(), tables.id_requests())
    return edges.select("request_id", "src", "dest", "paper_id", "title")


JOINT_PAPERS_SQL = """
SELECT request_id, src, dest, paper_id, title
FROM id_requests JOIN collabs ON (src = source_id AND dest = target_id) OR (src = target_id AND dest = source_id)"""


def common_coauthors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual co-authors of the two authors in each request."""
    tables = Tables(spark, data_dir)
    pairs = lookup.resolve_names(
        tables.authors(),
        tables.name_requests(),
        source_name="source_id",
        target_name="target_id",
    )
    mutual_coauthors = lookup.common_coauthors(tables.graph(), pairs)
    return mutual_coauthors.select(
        "request_id", "id", "name", "papers_with_source", "papers_with_target"
    )


COMMON_COAUTHORS_SQL = f"""
WITH {ARCS}
SELECT request_id, x.v AS id, m.name, x.n_papers AS papers_with_source, y.n_papers AS papers_with_target
FROM name_requests
JOIN authors s ON s.name = source_name JOIN authors t ON t.name = target_name
JOIN arcs x ON x.u = s.id JOIN arcs y ON y.u = t.id AND y.v = x.v
LEFT JOIN authors m ON m.id = x.v
WHERE source_name <> target_name"""


def named_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge with both author names."""
    edges = lookup.named_edges(Tables(spark, data_dir).graph())
    return edges.select("src", "dest", "author_1", "author_2", "title", "paper_id")


NAMED_EDGES_SQL = """
SELECT src, dest, a.name AS author_1, b.name AS author_2, title, paper_id
FROM collabs LEFT JOIN authors a ON a.id = src LEFT JOIN authors b ON b.id = dest"""


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected adjacency table."""
    return network.adjacency(Tables(spark, data_dir).collabs())


ADJACENCY_SQL = f"WITH {ARCS} SELECT u, v FROM arcs"

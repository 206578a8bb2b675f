"""Counts, data quality checks and per-author statistics for a stored graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    trim,
    when,
    zeroifnull,
)

from collabgraph.graph import Graph
from collabgraph.operators.frames import count_rows, union_all
from collabgraph.operators.lookup import with_author_name
from collabgraph.operators.network import symmetrize, distinct_links, weighted_links
from collabgraph.operators.ordering import top_n_per_group
from collabgraph.scratch import broadcast_if_small, materialize_with_metrics


def compute_graph_counts(graph: Graph) -> DataFrame:
    """Return a single row with the counts of authors, edge rows, distinct co-author pairs and papers."""
    return count_rows(
        [],
        n_authors=graph.authors,
        n_edges=graph.collabs,
        n_pairs=distinct_links(graph.collabs),
        n_papers=graph.collabs.select("paper_id").distinct(),
    )


def audit_graph(graph: Graph) -> DataFrame:
    """Run seven data quality checks and return each `finding` with its count `n`. Review before relying on a graph."""
    endpoints = graph.collabs.select(
        explode(array("src", "dest")).alias("id"), lit(True).alias("has_edge")
    )
    authors = graph.authors.select("id", (trim("name") == "").alias("nameless"))
    id_flags = (
        union_all([endpoints, authors])
        .groupBy("id")
        .agg(*(F.max(name).alias(name) for name in ("has_edge", "nameless")))
    )
    paper_stats = (
        graph.collabs.groupBy("src", "dest", "paper_id", "title")
        .agg(F.count("*").alias("copies"))
        .groupBy("paper_id", "title")
        .agg(
            F.sum(when(col("src") == col("dest"), col("copies"))).alias("loops"),
            F.sum(col("copies") - 1).alias("repeats"),
        )
        .groupBy("paper_id")
        .agg(
            F.sum("loops").alias("loops"),
            F.sum("repeats").alias("repeats"),
            bool_or(coalesce("title", lit("")) == "").alias("untitled"),
            F.count("title").alias("n_titles"),
        )
    )
    return _count_findings(
        id_flags,
        missing_authors=count_if(col("nameless").isNull()),
        isolated_authors=count_if(col("has_edge").isNull()),
        empty_names=count_if("nameless"),
    ).union(
        _count_findings(
            paper_stats,
            self_loops=F.sum("loops"),
            repeated_rows=F.sum("repeats"),
            untitled_papers=count_if("untitled"),
            title_conflicts=count_if(col("n_titles") > 1),
        )
    )


def compute_author_degrees(graph: Graph) -> DataFrame:
    """Return `name`, `n_coauthors`, `n_edges`, `n_papers` and `degree_rank` per id. Equal degrees share a rank."""
    endpoints = graph.collabs.select(
        explode(array_distinct(array("src", "dest"))).alias("id"), "paper_id"
    )
    per_paper = endpoints.groupBy("id", "paper_id").agg(F.count("*").alias("n_edges"))
    per_link = distinct_links(graph.collabs).select(
        explode(array("u", "v")).alias("id"), lit(True).alias("link")
    )
    counts = (
        union_all([per_paper, per_link])
        .groupBy("id")
        .agg(
            F.count("link").alias("n_coauthors"),
            F.sum("n_edges").alias("n_edges"),
            F.count("n_edges").alias("n_papers"),
        )
    )
    degrees, stats = materialize_with_metrics(
        graph.authors.join(counts, "id", "full").fillna(0), n_arcs=F.sum("n_coauthors")
    )
    # Rank only the distinct degrees. There are few of them, since k distinct degrees sum to at least k(k-1)/2.
    n_higher = F.sum("count").over(Window.orderBy(desc("n_coauthors"))) - col("count")
    ranks = (
        degrees.groupBy("n_coauthors")
        .count()
        .select("n_coauthors", (n_higher + 1).alias("degree_rank"))
    )
    ranks = broadcast_if_small(ranks, int((2 * (stats.n_arcs or 0)) ** 0.5) + 1)
    return degrees.join(ranks, "n_coauthors").select(*degrees.columns, "degree_rank")


def get_top_coauthors(graph: Graph, n: int = 3) -> DataFrame:
    """Return the top `n` co-authors of each `id` by joint paper count, breaking ties by lowest `coauthor_id`."""
    links = symmetrize(weighted_links(graph.collabs)).toDF(
        "id", "coauthor_id", "n_papers"
    )
    top_coauthors = top_n_per_group(links, ["id"], n, desc("n_papers"), "coauthor_id")
    with_names = with_author_name(
        top_coauthors, graph.authors, "coauthor_id", "coauthor_name"
    )
    return with_names.select("id", "place", "coauthor_id", "coauthor_name", "n_papers")


def _count_findings(df: DataFrame, **counts: Column) -> DataFrame:
    totals = df.agg(*(zeroifnull(count).alias(name) for name, count in counts.items()))
    return totals.unpivot([], list(counts), "finding", "n")

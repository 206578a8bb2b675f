"""Batch graph lookups for DataFrames of names, ids or pairs.

The graph's tables are first filtered to the lookup keys. With few keys, Spark broadcasts them and only scans
the graph; with many, the same joins run as shuffle joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from collabgraph.graph import Graph
from collabgraph.operators.bundles import lookup_names_in_bundles
from collabgraph.operators.network import symmetrize, to_undirected
from collabgraph.scratch import BROADCAST_ROWS, materialize


def distinct_values(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """Return the distinct non-null values across `columns` as a single column `name`."""
    return (
        df.select(explode(array(*columns)).alias(name))
        .where(col(name).isNotNull())
        .distinct()
    )


def build_name_index(authors: DataFrame) -> DataFrame:
    """Map each `name` to one `id`, keeping the lowest id for duplicate names."""
    return authors.groupBy("name").agg(F.min("id").alias("id"))


def find_by_name(authors: DataFrame, names: DataFrame) -> DataFrame:
    """Add the author `id` to `names` by exact match on `name`, or null if unmatched."""
    return names.join(
        build_name_index(authors.join(names, "name", "left_semi")), "name", "left"
    )


def find_by_id(authors: DataFrame, ids: DataFrame) -> DataFrame:
    """Add the author `name` for each `id` in `ids`, or null if unmatched."""
    return with_author_name(ids, authors.join(ids, "id", "left_semi"), "id", "name")


def filter_authors_below_id(authors: DataFrame, below: int) -> DataFrame:
    """Return the authors with an id less than `below`, i.e. the earliest seen."""
    return authors.where(col("id") < below)


def resolve_names(authors: DataFrame, df: DataFrame, **id_columns: str) -> DataFrame:
    """Resolve name columns to ids, e.g. `source_name="source_id"`, and materialize. Unknown names get null."""
    name_index = build_name_index(
        authors.join(distinct_values(df, "name", *id_columns), "name", "left_semi")
    )
    resolved = df
    for name_column, id_column in id_columns.items():
        resolved = resolved.join(
            name_index.toDF(name_column, id_column), name_column, "left"
        )
    return materialize(resolved.select(*df.columns, *id_columns.values()))


def with_author_name(
    df: DataFrame, authors: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add `name_column` with the author name for `id_column`, or null if the id is not in `authors`.

    Any other columns of `authors`, such as `harvest_id`, identify the graph and are also used as join keys.
    """
    names = authors.withColumnsRenamed({"id": id_column, "name": name_column})
    join_keys = [column for column in names.columns if column != name_column]
    return df.join(names, join_keys, "left").select(*df.columns, name_column)


def named_edges(graph: Graph) -> DataFrame:
    """Return all edges with the names of `src` and `dest` as `author_1` and `author_2`.

    With too many authors to broadcast, two joins would shuffle and sort every edge's title twice. In that case the
    edges are shuffled in compressed bundles instead, and each author is looked up once per bundle.
    """
    authors, collabs = graph.authors, graph.collabs
    if authors.count() <= BROADCAST_ROWS:
        return with_author_name(
            with_author_name(collabs, authors, "src", "author_1"),
            authors,
            "dest",
            "author_2",
        )
    return lookup_names_in_bundles(collabs, authors, src="author_1", dest="author_2")


def filter_edges_by_endpoint(
    collabs: DataFrame, end: str, author_ids: DataFrame
) -> DataFrame:
    """Return the edges whose endpoint `end` ("src" or "dest") matches an `id` in `author_ids`."""
    return collabs.join(
        author_ids.select(col("id").alias(end)), end, "left_semi"
    ).select(*collabs.columns)


def incident_edges(collabs: DataFrame, author_ids: DataFrame) -> DataFrame:
    """Return the edges incident to each `author_id` in `author_ids`, with the other endpoint as `coauthor_id`.

    `direction` is `out` for a co-author listed later, `in` for one listed earlier and `loop` for a self-loop.
    """

    def edge_struct(end: str, direction: str, other_end: str) -> Column:
        fields = {
            "author_id": col(end),
            "direction": lit(direction),
            "coauthor_id": col(other_end),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    self_loop = array(edge_struct("src", "loop", "dest"))
    both_directions = array(
        edge_struct("src", "out", "dest"), edge_struct("dest", "in", "src")
    )
    exploded_edges = inline(
        when(col("src") == col("dest"), self_loop).otherwise(both_directions)
    )
    return collabs.select(exploded_edges, "paper_id", "title").join(
        author_ids, "author_id", "left_semi"
    )


def joint_papers(collabs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the edges between each pair's `source_id` and `target_id`, in either direction."""

    def with_pair_key(df: DataFrame, column_1: str, column_2: str) -> DataFrame:
        return df.withColumns(
            {"_low": least(column_1, column_2), "_high": greatest(column_1, column_2)}
        )

    keyed_pairs = with_pair_key(
        pairs.dropna(subset=["source_id", "target_id"]), "source_id", "target_id"
    )
    return (
        with_pair_key(collabs, "src", "dest")
        .join(keyed_pairs, ["_low", "_high"])
        .select(*pairs.columns, *collabs.columns)
    )


def common_coauthors(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return the common co-authors of each pair's `source_id` and `target_id`, skipping self-pairs.

    Adds each co-author's `id` and `name`, and the counts `papers_with_source` and `papers_with_target`.
    """
    pairs = pairs.where(col("source_id") != col("target_id"))
    neighbours = materialize(
        symmetrize(to_undirected(graph.collabs, "paper_id"))
        .join(distinct_values(pairs, "u", "source_id", "target_id"), "u", "left_semi")
        .groupBy("u", "v")
        .agg(count_distinct("paper_id").alias("n_papers"))
    )
    source_links, target_links = (
        neighbours.toDF(f"{end}_id", "id", f"papers_with_{end}")
        for end in ("source", "target")
    )
    common_neighbours = pairs.join(source_links, "source_id").join(
        target_links, ["target_id", "id"]
    )
    coauthors = graph.authors.join(
        neighbours.select(col("v").alias("id")), "id", "left_semi"
    )
    return with_author_name(common_neighbours, coauthors, "id", "name")

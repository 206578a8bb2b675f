"""Build the co-authorship graph: dense author ids and one edge per paper and pair of author positions.

Inputs must have one row per paper and no nulls in `authors`, as returned by `catalogue.unique_papers`.
`seq` may be any sortable column. Pass `group_cols`, such as `["harvest_id"]`, to build a separate graph per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from collabgraph.graph import Graph
from collabgraph.operators.ordering import with_row_index
from collabgraph.operators.pairing import explode_pairs


def explode_authors(papers: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode `authors` into rows with the paper's `columns`, the 0-based position `place` and the author `name`."""
    return papers.select("*", posexplode("authors").alias("place", "name")).select(
        *columns, "place", "name"
    )


def build_author_table(papers: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Assign each distinct `name` an `id` from 0 to n-1, in order of first appearance."""
    return _assign_author_ids(_get_first_appearances(papers, group_cols), group_cols)


def find_new_authors(
    papers: DataFrame, existing_authors: DataFrame, first_id: int
) -> DataFrame:
    """Return the names missing from `existing_authors`, numbered from `first_id` in order of first appearance."""
    new_authors = _get_first_appearances(papers, ()).join(
        existing_authors, "name", "left_anti"
    )
    return _assign_author_ids(new_authors, ()).withColumn("id", col("id") + first_id)


def build_authorships(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Build the paper-to-author bridge table: `paper_id`, `place`, `name` and `author_id`."""
    resolved = explode_authors(papers, "paper_id").join(authors, "name")
    return resolved.select("paper_id", "place", "name", col("id").alias("author_id"))


def encode_bylines(
    papers: DataFrame, authors: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `paper_id`, `title` and `byline` (the ordered author ids) for papers with two or more authors.

    The join is followed by a shuffle on a different key, which lets Spark split partitions skewed by a hot name.
    The list collected per paper is bounded by the length of its original byline.
    """
    # Keep the title only on each paper's first row to reduce shuffle size.
    first_row_title = when(col("place") == 0, col("title")).alias("title")
    return (
        explode_authors(
            papers.where(size("authors") > 1), *group_cols, "paper_id", first_row_title
        )
        .join(authors, [*group_cols, "name"])
        .groupBy(*group_cols, "paper_id")
        .agg(
            F.max("title").alias("title"),
            sort_array(collect_list(struct("place", "id")))["id"].alias("byline"),
        )
    )


def build_edges_with_positions(
    papers: DataFrame, authors: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the same edges as `build_collab_table`, plus the author positions `place_1` and `place_2`."""
    pairs = explode_pairs(encode_bylines(papers, authors, group_cols), "byline")
    return pairs.withColumnsRenamed({"item_1": "src", "item_2": "dest"})


def build_collab_table(
    papers: DataFrame, authors: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the edge table: k(k-1)/2 rows for a paper with k authors, where `src` is the author listed earlier.

    Names are resolved to ids before pairing, which takes k lookups per paper instead of k(k-1).
    `authors` must have one row per name.
    """
    return build_edges_with_positions(papers, authors, group_cols).select(
        *group_cols, "src", "dest", "paper_id", "title"
    )


def build_graph(papers: DataFrame) -> Graph:
    """Build the co-authorship graph of `papers`. Single-author papers contribute an author id but no edges."""
    authors = build_author_table(papers)
    return Graph(authors, build_collab_table(papers, authors))


def build_name_pairs(papers: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per paper and pair of distinct author names (`name_1` < `name_2`), with the paper's `columns`."""
    author_lists = papers.select(
        *columns, sort_array(array_distinct("authors")).alias("team")
    )
    pairs = explode_pairs(author_lists, "team").drop("place_1", "place_2")
    return pairs.withColumnsRenamed({"item_1": "name_1", "item_2": "name_2"})


def _get_first_appearances(papers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        explode_authors(papers, *group_cols, "seq")
        .groupBy(*group_cols, "name")
        .agg(F.min(struct("seq", "place")).alias("first"))
    )


def _assign_author_ids(appearances: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return with_row_index(appearances, "id", ["first"], group_cols).select(
        *group_cols, "id", "name"
    )

"""Catalogue statistics by author, year, category and byline size.

Unless noted, `papers` has one row per paper and no null names, as returned by `catalogue.unique_papers`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from collabgraph.functions.dates import utc_year
from collabgraph.operators.build import build_name_pairs
from collabgraph.operators.catalogue import drop_null_elements, primary_category
from collabgraph.operators.frames import count_rows
from collabgraph.operators.pairing import explode_pairs, pairs_within_groups
from collabgraph.scratch import materialize

# HyperLogLog with 2^13 registers has a standard error of about 1.1%.
_AUTHOR_SKETCH_BITS = 13


def build_author_profiles(papers: DataFrame) -> DataFrame:
    """Return paper counts (total, sole and first author), active period and most frequent primary category per name."""
    bylines = papers.select(
        "published",
        primary_category().alias("category"),
        array_distinct("authors").alias("team"),
    )
    by_category = (
        bylines.select("*", posexplode("team").alias("place", "name"))
        .groupBy("name", "category")
        .agg(
            count("*").alias("n_papers"),
            count_if(F.size("team") == 1).alias("n_sole"),
            count_if(col("place") == 0).alias("n_first"),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
        )
    )
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("n_papers"), "category")
    )
    return by_category.groupBy("name").agg(
        *(F.sum(name).alias(name) for name in ("n_papers", "n_sole", "n_first")),
        F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"),
        F.min(category_sort_key)["category"].alias("main_category"),
    )


def compute_yearly_growth(papers: DataFrame) -> DataFrame:
    """Return the paper count, mean team size, active authors, and new and cumulative authors and pairs per UTC year."""
    dated_papers = papers.where(col("published").isNotNull())
    bylines = materialize(
        dated_papers.select(
            utc_year("published").alias("pub_year"),
            array_distinct("authors").alias("authors"),
        )
    )
    active_authors = bylines.select(
        "pub_year", explode("authors").alias("name")
    ).distinct()
    first_year = F.min("pub_year").alias("pub_year")
    counts = count_rows(
        ["pub_year"],
        n_papers=bylines,
        n_mentions=bylines.select("pub_year", explode("authors")),
        active_authors=active_authors,
        new_authors=active_authors.groupBy("name").agg(first_year),
        new_pairs=build_name_pairs(bylines, "pub_year")
        .groupBy("name_1", "name_2")
        .agg(first_year),
    )
    # An unpartitioned window is safe here: there is only one row per year.
    cumulative_window = Window.orderBy("pub_year")
    return counts.select(
        "pub_year",
        "n_papers",
        (col("n_mentions") / col("n_papers")).alias("mean_team"),
        "active_authors",
        "new_authors",
        "new_pairs",
        F.sum("new_authors").over(cumulative_window).alias("total_authors"),
        F.sum("new_pairs").over(cumulative_window).alias("total_pairs"),
    )


def compute_category_overlap(papers: DataFrame) -> DataFrame:
    """Return `shared_authors`, `jaccard` and the `cross_listed` paper count for category pairs that share an author."""
    paper_categories = materialize(
        papers.select(
            "authors",
            sort_array(array_distinct(drop_null_elements("categories"))).alias("codes"),
        )
    )
    members = paper_categories.withColumn("name", explode("authors")).select(
        "name", explode("codes").alias("category")
    )
    members = materialize(members.distinct())
    pairs = count_rows(
        ["item_1", "item_2"],
        shared_authors=pairs_within_groups(members, "category"),
        cross_listed=explode_pairs(paper_categories.select("codes"), "codes"),
    )
    category_sizes = members.groupBy("category").count()
    n_shared = col("shared_authors")
    return (
        pairs.where(n_shared > 0)
        .join(category_sizes.toDF("item_1", "size_1"), "item_1")
        .join(category_sizes.toDF("item_2", "size_2"), "item_2")
        .select(
            col("item_1").alias("category_1"),
            col("item_2").alias("category_2"),
            n_shared,
            (n_shared / (col("size_1") + col("size_2") - n_shared)).alias("jaccard"),
            "cross_listed",
        )
    )


def compute_byline_size_distribution(papers: DataFrame) -> DataFrame:
    """Return the paper count, edge row count and cumulative share of all edges for each `byline_size`."""
    size = col("byline_size").cast("long")
    counts_by_size = (
        papers.groupBy(F.size("authors").alias("byline_size"))
        .agg(count("*").alias("n_papers"))
        .withColumn("n_edges", col("n_papers") * shiftright(size * (size - 1), 1))
    )
    # An unpartitioned window is safe here: there is only one row per distinct size.
    cumulative_window = Window.orderBy("byline_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_by_size.withColumn(
        "edge_share_up_to",
        try_divide(
            F.sum("n_edges").over(cumulative_window),
            F.sum("n_edges").over(total_window),
        ),
    )


def approx_count_authors_by_category(papers: DataFrame) -> DataFrame:
    """Estimate the distinct author names per `category` and `pub_year`. A null in either column marks a total row.

    Accepts the raw catalogue, since duplicates do not change a sketch. Names are sketched once per category and year,
    and the totals are unions of those sketches.
    """
    sketches = (
        papers.where(col("published").isNotNull())
        .select(
            utc_year("published").alias("pub_year"),
            "authors",
            explode("categories").alias("category"),
        )
        .withColumn("name", explode("authors"))
        .dropna(subset=["category", "name"])
        .groupBy("category", "pub_year")
        # Hash the names first, because the sketch would otherwise ignore empty strings.
        .agg(hll_sketch_agg(xxhash64("name"), _AUTHOR_SKETCH_BITS).alias("sketch"))
    )
    return sketches.cube("category", "pub_year").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_authors")
    )

"""Author similarity, based on overlapping co-author neighbourhoods or on similar names with a shared co-author."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from collabgraph.functions.names import family_name, tokenize_name, initial
from collabgraph.functions.sets import non_empty_subsets
from collabgraph.graph import Graph
from collabgraph.operators.circles import NeighbourhoodIndex
from collabgraph.operators.lookup import with_author_name
from collabgraph.operators.pairing import pairs_within_groups
from collabgraph.scratch import materialize

SMALL_NEIGHBOURHOOD_SIZE = 10


def similar_authors(
    circles: NeighbourhoodIndex, min_jaccard: float = 0.8, min_size: int = 3
) -> DataFrame:
    """Return all pairs `id_1` < `id_2` with at least `min_size` neighbours each and `jaccard` >= `min_jaccard`.

    This is an exact set similarity join using prefix filtering (Xiao, Wang, Lin and Yu): with neighbours sorted by
    ascending degree, two neighbourhoods that meet the threshold must have overlapping prefixes. Hubs sort last, so
    sharing one does not make a pair a candidate. A small neighbourhood may have only hubs for its prefix. It then
    uses each hub subset that meets the threshold on its own as a join key, so it matches only neighbourhoods that
    contain the whole subset.
    """
    threshold = Fraction(str(min_jaccard))
    size_sum = col("size_1") + col("size_2")

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    prefixes = _build_prefix_index(circles, 1 - threshold)
    # A hub-only overlap of at most this size can meet the threshold only between small neighbourhoods.
    max_subset_size = int(SMALL_NEIGHBOURHOOD_SIZE * threshold)
    join_keys = prefixes.where(
        (col("member.degree") <= circles.max_size)
        | (col("owner.rest") > max_subset_size)
    )
    join_keys = join_keys.select(col("member.v").alias("key"), "owner")
    if circles.max_hubs:
        join_keys = join_keys.union(
            _build_hub_subset_keys(circles, max_subset_size, threshold)
        )
    join_keys = materialize(join_keys.where(col("owner.size") >= min_size))
    matches = pairs_within_groups(join_keys, "owner").select("item_1.*", "item_2.*")
    matches = matches.toDF("id_1", "size_1", "rest_1", "id_2", "size_2", "rest_2")
    candidates = materialize(
        matches.where(meets_threshold(least("rest_1", "rest_2")))
        .drop("rest_1", "rest_2")
        .distinct()
    )
    n_shared = col("shared")
    similar_pairs = circles.shared_neighbours(candidates).where(
        meets_threshold(n_shared)
    )
    return similar_pairs.select(
        "id_1", "id_2", (n_shared / (size_sum - n_shared)).alias("jaccard")
    )


def find_name_variant_pairs(graph: Graph) -> DataFrame:
    """Return author pairs that share a family name and initial (ignoring accents and case) and a co-author.

    Candidates are blocked by co-author and name key, so every generated pair is a match.
    """
    name_keys = materialize(
        graph.authors.withColumn("words", tokenize_name("name"))
        .where(F.size("words") > 1)
        .select(
            col("id").alias("v"),
            concat(initial("words"), family_name("words")).alias("spelling"),
        )
    )
    coauthor_pairs = graph.network.links.toDF("id_1", "id_2").withColumn(
        "wrote_together", lit(True)
    )
    pairs = (
        pairs_within_groups(graph.network.arcs.join(name_keys, "v"), "v")
        .groupBy(col("item_1").alias("id_1"), col("item_2").alias("id_2"))
        .agg(count("*").alias("shared_coauthors"))
        .join(coauthor_pairs, ["id_1", "id_2"], "left")
        .fillna(False)
    )
    with_names = with_author_name(
        with_author_name(pairs, graph.authors, "id_1", "name_1"),
        graph.authors,
        "id_2",
        "name_2",
    )
    return with_names.select(
        "id_1", "id_2", "name_1", "name_2", "shared_coauthors", "wrote_together"
    )


def _build_prefix_index(
    circles: NeighbourhoodIndex, prefix_fraction: Fraction
) -> DataFrame:
    """Return one row per `member` of each neighbourhood's prefix, with an `owner` struct.

    `owner` holds the vertex `id`, the neighbourhood `size` and `rest`, the number of members from this one onwards.
    """
    network = circles.network
    member = struct("degree", "v").alias("member")
    neighbours = network.arcs.join(network.degrees.toDF("v", "degree"), "v").select(
        "u", member
    )
    sorted_neighbours = (
        circles.of_ordinary(neighbours, "u")
        .groupBy("u")
        .agg(sort_array(collect_list("member")).alias("circle"))
    )
    size = F.size("circle").cast("long")
    prefix = F.slice(
        "circle",
        1,
        (size * prefix_fraction.numerator / prefix_fraction.denominator).cast("int")
        + 1,
    )
    non_hubs = sorted_neighbours.select(
        "u", size.alias("size"), posexplode(prefix).alias("skipped", "member")
    )
    # A hub's neighbourhood is not collected and sorted; all of it is treated as the prefix.
    hubs = neighbours.join(circles.hubs.toDF("u", "size"), "u").withColumn(
        "skipped", lit(0)
    )
    owner = struct(
        col("u").alias("id"), "size", (col("size") - col("skipped")).alias("rest")
    )
    return non_hubs.union(hubs.select(*non_hubs.columns)).select(
        "member", owner.alias("owner")
    )


def _build_hub_subset_keys(
    circles: NeighbourhoodIndex, max_subset_size: int, threshold: Fraction
) -> DataFrame:
    """Return a hashed join `key` and its `owner` for each qualifying hub subset of a small neighbourhood.

    A subset qualifies if it has at most `max_subset_size` hubs and covers at least `threshold` of the neighbourhood.
    """
    small_neighbourhoods = circles.signatures.join(
        circles.network.degrees.where(col("degree") <= SMALL_NEIGHBOURHOOD_SIZE), "id"
    )
    subsets = small_neighbourhoods.withColumn(
        "set", explode(non_empty_subsets("hubs.id"))
    )
    size = F.size("set").cast("long")
    is_eligible = (size <= max_subset_size) & (
        size * threshold.denominator >= col("degree") * threshold.numerator
    )
    owner = struct("id", col("degree").alias("size"), size.alias("rest"))
    return subsets.where(is_eligible).select(
        xxhash64("set").alias("key"), owner.alias("owner")
    )

"""Exact shortest-path distances of up to three hops, for tables of pairs too large to search individually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    count,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from collabgraph.graph import Graph
from collabgraph.operators.build import encode_bylines
from collabgraph.operators.circles import NeighbourhoodIndex
from collabgraph.operators.frames import union_all
from collabgraph.operators.lookup import build_name_index
from collabgraph.operators.ordering import with_row_index
from collabgraph.operators.pairing import explode_pairs
from collabgraph.operators.traversal import distances_via
from collabgraph.scratch import materialize


def new_pair_distances(graph: Graph, papers: DataFrame) -> DataFrame:
    """Compute the current distance between existing authors who share a paper that is not yet in the graph.

    Returns one row per pair (`id_1` < `id_2`), with `n_new_papers` and a `distance` of 1, 2, 3 or null.
    """
    new_papers = papers.join(
        graph.collabs.select("paper_id").distinct(), "paper_id", "left_anti"
    )
    bylines = encode_bylines(new_papers, materialize(build_name_index(graph.authors)))
    pairs = materialize(
        explode_pairs(
            bylines.select(sort_array(array_distinct("byline")).alias("team")), "team"
        )
        .groupBy(col("item_1").alias("id_1"), col("item_2").alias("id_2"))
        .agg(count("*").alias("n_new_papers"))
    )
    return pairs.join(
        short_distances(NeighbourhoodIndex(graph.network), pairs),
        ["id_1", "id_2"],
        "left",
    )


def short_distances(index: NeighbourhoodIndex, pairs: DataFrame) -> DataFrame:
    """Return the `pairs` of distinct ids (`id_1`, `id_2`) that are at most three hops apart, with their `distance`.

    Paths among non-hub vertices are found by intersecting neighbour lists. Paths that include a hub are found by one
    multi-source search from all hubs, so no neighbourhood is ever expanded through a hub.
    """
    pairs = pairs.select("id_1", "id_2")
    first_is_smaller = size("circle_1") <= size("circle_2")
    distance = when(array_contains("circle_1", col("id_2")), 1).when(
        arrays_overlap("circle_1", "circle_2"), 2
    )
    pair_distances = materialize(
        index.side_by_side(pairs).select(
            "id_1",
            "id_2",
            distance.alias("distance"),
            when(first_is_smaller, col("id_1")).otherwise(col("id_2")).alias("smaller"),
            when(first_is_smaller, col("id_2")).otherwise(col("id_1")).alias("larger"),
        )
    )
    unresolved = pair_distances.where(col("distance").isNull())
    # For each unresolved pair, expand only the endpoint with the smaller neighbour list to two hops.
    source_ids = unresolved.select(col("smaller").alias("id")).distinct()
    neighbours = (
        index.lists.join(source_ids, "id", "left_semi")
        .select("id", explode("circle"))
        .toDF("owner", "id")
    )
    two_hop_lists = index.of_ordinary(neighbours, "id").join(
        index.lists.toDF("id", "second_circle"), "id"
    )
    three_hop_pairs = unresolved.join(
        index.lists.toDF("larger", "circle"), "larger"
    ).join(
        two_hop_lists.hint("merge"),
        (col("smaller") == col("owner")) & arrays_overlap("second_circle", "circle"),
        "left_semi",
    )
    results = [
        pair_distances.where(col("distance").isNotNull()),
        three_hop_pairs.withColumn("distance", lit(3)),
    ]
    if index.max_hubs:
        hubs = with_row_index(index.hubs.select("id"), "slot", ["id"])
        results.append(
            distances_via(index.network, hubs, pairs, max_depth=3).where(
                col("distance") <= 3
            )
        )
    return (
        union_all(results)
        .groupBy("id_1", "id_2")
        .agg(F.min("distance").alias("distance"))
    )

"""Shortest-path metrics estimated from a sample of sources or pairs in each component.

Sampling is hash-based and therefore deterministic. The error depends on the sample size, not on the graph size,
and a component no larger than its sample is computed exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from collabgraph.analytics.components import find_components_with_degrees
from collabgraph.graph import Graph
from collabgraph.operators.circles import NeighbourhoodIndex
from collabgraph.operators.frames import union_all
from collabgraph.operators.network import Network
from collabgraph.operators.ordering import top_n_per_group, with_row_index
from collabgraph.operators.routes import shortest_path_links
from collabgraph.operators.traversal import WORD_BITS, distances_via, bit_parallel_bfs
from collabgraph.scratch import materialize, materialize_with_metrics

_MIN_PAIRS_PER_COMPONENT = 16


def distance_distribution(
    network: Network, max_depth: int = 10, n_sources: int = 512
) -> DataFrame:
    """Estimate `share_found`, the fraction of connected pairs within each distance `depth_max` from 1 to `max_depth`.

    The standard error is at most 0.5 / sqrt(`n_sources`).
    """
    size = col("component_size")
    sample_weight = size / least(size, lit(n_sources))
    vertices = find_components_with_degrees(network).withColumn(
        "stands_for", sample_weight
    )
    sources = top_n_per_group(
        vertices, ["component_id"], n_sources, xxhash64("id"), "id"
    )
    sources, stats = materialize_with_metrics(
        sources, n_pairs=rint(F.sum(sample_weight * (size - 1)))
    )
    seeds = sources.select("stands_for", "id", (col("place") - 1).alias("slot"))
    visited = bit_parallel_bfs(
        network,
        seeds,
        max_depth,
        words_per_row=min(math.ceil(n_sources / WORD_BITS), 8),
    )
    pair_counts = visited.groupBy("distance").agg(
        F.sum(bit_count("bits") * col("stands_for")).alias("pairs")
    )
    cumulative_counts = [
        F.sum(when(col("distance").between(1, depth), rint("pairs")))
        for depth in range(1, max_depth + 1)
    ]
    share = least(zeroifnull("found") / (stats.n_pairs or 1), lit(1.0))
    by_depth = pair_counts.agg(array(*cumulative_counts).alias("found")).select(
        posexplode("found").alias("index", "found")
    )
    return by_depth.select(
        (col("index") + 1).alias("depth_max"), share.alias("share_found")
    )


def approx_betweenness(network: Network, n_pairs: int = 2_000) -> DataFrame:
    """Estimate `betweenness` per non-isolated `id`: the fraction of all pairs' shortest paths that pass through it.

    Samples about `n_pairs` connected pairs and counts all shortest paths for each (Riondato and Upfal). The
    estimate is unbiased, and for a true value b its standard error is about sqrt(b / `n_pairs`) or less.
    """
    vertices = find_components_with_degrees(network)
    totals = vertices.agg(
        count("*").alias("ids"), F.sum((col("component_size") - 1) / 2).alias("pairs")
    ).first()
    sample = _sample_pairs(vertices, n_pairs / (totals.pairs or 1))
    network.prepare()
    links = materialize(shortest_path_links(network, sample, count_type="double"))
    is_last_hop = col("to_id") == col("target")
    path_counts = (
        links.where(is_last_hop)
        .groupBy("source", "target")
        .agg(F.sum("n_paths").alias("n_routes"))
    )
    dependency_scores = (
        links.where(~is_last_hop)
        .join(path_counts, ["source", "target"])
        .groupBy(col("to_id").alias("id"))
        .agg(F.sum(col("stands_for") * col("n_paths") / col("n_routes")).alias("pairs"))
    )
    betweenness = zeroifnull("pairs") / max(totals.ids * (totals.ids - 1) / 2, 1.0)
    return vertices.join(dependency_scores, "id", "left").select(
        "id", betweenness.alias("betweenness")
    )


def approx_pair_distances(
    graph: Graph, pairs: DataFrame, n_landmarks: int = WORD_BITS
) -> DataFrame:
    """Add an exact `connected` flag and a distance `estimate` to `pairs` (`id_1`, `id_2`).

    The estimate is the length of an actual path, so it is an upper bound. It is exact up to two hops; beyond that
    it uses the shortest path through one of the component's `n_landmarks` highest-degree vertices.
    """
    network = graph.network
    vertices = find_components_with_degrees(network)
    pair_keys = ["id_1", "id_2"]
    vertex_components = vertices.select("id", "component_id")
    connected_pairs = materialize(
        pairs.select(*pair_keys)
        .distinct()
        .join(vertex_components.toDF("id_1", "component_id"), "id_1")
        .join(vertex_components.toDF("id_2", "component_id"), ["id_2", "component_id"])
        .select(*pair_keys)
    )
    landmarks = top_n_per_group(
        vertices, ["component_id"], n_landmarks, desc("degree"), "id"
    )
    candidate_distances = [
        connected_pairs.join(
            network.arcs.toDF(*pair_keys), pair_keys, "left_semi"
        ).withColumn("distance", lit(1)),
        NeighbourhoodIndex(network)
        .shared_neighbours(connected_pairs)
        .withColumn("distance", lit(2)),
        distances_via(
            network,
            landmarks.select("id", (col("place") - 1).alias("slot")),
            connected_pairs,
        ),
    ]
    min_distances = (
        union_all(candidate_distances)
        .groupBy(*pair_keys)
        .agg(F.min("distance").alias("distance"))
    )
    estimate = when(col("id_1") == col("id_2"), 0).otherwise(col("distance"))
    connected = estimate.isNotNull().alias("connected")
    return pairs.join(min_distances, pair_keys, "left").select(
        *pairs.columns, connected, estimate.alias("estimate")
    )


def _sample_pairs(vertices: DataFrame, rate: float) -> DataFrame:
    """Sample a fraction `rate` of each component's pairs as path queries, each with a sample weight (`stands_for`).

    Vertices are arranged on a ring in hash order. Pairs at offset 1 on the ring are taken first, then those at
    offset 2, and so on; run to completion, this would enumerate every pair exactly once.
    """
    size = col("component_size")
    total_pairs = size * ((size - 1) / 2)
    sample_size = least(
        greatest(ceil(total_pairs * rate), lit(_MIN_PAIRS_PER_COMPONENT)), total_pairs
    ).cast("long")
    hashed_vertices = vertices.where(size > 2).withColumns(
        {"lot": xxhash64("id"), "quota": sample_size}
    )
    ring = with_row_index(hashed_vertices, "seat", ["lot", "id"], ["component_id"])
    sampled_vertices = materialize(ring.where(col("seat") <= col("quota")))
    offsets = sequence(lit(1), ceil((col("quota") - col("seat")) / size))
    return (
        sampled_vertices.where(col("seat") < col("quota"))
        .withColumn("apart", explode(offsets))
        .select(
            "component_id",
            ((col("seat") + col("apart")) % size).alias("seat"),
            col("id").alias("source"),
            size.alias("depth_max"),
            (total_pairs / col("quota")).alias("stands_for"),
        )
        .join(
            sampled_vertices.select("component_id", "seat", col("id").alias("target")),
            ["component_id", "seat"],
        )
        .select("source", "target", "depth_max", "stands_for")
    )

"""Locality-aware graph partitioning for jobs where every vertex receives messages from all its neighbours.

Co-authors form clusters, so many edges stay within a block and cross-block edges tend to share endpoints. Each step
then shuffles one message per vertex and neighbouring block, compared with one per edge for `Network.send`.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, min_by, when, xxhash64

from collabgraph.operators.network import MIN_PARTITION_ROWS, Network
from collabgraph.operators.ordering import with_preceding_aggregates
from collabgraph.scratch import discard, materialize

# Per-vertex overhead, measured in arcs, that is added to its degree when sizing blocks.
_VERTEX_LOAD = 4


def partition_by_neighbourhood(network: Network, arcs_per_block: int) -> DataFrame:
    """Return the `id`, `degree` and assigned `block` of every non-isolated vertex.

    Vertices are sorted by the vertex reached after following min-hash neighbours for three hops, then split into
    blocks of equal load. Excluding its last vertex, each block has fewer than `arcs_per_block` arcs.
    """
    n_arcs = 2 * network.n_links
    parallelism = network.links.sparkSession.sparkContext.defaultParallelism
    arcs_per_block = min(
        arcs_per_block, max(math.ceil(n_arcs / parallelism), MIN_PARTITION_ROWS)
    )
    if n_arcs <= arcs_per_block:
        return network.degrees.withColumn(
            "block", floor(col("degree") / arcs_per_block)
        )

    min_hash_endpoint = when(xxhash64("v") < xxhash64("u"), col("v")).otherwise(
        col("u")
    )
    parent = min_by(min_hash_endpoint, xxhash64(min_hash_endpoint)).alias("first")
    vertices = materialize(
        network.arcs.groupBy(col("u").alias("id")).agg(
            count("*").alias("degree"), parent
        )
    )
    parents = vertices.select("id", "first")
    with_ancestors = vertices.join(parents.toDF("first", "second"), "first").join(
        parents.toDF("second", "third"), "second"
    )
    loads = with_ancestors.withColumn("load", col("degree") + _VERTEX_LOAD)
    ordered = with_preceding_aggregates(
        loads, ["third", "second", "first", "id"], [], sums={"before": "load"}
    )
    blocks = materialize(
        ordered.select(
            "id", "degree", floor(col("before") / arcs_per_block).alias("block")
        )
    )
    discard(vertices)
    return blocks

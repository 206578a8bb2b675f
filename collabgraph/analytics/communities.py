"""Community detection using the Louvain method with synchronous vertex moves.

A vertex's `volume` is the sum of the degrees of the authors it represents. A community's `total` is the sum of the
volumes of its vertices.
"""

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from collabgraph.operators.frames import union_all, with_group_totals
from collabgraph.operators.inboxes import PartitionedArcs
from collabgraph.operators.network import Network
from collabgraph.scratch import (
    discard,
    release_shuffle_files,
    materialize,
    materialize_with_metrics,
)

# If all vertices moved in the same iteration, neighbours would oscillate between each other's communities.
_MOVABLE_VERTEX_PERCENT = 70


def detect_communities(network: Network, min_gain: float = 0.002) -> DataFrame:
    """Return `id`, `community_id` (the lowest member id) and `community_size` for every non-isolated vertex.

    In each iteration, vertices move to the neighbouring community with the highest modularity gain. Once an iteration
    gains less than `min_gain`, the communities become the vertices of the next, much smaller level. This repeats
    until a whole level gains less than `min_gain`. Labels propagate only along edges, so no community spans two
    connected components. The result is deterministic.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive.")
    links = network.links.select("u", "v", lit(1).alias("weight"))
    assignments = network.degrees.select("id", "id", "degree").toDF(
        "id", "community", "total"
    )
    membership = assignments.drop("total")
    seeds = itertools.count()
    gain = min_gain
    while network.n_links and gain >= min_gain:
        coarse_network = Network(_aggregate_community_edges(links, assignments))
        links = coarse_network.links
        if not coarse_network.n_links:
            break
        with PartitionedArcs(coarse_network) as arcs:
            assignments, gain = _optimize_modularity(
                arcs,
                _init_singleton_communities(assignments),
                2 * network.n_links,
                min_gain,
                seeds,
            )
        assignments = materialize(assignments)
        community_mapping = assignments.select("id", "community").toDF(
            "part", "community"
        )
        # A community with no external edges is absent from this level and keeps its label.
        remapped = membership.toDF("id", "part").join(community_mapping, "part", "left")
        membership = remapped.select(
            "id", coalesce("community", "part").alias("community")
        )
    aggregations = {"community_id": (F.min, "id"), "community_size": (F.sum, lit(1))}
    return with_group_totals(materialize(membership), "community", **aggregations).drop(
        "community"
    )


def _optimize_modularity(
    arcs: PartitionedArcs,
    assignments: DataFrame,
    n_arcs: int,
    min_gain: float,
    seeds: Iterator[int],
) -> tuple[DataFrame, float]:
    """Run the local moving phase from `assignments` and return the best assignments and their modularity gain.

    Each iteration measures the gain of its input, not of the moves it makes.
    """
    best_assignments = assignments
    best_gain = -math.inf
    materialized_dfs = []
    while True:
        seed = next(seeds)
        moves = union_all(
            _select_best_moves(messages, n_arcs, seed)
            for messages in arcs.send(assignments)
        )
        updated, stats = materialize_with_metrics(moves, gain=F.sum("staying"))
        gain = round(stats.gain / n_arcs, 9)
        if gain < best_gain + min_gain:
            discard(updated)
            return (
                (assignments, gain)
                if gain > best_gain
                else (best_assignments, best_gain)
            )
        best_assignments, best_gain = assignments, gain
        assignments = with_group_totals(
            updated.drop("staying"), "community", total=(F.sum, "volume")
        )
        materialized_dfs.append(updated)
        discard(*materialized_dfs[:-2])
        release_shuffle_files(updated.sparkSession, stats.n_rows)


def _aggregate_community_edges(links: DataFrame, assignments: DataFrame) -> DataFrame:
    """Sum the edge weights between communities. `both_volumes` is used to derive a message receiver's volume."""
    vertex_communities = assignments.select("id", "community", "total")
    return (
        links.join(vertex_communities.toDF("u", "a", "total_a"), "u")
        .join(vertex_communities.toDF("v", "b", "total_b"), "v")
        .where(col("a") != col("b"))
        .groupBy(least("a", "b").alias("u"), greatest("a", "b").alias("v"))
        .agg(
            F.sum("weight").alias("weight"),
            F.max(col("total_a") + col("total_b")).alias("both_volumes"),
        )
    )


def _init_singleton_communities(assignments: DataFrame) -> DataFrame:
    """Collapse each community into a single vertex, assigned to its own community."""
    communities = assignments.select("community", "total").distinct()
    return communities.withColumns({"id": col("community"), "volume": col("total")})


def _select_best_moves(messages: DataFrame, n_arcs: int, seed: int) -> DataFrame:
    """Return each vertex's `id`, `volume` and `community` after one iteration.

    The `staying` column is the gain from remaining in the current community, relative to being a singleton.
    """
    is_self_message = col("sender") == col("id")
    volume = col("volume")
    total = col("total")
    receiver_columns = {
        "volume": when(is_self_message, volume).otherwise(col("both_volumes") - volume),
        "total": when(is_self_message, total - volume).otherwise(total),
    }
    gain = zeroifnull(F.sum("weight")) - volume * (F.min("total") / n_arcs)
    best_community = F.min(struct(-col("gain"), "community"))["community"]
    return (
        messages.withColumns(receiver_columns)
        .groupBy("block", "id", "volume", "community")
        .agg(gain.alias("gain"), F.max(is_self_message).alias("is_home"))
        .where(
            col("is_home")
            | (pmod(xxhash64("id", lit(seed)), lit(100)) < _MOVABLE_VERTEX_PERCENT)
        )
        .groupBy("block", "id", "volume")
        .agg(
            best_community.alias("community"),
            F.max(when(col("is_home"), col("gain"))).alias("staying"),
        )
        .drop("block")
    )

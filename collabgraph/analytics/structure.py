"""Structure of each connected component: diameter bounds and articulation points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    size,
    struct,
)

from collabgraph.analytics.components import (
    component_labels,
    find_components_with_degrees,
)
from collabgraph.graph import Graph
from collabgraph.operators.frames import union_all
from collabgraph.operators.lookup import with_author_name
from collabgraph.operators.network import Network
from collabgraph.operators.traversal import breadth_first_search
from collabgraph.scratch import materialize


def compute_diameter_bounds(network: Network, sweeps: int = 2) -> DataFrame:
    """Return a `lower_bound` and `upper_bound` on each component's diameter, and two ids `lower_bound` hops apart.

    A BFS that reaches depth e bounds the diameter between e and 2e. The first sweep starts at the highest-degree
    vertex, which keeps the upper bound low; each later sweep starts at the farthest vertex of the previous one, which
    raises the lower bound. All components are searched in parallel.
    """
    component_cols = ["component_id", "component_size"]
    seeds = _get_max_degree_vertices(find_components_with_degrees(network))
    sweep_results = []
    for _ in range(sweeps):
        visited = breadth_first_search(
            network, seeds.select(*component_cols, col("id").alias("start"), "id")
        )
        farthest = visited.groupBy(*component_cols, "start").agg(
            F.max(struct("distance", "id")).alias("end")
        )
        seeds = materialize(farthest.select(*component_cols, "start", "end.*"))
        sweep_results.append(seeds)
    bounds = (
        union_all(sweep_results)
        .groupBy(*component_cols)
        .agg(
            F.max(struct("distance", "start", "id")).alias("longest"),
            F.min("distance").alias("radius"),
        )
    )
    return bounds.select(
        *component_cols,
        col("longest.distance").alias("lower_bound"),
        least(col("radius") * 2, col("component_size") - 1)
        .cast("int")
        .alias("upper_bound"),
        least("longest.start", "longest.id").alias("id_1"),
        greatest("longest.start", "longest.id").alias("id_2"),
    )


def find_articulation_points(graph: Graph) -> DataFrame:
    """Return the authors whose removal splits their component into `n_pieces`, with `n_cut_off` ids outside the largest.

    Uses the Tarjan-Vishkin algorithm on a BFS forest, which avoids depth-first search. Tree edges that lie on a
    common cycle form a block (biconnected component). Removing a vertex disconnects the subtrees of its children,
    one piece per block, except for those in the same block as the edge to its parent.
    """
    network = graph.network
    seeds = _get_max_degree_vertices(find_components_with_degrees(network)).select(
        "component_size", "id"
    )
    tree = materialize(breadth_first_search(network, seeds, paths=True))
    subtree_sizes = (
        tree.select(explode("path").alias("id"))
        .groupBy("id")
        .agg(count("*").alias("subtree"))
    )
    vertices = materialize(
        tree.join(component_labels(_find_cycle_edge_pairs(network, tree)), "id", "left")
        .join(subtree_sizes, "id")
        .select(
            "id",
            "parent_id",
            "component_size",
            "subtree",
            coalesce("label", "id").alias("block"),
        )
    )
    split_stats = (
        vertices.where(col("parent_id").isNotNull())
        .groupBy(col("parent_id").alias("id"), "block", "component_size")
        .agg(F.sum("subtree").alias("size"))
        .join(vertices, ["id", "block"], "left_anti")
        .groupBy("id", "component_size")
        .agg(
            count("*").alias("n_below"),
            F.sum("size").alias("below"),
            F.max("size").alias("largest_below"),
        )
    )
    n_remaining = col("component_size") - 1
    parent_side_size = n_remaining - col("below")
    cut_vertices = split_stats.select(
        "id",
        (col("n_below") + (parent_side_size > 0).cast("long")).alias("n_pieces"),
        (n_remaining - greatest("largest_below", parent_side_size)).alias("n_cut_off"),
    ).where(col("n_pieces") > 1)
    return with_author_name(cut_vertices, graph.authors, "id", "name").select(
        "id", "name", "n_pieces", "n_cut_off"
    )


def _get_max_degree_vertices(vertices: DataFrame) -> DataFrame:
    max_degree_id = F.max(struct("degree", "id"))["id"]
    return vertices.groupBy("component_id", "component_size").agg(
        max_degree_id.alias("id")
    )


def _find_cycle_edge_pairs(network: Network, tree: DataFrame) -> DataFrame:
    """Return enough pairs (`u`, `v`) of tree edges on a common cycle to span each biconnected component.

    A tree edge is identified by its child vertex. Each non-tree edge closes a cycle that runs from both of its
    endpoints up to their lowest common ancestor.
    """
    paths = tree.select("id", "parent_id", "path")
    n_common_ancestors = size(array_intersect("path_u", "path_v"))
    non_tree_edges = materialize(
        network.links.join(paths.toDF("u", "parent_u", "path_u"), "u")
        .join(paths.toDF("v", "parent_v", "path_v"), "v")
        .where(
            ~col("parent_u").eqNullSafe(col("v"))
            & ~col("parent_v").eqNullSafe(col("u"))
        )
        .select("u", "v", n_common_ancestors.alias("common"))
    )
    ancestor_pairs = (
        non_tree_edges.select(explode(array("u", "v")).alias("id"), "common")
        .groupBy("id")
        .agg(F.min("common").alias("common"))
        .join(paths, "id")
        .select(
            "id",
            explode(
                F.slice("path", col("common") + 1, size("path") - col("common") - 1)
            ),
        )
    )
    return materialize(non_tree_edges.select("u", "v").union(ancestor_pairs))

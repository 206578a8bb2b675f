"""The links on all shortest paths between two authors. Paths are counted, never enumerated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, when

from collabgraph.graph import Graph
from collabgraph.operators.balls import path_count_aggregator
from collabgraph.operators.frames import union_all
from collabgraph.operators.network import Network
from collabgraph.operators.paths import DEFAULT_DEPTH_BY_NAME, SEARCH_KEY, name_searches
from collabgraph.operators.two_sided import BidirectionalSearch
from collabgraph.scratch import broadcast_if_small, materialize_with_metrics


def shortest_path_links_by_name(
    graph: Graph, requests: DataFrame, depth_max: int = DEFAULT_DEPTH_BY_NAME
) -> DataFrame:
    """Return `shortest_path_links` for each row of `requests` (`source_name`, `target_name`)."""
    searches = name_searches(graph, requests, depth_max)
    links = shortest_path_links(graph.network, searches.select(*SEARCH_KEY))
    return searches.join(links, SEARCH_KEY).drop("source", "target")


def shortest_path_links(
    network: Network, searches: DataFrame, count_type: str = "long"
) -> DataFrame:
    """Return one row per search and link on any of its shortest paths.

    `from_id` is the endpoint nearer the source, `hop` the distance of `to_id` from the source, and `n_paths` the
    number of shortest paths that use the link.

    The search counts the shortest paths from each endpoint to every visited vertex (`ways`). Backtracking level by
    level from the meeting vertices to each endpoint then counts the paths from each vertex to the opposite endpoint
    (`beyond`). A link's path count is the product of the two.
    """
    search = BidirectionalSearch(network, searches, path_count_aggregator(count_type))
    walk_states = inline(
        array(
            _build_walk_state("ahead", beyond="behind"),
            _build_walk_state("behind", beyond="ahead"),
        )
    )
    seeds = (
        search.middles()
        .select("search", "distance", "id", walk_states)
        .hint("rebalance")
    )
    seeds, seed_stats = materialize_with_metrics(seeds, depth=F.max("depth"))

    steps, n_step_rows = [], 0
    for depth in range(seed_stats.depth or 1, 0, -1):
        frontier = (
            union_all([seeds.where(col("depth") == depth), *steps[-1:]])
            .groupBy("search", "distance", "ball", "is_source", "depth", "id")
            .agg(F.sum("beyond").alias("beyond"))
        )
        parent_level = search.balls.rows.where(col("depth") == depth - 1)
        parent_level = parent_level.select("ball", "id", col("trail").alias("ways"))
        # Many walks share a vertex, especially a hub, so fetch its links once and join on their other endpoint.
        max_frontier_rows = seed_stats.n_rows + n_step_rows
        neighbours = network.send(frontier.select("id").distinct(), max_frontier_rows)
        frontier = broadcast_if_small(
            frontier.withColumnRenamed("id", "sender"), max_frontier_rows
        )
        step = parent_level.join(neighbours, "id").join(frontier, ["sender", "ball"])
        step, stats = materialize_with_metrics(
            step.withColumn("depth", col("depth") - 1)
        )
        steps.append(step)
        n_step_rows = stats.n_rows

    to_source = col("is_source")
    depth = col("depth")
    return union_all(steps).select(
        "search.*",
        when(to_source, col("id")).otherwise(col("sender")).alias("from_id"),
        when(to_source, col("sender")).otherwise(col("id")).alias("to_id"),
        when(to_source, depth + 1).otherwise(col("distance") - depth).alias("hop"),
        (col("ways") * col("beyond")).alias("n_paths"),
    )


def _build_walk_state(side: str, beyond: str) -> Column:
    return col(side).dropFields("trail").withField("beyond", col(f"{beyond}.trail"))

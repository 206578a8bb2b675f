"""Depth-limited minimum-cost paths over weighted edges, where the cheapest path may not have the fewest hops."""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    concat,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    reverse,
    struct,
    when,
)

from collabgraph.graph import Graph
from collabgraph.operators.frames import union_all
from collabgraph.operators.network import Network, weighted_links
from collabgraph.operators.partitioning import repartition_by_row_count
from collabgraph.operators.paths import DEFAULT_DEPTH_BY_NAME, SEARCH_KEY, name_searches
from collabgraph.scratch import checkpoint_with_metrics, materialize


@dataclass(frozen=True)
class PathCost:
    """Path cost function. `combine` merges two subpath costs, never to less than either; `empty` is its identity."""

    combine: Callable[[Column, Column], Column]
    empty: float | int


TOTAL_WEIGHT = PathCost(operator.add, empty=0.0)
MAX_EDGE_WEIGHT = PathCost(greatest, empty=-(2**63))


def find_strongest_paths(
    graph: Graph, requests: DataFrame, depth_max: int = DEFAULT_DEPTH_BY_NAME
) -> DataFrame:
    """Return each request with its minimum `cost` and a matching `path`, omitting requests with no path.

    An edge's cost is the reciprocal of its number of co-authored papers, which favours close collaborators.
    """
    searches = name_searches(graph, requests, depth_max)
    links = weighted_links(graph.collabs).select(
        "u", "v", (1 / col("n_papers")).alias("weight")
    )
    with Network(links) as network:
        paths = find_min_cost_paths(network, searches, TOTAL_WEIGHT, with_path=True)
    return searches.join(paths, SEARCH_KEY).drop("source", "target")


def find_min_cost_paths(
    network: Network, searches: DataFrame, cost: PathCost, with_path: bool = False
) -> DataFrame:
    """Find the minimum `cost` per distinct (`source`, `target`, `depth_max`), breaking ties by fewest `hops`.

    The search is bidirectional: every path splits into two subpaths of at most half the depth limit, so only those
    subpaths are computed, once per distinct endpoint.
    """
    searches = materialize(
        searches.select(*SEARCH_KEY).dropna().where(col("depth_max") >= 0).distinct()
    )
    radius = {
        "source": ceil(col("depth_max") / 2),
        "target": floor(col("depth_max") / 2),
    }
    endpoints = array(
        *(
            struct(col(side).alias("root"), max_hops.alias("radius"))
            for side, max_hops in radius.items()
        )
    )
    roots = (
        searches.select(inline(endpoints))
        .groupBy("root")
        .agg(F.max("radius").alias("radius"))
    )
    subpaths = _run_bellman_ford(network, roots, cost, with_path)
    subpaths = subpaths.select(
        "root", "id", struct(*subpaths.drop("root", "id", "radius").columns)
    )

    head, tail = col("head"), col("tail")
    path_fields = [
        cost.combine(head["cost"], tail["cost"]).alias("cost"),
        (head["hops"] + tail["hops"]).alias("hops"),
    ]
    if with_path:
        path_fields.append(
            concat(head["path"], F.slice(reverse(tail["path"]), 2, tail["hops"])).alias(
                "path"
            )
        )
    join_inputs = searches.join(
        subpaths.toDF("target", "id", "tail"), "target"
    ), subpaths.toDF("source", "id", "head")
    n_rows = sum(df.count() for df in join_inputs)
    tails, heads = (
        repartition_by_row_count(df, n_rows, "id", "source") for df in join_inputs
    )
    return (
        tails.join(heads.hint("merge"), ["id", "source"])
        .where((head["hops"] <= radius["source"]) & (tail["hops"] <= radius["target"]))
        .groupBy(*SEARCH_KEY)
        .agg(F.min(struct(*path_fields)).alias("best"))
        .select(*SEARCH_KEY, "best.*")
    )


def _run_bellman_ford(
    network: Network, roots: DataFrame, cost: PathCost, with_path: bool
) -> DataFrame:
    """Run Bellman-Ford from every root, returning a row for each hop count that lowers a vertex's cost.

    A single edge partition emits candidates for every root, so they are counted and repartitioned before aggregation.
    """
    key_cols = ["id", "root", "radius"]
    initial_state = {"id": col("root"), "hops": lit(0), "cost": lit(cost.empty)}
    agg_exprs = [
        (F.min("hops") + 1).alias("hops"),
        F.min("cost").alias("cost"),
        F.min("known").alias("known"),
    ]
    if with_path:
        initial_state["path"] = array("root")
        candidate = when(col("cost").isNotNull(), struct("cost", "path"))
        agg_exprs.append(
            array_append(F.min(candidate)["path"], col("id")).alias("path")
        )
    can_expand = col("hops") < col("radius")
    next_cost = cost.combine(col("cost"), col("weight"))
    is_better = col("known").isNull() | (col("cost") < col("known"))

    level, stats = checkpoint_with_metrics(
        roots.withColumns(initial_state), growing=count_if(can_expand)
    )
    levels, n_known = [level], stats.n_rows
    while stats.growing:
        candidates = network.send(level.where(can_expand), stats.growing).withColumn(
            "cost", next_cost
        )
        known_costs = (
            union_all(levels)
            .where(col("radius") >= len(levels))
            .select(*key_cols, col("cost").alias("known"))
        )
        combined = repartition_by_row_count(
            union_all([candidates, known_costs]).drop("sender", "weight"),
            candidates.count() + n_known,
            *key_cols
        )
        improved = (
            combined.groupBy(*key_cols).agg(*agg_exprs).where(is_better).drop("known")
        )
        level, stats = checkpoint_with_metrics(improved, growing=count_if(can_expand))
        levels.append(level)
        n_known += stats.n_rows
    return materialize(union_all(levels).hint("rebalance"))

"""Scheduling for bidirectional BFS: which frontiers to expand next and when each search terminates.

A ball is the set of vertices visited from one endpoint. An active search expands its cheaper frontier, or both if
the cost is negligible. It terminates when its balls intersect, when either frontier is empty, or when their depths
add up to its depth limit (`reach`). Balls expand one hop at a time and are checked for intersection after each hop,
so once they overlap, every shortest path crosses both frontiers.

This policy has two implementations. For a few searches, frontier depths and costs are tracked on the driver, which
halves the Spark jobs per step. Larger batches track them in a DataFrame. The balls are always distributed.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from collabgraph.operators.balls import MultiSourceBfs
from collabgraph.operators.frames import union_all
from collabgraph.scratch import (
    broadcast_if_small,
    coalesce_if_small,
    materialize,
    materialize_with_metrics,
)

# A step's startup overhead roughly equals the time to deliver this many messages. Active searches share this budget.
FREE_MESSAGES = 500_000

_OUTCOME = pa.schema(
    {"number": pa.int64(), "distance": pa.int32()}
    | {
        side: pa.struct({"ball": pa.int64(), "depth": pa.int32(), "size": pa.int64()})
        for side in ("ahead", "behind")
    }
)


class SearchResult(NamedTuple):
    """The BFS state (`balls`) and `outcomes`: each `search` with its final frontiers and `distance`, if found.

    `ahead` is the source's frontier and `behind` the target's, each with `ball`, `depth` and `size`.
    """

    balls: MultiSourceBfs
    outcomes: DataFrame


class _Frontier(NamedTuple):
    ball: int
    depth: int
    size: int
    cost: int


def run_searches_on_driver(
    searches: DataFrame, start: Callable[[DataFrame], MultiSourceBfs]
) -> SearchResult:
    """Run a bounded number of searches, tracking frontier statistics on the driver.

    `searches` must be materialized and contain `search`, `number`, `reach` and the `roots` of both endpoints.
    """
    search_rows = searches.select("number", "reach", "roots").collect()
    ball_by_root = {
        root: ball
        for ball, root in enumerate(
            dict.fromkeys(root for row in search_rows for root in row.roots)
        )
    }
    roots_array = _array_literal(
        [root.asDict() for root in ball_by_root], searches.schema["roots"].dataType
    )
    roots = searches.sparkSession.range(1, numPartitions=1).select(
        posexplode(roots_array).alias("ball", "root")
    )
    bfs = start(roots.select(col("ball").cast("long"), "root.*"))

    active = {
        row.number: (row.reach, *map(ball_by_root.get, row.roots))
        for row in search_rows
    }
    frontiers = [_Frontier(ball, 0, 1, 0) for ball in range(len(ball_by_root))]
    outcomes = []
    to_expand = set(range(len(frontiers)))
    while active:
        level_stats, distances = _collect_level_stats(bfs, frontiers, active)
        for ball in to_expand:
            frontiers[ball] = _Frontier(
                ball, frontiers[ball].depth, *level_stats.get(ball, (0, 0))
            )

        to_expand, message_budget = set(), FREE_MESSAGES / max(
            len(active) - len(distances), 1
        )
        for search_id, (max_depth, source, target) in list(active.items()):
            forward = frontiers[source]
            backward = frontiers[target]
            remaining_hops = max_depth - forward.depth - backward.depth
            if (
                search_id in distances
                or min(remaining_hops, forward.size, backward.size) <= 0
            ):
                outcomes.append(
                    dict(
                        zip(
                            _OUTCOME.names,
                            (
                                search_id,
                                distances.get(search_id),
                                forward[:3],
                                backward[:3],
                            ),
                        )
                    )
                )
                del active[search_id]
            elif (
                remaining_hops > 1
                and max(forward.cost, backward.cost) <= message_budget
            ):
                to_expand |= {source, target}
            else:
                to_expand.add(source if forward.cost <= backward.cost else target)

        if to_expand:
            steps_behind = _steps_behind_frontier(frontiers, to_expand)
            n_messages = sum(frontiers[ball].size for ball in to_expand)
            bfs.widen(
                bfs.rows.where(steps_behind == 0),
                bfs.rows.where(steps_behind <= 1),
                n_messages,
            )
        for ball in to_expand:
            # Use the previous frontier's cost as an estimate of the new frontier's size until it is measured.
            frontiers[ball] = _Frontier(
                ball, frontiers[ball].depth + 1, frontiers[ball].cost, 0
            )
    outcomes_df = searches.sparkSession.createDataFrame(
        pa.Table.from_pylist(outcomes, _OUTCOME)
    )
    return SearchResult(bfs, searches.join(broadcast(outcomes_df), "number"))


def run_searches_distributed(
    searches: DataFrame, n_searches: int, start: Callable[[DataFrame], MultiSourceBfs]
) -> SearchResult:
    """Like `run_searches_on_driver`, but keep the state in a DataFrame to support any number of searches."""
    roots = searches.select(explode("roots").alias("root")).distinct()
    roots = materialize(roots.withColumn("ball", monotonically_increasing_id()))
    bfs = start(roots.select("ball", "root.*"))
    state = searches
    for index, side in enumerate(("ahead", "behind")):
        state = (
            state.withColumn("root", col("roots")[index])
            .join(roots, "root")
            .drop("root")
        )
        state = state.withColumn(side, _frontier_struct(lit(0), lit(1), lit(0))).drop(
            "ball"
        )

    forward = col("ahead")
    backward = col("behind")
    remaining_hops = col("reach") - forward.depth - backward.depth
    is_active = col("distance").isNull() & (
        least(remaining_hops, forward["size"], backward["size"]) > 0
    )
    to_expand = roots.select("ball", lit(0).alias("depth"))
    n_active = n_searches
    outcomes = []
    while True:
        level_stats = (
            bfs.levels[-1]
            .groupBy("ball")
            .agg(count("*").alias("size"), F.sum("cost").alias("cost"))
        )
        frontier = _frontier_struct(
            col("depth"), zeroifnull("size"), zeroifnull("cost")
        ).alias("front")
        frontiers = materialize(
            to_expand.join(level_stats, "ball", "left").select("ball", frontier)
        )
        frontiers = broadcast_if_small(frontiers, 2 * n_active)
        for side in ("ahead", "behind"):
            state = state.withColumn("ball", col(side).ball).join(
                frontiers, "ball", "left"
            )
            state = state.withColumn(side, coalesce("front", side)).drop(
                "ball", "front"
            )
        distances = (
            find_meeting_vertices(bfs, state, n_active)
            .groupBy("number")
            .agg(F.min("length").alias("distance"))
        )
        state, stats = materialize_with_metrics(
            state.join(distances, "number", "left"), n_open=count_if(is_active)
        )
        outcomes.append(state.where(~is_active))
        if not (n_active := stats.n_open):
            return SearchResult(bfs, union_all(outcomes))

        state = state.where(is_active).drop("distance")
        expand_both = (remaining_hops > 1) & (
            greatest(forward.cost, backward.cost) <= FREE_MESSAGES / n_active
        )
        cheaper = when(forward.cost <= backward.cost, forward).otherwise(backward)
        to_expand = state.select(
            inline(
                when(expand_both, array(forward, backward)).otherwise(array(cheaper))
            )
        )
        to_expand, stats = materialize_with_metrics(
            to_expand.distinct(), n_messages=F.sum("size")
        )
        visited = bfs.rows.join(
            broadcast_if_small(
                to_expand.selectExpr("ball", "depth AS front"), stats.n_rows
            ),
            "ball",
        )
        bfs.widen(
            visited.where("depth = front").drop("front"),
            visited.where("depth >= front - 1"),
            stats.n_messages,
        )
        to_expand = to_expand.select("ball", (col("depth") + 1).alias("depth"))


def find_meeting_vertices(
    bfs: MultiSourceBfs, searches: DataFrame, n_searches: int
) -> DataFrame:
    """Return each `id` on a search's smaller frontier that the other side has visited, with the path `length` via it.

    `near` and `far` hold the vertex's BFS state on each side: `ball`, `is_source`, `depth` and `trail`.
    """
    sides = when(col("ahead.size") <= col("behind.size"), array("ahead", "behind"))
    sides = sides.otherwise(array("behind", "ahead"))
    probes = searches.withColumns(
        {"ball": sides[0].ball, "depth": sides[0].depth, "other": sides[1].ball}
    )
    vertex_state = struct("ball", "is_source", "depth", "trail")
    near = bfs.rows.select("ball", "depth", "id", vertex_state.alias("near"))
    far = bfs.rows.select(col("ball").alias("other"), "id", vertex_state.alias("far"))
    matched = near.join(broadcast_if_small(probes, n_searches), ["ball", "depth"])
    matched = matched.join(broadcast_if_small(far, bfs.n_rows), ["other", "id"])
    return matched.withColumn("length", col("near.depth") + col("far.depth"))


def _collect_level_stats(
    bfs: MultiSourceBfs, frontiers: list[_Frontier], active: dict[int, tuple]
) -> tuple[dict, dict]:
    """Collect the latest level's size and cost per ball, and the distance of each search whose balls intersect."""
    probes = [[] for _ in frontiers]
    for search_id, (_, *sides) in active.items():
        smaller, larger = sorted(sides, key=lambda ball: frontiers[ball].size)
        probes[smaller].append({"number": search_id, "ball": larger})
    max_rows = bfs.n_rows * (1 + max(map(len, probes)))
    probes = _array_literal(probes, "array<array<struct<number: long, ball: long>>>")[
        col("ball").cast("int")
    ]
    steps_behind = _steps_behind_frontier(
        frontiers, {ball for _, *sides in active.values() for ball in sides}
    )

    probe_rows = bfs.rows.where(steps_behind == 0).select("id", "depth", inline(probes))
    visited = bfs.rows.where(steps_behind <= 1).select(
        "id", "ball", col("depth").alias("own_depth")
    )
    probe_list = collect_list(
        when(col("number").isNotNull(), struct("number", "depth"))
    ).alias("visitors")
    grouped = coalesce_if_small(union_all([probe_rows, visited]), max_rows).groupBy(
        "ball", "id"
    )
    matched = (
        grouped.agg(F.min("own_depth").alias("own_depth"), probe_list)
        .dropna()
        .select("own_depth", inline("visitors"))
    )
    distances = matched.groupBy("number").agg(
        F.min(col("depth") + col("own_depth")).alias("length")
    )
    latest_level = coalesce_if_small(bfs.levels[-1], bfs.n_rows).groupBy("ball")
    rows = union_all(
        [
            distances,
            latest_level.agg(count("*").alias("size"), F.sum("cost").alias("cost")),
        ]
    ).collect()
    level_stats = {
        row.ball: (row.size, row.cost) for row in rows if row.ball is not None
    }
    return level_stats, {
        row.number: row.length for row in rows if row.number is not None
    }


def _steps_behind_frontier(frontiers: list[_Frontier], among: set[int]) -> Column:
    """Return how many levels a row is behind its ball's frontier, or null if the ball is not in `among`."""
    depths = _array_literal(
        [frontier.depth if frontier.ball in among else None for frontier in frontiers],
        "array<int>",
    )
    return depths[col("ball").cast("int")] - col("depth")


def _frontier_struct(depth: Column, size: Column, cost: Column) -> Column:
    return struct(
        "ball",
        depth.alias("depth"),
        size.cast("long").alias("size"),
        cost.cast("long").alias("cost"),
    )


def _array_literal(values: list, kind) -> Column:
    """Build an array from a single JSON literal to avoid one query plan node per value."""
    return from_json(lit(json.dumps(values)), kind)

"""Bidirectional breadth-first search for many source-target pairs at once.

Each distinct endpoint has one BFS ball (its visited set), shared by all searches from or to it. An active search
expands whichever side is cheaper and finishes when its two balls intersect. A hub is therefore usually reached from
both sides and never expanded. If it is expanded, that happens once per distinct endpoint, not once per search.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from collabgraph.operators.balls import NO_PATH_TRACKING, MultiSourceBfs, PathAggregator
from collabgraph.operators.network import Network
from collabgraph.operators.steering import (
    find_meeting_vertices,
    run_searches_on_driver,
    run_searches_distributed,
)
from collabgraph.operators.traversal import explode_slots, bit_parallel_bfs
from collabgraph.scratch import (
    broadcast_if_small,
    coalesce_if_small,
    materialize_with_metrics,
)

# Up to this many searches, frontier state is tracked on the driver rather than in a DataFrame.
TRACKED_SEARCHES = 10_000


class BidirectionalSearch:
    """Runs a search for each distinct row of `searches`: `source`, `target`, `depth_max` and any extra columns.

    If `max_tier` is present, a search only uses links with `tier <= max_tier`. With `explain_misses`, a search goes
    one hop past its depth limit, which is the cheapest way for `deep_sources` to account for a near miss.
    """

    def __init__(
        self,
        network: Network,
        searches: DataFrame,
        trail: PathAggregator = NO_PATH_TRACKING,
        explain_misses: bool = False,
    ):
        tier_cols = [name for name in searches.columns if name == "max_tier"]
        roots = (
            struct(
                col(endpoint).cast("long").alias("id"),
                lit(endpoint == "source").alias("is_source"),
                *tier_cols,
            )
            for endpoint in ("source", "target")
        )
        valid_searches = (
            searches.dropna(subset=["source", "target"])
            .where(col("depth_max") >= 0)
            .distinct()
        )
        indexed_searches, stats = materialize_with_metrics(
            valid_searches.select(
                struct("*").alias("search"),
                monotonically_increasing_id().alias("number"),
                (col("depth_max").cast("long") + int(explain_misses)).alias("reach"),
                array(*roots).alias("roots"),
            )
        )
        self._network = network
        self._n_searches = stats.n_rows
        bfs_factory = partial(MultiSourceBfs, network, trail=trail)
        if stats.n_rows <= TRACKED_SEARCHES:
            self.balls, self._outcomes = run_searches_on_driver(
                indexed_searches, bfs_factory
            )
        else:
            self.balls, self._outcomes = run_searches_distributed(
                indexed_searches, stats.n_rows, bfs_factory
            )
        self._found = self._outcomes.where(col("distance") <= col("search.depth_max"))

    def distances(self) -> DataFrame:
        """Return the searches that reached their target within the depth limit, with the `distance`."""
        return self._found.select("search.*", "distance")

    def middles(self) -> DataFrame:
        """Return the meeting vertices (`id`) and `distance` of each successful `search` (a struct).

        Every shortest path passes through exactly one of them. `ahead` and `behind` hold the vertex's BFS state
        (`ball`, `depth` and `trail`) from the source side and the target side respectively.
        """
        meeting_vertices = find_meeting_vertices(
            self.balls, self._found, self._n_searches
        ).where(col("length") == col("distance"))
        sides = when(col("near.is_source"), array("near", "far")).otherwise(
            array("far", "near")
        )
        return meeting_vertices.select(
            "search",
            "distance",
            "id",
            sides[0].alias("ahead"),
            sides[1].alias("behind"),
        )

    def paths(self) -> DataFrame:
        """Return `distances` with the lexicographically smallest shortest `path`. Requires `SMALLEST_PATH` tracking."""
        path = concat("ahead.trail", F.slice("behind.trail", 2, col("behind.depth")))
        shortest_paths = (
            self.middles().groupBy("search", "distance").agg(F.min(path).alias("path"))
        )
        return shortest_paths.select("search.*", "distance", "path")

    def deep_sources(self) -> DataFrame:
        """Return each `source` of an unsuccessful search with `farthest`, a lower bound on its eccentricity.

        The bound is at least a search's depth limit if any vertex is that far away. Where the search itself has not
        established this, the source's BFS resumes without path tracking, once for all its limits, with 64 sources
        packed into each row.
        """
        depth_limit = col("search.depth_max")
        distance = col("distance")
        has_frontier = col("ahead.size") > 0
        misses = coalesce_if_small(
            self._outcomes.where(distance.isNull() | (distance > depth_limit)),
            self._n_searches,
        )
        sources = misses.groupBy("search.source", "ahead.ball").agg(
            F.max(depth_limit).alias("depth_max"),
            F.max(
                greatest(
                    distance, col("ahead.depth") - when(has_frontier, 0).otherwise(1)
                )
            ).alias("farthest"),
            when(F.min(has_frontier), F.max("ahead.depth")).alias("front"),
        )
        remaining_steps = when(
            col("farthest") < col("depth_max"), col("depth_max") - col("front")
        )
        sources = sources.withColumns(
            {"steps": remaining_steps, "slot": monotonically_increasing_id()}
        )
        sources, stats = materialize_with_metrics(sources, n_unsure=count("steps"))
        if not stats.n_unsure:
            return sources.select("source", "farthest")

        unresolved_sources = broadcast_if_small(
            sources.where("steps IS NOT NULL"), stats.n_unsure
        )
        seeds = (
            self.balls.rows.join(unresolved_sources, "ball")
            .where("depth <= front")
            .select("id", "steps", "slot")
        )
        levels = bit_parallel_bfs(self._network, seeds, col("steps")).groupBy(
            "word", "distance"
        )
        reached = explode_slots(levels.agg(bit_or("bits").alias("bits")))
        farthest = F.max(greatest("farthest", col("front") + distance)).alias(
            "farthest"
        )
        return sources.join(reached, "slot", "left").groupBy("source").agg(farthest)

"""Multi-source breadth-first search (BFS), with each traversal expanded one hop at a time on demand."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, array_prepend, col, lit, when

from collabgraph.operators.frames import union_all
from collabgraph.operators.network import Network
from collabgraph.scratch import checkpoint_with_metrics


@dataclass(frozen=True)
class PathAggregator:
    """Defines the state a BFS tracks about the shortest paths between a vertex and its root.

    `start` initializes the state at the root. States that reach a vertex in the same step are combined with `merge`
    and then extended with that vertex: appended on the source side (head), prepended on the target side (tail).
    """

    start: Callable[[Column], Column]
    merge: Callable[[str], Column]
    extend_head: Callable[[Column, Column], Column] = lambda state, vertex: state
    extend_tail: Callable[[Column, Column], Column] = lambda state, vertex: state
    repeats_ok: bool = True


NO_PATH_TRACKING = PathAggregator(start=lambda vertex: lit(True), merge=F.max)
# All heads at a vertex have equal length, so the smallest head and tail form its lexicographically smallest path.
SMALLEST_PATH = PathAggregator(
    start=array, merge=F.min, extend_head=array_append, extend_tail=array_prepend
)


def path_count_aggregator(data_type: str) -> PathAggregator:
    """Return an aggregator that counts shortest paths using the numeric `data_type`."""
    return PathAggregator(
        start=lambda vertex: lit(1).cast(data_type), merge=F.sum, repeats_ok=False
    )


class MultiSourceBfs:
    """Runs one BFS per row of `roots`, which holds the traversal id `ball`, the root `id` and `is_source`.

    A traversal with a `max_tier` follows only edges up to that `tier`. `levels[k]` holds the vertices discovered in
    step k, each with its `depth`, path state (`trail`) and approximate degree (`cost`). `rows` is the union of
    all levels.
    """

    def __init__(self, network: Network, roots: DataFrame, trail: PathAggregator):
        self._network = network
        self._key = roots.columns
        self._repeats_ok = trail.repeats_ok
        merged, vertex = trail.merge("trail"), col("id")
        extended = when(col("is_source"), trail.extend_head(merged, vertex))
        extended = extended.otherwise(trail.extend_tail(merged, vertex))
        self._reached = (
            (F.min("depth") + 1).alias("depth"),
            extended.alias("trail"),
            F.max("seen").alias("seen"),
        )
        self.levels, self.n_rows = [], 0
        self._add_level(
            roots.withColumns({"depth": lit(0), "trail": trail.start(vertex)})
        )

    def widen(
        self, frontier: DataFrame, last_two_levels: DataFrame, max_frontier_rows: int
    ) -> None:
        """Add a level by expanding `frontier` one hop, excluding vertices in each traversal's `last_two_levels`."""
        messages = self._network.send(
            frontier.drop("cost"), max_frontier_rows, self._repeats_ok
        )
        if "max_tier" in self._key:
            messages = messages.where(col("tier") <= col("max_tier"))
        visited = last_two_levels.select(*self._key, lit(True).alias("seen"))
        reached = union_all([messages, visited]).groupBy(*self._key).agg(*self._reached)
        self._add_level(reached.where("seen IS NULL"))

    def _add_level(self, vertices: DataFrame) -> None:
        with_degrees = vertices.join(self._network.busiest, "id", "left")
        level, stats = checkpoint_with_metrics(
            with_degrees.selectExpr(
                *self._key, "depth", "trail", "coalesce(n_edges, 1) AS cost"
            )
        )
        self.levels.append(level)
        self.rows, self.n_rows = union_all(self.levels), self.n_rows + stats.n_rows

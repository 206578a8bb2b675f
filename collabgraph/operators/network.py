"""Undirected links between authors, partitioned and cached for iterative jobs."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from collabgraph.scratch import broadcast_if_small, checkpoint, materialize_with_metrics

# Bounds on the number of rows per partition of the cached adjacency table.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 4_000_000
# Maximum number of messages to broadcast instead of shuffling.
FEW_MESSAGES = 50_000
N_BUSIEST = 10_000


def to_undirected(collabs: DataFrame, *columns: str) -> DataFrame:
    """Drop self-loops and normalize edges to `u` < `v`, keeping `columns`."""
    return collabs.where(col("src") != col("dest")).select(
        least("src", "dest").alias("u"), greatest("src", "dest").alias("v"), *columns
    )


def distinct_links(collabs: DataFrame) -> DataFrame:
    """Return the deduplicated undirected edges (`u` < `v`), excluding self-loops."""
    return to_undirected(collabs).distinct()


def weighted_links(collabs: DataFrame) -> DataFrame:
    """Return `distinct_links` with `n_papers`, the number of distinct papers per link."""
    return (
        to_undirected(collabs, "paper_id")
        .groupBy("u", "v")
        .agg(count_distinct("paper_id").alias("n_papers"))
    )


def symmetrize(links: DataFrame) -> DataFrame:
    """Emit each row in both directions, (`u`, `v`) and (`v`, `u`), in a single pass."""
    swapped = struct(col("v").alias("u"), col("u").alias("v"))
    attribute_columns = [name for name in links.columns if name not in ("u", "v")]
    return links.select(inline(array(struct("u", "v"), swapped)), *attribute_columns)


def adjacency(collabs: DataFrame) -> DataFrame:
    """Return the symmetric adjacency table, with one (`u`, `v`) row per ordered pair of linked ids."""
    return symmetrize(distinct_links(collabs))


class Network:
    """A simple undirected graph, given as one row per link: `u`, `v` and any link attributes.

    Evaluation is lazy. Small message sets are broadcast-joined to the links, so a short search never shuffles the
    graph. For large message sets the adjacency table is cached once, partitioned and sorted by vertex, and every
    later step shuffles only its own messages. The links of a vertex that would skew a partition are salted into
    shards. Exiting the context manager unpersists the cache, and results remain valid.

    `repeated` is an optional, cheaper source of the same links that has not been deduplicated.
    """

    def __init__(self, links: DataFrame, repeated: DataFrame | None = None):
        self._source = links
        self._repeated = (
            None if repeated is None else _to_message_arcs(symmetrize(repeated))
        )
        self._cached: DataFrame | None = None

    @classmethod
    def of(cls, collabs: DataFrame) -> Network:
        return cls(distinct_links(collabs), repeated=to_undirected(collabs))

    @property
    def links(self) -> DataFrame:
        """One row per link."""
        return self._stored[0]

    @property
    def n_links(self) -> int:
        return self._stored[1].n_rows

    @cached_property
    def arcs(self) -> DataFrame:
        """One row per link and direction."""
        return symmetrize(self.links)

    @property
    def degrees(self) -> DataFrame:
        """The `id` and `degree` of every non-isolated vertex."""
        return self._stored_degrees[0]

    @cached_property
    def busiest(self) -> DataFrame:
        """The `id` and `n_edges` of the top vertices by edge count, including duplicates. Affects performance only."""
        arcs = _to_message_arcs(self.arcs) if self._repeated is None else self._repeated
        edge_counts = arcs.groupBy("id").agg(count("*").alias("n_edges"))
        return broadcast(
            checkpoint(edge_counts.orderBy(desc("n_edges"), "id").limit(N_BUSIEST))
        )

    @property
    def max_degree(self) -> int:
        return self._stored_degrees[1].max_degree or 0

    @property
    def is_cached(self) -> bool:
        return self._cached is not None

    def prepare(self) -> None:
        """Set up the cached adjacency table now rather than on first use."""
        self._layout()

    def send(
        self, messages: DataFrame, at_most: int | None = None, repeats_ok: bool = False
    ) -> DataFrame:
        """Send each row of `messages` from the vertex in its `id` column to every neighbour.

        In the result, `id` is the neighbour, `sender` is the original `id`, and the link's attributes are added.
        `at_most` is a known upper bound on the message count. `repeats_ok` allows duplicate deliveries, which skips
        deduplication and is safe for cheap idempotent aggregations such as a minimum or union.
        """
        messages = messages.withColumnRenamed("id", "sender")
        if not self.is_cached and at_most is not None and at_most <= FEW_MESSAGES:
            return self._arcs_for_few(messages, repeats_ok).join(
                broadcast(messages), "sender"
            )
        messages = self._with_shard(
            messages, lambda n_shards: explode(sequence(lit(0), n_shards - 1))
        )
        return (
            self._layout().join(messages.hint("merge"), self._layout_key).drop("shard")
        )

    def release(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None

    def __enter__(self) -> Network:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    @cached_property
    def _stored(self) -> tuple[DataFrame, Row]:
        self._repeated = None
        return materialize_with_metrics(self._source)

    @cached_property
    def _stored_degrees(self) -> tuple[DataFrame, Row]:
        degrees = self.arcs.groupBy(col("u").alias("id")).agg(
            count("*").alias("degree")
        )
        return materialize_with_metrics(degrees, max_degree=F.max("degree"))

    def _arcs_for_few(self, messages: DataFrame, repeats_ok: bool) -> DataFrame:
        if self._repeated is None:
            return _to_message_arcs(self.arcs)
        if repeats_ok:
            return self._repeated
        return self._repeated.join(
            broadcast(messages.select("sender")), "sender", "left_semi"
        ).distinct()

    @cached_property
    def _n_partitions(self) -> int:
        n_arcs = 2 * self.n_links
        n_cores = self._source.sparkSession.sparkContext.defaultParallelism
        # Use at least two partitions, because Spark would reshuffle a single partition for the join.
        return max(
            2,
            min(n_cores, n_arcs // MIN_PARTITION_ROWS),
            math.ceil(n_arcs / MAX_PARTITION_ROWS),
        )

    @cached_property
    def _shard_rows(self) -> int:
        """The degree above which a vertex is a hot key, as it would fill over a quarter of a partition."""
        return math.ceil(2 * self.n_links / (4 * self._n_partitions))

    @property
    def _layout_key(self) -> list[str]:
        return ["sender", "shard"] if self.max_degree > self._shard_rows else ["sender"]

    def _with_shard(
        self, df: DataFrame, shard_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """If any vertex is hot, add a `shard` salt column by applying `shard_fn` to the sender's shard count."""
        if "shard" not in self._layout_key:
            return df
        n_shards = ceil(col("degree") / self._shard_rows).alias("n_shards")
        hot_keys = self.degrees.where(col("degree") > self._shard_rows).select(
            col("id").alias("sender"), n_shards
        )
        with_shard_counts = df.join(
            broadcast_if_small(hot_keys, 4 * self._n_partitions), "sender", "left"
        )
        return with_shard_counts.withColumn(
            "shard", shard_fn(coalesce("n_shards", lit(1)))
        ).drop("n_shards")

    def _layout(self) -> DataFrame:
        if self._cached is None:
            arcs = self._with_shard(
                _to_message_arcs(self.arcs),
                lambda n_shards: pmod(xxhash64("id"), n_shards),
            )
            keys = self._layout_key
            self._cached = (
                arcs.repartition(self._n_partitions, *keys)
                .sortWithinPartitions(*keys)
                .persist()
            )
        return self._cached


def _to_message_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.withColumnsRenamed({"u": "sender", "v": "id"})

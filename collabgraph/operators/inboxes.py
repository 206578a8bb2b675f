"""Message passing partitioned by receiver block, for aggregations more complex than a sum or a maximum."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, first, inline, struct

from collabgraph.operators.blocks import partition_by_neighbourhood
from collabgraph.operators.frames import union_all
from collabgraph.operators.network import MIN_PARTITION_ROWS, Network
from collabgraph.scratch import materialize

# Arcs per block. A vertex with a higher degree is treated as a hot key.
BLOCK_ARCS = 250_000
_BLOCKS_PER_TASK = 4


class PartitionedArcs:
    """A network's arcs, partitioned by receiver block and cached until the context manager exits."""

    def __init__(self, network: Network):
        n_arcs = 2 * network.n_links
        n_cores = network.links.sparkSession.sparkContext.defaultParallelism
        min_tasks = math.ceil(n_arcs / (BLOCK_ARCS * _BLOCKS_PER_TASK))
        self._n_tasks = max(2, min(n_cores, n_arcs // MIN_PARTITION_ROWS), min_tasks)
        vertex_blocks = partition_by_neighbourhood(network, BLOCK_ARCS)
        arcs = network.arcs.withColumnsRenamed({"u": "sender", "v": "id"})
        receivers = collect_list(struct(*arcs.drop("sender").columns)).alias(
            "receivers"
        )
        arcs = union_all(
            [
                arcs.join(vertex_blocks, "id"),
                vertex_blocks.withColumn("sender", col("id")),
            ]
        )
        is_hot = col("degree") > BLOCK_ARCS
        has_hot_keys = n_arcs > BLOCK_ARCS and not vertex_blocks.where(is_hot).isEmpty()
        self._to_hot = (
            [materialize(arcs.where(is_hot).drop("degree"))] if has_hot_keys else []
        )
        regular_arcs = arcs.where(~is_hot).repartition(self._n_tasks, "block")
        self._lists = regular_arcs.groupBy("block", "sender").agg(receivers).persist()
        routes = self._lists.select("sender", "block").repartition(
            self._n_tasks, "sender"
        )
        self._routes = routes.sortWithinPartitions("sender").persist()
        # Populate the cache: Spark only knows a cached table's partitioning once it has been computed.
        self._routes.count()

    def send(self, messages: DataFrame) -> list[DataFrame]:
        """Send one message per vertex as in `Network.send`, plus a copy to the sender without link attributes.

        Returns DataFrames with disjoint receivers and a `block` column. The first can be grouped by `block` without
        a shuffle. The second, if present, holds the messages to hot vertices, distributed across all tasks.
        """
        payload_columns = messages.drop("id").columns
        messages = messages.withColumnRenamed("id", "sender")
        routed = self._routes.join(messages.hint("merge"), "sender").repartition(
            self._n_tasks, "block"
        )
        # A union preserves the partitioning by block, whereas a join would reshuffle both sides on both keys.
        cogrouped = union_all([self._lists, routed]).groupBy("block", "sender")
        merged = cogrouped.agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ["receivers", *payload_columns]
            )
        )
        delivered = merged.select(
            "block", "sender", *payload_columns, inline("receivers")
        )
        return [delivered, *(arcs.join(messages, "sender") for arcs in self._to_hot)]

    def __enter__(self) -> PartitionedArcs:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._routes.unpersist()
        self._lists.unpersist()

"""Iterative neighbour aggregation over a scalar or short vector per vertex.

Each block from `partition_by_neighbourhood` is stored as one row of NumPy arrays. Links between two blocks are grouped
into bundles by their higher-degree endpoint. A bundle sends one value in each direction: that endpoint's value, and
the aggregate of the other endpoints' values. Even a vertex linked to every other one therefore sends and receives
only one value per block.
"""

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from collabgraph.operators.blocks import partition_by_neighbourhood
from collabgraph.operators.network import Network
from collabgraph.scratch import (
    discard,
    release_shuffle_files,
    materialize,
    materialize_with_metrics,
)

Arrays = dict[str, np.ndarray]

# Memory budget per block, covering one value and its indexes for each arc.
BLOCK_BYTES = 128 << 20
_INDEX_BYTES = 128
_BLOCKS_PER_TASK = 4
_ROWS_AT_ONCE = 1024
# Sentinel id for the current block. Sorts before all real block ids.
_INSIDE = -1
_BLOCKS = "block long, wiring binary, arrays binary, change double"
_MESSAGES = "block long, source long, wiring binary, arrays binary"


class VertexValues:
    """Vertex state as named arrays with one row per linked vertex. The `value` array is sent to neighbours.

    `start` initializes a block's arrays from a table of its vertices with `id`, `degree` and the given `columns`.
    `value_bytes` is the size of one vertex's value.
    """

    def __init__(
        self,
        network: Network,
        start: Callable[[pa.Table], Arrays],
        value_bytes: int,
        **columns: Column,
    ):
        self._spark = network.links.sparkSession
        self._n_arcs = 2 * network.n_links
        arcs_per_block = math.ceil(BLOCK_BYTES / (value_bytes + _INDEX_BYTES))
        parallelism = self._spark.sparkContext.defaultParallelism
        self._n_tasks = max(
            2 * parallelism,
            math.ceil(self._n_arcs / (arcs_per_block * _BLOCKS_PER_TASK)),
        )

        def build_block(vertices: pa.Table, endpoints: pa.Table) -> pa.Table:
            vertices = vertices.sort_by("id")
            return _block_row(
                vertices,
                _serialize_arrays(
                    _build_routing_table(vertices["id"].to_numpy(), endpoints)
                ),
                start(vertices),
                0,
            )

        block_assignments = partition_by_neighbourhood(network, arcs_per_block)
        cogroup_inputs = block_assignments.withColumns(columns), _bundle_endpoints(
            network, block_assignments
        )
        vertices, endpoints = (
            df.repartition(self._n_tasks, "block").groupBy("block")
            for df in cogroup_inputs
        )
        self._blocks = materialize(
            vertices.cogroup(endpoints).applyInArrow(build_block, _BLOCKS)
        )
        discard(block_assignments)

    def step(
        self, reduce_fn: Callable, update_fn: Callable[[Arrays, np.ndarray], float]
    ) -> float:
        """Run one superstep: aggregate neighbour values with `reduce_fn`, then update each block with `update_fn`.

        `reduce_fn` combines two arrays row by row and must have zero as its identity. For scalar values it must be a
        ufunc. `update_fn` modifies a block's arrays in place. Returns the maximum of its results over all blocks.
        """

        def receive_messages(messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("source")
            serialized_routing, (local_state, *remote_payloads) = (
                messages["wiring"][0].as_py(),
                messages["arrays"].to_pylist(),
            )
            routing = _deserialize_arrays(serialized_routing)
            arrays = _deserialize_arrays(local_state)
            value = arrays["value"]
            local_aggregates = _aggregate_bundles(
                reduce_fn, value, routing, inside=True
            )
            # The two sides of an intra-block bundle are adjacent, so swap each pair to exchange their values.
            incoming = [local_aggregates[np.arange(len(local_aggregates)) ^ 1]]
            incoming += [
                np.frombuffer(_decompress(payload), value.dtype).reshape(
                    -1, *value.shape[1:]
                )
                for payload in remote_payloads
            ]
            aggregated = _reduce_by_target(
                reduce_fn,
                np.concatenate(incoming),
                routing["opens"].cumsum() - 1,
                routing["member"],
            )
            change = update_fn(arrays, aggregated)
            return _block_row(messages, serialized_routing, arrays, change)

        def send_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                routing = _deserialize_arrays(row["wiring"])
                remote_blocks, bundle_counts = (
                    routing[name][routing["others"] != _INSIDE]
                    for name in ("others", "sizes")
                )
                values = _aggregate_bundles(
                    reduce_fn,
                    _deserialize_arrays(row["arrays"])["value"],
                    routing,
                    inside=False,
                )
                payloads = (
                    _compress(chunk.tobytes())
                    for chunk in np.split(values, bundle_counts.cumsum())[:-1]
                )
                yield pa.record_batch(
                    {
                        "block": [row["block"], *remote_blocks.tolist()],
                        "source": [_INSIDE] + [row["block"]] * len(remote_blocks),
                        "wiring": [row["wiring"]] + [None] * len(remote_blocks),
                        "arrays": [row["arrays"], *payloads],
                    }
                )

        release_shuffle_files(self._spark, self._n_arcs)
        messages = self._blocks.mapInArrow(send_messages, _MESSAGES).repartition(
            self._n_tasks, "block"
        )
        updated = messages.groupBy("block").applyInArrow(receive_messages, _BLOCKS)
        updated, stats = materialize_with_metrics(updated, change=F.max("change"))
        discard(self._blocks)
        self._blocks = updated
        return stats.change or 0

    def finish(self, name: str, data_type: str) -> DataFrame:
        """Materialize each vertex `id` with its row of the array `name`. `step` cannot be called afterwards."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                ids = _deserialize_arrays(row["wiring"])["id"]
                column = _deserialize_arrays(row["arrays"])[name]
                if column.ndim > 1:
                    column = pa.ListArray.from_arrays(
                        np.arange(len(ids) + 1) * column.shape[1], column.ravel()
                    )
                yield pa.record_batch({"id": ids, name: column})

        result = materialize(
            self._blocks.mapInArrow(unpack_blocks, f"id long, {name} {data_type}")
        )
        discard(self._blocks)
        return result


def _bundle_endpoints(network: Network, block_assignments: DataFrame) -> DataFrame:
    """Map each vertex `id` in a `block` to its bundles, keyed by the `other` block and higher-degree endpoint `via`."""

    def build_endpoint(local_side: str, remote_side: str) -> Column:
        other_block = when(col("block_u") == col("block_v"), _INSIDE).otherwise(
            col(f"block_{remote_side}")
        )
        return struct(
            col(f"block_{local_side}").alias("block"),
            other_block.alias("other"),
            col(local_side).alias("id"),
        )

    links = network.links.select("u", "v")
    for side in ("u", "v"):
        links = links.join(
            block_assignments.toDF(side, f"degree_{side}", f"block_{side}"), side
        )
    hub_id = when(col("degree_u") >= col("degree_v"), col("u")).otherwise(col("v"))
    return links.select(
        hub_id.alias("via"),
        inline(array(build_endpoint("u", "v"), build_endpoint("v", "u"))),
    ).distinct()


def _build_routing_table(ids: np.ndarray, endpoints: pa.Table) -> Arrays:
    """Build a block's routing table.

    `member` is each endpoint's index into `ids`, `opens` marks the start of each bundle, and `sizes` counts the
    bundles for each block in `others`. Two blocks list their shared bundles in the same order, so messages are
    matched by position and need no vertex ids.
    """
    other_blocks, hub_ids, member_ids = (
        endpoints[name].to_numpy() for name in ("other", "via", "id")
    )
    order = np.lexsort([member_ids, member_ids == hub_ids, hub_ids, other_blocks])
    keys = np.stack([other_blocks, hub_ids, member_ids == hub_ids])[:, order]
    is_bundle_start = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    target_blocks, bundle_counts = np.unique(
        keys[0, is_bundle_start], return_counts=True
    )
    member_indices = ids.searchsorted(member_ids[order]).astype(
        np.min_scalar_type(len(ids))
    )
    return {
        "id": ids,
        "member": member_indices,
        "opens": is_bundle_start,
        "others": target_blocks,
        "sizes": bundle_counts,
    }


def _aggregate_bundles(
    reduce_fn: Callable, value: np.ndarray, wiring: Arrays, inside: bool
) -> np.ndarray:
    """Aggregate a block's values for each intra-block bundle if `inside`, otherwise for each cross-block bundle."""
    mask = np.repeat((wiring["others"] == _INSIDE) == inside, wiring["sizes"])[
        wiring["opens"].cumsum() - 1
    ]
    return _reduce_by_target(
        reduce_fn, value, wiring["member"][mask], wiring["opens"][mask].cumsum() - 1
    )


def _reduce_by_target(
    reduce_fn: Callable, rows: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Group `rows[sources]` by the zero-based indices in `targets` and reduce each group."""
    counts = np.bincount(targets)
    totals = np.zeros((len(counts), *rows.shape[1:]), rows.dtype)
    if rows.ndim == 1:
        reduce_fn.at(totals, targets, rows[sources])
        return totals
    # `ufunc.at` is slow on whole rows, so reduce in batches that contain each target at most once.
    rank_in_group = np.arange(len(targets)) - np.repeat(
        counts.cumsum() - counts, counts
    )
    order = np.argsort(targets, kind="stable")[np.argsort(rank_in_group, kind="stable")]
    for batch in np.split(
        order,
        np.union1d(
            np.bincount(rank_in_group).cumsum(), np.arange(0, len(order), _ROWS_AT_ONCE)
        ),
    ):
        totals[targets[batch]] = reduce_fn(totals[targets[batch]], rows[sources[batch]])
    return totals


def _block_row(
    group: pa.Table, wiring: bytes, arrays: Arrays, change: float
) -> pa.Table:
    block = group["block"][:1]
    return pa.table(
        {
            "block": block,
            "wiring": [wiring],
            "arrays": [_serialize_arrays(arrays)],
            "change": [float(change)],
        }
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _serialize_arrays(arrays: Arrays) -> bytes:
    np.savez(buffer := io.BytesIO(), **arrays)
    return _compress(buffer.getvalue())


def _deserialize_arrays(data: bytes) -> Arrays:
    return dict(np.load(io.BytesIO(_decompress(data))))


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(
        data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True
    )

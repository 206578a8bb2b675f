"""Clustering of 64-bit fingerprints by Hamming distance.

A fingerprint is split into three segments. By the pigeonhole principle, two bit errors leave some segment equal, and
the next segment then has at most two, which Golay fuzzy hashing tolerates. Combining each segment's value with each
nearby codeword index of the next gives about 16 blocking keys of 33 bits, and matching fingerprints always share one.
With up to five errors, at most one segment has three or more, and both segments of a key use codeword indices.

Fingerprints are bucketed by blocking key and verified by exact Hamming distance. Oversized buckets are not compared
directly: they are split by the same principle, on the bits in which their members may still differ, until every
bucket is small enough. No match is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, collect_list, size, xxhash64

from collabgraph.analytics.components import component_labels
from collabgraph.llm.golay import (
    INDEX_BITS,
    MAX_HAMMING_DISTANCE,
    WORD_BITS,
    GolayDecoder,
)
from collabgraph.llm.ragged import Ragged, iter_slices
from collabgraph.operators.frames import union_all
from collabgraph.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

MAX_DISTANCE = 5
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

_ENTRIES = "key long, open_bits long, fingerprint long"


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 1024
) -> DataFrame:
    """Return `fingerprint` and cluster `label` for each of the distinct `fingerprints` that matches another."""
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and max_bucket at least 2 ** max_distance."
        )

    def add_blocking_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from generate_blocking_keys(
                batch["fingerprint"].to_numpy(), max_distance, decoder
            )

    def split_oversized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_buckets(batch, max_distance + 1)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["members"], 1 << 14):
                yield _find_spanning_edges(
                    Ragged.of_lists(batch["members"][row_slice]), max_distance
                )

    decoder = GolayDecoder()
    entries = fingerprints.mapInArrow(add_blocking_keys, _ENTRIES)
    buckets = []
    while True:
        entries = materialize(entries)
        hot_keys, metrics = materialize_with_metrics(
            entries.groupBy("key").count().where(col("count") > max_bucket)
        )
        hot_keys = broadcast_if_small(hot_keys, metrics.n_rows)
        small_buckets = entries.join(hot_keys, "key", "left_anti").groupBy("key")
        buckets.append(
            small_buckets.agg(collect_list("fingerprint").alias("members")).where(
                size("members") > 1
            )
        )
        if not metrics.n_rows:
            break
        split_entries = entries.join(hot_keys, "key", "left_semi").mapInArrow(
            split_oversized, _ENTRIES
        )
        fixed_bits = col("fingerprint").bitwiseAND(bitwise_not("open_bits"))
        entries = split_entries.withColumn(
            "key", xxhash64("key", "open_bits", fixed_bits)
        )

    # A retried task may emit different spanning edges for the same clusters, so materialize them before the shuffle.
    edges = materialize(
        union_all(buckets)
        .select("members")
        .mapInArrow(verify_candidates, "u long, v long")
    )
    return component_labels(materialize(edges.distinct())).toDF("fingerprint", "label")


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int, decoder: GolayDecoder
) -> Iterator[pa.RecordBatch]:
    """Emit a row per fingerprint and blocking key. `open_bits` marks the bits that may differ within the bucket."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [decoder.nearby(segment) for segment in segments]
    for segment_idx, (offset, width) in enumerate(_SEGMENTS):
        if max_distance <= MAX_HAMMING_DISTANCE:
            prefixes = Ragged(segments[segment_idx], np.arange(len(fingerprints) + 1))
            open_bits = ~((1 << width) - 1 << offset)
        else:
            prefixes, open_bits = codewords[segment_idx], -1
        suffixes = codewords[(segment_idx + 1) % len(_SEGMENTS)].take(prefixes.owners())
        prefix_indices = suffixes.owners()
        yield pa.record_batch(
            {
                "key": (segment_idx << WORD_BITS | prefixes.values[prefix_indices])
                << INDEX_BITS
                | suffixes.values,
                "open_bits": np.full(
                    len(prefix_indices), open_bits % 2**64, np.uint64
                ).view(np.int64),
                "fingerprint": fingerprints[prefixes.owners()[prefix_indices]],
            }
        )


def label_connected_components(
    u: np.ndarray, v: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertices of the edges (`u`, `v`) and, for each, the smallest vertex in its connected component."""
    vertices, indices = np.unique(np.concatenate([u, v]), return_inverse=True)
    labels = np.arange(len(vertices))
    u, v = indices[: len(u)], indices[len(u) :]
    while len(u):
        np.minimum.at(labels, np.maximum(u, v), np.minimum(u, v))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        unmerged = labels[u] != labels[v]
        u, v = labels[u[unmerged]], labels[v[unmerged]]
    return vertices, vertices[labels]


def _split_buckets(entries: pa.RecordBatch, n_parts: int) -> Iterator[pa.RecordBatch]:
    """Split each entry's `open_bits` into `n_parts` and emit a copy with each part fixed, as one must match exactly."""
    is_open = np.unpackbits(entries["open_bits"].to_numpy().view(np.uint8)).reshape(
        -1, 64
    )
    part_ids = np.cumsum(is_open, axis=1) % n_parts
    for part in range(n_parts):
        remaining_bits = np.packbits(is_open & (part_ids != part)).view(np.int64)
        yield pa.record_batch(
            {
                "key": entries["key"],
                "open_bits": remaining_bits,
                "fingerprint": entries["fingerprint"],
            }
        )


def _find_spanning_edges(buckets: Ragged, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each bucket and return a spanning forest that connects the matching fingerprints."""
    members = buckets.values
    bucket_end = np.repeat(buckets.offsets[1:], buckets.lengths)
    left = np.arange(len(members))
    edges = [np.empty((2, 0), np.int64)]
    for offset in range(1, buckets.lengths.max(initial=0)):
        left = left[left + offset < bucket_end[left]]
        pairs = np.stack([members[left], members[left + offset]])
        edges.append(
            pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
        )
    vertices, labels = label_connected_components(*np.hstack(edges))
    return pa.record_batch(
        {"u": labels[labels != vertices], "v": vertices[labels != vertices]}
    )

"""Exact top-k inner product search, using score-at-a-time traversal of an impact-ordered index.

Each non-zero component of a vector is a posting of its dimension. Postings of one dimension with the same sign and
quantised magnitude form a segment, and segments are added to the accumulators by descending impact. Each vector's
residual has a known norm, so by Cauchy-Schwarz its score cannot exceed its accumulator by more than that norm times
the query norm. A query terminates early once this bound puts all but a few candidates below k exactly scored vectors.
The remaining candidates are rescored exactly.

Vectors are hash-partitioned into shards and queries into blocks, both of a fixed target size. A task searches one
shard for one block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from collabgraph.llm.ragged import Ragged
from collabgraph.operators.ordering import top_n_per_group
from collabgraph.operators.partitioning import repartition_fixed

IMPACT_LEVELS = 16
# Rescoring this fraction of a shard costs about as much as processing one more level.
_RESCORED_SHARE = 1 / 64
# Accumulators and bounds are single precision. This fraction of the maximum possible score covers their rounding error.
_ROUNDING_PER_DIMENSION = 2.0**-21


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(`scale` * x) per component, or null if the vector is null or has a null or non-finite component."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return the top `k` of `vectors` for each query, or all if fewer: `query_id`, `rank`, `vec_id` and `score`.

    Both tables have `vec_id` and an integer array `vector`; other columns are ignored. A query never matches its own
    id. Ties go to the smaller id. Rows with a null id, vector or component are dropped, and the rest are deduplicated.
    Shorter vectors are zero-padded. The job fails if a norm is so large that a score could overflow 64 bits.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_blocks = queries.count() // block_size + 1
    n_shards = vectors.count() // shard_size + 1

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col, pmod(F.hash("vec_id"), lit(n_partitions))
        )
        replicated = partitioned.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return repartition_fixed(replicated, "shard", "block").groupBy("shard", "block")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(block) and len(shard):
            query_vectors, shard_vectors = (
                Ragged.of_lists(table["vector"].combine_chunks())
                for table in (block, shard)
            )
            n_dimensions = max(query_vectors.lengths.max(), shard_vectors.lengths.max())
            index = ImpactIndex(
                *_deduplicate_vectors(
                    shard["vec_id"].to_numpy(), shard_vectors, n_dimensions
                )
            )
            hits += index.search(
                *_deduplicate_vectors(
                    block["vec_id"].to_numpy(), query_vectors, n_dimensions
                ),
                k
            )
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    tiles = group_by_tile(queries, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_tile(vectors, "shard", n_shards, "block", n_blocks)
    )
    shard_hits = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_group(shard_hits, ["query_id"], k, desc("score"), "vec_id")
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


class ImpactIndex:
    """An inverted index of one shard's `vectors`, segmented by descending impact. `ids` must be sorted ascending."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.postings_read = 0
        step = math.ceil((np.abs(vectors).max(initial=0) + 1) / IMPACT_LEVELS)
        posting_levels = np.where(vectors != 0, np.abs(vectors) // step, -1)
        residuals = vectors.astype(np.float64)
        rounding_margin = (
            np.linalg.norm(residuals, axis=1)
            * (vectors.shape[1] + 2)
            * _ROUNDING_PER_DIMENSION
        )
        self._levels = []
        for level in range(IMPACT_LEVELS - 1, -1, -1):
            segments = []
            for sign in (1, -1):
                impact = sign * (level * step + step // 2)
                dimensions, postings = np.nonzero(
                    ((posting_levels == level) & (np.sign(vectors) == sign)).T
                )
                residuals[postings, dimensions] -= impact
                unique_dimensions, starts = np.unique(dimensions, return_index=True)
                segments += [
                    (impact, *segment)
                    for segment in zip(
                        unique_dimensions, np.split(postings, starts[1:])
                    )
                ]
            residual_bounds = (
                np.linalg.norm(residuals, axis=1)
                * (1 + (vectors.shape[1] + 2) * _ROUNDING_PER_DIMENSION)
                + rounding_margin
            )
            self._levels.append((segments, residual_bounds.astype(np.float32)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, batch_size: int = 128
    ) -> Iterator[np.ndarray]:
        """Yield each query's top `k` as an array of three rows: query id, vector ids and scores."""
        for start in range(0, len(queries), batch_size):
            ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size]
            for query_idx, candidates in self._possible_members(ids, batch, k):
                candidates = candidates[self.ids[candidates] != ids[query_idx]]
                scores = self.vectors[candidates] @ batch[query_idx]
                top_k = np.argsort(-scores, kind="stable")[:k]
                yield np.stack(
                    [
                        np.full(len(top_k), ids[query_idx]),
                        self.ids[candidates[top_k]],
                        scores[top_k],
                    ]
                )

    def _possible_members(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index with the indices of the vectors that could not be pruned from its top `k`."""
        active_queries = np.arange(len(queries))
        accumulators = np.zeros((len(self.ids), len(queries)), np.float32)
        for levels_read, (segments, residual_bounds) in enumerate(self._levels, 1):
            weights = np.ascontiguousarray(queries[active_queries].T, np.float32)
            for impact, dimension, postings in segments:
                accumulators[postings] += impact * weights[dimension]
                self.postings_read += len(postings) * len(active_queries)
            # The upper levels hold few postings, so it is not worth trying to prune after them.
            if levels_read <= IMPACT_LEVELS // 2:
                continue
            thresholds = self._proven_scores(
                accumulators, ids[active_queries], queries[active_queries], k
            )
            is_candidate = (
                accumulators
                + residual_bounds[:, None] * np.linalg.norm(weights, axis=0)
                >= thresholds
            )
            done = (is_candidate.sum(axis=0) <= k + len(self.ids) * _RESCORED_SHARE) | (
                levels_read == IMPACT_LEVELS
            )
            yield from zip(
                active_queries[done], map(np.flatnonzero, is_candidate.T[done])
            )
            if done.all():
                return
            if done.any():
                active_queries = active_queries[~done]
                accumulators = np.compress(~done, accumulators, axis=1)

    def _proven_scores(
        self, accumulators: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's `k`-th best score by rescoring the top vector of each shard stripe."""
        n_stripes = min(8 * k, len(self.ids))
        if n_stripes < k:
            return np.full(len(queries), -np.inf, np.float32)
        top_per_stripe = np.stack(
            [
                accumulators[s::n_stripes].argmax(axis=0) * n_stripes + s
                for s in range(n_stripes)
            ]
        )
        exact_scores = np.einsum(
            "sqd,qd->sq", self.vectors[top_per_stripe], queries
        ).astype(np.float32)
        exact_scores[self.ids[top_per_stripe] == ids] = -np.inf
        return np.sort(exact_scores, axis=0)[-k]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _deduplicate_vectors(
    ids: np.ndarray, vectors: Ragged, n_dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and zero-padded vectors with duplicate rows removed, sorted by id."""
    padded = np.zeros((len(ids), n_dimensions), np.int64)
    padded[np.arange(n_dimensions) < vectors.lengths[:, None]] = vectors.values
    if np.linalg.norm(padded, axis=1).max() >= 2**31:
        raise ValueError(
            "A vector is too long for exact 64-bit scores. Quantise with a smaller scale."
        )
    unique_rows = np.unique(np.column_stack([ids, padded]), axis=0)
    return unique_rows[:, 0], np.ascontiguousarray(unique_rows[:, 1:])

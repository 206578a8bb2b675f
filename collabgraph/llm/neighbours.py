"""Exact BM25 nearest-neighbour search over all passages in a corpus.

Each seed passage queries every index segment with all of its terms, and the per-segment top-k results are merged.
Shard-level and passage-level upper bounds prune most candidates, and the rest are ranked by exact score. The cost is
still O(seeds * passages). Terms are token ids.
"""

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from collabgraph.llm.posting_shards import Postings, Queries, Shard
from collabgraph.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from collabgraph.scratch import discard, release_shuffle_files, materialize

# Standard BM25 parameters: term frequency saturation and length normalisation strength.
K1, B = 1.2, 0.75
# Multiples of this step sum without rounding error, so scores do not depend on sharding or summation order.
_GRAIN = 2.0**-30

# These settings affect runtime and memory only, never results. Each task holds one segment in memory at a time.
_SEGMENT_PASSAGES = 1 << 16
_SEGMENT_BYTES = 16 << 20
_FILE_PASSAGES = 4096
_SEEDS_PER_BLOCK = 384
_SEEDS_WORTH_A_BLOCK = 48
_ROWS_AT_ONCE = 256
_HITS_WORTH_A_TABLE = 4096
_SHARE_WORTH_A_ROW = 1 / 64
_EXACT_SHARDS_KEPT = 3
_MOST_TOPICS = 48
_TOPIC_SAMPLE = 2048
_TOPIC_STEPS = 10
_PROFILE_SIZE = 1021
_SAME_TOPIC = 0.9

# `cut` flags the hit at which a task truncated its results short of the seed's requested depth.
_HIT = np.dtype(
    [("seed", np.int16), ("passage", np.int64), ("score", np.float64), ("cut", bool)]
)
_LISTS = "block long, hits binary"
# `bag` is a passage's bag of words, stored as interleaved (term, count) pairs.
_BAGS = "number long, topic long, bag binary"


class InvertedIndex:
    """BM25 index over one segment. Rows of `passages` hold tokens, or distinct terms if `counts` is given.

    Passages are sharded by topic and total weight so that a query can skip entire shards.
    """

    def __init__(
        self,
        passages: Ragged,
        idf: np.ndarray,
        mean_length: float,
        counts: np.ndarray | None = None,
        topics: np.ndarray | None = None,
        shard_size: int = 2048,
    ):
        terms, counts = (
            count_terms(passages, len(idf)) if counts is None else (passages, counts)
        )
        weights = _weights(terms, counts, idf, mean_length)
        topics = np.zeros(len(passages), np.int64) if topics is None else topics
        totals = weights.reduce(np.add, weights.values)
        by_weight_desc, rows = np.argsort(-totals), []
        for topic in np.unique(topics):
            topic_rows = by_weight_desc[topics[by_weight_desc] == topic]
            rows.extend(np.array_split(topic_rows, -(-len(topic_rows) // shard_size)))
        rows.sort(key=lambda shard_rows: -totals[shard_rows[0]])
        self._terms = terms
        self._weights = weights
        self._topics = topics
        self._totals = totals
        self._rows = rows
        # Build each shard's postings lazily, only once it could improve a seed's results.
        self._shard = cache(lambda n: Shard(terms.take(rows[n]), weights.take(rows[n])))
        self._exact = lru_cache(_EXACT_SHARDS_KEPT)(
            lambda n: Postings(terms.take(rows[n]), weights.take(rows[n]).values)
        )

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every passage for a query of distinct `terms`."""
        rows = np.arange(len(self._terms))
        return self._pair_scores(
            Queries(Ragged.of_lengths(terms, [len(terms)])), np.zeros_like(rows), rows
        )

    def best(
        self,
        queries: Queries,
        depths: np.ndarray,
        topic: int = 0,
        cutoffs: np.ndarray | float = 0,
    ) -> np.ndarray:
        """Return the top `depths` hits per query that score at least `cutoffs`, sorted by query and rank.

        Shards in `topic` are searched first.
        """
        top_k = _Leaders(np.minimum(depths, len(self._terms)), cutoffs)
        for shard_id, rows in sorted(
            enumerate(self._rows), key=lambda entry: self._topics[entry[1][0]] != topic
        ):
            full_scan_seeds = np.flatnonzero(top_k.floors == 0)
            seeds = np.flatnonzero(
                (top_k.floors > 0) & (top_k.floors <= self._totals[rows[0]])
            )
            # A pool of seeds covers nearly all terms in its own topic, so its upper bound only prunes other topics.
            if len(seeds) and self._topics[rows[0]] != topic:
                seeds = seeds[
                    self._shard(shard_id).ceilings(queries, seeds)
                    >= top_k.floors[seeds]
                ]
            if len(seeds):
                full_scan_seeds = np.union1d(
                    full_scan_seeds, self._sift(shard_id, queries, seeds, top_k)
                )
            if len(full_scan_seeds):
                top_k.add_table(
                    full_scan_seeds,
                    rows,
                    self._exact(shard_id).sums(queries, full_scan_seeds),
                )
        return top_k.ranked()

    def _sift(
        self, number: int, queries: Queries, seeds: np.ndarray, top_k: "_Leaders"
    ) -> np.ndarray:
        """Score pairs whose upper bound meets the seed's cutoff. Return seeds with too many to score individually."""
        shard = self._shard(number)
        rows = self._rows[number]
        quantised_cutoffs = (top_k.floors[seeds] / shard.unit).astype(np.uint16)
        candidates = np.flatnonzero(
            shard.score_table(queries, seeds) >= quantised_cutoffs[:, None]
        )
        n_pairs = np.diff(
            candidates.searchsorted(np.arange(len(seeds) + 1) * shard.size)
        )
        needs_full_scan = n_pairs > _SHARE_WORTH_A_ROW * shard.size
        needs_full_scan &= (
            n_pairs[needs_full_scan] - _SHARE_WORTH_A_ROW * shard.size
        ).sum() > _HITS_WORTH_A_TABLE
        seed, passage = np.divmod(
            candidates[np.repeat(~needs_full_scan, n_pairs)], shard.size
        )
        top_k.add_pairs(
            seeds[seed],
            rows[passage],
            self._pair_scores(queries, seeds[seed], rows[passage]),
        )
        return seeds[needs_full_scan]

    def _pair_scores(
        self, queries: Queries, seeds: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each (query, passage) pair in the parallel arrays `seeds` and `rows`."""
        scores = np.empty(len(rows))
        for chunk in (
            slice(start, start + _ROWS_AT_ONCE)
            for start in range(0, len(rows), _ROWS_AT_ONCE)
        ):
            terms = self._terms.take(rows[chunk])
            weights = self._weights.take(rows[chunk])
            scores[chunk] = terms.reduce(
                np.add,
                weights.values * queries.asked.take(queries.cells(seeds[chunk], terms)),
            )
        return scores


class _Leaders:
    """Collects the top `depths` hits per seed. `floors` holds the minimum score a new hit needs to qualify."""

    def __init__(self, depths: np.ndarray, cutoffs: np.ndarray | float):
        self.floors = np.zeros(len(depths)) + cutoffs
        self._depths = depths
        self._peaks = np.zeros((len(depths), depths.max()))
        self._found = [np.empty(0, _HIT)]

    def add_table(
        self, seeds: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add hits from a dense `seeds` by `rows` score matrix."""
        self._raise_floors(seeds, scores)
        flat_idx = np.flatnonzero(scores >= self.floors[seeds, None])
        seed, passage = np.divmod(flat_idx, len(rows))
        self._found.append(
            _make_hits(seeds[seed], rows[passage], scores.take(flat_idx))
        )
        if sum(map(len, self._found)) > 4 * self._depths.sum():
            self._found = [self.ranked()]

    def add_pairs(
        self, seeds: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add hits from individually scored pairs, which must be sorted by seed."""
        seeds, rows, scores = (
            column[scores >= self.floors[seeds]] for column in (seeds, rows, scores)
        )
        if len(seeds):
            unique_seeds, n_hits = np.unique(seeds, return_counts=True)
            padded_scores = np.zeros((len(unique_seeds), n_hits.max()))
            padded_scores[np.arange(n_hits.max()) < n_hits[:, None]] = scores
            self._raise_floors(unique_seeds, padded_scores)
            self._found.append(_make_hits(seeds, rows, scores))

    def ranked(self) -> np.ndarray:
        hits = _concat_hits(self._found)
        return _select_top_hits(
            hits.compress(hits["score"] >= self.floors.take(hits["seed"])), self._depths
        )

    def _raise_floors(self, seeds: np.ndarray, scores: np.ndarray) -> None:
        combined_scores = np.hstack([self._peaks[seeds], scores])
        combined_scores.partition(scores.shape[1])
        self._peaks[seeds] = np.sort(combined_scores[:, scores.shape[1] :])
        self.floors[seeds] = np.maximum(
            self.floors[seeds], self._peaks[seeds, -self._depths[seeds]]
        )


class _PartialTopK:
    """One task's partial top-k results for a block of seeds with query `terms` and requested `depths`.

    Once a seed's list is full, its lowest score is the cutoff for later segments, so they need little exact scoring.
    """

    def __init__(self, terms: Ragged, topic: int, depths: np.ndarray):
        self._terms = terms
        self._topic = topic
        self._depths = depths
        self.hits = np.empty(0, _HIT)
        self._floors = np.zeros(len(depths))

    def extend(
        self, index: InvertedIndex, numbers: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Search another segment, whose passage ids are `numbers`, and keep the overall top `sizes` hits per seed."""
        hits = index.best(Queries(self._terms), sizes, self._topic, self._floors)
        hits["passage"] = numbers[hits["passage"]]
        self.hits = (
            _select_top_hits(_concat_hits([self.hits, hits]), sizes)
            if len(self.hits)
            else hits
        )
        n_hits = np.bincount(self.hits["seed"], minlength=len(sizes))
        is_full = n_hits == sizes
        last_hit_idx = np.cumsum(n_hits)[is_full] - 1
        self._floors[is_full] = self.hits["score"][last_hit_idx]
        self.hits["cut"][last_hit_idx] |= (sizes < self._depths)[is_full]


class CorpusIndex:
    """Search index over materialised `passages` (`key`, `ids`). A passage's id is the index of its key in `keys`.

    `lengths` gives the token count for each key. Term counts are materialised once; call `release` to free them.
    """

    def __init__(
        self,
        passages: DataFrame,
        keys: np.ndarray,
        lengths: np.ndarray,
        idf: np.ndarray,
        shard_size: int,
    ):
        self._spark = passages.sparkSession
        self._rarity = idf
        self._shard_size = shard_size
        self._mean_length = int(lengths.sum()) / max(len(keys), 1)
        self._bag_type = np.min_scalar_type(lengths.max(initial=len(idf) - 1))
        bags = _bags(passages.select("key", "ids"), keys, len(idf), self._bag_type)
        self._bags = materialize(bags, compressed=False)

    def best(
        self, seeds: np.ndarray, depths: np.ndarray, unused: np.ndarray
    ) -> list[np.ndarray]:
        """Return each seed's top `depths` passages among those marked `unused`. Ties go to the lower passage id.

        Passages are hash-partitioned, so each task returns only slightly more than its expected share of the top k.
        If all of a task's hits make the merged list, it may have more, so that seed is retried at full depth.
        """
        neighbours, retry_idx = self._search(seeds, depths, unused, whole=False)
        if len(retry_idx):
            retry_results, _ = self._search(
                seeds[retry_idx], depths[retry_idx], unused, whole=True
            )
            for i, passages in zip(retry_idx, retry_results):
                neighbours[i] = passages
        release_shuffle_files(self._spark, sum(map(len, neighbours)))
        return neighbours

    def release(self) -> None:
        discard(self._bags)

    def _search(
        self, seeds: np.ndarray, depths: np.ndarray, unused: np.ndarray, whole: bool
    ) -> tuple[list, list]:
        """Return each seed's merged neighbour list, and the indices of seeds whose list may be incomplete."""
        sc = self._spark.sparkContext
        n_unused = int(unused.sum())
        block_indices, blocks = zip(*self._blocks(seeds, depths))
        request = sc.broadcast((blocks, np.packbits(unused)))
        block_depths = [depths[idx] for idx in block_indices]
        idf = self._rarity
        mean_length = self._mean_length
        shard_size = self._shard_size
        bag_dtype = self._bag_type

        def search_segment(
            segment: pa.Table, partials: list[_PartialTopK], n_seen: int
        ) -> None:
            passage_ids, (terms, counts) = segment[
                "number"
            ].to_numpy(), _unpack_term_counts(segment, bag_dtype)
            index = InvertedIndex(
                terms, idf, mean_length, counts, segment["topic"].to_numpy(), shard_size
            )
            for partial, k in zip(partials, block_depths):
                partial.extend(
                    index,
                    passage_ids,
                    k if whole else _ample_share(k, n_seen / n_unused),
                )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = [
                _PartialTopK(*block, k)
                for block, k in zip(request.value[0], block_depths)
            ]
            n_seen = 0
            for segment in _iter_segments(
                batches, np.unpackbits(request.value[1]).view(bool)
            ):
                search_segment(segment, partials, n_seen := n_seen + len(segment))
            for block, partial in enumerate(partials):
                yield pa.record_batch(
                    {"block": [block], "hits": [partial.hits.tobytes()]}
                )

        def merge_hits(group: pa.Table) -> pa.Table:
            block = group["block"][0].as_py()
            hits = np.frombuffer(b"".join(group["hits"].to_pylist()), _HIT)
            return pa.table(
                {
                    "block": [block],
                    "hits": [_select_top_hits(hits, block_depths[block]).tobytes()],
                }
            )

        # Fewer tasks mean larger segments, so a seed's cutoff soon prunes nearly all passages without sorting them.
        partial_hits = self._bags.coalesce(sc.defaultParallelism).mapInArrow(
            search_partition, _LISTS
        )
        merged = (
            partial_hits.groupBy("block")
            .applyInArrow(merge_hits, _LISTS)
            .coalesce(sc.defaultParallelism)
            .toArrow()
        )
        request.destroy()
        neighbours, retry_idx = [None] * len(seeds), []
        for block, packed_hits in zip(merged["block"].to_pylist(), merged["hits"]):
            seed_idx, hits = block_indices[block], np.frombuffer(
                packed_hits.as_buffer(), _HIT
            )
            retry_idx.extend(seed_idx[np.unique(hits["seed"][hits["cut"]])])
            ends = np.cumsum(np.bincount(hits["seed"], minlength=len(seed_idx)))
            for i, passages in zip(seed_idx, np.split(hits["passage"].copy(), ends)):
                neighbours[i] = passages
        return neighbours, retry_idx

    def _blocks(
        self, seeds: np.ndarray, depths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, tuple[Ragged, int]]]:
        """Group `seeds` into blocks by depth and topic. Yield (seed indices, (terms, main topic)) for each block."""
        seed_lookup = self._spark.createDataFrame(
            pa.table({"number": seeds, "place": np.arange(len(seeds))})
        )
        bags = self._bags.join(broadcast(seed_lookup), "number").coalesce(
            self._spark.sparkContext.defaultParallelism
        )
        bags = bags.toArrow().sort_by("place")
        topics, (terms, _) = bags["topic"].to_numpy(), _unpack_term_counts(
            bags, self._bag_type
        )
        order = np.lexsort((terms.lengths, topics))
        for depth in np.unique(depths):
            idx = order[depths[order] == depth]
            # Topics with few seeds are combined into shared blocks.
            group_keys = np.where(
                np.bincount(topics[idx])[topics[idx]] < _SEEDS_WORTH_A_BLOCK,
                -1,
                topics[idx],
            )
            for group in (idx[group_keys == key] for key in np.unique(group_keys)):
                for seed_idx in np.array_split(
                    group, -(-len(group) // _SEEDS_PER_BLOCK)
                ):
                    yield seed_idx, (
                        terms.take(seed_idx),
                        topics[seed_idx[len(seed_idx) // 2]],
                    )


def count_terms(passages: Ragged, vocab_size: int) -> tuple[Ragged, np.ndarray]:
    """Return each passage's distinct terms and their term frequencies."""
    shift = (vocab_size - 1).bit_length()
    key_type = np.uint32 if len(passages) << shift <= 1 << 32 else np.int64
    keys, counts = np.unique(
        passages.owners(key_type) << shift | passages.values.astype(key_type),
        return_counts=True,
    )
    terms = (keys & (1 << shift) - 1).astype(passages.values.dtype)
    return (
        Ragged.of_lengths(terms, np.bincount(keys >> shift, minlength=len(passages))),
        counts,
    )


def _bags(
    passages: DataFrame, keys: np.ndarray, vocab_size: int, bag_dtype: np.dtype
) -> DataFrame:
    """Build the bag-of-words table (schema `_BAGS`), hash-partitioned by passage id into small partitions."""
    sc = passages.sparkSession.sparkContext
    id_type = np.min_scalar_type(vocab_size - 1)
    id_lookup = sc.broadcast((np.sort(keys), np.argsort(keys)))
    sample = passages.sample(
        _TOPIC_SAMPLE / max(len(keys), _TOPIC_SAMPLE), seed=0
    ).toArrow()
    centroids = _fit_topic_centroids(
        _build_hashed_term_vectors(
            Ragged.of_bytes(sample["ids"].combine_chunks(), id_type)
        )
    )

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_keys, passage_ids = id_lookup.value
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["ids"])
        ):
            terms, counts = count_terms(
                Ragged.of_bytes(chunk["ids"], id_type), vocab_size
            )
            bags = Ragged(
                np.column_stack([terms.values, counts]).astype(bag_dtype).ravel(),
                2 * terms.offsets,
            )
            chunk_passage_ids = passage_ids[
                sorted_keys.searchsorted(chunk["key"].to_numpy())
            ]
            topic = (_build_hashed_term_vectors(terms) @ centroids.T).argmax(axis=1)
            yield pa.record_batch(
                {"number": chunk_passage_ids, "topic": topic, "bag": bags.to_binary()}
            )

    n_partitions = sc.defaultParallelism * (
        1 + len(keys) // (sc.defaultParallelism * _FILE_PASSAGES)
    )
    return passages.mapInArrow(build_bags, _BAGS).repartition(n_partitions, "number")


def _unpack_term_counts(
    table: pa.Table, bag_dtype: np.dtype
) -> tuple[Ragged, np.ndarray]:
    bags = Ragged.of_bytes(table["bag"].combine_chunks(), bag_dtype)
    return Ragged(bags.values[::2].copy(), bags.offsets // 2), bags.values[1::2].copy()


def _build_hashed_term_vectors(passages: Ragged) -> np.ndarray:
    """Return a binary feature-hashed term vector for each passage."""
    vectors = np.zeros((len(passages), _PROFILE_SIZE), np.float32)
    vectors[passages.owners(np.int32), passages.values % np.int32(_PROFILE_SIZE)] = 1
    return vectors


def _fit_topic_centroids(vectors: np.ndarray) -> np.ndarray:
    """Fit spherical k-means and return unit-norm centroids, keeping only the first of any near-duplicates."""
    if not len(vectors):
        return np.zeros((1, _PROFILE_SIZE), np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = vectors[:: -(-len(vectors) // _MOST_TOPICS)]
    for _ in range(_TOPIC_STEPS):
        labels = (vectors @ centroids.T).argmax(axis=1)
        centroids = (labels == np.unique(labels)[:, None]) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > _SAME_TOPIC, -1).any(axis=1)
        ]
    return centroids


def _iter_segments(
    batches: Iterator[pa.RecordBatch], passage_mask: np.ndarray
) -> Iterator[pa.Table]:
    """Yield the passages selected by `passage_mask` as tables of bounded size, each sorted by passage id."""
    buffer = []

    def flush() -> pa.Table:
        segment = pa.Table.from_batches(buffer).sort_by("number")
        buffer.clear()
        return segment

    for batch in batches:
        if len(filtered := batch.filter(passage_mask[batch["number"].to_numpy()])):
            buffer.append(filtered)
        if (
            sum(map(len, buffer)) >= _SEGMENT_PASSAGES
            or sum(chunk.nbytes for chunk in buffer) >= _SEGMENT_BYTES
        ):
            yield flush()
    if buffer:
        yield flush()


def _ample_share(depths: np.ndarray, fraction: float) -> np.ndarray:
    """Return a high-probability upper bound on how many top-`depths` hits fall in a random `fraction` of passages."""
    mean = depths * fraction
    return np.minimum(
        depths,
        np.ceil(mean + 4.5 * np.sqrt(mean * (1 - fraction))).astype(np.int64) + 4,
    )


def _weights(
    terms: Ragged, counts: np.ndarray, idf: np.ndarray, mean_length: float
) -> Ragged:
    """Compute the BM25 weight of each term in each passage, i.e. its contribution to a matching query's score."""
    weights = Ragged(counts.astype(np.float64), terms.offsets)
    for start in range(0, len(terms), _ROWS_AT_ONCE):
        chunk = weights.rows(start, start + _ROWS_AT_ONCE)
        term_ids = terms.rows(start, start + _ROWS_AT_ONCE).values
        tf = chunk.values
        length_norm = np.repeat(
            K1 * (1 - B + B * chunk.reduce(np.add, tf) / mean_length), chunk.lengths
        )
        tf[:] = (
            np.ceil(tf / (tf + length_norm) * (K1 + 1) * idf.take(term_ids) / _GRAIN)
            * _GRAIN
        )
    return weights


def _make_hits(seed, passage: np.ndarray, score) -> np.ndarray:
    hits = np.zeros(len(passage), _HIT)
    hits["seed"], hits["passage"], hits["score"] = seed, passage, score
    return hits


def _concat_hits(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate hit arrays as raw bytes, since NumPy would otherwise copy them field by field."""
    return np.concatenate([hits.view(np.uint8) for hits in parts]).view(_HIT)


def _select_top_hits(hits: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return the top `depths` hits per seed, sorted by seed and rank."""
    order = np.argsort(-hits["score"])
    order = order[np.argsort(hits["seed"][order], kind="stable")]
    seed = hits["seed"][order]
    score = hits["score"][order]
    is_boundary = np.ones(len(hits) + 1, bool)
    is_boundary[1:-1] = (seed[1:] != seed[:-1]) | (score[1:] != score[:-1])
    tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
    passage = hits["passage"][order[tied]]
    order[tied] = order[
        tied[
            np.argsort(
                np.cumsum(is_boundary[tied]) * (passage.max(initial=0) + 1) + passage
            )
        ]
    ]
    n_hits = np.bincount(hits["seed"], minlength=len(depths))
    return hits.take(
        order[
            concat_ranges(lengths_to_offsets(n_hits)[:-1], np.minimum(n_hits, depths))
        ]
    )

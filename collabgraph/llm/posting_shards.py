"""Compute term weight sums and their upper bounds for a batch of queries against a shard of passages."""

from functools import cached_property

import numpy as np

from collabgraph.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Density threshold above which a term's postings are cheaper to score as a dense row in a matrix product.
_ROW_SHARE = 1 / 24
# Number of queries whose terms are pooled to compute a shared initial upper bound.
_POOL_SIZE = 12
# Number and bit width of the integers packed into a float64, which adds all lanes at once without rounding error.
_LANES, _LANE_BITS = 4, 13
_LANE_MAX = (1 << _LANE_BITS) - 1


class Queries:
    """A batch of queries, each with distinct `terms`.

    `asked` is the boolean query-term matrix, and `columns` maps term IDs to its column indices.
    """

    def __init__(self, terms: Ragged):
        self.terms = terms
        is_query_term = np.append(np.bincount(terms.values) > 0, False)
        # Terms that appear in no query map to column 0.
        self._column = np.cumsum(is_query_term) * is_query_term
        self.asked = np.zeros((len(terms), self._column.max() + 1), bool)
        self.asked.ravel()[self.cells(np.arange(len(terms)), terms)] = True

    def columns(self, terms: np.ndarray) -> np.ndarray:
        return self._column.take(terms, mode="clip")

    def cells(self, query_indices: np.ndarray, terms: Ragged) -> np.ndarray:
        """Return flat indices into `asked`, pairing each query with the corresponding row of `terms`."""
        flat_indices = self.columns(terms.values)
        flat_indices += np.repeat(query_indices * self.asked.shape[1], terms.lengths)
        return flat_indices

    @cached_property
    def pools(self) -> "Queries":
        """Merge every `_POOL_SIZE` consecutive queries into one query with the union of their terms."""
        pools = [
            self.asked[start : start + _POOL_SIZE, 1:]
            for start in range(0, len(self.asked), _POOL_SIZE)
        ]
        term_mask = np.array([pool.any(axis=0) for pool in pools])
        return Queries(
            Ragged.of_lengths(
                np.flatnonzero(self._column)[term_mask.nonzero()[1]],
                term_mask.sum(axis=1),
            )
        )


class Postings:
    """An inverted index of term `weights` for passages, each with distinct `terms`.

    The weights of every `group_size` consecutive passages are summed into a single column.
    """

    def __init__(self, terms: Ragged, weights: np.ndarray, group_size: int = 1):
        self._width = -(-len(terms) // group_size)
        doc_freqs = np.append(np.bincount(terms.values), 0)
        is_frequent = doc_freqs > _ROW_SHARE * self._width
        self._frequent = np.flatnonzero(is_frequent)
        self._is_rare = ~is_frequent & (doc_freqs > 0)
        # Terms without a dense row map to row 0, which is dropped.
        flat_indices = (np.cumsum(is_frequent) * is_frequent * self._width).take(
            terms.values
        )
        rare_indices = np.flatnonzero(flat_indices == 0)
        rare_indices = rare_indices[
            np.argsort(terms.values[rare_indices], kind="stable")
        ]
        flat_indices += np.repeat(np.arange(len(terms)) // group_size, terms.lengths)
        self._dense = np.bincount(
            flat_indices, weights, (len(self._frequent) + 1) * self._width
        ).reshape(-1, self._width)[1:]
        self._holders = Ragged.of_lengths(
            flat_indices[rare_indices].astype(np.int32), doc_freqs * self._is_rare
        )
        self._weights = weights[rare_indices]

    def sums(self, queries: Queries, query_indices: np.ndarray) -> np.ndarray:
        """Return a row of term weight sums for each query in `query_indices`, which must be sorted."""
        columns = queries.columns(self._frequent)
        dense = self._dense
        if 2 * np.count_nonzero(columns) < len(columns):
            columns, dense = columns[columns > 0], dense[columns > 0]
        sums = (
            queries.asked[query_indices].take(columns, axis=1).astype(np.float64)
            @ dense
        )

        terms = (
            queries.terms
            if len(query_indices) == len(queries.terms)
            else queries.terms.take(query_indices)
        )
        rare_indices = np.flatnonzero(self._is_rare.take(terms.values, mode="clip"))
        rare_terms = terms.values.take(rare_indices).astype(np.int64)
        doc_freqs = self._holders.lengths.take(rare_terms)
        posting_indices = concat_ranges(
            self._holders.offsets.take(rare_terms), doc_freqs
        )
        postings_per_query = np.diff(
            lengths_to_offsets(doc_freqs)[rare_indices.searchsorted(terms.offsets)]
        )
        flat_indices = np.repeat(
            np.arange(len(query_indices)) * self._width, postings_per_query
        )
        flat_indices += self._holders.values.take(posting_indices)
        np.add.at(sums.ravel(), flat_indices, self._weights.take(posting_indices))
        return sums


class Shard:
    """Compute score upper bounds for passages with distinct `terms` and positive `weights`.

    Weights are quantized to small integer multiples of `unit`, so several passages can be packed into each element of
    the matrix product. The total weight that a passage loses to rounding is added back to each of its bounds.
    """

    def __init__(self, terms: Ragged, weights: Ragged):
        self.size = len(terms)
        max_weight_sum = weights.reduce(np.add, weights.values).max()
        # Rounding adds at most half a unit to a weight and at most doubles it, so no sum overflows its lane.
        self.unit = max_weight_sum / max(
            _LANE_MAX - 1 - terms.lengths.max() / 2, _LANE_MAX // 2
        )
        scaled = weights.values * (1 / self.unit)
        quantized = np.rint(scaled)
        scaled -= quantized
        rounding_loss = weights.reduce(np.add, np.maximum(scaled, 0, out=scaled))
        self._allowance = np.minimum(rounding_loss + 2, _LANE_MAX).astype(np.uint16)
        quantized *= np.repeat(
            2.0 ** (np.arange(self.size) % _LANES * _LANE_BITS), terms.lengths
        )
        self._postings = Postings(terms, quantized, _LANES)

    def ceilings(self, queries: Queries, query_indices: np.ndarray) -> np.ndarray:
        """Return a shard-wide score upper bound for each selected query, using the maximum bound of its pool."""
        pool_indices, inverse = np.unique(
            query_indices // _POOL_SIZE, return_inverse=True
        )
        return (
            self._bounds(queries.pools, pool_indices).max(axis=1)[inverse] * self.unit
        )

    def score_table(self, queries: Queries, query_indices: np.ndarray) -> np.ndarray:
        """Return a row of per-passage score upper bounds for each selected query, in multiples of `unit`."""
        return self._bounds(queries, query_indices)

    def _bounds(self, queries: Queries, query_indices: np.ndarray) -> np.ndarray:
        packed = self._postings.sums(queries, query_indices).astype(np.int64)
        # Align the lanes to 16 bits: shift the upper two to bit 32, then each odd lane to the next multiple of 16.
        upper_lanes = packed & -1 << 2 * _LANE_BITS
        upper_lanes *= (1 << 32 - 2 * _LANE_BITS) - 1
        packed += upper_lanes
        odd_lanes = np.bitwise_and(
            packed, (_LANE_MAX | _LANE_MAX << 32) << _LANE_BITS, out=upper_lanes
        )
        odd_lanes *= (1 << 16 - _LANE_BITS) - 1
        packed += odd_lanes
        return (
            packed.astype("<i8", copy=False).view("<u2")[:, : self.size]
            + self._allowance
        )

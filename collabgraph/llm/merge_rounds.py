"""Vectorised byte-pair encoding (BPE) merges over batches of words.

All symbols are stored in one flat array. Each round finds the lowest pair rank in each word, merges the pairs with
that rank from left to right, and compacts the array to the words that are still active. This is equivalent to
merging the lowest-ranked pair one at a time, with ties going to the leftmost pair.

Short words, the vast majority, are instead bucketed into one matrix per length. Each word merges its best pair and
moves to the matrix for the next shorter length, which avoids tracking word boundaries.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from collabgraph.llm.ragged import Ragged, lengths_to_offsets

_WORD_END = np.iinfo(np.int32).max
_NO_MERGE = _WORD_END - 1
_STALE = _GONE = -1
# Each round is linear in the length of the active words, so without a cap a very long word would take quadratic time.
_ROUNDS = 128
# Sized so that a block's working arrays stay in the CPU cache between rounds.
_BLOCK_SYMBOLS = 1 << 16
_SHORT_SYMBOLS, _BLOCK_WORDS = 16, 1 << 15


class MergeTable:
    """BPE merge rules, each given as (left symbol, right symbol, merged symbol, rank). Lower ranks apply first."""

    def __init__(self, merges: Sequence[tuple[int, int, int, int]]):
        left, right, merged, rank = table = np.array(merges, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.int32)
        self._rank = np.append(rank, _NO_MERGE).astype(np.int32)
        # Adding a pair's position in a short word gives a key that sorts by rank, then by position.
        self._order = (
            np.unique(self._rank, return_inverse=True)[1].astype(np.int32)
            * _SHORT_SYMBOLS
        )
        # Equal pairs can merge in the same round only if no pair created by one merge could take priority over the next.
        min_rank_by_symbol = np.full(table.max(initial=0) + 1, _NO_MERGE)
        np.minimum.at(
            min_rank_by_symbol, np.concatenate([left, right]), np.tile(rank, 2)
        )
        self._together = np.ones(rank.max(initial=0) + 1, bool)
        self._together[rank[min_rank_by_symbol[merged] <= rank]] = False

    def merge(self, words: Ragged) -> Ragged:
        """Apply the merge rules to each word until no mergeable pair remains."""
        is_short = (words.lengths > 0) & (words.lengths <= _SHORT_SYMBOLS)
        results = [
            (
                np.flatnonzero(~is_short),
                self._merge_long(words.take(np.flatnonzero(~is_short))),
            )
        ]
        for start in range(0, len(words), _BLOCK_WORDS):
            results.extend(
                self._merge_short(
                    words,
                    start + np.flatnonzero(is_short[start : start + _BLOCK_WORDS]),
                )
            )
        rows, parts = zip(*results)
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate(rows)] = np.arange(len(words))
        return Ragged.stacked(parts).take(inverse_order)

    def _merge_short(
        self, words: Ragged, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Yield (row indices, merged words) batches for the given `rows`. Each matrix column holds one word."""
        lengths = words.lengths[rows]
        max_length = lengths.max(initial=1)
        active_rows = rows[:0]
        symbols = np.empty((max_length, 0), np.int32)
        pairs = np.empty((max_length - 1, 0), np.int32)
        for length in range(max_length, 0, -1):
            new_rows = rows[lengths == length]
            new_symbols = words.values[
                words.offsets[new_rows] + np.arange(length)[:, None]
            ].astype(np.int64)
            active_rows = np.append(active_rows, new_rows)
            symbols = np.hstack([symbols, new_symbols], dtype=np.int32)
            if length == 1:
                break
            new_pairs = self._find(
                new_symbols[:-1].ravel(), new_symbols[1:].ravel()
            ).reshape(length - 1, -1)
            pairs = np.hstack([pairs, new_pairs], dtype=np.int32)
            sort_keys = self._order.take(pairs)
            sort_keys += np.arange(length - 1, dtype=np.int32)[:, None]
            min_keys = sort_keys.min(axis=0)
            done = np.flatnonzero(min_keys == self._order[-1])
            pending = np.flatnonzero(min_keys < self._order[-1])
            yield active_rows[done], Ragged.of_lengths(
                symbols.take(done, axis=1).T.ravel(), np.full(len(done), length)
            )
            active_rows = active_rows[pending]
            merge_pos = min_keys[pending] % _SHORT_SYMBOLS
            symbols, pairs = self._merge_at(
                symbols.take(pending, axis=1), pairs.take(pending, axis=1), merge_pos
            )
        yield active_rows, Ragged(symbols.ravel(), np.arange(len(active_rows) + 1))

    def _merge_at(
        self, symbols: np.ndarray, pairs: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at row `pos` of each column. Return the updated `symbols` and `pairs` (table indices)."""
        n_words = len(pos)
        flat_idx = pos * n_words + np.arange(n_words)
        is_after = np.arange(len(pairs), dtype=np.int32)[:, None] > pos
        merged = self._merged.take(pairs.take(flat_idx))
        symbols = symbols[:-1] + (symbols[1:] - symbols[:-1]) * is_after
        pairs = pairs[:-1] + (pairs[1:] - pairs[:-1]) * is_after[:-1]
        symbols.put(flat_idx, merged)
        stale = np.append(flat_idx[pos > 0] - n_words, flat_idx[pos < len(pairs)])
        pairs.put(
            stale,
            self._find(
                symbols.take(stale).astype(np.int64), symbols.take(stale + n_words)
            ),
        )
        return symbols, pairs

    def _merge_long(self, words: Ragged) -> Ragged:
        boundaries = np.searchsorted(
            words.offsets[:-1], range(_BLOCK_SYMBOLS, len(words.values), _BLOCK_SYMBOLS)
        )
        blocks = (
            words.rows(start, stop)
            for start, stop in pairwise([0, *np.unique(boundaries), len(words)])
        )
        return Ragged.stacked([self._merge_block(block) for block in blocks])

    def _merge_block(self, words: Ragged) -> Ragged:
        symbols = words.values.astype(np.int64)
        sizes = words.lengths.copy()
        active_rows = np.flatnonzero(sizes)
        symbol_idx = np.arange(len(symbols))
        rank = self._rank[self._find(symbols, np.roll(symbols, -1))]
        rank[words.offsets[active_rows + 1] - 1] = _WORD_END

        for _ in range(_ROUNDS):
            if not len(active_rows):
                break
            lengths = sizes[active_rows]
            starts = lengths_to_offsets(lengths)[:-1]
            min_rank = np.minimum.reduceat(rank, starts)
            keep = np.repeat(min_rank < _NO_MERGE, lengths)
            pos, word_idx = self._leftmost(
                np.flatnonzero(keep & (rank == np.repeat(min_rank, lengths))),
                starts,
                rank,
            )

            left, right = symbol_idx[pos], symbol_idx[pos + 1]
            symbols[left] = self._merged[self._find(symbols[left], symbols[right])]
            symbols[right] = _GONE
            rank[pos] = np.where(rank[pos + 1] == _WORD_END, _WORD_END, _STALE)
            rank[pos - 1] = np.where(rank[pos - 1] == _WORD_END, _WORD_END, _STALE)
            sizes[active_rows] = lengths - np.bincount(word_idx, minlength=len(lengths))

            keep[pos + 1] = False
            keep_idx = np.flatnonzero(keep)
            symbol_idx = symbol_idx[keep_idx]
            rank = rank[keep_idx]
            active_rows = active_rows[min_rank < _NO_MERGE]
            stale = np.flatnonzero(rank == _STALE)
            rank[stale] = self._rank[
                self._find(symbols[symbol_idx[stale]], symbols[symbol_idx[stale + 1]])
            ]

        merged = Ragged(symbols, words.offsets)
        for word_idx in active_rows:
            sizes[word_idx] = self._finish(merged[word_idx])
        return Ragged.of_lengths(
            symbols.compress(symbols != _GONE).astype(np.int32), sizes
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 if it is missing."""
        return self._pairs.get_indexer(left << 32 | right)

    def _leftmost(
        self, pos: np.ndarray, starts: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates in `pos` to merge this round and their word indices. Overlapping pairs alternate."""
        word_idx = np.searchsorted(starts, pos, "right") - 1
        run_start = np.maximum.accumulate(
            np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
        )
        selected = (np.diff(word_idx, prepend=-1) > 0) | (
            self._together[rank[pos]] & ((pos - run_start) & 1 == 0)
        )
        return pos[selected], word_idx[selected]

    def _finish(self, word: np.ndarray) -> int:
        """Finish merging a very long `word` in place using a priority queue. Return its final symbol count."""
        symbol_idx = np.flatnonzero(word != _GONE)
        symbols = [*word[symbol_idx].tolist(), _GONE]
        prev_pos = list(range(-1, len(symbol_idx)))
        next_pos = list(range(1, len(symbol_idx) + 2))
        heap = []

        def push_pair(pos: int) -> None:
            if (
                pos >= 0
                and (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in self._pairs
            ):
                rule_idx = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (int(self._rank[rule_idx]), pos, pair, int(self._merged[rule_idx])),
                )

        for pos in range(len(symbol_idx)):
            push_pair(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            if symbols[pos] << 32 | symbols[next_pos[pos]] == pair:
                symbols[pos], symbols[next_pos[pos]] = merged, _GONE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        word[symbol_idx] = symbols[:-1]
        return np.count_nonzero(word != _GONE)

"""Exact set membership as a column expression: a cascade of Bloom filters over a known universe of keys.

Level 0 holds the member keys. Level 1 holds the non-members in the universe that pass level 0, level 2 the members
that pass level 1, and so on until a level has no false positives. A key is a member if and only if the first level
that rejects it is odd. See Larisch et al., "CRLite", IEEE S&P 2017.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    xxhash64,
)

from collabgraph.scratch import materialize_with_metrics

_LATER_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter, stored as a bit array of 64-bit `words` and the `seeds` of its hash functions."""

    words: tuple[int, ...]
    seeds: range

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, error_rate: float, first_seed: int
    ) -> "BloomFilter":
        """Build the smallest filter of `keys` (column `key`) with a false positive rate of about `error_rate`."""
        n_hashes = max(1, round(-math.log2(error_rate)))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        seeds = range(first_seed, first_seed + n_hashes)
        bits = keys.select(
            explode(
                transform(
                    _seed_array(seeds), lambda seed: _bit_position("key", seed, n_words)
                )
            ).alias("bit")
        )
        nonzero_words = bits.groupBy(shiftright("bit", 6)).agg(
            bit_or(expr("shiftleft(1L, int(bit & 63))"))
        )
        words = dict(nonzero_words.collect())
        return cls(tuple(words.get(index, 0) for index in range(n_words)), seeds)

    def passes(self, key: Column | str) -> Column:
        # Spark constant-folds this into one array. A literal per word would add a plan node per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(seed: Column) -> Column:
            bit = _bit_position(key, seed, len(self.words))
            return (
                bit_get(
                    words[shiftright(bit, 6).cast("int")],
                    bit.bitwiseAND(63).cast("int"),
                )
                == 1
            )

        return forall(_seed_array(self.seeds), is_set)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade. Uses about 1.44 log2(universe / members) + 12 bits per member key."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame, n_universe: int) -> "Cascade":
        """Build a cascade of `members`, exact for them and for the `n_universe` keys of the materialized `universe`."""
        included, metrics = materialize_with_metrics(members.select("key"))
        excluded = universe.select("key").join(included, "key", "left_anti")
        # At this rate the first level has about as many false positives as there are members.
        error_rate = min(_LATER_ERROR_RATE, metrics.n_rows / max(n_universe, 1))
        levels = []
        while metrics.n_rows:
            level = BloomFilter.of(
                included,
                metrics.n_rows,
                error_rate,
                levels[-1].seeds.stop if levels else 0,
            )
            levels.append(level)
            false_positives, metrics = materialize_with_metrics(
                excluded.where(level.passes("key"))
            )
            included, excluded, error_rate = (
                false_positives,
                included,
                _LATER_ERROR_RATE,
            )
        return cls(tuple(levels))

    def contains(self, key: Column | str) -> Column:
        """Test whether `key` is a member. Keys outside the universe may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def _seed_array(seeds: range) -> Column:
    return sequence(lit(seeds[0]), lit(seeds[-1]))


def _bit_position(key: Column | str, seed: Column, n_words: int) -> Column:
    return pmod(xxhash64(seed, key), lit(64 * n_words))

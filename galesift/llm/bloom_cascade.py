"""Bloom filter cascade for exact set membership over a known key universe (Larisch et al., "CRLite", 2017)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.session import materialize

# Each level is embedded in the query plan, so its size is capped at 32 MB, enough for roughly ten million keys.
MAX_LEVEL_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter stored as 64-bit words, built and probed with Spark expressions."""

    words: tuple[int, ...]
    n_probes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column with a false positive rate of about ``error_rate``."""
        n_probes = max(1, round(-math.log2(error_rate)))
        n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)
        if n_words > MAX_LEVEL_WORDS:
            raise ValueError(
                f"{n_keys} keys are too many for one filter; split the list"
            )
        positions = F.array(
            *[
                _bit_position(F.col("key"), seed, F.lit(probe), n_words)
                for probe in range(n_probes)
            ]
        )
        nonzero_words = dict(
            keys_df.select(F.explode(positions).alias("place"))
            .groupBy(F.shiftright("place", 6))
            .agg(F.expr("bit_or(shiftleft(1L, place & 63))"))
            .collect()
        )
        return cls(
            tuple(nonzero_words.get(index, 0) for index in range(n_words)),
            n_probes,
            seed,
        )

    def passes(self, key: Column) -> Column:
        # Spark constant-folds this into one array literal; a Python list would become one expression per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(probe: Column) -> Column:
            position = _bit_position(key, self.seed, probe, len(self.words))
            return (
                F.getbit(words[F.shiftright(position, 6)], position.bitwiseAND(63)) == 1
            )

        return F.forall(F.sequence(F.lit(0), F.lit(self.n_probes - 1)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter cascade. The first level stores the members; each later one stores the previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        universe_size: int,
        error_rate: float = 1 / 32,
    ) -> BloomCascade:
        """Build a cascade that distinguishes ``members_df`` from the rest of ``universe_df``. Both need a ``key`` column.

        The universe is scanned once and may contain duplicates. ``universe_size`` can be an estimate: it sizes the first
        level to produce about as many false positives as there are members. Later levels use ``error_rate``.
        """
        included_df = materialize(members_df.select("key").distinct())
        candidates_df = universe_df.select("key")
        levels = []
        while n_keys := included_df.count():
            level_error_rate = (
                error_rate
                if levels
                else min(error_rate, n_keys / max(universe_size, 1))
            )
            level = BloomFilter.of(
                included_df, n_keys, level_error_rate, seed=len(levels)
            )
            matched_df = candidates_df.where(level.passes(F.col("key")))
            false_positives_df = (
                matched_df
                if levels
                else matched_df.distinct().join(included_df, "key", "left_anti")
            )
            included_df, candidates_df = materialize(false_positives_df), included_df
            levels.append(level)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether a key is in the set. The result is exact only for keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def _bit_position(key: Column, seed: int, probe: Column, n_words: int) -> Column:
    """Hash a key to a bit position. The key is hashed last so that a collision in one level need not recur in the next."""
    return F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(64 * n_words)).cast("int")

"""Partition a corpus into shards, minimising the largest shard while keeping identical texts together.

Documents are sorted by text hash, which makes identical texts adjacent and randomises the order of the rest. Each
shard is a contiguous range of that order. The minimum feasible shard capacity is found by binary search with a greedy
feasibility check.

The search uses the total sizes of hash ranges rather than collecting every group of identical texts. It assumes that
a range with several groups can be split anywhere, which gives a lower bound on the capacity. Spark then refines the
few ranges that contain a split point, and the search is repeated. Once every split point lies on a range boundary,
the lower bound is attained and the result is exact. This takes a few iterations for tens of shards and dozens for
thousands. Shard size is unbounded, since a shard is written as multiple files.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.llm.columns import pack_input_columns, null_to_empty, unpack_input_columns
from galesift.session import materialize

# Each iteration splits a hash range into at most 2 ** SPLIT_BITS subranges, or fewer to collect at most STEP_ROWS rows.
SPLIT_BITS = 10
STEP_ROWS = 1 << 16
MAX_SHARDS = STEP_ROWS // 2


def assign_shards(
    docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the shard manifest: each row's id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The size is the text's length in UTF-8 bytes plus one for a separator. Slots are consecutive from 0 within each
    shard. Each split point is as close to an even split as the minimum feasible capacity allows.

    Null text is treated as empty. A text or a group of identical texts is never split, regardless of size, and shards
    are empty only if there are fewer groups than shards. Identical texts are ordered by id, nulls first, and each
    duplicate row gets its own slot. Other columns are ignored. Empty input produces empty output.
    """
    doc_sizes = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            *_hash_and_size_columns(text_col),
            F.crc32(null_to_empty(text_col)).alias("text_crc32"),
        )
    )
    # Materialize the sorted rows to keep their row numbers stable. The numbers are consecutive within a partition.
    numbered = materialize(
        doc_sizes.withColumn(
            "shard",
            _lookup_shard(F.col("hash"), compute_shard_boundaries(doc_sizes, n_shards)),
        )
        .orderBy("hash", "id")
        .withColumns(
            {"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    # Partitions and shards are both contiguous, so the offset table has fewer rows than partitions plus shards.
    n_preceding_rows = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("part")
    ) - F.col("n_rows")
    slot_offsets = (
        numbered.groupBy("shard", "part")
        .agg(F.count("*").alias("n_rows"), F.min("number").alias("first"))
        .select("shard", "part", (n_preceding_rows - F.col("first")).alias("shift"))
    )
    return numbered.join(F.broadcast(slot_offsets), ["shard", "part"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("number") + F.col("shift")).alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write all columns as Parquet to the new directory ``path``, with one ``shard=N`` partition per shard.

    Reading a shard's files in numeric order yields its rows in the slot order of `assign_shards`. An existing
    ``shard`` column is replaced.
    """
    text_hash, size = _hash_and_size_columns(text_col)
    boundaries = compute_shard_boundaries(
        materialize(docs.select(text_hash, size)), n_shards
    )
    sharded = pack_input_columns(docs, hash=text_hash, id=F.col(id_col)).withColumn(
        "shard", _lookup_shard(F.col("hash"), boundaries)
    )
    unpack_input_columns(
        sharded.orderBy("shard", "hash", "id"), {"shard": F.col("shard")}
    ).write.partitionBy("shard").parquet(path)


def compute_shard_boundaries(doc_sizes: DataFrame, n_shards: int) -> list[int]:
    """Return the starting hash of every shard except the first. Rows must have a ``hash`` and a positive ``size``."""
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")
    ranges = _aggregate_hash_ranges(doc_sizes, F.lit(64 - SPLIT_BITS))
    while ranges:
        size_index = _CumulativeSizeIndex(ranges)
        splits = size_index.even_cuts(size_index.smallest_capacity(n_shards), n_shards)
        ranges_to_refine = {
            size_index.range_at(split)
            for split in splits
            if not size_index.is_edge(split)
        }
        if not ranges_to_refine:
            return [size_index.range_at(split).first for split in splits]
        ranges = sorted(
            {*ranges} - ranges_to_refine
            | {*_aggregate_hash_ranges(doc_sizes, _refinement_shift(ranges_to_refine))}
        )
    return []


class _HashRange(NamedTuple):
    """The minimum hash, maximum hash and total size of the rows that share a hash prefix."""

    first: int
    last: int
    size: int

    @property
    def divisible(self) -> bool:
        return self.first != self.last

    @property
    def free_bits(self) -> int:
        return (self.first ^ self.last).bit_length()


class _CumulativeSizeIndex:
    """Prefix sums over the sizes of sorted hash ranges. Offsets are in bytes from the start of the first range."""

    def __init__(self, ranges: Sequence[_HashRange]) -> None:
        self.ranges = ranges
        self.edges = [0, *accumulate(hash_range.size for hash_range in ranges)]
        self.total = self.edges[-1]

    def range_at(self, offset: int) -> _HashRange:
        return self.ranges[bisect_right(self.edges, offset) - 1]

    def is_edge(self, offset: int) -> bool:
        return self.edges[bisect_left(self.edges, offset)] == offset

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate split points ``<= offset`` and ``>= offset``."""
        offset = min(max(offset, 0), self.total)
        if self.is_edge(offset) or self.range_at(offset).divisible:
            return offset, offset
        next_index = bisect_right(self.edges, offset)
        return self.edges[next_index - 1], self.edges[next_index]

    def smallest_capacity(self, n_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(n_shards):
                offset, _ = self.cuts_around(offset + capacity)
            return offset == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return distinct interior split points that balance the shards within ``capacity``.

        Greedily filling each shard to capacity would leave the last shards with little or no data.
        """
        min_offsets = [self.total]
        for _ in range(n_shards - 1):
            min_offsets.append(self.cuts_around(min_offsets[-1] - capacity)[1])
        splits, start = set(), 0
        for remaining_shards in range(n_shards - 1, 0, -1):
            target = start + (self.total - start) // (remaining_shards + 1)
            before, after = self.cuts_around(target)
            nearest = before if target - before <= after - target else after
            min_nonempty_end = self.cuts_around(start + 1)[1]
            max_end = self.cuts_around(start + capacity)[0]
            start = min(
                max(nearest, min_nonempty_end, min_offsets[remaining_shards]), max_end
            )
            splits.add(start)
        return self._filled_up(sorted(splits - {self.total}), n_shards)

    def _filled_up(self, splits: list[int], n_shards: int) -> list[int]:
        """Halve the largest splittable shards to fill any shards left unused by a very large group near the end."""
        while len(splits) < n_shards - 1:
            candidates = [
                (end - start, middle)
                for start, end in zip([0, *splits], [*splits, self.total])
                for middle in self.cuts_around((start + end) // 2)
                if start < middle < end
            ]
            if not candidates:
                break
            splits = sorted([*splits, max(candidates)[1]])
        return splits


def _hash_and_size_columns(text_col: str) -> tuple[Column, Column]:
    text = null_to_empty(text_col)
    return F.xxhash64(text).alias("hash"), (
        F.octet_length(text).cast("long") + 1
    ).alias("size")


def _aggregate_hash_ranges(doc_sizes: DataFrame, shift: Column) -> list[_HashRange]:
    """Aggregate rows by hash prefix (``hash >> shift``), excluding rows where ``shift`` is null."""
    totals = (
        doc_sizes.withColumn("shift", shift)
        .where(F.isnotnull("shift"))
        .groupBy("shift", F.expr("shiftright(hash, shift)"))
        .agg(
            F.min("hash").alias("first"),
            F.max("hash").alias("last"),
            F.sum("size").alias("size"),
        )
    )
    return sorted(
        _HashRange(*row) for row in totals.select(*_HashRange._fields).collect()
    )


def _refinement_shift(ranges: set[_HashRange]) -> Column:
    """Return the bit shift that splits the given ranges into subranges, or null for hashes outside them."""
    shift = F.lit(None)
    split_bits = min(SPLIT_BITS, (STEP_ROWS // len(ranges)).bit_length() - 1)
    for free_bits in {hash_range.free_bits for hash_range in ranges}:
        prefixes = [
            hash_range.first >> free_bits
            for hash_range in ranges
            if hash_range.free_bits == free_bits
        ]
        shift = F.when(
            F.shiftright("hash", free_bits).isin(prefixes),
            max(free_bits - split_bits, 0),
        ).otherwise(shift)
    return shift


def _lookup_shard(
    text_hash: Column, boundaries: Sequence[int], first_shard: int = 0
) -> Column:
    """Map a hash to its shard by binary search over the boundaries, built as nested ``when`` expressions."""
    if not boundaries:
        return F.lit(first_shard)
    middle = len(boundaries) // 2
    left = _lookup_shard(text_hash, boundaries[:middle], first_shard)
    right = _lookup_shard(text_hash, boundaries[middle + 1 :], first_shard + middle + 1)
    return F.when(text_hash < boundaries[middle], left).otherwise(right)

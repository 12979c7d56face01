"""Mix sources into a single training order according to a curriculum of sampling weights.

Training runs from position 0 to position 1, and each source's weight varies over that interval. The integral of the
weight determines the source's share of the budget and how fast it is consumed. A source's documents are shuffled
with a fixed seed and repeated for as many epochs as needed. Each document is placed at the position where the
cumulative demand for its source reaches the document's midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.llm.columns import (
    INPUT_ROW_COL,
    pack_input_columns,
    content_hash,
    unpack_input_columns,
    create_literal_table,
)
from galesift.llm.groups import GroupTable
from galesift.session import materialize

# The plan has one row per source and is broadcast.
MAX_SOURCES = 100_000
BUCKETS_PER_PARTITION = 4
SOURCE_PLAN_SCHEMA = (
    "source STRUCT<name: STRING>, source_size BIGINT, target DOUBLE, "
    "segments ARRAY<STRUCT<start: DOUBLE, demanded: DOUBLE, rate: DOUBLE, slope: DOUBLE>>"
)


@dataclass(frozen=True)
class Schedule:
    """A source's piecewise linear weight schedule, defined at evenly spaced positions from 0 to 1."""

    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) < 2 or not all(
            0 <= weight < math.inf for weight in self.weights
        ):
            raise ValueError(
                "a schedule needs at least two weights, all finite and none negative"
            )

    @property
    def integrals(self) -> list[float]:
        """The cumulative integral of the schedule at each breakpoint."""
        width = 1 / (len(self.weights) - 1)
        return [
            0.0,
            *accumulate(
                width * (left + right) / 2 for left, right in pairwise(self.weights)
            ),
        ]

    def demand(self, target: float) -> list[dict[str, float]]:
        """Return the segments with non-zero weight, scaled so that the total demand equals ``target``."""
        n_segments = len(self.weights) - 1
        integrals = self.integrals
        scale = target / integrals[-1] if target else 0.0
        return [
            {
                "start": index / n_segments,
                "demanded": scale * integrals[index],
                "rate": scale * left,
                "slope": scale * (right - left) * n_segments,
            }
            for index, (left, right) in enumerate(pairwise(self.weights))
            if left or right
        ]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much to sample from each source over the course of training.

    Attributes:
        schedules: maps the source names, sorted by code point with null last, to one schedule per source.
        budget: the size of the mix, as a multiple of the corpus size.
        max_epochs: the maximum number of passes over a source. Any shortfall is redistributed to the others by weight.
        seed: determines the order within a source, and therefore which documents a partial epoch includes.
    """

    schedules: Callable[[Sequence[str | None]], Sequence[Schedule]]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget must not be negative, and at least one epoch is needed"
            )


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and ``positions`` to every row of ``docs``.

    ``positions`` holds one training position for each time the document is sampled. Documents are never split, so a
    source deviates from its target by at most half a document. The result does not depend on partitioning.

    A null source is treated as a separate source. Documents with a null or zero size are never sampled. Duplicate
    rows and rows with a null id are treated as ordinary documents. Other columns pass through unless their names
    conflict with an output column. Empty input produces empty output.
    """
    # Bucket each source's random order so that no single task has to sort all of a large source.
    n_buckets = BUCKETS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_hash = content_hash(docs)
    bucketed_docs = (
        pack_input_columns(
            docs,
            id=F.col(id_col),
            source=F.struct(F.col(source_col).cast("string").alias("name")),
            size=F.greatest(size.cast("long"), F.lit(0)),
        )
        .withColumn(
            "draw",
            F.xxhash64(F.lit(curriculum.seed), "id", F.when(F.isnull("id"), row_hash)),
        )
        .withColumn("bucket", F.shiftright("draw", 64 - n_buckets.bit_length()))
    )
    bucket_sizes = materialize(
        bucketed_docs.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    )
    bucket_starts = bucket_sizes.select(
        "source",
        "bucket",
        _cumulative_size_before(["source"], ["bucket"]).alias("bucket_start"),
    )
    doc_offset = F.col("bucket_start") + _cumulative_size_before(
        ["source", "bucket"], ["draw", "id", "size", row_hash]
    )
    docs_with_plan = (
        bucketed_docs.join(bucket_starts, ["source", "bucket"])
        .withColumn("middle", doc_offset + F.col("size") / 2)
        .join(F.broadcast(_build_source_plan(bucket_sizes, curriculum)), "source")
    )
    epochs = F.sequence(F.lit(0), F.lit(curriculum.max_epochs - 1))
    candidate_offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    selected_offsets = F.filter(
        candidate_offsets,
        lambda amount: (amount < F.col("target")) & (F.col("size") > 0),
    )
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_input_columns(
        docs_with_plan,
        output_columns
        | {"positions": F.transform(selected_offsets, _position_of_demand)},
    )


def mix(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the training order: one row per sampled document and ``epoch``, range-sorted by ``position``.

    See `plan_mix` for edge cases. Existing ``position`` and ``epoch`` columns are replaced.
    """
    packed = pack_input_columns(
        docs, id=F.col(id_col), source=F.col(source_col), size=size
    )
    plan = plan_mix(packed, curriculum, F.col("size"), "id", "source")
    samples = plan.select(
        INPUT_ROW_COL,
        "id",
        "source",
        F.posexplode("positions").alias("epoch", "position"),
    )
    return unpack_input_columns(
        samples.orderBy("position", "source", "id"),
        {name: F.col(name) for name in ("epoch", "position")},
    )


def with_stored_order(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index to a table that was written sorted, ordered by file and then by row within the file.

    Spark reads files in order of size, so the training order would otherwise be lost on read. Only one row per file
    is sorted, and the data is not shuffled unless there are too many files to broadcast their offsets. Rows not read
    directly from Parquet files get monotonically increasing, non-consecutive ids in their current order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        packed = pack_input_columns(
            df, path=metadata["file_path"], number=metadata["row_index"]
        )
    except AnalysisException:
        return df.withColumn(name, F.monotonically_increasing_id())
    file_row_counts = packed.groupBy("path").agg((F.max("number") + 1).alias("size"))
    start_offset = _cumulative_size_before(
        [], [_pad_file_numbers(F.col("path")), "path"]
    )
    file_offsets = GroupTable(
        file_row_counts.select(
            "path", F.col("size").alias("members"), start_offset.alias("start")
        ),
        ["path"],
    )
    return unpack_input_columns(
        file_offsets.attach(packed, spread_by="number", how="inner"),
        {name: F.col("start") + F.col("number")},
    )


def allocate_capped_shares(
    budget: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate a budget in proportion to the weights, capping each share and redistributing the excess by weight."""
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [0.0] * len(exact_weights)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(exact_weights)
    nonzero_indices = (index for index, weight in enumerate(exact_weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / exact_weights[index]
    ):
        share = min(
            caps[index], remaining_budget * exact_weights[index] / remaining_weight
        )
        shares[index], remaining_budget, remaining_weight = (
            float(share),
            remaining_budget - share,
            remaining_weight - exact_weights[index],
        )
    return shares


def _build_source_plan(bucket_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    source_totals = (
        bucket_sizes.groupBy("source.name")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("name"))
    )
    source_sizes = dict(source_totals.limit(MAX_SOURCES + 1).collect())
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"a curriculum can have at most {MAX_SOURCES} sources")
    schedules = curriculum.schedules(list(source_sizes))
    targets = allocate_capped_shares(
        curriculum.budget * sum(source_sizes.values()),
        [schedule.integrals[-1] for schedule in schedules],
        [curriculum.max_epochs * size for size in source_sizes.values()],
    )
    plan = [
        {
            "source": {"name": name},
            "source_size": size,
            "target": target,
            "segments": schedule.demand(target),
        }
        for (name, size), schedule, target in zip(
            source_sizes.items(), schedules, targets, strict=True
        )
    ]
    return create_literal_table(bucket_sizes.sparkSession, plan, SOURCE_PLAN_SCHEMA)


def _cumulative_size_before(
    partition_cols: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _pad_file_numbers(path: Column) -> Column:
    """Zero-pad the numbers in a path. Spark pads to only five digits, so part-100000 would sort before part-20000."""
    return F.regexp_replace(
        F.regexp_replace(path, r"\d+", "0" * 19 + "$0"), r"(?<!\d)0+(?=\d{20})", ""
    )


def _position_of_demand(amount: Column) -> Column:
    """Solve ``demanded + rate * t + slope * t^2 / 2 = amount``, using a form that is also valid for zero slope."""
    segment = F.element_at(
        F.filter("segments", lambda segment: segment["demanded"] < amount), -1
    )
    remaining = amount - segment["demanded"]
    rate = segment["rate"]
    final_rate = F.sqrt(
        F.greatest(rate * rate + 2 * segment["slope"] * remaining, F.lit(0.0))
    )
    return segment["start"] + 2 * remaining / (rate + final_rate)

"""Partitioning of per-park work across tasks.

Most parks fit in one task. Their rows are shuffled by park once, and every later aggregation or window
reuses that partitioning. A park that is too large for one task is *split*: its series is divided into
blocks of whole hours that overlap by as many rows as a window frame needs. The per-park sort then covers
only one aggregate per hour, so its size is bounded by the time range regardless of the sampling rate.
Both strategies give the same result.

Sizes are measured in standard-width rows. A row with long strings counts as several, so row limits also
bound the size in bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galesift.functions.numeric import null_to_zero
from galesift.functions.times import hour_start
from galesift.operators.relational import can_broadcast, look_up, quoted
from galesift.session import materialize

MIN_TASK_ROWS = 125_000
TASKS_PER_CORE = 4
BLOCKS_PER_TASK = 4
ROW_BYTES = 128

BucketFn = Callable[[Column], Column]

# Functions that map a sort column to progressively coarser buckets. Line numbers are unique within a park,
# so their buckets never have more than 2^17 members, however the numbers are spaced.
HOUR_BUCKET_FNS: Sequence[BucketFn] = (hour_start,)
LINE_BUCKET_FNS: Sequence[BucketFn] = (lambda number: F.shiftright(number, 17),) * 3


def row_weight(df: DataFrame) -> Column:
    """Estimate each row's size in standard-width rows: one, plus one for every `ROW_BYTES` bytes of data."""
    variable_width_columns = [
        quoted(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    length_exprs = [
        f"nvl(octet_length(string({name})), 0L)" for name in variable_width_columns
    ]
    return F.expr(
        f"1 + ({' + '.join([str(8 * len(df.columns)), *length_exprs])}) DIV {ROW_BYTES}"
    )


@dataclass(frozen=True)
class PartitionLayout:
    """Size information used to partition a set of parks. The defaults are safe for data of any size.

    Attributes:
        split: whether a park may have more than ``task_rows`` rows.
        task_rows: the target number of rows from one park per task.
        n_parks: an upper bound on the number of parks, if they were counted.
        n_tasks: the number of partitions. If unset, Spark sizes partitions by bytes, which gives too
            little parallelism when fitting many forests on a small input.
    """

    split: bool = True
    task_rows: int = MIN_TASK_ROWS
    n_parks: int | None = None
    n_tasks: int | None = None

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        n_parks: int,
        n_rows: int,
        max_park_rows: int,
        max_task_rows: int,
    ) -> PartitionLayout:
        """Build a layout from known sizes. Split if a park exceeds ``max_task_rows`` or a task's share of all rows."""
        cores = spark.sparkContext.defaultParallelism
        task_rows = min(
            max_task_rows, max(MIN_TASK_ROWS, n_rows // (TASKS_PER_CORE * cores))
        )
        n_waves = max(n_rows // (max(task_rows, MIN_TASK_ROWS) * cores), 1)
        return cls(max_park_rows > task_rows, task_rows, n_parks, n_waves * cores)

    def for_long_parks(self, n_parks: int) -> PartitionLayout:
        """Return a layout for the oversized parks only. Several small blocks per task balance load better than one."""
        block_rows = min(
            self.task_rows, max(MIN_TASK_ROWS, self.task_rows // BLOCKS_PER_TASK)
        )
        return PartitionLayout(True, block_rows, n_parks, self.n_tasks)

    def in_small_tasks(self) -> PartitionLayout:
        """Return a layout whose task size does not grow with the fleet, for jobs with a hash table entry per row."""
        return replace(
            self,
            n_tasks=self.n_tasks
            and self.n_tasks * max(self.task_rows // (2 * MIN_TASK_ROWS), 1),
        )

    @property
    def block_key(self) -> tuple[str, ...]:
        """The grouping columns for the output of `blocks`."""
        return ("park_id", "block") if self.split else ("park_id",)

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by the keys. Spark skips the shuffle if the data is already partitioned that way."""
        return (
            df.repartition(self.n_tasks, *keys)
            if self.n_tasks
            else df.repartition(*keys)
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by park if every park is known to fit in one task."""
        return df if self.split else self.spread(df, "park_id")

    def attach(
        self, df: DataFrame, park_lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a lookup table with at most one row for each park in this layout."""
        if not self.split and not can_broadcast(self.n_parks):
            return self.gather(df).join(park_lookup, "park_id", how)
        return look_up(df, park_lookup, ["park_id"], how, self.n_parks)

    def blocks(
        self,
        df: DataFrame,
        before: int = 0,
        after: int = 0,
        condition: Column | None = None,
    ) -> DataFrame:
        """Split each park's series into blocks that can be processed independently.

        Adds ``block``, increasing with ``ts`` from 0, and ``owned``. Every row is owned by exactly one block. A
        block also gets copies of at least ``before`` preceding and ``after`` following rows that satisfy
        ``condition``, regardless of gaps in time.
        """
        if not self.split:
            return self.gather(df).withColumns(
                {"block": F.lit(0), "owned": F.lit(True)}
            )
        condition = F.lit(True) if condition is None else condition
        df = materialize(df).withColumn("_hour", hour_start("ts"))
        size = F.sum(row_weight(df)).alias("size")
        hourly_sizes = df.groupBy("park_id", "_hour").agg(
            size, F.count_if(condition).alias("n")
        )
        block_plan = materialize(self._plan_blocks(hourly_sizes, before, after))
        if can_broadcast(block_plan.count()):
            block_plan = F.broadcast(block_plan)
        target_blocks = F.when(condition, F.sequence("_first", "_last")).otherwise(
            F.array("_home")
        )
        assigned = (
            df.join(block_plan, ["park_id", "_hour"])
            .withColumn("block", F.explode(target_blocks))
            .withColumn("owned", F.col("block") == F.col("_home"))
            .drop("_hour", "_home", "_first", "_last")
        )
        return self.spread(assigned, *self.block_key)

    def _plan_blocks(
        self, hourly_sizes: DataFrame, before: int, after: int
    ) -> DataFrame:
        """Map each hour to its owning block and to the first and last blocks whose window frames overlap it.

        An hour covers the counted rows in ``[start, end)``. The first block that needs them owns the row ``after``
        positions before ``start``, and the last one owns the row ``before`` positions past the end.
        """
        park_window = Window.partitionBy("park_id")
        ordered_window = park_window.orderBy("_hour")
        size_bucket = F.floor(
            (F.sum("size").over(ordered_window) - F.col("size")) / self.task_rows
        )
        ranked = hourly_sizes.withColumns(
            {"filled": size_bucket, "end": F.sum("n").over(ordered_window)}
        ).withColumns(
            {
                "start": F.col("end") - F.col("n"),
                "_home": F.dense_rank().over(park_window.orderBy("filled")) - 1,
            }
        )
        preceding_window = park_window.orderBy("start").rangeBetween(
            Window.unboundedPreceding, -after
        )
        following_window = park_window.orderBy(F.desc("end")).rangeBetween(
            Window.unboundedPreceding, -before
        )
        return ranked.select(
            "park_id",
            "_hour",
            "_home",
            F.coalesce(F.max("_home").over(preceding_window), F.lit(0)).alias("_first"),
            F.coalesce(
                F.min("_home").over(following_window), F.max("_home").over(park_window)
            ).alias("_last"),
        )

    def count_before(
        self,
        df: DataFrame,
        output_column: str,
        condition: Column | None = None,
        order: str = "ts",
    ) -> DataFrame:
        """Add the number of preceding rows in the park that satisfy ``condition``."""
        increment = F.lit(1) if condition is None else condition.cast("int")
        running_counts = self._scan(
            df,
            output_column,
            increment,
            F.sum,
            lambda a, b: null_to_zero(a) + null_to_zero(b),
            order,
            HOUR_BUCKET_FNS,
        )
        return running_counts.withColumn(output_column, null_to_zero(output_column))

    def max_before(
        self,
        df: DataFrame,
        output_column: str,
        value: Column,
        order: str = "ts",
        bucket_fns: Sequence[BucketFn] = HOUR_BUCKET_FNS,
    ) -> DataFrame:
        """Add the maximum ``value`` over the preceding rows in the park, or null if there is none."""
        return self._scan(
            df, output_column, value, F.max, F.greatest, order, bucket_fns
        )

    def _scan(
        self,
        df: DataFrame,
        output_column: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        merge_fn: Callable[[Column, Column], Column],
        order: str,
        bucket_fns: Sequence[BucketFn],
    ) -> DataFrame:
        """Compute an exclusive prefix scan: a window within each bucket, merged with preceding buckets' aggregates."""

        def aggregate_preceding(*keys: str) -> Column:
            window = (
                Window.partitionBy(*keys)
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return agg_fn(value).over(window)

        if not self.split or not bucket_fns:
            return df.withColumn(output_column, aggregate_preceding("park_id"))
        bucket_column = f"_stretch{len(bucket_fns)}"
        offset_column = f"_carried{len(bucket_fns)}"
        df = materialize(df).withColumn(bucket_column, bucket_fns[0](F.col(order)))
        bucket_totals = df.groupBy("park_id", bucket_column).agg(
            agg_fn(value).alias("_total")
        )
        offsets = self._scan(
            bucket_totals,
            offset_column,
            F.col("_total"),
            agg_fn,
            merge_fn,
            bucket_column,
            bucket_fns[1:],
        )
        return (
            df.join(offsets.drop("_total"), ["park_id", bucket_column])
            .withColumn(
                output_column,
                merge_fn(
                    F.col(offset_column), aggregate_preceding("park_id", bucket_column)
                ),
            )
            .drop(bucket_column, offset_column)
        )

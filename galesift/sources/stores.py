"""Plain Parquet tables for job output, with idempotent writes so that an interrupted job can be rerun."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galesift.functions.times import day_of
from galesift.operators.layout import TASKS_PER_CORE, row_weight
from galesift.operators.relational import can_broadcast, look_up, quoted, union_all
from galesift.operators.series import deduplicate_by_timestamp
from galesift.session import materialize
from galesift.sources import paths

NUM_BUCKETS = 1024
COMPACTION_FACTOR = 4
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Stop Hadoop from writing a .crc file next to each park's local file. Parquet pages have their own checksums.
NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

# The inclusive range of batch numbers stored in a folder.
BatchRange = tuple[int, int]


def save(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in a job's output folder and read it back."""
    path = f"{root}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Table:
    def __init__(
        self, spark: SparkSession, root: str, name: str, schema: StructType | str
    ) -> None:
        self.spark, self.path = spark, f"{root}/{name}"
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST({quoted(f.name)} AS {f.dataType.simpleString()})"
                for f in self.schema
            ]
        )

    def _no_rows(self) -> DataFrame:
        nulls = [f"NULL AS {quoted(name)}" for name in self.schema.names]
        return self._conformed(self.spark.range(1).limit(0).selectExpr(*nulls))


class ParkTable(_Table):
    """Readings partitioned by park, so that individual parks can be overwritten without affecting the rest."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType | str,
        time: str = "ts",
    ) -> None:
        super().__init__(spark, root, name, schema)
        self.time = time

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._write(df, "static")

    def replace_parks(self, df: DataFrame, emptied: DataFrame | None = None) -> None:
        """Overwrite the partitions of the parks in ``df``, and clear those of the parks in ``emptied``.

        Dynamic partition overwrite only replaces partitions that receive rows, so each cleared park gets one
        placeholder row with a null timestamp.
        """
        self._write(
            df if emptied is None else union_all([df, emptied.select("park_id")]),
            "dynamic",
        )

    def read(self) -> DataFrame:
        if not paths.exists(self.spark, self.path):
            return self._no_rows()
        with _limit_listing_parallelism(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .options(**PAGE_CHECKSUM_OPTIONS)
                .parquet(self.path)
            )
        return df.select(*map(quoted, self.schema.names)).where(F.isnotnull(self.time))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = (
            self._conformed(df)
            .sortWithinPartitions("park_id", self.time)
            .write.partitionBy("park_id")
        )
        writer = writer.options(**NO_CHECKSUM_FILE_OPTIONS)
        # Skip dictionary encoding: timestamps are unique within a park, so the dictionary would be discarded.
        writer = writer.option(f"parquet.enable.dictionary#{self.time}", "false")
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path)


class BatchLog(_Table):
    """An append-only table of numbered batches, one folder per batch.

    A batch is committed once Spark writes its ``_SUCCESS`` marker and is immutable after that, so partial
    writes are invisible to readers and retries are idempotent.

    Tiered compaction keeps the cost per batch nearly constant as history grows. Every `COMPACTION_FACTOR` batches
    are compacted into one folder, as many of those into the next tier, and so on, so readers open few folders and
    find them by name, without listing. Rows are clustered by a hash bucket of the first column and then by ``day``,
    if present, so lookups skip most of each file. Superseded folders are retained and read only for earlier snapshots.
    """

    def next_batch(self) -> int:
        return max((last + 1 for _, last in self._spans(None)), default=0)

    def has_batches(self, before: int | None = None) -> bool:
        return bool(self._spans(before))

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        self._merge(before=batch)
        self._mark_begun(batch + 1)
        metadata_columns = {
            "batch": F.lit(batch).cast("long"),
            "bucket": self._bucket(),
        }
        self._write_once(
            self._conformed(df).withColumns(metadata_columns), (batch, batch)
        )
        return self._scan([(batch, batch)]).drop(*metadata_columns)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all committed batches, or those numbered below ``before``, including their ``batch`` number.

        ``near`` holds lookup keys: values of the first column and optionally ``day``. The result contains all
        matching rows and possibly a few others. Buckets and days have bounded cardinality, so they are pushed down
        to the scan as filters. The keys themselves are also semi-joined if they are few enough to broadcast.
        """
        spans = self._spans(before)
        df = self._scan(spans)
        if near is None or not spans:
            return df.drop("bucket")
        cluster_columns = [
            name
            for name in self._clustering
            if name == "bucket" or name in near.columns
        ]
        keys = near.select(self.schema.names[0], *cluster_columns[1:]).distinct()
        aggs = [F.collect_set(F.col(name).cast("string")) for name in cluster_columns]
        n_keys, *value_sets = (
            keys.withColumn("bucket", self._bucket())
            .agg(F.count("*"), *aggs)
            .collect()[0]
        )
        for name, sql_type, values in zip(cluster_columns, ("INT", "DATE"), value_sets):
            literals = ", ".join(f"{sql_type}('{value}')" for value in values)
            df = df.where(f"{name} IN ({literals})" if values else "false")
        if can_broadcast(n_keys):
            df = df.join(F.broadcast(keys), keys.columns, "left_semi").select(
                *df.columns
            )
        return df.drop("bucket")

    @property
    def _clustering(self) -> list[str]:
        return ["bucket", "day"] if "day" in self.schema.names else ["bucket"]

    def _bucket(self) -> Column:
        key = self.schema.fields[0]
        return F.pmod(
            F.xxhash64(F.col(key.name).cast(key.dataType)), F.lit(NUM_BUCKETS)
        ).cast("int")

    def _mark_begun(self, count: int) -> None:
        """Write an empty marker file for each number on the search path that `_begun` follows to ``count``."""
        bits = range(count.bit_length())
        for number in sorted(
            {1 << bit for bit in bits} | {count >> bit << bit for bit in bits}
        ):
            if not paths.exists(self.spark, marker := f"{self.path}/_begun/{number}"):
                paths.write_bytes(self.spark, marker, b"")

    def _begun(self) -> int:
        """Find an exclusive upper bound on batch numbers by exponential, then binary, search over the marker files."""
        count, step = 0, 1
        while paths.exists(self.spark, f"{self.path}/_begun/{step}"):
            count, step = step, 2 * step
        for bit in reversed(range(count.bit_length() - 1)):
            if paths.exists(self.spark, f"{self.path}/_begun/{count | 1 << bit}"):
                count |= 1 << bit
        return count

    def _spans(self, before: int | None) -> list[BatchRange]:
        """Return the fewest committed batch ranges that cover all batches, or those below ``before``."""
        return [
            span
            for target in _compaction_ranges(
                self._begun() if before is None else before
            )
            for span in self._stored(target)
        ]

    def _stored(self, target: BatchRange) -> list[BatchRange]:
        first, last = target
        if paths.exists(self.spark, f"{self._folder(target)}/_SUCCESS"):
            return [target]
        width = (last - first + 1) // COMPACTION_FACTOR
        subranges = (
            [(start, start + width - 1) for start in range(first, last + 1, width)]
            if width
            else []
        )
        return [span for subrange in subranges for span in self._stored(subrange)]

    def _merge(self, before: int) -> None:
        for target in _compaction_ranges(before):
            if len(spans := self._stored(target)) > 1:
                self._write_once(
                    self._merged(self._scan(spans)).hint("rebalance", "bucket"), target
                )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _folder(self, span: BatchRange) -> str:
        first, last = span
        return (
            f"{self.path}/batch-{last}"
            if first == last
            else f"{self.path}/merged-{first}-{last}"
        )

    def _write_once(self, df: DataFrame, span: BatchRange) -> None:
        if not paths.exists(self.spark, f"{self._folder(span)}/_SUCCESS"):
            writer = df.sortWithinPartitions(*self._clustering).write.mode("overwrite")
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(self._folder(span))

    def _scan(self, spans: list[BatchRange]) -> DataFrame:
        if not spans:
            return self._no_rows().selectExpr("*", "0L AS batch", "0 AS bucket")
        schema = (
            StructType(list(self.schema.fields))
            .add("batch", "long")
            .add("bucket", "integer")
        )
        return self.spark.read.schema(schema).parquet(*map(self._folder, spans))


class KeyedTable(BatchLog):
    """A table with one row per key, stored as a changelog and resolved to the latest batch for each key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, root, name, f"{schema}, withdrawn BOOLEAN")
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch: int) -> DataFrame:
        """Upsert rows and return them as stored. A row with ``withdrawn`` true is a tombstone that deletes its key."""
        changes = (
            df
            if "withdrawn" in df.columns
            else df.withColumn("withdrawn", F.lit(False))
        )
        return self.append(changes, batch).drop("withdrawn")

    def current(
        self, before: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``.

        ``within`` restricts the lookup to matching keys. It holds a subset of the key columns, including the first.
        """
        changes = self.read(before, near=within)
        if within is not None:
            changes = changes.join(within, within.columns, "left_semi")
        return self._merged(changes).where("NOT withdrawn").drop("withdrawn", "batch")

    def current_by_revisions(self, revision_column: str) -> DataFrame:
        """Return the `current` snapshot of a table whose ``revision_column`` flags every change after a key's first.

        Only the revisions are aggregated. If they are few enough to broadcast, no other rows are shuffled.
        """
        changes = self.read()
        revisions = changes.where(revision_column)
        revised_keys = revisions.select(*self.keys).hint(
            "broadcast" if can_broadcast(revisions.count()) else "merge"
        )
        unrevised = changes.join(revised_keys, self.keys, "left_anti")
        return (
            union_all([self._merged(revisions), unrevised])
            .where("NOT withdrawn")
            .drop("withdrawn", "batch")
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        latest = [
            F.expr(f"max_by({name}, batch) AS {name}")
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest)


class SeriesLog(BatchLog):
    """A log with one row per park and timestamp, using first-write-wins semantics."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str) -> None:
        super().__init__(spark, root, name, f"{schema}, day DATE")

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        return super().append(df.withColumn("day", day_of("ts")), batch)

    def series(
        self, before: int | None = None, parks: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows without the log's metadata columns, optionally filtered to ``parks``.

        ``parks`` must be materialized and contain no duplicates.
        """
        df = self.read(before, near=parks).drop("day", "batch")
        if parks is not None and not can_broadcast(n_parks := parks.count()):
            df = look_up(df, parks.select("park_id"), ["park_id"], "left_semi", n_parks)
        return df.select("park_id", "ts", *df.drop("park_id", "ts").columns)

    def admit(
        self, lines: DataFrame, batch: int, days: DataFrame | None = None
    ) -> DataFrame:
        """Append the lines selected by `filter_new_lines` as a batch, and return them."""
        return self.append(filter_new_lines(lines, self, batch, days), batch)


def summarize_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines with a null timestamp, and a daily summary of the rest.

    Both are materialized in a single scan for reuse across lookups. The summary has ``park_id, day``, the total
    `row_weight` as ``size``, and the latest timestamp as ``last_ts``.
    """
    null_ts_line = F.when(F.isnull("ts"), F.struct(*map(quoted, lines.columns))).alias(
        "timeless"
    )
    aggs = F.sum(row_weight(lines)).alias("size"), F.max("ts").alias("last_ts")
    groups = materialize(
        lines.groupBy("park_id", day_of("ts").alias("day"), null_ts_line).agg(*aggs)
    )
    return groups.where("day IS NULL").select("timeless.*"), groups.where(
        "day IS NOT NULL"
    ).drop("timeless")


def filter_new_lines(
    lines: DataFrame, log: BatchLog, batch: int, days: DataFrame | None = None
) -> DataFrame:
    """Return the first line for each park and timestamp that was not in ``log`` before ``batch``.

    The log must have a ``day`` column. ``days`` is the daily summary from `summarize_lines`; if omitted, the lines
    are rescanned to derive the lookup keys.
    """
    readings = deduplicate_by_timestamp(lines)
    if not log.has_batches(before=batch):
        return readings
    if days is None:
        days = lines.where("ts IS NOT NULL").withColumn("day", day_of("ts"))
    return readings.join(
        log.read(before=batch, near=days), ["park_id", "ts"], "left_anti"
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery at a few tasks per core.

    By default Spark launches one task per folder, which takes longer than the listing itself.
    """
    original = spark.conf.get(LISTING_PARALLELISM_KEY)
    spark.conf.set(
        LISTING_PARALLELISM_KEY,
        min(int(original), TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    try:
        yield
    finally:
        spark.conf.set(LISTING_PARALLELISM_KEY, original)


def _compaction_ranges(n_batches: int) -> Iterator[BatchRange]:
    """Split ``[0, n_batches)`` into the fewest ranges whose widths are powers of `COMPACTION_FACTOR`, widest first."""
    first = 0
    while first < n_batches:
        width = 1
        while first + width * COMPACTION_FACTOR <= n_batches:
            width *= COMPACTION_FACTOR
        yield first, first + width - 1
        first += width

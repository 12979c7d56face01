"""Reader for the forecast archive: Parquet files with one row of complete grids per forecast time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.operators.forecasts import (
    VARIABLES,
    validate_records,
    deduplicate_records,
    named_values,
)
from galesift.operators.nearest import park_weather
from galesift.operators.relational import quoted, union_all
from galesift.sources import paths

GRID_TYPE = "ARRAY<ARRAY<DOUBLE>>"
ARCHIVE_SCHEMA = "source_file STRING, entry_pos BIGINT, hour_key STRING" + "".join(
    f", {name} {GRID_TYPE}" for name in VARIABLES
)
REJECTED_RECORDS_SCHEMA = (
    "source_file STRING, entry_pos BIGINT, hour_key STRING, reason STRING"
)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the source location and rejection reason of each invalid record."""
    return validated.where("status != 'OK'").selectExpr(
        "source_file", "entry_pos", "hour_key", "status AS reason"
    )


class ForecastArchive:
    """A forecast archive stored as a Parquet file or a directory of Parquet files.

    A file that cannot be fully read is skipped entirely and reported in `rejects`. ``more_variables`` lists
    extra grid columns to include, such as pressure. Pass None to include every grid column found in any file,
    which requires that pyarrow can open the path.
    """

    def __init__(
        self, spark: SparkSession, path: str, more_variables: Sequence[str] | None = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.more_variables = more_variables

    def raw(self) -> DataFrame:
        """Return all records in readable files. ``source_file`` and ``entry_pos`` default to file name and row index."""
        lineage_columns = {
            "source_file": F.coalesce(
                "source_file", _decode_file_name("_metadata.file_name")
            ),
            "entry_pos": F.coalesce("entry_pos", "_metadata.row_index"),
        }
        readable = self._scan(tolerant=False).where(
            ~F.col("_metadata.file_path").isin(self._unreadable_paths)
        )
        return readable.withColumns(lineage_columns).toDF(
            "source_file", "entry_pos", "hour_key", *VARIABLES, *self._further
        )

    def records(self) -> DataFrame:
        """Return all records with their validation status from `validate_records`."""
        return validate_records(self.raw())

    def forecasts(self) -> DataFrame:
        """Return the deduplicated records, one per forecast time."""
        return deduplicate_records(self.records())

    def series(self, parks: DataFrame) -> DataFrame:
        """Apply `park_weather` to `forecasts`, packing any extra variables into ``extras`` with `named_values`."""
        series = park_weather(self.forecasts(), parks)
        if not self._further:
            return series
        sorted_aliases = sorted(self._further, key=self._further.get)
        extras = named_values(
            F.lit(sorted(self._further.values())), F.array(*sorted_aliases)
        )
        return series.withColumn("extras", extras).drop(*self._further)

    def unreadable_files(self) -> DataFrame:
        """Return the skipped files, with the same schema as `get_rejected_records`."""
        files = self._files().where(F.col("file_path").isin(self._unreadable_paths))
        null_columns = [
            "CAST(NULL AS BIGINT) AS entry_pos",
            "CAST(NULL AS STRING) AS hour_key",
        ]
        file_names = files.select(_decode_file_name("file_name").alias("source_file"))
        return file_names.selectExpr("*", *null_columns, "'UNREADABLE_FILE' AS reason")

    def rejects(self) -> DataFrame:
        """Return the union of the invalid records and `unreadable_files`."""
        return union_all(
            [get_rejected_records(self.records()), self.unreadable_files()]
        )

    @cached_property
    def _further(self) -> dict[str, str]:
        """Mapping of internal aliases to extra grid column names. Aliases avoid collisions with intermediate columns."""
        names = self.more_variables
        if names is None:
            grid_names = (
                self._files()
                .select("file_path")
                .mapInArrow(_read_grid_column_names, "name STRING")
                .distinct()
            )
            names = sorted(
                name
                for (name,) in grid_names.collect()
                if name.lower() not in VARIABLES
            )
        return {f"further_{i}": name for i, name in enumerate(names)}

    @cached_property
    def _unreadable_paths(self) -> list[str]:
        """Paths of files for which a trial read of all columns returns no rows, or fewer than the footer's row count.

        The driver already holds the full file listing, so collecting these paths adds little overhead.
        """
        trial_scan = self._scan(tolerant=True)
        path_column = "_metadata.file_path"
        scans = [
            self._files().select("file_path"),
            trial_scan.selectExpr(path_column, "1 AS in_footer"),
            trial_scan.selectExpr(path_column, "hash(*) AS decoded"),
        ]
        row_counts = (
            union_all(scans)
            .groupBy("file_path")
            .agg(
                F.count("in_footer").alias("n_stated"),
                F.count("decoded").alias("n_read"),
            )
        )
        return [
            row.file_path
            for row in row_counts.where("n_read = 0 OR n_read < n_stated").collect()
        ]

    def _files(self) -> DataFrame:
        return (
            self.spark.read.format("binaryFile").load(self.path).select("_metadata.*")
        )

    def _scan(self, tolerant: bool) -> DataFrame:
        schema = ARCHIVE_SCHEMA + "".join(
            f", {quoted(name)} {GRID_TYPE}" for name in self._further.values()
        )
        return (
            self.spark.read.schema(schema)
            .option("ignoreCorruptFiles", tolerant)
            .parquet(self.path)
        )


def _decode_file_name(file_name: str) -> Column:
    """Decode Spark's URI-encoded file names, preserving literal plus signs."""
    return F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))


def _read_grid_column_names(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the grid column names found in the schemas of the given files.

    Files without a readable footer are skipped here and reported by `ForecastArchive.unreadable_files`.
    """

    def is_grid(dtype: pa.DataType, depth: int = 2) -> bool:
        return (
            hasattr(dtype, "value_type") and is_grid(dtype.value_type, depth - 1)
            if depth
            else dtype == pa.float64()
        )

    names = set()
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        filesystem, location = paths.resolve_executor_path(unquote(path))
        with suppress(pa.ArrowInvalid, OSError):
            names.update(
                field.name
                for field in pq.read_schema(location, filesystem=filesystem)
                if is_grid(field.type)
            )
    yield pa.record_batch({"name": pa.array(list(names), pa.string())})

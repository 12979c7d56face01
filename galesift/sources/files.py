"""Read and write the text files of park folders, backed by either a directory tree or a DataFrame.

Spark's built-in file sources skip empty files and names that start with an underscore, and they index
the whole tree in one process. Selecting a park's production file requires all of its file names, so
tasks list the folders and read byte ranges of only the selected files. Parsing is left to Spark.
"""

from __future__ import annotations

import copy
import io
import itertools
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galesift.session import materialize
from galesift.sources import paths

CHUNK_BYTES = 2 << 20
CHUNK_LINES = 50_000
BYTES_PER_TASK = 128 << 20
LISTING_SCHEMA = "folder STRING, file_name STRING, size BIGINT, modified BIGINT, first_line STRING, error STRING"
_NULL_ERROR_EXPR = "CAST(NULL AS STRING) AS error"

Batches = Iterator[pa.RecordBatch]


class ParkFiles(Protocol):
    """Files grouped in folders, one folder per park."""

    @property
    def listing(self) -> DataFrame:
        """The file listing: ``folder, file_name, size, first_line``, plus ``error`` if a path cannot be opened.

        An empty or unreadable folder has one row with a null file name.
        """

    def pieces(self, selected: DataFrame, whole: bool = False) -> DataFrame:
        """Return one row per chunk, adding ``text``, ``lines_before`` and ``error`` to ``folder, file_name, size``.

        A chunk contains only complete lines, or none on error. With ``whole``, each file is read as a single chunk
        regardless of its size.
        """


class FileTable:
    """Park files backed by a DataFrame of ``folder, file_name, file_text``."""

    def __init__(self, files: DataFrame, piece_lines: int = CHUNK_LINES) -> None:
        self.files, self.piece_lines = files, piece_lines

    @cached_property
    def listing(self) -> DataFrame:
        metadata_exprs = [
            "octet_length(file_text) AS size",
            r"substring_index(file_text, '\n', 1) AS first_line",
        ]
        return materialize(
            self.files.selectExpr(
                "folder", "file_name", *metadata_exprs, _NULL_ERROR_EXPR
            )
        )

    def pieces(self, selected: DataFrame, whole: bool = False) -> DataFrame:
        files = selected.join(self.files, ["folder", "file_name"])
        if whole:
            return files.selectExpr(
                *selected.columns,
                "0L AS lines_before",
                "file_text AS text",
                _NULL_ERROR_EXPR,
            )
        text = rf"array_join(slice(lines, n + 1, {self.piece_lines}), '\n')"
        starts = f"sequence(0, size(lines) - 1, {self.piece_lines})"
        chunks_expr = f"inline(transform({starts}, n -> named_struct('lines_before', bigint(n), 'text', {text})))"
        lines = files.withColumn("lines", F.split("file_text", "\n"))
        return lines.selectExpr(
            *selected.columns, chunks_expr, _NULL_ERROR_EXPR
        ).repartition(_get_parallelism(files))

    def unpack(self, root: str) -> FolderTree:
        """Write the files out as a folder tree."""
        write_files(
            self.files.selectExpr(
                "folder", "file_name", "0 AS position", "file_text AS text"
            ),
            root,
        )
        return FolderTree(self.files.sparkSession, root)


class FolderTree:
    """UTF-8 files in ``<root>/<folder>/``. Both Spark and pyarrow must be able to open the root."""

    def __init__(
        self, spark: SparkSession, root: str, piece_bytes: int = CHUNK_BYTES
    ) -> None:
        if not paths.exists(spark, root):
            raise FileNotFoundError(f"no folder tree at {root}")
        self.spark = spark
        self.root = root
        self.piece_bytes = piece_bytes
        self._uri = paths.qualify_path(spark, root)

    @cached_property
    def listing(self) -> DataFrame:
        root = self._uri
        schema = to_arrow_schema(StructType.fromDDL(LISTING_SCHEMA))

        def list_root(uri: str) -> list[tuple[str]]:
            filesystem, base = paths.resolve_executor_path(uri)
            entries = filesystem.get_file_info(fs.FileSelector(base))
            return [
                (entry.base_name,)
                for entry in entries
                if entry.type == fs.FileType.Directory
            ]

        def list_folders(batches: Batches) -> Batches:
            filesystem, base = paths.resolve_executor_path(root)
            for batch in batches:
                rows = [
                    row
                    for folder in batch["folder"].to_pylist()
                    for row in _list_folder(filesystem, base, folder)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

        # Start from an RDD, for which Spark has no size estimate. With a one-row DataFrame, the optimizer
        # would treat the listing and everything read from it as small enough to broadcast.
        names = self.spark.sparkContext.parallelize([root], 1).flatMap(list_root)
        folders = self.spark.createDataFrame(names, "folder STRING")
        return materialize(
            folders.repartition(_get_parallelism(folders), "folder").mapInArrow(
                list_folders, LISTING_SCHEMA
            )
        )

    def only(self, folders: DataFrame) -> FolderTree:
        """Return a copy of the tree restricted to the folders in the ``folder`` column of ``folders``."""
        subtree = copy.copy(self)
        subtree.listing = materialize(self.listing.join(folders, "folder", "left_semi"))
        return subtree

    def pieces(self, selected: DataFrame, whole: bool = False) -> DataFrame:
        if whole or self._sizes.largest <= self.piece_bytes:
            return self._read(
                selected.selectExpr(
                    "*", "0L AS start", "size AS end", "0L AS lines_before"
                )
            )
        starts = selected.selectExpr(
            "*",
            f"explode(sequence(0L, greatest(size - 1, 0), {self.piece_bytes})) AS start",
        )
        ranges = starts.selectExpr(
            "*", f"least(start + {self.piece_bytes}, size) AS end"
        )

        # Compute line offsets in a first pass over all but each file's last chunk, to avoid shuffling the text.
        key = ["folder", "file_name"]
        leading_chunks = self._read(
            ranges.where("end < size").select(*key, "start", "end")
        )
        counts = leading_chunks.withColumn(
            "n", F.expr(r"octet_length(text) - octet_length(replace(text, '\n'))")
        )
        running_total = (
            F.sum("n")
            .over(Window.partitionBy(*key).orderBy("end"))
            .alias("lines_before")
        )
        offsets = counts.select(
            *key,
            F.col("end").alias("start"),
            running_total,
            F.col("error").alias("counting_error"),
        )
        chunks = self._read(
            ranges.join(offsets, [*key, "start"], "left").fillna({"lines_before": 0})
        )
        return chunks.withColumn("error", F.nvl("error", "counting_error")).drop(
            "counting_error"
        )

    @cached_property
    def _sizes(self) -> Row:
        return self.listing.selectExpr(
            "nvl(max(size), 0) AS largest", "nvl(sum(size), 0) AS total"
        ).collect()[0]

    def _read(self, ranges: DataFrame) -> DataFrame:
        """Read the lines that begin between byte offsets ``start`` and ``end`` into ``text``, or set ``error``."""
        root = self._uri

        def read(batches: Batches) -> Batches:
            filesystem, base = paths.resolve_executor_path(root)
            for batch in batches:
                range_columns = (
                    batch.select(["folder", "file_name", "start", "end"])
                    .to_pydict()
                    .values()
                )
                for index, (folder, file_name, start, end) in enumerate(
                    zip(*range_columns)
                ):
                    text, error = _read_lines(
                        filesystem, f"{base}/{folder}/{file_name}", start, end
                    )
                    chunk = batch.slice(index, 1).append_column(
                        "text", pa.array([text], pa.string())
                    )
                    yield chunk.append_column("error", pa.array([error], pa.string()))

        n_tasks = max(_get_parallelism(ranges), self._sizes.total // BYTES_PER_TASK)
        return ranges.repartition(n_tasks).mapInArrow(
            read, ranges.selectExpr("*", "'' AS text", _NULL_ERROR_EXPR).schema
        )


def write_files(chunks: DataFrame, root: str) -> None:
    """Write chunks of ``folder, file_name, position, text`` to files under ``root``, in position order (nulls first).

    Each task holds one batch of chunks in memory at a time. It writes to a unique hidden temp file and renames it
    on completion, so a failed or retried task never leaves a partial file at the final path.
    """
    root = paths.qualify_path(chunks.sparkSession, root)

    def write(batches: Batches) -> Batches:
        filesystem, base = paths.resolve_executor_path(root)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (folder, file_name), parts in itertools.groupby(
            rows, lambda row: (row["folder"], row["file_name"])
        ):
            if any(
                name in ("", ".", "..") or "/" in name for name in (folder, file_name)
            ):
                raise ValueError(
                    f"not a plain folder and file name: {folder!r}, {file_name!r}"
                )
            temp_path = f"{base}/{folder}/.{uuid.uuid4().hex}.part"
            filesystem.create_dir(f"{base}/{folder}")
            with filesystem.open_output_stream(temp_path) as stream:
                for part in parts:
                    stream.write(part["text"].encode())
            filesystem.move(temp_path, f"{base}/{folder}/{file_name}")
        yield from ()

    filesystem, base = paths.resolve_executor_path(root)
    filesystem.create_dir(base)
    n_tasks = max(
        _get_parallelism(chunks),
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    ordered = chunks.repartition(n_tasks, "folder", "file_name").sortWithinPartitions(
        "folder", "file_name", "position"
    )
    ordered.mapInArrow(write, "written INT").write.format("noop").mode("append").save()


def _get_parallelism(df: DataFrame) -> int:
    """Return an explicit partition count. A few small rows represent a lot of I/O, which Spark cannot estimate."""
    return df.sparkSession.sparkContext.defaultParallelism


def _list_folder(filesystem: fs.FileSystem, base: str, folder: str) -> list[dict]:
    try:
        entries = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}"))
    except (FileNotFoundError, PermissionError) as error:
        return [{"folder": folder, "error": type(error).__name__}]

    def build_row(file: fs.FileInfo) -> dict:
        metadata = {
            "folder": folder,
            "file_name": file.base_name,
            "size": file.size,
            "modified": file.mtime_ns,
        }
        if file.extension != "csv":
            return metadata
        text, error = _read_lines(filesystem, file.path, 0, min(file.size, 1))
        return metadata | {"first_line": text.removesuffix("\n"), "error": error}

    return [build_row(entry) for entry in entries if entry.is_file] or [
        {"folder": folder}
    ]


def _read_lines(
    filesystem: fs.FileSystem, path: str, start: int, end: int
) -> tuple[str, str | None]:
    """Read the lines that begin in a byte range. Return ``(text, None)``, or ``("", error)`` on failure.

    A file that is missing, inaccessible or truncated since listing returns an error, so other parks are unaffected.
    Other exceptions may be transient, so they fail the task and let Spark retry it.
    """
    try:
        with io.BufferedReader(filesystem.open_input_file(path)) as file:
            if file.raw.size() < end:
                return "", "shorter than when it was listed"
            if start:
                file.seek(start - 1)
                file.readline()
            data = file.read(max(end - file.tell(), 0))
            if data and not data.endswith(b"\n"):
                data += file.readline()
    except (FileNotFoundError, PermissionError) as error:
        return "", type(error).__name__
    return data.decode(errors="replace"), None

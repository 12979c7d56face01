"""Store each park's flagged readings as one CSV file that keeps all columns of its production file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions.csv_text import quote_field
from galesift.functions.times import day_of
from galesift.operators.micro import FLAG_COLUMNS
from galesift.operators.relational import union_all
from galesift.session import materialize
from galesift.sources import paths
from galesift.sources.files import FolderTree, write_files
from galesift.sources.folders import parse_production_lines, with_column_roles
from galesift.sources.stores import save

# File name suffix of cleaned files, and the header names of their power and flag columns.
CLEANED_SUFFIX = "_CLEANED.csv"
POWER_HEADER = "MW"
FLAG_HEADERS = ("is_macro_outlier", "is_micro_outlier", "FINAL_OUTLIER")


def output_name(file_name: Column) -> Column:
    return F.regexp_replace(file_name, r"\.csv\z", CLEANED_SUFFIX)


class CleanedFiles:
    """Manages the files ``<root>/cleaned/<park>/<production file>_CLEANED.csv`` and their manifest table.

    A rerun overwrites files with the same name. A file becomes `stale` when its park can no longer be cleaned or
    its production file is renamed. Files from previous runs are never deleted here; stale files are marked in the
    manifest ``<root>/cleaned_files`` and skipped by `read`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.tree_root = f"{root}/cleaned"

    def write(
        self,
        flagged: DataFrame,
        fleet: Fleet,
        catalog: DataFrame,
        unchanged: DataFrame | None = None,
    ) -> None:
        """Write a fleet's materialized ``flagged`` readings in time order. The ``unchanged`` files also stay current.

        Blocks of a long series are sorted and formatted in parallel. Only appending the formatted text to
        the output file is sequential.
        """
        targets = catalog.where("status = 'OK'").select(
            F.col("folder").alias("park_id"),
            output_name(F.col("file_name")).alias("file_name"),
            F.expr("power_pos + IF(power_pos < time_pos, 1, 0) AS power_at"),
            F.concat_ws(",", F.transform(_build_cleaned_header(), quote_field)).alias(
                "header_line"
            ),
        )
        targets = materialize(
            targets.join(flagged.select("park_id").distinct(), "park_id", "left_semi")
        )
        headers = targets.selectExpr(
            "park_id AS folder", "file_name", r"concat(header_line, '\n') AS text"
        )
        current = [headers] if unchanged is None else [headers, unchanged]
        files = [
            df.selectExpr("folder", "file_name", "true AS is_current") for df in current
        ]
        if paths.exists(self.spark, self.tree_root):
            existing = FolderTree(self.spark, self.tree_root).listing.where(
                F.col("file_name").endswith(CLEANED_SUFFIX)
            )
            files.append(
                existing.selectExpr("folder", "file_name", "false AS is_current")
            )

        chunks = _build_csv_chunks(
            Fleet(flagged, targets, settings=fleet.settings, sizes=fleet.sizes)
        )
        write_files(union_all([headers, chunks]), self.tree_root)
        manifest = (
            union_all(files)
            .groupBy("folder", "file_name")
            .agg(F.max("is_current").alias("is_current"))
        )
        save(manifest, self.root, "cleaned_files")

    def register(self) -> DataFrame:
        """Return the manifest: ``folder, file_name, is_current`` for every cleaned file on disk after the last run."""
        return self.spark.read.parquet(f"{self.root}/cleaned_files")

    def stale(self) -> DataFrame:
        """Return ``folder, file_name`` for files that are obsolete as of the last run and safe to delete."""
        return self.register().where("NOT is_current").drop("is_current")

    def read(self) -> DataFrame:
        """Read all current files, adding each row's position in its file as ``row_no``."""
        tree = FolderTree(self.spark, self.tree_root)
        current = tree.listing.join(
            self.register().where("is_current"), ["folder", "file_name"], "left_semi"
        )
        is_power = F.transform(
            "header", lambda name, i: (i > 0) & (name == POWER_HEADER)
        )
        catalog = with_column_roles(current).withColumn(
            "power_pos", (F.array_position(is_power, True) - 1).cast("int")
        )
        lines, unreadable = parse_production_lines(tree, catalog)
        if failure := unreadable.first():
            raise OSError(
                f"cannot read {self.tree_root}/{failure.park_id}/{failure.file_name}: {failure.error}"
            )
        n_extras = F.size("extras") - len(FLAG_COLUMNS)
        return lines.select(
            "park_id",
            "ts",
            F.col("file_name").alias("output_name"),
            (F.col("line_no") - 1).alias("row_no"),
            "mw",
            F.slice("extras", 1, F.greatest(n_extras, F.lit(0))).alias("extras"),
            *[
                F.get("extras", n_extras + i).try_cast("boolean").alias(name)
                for i, name in enumerate(FLAG_COLUMNS)
            ],
        )


@parkwise
def _build_csv_chunks(fleet: Fleet) -> DataFrame:
    """Build one chunk of CSV text per block and day. ``fleet.parks`` provides each file's name and column layout."""
    layout = fleet.layout
    ts, mw, *flags = (
        F.col(name).cast("string") for name in ("ts", "mw", *FLAG_COLUMNS)
    )
    data_fields = F.array_insert(
        F.transform("extras", quote_field), "power_at", F.coalesce(mw, F.lit(""))
    )
    line = F.concat_ws(",", ts, data_fields, *flags)
    df = layout.blocks(
        layout.attach(
            fleet.production, fleet.parks.select("park_id", "power_at"), "inner"
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("ts", line.alias("line"))))
    text = F.concat(F.array_join(sorted_lines["line"], "\n"), F.lit("\n"))
    chunks = df.groupBy(*layout.block_key, day_of("ts")).agg(
        F.min("ts").alias("position"), text.alias("text")
    )
    named = layout.attach(
        chunks.select("park_id", "position", "text"),
        fleet.parks.select("park_id", "file_name"),
    )
    return named.withColumnRenamed("park_id", "folder")


def _build_cleaned_header() -> Column:
    """Build the output header: time, the other columns in their original order with power renamed, then the flags.

    A column whose name collides with a reserved output name is suffixed with its position, preceded by as many
    underscores as needed to make the name unique.
    """
    header = F.col("header")

    def rename_column(name: Column, pos: Column) -> Column:
        candidates = F.transform(
            header, lambda _, i: F.concat(name, F.repeat(F.lit("_"), i + 1), pos + 1)
        )
        has_collision = name.isin(POWER_HEADER, *FLAG_HEADERS) | (
            name == F.col("time_column")
        )
        unique_name = F.when(
            has_collision, F.array_except(candidates, header)[0]
        ).otherwise(name)
        return F.when(pos == F.col("power_pos"), POWER_HEADER).when(
            pos != F.col("time_pos"), unique_name
        )

    data_headers = F.array_compact(F.transform(header, rename_column))
    return F.concat(F.array("time_column"), data_headers, F.lit(list(FLAG_HEADERS)))

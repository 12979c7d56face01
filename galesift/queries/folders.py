"""Queries on park folders. Each query first unpacks the file table into a directory tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galesift.plans.folder_run import export_statistical, load_folders, run_folders
from galesift.session import new_workspace_path
from galesift.sources import folders
from galesift.sources.files import FileTable, FolderTree
from galesift.sources.stores import save
from galesift.sources.tables import Tables


def production_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's production file and its time and power column names."""
    catalog = folders.build_production_catalog(_unpack_folder_tree(spark, data_dir))
    return catalog.select(
        "folder", "status", "n_candidates", "file_name", "time_column", "power_column"
    )


def production_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load production files of all layouts into one typed, deduplicated time series per folder."""
    return _rename_park_id_to_folder(
        folders.deduplicate_production_lines(
            _load_production_lines(spark, data_dir).lines
        )
    )


def production_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine production lines that are dropped or loaded with their value set to null."""
    rejects = folders.get_rejected_lines(_load_production_lines(spark, data_dir))
    return _rename_park_id_to_folder(
        save(rejects, new_workspace_path(spark), "quarantine")
    )


def weather_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather files of all folders into one typed table."""
    return _rename_park_id_to_folder(
        folders.load_weather_files(_unpack_folder_tree(spark, data_dir)).lines.drop(
            "extras"
        )
    )


def metadata_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each folder's capacity and coordinates, using defaults if its metadata file is missing or unreadable."""
    return _rename_park_id_to_folder(
        folders.load_park_metadata(_unpack_folder_tree(spark, data_dir)),
        "record_state",
        "capacity_mw",
        "lat",
        "lon",
    )


def park_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all folders into typed tables and return a load summary per folder."""
    parks = load_folders(
        _unpack_folder_tree(spark, data_dir),
        Tables(spark, data_dir).archive,
        new_workspace_path(spark),
    ).parks
    return _rename_park_id_to_folder(
        parks.drop("record_state", "capacity_source", "n_bad_times")
    )


def cleaned_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each production file with the statistical detector, export it to CSV, and read the output back."""
    return _rename_park_id_to_folder(
        export_statistical(
            _unpack_folder_tree(spark, data_dir), new_workspace_path(spark)
        ).read()
    )


def fleet_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from folders to cleaned CSV files and return one summary row per folder."""
    archive = Tables(spark, data_dir).archive
    summary = run_folders(
        spark,
        _unpack_folder_tree(spark, data_dir).root,
        archive.path,
        new_workspace_path(spark),
    )
    columns = (
        "status",
        "data_year",
        "mode",
        "output_name",
        "n_readings",
        "outlier_pct",
        "worst_week_end",
    )
    return _rename_park_id_to_folder(summary, *columns)


def _unpack_folder_tree(spark: SparkSession, data_dir: str) -> FolderTree:
    return FileTable(Tables(spark, data_dir).park_files).unpack(
        new_workspace_path(spark)
    )


def _load_production_lines(spark: SparkSession, data_dir: str) -> folders.ParseResult:
    tree = _unpack_folder_tree(spark, data_dir)
    return folders.parse_production_lines(tree, folders.build_production_catalog(tree))


def _rename_park_id_to_folder(df: DataFrame, *columns: str) -> DataFrame:
    renamed = df.withColumnRenamed("park_id", "folder")
    return renamed.select("folder", *columns) if columns else renamed

"""End-to-end pipeline from a tree of park folders to cleaned CSV files and a summary."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.fleet import Fleet
from galesift.functions.numeric import null_to_false
from galesift.operators.detectors import clean_fleet, clean_statistical
from galesift.operators.layout import PartitionLayout
from galesift.operators.relational import union_all
from galesift.plans.weather_store import WeatherStore
from galesift.reports.flags import build_worst_week_chart_data, summarize_parks
from galesift.session import materialize
from galesift.settings import Settings
from galesift.sources import folders, paths
from galesift.sources.archive import ForecastArchive
from galesift.sources.cleaned_csv import CleanedFiles, output_name
from galesift.sources.files import FolderTree, ParkFiles
from galesift.sources.stores import save

# Write the summary last: a folder only counts as processed once its fingerprint is stored there.
RUN_TABLES = ("quarantine", "worst_weeks", "summary")


class LoadedTables(NamedTuple):
    """Typed tables loaded from a folder tree. ``catalog`` and ``parks`` have one row per folder."""

    catalog: DataFrame
    parks: DataFrame
    readings: DataFrame
    weather: DataFrame
    quarantine: DataFrame


def run_folders(
    spark: SparkSession,
    input_root: str,
    archive_path: str | None,
    output_root: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load, route, flag and report on every park folder, and return a summary with one row per folder.

    Writes the `CleanedFiles` files, ``worst_weeks`` (each park's worst-week chart data), ``quarantine`` (invalid
    lines and files) and ``summary`` under ``output_root``. A park that cannot be processed has the reason in its
    ``status`` and does not block other parks. A rerun overwrites these outputs and reuses ``weather_store``.
    """
    return _process_folders(
        FolderTree(spark, input_root), archive_path, output_root, settings
    )


def resync_folders(
    spark: SparkSession,
    input_root: str,
    archive_path: str | None,
    output_root: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally update the output of `run_folders`, loading and cleaning only new or changed folders.

    A folder counts as changed if its file names, sizes or modification times differ, or if the settings do. Unreadable
    folders are retried, and all folders are reprocessed if the last run did not finish. Returns the summary with each
    folder's ``action``: ADDED, CHANGED, UNCHANGED or REMOVED. REMOVED rows have nulls in the other summary columns.
    """
    tree = FolderTree(spark, input_root)
    if not all(
        paths.exists(spark, f"{output_root}/{name}/_SUCCESS") for name in RUN_TABLES
    ):
        return _process_folders(tree, archive_path, output_root, settings).withColumn(
            "action", F.lit("ADDED")
        )

    summary = spark.read.parquet(f"{output_root}/summary")
    old_fingerprint = F.col("before")
    fingerprint = F.col("fingerprint")
    is_changed = (old_fingerprint != fingerprint) | (F.col("status") == "UNREADABLE")
    action = (
        F.when(old_fingerprint.isNull(), "ADDED")
        .when(fingerprint.isNull(), "REMOVED")
        .when(is_changed, "CHANGED")
    )
    previous_state = summary.select("park_id", "status", fingerprint.alias("before"))
    comparison = previous_state.join(
        _fingerprint_folders(tree, settings), "park_id", "full"
    )
    actions = materialize(
        comparison.select("park_id", action.otherwise("UNCHANGED").alias("action"))
    )
    outdated = actions.where("action != 'UNCHANGED'")
    if not outdated.isEmpty():
        subtree = tree.only(outdated.selectExpr("park_id AS folder"))
        summary = _process_folders(
            subtree,
            archive_path,
            output_root,
            settings,
            actions.where("action = 'UNCHANGED'"),
        )
    return summary.join(actions, "park_id", "right")


def export_statistical(
    files: ParkFiles, output_root: str, settings: Settings = Settings()
) -> CleanedFiles:
    """Clean every production file with the statistical detector and write directly to CSV. Needs no weather data."""
    catalog, fleet, quarantine = load_power_fleet(files, settings)
    csv_store = CleanedFiles(catalog.sparkSession, output_root)
    csv_store.write(materialize(clean_statistical(fleet)), fleet, catalog)
    save(quarantine, output_root, "quarantine")
    return csv_store


def load_folders(
    files: ParkFiles,
    archive: ForecastArchive | None,
    root: str,
    settings: Settings = Settings(),
) -> LoadedTables:
    """Write the tables ``catalog``, ``parks``, ``readings``, ``weather`` and ``quarantine`` under ``root``.

    Additional production columns are stored in ``extras``, with their names in the catalog's ``header``.
    A folder with a weather file uses it, even if it is empty. Any other folder with coordinates gets a
    series from the archive, which is cached in ``weather_store`` for later runs. A folder whose production or
    weather file cannot be fully read is marked UNREADABLE and produces no readings.
    """
    return _load_tables(
        files, archive, root, settings, lambda rows, name: save(rows, root, name)
    )


def load_power_fleet(
    files: ParkFiles, settings: Settings
) -> tuple[DataFrame, Fleet, DataFrame]:
    """Return the catalog, a fleet of readings and metadata without weather, and the quarantined records."""
    catalog = materialize(folders.build_production_catalog(files, settings))
    production = folders.parse_production_lines(files, catalog, settings)
    lines = production.lines.select("park_id", "line_no", "ts", "mw", "extras")
    fleet = Fleet(
        lines,
        materialize(folders.load_park_metadata(files, settings)),
        settings=settings,
    )
    return catalog, fleet, folders.get_quarantined_lines(production)


def load_status() -> Column:
    """Return the catalog's ``status``, replacing OK with EMPTY where ``n_readings`` is zero or null."""
    is_empty = (F.col("status") == "OK") & ~null_to_false(F.col("n_readings") > 0)
    return F.when(is_empty, "EMPTY").otherwise(F.col("status")).alias("status")


def _process_folders(
    tree: FolderTree,
    archive_path: str | None,
    root: str,
    settings: Settings,
    unchanged_parks: DataFrame | None = None,
) -> DataFrame:
    """Process the folders in ``tree``, preserving the existing output of ``unchanged_parks``."""
    spark = tree.spark
    archive = (
        ForecastArchive(spark, archive_path, more_variables=None)
        if archive_path
        else None
    )
    loaded = _load_tables(tree, archive, root, settings, _select_detector_columns)
    fleet = Fleet(
        loaded.readings,
        loaded.parks,
        _filter_weather_to_reading_range(loaded),
        settings,
    )
    flagged = materialize(clean_fleet(fleet).flagged)

    output_names = loaded.catalog.withColumns(
        {"park_id": F.col("folder"), "output_name": output_name(F.col("file_name"))}
    )
    park_stats = summarize_parks(flagged).join(
        output_names.select("park_id", "output_name"), "park_id"
    )
    summary = (
        loaded.parks.select(
            "park_id",
            "status",
            "record_state",
            "capacity_mw",
            "weather_source",
            "n_bad_times",
        )
        .join(park_stats, "park_id", "left")
        .withColumn(
            "status",
            F.expr("IF(status = 'OK' AND mode IS NULL, 'ERROR_NO_DATA', status)"),
        )
        .join(_fingerprint_folders(tree, settings), "park_id")
    )
    tables, unchanged_files = (
        dict(
            zip(
                RUN_TABLES,
                (
                    loaded.quarantine,
                    build_worst_week_chart_data(flagged, fleet.layout),
                    summary,
                ),
            )
        ),
        None,
    )
    if unchanged_parks is not None:
        retained_tables = {
            name: spark.read.parquet(f"{root}/{name}").join(
                unchanged_parks, "park_id", "left_semi"
            )
            for name in tables
        }
        tables = {
            name: materialize(union_all([df, retained_tables[name]]))
            for name, df in tables.items()
        }
        unchanged_files = (
            retained_tables["summary"]
            .where("status = 'OK'")
            .selectExpr("park_id AS folder", "output_name AS file_name")
        )
    CleanedFiles(spark, root).write(flagged, fleet, loaded.catalog, unchanged_files)
    return {name: save(df, root, name) for name, df in tables.items()}["summary"]


def _select_detector_columns(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a table, pruning ``weather`` to the key and wind columns that the detectors read."""
    return materialize(
        rows.select("park_id", "ts", "ws", "wd") if name == "weather" else rows
    )


def _filter_weather_to_reading_range(loaded: LoadedTables) -> DataFrame:
    """Trim weather to each park's reading range. A series can span the whole archive, but only hours with readings are checked."""
    time_ranges = loaded.parks.select("park_id", "first_ts", "last_ts")
    weather = PartitionLayout(n_parks=time_ranges.count()).attach(
        loaded.weather, time_ranges, "inner"
    )
    return weather.where("ts > first_ts - INTERVAL 1 HOUR AND ts <= last_ts").drop(
        "first_ts", "last_ts"
    )


def _fingerprint_folders(tree: FolderTree, settings: Settings) -> DataFrame:
    file_hash = F.xxhash64(
        F.lit(json.dumps(asdict(settings))), "file_name", "size", "modified", "error"
    )
    return tree.listing.groupBy(F.col("folder").alias("park_id")).agg(
        F.bit_xor(file_hash).alias("fingerprint")
    )


def _load_tables(
    files: ParkFiles,
    archive: ForecastArchive | None,
    store_root: str,
    settings: Settings,
    persist_table: Callable[[DataFrame, str], DataFrame],
) -> LoadedTables:
    catalog = persist_table(
        folders.build_production_catalog(files, settings), "catalog"
    )
    production = folders.parse_production_lines(files, catalog, settings)
    file_weather = folders.load_weather_files(files, settings)
    quarantine = persist_table(
        folders.get_quarantined_lines(production, file_weather), "quarantine"
    )

    unreadable_parks = union_all(
        [production.unreadable, file_weather.unreadable]
    ).selectExpr("park_id", "'UNREADABLE' AS fault")
    park_statuses = catalog.withColumnRenamed("folder", "park_id").join(
        unreadable_parks.distinct(), "park_id", "left"
    )
    park_statuses = park_statuses.selectExpr(
        "park_id", "nvl(fault, status) AS status", "has_weather_file"
    )
    parks = materialize(
        folders.load_park_metadata(files, settings).join(park_statuses, "park_id")
    )
    lines = folders.exclude_unreadable_parks(production.lines, file_weather.unreadable)
    readings = persist_table(
        folders.deduplicate_production_lines(
            lines, folders.estimate_line_layout(catalog, settings)
        ),
        "readings",
    )
    weather = persist_table(
        _combine_weather_sources(
            file_weather.lines, parks.where("status = 'OK'"), archive, store_root
        ),
        "weather",
    )
    parks_with_stats = persist_table(
        _with_load_stats(parks, readings, weather, quarantine), "parks"
    )
    return LoadedTables(catalog, parks_with_stats, readings, weather, quarantine)


def _combine_weather_sources(
    file_weather: DataFrame,
    parks: DataFrame,
    archive: ForecastArchive | None,
    root: str,
) -> DataFrame:
    parks_with_file = parks.where("has_weather_file")
    parks_without_file = parks.where("NOT has_weather_file")
    store = WeatherStore(parks.sparkSession, root, park_type="STRING")
    if archive:
        store.fill(parks_without_file, archive)
    stored_weather = (
        store.lines()
        .drop("line_no", "origin")
        .join(parks_without_file, "park_id", "left_semi")
    )
    return union_all(
        [file_weather.join(parks_with_file, "park_id", "left_semi"), stored_weather]
    )


def _with_load_stats(
    parks: DataFrame, readings: DataFrame, weather: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return each park's metadata with its load status, weather source, row counts and reading time range."""
    count_inputs = [
        readings.select("park_id", "ts"),
        weather.selectExpr("park_id", "1 AS weather_row"),
        quarantine.where("reason = 'BAD_TIME'").selectExpr("park_id", "1 AS bad_line"),
    ]
    stats = (
        union_all(count_inputs)
        .groupBy("park_id")
        .agg(
            F.count("ts").alias("n_readings"),
            F.count("weather_row").alias("n_weather"),
            F.count("bad_line").alias("n_bad_times"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    weather_source = F.when(
        F.expr("status = 'OK' AND has_weather_file"), "STORED"
    ).when(F.col("n_weather") > 0, "ARCHIVE")
    parks_with_stats = parks.join(stats, "park_id", "left").fillna(
        0, ["n_readings", "n_weather", "n_bad_times"]
    )
    return parks_with_stats.select(
        "park_id",
        load_status(),
        "record_state",
        "capacity_mw",
        "capacity_source",
        "lat",
        "lon",
        weather_source.otherwise("NONE").alias("weather_source"),
        *stats.columns[1:],
    )

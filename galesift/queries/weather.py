"""Queries that derive per-park weather from the forecast archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galesift.operators import forecasts, nearest
from galesift.operators.series import deduplicate_by_timestamp
from galesift.plans.weather_store import WeatherStore, extract_weather
from galesift.reports import weather
from galesift.session import new_workspace_path
from galesift.sources.stores import save
from galesift.sources.tables import Tables


def nwp_archive_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate forecast records, quarantine invalid ones, and mark the first valid record for each timestamp."""
    archive = Tables(spark, data_dir).archive
    save(archive.rejects(), new_workspace_path(spark), "quarantine")
    return forecasts.build_record_report(archive.records())


def nwp_grid_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive to one row per grid cell, with wind speed and direction."""
    return forecasts.explode_grid_cells(Tables(spark, data_dir).archive.records())


def nearest_grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each park to its nearest forecast grid cells."""
    tables = Tables(spark, data_dir)
    return nearest.map_parks_to_cells(tables.archive.forecasts(), tables.parks)


def park_weather_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save each park's weather time series from the nearest grid cell."""
    tables = Tables(spark, data_dir)
    return extract_weather(tables.archive, tables.parks, new_workspace_path(spark))


def weather_cache_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weather store from the archive twice and return its contents. The second backfill is a no-op."""
    tables = Tables(spark, data_dir)
    store = _build_backfilled_store(tables)
    store.fill(tables.parks, tables.archive)
    return store.series()


def routes_after_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which parks switch detector or stop producing output after a weather backfill from the archive."""
    tables = Tables(spark, data_dir)
    return weather.compare_routes(
        tables.fleet(weather=True), _build_backfilled_store(tables).lines()
    )


def weather_cache_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each stored weather series and the current archive."""
    tables = Tables(spark, data_dir)
    archive_weather = nearest.park_weather(tables.archive.forecasts(), tables.parks)
    return weather.compute_cache_drift(
        deduplicate_by_timestamp(tables.weather), archive_weather
    )


def forecast_run_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind speed spread across overlapping forecast runs."""
    return weather.compute_run_spread(nwp_grid_flatten(spark, data_dir))


def _build_backfilled_store(tables: Tables) -> WeatherStore:
    store = WeatherStore(tables.spark, new_workspace_path(tables.spark))
    store.adopt(tables.weather)
    store.fill(tables.parks, tables.archive)
    return store

"""Input table readers, and schemas for the input and derived tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from galesift.fleet import Fleet
from galesift.operators.parks import resolve_park_metadata
from galesift.settings import Settings
from galesift.sources.archive import ForecastArchive

PRODUCTION_SCHEMA = "park_id BIGINT, line_no BIGINT, ts TIMESTAMP_NTZ, mw DOUBLE, turbines_on INT, remark STRING"
WEATHER_VALUES_SCHEMA = "lat DOUBLE, lon DOUBLE, u DOUBLE, v DOUBLE, ws DOUBLE, wd DOUBLE, temperature DOUBLE"
WEATHER_SCHEMA = (
    f"park_id BIGINT, line_no BIGINT, ts TIMESTAMP_NTZ, {WEATHER_VALUES_SCHEMA}"
)
PARK_INFO_SCHEMA = (
    "park_id BIGINT, park_name STRING, new_rated DOUBLE, rated DOUBLE, capacity DOUBLE, lat DOUBLE, lon DOUBLE, "
    "info ARRAY<STRUCT<capacity_mw: DOUBLE, gps_lat: DOUBLE, gps_lon: DOUBLE>>"
)
PARK_FILES_SCHEMA = "folder STRING, file_name STRING, file_text STRING"

POWER_LINES_SCHEMA = "park_id BIGINT, line_no BIGINT, ts TIMESTAMP_NTZ, mw DOUBLE"
SCADA = f"{POWER_LINES_SCHEMA}, ws DOUBLE, mode STRING, block INT, score DOUBLE, threshold DOUBLE"
WIND_LINES_SCHEMA = (
    "park_id BIGINT, line_no BIGINT, ts TIMESTAMP_NTZ, ws DOUBLE, wd DOUBLE"
)
READINGS_SCHEMA = (
    "park_id BIGINT, ts TIMESTAMP_NTZ, mw DOUBLE, turbines_on INT, remark STRING"
)
POWER_SERIES_SCHEMA = "park_id BIGINT, ts TIMESTAMP_NTZ, mw DOUBLE"
WIND_SERIES_SCHEMA = "park_id BIGINT, ts TIMESTAMP_NTZ, ws DOUBLE, wd DOUBLE"
FLAG_COLUMNS_SCHEMA = (
    "is_macro_outlier BOOLEAN, is_micro_outlier BOOLEAN, final_outlier BOOLEAN"
)
FLAGGED_READINGS_SCHEMA = f"{READINGS_SCHEMA}, mode STRING, {FLAG_COLUMNS_SCHEMA}"


class Tables:
    """Lazily reads the input tables from a folder, where each is stored as ``<name>.parquet``."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    @property
    def production(self) -> DataFrame:
        """Metered power, one row per raw record received."""
        return self._read("production", PRODUCTION_SCHEMA)

    @property
    def delivery(self) -> DataFrame:
        """Incremental records received after all records in `production`."""
        return self._read("production_delta", PRODUCTION_SCHEMA)

    @property
    def scada(self) -> DataFrame:
        """Secondary power readings for some parks, reported and timestamped by their SCADA systems."""
        return self._read("scada_feed", SCADA)

    @property
    def weather(self) -> DataFrame:
        """Weather records already stored for some parks."""
        return self._read("park_weather", WEATHER_SCHEMA)

    @property
    def parks(self) -> DataFrame:
        """Name, capacity and coordinates of the parks that have metadata."""
        return resolve_park_metadata(
            self._read("park_info", PARK_INFO_SCHEMA), self.settings
        )

    @property
    def park_files(self) -> DataFrame:
        """Folder contents for additional parks, one row per file."""
        return self._read("park_files", PARK_FILES_SCHEMA)

    @cached_property
    def archive(self) -> ForecastArchive:
        """Gridded weather forecasts for the whole region."""
        return ForecastArchive(self.spark, f"{self.folder}/nwp_archive.parquet")

    def fleet(self, weather: bool = False, all_columns: bool = False) -> Fleet:
        """Build a fleet with power readings and metadata, optionally including weather and pass-through columns."""
        return self._fleet(self.parks, weather, all_columns)

    def feed(self, weather: bool = False, all_columns: bool = False) -> Fleet:
        """Build a fleet without park metadata, for jobs that do not need capacity."""
        return self._fleet(None, weather, all_columns)

    def second_meters(self, all_columns: bool = False) -> Fleet:
        """Build a fleet with metadata and weather, reading power from `scada` instead of `production`."""
        scada_df = (
            self.scada
            if all_columns
            else self.scada.select("park_id", "line_no", "ts", "mw")
        )
        return Fleet(scada_df, self.parks, self.weather, self.settings)

    def _fleet(
        self, parks: DataFrame | None, weather: bool, all_columns: bool
    ) -> Fleet:
        production_df = (
            self.production
            if all_columns
            else self.production.select("park_id", "line_no", "ts", "mw")
        )
        return Fleet(
            production_df, parks, self.weather if weather else None, self.settings
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

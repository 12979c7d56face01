"""Streaming jobs that ingest whole files: forecast runs and park folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.functions.numeric import null_to_false, null_to_zero
from galesift.functions.times import parse_forecast_time
from galesift.operators.detectors import clean_statistical
from galesift.operators.forecasts import (
    RECORD_ORDER_COLUMNS,
    validate_records,
    deduplicate_records,
)
from galesift.operators.nearest import park_weather
from galesift.plans.folder_run import load_status, load_power_fleet
from galesift.reports.flags import summarize_parks
from galesift.session import materialize
from galesift.settings import Settings
from galesift.sources.archive import (
    ARCHIVE_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    get_rejected_records,
)
from galesift.sources.files import FileTable
from galesift.sources.stores import BatchLog, KeyedTable
from galesift.sources.tables import FLAG_COLUMNS_SCHEMA, PARK_FILES_SCHEMA
from galesift.streaming.job import StreamJob


class WeatherExtraction(StreamJob):
    """Updates each park's wind series from forecast files, which may arrive out of order.

    For each timestamp, the first record by file name takes precedence, so a late file may replace a stored record.
    """

    inputs = {"archive": ARCHIVE_SCHEMA}

    def __init__(self, spark: SparkSession, root: str, parks: DataFrame) -> None:
        super().__init__(spark, root)
        self.parks = parks
        series_schema = (
            "park_id BIGINT, ts TIMESTAMP_NTZ, source_file STRING, ws DOUBLE, wd DOUBLE"
        )
        self.series = KeyedTable(
            spark, root, "weather", series_schema, ["park_id", "ts"]
        )
        selected_records_schema = (
            "ts TIMESTAMP_NTZ, source_file STRING, entry_pos BIGINT"
        )
        self.winners = KeyedTable(
            spark, root, "winners", selected_records_schema, ["ts"]
        )
        self.quarantine = BatchLog(spark, root, "quarantine", REJECTED_RECORDS_SCHEMA)

    def process(self, batch_id: int, archive: DataFrame) -> None:
        validated_df = validate_records(archive)
        quarantined_df = self.quarantine.read(before=batch_id, near=archive)
        self.quarantine.append(
            get_rejected_records(validated_df).join(
                quarantined_df, list(RECORD_ORDER_COLUMNS), "left_anti"
            ),
            batch_id,
        )

        sort_key = F.struct(*RECORD_ORDER_COLUMNS)
        timestamps_df = archive.select(
            parse_forecast_time(F.col("hour_key")).alias("ts")
        )
        existing_df = self.winners.current(
            before=batch_id, within=timestamps_df
        ).select("ts", sort_key.alias("holder"))
        candidates_df = deduplicate_records(validated_df).join(
            existing_df, "ts", "left"
        )
        updates_df = materialize(
            candidates_df.where(~null_to_false(F.col("holder") <= sort_key))
        )
        self.series.upsert(park_weather(updates_df, self.parks), batch_id)
        self.winners.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.series.current()


class FolderIngestion(StreamJob):
    """Cleans each park folder once with the statistical detector. A folder's files must arrive in the same batch."""

    inputs = {"park_files": PARK_FILES_SCHEMA}

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, root)
        self.settings = settings
        flagged_schema = f"park_id STRING, ts TIMESTAMP_NTZ, mw DOUBLE, extras ARRAY<STRING>, mode STRING, {FLAG_COLUMNS_SCHEMA}"
        self.flagged = BatchLog(spark, root, "flagged", flagged_schema)
        summary_schema = (
            "data_year INT, n_readings BIGINT, outlier_count BIGINT, outlier_pct DOUBLE"
        )
        self.register = BatchLog(
            spark, root, "register", f"folder STRING, status STRING, {summary_schema}"
        )

    def process(self, batch_id: int, park_files: DataFrame) -> None:
        processed_df = self.register.read(before=batch_id, near=park_files)
        new_files = FileTable(
            materialize(park_files.join(processed_df, "folder", "left_anti"))
        )
        catalog_df, fleet, _ = load_power_fleet(new_files, self.settings)
        flagged_df = self.flagged.append(clean_statistical(fleet), batch_id)
        folders_df = catalog_df.join(
            summarize_parks(flagged_df).withColumnRenamed("park_id", "folder"),
            "folder",
            "left",
        )
        status_df = folders_df.select(
            "folder",
            load_status(),
            "data_year",
            null_to_zero("n_readings").alias("n_readings"),
            null_to_zero(F.col("n_macro") + F.col("n_micro")).alias("outlier_count"),
            "outlier_pct",
        )
        self.register.append(status_df, batch_id)

    def result(self) -> DataFrame:
        return self.register.read().drop("batch")

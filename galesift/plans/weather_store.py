"""Storage for weather series, which are extracted once and never refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.operators.forecasts import NAMED_VALUES_TYPE
from galesift.operators.series import deduplicate_by_timestamp
from galesift.session import materialize
from galesift.sources.archive import REJECTED_RECORDS_SCHEMA, ForecastArchive
from galesift.sources.stores import BatchLog, save
from galesift.sources.tables import WEATHER_VALUES_SCHEMA


def extract_weather(archive: ForecastArchive, parks: DataFrame, root: str) -> DataFrame:
    """Write each park's series from the archive, sorted by timestamp, to the ``weather`` table under ``root``.

    All series have the same length, so partitioning by park does not cause skew.
    """
    series = archive.series(parks).drop("source_file")
    return save(
        series.repartition("park_id").sortWithinPartitions("park_id", "ts"),
        root,
        "weather",
    )


class WeatherStore:
    """Per-park weather records. Each park's series is written in a single batch, so it is either complete or absent.

    ``skipped_files`` logs unreadable archive files under the same batch number.
    """

    def __init__(
        self, spark: SparkSession, root: str, park_type: str = "BIGINT"
    ) -> None:
        line_schema = f"park_id {park_type}, line_no BIGINT, ts TIMESTAMP_NTZ, {WEATHER_VALUES_SCHEMA}"
        self.log = BatchLog(
            spark,
            root,
            "weather_store",
            f"{line_schema}, origin STRING, extras {NAMED_VALUES_TYPE}",
        )
        self.skipped_files = BatchLog(
            spark, root, "weather_store_skipped_files", REJECTED_RECORDS_SCHEMA
        )

    def adopt(self, lines: DataFrame) -> None:
        """Import externally produced series for parks that are not yet in the store."""
        self._add(self._lacking(lines), "STORED")

    def fill(self, parks: DataFrame, archive: ForecastArchive) -> None:
        """Backfill series from the archive for parks that have coordinates but are not yet in the store."""
        missing_parks = materialize(
            self._lacking(parks.where("lat IS NOT NULL AND lon IS NOT NULL"))
        )
        if not missing_parks.isEmpty():
            if not (unreadable_files := archive.unreadable_files()).isEmpty():
                self.skipped_files.append(unreadable_files, self.log.next_batch())
            self._add(
                archive.series(missing_parks).withColumn("line_no", F.lit(0)), "ARCHIVE"
            )

    def lines(self) -> DataFrame:
        return self.log.read().drop("batch")

    def series(self) -> DataFrame:
        """Return the standard weather variables for the detectors, deduplicated by park and timestamp."""
        return deduplicate_by_timestamp(self.lines().drop("extras")).drop("line_no")

    def _lacking(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.log.read().select("park_id").distinct(), "park_id", "left_anti"
        )

    def _add(self, lines: DataFrame, origin: str) -> None:
        if "extras" not in lines.columns:
            lines = lines.withColumn("extras", F.array())
        self.log.append(
            lines.withColumn("origin", F.lit(origin)), self.log.next_batch()
        )

"""Clean a fleet's readings and write them to a table partitioned by park."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.fleet import Fleet
from galesift.operators.detectors import CleaningResult, clean_fleet, clean_statistical
from galesift.reports.flags import flag_count_aggregates
from galesift.session import materialize
from galesift.sources.stores import BatchLog, ParkTable, save
from galesift.sources.tables import FLAGGED_READINGS_SCHEMA


def run_fleet(fleet: Fleet, root: str) -> CleaningResult:
    """Clean the fleet, overwrite ``flagged`` and ``status`` under ``root``, and return the stored tables."""
    cleaned = clean_fleet(fleet)
    flagged = ParkTable(
        fleet.production.sparkSession, root, "flagged", cleaned.flagged.schema
    )
    flagged.overwrite(cleaned.flagged)
    return CleaningResult(flagged.read(), save(cleaned.status, root, "status"))


class ResumableRun:
    """Cleans a fleet in batches of parks (waves), so that an interrupted run loses at most one wave of work.

    A wave is committed to the ``finished`` log only after all of its output is written. A later run resumes
    with the uncommitted parks and overwrites any partial output for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        detector: Callable[[Fleet], DataFrame] = clean_statistical,
        schema: str = FLAGGED_READINGS_SCHEMA,
    ) -> None:
        self.detector = detector
        self.flagged = ParkTable(spark, root, "flagged", schema)
        park_id_type = self.flagged.schema["park_id"].dataType.simpleString()
        self.finished = BatchLog(
            spark, root, "finished", f"park_id {park_id_type}, finished_in_run INT"
        )

    def run(
        self, fleet: Fleet, parks_per_wave: int = 100_000, max_waves: int | None = None
    ) -> int:
        """Clean the unfinished parks, stopping after ``max_waves`` if given. Return the number of parks remaining."""
        run_no = (
            self.finished.read().agg(F.max("finished_in_run")).first()[0] or 0
        ) + 1
        parks = fleet.parks_with_readings
        n_remaining = self._unfinished(parks).count()
        n_waves = 0
        while n_remaining and n_waves != max_waves:
            wave_parks = materialize(
                self._unfinished(parks).orderBy("park_id").limit(parks_per_wave)
            )
            self.flagged.replace_parks(self.detector(fleet.only(wave_parks)))
            self.finished.append(
                wave_parks.withColumn("finished_in_run", F.lit(run_no)),
                self.finished.next_batch(),
            )
            n_remaining = max(n_remaining - parks_per_wave, 0)
            n_waves = n_waves + 1
        return n_remaining

    def report(self) -> DataFrame:
        """Return the flag counts and time range of each finished park, aggregated from its written output."""
        by_park = self.flagged.read().groupBy("park_id")
        counts = by_park.agg(
            *flag_count_aggregates(),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        return counts.join(self.finished.read().drop("batch"), "park_id")

    def _unfinished(self, parks: DataFrame) -> DataFrame:
        return parks.join(self.finished.read(), "park_id", "left_anti")

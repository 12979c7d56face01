"""Streaming jobs that evaluate readings and append the results. Each park's records must arrive in ``line_no`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions.numeric import null_to_false
from galesift.functions.times import micros_between
from galesift.operators.detectors import reading_rules, with_reading_rules
from galesift.operators.layout import PartitionLayout
from galesift.operators.micro import find_frozen_readings
from galesift.operators.relational import union_all
from galesift.operators.series import with_max_prior_timestamp, with_time_features
from galesift.plans.model_store import ModelStore
from galesift.session import materialize
from galesift.settings import Settings
from galesift.sources.stores import (
    BatchLog,
    KeyedTable,
    SeriesLog,
    summarize_lines,
    filter_new_lines,
)
from galesift.sources.tables import (
    POWER_LINES_SCHEMA,
    POWER_SERIES_SCHEMA,
    PRODUCTION_SCHEMA,
)
from galesift.streaming.job import StreamJob

LINE_KEY = ["park_id", "line_no"]


class ReadingIngestion(StreamJob):
    """Deduplicates the raw feed and records each reading's lateness relative to its park's high watermark."""

    inputs = {"production": PRODUCTION_SCHEMA}

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, root)
        self.settings = settings
        self.readings = SeriesLog(
            spark, root, "readings", f"{PRODUCTION_SCHEMA}, late_seconds DOUBLE"
        )
        self.quarantine = BatchLog(spark, root, "quarantine", PRODUCTION_SCHEMA)
        self.progress = KeyedTable(
            spark,
            root,
            "progress",
            "park_id BIGINT, latest_ts TIMESTAMP_NTZ",
            ["park_id"],
        )

    def process(self, batch_id: int, production: DataFrame) -> None:
        missing_ts_df, daily_summary_df = summarize_lines(production)
        quarantined_df = self.quarantine.read(before=batch_id, near=missing_ts_df)
        self.quarantine.append(
            missing_ts_df.dropDuplicates(LINE_KEY).join(
                quarantined_df, LINE_KEY, "left_anti"
            ),
            batch_id,
        )

        parks_df = materialize(self._parks(daily_summary_df, batch_id))
        sizes_df = parks_df.selectExpr("park_id", "size", "true AS is_listed")
        batch_fleet = Fleet(
            filter_new_lines(production, self.readings, batch_id, daily_summary_df),
            parks_df,
            settings=self.settings,
            sizes=sizes_df,
        )
        if batch_fleet.layout.split:
            # Materialize so the branches for large and regular parks do not each recompute the new readings.
            batch_fleet = batch_fleet.with_production(
                materialize(batch_fleet.production)
            )
        self.readings.append(_with_lateness(batch_fleet), batch_id)

        watermark_updates_df = parks_df.where(
            "latest_ts IS NULL OR last_ts > latest_ts"
        )
        self.progress.upsert(
            watermark_updates_df.selectExpr("park_id", "last_ts AS latest_ts"), batch_id
        )

    def result(self) -> DataFrame:
        return self.readings.series()

    def _parks(self, daily_summary_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate `summarize_lines` output to ``size`` and ``last_ts`` per park, and join the prior ``latest_ts``."""
        parks_df = daily_summary_df.groupBy("park_id").agg(
            F.sum("size").alias("size"), F.max("last_ts").alias("last_ts")
        )
        return parks_df.join(
            self.progress.current(before=batch_id, within=parks_df.select("park_id")),
            "park_id",
            "left",
        )


class RuleAlerts(StreamJob):
    """Alerts on negative and over-capacity readings. Only the first record per park and timestamp is checked."""

    inputs = {"production": POWER_LINES_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        parks: DataFrame,
        settings: Settings = Settings(),
    ) -> None:
        super().__init__(spark, root)
        self.parks = parks
        self.settings = settings
        self.layout = PartitionLayout(n_parks=parks.count())
        self.readings = SeriesLog(spark, root, "readings", POWER_SERIES_SCHEMA)
        self.alerts = BatchLog(
            spark,
            root,
            "alerts",
            f"{POWER_SERIES_SCHEMA}, capacity_mw DOUBLE, reason STRING",
        )

    def process(self, batch_id: int, production: DataFrame) -> None:
        batch_fleet = Fleet(
            self.readings.admit(production, batch_id),
            self.parks,
            settings=self.settings,
            layout=self.layout,
        )
        reason = F.when(F.col("negative_power"), "NEGATIVE").otherwise("OVER_CAPACITY")
        self.alerts.append(
            reading_rules(batch_fleet)
            .where("is_macro_outlier")
            .withColumn("reason", reason),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


class FrozenAlerts(StreamJob):
    """Alerts once when a meter freezes. Records at or before the park's high watermark are skipped.

    Per-park state is limited to the high watermark and one window of the latest readings.
    """

    inputs = {"production": POWER_LINES_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        parks: DataFrame,
        settings: Settings = Settings(),
    ) -> None:
        super().__init__(spark, root)
        self.parks, self.settings = parks, settings
        self.alerts = BatchLog(
            spark, root, "alerts", f"{POWER_SERIES_SCHEMA}, since_ts TIMESTAMP_NTZ"
        )
        state_schema = "park_id BIGINT, latest_ts TIMESTAMP_NTZ, recent ARRAY<STRUCT<ts: TIMESTAMP_NTZ, mw: DOUBLE>>"
        self.memory = KeyedTable(spark, root, "memory", state_schema, ["park_id"])

    def process(self, batch_id: int, production: DataFrame) -> None:
        state_df = materialize(
            self.memory.current(
                before=batch_id, within=production.select("park_id").distinct()
            )
        )
        parks_df = self.parks.join(state_df.drop("recent"), "park_id", "full")
        on_time_df = _get_on_time_readings(
            Fleet(production, parks_df, settings=self.settings)
        )
        buffered_df = state_df.selectExpr(
            "park_id", "inline(recent)", "false AS is_macro_outlier", "false AS is_new"
        )
        combined_df = materialize(union_all([on_time_df, buffered_df]))
        valid_df = combined_df.where("NOT is_macro_outlier")

        onsets_df = _find_freeze_onsets(Fleet(valid_df, settings=self.settings))
        self.alerts.append(
            onsets_df.where("is_new").withColumnRenamed("frame_start_ts", "since_ts"),
            batch_id,
        )

        recency_rank = F.row_number().over(
            Window.partitionBy("park_id").orderBy(F.desc("ts"))
        )
        last_window_df = valid_df.withColumn("age", recency_rank).where(
            F.col("age") <= self.settings.frozen_rows
        )
        recent_df = last_window_df.groupBy("park_id").agg(
            F.collect_list(F.struct("ts", "mw")).alias("recent")
        )
        watermarks_df = (
            combined_df.where("is_new")
            .groupBy("park_id")
            .agg(F.max("ts").alias("latest_ts"))
        )
        self.memory.upsert(watermarks_df.join(recent_df, "park_id", "left"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


class ForestScoring(StreamJob):
    """Scores readings with each park's stored power-only Isolation Forest, without updating the models."""

    inputs = {"production": POWER_LINES_SCHEMA}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        models: ModelStore,
        settings: Settings = Settings(),
    ) -> None:
        super().__init__(spark, root)
        self.models, self.settings = models, settings
        schema = f"{POWER_SERIES_SCHEMA}, is_scored BOOLEAN, score DOUBLE, threshold DOUBLE, forest_flag BOOLEAN"
        self.scored = SeriesLog(spark, root, "scored", schema)

    def process(self, batch_id: int, production: DataFrame) -> None:
        new_readings_df = materialize(
            with_time_features(filter_new_lines(production, self.scored, batch_id))
        )
        flagged_df = self.models.flag(
            new_readings_df, Fleet(new_readings_df, settings=self.settings).layout
        )
        is_scored = F.col("score").isNotNull()
        output_columns = {
            "is_scored": is_scored,
            "threshold": F.when(is_scored, F.col("threshold")),
        }
        self.scored.append(flagged_df.withColumns(output_columns), batch_id)

    def result(self) -> DataFrame:
        return self.scored.series()


def _with_high_watermark(fleet: Fleet) -> DataFrame:
    """Add ``newest``: the maximum of the park's stored ``latest_ts`` and its preceding timestamps in this batch."""
    readings_df = with_max_prior_timestamp(fleet.readings, fleet.layout)
    joined_df = fleet.layout.attach(
        readings_df, fleet.parks.select("park_id", "latest_ts")
    )
    return joined_df.withColumn("newest", F.greatest("latest_before", "latest_ts"))


@parkwise
def _with_lateness(fleet: Fleet) -> DataFrame:
    late_seconds = F.greatest(
        micros_between(F.col("ts"), F.col("newest")) / 1e6, F.lit(0.0)
    )
    return _with_high_watermark(fleet).withColumn("late_seconds", late_seconds)


@parkwise
def _get_on_time_readings(fleet: Fleet) -> DataFrame:
    on_time_df = _with_high_watermark(fleet).where(
        ~null_to_false(F.col("ts") <= F.col("newest"))
    )
    return with_reading_rules(on_time_df, fleet).selectExpr(
        "park_id", "ts", "mw", "is_macro_outlier", "true AS is_new"
    )


@parkwise
def _find_freeze_onsets(fleet: Fleet) -> DataFrame:
    return find_frozen_readings(fleet.readings, fleet.settings, fleet.layout).where(
        "is_onset"
    )

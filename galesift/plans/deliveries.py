"""Incremental ingestion of readings. Stored rows take precedence, so a delivery only inserts new timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.fleet import Fleet
from galesift.functions import rules
from galesift.functions.numeric import nan_to_null
from galesift.operators.detectors import clean_statistical
from galesift.operators.layout import row_weight
from galesift.operators.relational import union_all
from galesift.operators.series import line_order
from galesift.reports.flags import flag_count_aggregates, outlier_pct
from galesift.session import materialize
from galesift.settings import Settings
from galesift.sources.stores import (
    BatchLog,
    KeyedTable,
    ParkTable,
    SeriesLog,
    summarize_lines,
)
from galesift.sources.tables import (
    FLAGGED_READINGS_SCHEMA,
    PRODUCTION_SCHEMA,
    READINGS_SCHEMA,
)

SUMMARY_SCHEMA = "park_id BIGINT, n_readings BIGINT, n_macro BIGINT, n_micro BIGINT, outlier_pct DOUBLE"


class ReadingStore:
    """Append-only store of all delivered readings. Each delivery writes new files and leaves existing ones intact."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.readings = SeriesLog(spark, root, "readings", READINGS_SCHEMA)
        self.quarantine = BatchLog(spark, root, "quarantine", PRODUCTION_SCHEMA)
        self.totals = BatchLog(
            spark, root, "totals", "park_id BIGINT, n_readings BIGINT, size BIGINT"
        )

    def merge(
        self, lines: DataFrame, line_summary: tuple[DataFrame, DataFrame] | None = None
    ) -> int:
        """Insert readings not yet stored, quarantine lines with a null timestamp, and return the batch number.

        ``line_summary`` is the result of `summarize_lines`, if the caller has already computed it.
        """
        batch = self.readings.next_batch()
        # An empty store has no days to look up.
        null_ts_lines, days = line_summary or (
            summarize_lines(lines) if batch else (lines.where("ts IS NULL"), None)
        )
        already_quarantined = self.quarantine.read(near=null_ts_lines).select(
            *lines.columns
        )
        self.quarantine.append(
            null_ts_lines.subtract(already_quarantined), self.quarantine.next_batch()
        )
        self.readings.admit(lines, batch, days)
        return batch

    def gains(self, since_batch: int) -> DataFrame:
        """Return ``n_new`` and the total series ``size`` for parks with new readings in or after ``since_batch``.

        Batches missing from ``totals`` are backfilled first, so each batch is aggregated only once.
        """
        for batch in range(self.totals.next_batch(), self.readings.next_batch()):
            batch_readings = (
                self.readings.read(before=batch + 1)
                .where(F.col("batch") == batch)
                .drop("day", "batch")
            )
            agg_exprs = F.count("*").alias("n_readings"), F.sum(
                row_weight(batch_readings)
            ).alias("size")
            self.totals.append(batch_readings.groupBy("park_id").agg(*agg_exprs), batch)
        n_new = F.sum(F.when(F.col("batch") >= since_batch, F.col("n_readings"))).alias(
            "n_new"
        )
        return (
            self.totals.read()
            .groupBy("park_id")
            .agg(n_new, F.sum("size").alias("size"))
            .where("n_new > 0")
        )


class CleanedStore:
    """A `ReadingStore` together with its statistical outlier flags and a per-park summary table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        parks: DataFrame,
        settings: Settings = Settings(),
    ) -> None:
        self.parks, self.settings = parks, settings
        self.store = ReadingStore(spark, root)
        self.flagged = ParkTable(spark, root, "flagged", FLAGGED_READINGS_SCHEMA)
        self.summary = KeyedTable(spark, root, "summary", SUMMARY_SCHEMA, ["park_id"])

    def apply(self, delivery: DataFrame) -> DataFrame:
        """Merge a delivery, reprocess the parks with new readings, and return a per-park change report.

        The summary acts as a checkpoint: it is written last, under the latest batch number it covers. Parks
        left partially processed by an interrupted call are therefore reprocessed by the next one.
        """
        null_ts_lines, days = summarize_lines(delivery)
        batch = self.store.merge(delivery, (null_ts_lines, days))
        if batch:
            self._clean_changed(batch)
        else:
            self._clean_first(days)

        summary = self.summary.current()
        n_new = F.col("n_new")
        action = (
            F.when(n_new == 0, "UNCHANGED")
            .when(n_new == F.col("n_readings"), "INSERTED")
            .otherwise("UPDATED")
        )
        report = summary.join(
            self.store.gains(since_batch=batch), "park_id", "left"
        ).fillna({"n_new": 0})
        return report.select(
            "park_id", action.alias("action"), "n_new", *summary.columns[1:]
        )

    def _clean_first(self, days: DataFrame) -> None:
        """Clean the initial load. All parks are new, so skip the lookup and reuse the summary counts as totals."""
        if not days.isEmpty():
            counts = materialize(
                self._clean(
                    self.store.readings.series().where("park_id IS NOT NULL"), days
                )
            )
            self.store.totals.append(counts, 0)
            self.summary.upsert(counts, 0)

    def _clean_changed(self, batch: int) -> None:
        changed_parks = materialize(
            self.store.gains(since_batch=self.summary.next_batch())
        )
        if not changed_parks.isEmpty():
            self.summary.upsert(
                self._clean(
                    self.store.readings.series(parks=changed_parks), changed_parks
                ),
                batch,
            )

    def _clean(self, series: DataFrame, sizes: DataFrame) -> DataFrame:
        """Overwrite the flags of the parks in ``series``, and return their summary rows with their exact ``size``.

        ``sizes`` contains ``park_id, size`` rows whose per-park sum is an upper bound on the exact size.
        """

        def clean_part(part: Fleet) -> DataFrame:
            if part.layout.split:
                # Few parks are large enough to be split, so reading only those skips most of the store.
                part = part.with_production(
                    self.store.readings.series(parks=part.park_ids)
                )
            return clean_statistical(part)

        fleet = Fleet(series, self.parks, settings=self.settings)
        fleet.measure_by(sizes.selectExpr("park_id", "size", "true AS is_listed"))
        flagged = materialize(fleet.by_part(clean_part))
        self.flagged.replace_parks(flagged)
        pct = outlier_pct(F.col("n_macro") + F.col("n_micro"), F.col("n_readings"))
        size = F.sum(row_weight(series)).alias("size")
        return (
            flagged.groupBy("park_id")
            .agg(*flag_count_aggregates(), size)
            .withColumn("outlier_pct", pct)
        )


def merge_delivery(fleet: Fleet, delivery: DataFrame) -> Fleet:
    """Return a fleet of the parks in a delivery with their merged power readings; ``is_new`` marks inserted rows."""
    stored = fleet.only(delivery)
    lines = union_all(
        feed.where("ts IS NOT NULL").select(
            "park_id", "ts", "mw", line_order(feed).alias(order_col)
        )
        for feed, order_col in (
            (stored.production, "stored_line"),
            (delivery, "new_line"),
        )
    )
    is_new = F.count("stored_line") == 0
    mw = F.when(is_new, F.min_by("mw", "new_line")).otherwise(
        F.min_by("mw", "stored_line")
    )
    merged = lines.groupBy("park_id", "ts").agg(
        nan_to_null(mw).alias("mw"), is_new.alias("is_new")
    )
    return Fleet(materialize(merged), stored.parks, stored.weather, fleet.settings)


def find_revised_flags(fleet: Fleet, delivery: DataFrame) -> DataFrame:
    """Return the statistical outlier flags that a delivery ADDED, RAISED or CLEARED.

    A stored reading's label can change when new readings complete or alter its window frames. Only
    readings flagged before or after the merge are compared.
    """

    def label_outliers(readings: Fleet, label_col: str) -> DataFrame:
        flagged = clean_statistical(readings).where("final_outlier")
        return flagged.select(
            "park_id", "ts", "mw", "is_new", rules.flag_label("NONE").alias(label_col)
        )

    def label_before_and_after(merged: Fleet) -> DataFrame:
        return union_all(
            [
                label_outliers(merged.where("NOT is_new"), "old_label"),
                label_outliers(merged, "new_label"),
            ]
        )

    labels = (
        merge_delivery(fleet, delivery)
        .by_part(label_before_and_after)
        .groupBy("park_id", "ts")
        .agg(
            F.max("mw").alias("mw"),
            F.expr(
                "IF(max(is_new), NULL, coalesce(max(old_label), 'NONE')) AS old_label"
            ),
            F.expr("coalesce(max(new_label), 'NONE') AS new_label"),
        )
    )
    old_label = F.col("old_label")
    revision = (
        F.when(old_label.isNull(), "ADDED")
        .when(old_label == "NONE", "RAISED")
        .otherwise("CLEARED")
    )
    return labels.where("old_label IS DISTINCT FROM new_label").withColumn(
        "revision", revision
    )

"""Persist fitted forests as tables, so that flags can be audited and new data scored without refitting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from galesift.fleet import Fleet
from galesift.functions.times import hour_start
from galesift.operators import forest
from galesift.operators.detectors import with_hourly_outlier_flag
from galesift.operators.hours import HOUR_KEY, checked_hours
from galesift.operators.layout import PartitionLayout
from galesift.operators.relational import can_broadcast
from galesift.operators.series import line_order, with_time_features
from galesift.plans.deliveries import merge_delivery
from galesift.session import materialize
from galesift.settings import ForestSpec
from galesift.sources.stores import save


class ModelStore:
    """Persisted ``trees`` and ``thresholds`` tables for one forest spec."""

    def __init__(self, spark: SparkSession, root: str, spec: ForestSpec) -> None:
        self.spec = spec
        self.trees = spark.read.parquet(f"{root}/trees").drop("threshold")
        self.thresholds = spark.read.parquet(f"{root}/thresholds")
        self._lookup = PartitionLayout(n_parks=self.thresholds.count())

    def flag(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Add ``score``, the park's stored ``threshold`` and ``forest_flag``. Rows are scored independently."""
        scored = forest.score(df, self.trees, self.spec, layout)
        return forest.with_forest_flag(self._lookup.attach(scored, self.thresholds))


def store_weather_forests(fleet: Fleet, root: str) -> ModelStore:
    """Fit and store each park's forest on hourly power and wind."""
    return _fit_and_store(fleet, checked_hours, fleet.settings.weather_forest, root)


def store_power_forests(fleet: Fleet, root: str) -> ModelStore:
    """Fit and store each park's forest on power and hour of day."""
    return _fit_and_store(
        fleet,
        lambda part: with_time_features(part.readings),
        fleet.settings.power_forest,
        root,
    )


def classify_new_hours(
    fleet: Fleet, delivery: DataFrame, models: ModelStore
) -> DataFrame:
    """Classify the hours that a delivery completes, using the weather rules and each park's stored forest."""

    def get_newly_completed_hours(merged: Fleet) -> DataFrame:
        return checked_hours(merged).join(
            checked_hours(merged.where("NOT is_new")), list(HOUR_KEY), "left_anti"
        )

    merged = merge_delivery(_filter_to_delivery_hours(delivery, fleet), delivery)
    scored = models.flag(
        materialize(merged.by_part(get_newly_completed_hours)), merged.layout
    )
    return with_hourly_outlier_flag(scored.where("score IS NOT NULL"))


def _filter_to_delivery_hours(delivery: DataFrame, fleet: Fleet) -> Fleet:
    """Filter the fleet to the (park, hour) keys present in the delivery. No other hour can change."""
    delivery_hours = materialize(
        delivery.select("park_id", hour_start("ts").alias("hour_ts")).distinct()
    )
    lookup = delivery_hours.hint(
        "broadcast" if can_broadcast(delivery_hours.count()) else "merge"
    )

    def filter_to_affected_hours(lines: DataFrame, *value_cols: str) -> DataFrame:
        line_no = line_order(lines).alias("line_no")
        hour_ts = hour_start("ts").alias("hour_ts")
        lines_with_hour = lines.select("park_id", line_no, "ts", *value_cols, hour_ts)
        return lines_with_hour.join(lookup, list(HOUR_KEY), "left_semi").drop("hour_ts")

    affected_fleet = fleet.only(delivery_hours)
    weather = materialize(filter_to_affected_hours(affected_fleet.weather, "ws", "wd"))
    return Fleet(
        filter_to_affected_hours(affected_fleet.production, "mw"),
        affected_fleet.parks,
        weather,
        fleet.settings,
    )


def _fit_and_store(
    fleet: Fleet,
    build_features: Callable[[Fleet], DataFrame],
    spec: ForestSpec,
    root: str,
) -> ModelStore:
    fitted = fleet.by_part(
        lambda part: forest.fit_forests(
            build_features(part), spec, part.settings.contamination, part.layout
        )
    )
    trees = save(fitted, root, "trees")
    save(trees.where("tree_no = 0").select("park_id", "threshold"), root, "thresholds")
    return ModelStore(trees.sparkSession, root, spec)

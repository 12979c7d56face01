"""Hourly power and weather aggregates, used for routing and by the weather-aware detector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions import rules
from galesift.functions.numeric import finite_or_null, null_to_false, round_aggregate
from galesift.functions.times import hour_start
from galesift.operators.layout import PartitionLayout, row_weight
from galesift.operators.relational import can_broadcast, union_all
from galesift.operators.series import line_order, line_values
from galesift.session import materialize
from galesift.settings import Settings

HOUR_KEY = ("park_id", "hour_ts")
IS_COMPLETE = "mw IS NOT NULL AND ws IS NOT NULL AND wd IS NOT NULL"


@parkwise
def park_hours(fleet: Fleet) -> DataFrame:
    """Return one row per park and clock hour that has readings.

    ``mw`` is the mean of the hour's ``n_finite`` finite readings, ``ws`` and ``wd`` are the finite wind
    values exactly at its start, and ``n_common`` counts the readings with a matching weather timestamp.
    The two feeds are unioned rather than joined, so one shuffle covers deduplication, matching and resampling.
    """
    return (
        _aggregate_hours(fleet, fleet.layout)
        .where("n_readings > 0")
        .drop("size", "is_listed")
    )


def materialize_park_hours(fleet: Fleet) -> DataFrame:
    """Materialize `park_hours`. The plan handles parks of any size, so the same scan also measures park sizes."""
    hours = materialize(_aggregate_hours(fleet, PartitionLayout()))
    fleet.measure_by(hours.select("park_id", "size", "is_listed"))
    return hours.where("n_readings > 0").drop("size", "is_listed")


def _aggregate_hours(fleet: Fleet, layout: PartitionLayout) -> DataFrame:
    """Aggregate every hour in either feed. A row with a null timestamp is not a reading, but registers its park."""

    def prepare_feed(
        feed: DataFrame, order_column: str, weight: Column, *value_columns: str
    ) -> DataFrame:
        return feed.select(
            "park_id",
            F.expr("nvl(ts, TIMESTAMP_NTZ'1970-01-01') AS ts"),
            F.when(feed["ts"].isNotNull(), line_order(feed)).alias(order_column),
            weight.alias("size"),
            *[finite_or_null(name).alias(name) for name in value_columns],
        )

    power = prepare_feed(
        fleet.production, "power_line", row_weight(fleet.production), "mw"
    )
    weather = prepare_feed(fleet.weather, "weather_line", F.lit(1), "ws", "wd")
    unioned = union_all(
        [
            power.withColumn("is_listed", F.lit(True)),
            weather.withColumn("is_listed", F.lit(False)),
        ]
    )
    size_aggs = [F.sum("size").alias("size"), F.max("is_listed").alias("is_listed")]
    per_timestamp = (
        layout.gather(unioned)
        .groupBy("park_id", "ts")
        .agg(
            F.expr("count(power_line) > 0 AS is_reading"),
            F.expr("count(weather_line) > 0 AS has_weather"),
            F.expr("min_by(mw, power_line) AS mw"),
            F.expr("min_by(ws, weather_line) AS ws"),
            F.expr("min_by(wd, weather_line) AS wd"),
            *size_aggs,
        )
    )
    return (
        per_timestamp.withColumn("hour_ts", hour_start("ts"))
        .groupBy(*HOUR_KEY)
        .agg(
            F.expr("count_if(is_reading) AS n_readings"),
            F.expr("count_if(is_reading AND has_weather) AS n_common"),
            F.count("mw").alias("n_finite"),
            round_aggregate(F.avg("mw")).alias("mw"),
            F.expr("max(IF(ts = hour_ts, ws, NULL)) AS ws"),
            F.expr("max(IF(ts = hour_ts, wd, NULL)) AS wd"),
            *size_aggs,
        )
    )


def with_weather_rules(hours: DataFrame, settings: Settings) -> DataFrame:
    """Add ``negative_power``, ``power_without_wind`` and ``rule_flag``, which is either of them."""
    is_negative = rules.negative_power(F.col("mw"), settings)
    has_power_without_wind = rules.power_without_wind(
        F.col("mw"), F.col("ws"), settings
    )
    return hours.withColumns(
        {
            "negative_power": is_negative,
            "power_without_wind": has_power_without_wind,
            "rule_flag": is_negative | has_power_without_wind,
        }
    )


def apply_hourly_rules(hours: DataFrame, fleet: Fleet) -> DataFrame:
    """Keep the complete rows of `park_hours`, and add the weather rule flags and ``high_production``."""
    complete_hours = hours.where(IS_COMPLETE).select(*HOUR_KEY, "mw", "ws", "wd")
    is_high_production = rules.high_production(
        F.col("mw"), F.col("capacity_mw"), fleet.settings
    )
    flagged = with_weather_rules(fleet.with_capacity(complete_hours), fleet.settings)
    return flagged.withColumn("high_production", is_high_production).drop("capacity_mw")


@parkwise
def checked_hours(fleet: Fleet) -> DataFrame:
    """Return the hours that have power, wind speed and direction, with their physical rule flags."""
    return apply_hourly_rules(park_hours(_filter_to_weather_range(fleet)), fleet)


def _filter_to_weather_range(fleet: Fleet) -> Fleet:
    """Drop production rows outside their park's weather time range, if a broadcast join can avoid shuffling them."""
    if not can_broadcast(fleet.layout.n_parks):
        return fleet
    bounds = [F.min("ts").alias("_from"), F.expr("max(ts) + INTERVAL 1 HOUR AS _until")]
    weather_ranges = materialize(
        fleet.weather.groupBy(F.col("park_id").alias("_park")).agg(*bounds)
    )
    join_condition = F.expr("park_id <=> _park AND ts >= _from AND ts < _until")
    production = fleet.production.select(
        "park_id", "ts", "mw", line_order(fleet.production).alias("line_no")
    )
    return fleet.with_production(
        production.join(F.broadcast(weather_ranges), join_condition, "left_semi")
    )


def propagate_hourly_flags(
    hourly_flags: DataFrame, fleet: Fleet, parks: DataFrame | None = None
) -> DataFrame:
    """Add ``hour_ts`` and that hour's flags to each reading. Flags are false for hours not in ``hourly_flags``.

    When each park fits in one task, the flags are unioned and shuffled with the production rows to avoid a join.
    ``parks`` filters by park ID. The filter is applied after the shuffle, so calls for different parks can reuse it.
    """

    def filter_parks(df: DataFrame) -> DataFrame:
        return df if parks is None else fleet.layout.attach(df, parks, "inner")

    flag_columns = hourly_flags.drop(*HOUR_KEY).columns
    if fleet.layout.split:
        readings = filter_parks(fleet.readings).withColumn("hour_ts", hour_start("ts"))
        return readings.join(hourly_flags, list(HOUR_KEY), "left").fillna(
            False, flag_columns
        )
    production = fleet.production.withColumn("hour_ts", hour_start("ts"))
    unioned = filter_parks(fleet.layout.gather(union_all([production, hourly_flags])))
    hour_window = Window.partitionBy(*HOUR_KEY)
    if "line_no" not in unioned.columns:
        return unioned.withColumns(
            {
                name: null_to_false(F.max(name).over(hour_window))
                for name in flag_columns
            }
        ).where("ts IS NOT NULL")

    # One sort covers flag propagation and deduplication. Flag rows have a null ts, so they sort first and are dropped.
    ordered_window = hour_window.orderBy("ts", "line_no")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = line_values(unioned) | {
        name: null_to_false(F.max(name).over(running_window)) for name in flag_columns
    }
    columns["_repeat"] = F.col("ts").eqNullSafe(F.lag("ts").over(ordered_window))
    flagged = unioned.select(
        "park_id", "ts", *[column.alias(name) for name, column in columns.items()]
    )
    return flagged.where("NOT _repeat").drop("_repeat")


@parkwise
def readings_with_hour_rules(fleet: Fleet) -> DataFrame:
    """Return each reading with ``hour_checked`` (its hour is complete) and ``hour_flag`` (and violates a rule)."""
    hourly_flags = checked_hours(fleet).selectExpr(
        *HOUR_KEY, "true AS hour_checked", "rule_flag AS hour_flag"
    )
    return propagate_hourly_flags(hourly_flags, fleet)

"""Data quality reports on the weather data used by the detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.fleet import Fleet
from galesift.functions.numeric import is_finite, round_aggregate
from galesift.functions.wind import angle_between
from galesift.operators.forecasts import RECORD_ORDER_COLUMNS
from galesift.operators.routing import park_routes
from galesift.settings import Settings


def compute_cache_drift(
    stored: DataFrame, fresh: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compare each park's cached weather series, which is never refreshed, with the current archive data."""
    cached = stored.selectExpr(
        "park_id", "ts", "true AS is_stored", "ws AS old_ws", "wd AS old_wd"
    )
    joined = fresh.select(
        "park_id", "ts", round_aggregate("ws").alias("ws"), "wd"
    ).join(cached, ["park_id", "ts"], "left")
    comparable = (
        is_finite("ws") & is_finite("wd") & is_finite("old_ws") & is_finite("old_wd")
    )
    crosses_cut_in = (F.col("ws") < settings.cut_in_speed) != (
        F.col("old_ws") < settings.cut_in_speed
    )
    drift = joined.groupBy("park_id").agg(
        F.count_if(F.col("is_stored").isNull()).alias("n_archive_only"),
        F.count_if(comparable).alias("n_compared"),
        round_aggregate(
            F.avg(F.when(comparable, F.abs(F.col("ws") - F.col("old_ws"))))
        ).alias("ws_mean_abs_diff"),
        round_aggregate(
            F.avg(F.when(comparable, angle_between(F.col("wd"), F.col("old_wd"))))
        ).alias("wd_mean_abs_diff"),
        F.count_if(comparable & crosses_cut_in).alias("n_cut_in_flips"),
    )
    return drift.join(stored.select("park_id").distinct(), "park_id", "left_semi")


def compute_run_spread(cells: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compute the wind speed spread across overlapping forecast runs, per timestamp and grid point."""
    grouped = cells.where(
        is_finite("lat") & is_finite("lon") & is_finite("ws")
    ).groupBy("ts", "lat", "lon")
    spread = grouped.agg(
        F.count("*").alias("n_values"),
        F.min_by("ws", F.struct(*RECORD_ORDER_COLUMNS, "cell_pos")).alias("first_ws"),
        F.min("ws").alias("min_ws"),
        F.max("ws").alias("max_ws"),
        F.avg("ws").alias("mean_ws"),
    )
    straddles = (round_aggregate("min_ws") < settings.cut_in_speed) & (
        round_aggregate("max_ws") >= settings.cut_in_speed
    )
    return spread.where("n_values > 1").withColumn("straddles_cut_in", straddles)


def compare_routes(fleet: Fleet, backfilled: DataFrame) -> DataFrame:
    """Compare each park's route and status using the fleet's weather versus rows from a backfilled `WeatherStore`."""
    before = park_routes(fleet).selectExpr(
        "park_id", "route AS route_before", "status AS status_before"
    )
    aliases = [
        f"{name} AS {name}_after"
        for name in ("route", "status", "n_common", "n_complete_hours")
    ]
    after = park_routes(
        Fleet(fleet.production, fleet.parks, backfilled, fleet.settings)
    ).selectExpr("park_id", *aliases)
    origins = backfilled.selectExpr("park_id", "origin AS weather_origin").distinct()
    joined = (
        before.join(after, "park_id")
        .join(origins, "park_id", "left")
        .fillna({"weather_origin": "NONE"})
    )
    return joined.select(
        "park_id", "weather_origin", *before.columns[1:], *after.columns[1:]
    )

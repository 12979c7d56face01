"""Power curves: what a park produces at each wind speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions.numeric import is_finite, round_aggregate
from galesift.operators.detectors import aggregate_accepted_hours
from galesift.operators.hours import HOUR_KEY, checked_hours
from galesift.operators.layout import PartitionLayout
from galesift.operators.quantiles import interpolated_quantile
from galesift.session import materialize


def wind_bin(ws: Column, width: float) -> Column:
    """Round the wind speed down to a multiple of ``width``, which must be a power of two to give exact bins."""
    return (ws - F.pmod(ws, F.lit(width))).alias("ws_bin")


def binned_wind(fleet: Fleet, bin_width: float = 0.5) -> DataFrame:
    """Return ``park_id, hour_ts, ws_bin`` for finite, non-negative wind speeds.

    Timestamps are not truncated, so only those exactly on the hour match in an hourly join.
    """
    wind = fleet.weather_series.where(is_finite("ws") & (F.col("ws") >= 0))
    return wind.select(
        "park_id", F.col("ts").alias("hour_ts"), wind_bin(F.col("ws"), bin_width)
    )


@parkwise
def measured_curve(fleet: Fleet, bin_width: float = 0.5) -> DataFrame:
    """Compute mean and median hourly power per wind bin from readings accepted by the statistical detector."""
    hours = aggregate_accepted_hours(fleet).join(
        binned_wind(fleet, bin_width).hint("merge"), list(HOUR_KEY)
    )
    return aggregate_power_curve(materialize(hours.drop("hour_ts")), fleet.layout)


def aggregate_power_curve(hours: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Aggregate materialized ``park_id, ws_bin, mw`` rows into the output of `measured_curve`."""
    keys = ["park_id", "ws_bin"]
    means = hours.groupBy(*keys).agg(
        F.count("*").alias("n_hours"), round_aggregate(F.avg("mw")).alias("mean_mw")
    )
    medians = interpolated_quantile(hours, keys, "mw", 0.5, layout)
    return means.join(
        medians.select(*keys, round_aggregate("quantile").alias("median_mw")).hint(
            "merge"
        ),
        keys,
    )


@parkwise
def trimmed_curve(
    fleet: Fleet, sigma: float = 3.0, slack_mw: float = 0.001, passes: int = 10
) -> DataFrame:
    """Compute a robust power curve by iteratively sigma-clipping hourly power in each 1 m/s wind bin.

    Each window partition holds one park's hours in one wind bin, so its size is bounded by the time range. All
    passes use the same partitioning and share one shuffle. Once a pass drops nothing, later passes are no-ops.
    """
    window = Window.partitionBy("park_id", "ws_bin")
    hours = checked_hours(fleet).select(
        "park_id",
        wind_bin(F.col("ws"), 1.0),
        F.col("mw").alias("kept"),
        F.lit(0).alias("dropped_in"),
    )
    is_outlier = (
        F.abs(F.col("kept") - F.avg("kept").over(window))
        > sigma * F.stddev("kept").over(window) + slack_mw
    )
    for pass_no in range(1, passes + 1):
        hours = hours.withColumn("too_far", is_outlier).selectExpr(
            "park_id",
            "ws_bin",
            "IF(too_far, NULL, kept) AS kept",
            f"IF(too_far, {pass_no}, dropped_in) AS dropped_in",
        )
    return hours.groupBy("park_id", "ws_bin").agg(
        F.count("*").alias("n_hours"),
        F.count("kept").alias("n_kept"),
        F.max("dropped_in").alias("n_rounds"),
        round_aggregate(F.avg("kept")).alias("mean_mw"),
        round_aggregate(F.stddev("kept")).alias("std_mw"),
    )


def fit_curves(hours: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Fit one ``curve`` per park: a sorted array of mean wind speed and median power for each 1 m/s bin."""
    keys = ["park_id", "ws_bin"]
    binned = hours.withColumn("ws_bin", wind_bin(F.col("ws"), 1.0))
    # Sum as decimals so that the mean does not depend on row order.
    mean_speeds = binned.groupBy(*keys).agg(
        F.expr("ws_bin + avg(CAST(ws - ws_bin AS DECIMAL(5, 4))) AS ws")
    )
    points = mean_speeds.join(
        interpolated_quantile(binned, keys, "mw", 0.5, layout), keys
    )
    point = F.struct("ws", F.col("quantile").alias("mw"))
    return points.groupBy("park_id").agg(
        F.sort_array(F.collect_list(point)).alias("curve")
    )


def with_expected_power(hours: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``expected_mw``, linearly interpolated from the curve and clamped at its endpoints, and ``residual_mw``."""
    ws = F.col("ws")
    insertion_index = F.size(F.filter("curve", lambda point: point["ws"] <= ws))
    lower = F.get("curve", F.greatest(F.col("passed") - 1, F.lit(0)))
    upper = F.get("curve", F.least(F.col("passed"), F.size("curve") - 1))
    weight = F.coalesce(
        F.try_divide(ws - lower["ws"], upper["ws"] - lower["ws"]), F.lit(0.0)
    )
    return (
        hours.join(curves.hint("shuffle_hash"), "park_id")
        .withColumn("passed", insertion_index)
        .withColumn("expected_mw", lower["mw"] + weight * (upper["mw"] - lower["mw"]))
        .withColumn("residual_mw", F.col("mw") - F.col("expected_mw"))
        .drop("curve", "passed")
    )


@parkwise
def held_out_expectations(fleet: Fleet) -> DataFrame:
    """Fit each park's curve on the first 80% of its plausible hours and predict the remaining 20%.

    Underproduction in good wind violates no rule, but appears here as a negative residual.
    """
    layout = fleet.layout
    plausible = (
        checked_hours(fleet)
        .where("NOT rule_flag")
        .select("park_id", "hour_ts", "mw", "ws", "wd")
    )
    hours = materialize(layout.count_before(plausible, "position", order="hour_ts"))
    hour_counts = (
        hours.groupBy("park_id")
        .count()
        .where(F.col("count") >= fleet.settings.weather_forest.min_rows)
    )
    hours = layout.attach(hours, hour_counts, "inner")
    is_train = F.expr("position < 4 * count DIV 5")
    curves = fit_curves(hours.where(is_train), layout)
    return with_expected_power(
        hours.where(~is_train).select(*plausible.columns), curves
    )

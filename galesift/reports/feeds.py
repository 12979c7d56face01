"""Data profiling reports on the raw power feeds, before outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions.numeric import is_finite, nan_to_null, null_to_zero
from galesift.functions.times import day_of, micros_between, week_end
from galesift.operators.detectors import reading_rules
from galesift.operators.quantiles import nearest_rank_percentile
from galesift.operators.series import (
    with_row_number,
    with_max_prior_timestamp,
    with_time_features,
)
from galesift.session import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


@parkwise
def numbered_series(fleet: Fleet) -> DataFrame:
    """Return the readings with a per-park row number and the time features used by the detectors."""
    return with_time_features(with_row_number(fleet.readings, fleet.layout))


@parkwise
def quality_profile(fleet: Fleet) -> DataFrame:
    """Count each park's redelivered rows, null and duplicate timestamps, conflicts, missing power and late lines."""
    lines = (
        fleet.layout.in_small_tasks()
        .gather(fleet.production)
        .groupBy("park_id", "line_no")
    )
    lines = lines.agg(
        F.count("*").alias("n_rows"),
        F.max("ts").alias("ts"),
        F.max(nan_to_null("mw")).alias("mw"),
    )
    timestamp_stats = lines.groupBy("park_id", "ts").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_lines"),
        F.min("line_no").alias("line_no"),
        F.expr("min_by(mw, line_no) IS NULL AS missing"),
        F.expr("min(mw) != max(mw) OR count(mw) NOT IN (0, count(*)) AS conflict"),
    )
    metrics = {
        "n_rows": "sum(n_rows)",
        "n_lines": "sum(n_lines)",
        "n_no_time": "sum(IF(ts IS NULL, n_lines, 0))",
        "n_readings": "count(ts)",
        "n_repeated": "sum(IF(ts IS NULL, 0, n_lines - 1))",
        "n_conflicts": "count_if(ts IS NOT NULL AND conflict)",
        "n_missing": "count_if(ts IS NOT NULL AND missing)",
        "n_late": "count_if(ts < latest_before)",
    }
    by_park = with_max_prior_timestamp(timestamp_stats, fleet.layout).groupBy("park_id")
    return by_park.agg(*[F.expr(expr).alias(name) for name, expr in metrics.items()])


@parkwise
def gaps(fleet: Fleet) -> DataFrame:
    """Find intervals between readings that exceed the park's cadence (its most frequent interval).

    Row-based checks silently span these gaps.
    """
    layout = fleet.layout
    blocks = layout.blocks(fleet.readings.select("park_id", "ts"), before=1)
    pairs = blocks.withColumn(
        "gap_start",
        F.lag("ts").over(Window.partitionBy(*layout.block_key).orderBy("ts")),
    )
    pairs = pairs.where("owned AND gap_start IS NOT NULL")
    interval = micros_between(F.col("gap_start"), F.col("ts")).alias("step")
    intervals = materialize(pairs.select("park_id", "gap_start", "ts", interval))
    modal_interval = F.min_by("step", F.struct(-F.col("count"), "step")).alias(
        "cadence"
    )
    cadences = (
        intervals.groupBy("park_id", "step")
        .count()
        .groupBy("park_id")
        .agg(modal_interval)
    )
    return (
        layout.attach(intervals, cadences, "inner")
        .where("step > cadence")
        .selectExpr(
            "park_id",
            "gap_start",
            "ts AS gap_end",
            "step / 1e6 AS gap_seconds",
            "cadence / 1e6 AS cadence_seconds",
            "(step - 1) DIV cadence AS n_missing",
        )
    )


@parkwise
def capacity_check(fleet: Fleet) -> DataFrame:
    """Compare declared capacity with the 99th percentile of power to find stale ratings and wrong units."""
    readings = materialize(
        reading_rules(fleet)
        .where(is_finite("mw"))
        .select("park_id", "mw", "over_capacity")
    )
    over_capacity_counts = readings.groupBy("park_id").agg(
        F.count_if("over_capacity").alias("n_over")
    )
    p99 = nearest_rank_percentile(readings, ["park_id"], "mw", 99, fleet.layout)
    return fleet.registry.join(
        over_capacity_counts.join(p99, "park_id"), "park_id", "left"
    ).select(
        "park_id",
        "capacity_mw",
        "capacity_source",
        null_to_zero("n_values").alias("n_values"),
        null_to_zero("n_over").alias("n_over"),
        F.col("quantile").alias("p99_mw"),
        F.try_divide("quantile", "capacity_mw").alias("p99_ratio"),
    )


@parkwise
def power_percentiles(
    fleet: Fleet, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate each park's power percentiles with a mergeable sketch.

    The relative rank error is at most ``1 / accuracy``.
    """
    approx_percentiles = F.percentile_approx(
        "mw", [percent / 100 for percent in percentiles], accuracy
    )
    readings = fleet.readings.where(is_finite("mw"))
    park_stats = readings.groupBy("park_id").agg(
        F.count("*").alias("n_values"), approx_percentiles.alias("mw")
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "mw"))
    return park_stats.select("park_id", "n_values", pairs).select(
        "park_id", "percentile", "n_values", "mw"
    )


def estimate_coverage(production: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct parks, park hours and readings per day and week in one pass over the raw feed.

    A theta sketch keeps the ``2^precision`` smallest hashes, so duplicates and row order do not affect it,
    and a weekly sketch is the union of the daily sketches.
    """
    ts = F.col("ts")
    keys = {
        "approx_parks": F.xxhash64("park_id"),
        "approx_park_hours": F.xxhash64("park_id", day_of(ts), F.hour(ts)),
        "approx_readings": F.xxhash64("park_id", ts),
    }
    sketches = [
        F.theta_sketch_agg(key, precision).alias(name) for name, key in keys.items()
    ]
    timestamped = production.where(ts.isNotNull())
    daily = timestamped.groupBy(day_of(ts).alias("day")).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    periods = F.explode(
        F.create_map(F.lit("DAY"), "day", F.lit("WEEK"), week_end("day"))
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, precision)).alias(name)
        for name in keys
    ]
    by_period = daily.select("*", periods.alias("period_kind", "period_end")).groupBy(
        "period_kind", "period_end"
    )
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)

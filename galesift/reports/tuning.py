"""Sensitivity of the outlier flags to the choice of detector, settings and seed."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions import rules
from galesift.operators import detectors, forest
from galesift.operators.hours import (
    apply_hourly_rules,
    checked_hours,
    propagate_hourly_flags,
    park_hours,
)
from galesift.operators.micro import find_spikes_iteratively
from galesift.operators.relational import union_all
from galesift.operators.rolling import WindowFrame, rolling
from galesift.operators.routing import route_hours
from galesift.session import materialize


@parkwise
def band_sweep(
    fleet: Fleet,
    window_rows: Sequence[int] = (30, 60, 120),
    sigmas: Sequence[float] = (3.5, 4.5, 5.0),
    buffers_mw: Sequence[float] = (0.5, 1.5),
) -> DataFrame:
    """Count each park's spikes and dips for every combination of band parameters, in one pass."""
    readings = detectors.reading_rules(fleet).select(
        "park_id", "ts", "mw", "is_macro_outlier"
    )
    frames = {f"w{n_rows}": WindowFrame.centred(n_rows) for n_rows in window_rows}
    rolling_stats = rolling(
        readings, fleet.layout, frames, counted=~F.col("is_macro_outlier")
    )
    mw, results = F.col("mw"), []
    for n_rows, sigma, buffer_mw in itertools.product(window_rows, sigmas, buffers_mw):
        lower, upper = rules.band_bounds(
            F.col(f"w{n_rows}_mean"), F.col(f"w{n_rows}_std"), sigma, buffer_mw
        )
        result = F.struct(
            F.lit(n_rows).alias("window_rows"),
            F.lit(float(sigma)).alias("sigma"),
            F.lit(float(buffer_mw)).alias("buffer_mw"),
            F.count(f"w{n_rows}_mean").alias("n_checked"),
            F.count_if(mw > upper).alias("n_spikes"),
            F.count_if(mw < lower).alias("n_dips"),
        )
        results.append(result)
    park_results = rolling_stats.groupBy("park_id").agg(
        F.array(*results).alias("outcomes")
    )
    return park_results.select("park_id", F.inline("outcomes"))


@parkwise
def contamination_sweep(
    fleet: Fleet, shares: Sequence[float] = (0.01, 0.02, 0.04, 0.08)
) -> DataFrame:
    """Count each park's flagged hours for every contamination rate in ``shares``, reusing the same scores."""
    layout = fleet.layout
    scored = materialize(
        detectors.weather_scores(fleet).where("score IS NOT NULL").drop("threshold")
    )

    def flag_hours(contamination: float) -> DataFrame:
        flagged = forest.with_forest_flag(
            layout.attach(scored, forest.thresholds(scored, contamination, layout))
        )
        return detectors.with_hourly_outlier_flag(flagged).withColumn(
            "contamination", F.lit(contamination)
        )

    return (
        union_all(map(flag_hours, shares))
        .groupBy("park_id", "contamination")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if("rule_flag").alias("n_rule"),
            F.max("threshold").alias("threshold"),
            F.count_if("forest_flag").alias("n_forest"),
            F.expr("count_if(forest_flag AND high_production) AS n_guarded"),
            F.count_if("is_macro_outlier").alias("n_macro"),
        )
    )


@parkwise
def seed_stability(fleet: Fleet, runs: int = 5) -> DataFrame:
    """Score every hour with ``runs`` consecutive seeds. A flag with few ``votes`` is an artefact of the seed."""
    spec = fleet.settings.weather_forest
    seeds = range(spec.seed, spec.seed + runs)
    flagged = forest.fit_and_flag_per_seed(
        checked_hours(fleet), spec, seeds, fleet.settings.contamination, fleet.layout
    )
    scores, flags = (
        [F.col(f"{prefix}_{i}") for i in range(runs)] for prefix in ("score", "flag")
    )

    # Sum as decimals so that the mean does not depend on the order of the runs.
    total = F.lit(0)
    for score in scores:
        total = (total + score.cast("decimal(20,19)")).cast("decimal(25,19)")
    mean = total / F.lit(runs).cast("decimal(6,0)")
    return flagged.select(
        "park_id",
        spec.time,
        F.array_min(F.array(*scores)).alias("min_score"),
        mean.cast("double").alias("mean_score"),
        F.array_max(F.array(*scores)).alias("max_score"),
        sum(flag.cast("int") for flag in flags).alias("votes"),
        flags[0].alias("base_flag"),
    )


@parkwise
def agreement(fleet: Fleet) -> DataFrame:
    """Count the readings flagged by each detector, each pair and all three, in parks where all detectors can run."""
    hybrid = detectors.clean_hybrid(fleet)
    eligible_fleet = fleet.among(hybrid.status.where("status = 'OK'"))
    results = {
        "hybrid": hybrid.flagged,
        "forest": detectors.clean_forest(eligible_fleet),
        "statistical": detectors.clean_statistical(eligible_fleet),
    }
    # Null the timestamps of unflagged readings so they collapse into one row per park and are counted in the same pass.
    detector_flags = union_all(
        flagged.selectExpr(
            "park_id", "IF(final_outlier, ts, NULL) AS ts", f"final_outlier AS {name}"
        )
        for name, flagged in results.items()
    )
    votes = detector_flags.groupBy("park_id", "ts").agg(
        F.count("statistical").alias("n_readings"),
        *[F.max(name).alias(name) for name in results],
    )
    subsets = [
        subset for size in (1, 2) for subset in itertools.combinations(results, size)
    ]
    conditions = {"n_" + "_".join(subset): " AND ".join(subset) for subset in subsets}
    conditions |= {"n_all": " AND ".join(results), "n_any": " OR ".join(results)}
    count_exprs = [
        F.expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items()
    ]
    return votes.groupBy("park_id").agg(
        F.sum("n_readings").alias("n_readings"), *count_exprs
    )


@parkwise
def blind_spots(fleet: Fleet) -> DataFrame:
    """Count the physically impossible readings of hybrid parks, and how many of them the hourly rules miss."""
    hours = materialize(park_hours(fleet))
    hybrid = fleet.among(
        materialize(
            route_hours(hours, fleet).where("route = 'HYBRID' AND status = 'OK'")
        )
    )
    hourly_flags = apply_hourly_rules(hours, fleet).selectExpr(
        "park_id", "hour_ts", "true AS checked", "rule_flag"
    )
    conditions = {
        "n_readings": "true",
        "n_unchecked": "NOT checked",
        "n_impossible": "is_macro_outlier",
        "n_caught": "is_macro_outlier AND rule_flag",
        "n_missed_unchecked": "is_macro_outlier AND NOT checked",
        "n_missed_checked": "is_macro_outlier AND checked AND NOT rule_flag",
    }
    by_park = detectors.with_reading_rules(
        propagate_hourly_flags(hourly_flags, hybrid), hybrid
    ).groupBy("park_id")
    return by_park.agg(
        *[F.expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items()]
    )


@parkwise
def hidden_spikes(fleet: Fleet, passes: int = 10) -> DataFrame:
    """Find spikes and dips by applying the statistical detector's band iteratively."""
    settings = fleet.settings
    return find_spikes_iteratively(
        detectors.get_plausible_readings(fleet),
        settings.statistical_sigma,
        passes,
        settings,
        fleet.layout,
    )

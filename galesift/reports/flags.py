"""How many readings were flagged, when and why.

``flagged`` is the output of any detector. Readings without power count as readings throughout.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions import rules
from galesift.functions.numeric import finite_or_null, is_finite, round_aggregate
from galesift.functions.times import day_of, hour_start, month_start, week_end
from galesift.operators.detectors import (
    get_plausible_readings,
    statistical_evidence,
    with_reading_rules,
)
from galesift.operators.layout import PartitionLayout
from galesift.operators.micro import find_frozen_readings
from galesift.session import materialize

RANK_BUCKETS = 4096


def outlier_pct(outlier_count: Column, n_readings: Column) -> Column:
    return F.try_divide(outlier_count * 100.0, n_readings)


def flag_count_aggregates() -> list[Column]:
    """Aggregates that count a group's readings and its two kinds of flags."""
    return [
        F.count("*").alias("n_readings"),
        F.count_if("is_macro_outlier").alias("n_macro"),
        F.count_if("is_micro_outlier").alias("n_micro"),
    ]


def summarize_parks(flagged: DataFrame) -> DataFrame:
    """One row per park: the year it starts in, its detector, its flag counts and its worst week."""
    weeks = flagged.groupBy("park_id", "mode", week_end("ts").alias("week_end")).agg(
        F.min("ts").alias("first_ts"), *flag_count_aggregates()
    )
    flags = F.col("n_macro") + F.col("n_micro")
    parks = weeks.groupBy("park_id", "mode").agg(
        F.year(F.min("first_ts")).alias("data_year"),
        *[F.sum(name).alias(name) for name in ("n_readings", "n_macro", "n_micro")],
        outlier_pct(F.sum(flags), F.sum("n_readings")).alias("outlier_pct"),
        F.min_by("week_end", F.struct(-flags, "week_end")).alias("worst_week_end"),
        F.max(flags).alias("worst_week_outlier_count"),
    )
    return parks.select("park_id", "data_year", "mode", *parks.columns[3:])


def with_park_names(report: DataFrame, parks: DataFrame) -> DataFrame:
    """Put ``park_name`` next to ``park_id`` in a report with one row per park."""
    named = report.join(parks.select("park_id", "park_name"), "park_id", "left")
    return named.select("park_id", "park_name", *report.drop("park_id").columns)


def rank_by_outlier_rate(flagged: DataFrame) -> DataFrame:
    """Rank the parks by their share of flagged readings. Equal shares tie and leave gaps.

    Distinct shares are ranked within a fixed number of ranges, and only one count per range is collected.
    """
    rates = materialize(
        _count_outliers_by(flagged).withColumn(
            "share", F.expr("outlier_count / n_readings")
        )
    )
    bucket = ((1 - F.col("share")) * RANK_BUCKETS).cast("int")
    sizes = dict(rates.groupBy(bucket).count().collect())
    in_earlier_buckets = itertools.accumulate(
        (sizes.get(at, 0) for at in range(RANK_BUCKETS)), initial=0
    )
    offsets = F.expr(f"array({', '.join(map(str, in_earlier_buckets))})")
    above_in_bucket = F.sum("count").over(
        Window.partitionBy(bucket).orderBy(F.desc("share"))
    ) - F.col("count")
    ranks = (
        rates.groupBy("share")
        .count()
        .select("share", (offsets[bucket] + above_in_bucket + 1).alias("fleet_rank"))
    )
    pct = outlier_pct(F.col("outlier_count"), F.col("n_readings")).alias("outlier_pct")
    return rates.join(ranks, "share").select(
        "park_id", "n_readings", "outlier_count", pct, "fleet_rank"
    )


def count_weekly_outliers(flagged: DataFrame) -> DataFrame:
    """Readings and flags per park and Monday-to-Sunday week, with zeros for weeks inside a gap."""
    next_week = F.lead("week_end").over(
        Window.partitionBy("park_id").orderBy("week_end")
    )
    weeks = _aggregate_by_week(flagged).withColumn(
        "until", F.coalesce(F.date_sub(next_week, 7), "week_end")
    )
    filled = weeks.withColumn(
        "sunday", F.expr("explode(sequence(week_end, until, INTERVAL 7 DAYS))")
    )
    counts = [
        f"IF(sunday = week_end, {name}, 0) AS {name}"
        for name in ("n_readings", "outlier_count")
    ]
    return filled.selectExpr("park_id", "sunday AS week_end", *counts)


def worst_weeks(flagged: DataFrame) -> DataFrame:
    """Each park's week with the most flags, the earliest on ties."""
    week = F.struct("week_end", "n_readings", "outlier_count")
    worst = F.min_by(week, F.struct(-F.col("outlier_count"), "week_end"))
    return (
        _aggregate_by_week(flagged)
        .groupBy("park_id")
        .agg(worst.alias("week"))
        .select("park_id", "week.*")
    )


def build_worst_week_chart_data(
    flagged: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """The readings for each park's worst-week chart, labelled RAW, MACRO or MICRO.

    The chart spans the seven days up to 00:00 on the week's Sunday, so it starts and ends a day before
    the counted week. ``flagged`` is read twice and should be stored or materialized.
    """
    worst = worst_weeks(flagged).selectExpr(
        "park_id", "week_end", "outlier_count AS week_outlier_count"
    )
    first, last = (
        F.date_sub("week_end", days).cast("timestamp_ntz") for days in (7, 0)
    )
    shown = layout.attach(flagged, worst, "inner").where(
        F.col("ts").between(first, last)
    )
    series = rules.flag_label("RAW").alias("series")
    return shown.select("park_id", "ts", "week_end", "week_outlier_count", "mw", series)


def find_outlier_episodes(flagged: DataFrame, layout: PartitionLayout) -> DataFrame:
    """One row per unbroken run of flagged readings. An unflagged reading ends a run; a gap in time does not."""
    runs = layout.count_before(flagged, "episode", ~F.col("final_outlier")).where(
        "final_outlier"
    )
    spans = runs.groupBy("park_id", "episode").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        *flag_count_aggregates(),
        F.min("mw").alias("min_mw"),
        F.max("mw").alias("max_mw"),
    )
    return spans.drop("episode", "n_readings")


def count_flagged_parks_by_hour(flagged: DataFrame) -> DataFrame:
    """How many parks are flagged in each clock hour, to tell fleet-wide faults from local ones."""
    park_hours = _count_outliers_by(flagged, hour_start("ts").alias("hour_ts"))
    hit = F.col("outlier_count") > 0
    severity = F.struct(-F.col("outlier_count") / F.col("n_readings"), "park_id")
    return park_hours.groupBy("hour_ts").agg(
        F.count("*").alias("n_parks"),
        F.count_if(hit).alias("n_parks_flagged"),
        F.sum("outlier_count").alias("outlier_count"),
        (F.count_if(hit) / F.count("*")).alias("flagged_share"),
        F.min_by("park_id", F.when(hit, severity)).alias("worst_park_id"),
    )


def compute_daily_energy(flagged: DataFrame, fleet: Fleet) -> DataFrame:
    """Energy per park and day with and without the flagged readings. An hour's energy is its mean power."""
    hours = flagged.groupBy(
        "park_id", day_of("ts").alias("reading_date"), F.hour("ts")
    ).agg(
        F.avg(finite_or_null("mw")).alias("raw"),
        F.avg(F.when(is_finite("mw") & ~F.col("final_outlier"), F.col("mw"))).alias(
            "clean"
        ),
    )
    days = hours.groupBy("park_id", "reading_date").agg(
        *[
            round_aggregate(F.sum(kind)).alias(f"{kind}_mwh")
            for kind in ("raw", "clean")
        ],
        *[F.count(kind).alias(f"{kind}_hours") for kind in ("raw", "clean")],
    )
    factor = F.try_divide("clean_mwh", F.col("clean_hours") * F.col("capacity_mw"))
    return (
        fleet.with_capacity(days)
        .withColumn("capacity_factor", factor)
        .drop("capacity_mw")
    )


def sample_for_review(flagged: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``size`` macro, micro and unflagged readings from every park, for checking by eye.

    The readings with the least hashes are drawn, so reruns agree. Spark keeps only each task's least
    ``size`` before it shuffles. ``flagged`` is read twice and should be stored or materialized.
    """
    keys = ["park_id", "stratum"]
    stratum = Window.partitionBy(*keys)
    rows = flagged.select(
        "park_id", rules.flag_label("UNFLAGGED").alias("stratum"), "ts", "mw"
    )
    lot = F.row_number().over(
        stratum.orderBy(F.xxhash64(F.lit(seed), "park_id", "ts"), "ts")
    )
    drawn = rows.withColumn("lot", lot).where(F.col("lot") <= size)
    drawn = drawn.withColumn("draw_no", F.row_number().over(stratum.orderBy("ts")))
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n_stratum"))
    return drawn.join(sizes, keys).select(*keys, "draw_no", "n_stratum", "ts", "mw")


@parkwise
def reason_breakdown(fleet: Fleet) -> DataFrame:
    """How often each check of the statistical detector fired, per park and month."""
    reasons = {
        "n_missing": "mw IS NULL",
        "n_negative": "negative_power",
        "n_over_capacity": "over_capacity",
        "n_spikes": "verdict = 'SPIKE'",
        "n_dips": "verdict = 'DIP'",
        "n_unchecked": "verdict = 'UNCHECKED'",
        "n_frozen": "frozen",
        "outlier_count": "final_outlier",
    }
    evidence = with_reading_rules(statistical_evidence(fleet), fleet)
    return evidence.groupBy("park_id", month_start("ts").alias("month_start")).agg(
        F.count("*").alias("n_readings"),
        *[F.expr(f"count_if({test}) AS {name}") for name, test in reasons.items()],
    )


@parkwise
def frozen_streaks(fleet: Fleet) -> DataFrame:
    """The frozen readings, with ``streak``: how many in a row have been frozen, this one included."""
    layout = fleet.layout
    frozen = layout.count_before(
        find_frozen_readings(get_plausible_readings(fleet), fleet.settings, layout),
        "position",
    )
    onset = F.when(F.col("is_onset"), F.col("position"))
    streak = (F.col("position") - F.coalesce(onset, "last_onset") + 1).alias("streak")
    return layout.max_before(frozen, "last_onset", onset).select(
        "park_id", "ts", "mw", "frame_start_ts", streak
    )


def _count_outliers_by(flagged: DataFrame, *keys: Column) -> DataFrame:
    return flagged.groupBy("park_id", *keys).agg(
        F.count("*").alias("n_readings"),
        F.count_if("final_outlier").alias("outlier_count"),
    )


def _aggregate_by_week(flagged: DataFrame) -> DataFrame:
    return _count_outliers_by(flagged, week_end("ts").alias("week_end"))

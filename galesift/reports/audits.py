"""Audits of detector assumptions: clocks are aligned, plateaus are faults, and the rolling band can detect outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions import rules
from galesift.functions.numeric import null_to_false, is_finite, round_aggregate
from galesift.functions.times import day_of, hour_start, month_start
from galesift.operators.detectors import get_plausible_readings
from galesift.operators.hours import checked_hours
from galesift.operators.micro import find_frozen_readings
from galesift.operators.quantiles import interpolated_quantile
from galesift.operators.rolling import WindowFrame, rolling
from galesift.reports.curves import wind_bin
from galesift.session import materialize


@parkwise
def clock_offsets(
    fleet: Fleet, max_hours: int = 12, min_gain: float = 0.25
) -> DataFrame:
    """Detect whole-hour offsets between meter and forecast clocks, e.g. when one of them uses local time.

    An offset makes a healthy park appear to produce power without wind. Hourly power is correlated with
    wind speed at lags of up to ``max_hours`` in either direction; ``offset_hours`` is how far the meter's clock
    is ahead at the best lag. Wind changes slowly, so an adjacent lag often correlates best by chance.
    ``is_offset`` is therefore true only if the lag reduces unexplained variance by more than the fraction ``min_gain``.
    """
    by_hour = get_plausible_readings(fleet).groupBy(
        "park_id", hour_start("ts").alias("ts")
    )
    power = by_hour.agg(round_aggregate(F.avg("mw")).alias("mw")).where(is_finite("mw"))
    wind = fleet.weather_series.where(
        is_finite("ws") & (F.col("ts") == hour_start("ts"))
    )
    correlation = F.try_divide(
        F.covar_pop("mw", "ws"), F.stddev_pop("mw") * F.stddev_pop("ws")
    )
    by_offset = _join_lagged_wind(power, wind, max_hours).groupBy(
        "park_id", "offset_hours"
    )
    offset_stats = by_offset.agg(
        F.count("*").alias("n_hours"), round_aggregate(correlation).alias("correlation")
    )
    offset_stats = offset_stats.where(
        F.col("correlation").isNotNull()
        & (F.col("n_hours") >= fleet.settings.min_common_times)
    )
    sort_key = F.struct(-F.col("correlation"), F.abs("offset_hours"), "offset_hours")
    best_offsets = offset_stats.groupBy("park_id").agg(
        *[
            F.min_by(name, sort_key).alias(name)
            for name in ("offset_hours", "n_hours", "correlation")
        ],
        F.expr("max(IF(offset_hours = 0, correlation, NULL)) AS unshifted_correlation"),
    )
    residual_var, unshifted_residual_var = (
        1 - F.pow(name, 2) for name in ("correlation", "unshifted_correlation")
    )
    return best_offsets.withColumn(
        "is_offset",
        null_to_false(residual_var < unshifted_residual_var * (1 - min_gain)),
    )


@parkwise
def frozen_plateaus(fleet: Fleet, rated_share: float = 0.97) -> DataFrame:
    """Return one row per run of frozen readings, measured from the start of its first window frame.

    A park running at rated power is flagged the same way as a stuck meter; ``at_rated_power`` marks those runs.
    """
    layout = fleet.layout
    frozen = find_frozen_readings(get_plausible_readings(fleet), fleet.settings, layout)
    with_onset_counts = layout.count_before(frozen, "onsets", F.col("is_onset"))
    runs = with_onset_counts.groupBy(
        "park_id", F.expr("onsets + int(is_onset) AS run")
    ).agg(
        F.min("frame_start_ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_flagged"),
        F.min_by("mw", "ts").alias("mw"),
    )
    at_rated_power = F.col("mw") >= F.col("capacity_mw") * rated_share
    return fleet.with_capacity(runs.drop("run")).withColumn(
        "at_rated_power", at_rated_power
    )


@parkwise
def band_sensitivity(fleet: Fleet) -> DataFrame:
    """Compute the rolling band's minimum detectable deviation and blind spots, per park and detector sigma.

    A reading is included in its own window frame, so its deviation widens the band it must exceed. ``n_blind``
    counts readings where any value outside the band would already be negative or over capacity, as is the
    case in most small parks.
    """
    settings = fleet.settings
    n_rows = fleet.settings.window_rows
    sigmas = sorted(
        {
            float(settings.statistical_sigma),
            float(settings.forest_sigma),
            float(settings.hybrid_sigma),
        }
    )
    rolling_stats = rolling(
        get_plausible_readings(fleet),
        fleet.layout,
        {"roll": WindowFrame.centred(n_rows)},
    )
    leave_one_out_stats = rolling_stats.where("roll_mean IS NOT NULL").selectExpr(
        "park_id",
        f"roll_mean - (mw - roll_mean) / {n_rows - 1} AS level",
        f"greatest({n_rows - 1} * pow(roll_std, 2) - pow(mw - roll_mean, 2) * {n_rows} / {n_rows - 1}, 0) AS squares",
    )
    sigma_sweep = fleet.with_capacity(leave_one_out_stats).withColumn(
        "sigma", F.explode(F.lit(sigmas))
    )
    sigma_sweep = sigma_sweep.withColumn(
        "jump",
        _min_detectable_deviation(
            F.col("squares"), F.col("sigma"), n_rows, settings.buffer_mw
        ),
    )
    baseline = F.col("level")
    min_deviation = F.col("jump")
    dip_undetectable = rules.negative_power(baseline - min_deviation, settings)
    spike_undetectable = rules.over_capacity(
        baseline + min_deviation, F.col("capacity_mw"), settings
    )
    return sigma_sweep.groupBy("park_id", "sigma").agg(
        F.count("*").alias("n_checked"),
        F.count_if(
            min_deviation.isNull() | (dip_undetectable & spike_undetectable)
        ).alias("n_blind"),
        F.round(F.min("jump"), 3).alias("least_jump_mw"),
    )


@parkwise
def standstill_losses(fleet: Fleet, min_running_hours: int = 3) -> DataFrame:
    """Count idle hours at productive wind speeds and estimate the energy lost, per park and month.

    No rule flags wind without power. A 1 m/s wind speed bin is productive if the park has at least
    ``min_running_hours`` running hours in it and their median power qualifies as high production. That median
    is the estimated loss per idle hour. Negative and over-capacity readings are excluded, so an hour's loss
    never exceeds what the park can produce.
    """
    settings = fleet.settings
    bin_keys = ["park_id", "ws_bin"]
    plausible_hours = checked_hours(
        fleet.with_production(get_plausible_readings(fleet))
    ).where("NOT rule_flag")
    hours = materialize(
        plausible_hours.select("park_id", wind_bin(F.col("ws"), 1.0), "hour_ts", "mw")
    )
    is_running = F.col("mw") > settings.idle_mw
    median_power = fleet.with_capacity(
        interpolated_quantile(
            hours.where(is_running), bin_keys, "mw", 0.5, fleet.layout
        )
    )
    is_high_production = rules.high_production(
        F.col("quantile"), F.col("capacity_mw"), settings
    )
    productive_bins = median_power.where(
        is_high_production & (F.col("n_values") >= min_running_hours)
    )
    month = month_start("hour_ts").alias("month_start")
    bin_counts = hours.groupBy(*bin_keys, month).agg(
        F.count("*").alias("n"), F.count_if(~is_running).alias("n_idle")
    )
    return (
        bin_counts.join(productive_bins, bin_keys)
        .groupBy("park_id", "month_start")
        .agg(
            F.sum("n").alias("n_windy_hours"),
            F.sum("n_idle").alias("n_idle_hours"),
            round_aggregate(F.sum(F.col("n_idle") * F.col("quantile"))).alias(
                "lost_mwh"
            ),
        )
    )


def _join_lagged_wind(power: DataFrame, wind: DataFrame, max_hours: int) -> DataFrame:
    """Join each hour's ``mw`` to the ``ws`` from ``offset_hours`` earlier, for offsets within +/- ``max_hours``.

    Wind values in range of each day are collected into one array, which is exploded only after the shuffle.
    The join must not be a broadcast join: Spark estimates the wind side's size from its compressed files,
    which are far smaller than the arrays.
    """
    epoch_hour = F.unix_date(day_of("ts")).cast("long") * 24 + F.hour("ts")
    first_day, day, last_day = (
        F.floor((epoch_hour + shift) / 24) for shift in (-max_hours, 0, max_hours)
    )
    entry = F.struct(epoch_hour.alias("wind_hour"), "ws").alias("entry")
    wind_by_day = wind.select(
        "park_id", entry, F.explode(F.sequence(first_day, last_day)).alias("day")
    )
    wind_arrays = wind_by_day.groupBy("park_id", "day").agg(
        F.collect_list("entry").alias("entries")
    )
    hourly_power = power.select(
        "park_id", "mw", epoch_hour.alias("hour"), day.alias("day")
    )
    pairs = hourly_power.join(wind_arrays.hint("merge"), ["park_id", "day"]).select(
        "park_id", "mw", "hour", F.inline("entries")
    )
    offset = (F.col("hour") - F.col("wind_hour")).cast("int")
    return pairs.withColumn("offset_hours", offset).where(
        F.abs("offset_hours") <= max_hours
    )


def _min_detectable_deviation(
    sum_squares: Column, sigma: Column, n_rows: int, buffer_mw: float
) -> Column:
    """Return the minimum deviation from a frame's leave-one-out mean needed to exceed the band, or null if none can.

    Given the other rows' sum of squared deviations S, this is the larger root d of
    ``d * (n_rows - 1) / n_rows = sigma * (sqrt(S / (n_rows - 1) + d^2 / n_rows) + buffer_mw)``.
    """
    slope = (n_rows - 1) / n_rows / sigma
    quadratic_coeff = slope * slope - 1 / n_rows
    sqrt_term = F.sqrt(
        buffer_mw**2 / n_rows + quadratic_coeff * sum_squares / (n_rows - 1)
    )
    return F.when(
        quadratic_coeff > 0, (slope * buffer_mw + sqrt_term) / quadratic_coeff
    )

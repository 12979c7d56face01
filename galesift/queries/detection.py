"""Jobs that run the outlier detectors and their preprocessing steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galesift.functions.numeric import round_aggregate
from galesift.operators import detectors, hours, routing
from galesift.operators.series import resample_hourly
from galesift.plans.fleet_run import run_fleet
from galesift.reports import feeds, flags
from galesift.session import new_workspace_path
from galesift.sources.stores import save
from galesift.sources.tables import Tables


def park_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved capacity and coordinates of each park."""
    return (
        Tables(spark, data_dir)
        .fleet()
        .registry.select("park_id", "capacity_mw", "capacity_source", "lat", "lon")
    )


def production_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each park's feed by timestamp and add row numbers."""
    return feeds.numbered_series(Tables(spark, data_dir).feed(all_columns=True))


def hourly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each park's readings to hourly means, including hours without readings."""
    feed = Tables(spark, data_dir).feed(all_columns=True)
    return feed.by_part(
        lambda part: resample_hourly(part.readings, "mw", "turbines_on")
    )


def park_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each park's assigned detector, whether the park is skipped, and whether a forest is fitted for it."""
    return routing.park_routes(Tables(spark, data_dir).fleet(weather=True))


def reading_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each reading against the power-only detectors' two physical rules, and include the capacity used."""
    return detectors.reading_rules(Tables(spark, data_dir).fleet()).drop("line_no")


def hourly_weather_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly mean power with wind data and apply the weather-aware detector's physical rules."""
    return hours.checked_hours(Tables(spark, data_dir).fleet(weather=True)).drop(
        "rule_flag"
    )


def hour_flags_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its hour's weather rule flag and whether that hour was checked."""
    readings = hours.readings_with_hour_rules(
        Tables(spark, data_dir).feed(weather=True)
    )
    return readings.select(
        "park_id", "ts", "mw", "hour_ts", "hour_checked", "hour_flag"
    )


def rolling_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistical detector's rolling mean, standard deviation and band for each reading it checks."""
    diagnostics = detectors.statistical_evidence(Tables(spark, data_dir).fleet()).where(
        "NOT is_macro_outlier"
    )
    stat_cols = [
        round_aggregate(name).alias(name)
        for name in ("roll_mean", "roll_std", "band_low", "band_high")
    ]
    return diagnostics.select("park_id", "ts", "mw", *stat_cols, "verdict")


def frozen_signal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings where a meter is stuck at a value that indicates production."""
    return flags.frozen_streaks(Tables(spark, data_dir).fleet())


def clean_isolated_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with outlier flags from the power-only statistical detector."""
    return detectors.clean_statistical(Tables(spark, data_dir).fleet(all_columns=True))


def clean_isolated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with outlier flags from the power-only forest detector."""
    return detectors.clean_forest(Tables(spark, data_dir).fleet()).drop("mode")


def clean_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with outlier flags from the weather-aware detector, recording skipped parks in a status table."""
    flagged, status = detectors.clean_hybrid(
        Tables(spark, data_dir).fleet(weather=True)
    )
    save(status, new_workspace_path(spark), "status")
    return flagged.drop("mode")


def clean_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each park's assigned detector, and store the flags and status by park."""
    return run_fleet(
        Tables(spark, data_dir).fleet(weather=True, all_columns=True),
        new_workspace_path(spark),
    ).flagged


def clean_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the SCADA feed in the same way as the production feed, preserving all its columns regardless of name."""
    return detectors.clean_fleet(
        Tables(spark, data_dir).second_meters(all_columns=True)
    ).flagged

"""Reporting queries on outlier flags and feeds. They use the statistical detector unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galesift.operators.detectors import clean_fleet, clean_statistical
from galesift.reports import curves, feeds, flags, tuning
from galesift.session import materialize, new_workspace_path
from galesift.sources.stores import save
from galesift.sources.tables import Tables


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector each park is routed to and save a summary: year, detector, outlier rate and worst week."""
    fleet = Tables(spark, data_dir).fleet(weather=True)
    summary = flags.with_park_names(
        flags.summarize_parks(clean_fleet(fleet).flagged), fleet.parks
    )
    return save(summary, new_workspace_path(spark), "summary")


def outlier_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parks by outlier rate."""
    fleet = Tables(spark, data_dir).fleet()
    return flags.with_park_names(
        flags.rank_by_outlier_rate(clean_statistical(fleet)), fleet.parks
    )


def weekly_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per park and week, including weeks with no readings."""
    return flags.count_weekly_outliers(
        clean_statistical(Tables(spark, data_dir).fleet())
    )


def worst_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week with the most outliers for each park."""
    return flags.worst_weeks(clean_statistical(Tables(spark, data_dir).fleet()))


def worst_week_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each park's worst-week chart."""
    fleet = Tables(spark, data_dir).fleet()
    return flags.build_worst_week_chart_data(
        materialize(clean_statistical(fleet).drop("mode")), fleet.layout
    )


def outlier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive outliers into episodes for an operator to investigate."""
    fleet = Tables(spark, data_dir).fleet()
    return fleet.by_part(
        lambda part: flags.find_outlier_episodes(
            clean_statistical(part).drop("mode"), part.layout
        )
    )


def flag_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings flagged by each rule, per park and month."""
    return flags.reason_breakdown(Tables(spark, data_dir).fleet())


def daily_clean_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each park's daily energy before and after removing outliers."""
    fleet = Tables(spark, data_dir).fleet()
    return flags.compute_daily_energy(clean_statistical(fleet), fleet)


def fleet_outlier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parks with outliers in each hour."""
    return flags.count_flagged_parks_by_hour(
        clean_statistical(Tables(spark, data_dir).fleet())
    )


def flag_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of each park's flagged and unflagged readings."""
    return flags.sample_for_review(
        materialize(clean_statistical(Tables(spark, data_dir).fleet()).drop("mode"))
    )


def clean_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each park's power curve from cleaned readings and forecast wind speed."""
    return curves.measured_curve(Tables(spark, data_dir).fleet(weather=True))


def iterative_power_curve_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each park's power curve after iteratively trimming outlier hours from each wind speed bin."""
    return curves.trimmed_curve(Tables(spark, data_dir).feed(weather=True))


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each park's raw feed."""
    return feeds.quality_profile(Tables(spark, data_dir).feed())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each park's time series, relative to that park's sampling interval."""
    return feeds.gaps(Tables(spark, data_dir).feed())


def capacity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each park's declared capacity with its reported power."""
    return feeds.capacity_check(Tables(spark, data_dir).fleet())


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate power quantiles for each park."""
    return feeds.power_percentiles(Tables(spark, data_dir).feed())


def approx_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting parks and readings per day and week."""
    return feeds.estimate_coverage(Tables(spark, data_dir).production)


def hybrid_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-range readings missed by the weather-aware detector's hourly rules."""
    return tuning.blind_spots(Tables(spark, data_dir).fleet(weather=True))


def micro_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each park's spikes and dips for 18 combinations of rolling band parameters."""
    return tuning.band_sweep(Tables(spark, data_dir).fleet())


def iterative_spike_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and dips iteratively, including smaller ones initially masked by larger outliers."""
    return tuning.hidden_spikes(Tables(spark, data_dir).fleet())

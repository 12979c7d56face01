"""Queries on the per-park Isolation Forests and power models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galesift.operators import detectors
from galesift.plans.model_store import classify_new_hours, store_weather_forests
from galesift.reports import curves, tuning
from galesift.session import new_workspace_path
from galesift.sources.tables import Tables

HOUR_FEATURES = ("park_id", "hour_ts", "mw", "ws", "wd")
SCORES = ("score", "threshold", "forest_flag")


def forest_power_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each park's hourly anomaly scores from power, wind speed and wind direction."""
    scored = detectors.weather_scores(Tables(spark, data_dir).feed(weather=True))
    return scored.where("score IS NOT NULL").select(*HOUR_FEATURES, *SCORES)


def hybrid_hour_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather-aware detector's hourly results for its rules, forest and high-production guard."""
    scored = detectors.weather_scores(Tables(spark, data_dir).fleet(weather=True))
    return scored.where("score IS NOT NULL").drop("rule_flag", "score", "threshold")


def forest_power_hour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's anomaly score within its park from power and hour of day."""
    scored = detectors.power_scores(Tables(spark, data_dir).feed())
    return scored.where("score IS NOT NULL").select(
        "park_id", "ts", "mw", "hour_of_day", *SCORES
    )


def forest_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each park's weather-aware forest and read its trees back."""
    return store_weather_forests(
        Tables(spark, data_dir).feed(weather=True), new_workspace_path(spark)
    ).trees


def forest_score_new_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the hours completed by the new delivery, using forests saved before it arrived."""
    tables = Tables(spark, data_dir)
    fleet = tables.fleet(weather=True)
    classified = classify_new_hours(
        fleet, tables.delivery, store_weather_forests(fleet, new_workspace_path(spark))
    )
    return classified.select(
        *HOUR_FEATURES, "rule_flag", "high_production", *SCORES, "is_macro_outlier"
    )


def forest_contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each park's flagged hours across four contamination rates."""
    return tuning.contamination_sweep(Tables(spark, data_dir).fleet(weather=True))


def forest_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's anomaly scores and outlier votes across five random seeds."""
    return tuning.seed_stability(Tables(spark, data_dir).feed(weather=True))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reading-level agreement between the three detectors."""
    return tuning.agreement(Tables(spark, data_dir).fleet(weather=True))


def expected_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare power in each park's latest hours with predictions from a wind-based model fitted on earlier hours."""
    return curves.held_out_expectations(Tables(spark, data_dir).feed(weather=True))

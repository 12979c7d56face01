"""Physical plausibility rules and spike, dip and frozen-meter checks. None of the checks returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galesift.functions.numeric import null_to_false
from galesift.settings import Settings


def negative_power(mw: Column, settings: Settings) -> Column:
    """Check whether the park draws more power from the grid than idle turbines need."""
    return null_to_false(mw < settings.negative_mw)


def over_capacity(mw: Column, capacity_mw: Column, settings: Settings) -> Column:
    """Check whether the reported power exceeds what the park can produce."""
    return null_to_false(mw > capacity_mw * settings.over_capacity_factor)


def power_without_wind(mw: Column, ws: Column, settings: Settings) -> Column:
    """Check whether the park reports production while the wind is below the cut-in speed."""
    return null_to_false((ws < settings.cut_in_speed) & (mw > settings.idle_mw))


def high_production(mw: Column, capacity_mw: Column, settings: Settings) -> Column:
    """Check whether production is high enough that an anomalous hour is more likely a gust than a fault."""
    return null_to_false(mw > capacity_mw * settings.high_production_factor)


def frozen(mw: Column, trailing_std: Column, settings: Settings) -> Column:
    """Check whether the meter is stuck at a value above ``frozen_min_mw``."""
    return null_to_false(
        (trailing_std < settings.frozen_std) & (mw > settings.frozen_min_mw)
    )


def band_bounds(
    mean: Column, std: Column, sigma: Column | float, buffer_mw: Column | float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the band in which a reading is considered normal."""
    half_width = (std + buffer_mw) * sigma
    return mean - half_width, mean + half_width


def classify_against_band(mw: Column, lower: Column, upper: Column) -> Column:
    return (
        F.when(lower.isNull(), "UNCHECKED")
        .when(mw > upper, "SPIKE")
        .when(mw < lower, "DIP")
        .otherwise("INSIDE")
    )


def flag_label(default_label: str) -> Column:
    """Label a cleaned row MACRO or MICRO based on its outlier flags, or ``default_label`` if neither is set."""
    return (
        F.when(F.col("is_macro_outlier"), "MACRO")
        .when(F.col("is_micro_outlier"), "MICRO")
        .otherwise(default_label)
    )

"""Compute wind speed and direction from the eastward (u) and northward (v) components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wind_speed(u: Column, v: Column) -> Column:
    return F.sqrt(u * u + v * v)


def wind_direction(u: Column, v: Column) -> Column:
    """Return the direction the wind blows from, in degrees in [0, 360). Zero wind returns 270."""
    return F.pmod(270 - F.degrees(F.atan2(v, u)), F.lit(360))


def angle_between(first: Column, second: Column) -> Column:
    """Return the smaller angle between two bearings, from 0 to 180 degrees."""
    angle_diff = F.abs(first - second) % 360
    return F.least(angle_diff, 360 - angle_diff)

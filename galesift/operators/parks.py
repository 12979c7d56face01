"""Resolve each park's capacity and coordinates from conflicting metadata fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.functions.numeric import nan_to_null
from galesift.settings import Settings


def resolve_park_metadata(
    park_info: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Replace the raw fields with ``capacity_mw``, ``capacity_source``, ``lat`` and ``lon``.

    The capacity is the first non-null, non-zero value of ``new_rated``, ``rated`` and ``capacity``. The
    nested ``info`` record is used only if ``capacity`` is missing, so a zero ``capacity`` falls back to the
    default. For coordinates, ``info`` takes precedence if it has a latitude; the two sources are never
    mixed, and zero is a valid coordinate.
    """
    info = F.get("info", 0)
    capacity_by_source = {
        "NEW_RATED": nan_to_null("new_rated"),
        "RATED": nan_to_null("rated"),
        "CAPACITY": nan_to_null("capacity"),
        "INFO": F.when(
            nan_to_null("capacity").isNull(), nan_to_null(info["capacity_mw"])
        ),
    }
    capacities = [F.when(value != 0, value) for value in capacity_by_source.values()]
    sources = [
        F.when(value != 0, source) for source, value in capacity_by_source.items()
    ]
    has_info_lat = nan_to_null(info["gps_lat"]).isNotNull()
    return park_info.withColumns(
        {
            "capacity_mw": F.coalesce(*capacities, F.lit(settings.default_capacity_mw)),
            "capacity_source": F.coalesce(*sources, F.lit("DEFAULT")),
            "lat": nan_to_null(
                F.when(has_info_lat, info["gps_lat"]).otherwise(F.col("lat"))
            ),
            "lon": nan_to_null(
                F.when(has_info_lat, info["gps_lon"]).otherwise(F.col("lon"))
            ),
        }
    ).drop("new_rated", "rated", "capacity", "info")

"""Build a gap-filled hourly series per park for billing and yield studies, recording the source of every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galesift.fleet import Fleet
from galesift.functions.numeric import finite_or_null, null_to_zero, round_aggregate
from galesift.functions.times import micros_between
from galesift.operators.detectors import aggregate_accepted_hours, clean_statistical
from galesift.operators.hours import HOUR_KEY
from galesift.operators.series import resample_hourly
from galesift.reports.audits import clock_offsets
from galesift.reports.curves import binned_wind, aggregate_power_curve
from galesift.session import materialize
from galesift.sources.stores import ParkTable

# One hour in microseconds.
MICROS_PER_HOUR = 3_600_000_000


def write_repaired_hours(fleet: Fleet, scada_fleet: Fleet, root: str) -> DataFrame:
    """Overwrite the ``repaired`` table under ``root`` with the result of `compute_repaired_hours`, stored by park."""
    repaired = compute_repaired_hours(fleet, scada_fleet)
    table = ParkTable(
        repaired.sparkSession, root, "repaired", repaired.schema, time="hour_ts"
    )
    table.overwrite(repaired)
    return table.read()


def compute_repaired_hours(
    fleet: Fleet, scada_fleet: Fleet, max_gap_hours: int = 3, min_curve_hours: int = 5
) -> DataFrame:
    """Return ``raw_mw``, repaired ``mw`` and ``source`` for every hour between a park's first and last reading.

    Uses the first non-null source below. Estimates are never derived from other estimates.

    - METER: the mean of the readings that the statistical detector accepts.
    - SCADA: the same mean from the secondary meter, corrected for any offset that `clock_offsets` detects.
    - INTERPOLATED: linear interpolation across a gap of at most ``max_gap_hours`` between two measured hours.
    - CURVE: the park's median power in that wind speed bin, if the bin has at least ``min_curve_hours`` hours.
    - NONE: no value is available.
    """
    join_keys = list(HOUR_KEY)
    # Avoid broadcast joins: all of these tables grow with the fleet, even if their file sizes suggest they are small.
    hours = materialize(
        fleet.by_part(_aggregate_metered_hours).join(
            fleet.by_part(binned_wind).hint("merge"), join_keys, "left"
        )
    )
    curve = aggregate_power_curve(
        hours.selectExpr("park_id", "ws_bin", "meter_mw AS mw").dropna(), fleet.layout
    )
    enriched_hours = hours.join(
        curve.where(F.col("n_hours") >= min_curve_hours).hint("merge"),
        ["park_id", "ws_bin"],
        "left",
    )
    enriched_hours = enriched_hours.join(
        _clock_corrected_hours(scada_fleet).hint("merge"), join_keys, "left"
    )

    # A park has at most one row per calendar hour, so its window partition is small enough to sort in one task.
    park_window = Window.partitionBy("park_id")
    measured_mw = F.nvl("meter_mw", "scada_mw")
    point = F.when(
        measured_mw.isNotNull(), F.struct("hour_ts", measured_mw.alias("mw"))
    )
    prev_point = F.max(point).over(park_window.orderBy("hour_ts"))
    next_point = F.min(point).over(park_window.orderBy(F.desc("hour_ts")))
    span_hours, elapsed_hours = (
        micros_between(F.col("before.hour_ts"), F.col(end_col)) / MICROS_PER_HOUR
        for end_col in ("after.hour_ts", "hour_ts")
    )
    interpolated_mw = F.col("before.mw") + F.try_divide(
        (F.col("after.mw") - F.col("before.mw")) * elapsed_hours, span_hours
    )
    mw_by_source = {
        "METER": F.col("meter_mw"),
        "SCADA": F.col("scada_mw"),
        "INTERPOLATED": F.when(span_hours <= max_gap_hours + 1, interpolated_mw),
        "CURVE": F.col("median_mw"),
    }
    source = F.coalesce(
        *[F.when(value.isNotNull(), name) for name, value in mw_by_source.items()],
        F.lit("NONE"),
    )
    return enriched_hours.withColumns(
        {"before": prev_point, "after": next_point}
    ).select(
        *join_keys,
        round_aggregate("mw").alias("raw_mw"),
        round_aggregate(F.coalesce(*mw_by_source.values())).alias("mw"),
        source.alias("source"),
    )


def _aggregate_metered_hours(fleet: Fleet) -> DataFrame:
    flagged = clean_statistical(fleet).withColumn(
        "meter_mw", F.when(~F.col("final_outlier"), finite_or_null("mw"))
    )
    return resample_hourly(flagged, "mw", "meter_mw", rounded=False)


def _clock_corrected_hours(scada_fleet: Fleet) -> DataFrame:
    offsets = (
        clock_offsets(scada_fleet).where("is_offset").select("park_id", "offset_hours")
    )
    hour_ts = F.timestamp_add("HOUR", -null_to_zero("offset_hours"), "hour_ts").alias(
        "hour_ts"
    )
    hours = scada_fleet.layout.attach(aggregate_accepted_hours(scada_fleet), offsets)
    return hours.select("park_id", hour_ts, F.col("mw").alias("scada_mw"))

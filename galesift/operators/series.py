"""Convert raw feed lines into a time series with one row per park and timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.functions.numeric import finite_or_null, nan_to_null, round_aggregate
from galesift.functions.times import hour_start
from galesift.operators.layout import LINE_BUCKET_FNS, PartitionLayout


def deduplicate_by_timestamp(
    lines: DataFrame, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Keep the line with the lowest ``line_no`` per park and timestamp, even if its values are missing.

    Lines with a null timestamp are dropped and NaN becomes null. Input without ``line_no`` is assumed to
    be deduplicated already.

    Parks that fit in one task are sorted there, and downstream windows reuse that order. Larger parks use
    an aggregation, which removes any number of duplicates map-side, before the shuffle.
    """
    if "line_no" not in lines.columns:
        return layout.gather(lines)
    valid_lines = layout.gather(lines.where("ts IS NOT NULL"))
    value_exprs = line_values(lines)
    if layout.split:
        first_values = [
            F.min_by(expr, "line_no").alias(name) for name, expr in value_exprs.items()
        ]
        return valid_lines.groupBy("park_id", "ts").agg(*first_values)
    is_duplicate = F.expr(
        "ts <=> lag(ts) OVER (PARTITION BY park_id ORDER BY ts, line_no)"
    )
    first_values = valid_lines.withColumn("_repeat", is_duplicate).where("NOT _repeat")
    return first_values.select(
        "park_id", "ts", *[expr.alias(name) for name, expr in value_exprs.items()]
    )


def line_values(lines: DataFrame) -> dict[str, Column]:
    """Return expressions for all columns except ``park_id`` and ``ts``, converting NaN to null."""
    return {
        name: nan_to_null(name) if dtype == "double" else F.col(name)
        for name, dtype in lines.drop("park_id", "ts").dtypes
    }


def line_order(lines: DataFrame) -> Column:
    """Return the tie-breaker for duplicate timestamps. Input without ``line_no`` is assumed to have no duplicates."""
    return F.col("line_no") if "line_no" in lines.columns else F.lit(0)


def with_time_features(readings: DataFrame) -> DataFrame:
    """Add ``hour_ts``, the weather join key, and ``hour_of_day``, a feature of the power-only isolation forest."""
    return readings.withColumns(
        {"hour_ts": hour_start("ts"), "hour_of_day": F.hour("ts")}
    )


def with_row_number(readings: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Add ``row_no``, the 1-based row number of each reading within its park's series."""
    return layout.count_before(readings, "row_no").withColumn(
        "row_no", F.col("row_no") + 1
    )


def with_max_prior_timestamp(readings: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Add ``latest_before``, the maximum timestamp of the park's preceding lines. An older reading arrived late."""
    return layout.max_before(
        readings, "latest_before", F.col("ts"), "line_no", LINE_BUCKET_FNS
    )


def resample_hourly(
    readings: DataFrame, *columns: str, rounded: bool = True
) -> DataFrame:
    """Resample to clock hours, averaging each column's finite values. Missing hours get rows with null means."""
    means = {name: F.avg(finite_or_null(name)) for name in columns}
    hourly = readings.groupBy("park_id", hour_start("ts").alias("start")).agg(
        F.count("*").alias("n_readings"),
        *[
            (round_aggregate(mean) if rounded else mean).alias(name)
            for name, mean in means.items()
        ],
    )
    one_hour = F.expr("INTERVAL 1 HOUR")
    next_start = F.lead("start").over(Window.partitionBy("park_id").orderBy("start"))
    gap_filled = hourly.withColumn(
        "until", F.coalesce(next_start - one_hour, "start")
    ).withColumn("hour_ts", F.explode(F.sequence("start", "until", one_hour)))
    has_readings = F.col("hour_ts") == F.col("start")
    return gap_filled.select(
        "park_id",
        "hour_ts",
        F.when(has_readings, F.col("n_readings")).otherwise(0).alias("n_readings"),
        *[F.when(has_readings, F.col(name)).alias(name) for name in columns],
    )

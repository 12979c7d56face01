"""Streaming jobs that incrementally maintain hourly aggregates.

New readings are merged into the stored hourly counts and sums, so arbitrarily late data updates its hour
without rescanning that hour's other readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.functions.numeric import finite_or_null, round_aggregate
from galesift.functions.times import day_of, hour_start
from galesift.operators.hours import IS_COMPLETE, with_weather_rules
from galesift.operators.relational import union_all
from galesift.session import materialize
from galesift.settings import Settings
from galesift.sources.stores import KeyedTable, SeriesLog
from galesift.sources.tables import (
    POWER_LINES_SCHEMA,
    POWER_SERIES_SCHEMA,
    WIND_LINES_SCHEMA,
)
from galesift.streaming.job import StreamJob

HOUR_KEY = ["park_id", "day", "hour_ts"]
HOUR_KEY_SCHEMA = "park_id BIGINT, day DATE, hour_ts TIMESTAMP_NTZ"
HOURLY_MEANS_SCHEMA = (
    f"{HOUR_KEY_SCHEMA}, n_readings BIGINT, n_values BIGINT, sum_mw DOUBLE, mw DOUBLE"
)
WIND_AND_RULES_SCHEMA = (
    "ws DOUBLE, wd DOUBLE, negative_power BOOLEAN, power_without_wind BOOLEAN"
)


class HourlyPower(StreamJob):
    """Maintains each park's hourly mean power."""

    inputs = {"production": POWER_LINES_SCHEMA}

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.readings = SeriesLog(spark, root, "readings", POWER_SERIES_SCHEMA)
        self.hours = KeyedTable(spark, root, "hours", HOURLY_MEANS_SCHEMA, HOUR_KEY)

    def process(self, batch_id: int, production: DataFrame) -> None:
        increments_df = materialize(
            _merge_partial_aggregates(
                _to_partial_aggregates(self.readings.admit(production, batch_id))
            )
        )
        existing_df = self.hours.current(
            before=batch_id, within=increments_df.select(*HOUR_KEY)
        )
        self.hours.upsert(
            _merge_partial_aggregates(union_all([increments_df, existing_df])), batch_id
        )

    def result(self) -> DataFrame:
        return self.hours.current().drop("day", "sum_mw")


class HourlyWeatherRules(StreamJob):
    """Maintains a table of hours that violate a weather rule.

    Power and weather are merged into one row per park and hour, regardless of arrival order. A violation is
    retracted if later readings resolve it.
    """

    inputs = {"production": POWER_LINES_SCHEMA, "weather": WIND_LINES_SCHEMA}

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, root)
        self.settings = settings
        self.readings = SeriesLog(spark, root, "readings", POWER_SERIES_SCHEMA)
        hours_schema = f"{HOURLY_MEANS_SCHEMA}, {WIND_AND_RULES_SCHEMA}, line_no BIGINT, listed BOOLEAN, was_listed BOOLEAN"
        self.hours = KeyedTable(spark, root, "hours", hours_schema, HOUR_KEY)
        self.breaches = KeyedTable(
            spark,
            root,
            "breaches",
            f"{HOUR_KEY_SCHEMA}, mw DOUBLE, {WIND_AND_RULES_SCHEMA}",
            HOUR_KEY,
        )

    def process(self, batch_id: int, production: DataFrame, weather: DataFrame) -> None:
        power_df = _to_partial_aggregates(self.readings.admit(production, batch_id))
        wind_df = weather.withColumns(
            {"day": day_of("ts"), "hour_ts": hour_start("ts")}
        ).where("ts = hour_ts")
        first_wind_aggs = [
            F.min_by(finite_or_null(name), "line_no").alias(name)
            for name in ("ws", "wd")
        ]
        first_wind_aggs.append(F.min("line_no").alias("line_no"))

        increments_df = materialize(
            _merge_partial_aggregates(union_all([power_df, wind_df]), *first_wind_aggs)
        )
        existing_df = self.hours.current(
            before=batch_id, within=increments_df.select(*HOUR_KEY)
        )
        merged_df = _merge_partial_aggregates(
            union_all([increments_df, existing_df]),
            *first_wind_aggs,
            F.bool_or("listed").alias("was_listed"),
        )
        flagged_df = with_weather_rules(merged_df, self.settings).withColumn(
            "listed", F.expr(f"rule_flag AND {IS_COMPLETE}")
        )
        changes_df = self.hours.upsert(flagged_df, batch_id).where(
            "listed OR was_listed"
        )
        self.breaches.upsert(
            changes_df.withColumn("withdrawn", ~F.col("listed")), batch_id
        )

    def result(self) -> DataFrame:
        return self.breaches.current().drop("day")


def _to_partial_aggregates(readings_df: DataFrame) -> DataFrame:
    """Convert each reading to a partial aggregate (counts and sum) for its hour."""
    return readings_df.withColumns(
        {
            "hour_ts": hour_start("ts"),
            "n_readings": F.lit(1),
            "n_values": finite_or_null("mw").isNotNull().cast("int"),
            "sum_mw": finite_or_null("mw"),
        }
    )


def _merge_partial_aggregates(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    sum_aggs = [
        F.sum(name).alias(name) for name in ("n_readings", "n_values", "sum_mw")
    ]
    return (
        partials_df.groupBy(*HOUR_KEY)
        .agg(*sum_aggs, *extra_aggs)
        .withColumn("mw", round_aggregate(F.try_divide("sum_mw", "n_values")))
    )

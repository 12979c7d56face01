"""Feeds and metadata for a set of parks, used as the input to every detector and report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.operators.layout import PartitionLayout, row_weight
from galesift.operators.relational import union_all
from galesift.operators.series import deduplicate_by_timestamp
from galesift.session import materialize
from galesift.settings import Settings


class Fleet:
    """Feeds, metadata and settings for a set of parks. ``park_id`` may be numeric or a string.

    Args:
        production: production rows with ``park_id, line_no, ts, mw``. Other columns pass through the detectors.
        parks: park metadata, at most one row per park. Detectors require the columns from `resolve_park_metadata`.
        weather: weather rows with ``park_id, line_no, ts, ws, wd``.
        settings: thresholds and model parameters.
        layout: partition layout. Derived from `sizes` if omitted.
        sizes: precomputed `sizes` table, if available.

    A feed without ``line_no`` must be unique by park and timestamp, and must not contain NaN.
    """

    def __init__(
        self,
        production: DataFrame,
        parks: DataFrame | None = None,
        weather: DataFrame | None = None,
        settings: Settings = Settings(),
        layout: PartitionLayout | None = None,
        sizes: DataFrame | None = None,
    ) -> None:
        def create_empty_df(**column_types: str) -> DataFrame:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in column_types.items()
            ]
            return production.limit(0).selectExpr("park_id", *null_exprs)

        _validate_schema(production, "production", ts="timestamp_ntz", mw="double")
        if parks is None:
            parks = create_empty_df(
                capacity_mw="DOUBLE",
                capacity_source="STRING",
                lat="DOUBLE",
                lon="DOUBLE",
            )
        if weather is None:
            weather = create_empty_df(ts="TIMESTAMP_NTZ", ws="DOUBLE", wd="DOUBLE")
        else:
            _validate_schema(
                weather, "weather", ts="timestamp_ntz", ws="double", wd="double"
            )
        self.production = production
        self.parks = parks
        self.weather = weather
        self.settings = settings
        self._given_layout, self._sizes = layout, sizes

    @cached_property
    def readings(self) -> DataFrame:
        """Production rows deduplicated by park and timestamp, keeping the first row received."""
        return deduplicate_by_timestamp(self.production, self.layout)

    @cached_property
    def weather_series(self) -> DataFrame:
        """Weather rows deduplicated by park and timestamp, keeping the first row."""
        return deduplicate_by_timestamp(self.weather, self.layout)

    @property
    def sizes(self) -> DataFrame:
        """Per-park ``size`` (the total `row_weight` of its rows) and ``is_listed`` (whether it is in `park_ids`).

        Computed in one scan of the feeds, then materialized and reused by the sub-fleets in `parts`.
        """
        if self._sizes is None:
            self._measure_power(
                self.production.select(
                    "park_id", row_weight(self.production).alias("size")
                )
            )
        return self._sizes

    @cached_property
    def park_ids(self) -> DataFrame:
        """Ids of the parks that have production rows or metadata."""
        return self.sizes.where("is_listed").select("park_id")

    @cached_property
    def parks_with_readings(self) -> DataFrame:
        """Ids of the parks that have a production row with a non-null timestamp. The same scan populates `sizes`."""
        agg_exprs = [
            F.sum(row_weight(self.production)).alias("size"),
            F.count("ts").alias("n_timed"),
        ]
        park_stats_df = materialize(self.production.groupBy("park_id").agg(*agg_exprs))
        self._measure_power(park_stats_df.drop("n_timed"))
        return park_stats_df.where("n_timed > 0").select("park_id")

    @cached_property
    def registry(self) -> DataFrame:
        """Capacity and coordinates of each park in `park_ids`."""
        defaults = {
            "capacity_mw": self.settings.default_capacity_mw,
            "capacity_source": "DEFAULT",
        }
        return self.park_ids.join(self.parks, "park_id", "left").fillna(defaults)

    def with_capacity(self, df: DataFrame) -> DataFrame:
        """Join ``capacity_mw`` onto each row, using the default for parks without metadata."""
        joined_df = self.layout.attach(df, self.parks.select("park_id", "capacity_mw"))
        return joined_df.fillna({"capacity_mw": self.settings.default_capacity_mw})

    def only(self, df: DataFrame) -> Fleet:
        """Filter the fleet to the parks that appear in ``df``."""
        park_ids = materialize(df.select("park_id").distinct())
        return self._filtered(
            park_ids,
            PartitionLayout(n_parks=park_ids.count()),
            "left_semi",
            self._given_layout,
        )

    def among(self, per_park_df: DataFrame) -> Fleet:
        """Filter like `only`, but skip the count. ``per_park_df`` must have at most one row per park in this fleet."""
        return self._filtered(
            per_park_df.select("park_id"), self.layout, "left_semi", self.layout
        )

    def where(self, condition: str) -> Fleet:
        """Return a fleet with the same parks and only the production rows that match ``condition``."""
        return Fleet(
            self.production.where(condition),
            self.parks,
            self.weather,
            self.settings,
            self._given_layout,
        )

    def with_production(self, production: DataFrame) -> Fleet:
        """Return a fleet whose production feed has different columns or fewer rows, without recomputing park sizes."""
        sizes = self._sizes if self._given_layout else self.sizes
        return Fleet(
            production,
            self.parks,
            self.weather,
            self.settings,
            self._given_layout,
            sizes,
        )

    def measure_by(self, partial_sizes_df: DataFrame) -> None:
        """Populate `sizes` by aggregating partial sizes (same schema) from a job's own scan of the feeds."""
        if self._sizes is None:
            combined_df = union_all(
                [
                    partial_sizes_df,
                    self.parks.selectExpr("park_id", "0 AS size", "true AS is_listed"),
                ]
            )
            totals_df = combined_df.groupBy("park_id").agg(
                F.sum("size").alias("size"), F.max("is_listed").alias("is_listed")
            )
            self._sizes = materialize(totals_df)

    def by_part(self, job: Callable[[Fleet], DataFrame]) -> DataFrame:
        """Run ``job`` on each sub-fleet in `parts` and union the results. The job must process parks independently."""
        return union_all(job(part) for part in self.parts)

    @cached_property
    def layout(self) -> PartitionLayout:
        """A partition layout that is safe for every park in the fleet."""
        if self._given_layout:
            return self._given_layout
        size_stats_df = self.sizes.selectExpr(
            "count(*)", "nvl(sum(size), 0)", "nvl(max(size), 0)"
        )
        n_parks, total_size, max_size = size_stats_df.collect()[0]
        return PartitionLayout.sized(
            self.production.sparkSession,
            n_parks,
            total_size,
            max_size,
            self.settings.max_task_rows,
        )

    @cached_property
    def parts(self) -> tuple[Fleet, ...]:
        """Sub-fleets for the parks that fit in one task and for any oversized parks that must be split.

        Processing them separately limits the extra passes needed for splitting to the oversized parks.
        """
        base_layout = self.layout
        if self._given_layout:
            return (self,)
        if not base_layout.split:
            return (
                Fleet(
                    self.production,
                    self.parks,
                    self.weather,
                    self.settings,
                    base_layout,
                    self.sizes,
                ),
            )
        oversized_parks_df = self.sizes.where(
            F.col("size") > base_layout.task_rows
        ).select("park_id")
        split_layout = base_layout.for_long_parks(oversized_parks_df.count())
        return (
            self._filtered(
                oversized_parks_df,
                split_layout,
                "left_anti",
                replace(base_layout, split=False),
            ),
            self._filtered(oversized_parks_df, split_layout, "left_semi", split_layout),
        )

    def _measure_power(self, production_sizes_df: DataFrame) -> None:
        """Call `measure_by` with the given production sizes (``park_id, size``) plus the weather row counts."""
        weather_sizes_df = self.weather.selectExpr(
            "park_id", "1 AS size", "false AS is_listed"
        )
        self.measure_by(
            union_all(
                [
                    production_sizes_df.withColumn("is_listed", F.lit(True)),
                    weather_sizes_df,
                ]
            )
        )

    def _filtered(
        self,
        park_ids: DataFrame,
        join_layout: PartitionLayout,
        how: str,
        layout: PartitionLayout | None,
    ) -> Fleet:
        filtered_dfs = (
            join_layout.attach(df, park_ids, how)
            for df in (self.production, self.parks, self.weather)
        )
        sizes = (
            None
            if self._sizes is None
            else join_layout.attach(self._sizes, park_ids, how)
        )
        return Fleet(*filtered_dfs, self.settings, layout, sizes)


def parkwise(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job whose first argument is a fleet so that it runs through `Fleet.by_part`."""

    @wraps(job)
    def wrapper(fleet: Fleet, *args, **kwargs) -> DataFrame:
        return fleet.by_part(lambda part: job(part, *args, **kwargs))

    return wrapper


def _validate_schema(df: DataFrame, table_name: str, **expected_types: str) -> None:
    actual_types = dict(df.dtypes)
    for name, dtype in expected_types.items():
        if actual_types.get(name) != dtype:
            raise ValueError(
                f"{table_name} needs a column {name} of type {dtype}, but has {actual_types.get(name, 'none')}"
            )

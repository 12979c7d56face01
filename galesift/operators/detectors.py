"""The three detectors, and the fleet run that chooses among them.

Each works in two stages. The macro stage flags readings by physical rules and, in two of the detectors,
an Isolation Forest. The micro stage compares the remaining readings with their neighbours. No reading
is removed or changed.

Further columns of the power lines pass through unchanged, whatever their names. One that is named like a
column of the result gets the suffix ``_p``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.fleet import Fleet, parkwise
from galesift.functions import rules
from galesift.functions.numeric import is_finite
from galesift.functions.times import hour_start
from galesift.operators import forest
from galesift.operators.hours import (
    HOUR_KEY,
    check_hours,
    checked_hours,
    hand_down,
    stored_hours,
)
from galesift.operators.micro import FLAGS, micro_checks
from galesift.operators.relational import quoted, union_all
from galesift.operators.routing import route_hours
from galesift.session import materialize

MACRO_FLAGS = ("forest_flag", "is_macro_outlier")
LINE_COLUMNS = ("park_id", "line_no", "ts", "mw")
CLASH_SUFFIX = "_p"


class Cleaned(NamedTuple):
    """The flagged readings of the processed parks, and a ``status`` for every park."""

    flagged: DataFrame
    status: DataFrame


def _passing_columns(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Carry the further columns of a fleet's power lines through a job in one struct, where no name can clash."""

    @wraps(job)
    def run(fleet: Fleet, *args) -> DataFrame:
        lines = fleet.production
        others = [name for name in lines.columns if name not in LINE_COLUMNS]
        if not others:
            return job(fleet, *args)
        packed = F.struct(
            *[F.col(quoted(name)).alias(f"_{at}") for at, name in enumerate(others)]
        )
        own = [name for name in lines.columns if name in LINE_COLUMNS]
        result = job(
            fleet.with_production(lines.select(*own, packed.alias("_others"))), *args
        )

        added = {name.lower() for name in result.columns} - {"_others"}
        taken = added | {name.lower() for name in others}
        unpacked = []
        for at, name in enumerate(others):
            if name.lower() in added:
                while name.lower() in taken:
                    name += CLASH_SUFFIX
            unpacked.append(F.col(f"_others._{at}").alias(name))
        place = result.columns.index("_others")
        return result.select(
            *result.columns[:place], *unpacked, *result.columns[place + 1 :]
        )

    return run


def clean_fleet(fleet: Fleet) -> Cleaned:
    """Flag each park with the detector that `park_routes` chooses; the routes are the status.

    One scan of the power lines gives hours, routes and the parks' sizes. A second flags the parks that fit a task,
    and a third, if there are any, those that must be split.
    """
    hours = stored_hours(fleet)
    routes = materialize(route_hours(hours, fleet))
    hybrid, isolated = (
        routes.where(f"status = 'OK' AND route = '{route}'").select("park_id")
        for route in ("HYBRID", "ISOLATED")
    )
    hybrid_hours = fleet.layout.attach(hours, hybrid, "left_semi")
    raised = _raised(_judge_hours(check_hours(hybrid_hours, fleet), fleet))
    if len(fleet.parts) > 1:
        raised = materialize(raised)
    return Cleaned(_flag_by_route(fleet, raised, hybrid, isolated), routes)


def clean_hybrid(fleet: Fleet) -> Cleaned:
    """Power and weather: whole hours are judged, and every reading takes the verdict of its hour.

    A park with too few complete hours for a forest has status ERROR_NO_DATA and no flagged rows.
    """

    def clean(part: Fleet) -> Cleaned:
        judged = materialize(weather_scores(part).select(*HOUR_KEY, *MACRO_FLAGS))
        sizes = (
            union_all([judged, part.park_ids])
            .groupBy("park_id")
            .agg(F.count("hour_ts").alias("n_complete_hours"))
        )
        enough = F.col("n_complete_hours") >= part.settings.weather_forest.min_rows
        status = materialize(
            sizes.withColumn("status", F.when(enough, "OK").otherwise("ERROR_NO_DATA"))
        )
        return Cleaned(
            _passing_columns(_flag_by_hours)(
                part.among(status.where(enough)), _raised(judged)
            ),
            status,
        )

    results = [clean(part) for part in fleet.parts]
    return Cleaned(
        union_all(result.flagged for result in results),
        union_all(result.status for result in results),
    )


@parkwise
@_passing_columns
def clean_forest(fleet: Fleet) -> DataFrame:
    """Power only, with a forest that also flags readings that are unusual for their hour of day."""
    return _flag_by_forest(fleet.readings, fleet)


@parkwise
@_passing_columns
def clean_statistical(fleet: Fleet) -> DataFrame:
    """Power only, without a model: negative and over-capacity readings, then the strictest micro checks."""
    return _published(
        _statistical_checks(fleet.readings, fleet), fleet, "ISOLATED_STATISTICAL"
    )


@parkwise
@_passing_columns
def statistical_evidence(fleet: Fleet) -> DataFrame:
    """The readings with the flags of `clean_statistical` and the evidence of `micro_checks`."""
    return _statistical_checks(fleet.readings, fleet)


@parkwise
@_passing_columns
def reading_rules(fleet: Fleet) -> DataFrame:
    """The fleet's readings, `with_reading_rules`."""
    return with_reading_rules(fleet.readings, fleet)


def with_reading_rules(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Add ``capacity_mw``, ``negative_power``, ``over_capacity`` and ``is_macro_outlier``, which is either."""
    negative = rules.negative_power(F.col("mw"), fleet.settings)
    over = rules.over_capacity(F.col("mw"), F.col("capacity_mw"), fleet.settings)
    return fleet.with_capacity(readings).withColumns(
        {
            "negative_power": negative,
            "over_capacity": over,
            "is_macro_outlier": negative | over,
        }
    )


def plausible_readings(fleet: Fleet) -> DataFrame:
    """The ``park_id, ts, mw`` of the readings that break neither rule, those without power included."""
    return (
        reading_rules(fleet).where("NOT is_macro_outlier").select("park_id", "ts", "mw")
    )


def accepted_hours(fleet: Fleet) -> DataFrame:
    """``park_id, hour_ts, mw``: the unrounded hourly mean of the finite readings that `clean_statistical` accepts."""
    accepted = clean_statistical(fleet).where(is_finite("mw") & ~F.col("final_outlier"))
    return accepted.groupBy("park_id", hour_start("ts").alias("hour_ts")).agg(
        F.avg("mw").alias("mw")
    )


@parkwise
@_passing_columns
def power_scores(fleet: Fleet) -> DataFrame:
    """Each reading with its score under the park's forest on power and hour of day."""
    return _score_readings(fleet.readings, fleet)


@parkwise
def weather_scores(fleet: Fleet) -> DataFrame:
    """Each complete hour with its rules, its score under the park's forest on power and wind, and its verdict."""
    return _judge_hours(checked_hours(fleet), fleet)


def with_hour_verdict(scored: DataFrame) -> DataFrame:
    """An hour is bad if it breaks a rule, or is unusual without being a time of high production."""
    return scored.withColumn(
        "is_macro_outlier", F.expr("rule_flag OR (forest_flag AND NOT high_production)")
    )


def _judge_hours(hours: DataFrame, fleet: Fleet) -> DataFrame:
    settings = fleet.settings
    return with_hour_verdict(
        forest.fit_and_flag(
            hours, settings.weather_forest, settings.contamination, fleet.layout
        )
    )


def _raised(judged: DataFrame) -> DataFrame:
    return judged.where("forest_flag OR is_macro_outlier").select(
        *HOUR_KEY, *MACRO_FLAGS
    )


def _score_readings(readings: DataFrame, fleet: Fleet) -> DataFrame:
    features = readings.select(*_own_columns(fleet), F.hour("ts").alias("hour_of_day"))
    return forest.fit_and_flag(
        features,
        fleet.settings.power_forest,
        fleet.settings.contamination,
        fleet.layout,
    )


def _flag_by_forest(readings: DataFrame, fleet: Fleet) -> DataFrame:
    either = F.expr("forest_flag OR is_macro_outlier AS is_macro_outlier")
    ruled = with_reading_rules(_score_readings(readings, fleet), fleet)
    marked = ruled.select(*_own_columns(fleet), "forest_flag", either)
    checked = micro_checks(
        marked, fleet.settings.forest_sigma, fleet.settings, fleet.layout
    )
    return _published(checked, fleet, "ISOLATED_ISO_FOREST", "forest_flag")


def _statistical_checks(readings: DataFrame, fleet: Fleet) -> DataFrame:
    marked = with_reading_rules(readings, fleet).select(
        *_own_columns(fleet), "is_macro_outlier"
    )
    return micro_checks(
        marked, fleet.settings.statistical_sigma, fleet.settings, fleet.layout
    )


def _flag_by_hours(
    fleet: Fleet, raised: DataFrame, parks: DataFrame | None = None
) -> DataFrame:
    marked = hand_down(raised, fleet, parks).select(*_own_columns(fleet), *MACRO_FLAGS)
    checked = micro_checks(
        marked, fleet.settings.hybrid_sigma, fleet.settings, fleet.layout
    )
    return _published(checked, fleet, "HYBRID", "forest_flag")


@parkwise
@_passing_columns
def _flag_by_route(
    fleet: Fleet, raised: DataFrame, hybrid: DataFrame, isolated: DataFrame
) -> DataFrame:
    """Both routes from one scan: they share the shuffle of the lines or, if parks are split, their stored readings."""
    if fleet.layout.split:
        fleet = fleet.with_production(materialize(fleet.readings.drop("line_no")))
    # No hour of an isolated park is raised. Asking keeps the verdicts in this shuffle, so that it is the same one.
    readings = hand_down(raised, fleet, isolated).where(
        "NOT (forest_flag OR is_macro_outlier)"
    )
    if fleet.settings.isolated_method == "ISO_FOREST":
        by_power = _flag_by_forest(readings, fleet)
    else:
        checked = _statistical_checks(readings, fleet).withColumn(
            "forest_flag", F.lit(False)
        )
        by_power = _published(checked, fleet, "ISOLATED_STATISTICAL", "forest_flag")
    return union_all([_flag_by_hours(fleet, raised, hybrid), by_power])


def _own_columns(fleet: Fleet) -> list[str]:
    return [name for name in fleet.production.columns if name != "line_no"]


def _published(checked: DataFrame, fleet: Fleet, mode: str, *extra: str) -> DataFrame:
    return checked.select(
        *_own_columns(fleet), F.lit(mode).alias("mode"), *extra, *FLAGS
    )

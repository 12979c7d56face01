"""Test that the audits detect injected faults."""

import re
from datetime import datetime

import numpy as np
import pytest

from galesift import Fleet, Settings
from galesift.operators.detectors import clean_statistical
from galesift.plans.repair import compute_repaired_hours
from galesift.reports import audits, neighbours
from galesift.sources.tables import Tables
from tests.support import (
    broadcast_join_keys,
    make_capacities_df,
    column,
    physical_plan,
    make_production_df,
    table,
    make_wind_df,
)


def test_clock_offsets_detects_meter_on_local_time(spark):
    speeds = np.random.default_rng(0).random(100) * 10
    production_df = make_production_df(
        spark, {1: speeds, 2: np.roll(speeds, 2), 3: [1] * 100}, minutes=60
    )
    offsets_df = audits.clock_offsets(
        Fleet(production_df, weather=make_wind_df(spark, speeds, (1, 2, 3)))
    )
    actual_df = offsets_df.select("park_id", "offset_hours", "correlation", "is_offset")
    assert sorted(actual_df.collect()) == [(1, 0, 1.0, False), (2, 2, 1.0, True)]


def test_clock_offsets_cross_midnight_in_both_directions(spark):
    speeds = np.random.default_rng(0).random(100) * 10
    production_df = make_production_df(
        spark, {shift: np.roll(speeds, shift) for shift in (-12, 12)}, minutes=60
    )
    offsets_df = audits.clock_offsets(
        Fleet(production_df, weather=make_wind_df(spark, speeds, (-12, 12)))
    )
    actual_df = offsets_df.select("park_id", "offset_hours", "n_hours", "correlation")
    assert sorted(actual_df.collect()) == [(-12, -12, 88, 1.0), (12, 12, 88, 1.0)]


def test_clock_offsets_does_not_broadcast_hourly_tables(spark, odd_dir):
    assert broadcast_join_keys(
        audits.clock_offsets(Tables(spark, odd_dir).fleet(weather=True))
    ) == {"park_id"}


def test_frozen_plateaus_distinguishes_rated_power_from_stuck_meter(spark):
    plateaus_df = audits.frozen_plateaus(
        Fleet(make_production_df(spark, {1: [10] * 65 + [4] * 61}))
    )
    assert plateaus_df.orderBy("start_ts").select(
        "n_flagged", "at_rated_power"
    ).collect() == [(6, True), (2, False)]


def test_minimum_detectable_jump_matches_detector_threshold(spark):
    parks_df = make_capacities_df(spark, {1: 10, 2: 10})
    sensitivity_df = audits.band_sensitivity(
        Fleet(make_production_df(spark, {1: [0] * 60}), parks_df)
    )
    assert column(sensitivity_df, "n_blind", "sigma") == [0, 1, 1]
    min_jumps = column(sensitivity_df, "least_jump_mw", "sigma")
    assert min_jumps == pytest.approx([9.9, 16.8, 22.2], abs=0.05)

    spike_series = {
        park_id: [0] * 30 + [min_jumps[0] + delta] + [0] * 29
        for park_id, delta in ((1, -0.001), (2, 0.001))
    }
    assert column(
        clean_statistical(
            Fleet(make_production_df(spark, spike_series), parks_df)
        ).where("final_outlier"),
        "park_id",
    ) == [2]


def test_standstill_losses_count_only_idle_hours_with_sufficient_wind(spark):
    production_df = make_production_df(spark, {1: [8, 8, 6, 0, 0.2, 0, 0]}, minutes=60)
    losses_df = audits.standstill_losses(
        Fleet(production_df, weather=make_wind_df(spark, [11] * 5 + [2] * 2, [1]))
    )
    assert losses_df.drop("park_id", "month_start").collect() == [(5, 2, 16.0)]


def test_standstill_losses_ignore_sentinels_and_single_hour_baselines(spark):
    mw_by_park = {
        1: [9999] + [0] * 5,
        2: [9999] * 3 + [0] * 3,
        3: [9] + [0] * 5,
        4: [9999, 9, 9, 11, 0, 0],
    }
    fleet = Fleet(
        make_production_df(spark, mw_by_park, minutes=60),
        weather=make_wind_df(spark, [3.7] * 6, mw_by_park),
    )
    assert audits.standstill_losses(fleet).drop("month_start").collect() == [
        (4, 5, 2, 18.0)
    ]


@pytest.mark.parametrize("n_sites", [4, 400])
def test_nearest_parks_match_brute_force_search(spark, n_sites):
    rng = np.random.default_rng(0)
    distant = [[-80, 170], [5000, -3000], [0, 0]]
    colocated = np.full((40, 2), 51.0)
    tied = rng.integers(-4, 4, (150, 2)) / 2
    dense = rng.normal(51, 1e-4, (100, 2))
    coords = np.concatenate(
        [distant, colocated, tied, dense, rng.normal(45, 9, (107, 2))]
    )[:n_sites]
    distances = np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2)).round(
        9
    ) - np.eye(n_sites)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, 1:11]
    rows = [(park_id, *map(float, point)) for park_id, point in enumerate(coords)]
    sites_df = table(spark, rows, "park_id INT, lat DOUBLE, lon DOUBLE")
    expected = [
        (park_id, neighbour_id)
        for park_id, neighbour_ids in enumerate(nearest)
        for neighbour_id in sorted(neighbour_ids)
    ]
    assert sorted(neighbours.find_nearest_parks(sites_df, 10).collect()) == expected


def test_idle_park_with_producing_neighbours_is_flagged_low(spark):
    production_df = make_production_df(
        spark, {1: [0, 9, 5], 2: [5, 5, 5], 3: [6, 5], 4: [7, 5], 5: [8]}, minutes=60
    )
    parks_df = spark.range(1, 6).selectExpr(
        "id AS park_id", "10D AS capacity_mw", "double(id) AS lat", "0D AS lon"
    )
    comparison_df = (
        neighbours.compare_load_with_neighbours(Fleet(production_df, parks_df))
        .where("park_id = 1")
        .orderBy("hour_ts")
    )
    expected = [
        (4, pytest.approx(0.65), "LOW"),
        (3, 0.5, "HIGH"),
        (1, None, "UNCHECKED"),
    ]
    assert [row[3:] for row in comparison_df.collect()] == expected


def test_loads_are_shuffled_by_hour_once_before_fan_out(spark):
    production_df = make_production_df(spark, {1: [5, 6]}, minutes=60)
    parks_df = spark.range(1, 3).selectExpr(
        "id AS park_id", "10D AS capacity_mw", "double(id) AS lat", "0D AS lon"
    )
    comparison_df = neighbours.compare_load_with_neighbours(
        Fleet(production_df, parks_df)
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        re.sub(r"#\d+L?", "", physical_plan(comparison_df)),
    )
    assert (
        [keys for keys in shuffle_keys if "hour_ts" in keys]
        == shuffle_keys[:1]
        == ["hour_ts"]
    )
    assert sorted(row[2:] for row in comparison_df.collect()) == [
        (0.5, 0, None, "UNCHECKED"),
        (0.6, 0, None, "UNCHECKED"),
    ]


@pytest.mark.parametrize("max_task_rows", [20, 1000])
def test_neighbour_comparison_handles_nulls_and_duplicate_parks(spark, max_task_rows):
    production_df = make_production_df(
        spark,
        {1: [1, 2], 2: [5, None], 3: [9], 4: [None], 5: [7], None: [7]},
        minutes=60,
    )
    park_rows = [(park_id, 10.0, 0.0, 0.0) for park_id in (1, 2, 3, 3, 4, None)] + [
        (5, 10.0, None, 0.0)
    ]
    parks_df = table(
        spark, park_rows, "park_id BIGINT, capacity_mw DOUBLE, lat DOUBLE, lon DOUBLE"
    )
    fleet = Fleet(
        production_df.union(production_df),
        parks_df,
        settings=Settings(max_task_rows=max_task_rows),
    )
    comparison_df = neighbours.compare_load_with_neighbours(fleet)
    assert ("hashpartitioning(hour_ts" in physical_plan(comparison_df)) == (
        max_task_rows >= 4 * 11
    )
    expected = [
        (1, 0.1, 5, 0.9, "LOW"),
        (1, 0.2, 0, None, "UNCHECKED"),
        (2, 0.5, 5, 0.9, "LOW"),
    ]
    assert sorted(comparison_df.drop("hour_ts").collect()) == [
        *expected,
        (3, 0.9, 4, pytest.approx(0.3), "HIGH"),
    ]


def test_repair_uses_highest_priority_source_per_hour(spark):
    meter_df = make_production_df(
        spark,
        {1: [2, 2, 2, 4, 4, -999, 9999, None, None, 9, None, None, None, None, 1]},
        minutes=60,
    )
    wind_df = make_wind_df(spark, [6] * 9 + [20] + [6.2, 6.2, 6.2, 20, 20], [1])
    scada_df = make_production_df(
        spark, {1: [7, None, None, None, None, 5, -5]}, minutes=60
    )
    repaired_df = compute_repaired_hours(
        Fleet(meter_df, weather=wind_df), Fleet(scada_df, weather=wind_df)
    ).orderBy("hour_ts")
    assert repaired_df.select("mw", "source").collect()[4:] == [
        (4, "METER"),
        (5, "SCADA"),
        *[(mw, "INTERPOLATED") for mw in (6, 7, 8)],
        (9, "METER"),
        *[(2, "CURVE")] * 3,
        (None, "NONE"),
        (1, "METER"),
    ]


def test_interpolation_ignores_session_time_zone_dst_gap(spark):
    rows = [(1, datetime(2023, 3, 12, hour), float(hour)) for hour in (1, 4)]
    fleet = Fleet(table(spark, rows, "park_id BIGINT, ts TIMESTAMP_NTZ, mw DOUBLE"))
    assert column(compute_repaired_hours(fleet, fleet), "mw", "hour_ts") == [1, 2, 3, 4]


def test_repair_does_not_broadcast_hourly_or_wind_bin_tables(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    assert broadcast_join_keys(
        compute_repaired_hours(tables.fleet(weather=True), tables.second_meters())
    ) == {"park_id"}

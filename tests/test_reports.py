"""Tests for reports, covering hand-computed cases, approximate aggregates, sampling and predictions."""

import re
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from galesift import Fleet
from galesift.operators.detectors import clean_statistical
from galesift.operators.layout import PartitionLayout
from galesift.queries import detection_sql, models, reporting
from galesift.reports import curves, feeds, flags, tuning
from galesift.sources.tables import POWER_SERIES_SCHEMA, Tables
from tests import made_up
from tests.support import (
    START,
    assert_same_rows,
    column,
    to_sorted_pandas,
    physical_plan,
    make_production_df,
    run_sql,
    table,
    make_timestamps,
)


def assert_close_in_rank(percentiles, readings):
    power_by_park = readings[np.isfinite(readings.mw)].groupby("park_id").mw
    assert len(percentiles) == 7 * len(power_by_park)
    for park_id, percentile, n_values, mw in percentiles.itertuples(index=False):
        values = power_by_park.get_group(park_id)
        assert n_values == len(values) and mw in values.to_numpy()
        assert (values < mw).sum() <= (percentile / 100 + 0.005) * n_values + 1
        assert (values <= mw).sum() >= (percentile / 100 - 0.005) * n_values - 1


def make_large_feed(spark):
    return spark.range(400_000).selectExpr(
        "id % 3 AS park_id",
        "TIMESTAMP_NTZ'2023-01-07' + make_dt_interval(0, 0, 0, id / 2) AS ts",
        "pow(hash(id) / 1e9, 3) AS mw",
    )


def test_percentiles_are_within_rank_tolerance_on_edge_cases(spark, odd_dir):
    readings = to_sorted_pandas(run_sql(detection_sql.READINGS, odd_dir))
    assert_close_in_rank(
        to_sorted_pandas(reporting.approx_power_quantiles(spark, odd_dir)), readings
    )


def test_percentiles_are_within_rank_tolerance_on_large_input(spark):
    assert_close_in_rank(
        to_sorted_pandas(feeds.power_percentiles(Fleet(make_large_feed(spark)))),
        to_sorted_pandas(make_large_feed(spark)),
    )


def test_coverage_on_small_input_is_exact(spark, odd_dir):
    exact_sql = """
    SELECT period_kind, if(period_kind = 'DAY', ts::DATE, date_trunc('week', ts)::DATE + 6) AS period_end,
           count(*) AS n_rows, count(DISTINCT park_id) AS approx_parks,
           count(DISTINCT (park_id, date_trunc('hour', ts))) AS approx_park_hours,
           count(DISTINCT (park_id, ts)) AS approx_readings
    FROM production, unnest(['DAY', 'WEEK']) kinds(period_kind) WHERE ts IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        reporting.approx_fleet_coverage(spark, odd_dir), run_sql(exact_sql, odd_dir)
    )


def test_coverage_on_large_input_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    feed = make_large_feed(spark)
    baseline = to_sorted_pandas(feeds.estimate_coverage(feed))
    with_duplicates = to_sorted_pandas(
        feeds.estimate_coverage(feed.union(feed).repartition(5))
    )
    assert list(baseline[baseline.period_kind == "WEEK"].period_end) == [
        date(2023, 1, 8),
        date(2023, 1, 15),
    ]
    assert np.allclose(baseline.approx_readings, baseline.n_rows, rtol=0.03)
    pd.testing.assert_frame_equal(
        with_duplicates, baseline.assign(n_rows=2 * baseline.n_rows)
    )


def test_sample_draws_from_every_stratum_without_bias(spark, odd_dir):
    flagged = to_sorted_pandas(run_sql(detection_sql.STATISTICAL_FLAGS, odd_dir))
    conditions = [flagged.is_macro_outlier, flagged.is_micro_outlier]
    flagged["stratum"] = np.select(conditions, ["MACRO", "MICRO"], "UNFLAGGED")
    strata = flagged.groupby(["park_id", "stratum"]).ts
    flagged = flagged.assign(
        n_stratum=strata.transform("size"), position=strata.rank() - 0.5
    )

    sample = to_sorted_pandas(reporting.flag_review_sample(spark, odd_dir))
    matched = sample.merge(flagged, validate="one_to_one")
    assert len(matched) == len(sample)
    assert (
        matched.groupby(["park_id", "stratum"])
        .size()
        .equals(strata.size().clip(upper=20))
    )
    assert list(matched.draw_no) == list(
        matched.groupby(["park_id", "stratum"]).ts.rank()
    )
    assert (
        abs((matched.position / matched.n_stratum).mean() - 0.5)
        < 1 / len(matched) ** 0.5
    )


def test_sample_ignores_row_order(spark):
    flagged = make_large_feed(spark).selectExpr(
        "*", "mw > 5 AS is_macro_outlier", "mw < -5 AS is_micro_outlier"
    )
    assert_same_rows(
        flags.sample_for_review(flagged),
        flags.sample_for_review(flagged.repartition(7)),
    )


def test_power_model_outperforms_binned_medians_on_held_out_hours(spark, odd_dir):
    hours = to_sorted_pandas(
        run_sql(detection_sql.HOURLY_WEATHER_RULES, odd_dir)
    ).query("~negative_power & ~power_without_wind")
    predictions = to_sorted_pandas(models.expected_power_model(spark, odd_dir))
    assert set(predictions.park_id) == {made_up.HYBRID, made_up.OLD}
    for park_id, holdout in predictions.groupby("park_id"):
        park = hours[hours.park_id == park_id]
        train = park.iloc[: 4 * len(park) // 5]
        assert list(holdout.hour_ts) == list(park.hour_ts.iloc[len(train) :])
        medians = train.mw.groupby(np.floor(train.ws)).median()
        baseline = np.floor(holdout.ws).map(medians).fillna(train.mw.median())
        assert list(holdout.residual_mw) == list(holdout.mw - holdout.expected_mw)
        assert holdout.residual_mw.abs().mean() < (holdout.mw - baseline).abs().mean()


def test_held_out_power_does_not_leak_into_training(spark, odd_dir):
    fleet = Tables(spark, odd_dir).feed(weather=True)
    is_held_out = (F.col("park_id") == made_up.HYBRID) & F.expr(
        "ts >= TIMESTAMP_NTZ'2023-03-14 12:00:00' AND mw > 1"
    )
    perturbed_production = fleet.production.withColumn(
        "mw", F.when(is_held_out, F.col("mw") * 3).otherwise(F.col("mw"))
    )
    baseline, perturbed = (
        to_sorted_pandas(curves.held_out_expectations(f))
        for f in (fleet, Fleet(perturbed_production, weather=fleet.weather))
    )
    assert not baseline.mw.equals(perturbed.mw) and baseline.expected_mw.equals(
        perturbed.expected_mw
    )


def test_ranking_of_many_parks_matches_global_sort(spark):
    flagged = spark.range(300_000).selectExpr(
        "int(sqrt(id)) AS park_id", "hash(id) % 3 = 0 AS final_outlier"
    )
    ranking = to_sorted_pandas(flags.rank_by_outlier_rate(flagged))
    outlier_rates = ranking.outlier_count / ranking.n_readings
    assert list(ranking.fleet_rank) == list(
        outlier_rates.rank(method="min", ascending=False)
    )


def test_episodes_end_at_unflagged_reading_even_with_null_power(spark):
    fleet = Fleet(make_production_df(spark, {1: [-1, 99, 5, -2, None, 50, 60, -3]}))
    timestamps = make_timestamps(8)
    assert sorted(
        flags.find_outlier_episodes(clean_statistical(fleet), fleet.layout).collect()
    ) == [
        (1, timestamps[0], timestamps[1], 2, 0, -1, 99),
        (1, timestamps[3], timestamps[3], 1, 0, -2, -2),
        (1, timestamps[5], timestamps[7], 3, 0, -3, 60),
    ]


def test_daily_energy_sums_hourly_means(spark):
    fleet = Fleet(
        make_production_df(
            spark, {1: [2, 4, 5, 95, -8, None] + [None] * 42 + [-6]}, minutes=30
        )
    )
    assert sorted(
        flags.compute_daily_energy(clean_statistical(fleet), fleet).collect()
    ) == [
        (1, date(2023, 1, 2), 3 + 50 - 8, 3 + 5, 3, 2, 0.4),
        (1, date(2023, 1, 3), -6, None, 1, 0, None),
    ]


def test_worst_week_chart_spans_sunday_to_sunday_midnight_inclusive(spark):
    chart_start = datetime(2023, 1, 1)
    chart_end = datetime(2023, 1, 8)
    epsilon = timedelta(microseconds=1)
    values = {
        chart_start - epsilon: 1.0,
        chart_start: -1.0,
        START: 1.0,
        chart_end: -1.0,
        chart_end + epsilon: -1.0,
    }
    fleet = Fleet(
        table(spark, [(1, *reading) for reading in values.items()], POWER_SERIES_SCHEMA)
    )
    series_by_ts = {chart_start: "MACRO", START: "RAW", chart_end: "MACRO"}
    expected = [
        (1, ts, chart_end.date(), 2, values[ts], series)
        for ts, series in series_by_ts.items()
    ]
    assert (
        sorted(
            flags.build_worst_week_chart_data(
                clean_statistical(fleet), fleet.layout
            ).collect()
        )
        == expected
    )


def test_power_curve_fits_extreme_wind_speeds(spark):
    hours = table(
        spark,
        [(1, 30.0, 8.0), (1, 40.0, 0.0), (1, 1e12, 2.0)],
        "park_id INT, ws DOUBLE, mw DOUBLE",
    )
    predictions = curves.with_expected_power(
        hours, curves.fit_curves(hours, PartitionLayout(split=False))
    )
    assert column(predictions, "expected_mw", "ws") == [8, 0, 2]


def test_gap_detection_uses_most_frequent_interval_and_smallest_on_ties(spark):
    timestamps = [
        START + timedelta(minutes=minute) for minute in (0, 10, 20, 40, 60, 85, 86)
    ]
    fleet = Fleet(
        table(spark, [(1, ts, None) for ts in timestamps], POWER_SERIES_SCHEMA)
    )
    assert sorted(feeds.gaps(fleet).collect()) == [
        (1, timestamps[2], timestamps[3], 1200, 600, 1),
        (1, timestamps[3], timestamps[4], 1200, 600, 1),
        (1, timestamps[4], timestamps[5], 1500, 600, 2),
    ]


def test_agreement_counts_readings_without_extra_scan(spark, odd_dir):
    counts = tuning.agreement(Tables(spark, odd_dir).fleet(weather=True))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[park_id#\w+,line_no#", physical_plan(counts)
            )
        )
        == 3
    )

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from galesift import Fleet, Settings
from galesift.operators import trees
from galesift.operators.detectors import power_scores, weather_scores
from galesift.plans import model_store
from galesift.queries import detection_sql, models
from galesift.queries.deliveries_sql import MERGED_READINGS
from galesift.reports.tuning import seed_stability
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    physical_plan,
    make_production_df,
    run_sql,
    make_wind_df,
)


@pytest.fixture(scope="module")
def hour_scores(spark, odd_dir):
    return to_sorted_pandas(models.forest_power_weather_scores(spark, odd_dir))


@pytest.fixture(scope="module")
def reading_scores(spark, odd_dir):
    return to_sorted_pandas(models.forest_power_hour_scores(spark, odd_dir))


@pytest.fixture(scope="module")
def stored_trees(spark, odd_dir):
    trees_by_park = {}
    for tree in models.forest_model_store(spark, odd_dir).toArrow().to_pylist():
        trees_by_park.setdefault(tree["park_id"], []).append(
            {node["node_no"]: node for node in tree["nodes"]}
        )
    return trees_by_park


def assert_matches_reference_forest(scored, features, tolerance):
    for _, park in scored.groupby("park_id"):
        expected = brute_force.forest_scores(park[features].to_numpy(float), trees=500)
        assert np.abs(park.score - expected).max() < tolerance
        assert abs(np.mean(park.score - expected)) < tolerance / 4
        assert park.threshold.to_numpy() == pytest.approx(
            np.quantile(park.score, 0.96), abs=1e-15
        )
        assert list(park.forest_flag) == list(park.score > park.threshold)
        assert park.forest_flag.sum() <= math.ceil(0.04 * len(park))
        assert park.groupby(features).score.nunique().max() == 1


def test_hour_scores_match_reference_forest(odd_dir, hour_scores):
    sql = f"FROM ({detection_sql.HOURLY_WEATHER_RULES}) QUALIFY count(*) OVER (PARTITION BY park_id) >= 100"
    assert hour_scores.iloc[:, :5].equals(
        to_sorted_pandas(run_sql(sql, odd_dir)).iloc[:, :5]
    )
    assert_matches_reference_forest(hour_scores, ["mw", "ws", "wd"], 0.05)


def test_reading_scores_match_reference_forest(odd_dir, reading_scores):
    sql = f"""SELECT park_id, ts, mw FROM ({detection_sql.READINGS}) WHERE isfinite(mw)
              QUALIFY count(*) OVER (PARTITION BY park_id) > 100"""
    assert reading_scores.iloc[:, :3].equals(to_sorted_pandas(run_sql(sql, odd_dir)))
    assert_matches_reference_forest(reading_scores, ["mw", "hour_of_day"], 0.07)


def test_grid_lookup_matches_tree_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    points = np.array([rng.normal(size=3000).round(2), rng.integers(0, 24, 3000)])
    forest = trees.grow_forest(points[:, :1000], 50, 256, seed=1)
    grid_scores = trees.compute_anomaly_scores(forest, points)
    monkeypatch.setattr(trees, "_CELLS_PER_POINT", 0)
    assert np.array_equal(grid_scores, trees.compute_anomaly_scores(forest, points))


def test_each_tree_samples_from_all_rows():
    samples = trees.draw_samples(
        1_000_000, count=100, sample_rows=256, seed=50
    ).reshape(100, 256)
    assert all(len(set(sample)) == 256 for sample in samples)
    assert (samples.min(axis=1) < 50_000).all() and (
        samples.max(axis=1) > 950_000
    ).all()
    assert len(np.unique(samples)) > 25_000


@pytest.mark.parametrize("n_points", [2, 256, 257, 300, 5000, 10**10])
def test_draw_samples_matches_per_tree_sampling(n_points):
    rng = np.random.default_rng([7, 0])
    expected = [
        rng.choice(n_points, min(256, n_points), replace=False, shuffle=False)
        for _ in range(50)
    ]
    assert np.array_equal(
        trees.draw_samples(n_points, 50, 256, seed=7), np.concatenate(expected)
    )


def test_rank_bitsets_exclude_lower_ranked_points():
    bitsets = trees._build_rank_bitsets(np.array([[3.0, 1.0, 2.0]]))
    assert np.unpackbits(bitsets.view(np.uint8), axis=1, count=3).tolist() == [
        [1, 1, 1],
        [1, 0, 1],
        [1, 0, 0],
        [0, 0, 0],
    ]


@pytest.mark.parametrize("sample_rows", [2, 8, 1000])
def test_traversal_handles_ties_stumps_and_deep_trees(monkeypatch, sample_rows):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 30, (3, 1500)) * (rng.random(1500) < 0.3).astype(float)
    forest = trees.grow_forest(points, 40, sample_rows, seed=1)
    grid_scores = trees.compute_anomaly_scores(forest, points)
    monkeypatch.setattr(trees, "_CELLS_PER_POINT", 0)
    assert np.array_equal(grid_scores, trees.compute_anomaly_scores(forest, points))


def test_two_distinct_values_split_at_root():
    points = np.array([[1.0] * 7 + [np.nextafter(1.0, 2.0)], [3.0] * 8])
    path_lengths = np.array([1 + brute_force.average_path_length(7)] * 7 + [1])
    expected = 2 ** (-path_lengths / brute_force.average_path_length(8))
    assert trees.compute_anomaly_scores(
        trees.grow_forest(points, 20, 256, seed=0), points
    ) == pytest.approx(expected)


def test_power_scores_handle_minimum_size_constant_series_and_injected_outliers(spark):
    noise = list(np.random.default_rng(0).random(300))
    series = {
        1: noise[:100] + [None],
        2: noise[:101],
        3: [2.0] * 300,
        4: noise + [50.0],
    }
    parks = to_sorted_pandas(
        power_scores(Fleet(make_production_df(spark, series, minutes=0.1)))
    ).groupby("park_id")
    assert list(parks.score.count()) == [0, 101, 300, 301]
    assert parks.get_group(3).score.to_numpy() == pytest.approx(0.5)
    assert not parks.get_group(3).forest_flag.any()
    assert parks.get_group(4).nlargest(1, "score").mw.item() == 50.0


def test_scores_are_independent_of_row_order_other_parks_and_partitioning(spark):
    # Use few enough trees that most rows are never sampled.
    settings = Settings(
        power_forest=replace(Settings().power_forest, trees=5, sample_rows=64)
    )
    production = make_production_df(
        spark, {park: np.random.default_rng(park).random(4000) for park in (1, 2)}
    )
    single_park_fleet = Fleet(
        production.where("park_id = 1").orderBy(F.desc("mw")),
        settings=replace(settings, max_task_rows=700),
    )
    expected = power_scores(Fleet(production, settings=settings)).where("park_id = 1")
    assert_same_rows(power_scores(single_park_fleet), expected, tolerance=0)


def test_stored_trees_are_well_formed_and_reproduce_scores(stored_trees, hour_scores):
    assert set(stored_trees) == set(hour_scores.park_id)
    for park_id, park in hour_scores.groupby("park_id"):
        assert len(stored_trees[park_id]) == 200
        min_values, max_values = park.min(), park.max()
        for nodes in stored_trees[park_id]:
            assert list(nodes) == sorted(nodes) and nodes[1]["n_rows"] == min(
                256, len(park)
            )
            assert max(nodes).bit_length() - 1 <= math.ceil(
                math.log2(nodes[1]["n_rows"])
            )
            for node_no, node in nodes.items():
                if node["feature"] is None:
                    assert (
                        node["split_value"] is None
                        and node["n_rows"] > 0
                        and 2 * node_no not in nodes
                    )
                else:
                    assert (
                        node["n_rows"]
                        == nodes[2 * node_no]["n_rows"]
                        + nodes[2 * node_no + 1]["n_rows"]
                    )
                    assert (
                        min_values[node["feature"]]
                        <= node["split_value"]
                        <= max_values[node["feature"]]
                    )
        expected_scores = [
            brute_force.score_with_stored_trees(stored_trees[park_id], hour)
            for hour in park.to_dict("records")
        ]
        assert park.score.to_numpy() == pytest.approx(expected_scores, abs=1e-9)


def test_new_hours_are_classified_with_stored_forest(
    spark, odd_dir, stored_trees, hour_scores
):
    merged_sql, existing_sql = (
        detection_sql.complete_hours_sql(readings, detection_sql.WEATHER)
        for readings in (MERGED_READINGS, detection_sql.READINGS)
    )
    expected = to_sorted_pandas(
        run_sql(
            f"FROM ({merged_sql}) ANTI JOIN ({existing_sql}) USING (park_id, hour_ts)",
            odd_dir,
        )
    )
    classified = to_sorted_pandas(models.forest_score_new_hours(spark, odd_dir))
    assert set(classified.park_id) == {made_up.HYBRID} and classified.iloc[
        :, :5
    ].equals(expected)

    expected_scores = [
        brute_force.score_with_stored_trees(stored_trees[made_up.HYBRID], hour)
        for hour in classified.to_dict("records")
    ]
    assert classified.score.to_numpy() == pytest.approx(expected_scores, abs=1e-9)
    assert set(classified.threshold) == set(
        hour_scores[hour_scores.park_id == made_up.HYBRID].threshold
    )
    expected_flags = classified.eval(
        "mw < -0.1 or (ws < 3.5 and mw > 0.5) or (score > threshold and not mw > 30)"
    )
    assert list(classified.is_macro_outlier) == list(expected_flags)


def test_contamination_sweep_applies_each_threshold_to_same_scores(
    spark, odd_dir, hour_scores
):
    rules = to_sorted_pandas(run_sql(detection_sql.HOURLY_WEATHER_RULES, odd_dir))
    parks = hour_scores.merge(rules, on=["park_id", "hour_ts"]).groupby("park_id")
    sweep = to_sorted_pandas(models.forest_contamination_sweep(spark, odd_dir))
    assert len(sweep) == 4 * len(parks)
    for row in sweep.itertuples(index=False):
        park = parks.get_group(row.park_id)
        threshold = np.quantile(park.score, 1 - row.contamination)
        is_anomaly = park.score > threshold
        violates_rule = park.negative_power | park.power_without_wind
        masks = (
            is_anomaly,
            is_anomaly & park.high_production,
            violates_rule | is_anomaly & ~park.high_production,
        )
        assert row[2:] == pytest.approx(
            (len(park), violates_rule.sum(), threshold, *map(sum, masks))
        )


def test_seed_stability_summarises_five_forests(spark, odd_dir, hour_scores):
    stability = to_sorted_pandas(models.forest_seed_stability(spark, odd_dir))
    assert list(stability.base_flag) == list(hour_scores.forest_flag)
    assert hour_scores.score.between(stability.min_score, stability.max_score).all()
    assert stability.eval(
        "min_score < mean_score < max_score and base_flag <= votes <= 5"
    ).all()
    for park_id, park in stability.groupby("park_id"):
        points = hour_scores.loc[park.index, ["mw", "ws", "wd"]].to_numpy()
        assert (
            np.abs(park.mean_score - brute_force.forest_scores(points, trees=500)).max()
            < 0.03
        )
        assert 0 < park.votes.sum() <= 5 * math.ceil(0.04 * len(park)), park_id


def test_seed_stability_uses_single_pass_and_matches_separate_runs(spark):
    rng = np.random.default_rng(0)
    production = make_production_df(spark, {1: rng.random(150)}, minutes=60)
    wind = make_wind_df(spark, rng.random(150), [1])
    stability_df = seed_stability(Fleet(production, weather=wind), runs=3)
    assert physical_plan(stability_df).count("FlatMapGroupsInArrow") == 1

    seeded_settings = (
        Settings(weather_forest=replace(Settings().weather_forest, seed=seed))
        for seed in (42, 43, 44)
    )
    runs = [
        to_sorted_pandas(
            weather_scores(Fleet(production, weather=wind, settings=settings))
        )
        for settings in seeded_settings
    ]
    stability = to_sorted_pandas(stability_df)
    scores = np.array([run.score for run in runs])
    assert np.array_equal(
        stability[["min_score", "max_score"]].T,
        [scores.min(axis=0), scores.max(axis=0)],
    )
    assert stability.mean_score.to_numpy() == pytest.approx(
        scores.mean(axis=0), abs=1e-15
    )
    assert list(stability.votes) == list(
        sum(run.forest_flag.astype(int) for run in runs)
    )


def test_small_inputs_are_scored_without_lookup_grid(monkeypatch):
    points = np.random.default_rng(0).integers(0, 24, (2, 2000)).astype(float)
    forest = trees.grow_forest(points, 50, 256, seed=1)
    grid_scores = trees.compute_anomaly_scores(forest, points)
    monkeypatch.delattr(trees, "_paint")
    for n_points in (0, 1, 300):
        assert np.array_equal(
            trees.compute_anomaly_scores(forest, points[:, :n_points]),
            grid_scores[:n_points],
        )


def test_only_hours_in_new_delivery_are_merged_and_checked(
    spark, tmp_path, monkeypatch
):
    production = make_production_df(spark, {1: range(300)}, minutes=30)
    wind = make_wind_df(spark, range(150), [1])
    # The 298 MW reading is stored with a null value, so it stays null when it is redelivered.
    stored = production.where("mw <= 296 OR mw = 298").withColumn(
        "mw", F.nullif("mw", F.lit(298.0))
    )
    fleet = Fleet(stored, weather=wind)
    forests = model_store.store_weather_forests(fleet, str(tmp_path))

    original_checked_hours = model_store.checked_hours
    row_counts = []
    monkeypatch.setattr(
        model_store,
        "checked_hours",
        lambda subset: row_counts.append(subset.production.count())
        or original_checked_hours(subset),
    )
    classified = model_store.classify_new_hours(
        fleet, production.where("mw >= 297"), forests
    )
    assert (
        classified.select("mw", "ws").collect() == [(299, 149)] and max(row_counts) == 4
    )

"""Test the detectors against pandas reference implementations that reuse only the isolation forest flags."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from galesift import Fleet, Settings
from galesift.operators.detectors import (
    clean_fleet,
    clean_forest,
    clean_hybrid,
    clean_statistical,
)
from galesift.queries import detection, detection_sql, models, reporting
from galesift.sources.tables import Tables
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    with_read_counter,
    to_sorted_pandas,
    make_production_df,
    run_sql,
    table,
)

COLUMNS = [
    "park_id",
    "ts",
    "mw",
    "forest_flag",
    "is_macro_outlier",
    "is_micro_outlier",
    "final_outlier",
]


@pytest.fixture(scope="module")
def statistical(odd_dir):
    return to_sorted_pandas(run_sql(detection_sql.STATISTICAL_FLAGS, odd_dir))


@pytest.fixture(scope="module")
def forest(spark, odd_dir, statistical):
    scores = to_sorted_pandas(models.forest_power_hour_scores(spark, odd_dir))[
        ["park_id", "ts", "forest_flag"]
    ]
    readings = statistical.merge(scores, how="left").eval(
        "forest_flag = forest_flag == True"
    )
    return brute_force.with_micro_outlier_flags(
        readings.eval("is_macro_outlier = is_macro_outlier or forest_flag"), 4.5
    )


@pytest.fixture(scope="module")
def hybrid(spark, odd_dir, statistical):
    scores = to_sorted_pandas(models.forest_power_weather_scores(spark, odd_dir))[
        ["park_id", "hour_ts", "forest_flag"]
    ]
    hourly_flags = scores.merge(
        to_sorted_pandas(run_sql(detection_sql.HOURLY_WEATHER_RULES, odd_dir))
    )
    hourly_flags = hourly_flags.eval(
        "bad = negative_power or power_without_wind or (forest_flag and not high_production)"
    )
    readings = statistical[statistical.park_id.isin(hourly_flags.park_id)].assign(
        hour_ts=lambda pdf: pdf.ts.dt.floor("h")
    )
    readings = readings.merge(
        hourly_flags[["park_id", "hour_ts", "forest_flag", "bad"]], how="left"
    )
    flagged = readings.assign(
        forest_flag=readings.forest_flag.eq(True),
        is_macro_outlier=readings.bad.eq(True),
    )
    return brute_force.with_micro_outlier_flags(flagged, 5)


@pytest.fixture(scope="module")
def routed(forest, hybrid):
    isolated = forest[~forest.park_id.isin([made_up.HYBRID, made_up.FEW_HOURS])].assign(
        mode="ISOLATED_ISO_FOREST"
    )
    return pd.concat(
        [hybrid[hybrid.park_id == made_up.HYBRID].assign(mode="HYBRID"), isolated],
        ignore_index=True,
    )


def test_isolated_forest_detector(spark, odd_dir, forest):
    assert forest[COLUMNS[3:]].any().all()
    pd.testing.assert_frame_equal(
        to_sorted_pandas(detection.clean_isolated_forest(spark, odd_dir)),
        forest[COLUMNS],
    )


def test_hybrid_detector(spark, odd_dir, hybrid):
    assert hybrid[COLUMNS[3:]].any().all()
    pd.testing.assert_frame_equal(
        to_sorted_pandas(detection.clean_hybrid(spark, odd_dir)), hybrid[COLUMNS]
    )


def test_hourly_flags_match_reading_flags(spark, odd_dir, hybrid):
    hourly_flags = to_sorted_pandas(models.hybrid_hour_verdicts(spark, odd_dir))
    exempt_hours = hourly_flags.query("forest_flag and not is_macro_outlier")
    assert len(exempt_hours) > 0 and exempt_hours.high_production.all()
    reading_flags = hybrid[
        ["park_id", "hour_ts", "forest_flag", "is_macro_outlier"]
    ].drop_duplicates()
    assert len(hourly_flags.merge(reading_flags)) == len(hourly_flags)


def test_hybrid_detector_reports_skipped_parks(spark, odd_dir):
    status = (
        to_sorted_pandas(
            clean_hybrid(Tables(spark, odd_dir).fleet(weather=True)).status
        )
        .set_index("park_id")
        .status
    )
    assert list(status[status == "OK"].index) == [made_up.HYBRID, made_up.OLD]
    assert status[made_up.FEW_HOURS] == status[made_up.SILENT] == "ERROR_NO_DATA"


def test_clean_fleet_routes_each_park_to_its_detector(spark, odd_dir, routed):
    cleaned = to_sorted_pandas(detection.clean_fleet(spark, odd_dir))
    pd.testing.assert_frame_equal(cleaned, routed[cleaned.columns])


def test_isolated_method_is_configurable(spark, odd_dir, statistical):
    fleet = Tables(
        spark, odd_dir, Settings(isolated_method="STATISTICAL", hybrid_year=2022)
    ).fleet(weather=True)
    cleaned = to_sorted_pandas(clean_fleet(fleet).flagged).drop(columns="forest_flag")
    is_isolated = cleaned.park_id != made_up.OLD
    assert set(cleaned[~is_isolated]["mode"]) == {"HYBRID"}
    pd.testing.assert_frame_equal(
        cleaned[is_isolated], statistical[is_isolated][cleaned.columns]
    )


def test_fleet_summary_matches_flags(spark, odd_dir, routed):
    summary = to_sorted_pandas(reporting.fleet_summary(spark, odd_dir)).set_index(
        "park_id"
    )
    assert set(summary.index) == set(routed.park_id)
    assert list(summary.park_name[[made_up.HYBRID, made_up.FAST]]) == [" Höhe ", None]
    for park_id, readings in routed.groupby("park_id"):
        expected = brute_force.summary(readings)
        expected |= {
            "n_macro": readings.is_macro_outlier.sum(),
            "n_micro": readings.is_micro_outlier.sum(),
        }
        assert summary.loc[park_id, list(expected)].to_dict() == expected


def test_agreement_counts_match_all_three_detectors(
    spark, odd_dir, hybrid, forest, statistical
):
    agreement = to_sorted_pandas(models.detector_agreement(spark, odd_dir))
    assert list(agreement.park_id) == [made_up.HYBRID, made_up.OLD]
    for park_id, *counts in agreement.itertuples(index=False):
        a, b, c = (
            pdf[pdf.park_id == park_id].final_outlier.to_numpy()
            for pdf in (hybrid, forest, statistical)
        )
        assert counts == [
            len(a),
            *map(sum, (a, b, c, a & b, a & c, b & c, a & b & c, a | b | c)),
        ]


def test_columns_of_any_type_pass_through(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    extra_exprs = [
        "map('at', ts) AS tags",
        "named_struct('id', park_id) AS meter",
        "-1 AS ws",
        "1.50BD AS price",
    ]
    production_df = tables.production.drop("turbines_on", "remark").selectExpr(
        "*", *extra_exprs
    )
    flagged_df = clean_fleet(
        Fleet(production_df, tables.parks, tables.weather, Settings(max_task_rows=900))
    ).flagged
    passthrough_df = flagged_df.select("park_id", "ts", "tags", "meter", "ws", "price")
    assert_same_rows(
        passthrough_df, flagged_df.selectExpr("park_id", "ts", *extra_exprs)
    )


def test_rejects_invalid_column_type(spark):
    production_df = make_production_df(spark, {1: [1.0]})
    with pytest.raises(ValueError, match="timestamp_ntz"):
        Fleet(production_df.withColumn("ts", production_df.ts.cast("timestamp")))


@pytest.mark.parametrize(
    "detector",
    [clean_statistical, clean_forest, lambda fleet: clean_fleet(fleet).flagged],
)
def test_columns_of_any_name_pass_through(spark, detector):
    extra_cols = [
        "mode",
        "mode_p",
        "Final_Outlier",
        "Block",
        "score",
        "verdict",
        "_others",
        "is_hybrid",
        "a.`b` [%]",
    ]
    production_df = make_production_df(spark, {1: [1.0, -1.0]}).withColumns(
        {name: F.lit(name) for name in extra_cols}
    )
    flagged_df = detector(Fleet(production_df))
    assert flagged_df.columns[3:13] == [
        "mode_p_p",
        "mode_p",
        "Final_Outlier_p",
        *extra_cols[3:],
        "mode",
    ]
    assert [
        (*row[3:12], row.final_outlier) for row in sorted(flagged_df.collect())
    ] == [(*extra_cols, False), (*extra_cols, True)]


def test_column_name_collisions_do_not_affect_flags(spark, odd_dir):
    cleaned_df = detection.clean_extra_columns(spark, odd_dir).cache()
    baseline_df = clean_fleet(Tables(spark, odd_dir).second_meters()).flagged
    assert_same_rows(cleaned_df.select(baseline_df.columns), baseline_df, tolerance=0)
    source_sql = f"FROM ({detection_sql.deduplicate_lines_sql('scada_feed', 'mw')}) WHERE park_id != {made_up.FEW_HOURS}"
    passthrough_exprs = (
        "park_id",
        "ts",
        "ws",
        "ws IS NULL AS no_ws",
        "block",
        "isnan(score) AS no_score",
        "threshold",
    )
    expected = run_sql(
        f"SELECT {', '.join(passthrough_exprs)}, mode AS mode_p {source_sql}", odd_dir
    )
    assert_same_rows(cleaned_df.selectExpr(*passthrough_exprs, "mode_p"), expected)


@pytest.mark.parametrize(
    "max_task_rows, n_scans", [(10**6, 2), (500, 3)], ids=["whole", "split"]
)
def test_clean_fleet_scans_production_twice_plus_once_for_split_parks(
    spark, odd_dir, max_task_rows, n_scans
):
    tables = Tables(spark, odd_dir)
    production_df, read_counter = with_read_counter(tables.production)
    for result_df in clean_fleet(
        Fleet(
            production_df,
            tables.parks,
            tables.weather,
            Settings(max_task_rows=max_task_rows),
        )
    ):
        result_df.collect()
    assert read_counter.value == n_scans * tables.production.count()

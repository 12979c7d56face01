"""Tests that jobs with persisted tables are idempotent and can resume after an interruption."""

import struct

import pytest
from pyspark.sql import functions as F

from galesift import Fleet, Settings
from galesift.operators.detectors import clean_statistical
from galesift.operators.layout import TASKS_PER_CORE
from galesift.plans import deliveries
from galesift.plans.deliveries import CleanedStore, ReadingStore
from galesift.plans.fleet_run import ResumableRun, run_fleet
from galesift.queries import deliveries_sql, detection_sql
from galesift.session import materialize
from galesift.sources import paths
from galesift.sources.stores import (
    LISTING_PARALLELISM_KEY,
    KeyedTable,
    ParkTable,
    SeriesLog,
)
from galesift.sources.tables import POWER_SERIES_SCHEMA, PRODUCTION_SCHEMA, Tables
from tests import made_up
from tests.support import (
    assert_same_rows,
    make_capacities_df,
    with_read_counter,
    get_file_mtimes,
    physical_plan,
    make_production_df,
    run_sql,
    count_scanned_rows,
    table,
    make_timestamps,
)


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "letters", "key INT, value STRING", ["key"]
    )

    def upsert_rows(batch, *rows):
        keyed_table.upsert(
            table(spark, rows, "key INT, value STRING, withdrawn BOOLEAN"), batch
        )

    assert keyed_table.current().isEmpty()
    upsert_rows(0, (1, "a", False), (2, "b", False), (3, "c", False))
    upsert_rows(1, (1, None, False), (2, None, True))
    upsert_rows(1, (1, "repeated batch", False))
    upsert_rows(10, (2, "back", False))
    assert dict(keyed_table.current(before=1).collect()) == {1: "a", 2: "b", 3: "c"}
    assert dict(keyed_table.current(before=2).collect()) == {1: None, 3: "c"}
    assert dict(keyed_table.current().collect()) == {1: None, 2: "back", 3: "c"}
    assert {path.split("/")[-2] for path in keyed_table.read().inputFiles()} == {
        "merged-0-3",
        "batch-10",
    }


def test_lookup_filters_are_pushed_down(spark, tmp_path):
    log = SeriesLog(spark, str(tmp_path), "readings", POWER_SERIES_SCHEMA)
    stored_df = log.admit(
        make_production_df(spark, {1: range(72), 2: range(72)}, minutes=60), batch=0
    )
    nearby_df = log.read(near=stored_df.where("park_id = 2 AND mw = 30"))
    assert sorted(nearby_df.select("park_id", "mw").collect()) == [
        (2, mw) for mw in range(24, 48)
    ]
    assert "EqualTo(day,2023-01-03)" in physical_plan(nearby_df)


def test_single_park_read_avoids_full_scan(spark, tmp_path):
    log = SeriesLog(spark, str(tmp_path), "readings", POWER_SERIES_SCHEMA)
    ts_expr = "TIMESTAMP_NTZ'2023-01-01' + make_dt_interval(0, 0, 0, id) AS ts"
    log.append(
        spark.range(600_000, numPartitions=1).selectExpr(
            "id % 300 AS park_id", ts_expr, "1D AS mw"
        ),
        batch=0,
    )
    park_df = log.series(parks=table(spark, [(7,)], "park_id INT"))
    assert park_df.count() == 2000 and 2000 <= count_scanned_rows(park_df) <= 40_000


def test_compaction_bounds_directories_probed_and_read(spark, tmp_path, monkeypatch):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "counts", "key BIGINT, value BIGINT", ["key"]
    )
    keyed_table.upsert(spark.range(0).selectExpr("id AS key", "id AS value"), 0)
    original_exists = paths.exists
    probed_paths = []
    probe_counts = []
    dir_counts = []
    monkeypatch.setattr(
        paths,
        "exists",
        lambda spark, path: probed_paths.append(path) or original_exists(spark, path),
    )
    for batch in range(1, 34):
        updates_df = spark.range(batch, batch + 1, numPartitions=1)
        keyed_table.upsert(
            updates_df.selectExpr(
                "id % 7 AS key", "id AS value", "id = 30 AS withdrawn"
            ),
            batch,
        )
        probed_paths.clear()
        dir_counts.append(
            len({path.split("/")[-2] for path in keyed_table.read().inputFiles()})
        )
        probe_counts.append(len(probed_paths))
    # Worst case is just before compaction at 32 batches: 12 probes to count them and 10 to find their directories.
    assert max(dir_counts) <= 8 and max(probe_counts) <= 22 and dir_counts[-1] == 4
    assert dict(keyed_table.current().collect()) == {
        value % 7: value for value in range(27, 34) if value != 30
    }


def test_batch_numbers_may_have_gaps(spark, tmp_path):
    log = SeriesLog(spark, str(tmp_path), "readings", POWER_SERIES_SCHEMA)
    for batch in (2, 21, 22):
        log.admit(make_production_df(spark, {batch: [1]}), batch)
        assert log.next_batch() == batch + 1
    visible_batches = [
        sorted(row.batch for row in log.read(before).collect())
        for before in (2, 22, None)
    ]
    assert visible_batches == [[], [2, 21], [2, 21, 22]]


def test_park_table_overwrites_and_clears_individual_partitions(spark, tmp_path):
    park_table = ParkTable(spark, str(tmp_path), "flagged", POWER_SERIES_SCHEMA)
    park_table.overwrite(make_production_df(spark, {1: [1, 1], 2: [2], 3: [3]}))
    park_table.replace_parks(
        make_production_df(spark, {1: [5]}), emptied=make_production_df(spark, {2: [0]})
    )
    assert sorted(park_table.read().select("park_id", "mw").collect()) == [
        (1, 5.0),
        (3, 3.0),
    ]


def test_partition_listing_parallelism_is_capped(spark, tmp_path):
    sc = spark.sparkContext
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    max_tasks = TASKS_PER_CORE * sc.defaultParallelism
    park_table = ParkTable(spark, str(tmp_path), "flagged", POWER_SERIES_SCHEMA)
    park_table.overwrite(
        make_production_df(spark, dict.fromkeys(range(max_tasks + 40), [1]))
    )
    df = park_table.read()
    tracker = sc.statusTracker()
    (listing_stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == max_tasks
    assert (
        df.count() == max_tasks + 40
        and spark.conf.get(LISTING_PARALLELISM_KEY) == original_parallelism
    )


def test_fleet_run_overwrites_previous_output(spark, odd_dir, tmp_path):
    ParkTable(spark, str(tmp_path), "flagged", POWER_SERIES_SCHEMA).overwrite(
        make_production_df(spark, {made_up.FEW_HOURS: [1]})
    )
    flagged_df, status_df = run_fleet(
        Tables(spark, odd_dir).fleet(weather=True), str(tmp_path)
    )
    assert_same_rows(status_df, run_sql(detection_sql.PARK_ROUTES, odd_dir))
    assert_same_rows(
        flagged_df.select("park_id").distinct(),
        status_df.where("status = 'OK'").select("park_id"),
    )


def test_resumed_run_reprocesses_only_unfinished_parks(spark, odd_dir, tmp_path):
    fleet = Tables(spark, odd_dir).fleet(all_columns=True)
    job = ResumableRun(spark, str(tmp_path))
    assert job.run(fleet, parks_per_wave=2, max_waves=1) == 7
    first_wave_mtimes = get_file_mtimes(tmp_path)
    job.flagged.replace_parks(
        clean_statistical(fleet).where(f"park_id = {made_up.OLD} AND hour(ts) = 3")
    )

    assert ResumableRun(spark, str(tmp_path)).run(fleet, parks_per_wave=4) == 0
    assert_same_rows(
        job.flagged.read(), run_sql(detection_sql.STATISTICAL_FLAGS, odd_dir)
    )
    assert (
        sorted(row.finished_in_run for row in job.report().collect())
        == [1] * 2 + [2] * 7
    )
    final_mtimes = get_file_mtimes(tmp_path)
    job.run(fleet)
    assert (
        get_file_mtimes(tmp_path) == final_mtimes
        and first_wave_mtimes.items() <= final_mtimes.items()
    )


def test_merge_is_idempotent_for_readings_and_quarantine(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = ReadingStore(spark, str(tmp_path))
    store.merge(tables.delivery)
    initial_mtimes = get_file_mtimes(tmp_path)
    replay_batch = store.merge(tables.delivery)
    assert (
        store.gains(replay_batch).isEmpty()
        and initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    assert_same_rows(
        store.quarantine.read().drop("batch"),
        tables.delivery.where("ts IS NULL").distinct(),
    )


def test_cleaned_store_recovers_without_rewriting_unchanged_parks(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    cleaned_store = CleanedStore(spark, str(tmp_path), tables.parks)
    cleaned_store.apply(tables.production)
    unchanged_mtimes = get_file_mtimes(tmp_path / "flagged" / f"park_id={made_up.TINY}")

    # Simulate a failure after the delivery is merged but before cleaning starts.
    cleaned_store.store.merge(tables.delivery)
    cleaned_store.apply(tables.delivery)
    flagged_df = cleaned_store.flagged.read().drop("mode")
    assert_same_rows(
        flagged_df,
        run_sql(deliveries_sql.MERGED_EVIDENCE, odd_dir).select(flagged_df.columns),
    )

    final_mtimes = get_file_mtimes(tmp_path / "flagged")
    assert {row.action for row in cleaned_store.apply(tables.delivery).collect()} == {
        "UNCHANGED"
    }
    assert (
        get_file_mtimes(tmp_path / "flagged") == final_mtimes
        and unchanged_mtimes.items() <= final_mtimes.items()
    )


def test_park_table_writes_one_file_per_park_and_detects_corruption(spark, tmp_path):
    park_table = ParkTable(spark, str(tmp_path), "flagged", POWER_SERIES_SCHEMA)
    mw = 1.2345678901234
    park_table.replace_parks(make_production_df(spark, {1: [mw]}))
    (data_file,) = get_file_mtimes(tmp_path / "flagged" / "park_id=1")

    # Simulate corruption by overwriting the stored value's bytes.
    data_file.write_bytes(
        data_file.read_bytes().replace(struct.pack("<d", mw), struct.pack("<d", 2.0), 1)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        park_table.read().collect()


def test_apply_does_not_materialize_stored_readings(spark, tmp_path, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        deliveries,
        "materialize",
        lambda df: materialized.append(df.columns) or materialize(df),
    )
    input_df = make_production_df(spark, {1: [1, -5, 2]}).selectExpr(
        "*", "3 AS turbines_on", "'ok' AS remark"
    )
    report_df = CleanedStore(spark, str(tmp_path), parks=None).apply(
        input_df.union(input_df)
    )
    assert report_df.select("action", "n_readings", "n_macro").collect() == [
        ("INSERTED", 3, 1)
    ]
    assert all(
        "final_outlier" in columns for columns in materialized if "ts" in columns
    )


def test_apply_scans_delivery_twice_and_changed_parks_once(
    spark, tmp_path, monkeypatch
):
    input_df = make_production_df(spark, {1: range(10), 2: range(6)}).selectExpr(
        "*", "3 AS turbines_on", "'ok' AS remark"
    )
    input_df = input_df.withColumn("ts", F.expr("IF(line_no IN (0, 9), NULL, ts)"))
    cleaned_store = CleanedStore(spark, str(tmp_path), parks=None)
    cleaned_store.apply(input_df.where("line_no < 6"))
    original_series = cleaned_store.store.readings.series
    store_counters = []

    def spy_series(parks):
        df, read_counter = with_read_counter(original_series(parks=parks))
        store_counters.append(read_counter)
        return df

    monkeypatch.setattr(cleaned_store.store.readings, "series", spy_series)
    delivery_df, delivery_counter = with_read_counter(input_df)
    report_df = cleaned_store.apply(delivery_df)
    assert sorted(report_df.select("park_id", "n_new", "n_readings").collect()) == [
        (1, 3, 8),
        (2, 0, 5),
    ]
    assert (
        delivery_counter.value == 2 * 16
        and sum(counter.value for counter in store_counters) == 8
    )


def test_initial_delivery_is_read_from_store_once(spark, tmp_path, monkeypatch):
    input_df = make_production_df(spark, {1: range(10), 2: range(6)}).selectExpr(
        "*", "3 AS turbines_on", "'ok' AS remark"
    )
    cleaned_store = CleanedStore(
        spark, str(tmp_path), make_capacities_df(spark, {1: 10})
    )
    original_read = cleaned_store.store.readings.read
    store_counters = []

    def spy_read(before=None, near=None):
        df, read_counter = with_read_counter(original_read(before, near))
        store_counters.append(read_counter)
        return df

    monkeypatch.setattr(cleaned_store.store.readings, "read", spy_read)
    delivery_df, delivery_counter = with_read_counter(input_df)
    report_df = cleaned_store.apply(delivery_df)
    assert sorted(row[:4] for row in report_df.collect()) == [
        (1, "INSERTED", 10, 10),
        (2, "INSERTED", 6, 6),
    ]
    assert (
        delivery_counter.value == 2 * 16
        and sum(counter.value for counter in store_counters) == 16
    )


def test_initial_delivery_totals_exclude_duplicate_and_quarantined_rows(
    spark, tmp_path
):
    timestamps = make_timestamps(3)
    wide_rows = [
        (1, line_no, ts, -5.0, None, "x" * 2000)
        for line_no, ts in enumerate(timestamps)
    ]
    null_rows = [
        (2, None, timestamps[0], None, None, None),
        (None, 0, timestamps[0], 1.0, 2, ""),
        (3, 0, None, 1.0, 2, None),
    ]
    delivery_df = table(spark, [*wide_rows, *null_rows] * 2, PRODUCTION_SCHEMA)
    cleaned_store = CleanedStore(spark, str(tmp_path), None, Settings(max_task_rows=20))
    report_df = cleaned_store.apply(delivery_df)
    assert sorted(row[:5] for row in report_df.collect()) == [
        (1, "INSERTED", 3, 3, 3),
        (2, "INSERTED", 1, 1, 0),
    ]
    assert sorted(cleaned_store.store.gains(since_batch=0).dropna().collect()) == [
        (1, 3, 3 * 16),
        (2, 1, 1),
    ]
    output_tables = (
        cleaned_store.store.readings,
        cleaned_store.store.quarantine,
        cleaned_store.flagged,
    )
    assert [output_table.read().count() for output_table in output_tables] == [5, 1, 4]


def test_apply_handles_nulls_and_duplicates_with_park_split_across_tasks(
    spark, tmp_path
):
    timestamps = make_timestamps(4)
    wide_rows = [
        (1, line_no, ts, -5.0, None, "x" * 2000)
        for line_no, ts in enumerate(timestamps)
    ]
    null_ts_rows = [
        (2, 5, None, None, None, None),
        (2, 5, None, 1.0, 2, ""),
        (None, 6, None, 1.0, None, None),
    ]
    first = [
        *wide_rows[:3],
        (2, 0, timestamps[0], 1.0, 2, None),
        (None, 0, timestamps[0], 1.0, 2, None),
        null_ts_rows[0],
    ]
    second = [
        *wide_rows,
        (2, 9, timestamps[0], -5.0, 2, ""),
        (3, None, timestamps[0], -5.0, 2, None),
        *first[4:],
        *null_ts_rows,
    ] * 2
    cleaned_store = CleanedStore(spark, str(tmp_path), None, Settings(max_task_rows=20))
    *_, report_df = [
        cleaned_store.apply(table(spark, rows, PRODUCTION_SCHEMA))
        for rows in ([], first, second)
    ]
    expected = [
        (1, "UPDATED", 1, 4, 4),
        (2, "UNCHANGED", 0, 1, 0),
        (3, "INSERTED", 1, 1, 0),
    ]
    assert sorted(row[:5] for row in report_df.collect()) == expected
    assert cleaned_store.flagged.read().count() == 6
    assert_same_rows(
        cleaned_store.store.quarantine.read().drop("batch"),
        table(spark, null_ts_rows, PRODUCTION_SCHEMA),
    )


def test_gains_backfills_missing_batch_totals(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    for batch, ts in enumerate(make_timestamps(5)):
        store.readings.append(
            table(spark, [(batch % 2, 0, ts, 1.0, 2, "x" * 300)], PRODUCTION_SCHEMA),
            batch,
        )
    assert sorted(store.gains(since_batch=2).collect()) == [
        (0, 2, 3 * 3),
        (1, 1, 2 * 3),
    ]
    assert all("/totals/" in path for path in store.gains(since_batch=0).inputFiles())


def test_resumable_run_computes_park_sizes_once(spark, tmp_path):
    production_df, read_counter = with_read_counter(
        make_production_df(spark, {1: range(10), 2: range(10)})
    )
    job = ResumableRun(spark, str(tmp_path), schema=POWER_SERIES_SCHEMA)
    assert job.run(Fleet(production_df), parks_per_wave=1) == 0
    # Expect one scan to list the parks and compute their sizes, plus one for each of the two waves.
    assert read_counter.value == 3 * 20 and job.flagged.read().count() == 20

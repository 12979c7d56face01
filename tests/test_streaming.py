"""Streaming jobs must match the batch result despite redelivered records and mid-batch failures."""

import pytest

from galesift import Settings
from galesift.operators.detectors import clean_fleet, power_scores
from galesift.reports.flags import summarize_parks
from galesift.sources.tables import PRODUCTION_SCHEMA, Tables
from galesift.streaming import files, hours, readings
from tests.support import column, with_read_counter, table, make_timestamps


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture(scope="module")
def deliveries(tables):
    """Return a partial delivery that ends within a run of frozen readings, then a full one that overlaps it."""
    return [tables.production.where("line_no < 330000"), tables.production]


@pytest.mark.parametrize("max_task_rows", [6, 1000])
def test_ingestion_scans_each_batch_twice_regardless_of_content(
    spark, tmp_path, max_task_rows
):
    timestamps = make_timestamps(4)
    first = [
        (1, 0, timestamps[2]),
        (2, 0, timestamps[3]),
        (None, 0, timestamps[1]),
        (3, 0, None),
    ]
    second = [
        *first,
        (1, 1, timestamps[0]),
        (1, 2, timestamps[3]),
        (1, 3, timestamps[2]),
        (2, 1, timestamps[2]),
        (4, None, timestamps[0]),
    ]
    job = readings.ReadingIngestion(
        spark, str(tmp_path), Settings(max_task_rows=max_task_rows)
    )
    scan_counts = []
    for batch, rows in enumerate([first, [*second, (3, 1, None)] * 2]):
        batch_df, read_counter = with_read_counter(
            table(spark, [(*row, None, None, None) for row in rows], PRODUCTION_SCHEMA)
        )
        job.process(batch, batch_df)
        scan_counts.append(read_counter.value / len(rows))
    job.process(2, table(spark, [], PRODUCTION_SCHEMA))

    actual = (
        job.result()
        .orderBy("park_id", "ts")
        .select("park_id", "line_no", "late_seconds")
        .collect()
    )
    assert actual == [(None, 0, 0)] * 2 + [
        (1, 1, 1200),
        (1, 0, 0),
        (1, 2, 0),
        (2, 1, 600),
        (2, 0, 0),
        (4, None, 0),
    ]
    assert dict(job.progress.current().collect()) == {
        None: timestamps[1],
        1: timestamps[3],
        2: timestamps[3],
        4: timestamps[0],
    }
    assert sorted(job.quarantine.read().select("park_id", "line_no").collect()) == [
        (3, 0),
        (3, 1),
    ]
    assert scan_counts == [2, 2]

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from galesift.operators import nearest
from galesift.plans.weather_store import WeatherStore, extract_weather
from galesift.queries import weather_sql
from galesift.sources.archive import ForecastArchive
from galesift.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    table,
    make_timestamps,
)


@pytest.mark.filterwarnings("ignore:invalid value")
def test_pruned_search_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(0)
    cells = rng.permutation(
        np.array(np.meshgrid(np.arange(40) / 4, np.arange(40) / 4)).reshape(2, -1).T
    )
    tied_sites = rng.integers(0, 80, (300, 2)) / 8
    distant_sites = [[500, -300], [np.inf, 0]]
    sites = np.concatenate(
        [rng.random((300, 2)) * 10, tied_sites, distant_sites, np.ones((100, 2))]
    )
    expected = np.sqrt(((sites[:, None] - cells) ** 2).sum(axis=2)).argmin(axis=1)
    monkeypatch.setattr(nearest, "DIRECT_PAIRS", 64)
    assert np.array_equal(nearest.find_nearest_cells(sites, cells), expected)


def test_sharded_extraction_matches_sql_and_is_sorted_by_time(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(nearest, "PARKS_PER_SHARD", 1)
    monkeypatch.setattr(nearest, "MESHES_PER_SHARD", 1)
    tables = Tables(spark, odd_dir)
    series_df = extract_weather(tables.archive, tables.parks, str(tmp_path))
    assert_same_rows(series_df, run_sql(weather_sql.EXTRACTED_WEATHER, odd_dir))
    assert (
        pq.read_table(tmp_path / "weather")
        .to_pandas()
        .groupby("park_id")
        .ts.is_monotonic_increasing.all()
    )


def test_archive_skips_and_reports_unreadable_files_and_invalid_keys(spark, tmp_path):
    grids = dict.fromkeys(("lat", "lon", "u", "v"), [[[1.0]]] * 2)
    pq.write_table(
        pa.table({"hour_key": ["junk", "0401231300"], **grids}),
        tmp_path / "ecmwf_b.parquet",
    )
    (tmp_path / "ecmwf_a.parquet").write_text("made up: not a Parquet file")
    archive = ForecastArchive(spark, str(tmp_path))
    assert archive.forecasts().select("source_file", "entry_pos", "ts").collect() == [
        ("ecmwf_b.parquet", 1, datetime(2023, 1, 4, 13))
    ]
    assert sorted(archive.rejects().select("source_file", "reason").collect()) == [
        ("ecmwf_a.parquet", "UNREADABLE_FILE"),
        ("ecmwf_b.parquet", "BAD_KEY"),
    ]


def test_series_includes_extra_variables(spark, tmp_path):
    grids = dict.fromkeys(("lat", "lon", "u", "v"), [[[0.0, 1.0]]]) | {
        "pressure": [[[990.0, 1013.0]]]
    }
    pq.write_table(
        pa.table({"hour_key": ["0401231300"], **grids}), tmp_path / "ecmwf_a.parquet"
    )
    parks_df = table(
        spark, [("north", 0.9, 0.9)], "park_id STRING, lat DOUBLE, lon DOUBLE"
    )
    series_df = ForecastArchive(spark, str(tmp_path), ["pressure"]).series(parks_df)
    assert series_df.select("park_id", "temperature", "extras").collect() == [
        ("north", None, [("pressure", 1013.0)])
    ]


def test_file_with_corrupt_row_group_is_fully_skipped_and_reported(spark, tmp_path):
    archive_dir = tmp_path / "the archive"
    archive_dir.mkdir()
    keys = [f"{ts:%d%m%y%H%M}" for ts in make_timestamps(40, 60)]
    grids = dict.fromkeys(("lat", "lon", "u", "v"), [[[1.0]]] * 40)
    records = pa.table({"hour_key": keys, **grids})
    corrupt_path = archive_dir / "ecmwf_a 1.parquet"
    pq.write_table(records.slice(0, 32), corrupt_path, row_group_size=8)
    pq.write_table(records.slice(32), archive_dir / "ecmwf_b.parquet")
    # Simulate corruption by overwriting one grid's column chunk in the third row group.
    column_chunk = pq.read_metadata(corrupt_path).row_group(2).column(4)
    with open(corrupt_path, "r+b") as file:
        file.seek(column_chunk.dictionary_page_offset)
        file.write(b"\xff" * column_chunk.total_compressed_size)

    archive = ForecastArchive(spark, str(archive_dir))
    store = WeatherStore(spark, str(tmp_path), park_type="STRING")
    store.fill(
        table(spark, [("north", 0.9, 0.9)], "park_id STRING, lat DOUBLE, lon DOUBLE"),
        archive,
    )
    assert archive.records().groupBy("source_file").count().collect() == [
        ("ecmwf_b.parquet", 8)
    ]
    assert archive.rejects().collect() == [
        (corrupt_path.name, None, None, "UNREADABLE_FILE")
    ]
    assert store.lines().count() == 8
    assert_same_rows(store.skipped_files.read().drop("batch"), archive.rejects())


def test_fill_ignores_partial_write_and_preserves_existing_files(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    store = WeatherStore(spark, str(tmp_path))
    store.adopt(tables.weather)
    initial_mtimes = get_file_mtimes(tmp_path)
    store.fill(tables.parks, tables.archive)

    # Remove the batch's _SUCCESS marker to simulate an interrupted write.
    (tmp_path / "weather_store" / "batch-1" / "_SUCCESS").unlink()
    assert store.series().where("origin = 'ARCHIVE'").isEmpty()
    store.fill(tables.parks, tables.archive)
    assert_same_rows(store.series(), run_sql(weather_sql.FILLED_WEATHER, odd_dir))

    final_mtimes = get_file_mtimes(tmp_path)
    store.fill(tables.parks, tables.archive)
    assert (
        get_file_mtimes(tmp_path) == final_mtimes
        and initial_mtimes.items() <= final_mtimes.items()
    )

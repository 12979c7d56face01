"""Tests for reading and writing folder trees. All test files, including the corrupt ones, are synthetic."""

import csv
import shutil
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from galesift.__main__ import main
from galesift.operators.detectors import clean_fleet
from galesift.plans import folder_run
from galesift.plans.folder_run import (
    export_statistical,
    load_folders,
    resync_folders,
    run_folders,
)
from galesift.plans.weather_store import WeatherStore
from galesift.queries import folders as folder_queries
from galesift.queries import folders_sql
from galesift.settings import Settings
from galesift.sources import files as file_sources
from galesift.sources import folders
from galesift.sources.archive import ForecastArchive
from galesift.sources.cleaned_csv import CleanedFiles
from galesift.sources.files import FileTable, FolderTree
from galesift.sources.tables import PARK_FILES_SCHEMA, Tables
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    column,
    with_read_counter,
    get_file_mtimes,
    to_sorted_pandas,
    physical_plan,
    run_sql,
    table,
    make_timestamps,
)


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes() for path in get_file_mtimes(root)
    }


def write_file_tree(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
    return str(root)


def make_meter_csv(num_rows: int = 20, header: str = "TIME,MW") -> str:
    return "\n".join(
        [
            header,
            *(f"{ts},{i - 2}" for i, ts in enumerate(make_timestamps(num_rows))),
            "end of export",
        ]
    )


@pytest.fixture(scope="module")
def tree(spark, odd_dir, tmp_path_factory):
    return FileTable(Tables(spark, odd_dir).park_files).unpack(
        str(tmp_path_factory.mktemp("parks"))
    )


@pytest.fixture(scope="module")
def output(spark, odd_dir, tree, tmp_path_factory):
    root = tmp_path_factory.mktemp("output")
    run_folders(spark, tree.root, f"{odd_dir}/nwp_archive.parquet", str(root))
    return root


@pytest.fixture(scope="module")
def summary(spark, output):
    return to_sorted_pandas(spark.read.parquet(str(output / "summary"))).set_index(
        "park_id"
    )


def test_unpack_preserves_file_contents(tree):
    expected = {
        f"{folder}/{name}": text.encode() for folder, name, text in made_up.park_files()
    }
    assert read_file_tree(Path(tree.root)) == expected


def test_unpack_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain folder"):
        FileTable(table(spark, [("..", "a.csv", "")], PARK_FILES_SCHEMA)).unpack(
            str(tmp_path / "root")
        )


def test_chunked_reads_match_whole_file_reads(spark, odd_dir, tree):
    def parse_lines(files):
        return folders.parse_production_lines(
            files, folders.build_production_catalog(files)
        ).lines

    assert_same_rows(
        parse_lines(FolderTree(spark, f"file://{tree.root}", piece_bytes=23)),
        parse_lines(tree),
    )
    assert_same_rows(
        parse_lines(FileTable(Tables(spark, odd_dir).park_files, piece_lines=3)),
        parse_lines(tree),
    )


def test_missing_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTree(spark, str(tmp_path / "nowhere"))


def test_summary_reports_status_and_detector_per_folder(summary):
    assert summary[["status", "mode"]].T.to_dict("list") == {
        "Stored Wind": ["OK", "HYBRID"],
        "_archive wind_ts": ["OK", "HYBRID"],
        "few [hours]: 50%": ["ERROR_NO_DATA", None],
        "Παλιό": ["OK", "ISOLATED_ISO_FOREST"],
        "messy": ["OK", "ISOLATED_ISO_FOREST"],
        "empty file": ["NO_POWER_COLUMN", None],
        "header only": ["EMPTY", None],
        "no power": ["NO_POWER_COLUMN", None],
        "no meter": ["NO_PRODUCTION_FILE", None],
    }
    assert summary.n_bad_times["messy"] == 5


def test_summary_matches_written_files(output, summary):
    processed = summary[summary.status == "OK"]
    assert set(read_file_tree(output / "cleaned")) == {
        f"{park}/{name}" for park, name in processed.output_name.items()
    }
    for park, row in processed.iterrows():
        written = pd.read_csv(
            output / "cleaned" / park / row.output_name, parse_dates=[0]
        )
        written = written.rename(
            columns={written.columns[0]: "ts", "FINAL_OUTLIER": "final_outlier"}
        )
        assert written.ts.is_monotonic_increasing
        sigma = 5 if row["mode"] == "HYBRID" else 4.5
        assert list(written.is_micro_outlier) == brute_force.micro_flags(
            written.MW, written.is_macro_outlier, sigma
        )
        expected = brute_force.summary(written)
        assert row[list(expected)].to_dict() == expected


def test_cleaned_file_preserves_all_columns(output):
    with open(
        output / "cleaned" / "messy" / "m_CLEANED.csv", encoding="utf-8", newline=""
    ) as file:
        header, *rows = csv.reader(file)
    flag_columns = ["is_macro_outlier", "is_micro_outlier", "FINAL_OUTLIER"]
    assert header == [
        "TIME",
        "note",
        "MW",
        "MW__4",
        "MW_4",
        "FINAL_OUTLIER_6",
        *flag_columns,
    ]
    assert rows[3] == [
        "2023-03-12 02:30:00",
        'a, "b"',
        "1.0",
        " x ",
        "é",
        "",
        "false",
        "false",
        "false",
    ]
    assert rows[-1] == [
        "2023-03-12 02:50:00",
        "",
        "-3.0",
        "cut, of",
        "",
        "",
        "true",
        "false",
        "true",
    ]


def test_query_summary_matches_folder_run(spark, odd_dir, summary):
    result = to_sorted_pandas(
        folder_queries.fleet_folder_run(spark, odd_dir)
    ).set_index("folder")
    pd.testing.assert_frame_equal(result, summary[result.columns], check_names=False)


def test_rerun_overwrites_output_and_reuses_stored_weather(
    spark, tree, output, summary
):
    cleaned_files = read_file_tree(output / "cleaned")
    weather_mtimes = get_file_mtimes(output / "weather_store")
    (output / "cleaned" / "messy" / "m_CLEANED.csv").write_text("stale")
    rerun_summary = run_folders(
        spark, tree.root, str(output / "no archive here"), str(output)
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(rerun_summary).set_index("park_id"), summary
    )
    assert read_file_tree(output / "cleaned") == cleaned_files
    assert get_file_mtimes(output / "weather_store") == weather_mtimes


def test_written_files_are_independent_of_block_size(tree, tmp_path):
    for max_rows in (50, 10**6):
        export_statistical(
            tree, str(tmp_path / str(max_rows)), Settings(max_task_rows=max_rows)
        )
    assert (
        read_file_tree(tmp_path / "50" / "cleaned")
        == read_file_tree(tmp_path / str(10**6) / "cleaned")
        != {}
    )


def test_cli_runs_without_archive(spark, tmp_path):
    (tmp_path / "in" / "bare").mkdir(parents=True)
    (tmp_path / "in" / "north").mkdir()
    (tmp_path / "in" / "stray.csv").write_text("TIME,MW\n")
    (tmp_path / "in" / "north" / "m.csv").write_bytes(
        b"TIME,MW,note\n2023-01-01 00:00,3,\xff\n"
    )
    options = ["--isolated-method", "STATISTICAL", "--default-capacity-mw", "2"]
    main(
        [
            "run",
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
            *options,
        ]
    )
    summary = spark.read.parquet(str(tmp_path / "out" / "summary")).select(
        "park_id", "status", "mode", "outlier_pct"
    )
    assert summary.orderBy("park_id").collect() == [
        ("bare", "NO_PRODUCTION_FILE", None, None),
        ("north", "OK", "ISOLATED_STATISTICAL", 100.0),
    ]


def test_typed_tables_contain_loaded_rows(spark, odd_dir, tree, output, tmp_path):
    load_folders(tree, None, str(tmp_path))
    readings = spark.read.parquet(str(tmp_path / "readings")).withColumnRenamed(
        "park_id", "folder"
    )
    assert_same_rows(readings, run_sql(folders_sql.FOLDER_READINGS, odd_dir))
    assert (
        spark.read.parquet(str(output / "worst_weeks"))
        .select("series")
        .distinct()
        .count()
        == 3
    )


def test_each_file_is_parsed_once(spark, tmp_path, monkeypatch):
    files = {
        "a/m.csv": make_meter_csv(),
        "b/m.csv": make_meter_csv(),
        "b/timeseries_weather.csv": make_meter_csv(),
        "b/park_info.json": "{}",
    }
    tree = FolderTree(spark, write_file_tree(tmp_path / "in", files))
    counters = []

    def read_and_count_chunks(*args, **kwargs):
        chunks, counter = with_read_counter(FolderTree.pieces(tree, *args, **kwargs))
        counters.append(counter)
        return chunks

    monkeypatch.setattr(tree, "pieces", read_and_count_chunks)
    load_folders(tree, None, str(tmp_path / "out"))
    assert sum(counter.value for counter in counters) == len(files)


def test_truncated_and_deleted_files_are_quarantined_without_partial_loads(
    spark, tmp_path
):
    paths = [
        "sound/m.csv",
        "cut/m.csv",
        "gone/m.csv",
        "calm/m.csv",
        "calm/timeseries_weather.csv",
    ]
    tree = FolderTree(
        spark,
        write_file_tree(tmp_path / "in", dict.fromkeys(paths, make_meter_csv())),
        piece_bytes=100,
    )
    assert tree.listing.count() == len(paths)
    (tmp_path / "in" / "gone" / "m.csv").unlink()
    write_file_tree(
        tmp_path / "in",
        dict.fromkeys(
            ["cut/m.csv", "calm/timeseries_weather.csv"], make_meter_csv()[:250]
        ),
    )

    loaded = load_folders(tree, None, str(tmp_path / "out"))
    assert (
        loaded.readings.groupBy("park_id").count().collect() == [("sound", 20)]
        and loaded.weather.isEmpty()
    )
    assert column(
        loaded.parks.where("status = 'UNREADABLE'"), "park_id", "park_id"
    ) == ["calm", "cut", "gone"]
    unreadable = loaded.quarantine.where("reason = 'UNREADABLE_FILE'")
    assert sorted(unreadable.select("park_id", "file_name", "raw_line").collect()) == [
        ("calm", "timeseries_weather.csv", "shorter than when it was listed"),
        ("cut", "m.csv", "shorter than when it was listed"),
        ("gone", "m.csv", "FileNotFoundError"),
    ]


def test_permission_errors_mark_files_and_folders_unreadable_not_empty(spark, tmp_path):
    class PermissionDeniedFileSystem:
        """Simulate permission errors, since the tests may run as a user that bypasses file permissions."""

        def get_file_info(self, selector):
            if selector.base_dir.endswith("closed"):
                raise PermissionError
            return fs.LocalFileSystem().get_file_info(selector)

        def open_input_file(self, path):
            raise PermissionError

    tree = FolderTree(
        spark,
        write_file_tree(
            tmp_path,
            {"closed/m.csv": make_meter_csv(), "locked/m.csv": make_meter_csv()},
        ),
    )
    listing_rows = [
        row
        for name in ("closed", "locked")
        for row in file_sources._list_folder(
            PermissionDeniedFileSystem(), tree.root, name
        )
    ]
    tree.listing = table(spark, listing_rows, file_sources.LISTING_SCHEMA)
    catalog = folders.build_production_catalog(tree)
    assert [row.status for row in catalog.collect()] == ["UNREADABLE"] * 2
    assert sorted(
        folders.parse_production_lines(tree, catalog).unreadable.collect()
    ) == [
        ("closed", None, "PermissionError"),
        ("locked", "m.csv", "PermissionError"),
    ]


def test_metadata_file_must_be_single_json_object(spark):
    cases = {
        '{"rated": 5}, "lat": 40': ("UNREADABLE", 10),
        '{"rated": 5},"complete":true}': ("UNREADABLE", 10),
        '{"rated": 5}],"complete":true}': ("UNREADABLE", 10),
        '{"rated": 5}, {"rated": 6}': ("UNREADABLE", 10),
        '{"rated": Infinity}': ("UNREADABLE", 10),
        '{"rated": 5, "x": [1}': ("UNREADABLE", 10),
        "null": ("UNREADABLE", 10),
        "5": ("UNREADABLE", 10),
        '""': ("UNREADABLE", 10),
        " {}\n": ("OK", 10),
        '{"rated":5,"info":[{"x":1,"x":2}],"any":{"x":[]}}': ("OK", 5),
        '{"new_rated": 1e999, "rated": "NaN", "lat": "", "long": {"x":1,"x":2}, "capacity": 4}': (
            "OK",
            4,
        ),
        '{"rated": 1, "rated": 2}': ("OK", 2),
        '{"info": [{"GPS Lat": "x", "CAPACITY [MW]": 7}, "note"]}': ("OK", 7),
        '{"info": ["{\\"CAPACITY [MW]\\": 7}"]}': ("OK", 10),
        '{"info": [[{"CAPACITY [MW]": 7}]]}': ("OK", 10),
    }
    files = FileTable(
        table(
            spark, [(text, "park_info.json", text) for text in cases], PARK_FILES_SCHEMA
        )
    )
    assert {
        row.park_id: (row.record_state, row.capacity_mw)
        for row in folders.load_park_metadata(files).collect()
    } == cases


def test_excluded_words_are_configurable(spark):
    files = FileTable(
        table(
            spark,
            [("p", name, "TIME,MW") for name in ("a (old).csv", "b_wind_ts.csv")],
            PARK_FILES_SCHEMA,
        )
    )
    assert folders.build_production_catalog(files).first().file_name == "a (old).csv"
    assert (
        folders.build_production_catalog(files, Settings(excluded_words=("(old)",)))
        .first()
        .file_name
        == "b_wind_ts.csv"
    )


def test_extra_timestamp_formats_are_configurable(spark):
    raw_timestamps = [
        "2023-03-12 02:00",
        "2023/03/12 02:10",
        " 12-Mar-2023 02:20:00.25 AM",
    ]
    raw_timestamps += ["2023/02/30 00:00", "2023/03/12 02:10 Z"]
    files = FileTable(
        table(
            spark,
            [("p", "m.csv", "\n".join(["TIME,MW", *raw_timestamps]))],
            PARK_FILES_SCHEMA,
        )
    )
    catalog = folders.build_production_catalog(files)
    settings = Settings(time_formats=("yyyy/MM/dd HH:mm", "dd-MMM-yyyy hh:mm:ss.SS a"))
    assert (
        folders.parse_production_lines(files, catalog)
        .lines.where("ts IS NOT NULL")
        .count()
        == 1
    )
    lines, _ = folders.parse_production_lines(files, catalog, settings)
    assert lines.orderBy("line_no").select("ts", "time_form").collect() == [
        (datetime(2023, 3, 12, 2), None),
        (datetime(2023, 3, 12, 2, 10), 0),
        (datetime(2023, 3, 12, 2, 20, 0, 250_000), 1),
        (None, None),
        (None, None),
    ]


def test_extra_weather_variables_propagate_to_store_and_weather_table(spark, tmp_path):
    weather_csv = "when,T 2.0m,WS,T 2.0m,,status\n2023-01-04 13:00,1,2,3,4,n/a"
    files = {
        "own/timeseries_weather.csv": weather_csv,
        "none/park_info.json": '{"lat": 1, "long": 1}',
    }
    root = write_file_tree(
        tmp_path / "in",
        files | {"own/m.csv": make_meter_csv(), "none/m.csv": make_meter_csv()},
    )
    grids = dict.fromkeys(("lat", "lon", "u", "v", "status"), [[[0.0, 1.0]]]) | {
        "p.0 [hPa]": [[[990.0, 1013.0]]]
    }
    archive_path = str(tmp_path / "ecmwf_a b")
    pq.write_table(
        pa.table({"hour_key": ["0401231300"], **grids, "note": ["x"]}), archive_path
    )
    archive_extras = [("p.0 [hPa]", 1013.0), ("status", 1.0)]

    run_folders(spark, root, archive_path, str(tmp_path / "run"))
    assert (
        WeatherStore(spark, str(tmp_path / "run"), "STRING").lines().first().extras
        == archive_extras
    )
    loaded = load_folders(
        FolderTree(spark, root),
        ForecastArchive(spark, archive_path, None),
        str(tmp_path / "load"),
    )
    extras = dict(loaded.weather.select("park_id", "extras").collect())
    assert extras == {"none": archive_extras, "own": [("", 4.0), ("T 2.0m", 1.0)]}


def test_files_not_rewritten_by_rerun_are_stale_and_skipped_on_read(spark, tmp_path):
    root = write_file_tree(
        tmp_path / "in",
        {f"{park}/m.csv": make_meter_csv() for park in ("fails", "renamed", "same")},
    )
    export_statistical(FolderTree(spark, root), str(tmp_path / "out"))
    write_file_tree(
        tmp_path / "in",
        {
            "fails/m.csv": make_meter_csv(header="TIME,kW"),
            "renamed/a.csv": make_meter_csv(5),
        },
    )
    store = export_statistical(FolderTree(spark, root), str(tmp_path / "out"))
    assert sorted(store.stale().collect()) == [
        ("fails", "m_CLEANED.csv"),
        ("renamed", "m_CLEANED.csv"),
    ]
    assert sorted(store.read().groupBy("park_id", "output_name").count().collect()) == [
        ("renamed", "a_CLEANED.csv", 5),
        ("same", "m_CLEANED.csv", 20),
    ]


def test_resync_is_incremental_and_matches_full_run(spark, tmp_path):
    root = write_file_tree(
        tmp_path / "in",
        {
            f"{park}/m.csv": make_meter_csv()
            for park in ("fails", "leaves", "renamed", "same")
        },
    )
    resync_dir = tmp_path / "out"
    full_run_dir = tmp_path / "fresh"
    assert {
        row.action
        for row in resync_folders(spark, root, None, str(resync_dir)).collect()
    } == {"ADDED"}
    initial_mtimes = get_file_mtimes(resync_dir / "cleaned" / "same")
    write_file_tree(
        tmp_path / "in",
        {
            "fails/m.csv": "",
            "renamed/a.csv": make_meter_csv(5),
            "arrives/m.csv": make_meter_csv(9),
        },
    )
    shutil.rmtree(tmp_path / "in" / "leaves")

    actions = dict(
        resync_folders(spark, root, None, str(resync_dir))
        .select("park_id", "action")
        .collect()
    )
    assert actions == dict(
        arrives="ADDED",
        fails="CHANGED",
        leaves="REMOVED",
        renamed="CHANGED",
        same="UNCHANGED",
    )
    assert get_file_mtimes(resync_dir / "cleaned" / "same") == initial_mtimes
    run_folders(spark, root, None, str(full_run_dir))
    for name in ("summary", "quarantine", "worst_weeks"):
        assert_same_rows(
            spark.read.parquet(str(resync_dir / name)),
            spark.read.parquet(str(full_run_dir / name)),
        )
    stale_paths = {
        "/".join(row) for row in CleanedFiles(spark, str(resync_dir)).stale().collect()
    }
    current_files = {
        name: text
        for name, text in read_file_tree(resync_dir / "cleaned").items()
        if name not in stale_paths
    }
    assert current_files == read_file_tree(full_run_dir / "cleaned")

    synced_mtimes = get_file_mtimes(resync_dir)
    assert {
        row.action
        for row in resync_folders(spark, root, None, str(resync_dir)).collect()
    } == {"UNCHANGED"}
    assert get_file_mtimes(resync_dir) == synced_mtimes

    shutil.rmtree(tmp_path / "in" / "same")
    assert (
        resync_folders(spark, root, None, str(resync_dir))
        .where("action != 'UNCHANGED'")
        .first()
        .park_id
        == "same"
    )
    assert ("same", "m_CLEANED.csv") in CleanedFiles(
        spark, str(resync_dir)
    ).stale().collect()


def test_weather_files_within_task_row_limit_are_sorted_once(spark):
    text = "time,WS,b,a\n2023-01-02 00:00,1.5,2,3\n2023-01-02 00:00,9,9,9\n2023-01-02 01:00,1e999,4,"
    files = FileTable(
        table(spark, [("park", folders.WEATHER_FILE, text)], PARK_FILES_SCHEMA)
    )
    unsplit_df, split_df = (
        folders.load_weather_files(files, Settings(max_task_rows=max_rows)).lines
        for max_rows in (100, 1)
    )
    assert [physical_plan(df).count("Sort [") for df in (unsplit_df, split_df)] == [
        1,
        2,
    ]
    for df in (unsplit_df, split_df):
        assert column(df, "ws") == [1.5, None]
        assert column(df, "extras") == [[("a", 3.0), ("b", 2.0)], [("b", 4.0)]]


def test_detectors_receive_only_wind_data_within_readings_time_range(
    spark, tmp_path, monkeypatch
):
    captured_fleets = []
    monkeypatch.setattr(
        folder_run,
        "clean_fleet",
        lambda fleet: captured_fleets.append(fleet) or clean_fleet(fleet),
    )
    hours = make_timestamps(10, minutes=60)
    files = {
        "park/meter.csv": "TIME,MW\n2023-01-02 02:50,1\n2023-01-02 04:00,2",
        f"park/{folders.WEATHER_FILE}": "\n".join(
            ["time,WS,WD,Temperature", *(f"{ts},5,90,280" for ts in hours)]
        ),
    }
    run_folders(
        spark,
        write_file_tree(tmp_path / "input", files),
        None,
        str(tmp_path / "output"),
    )
    assert sorted(captured_fleets[0].weather.collect()) == [
        ("park", ts, 5.0, 90.0) for ts in hours[2:5]
    ]

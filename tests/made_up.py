"""A small fleet with every kind of odd row. All of it, the corrupted text too, is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_timestamps

# The series run through 2023-03-12 02:00, an hour that the test session's time zone skips.
START_TS = datetime(2023, 3, 9)
OLD_START_TS = datetime(2022, 12, 28)

# The parks, named for what is odd about them.
HYBRID, FEW_HOURS, OLD, FAST, TINY, TIMELESS = range(1, 7)
VALUELESS, IN_KW, SILENT, NEGATIVE_RATING, NEWCOMER, UNSERVED = range(7, 13)

_TS = pa.timestamp("us")
_GRID = pa.list_(pa.list_(pa.float64()))
_VARIABLES = ("lat", "lon", "u", "v", "ws", "wd", "temperature")
_LINE_FIELDS = {"park_id": pa.int64(), "line_no": pa.int64(), "ts": _TS}
_PRODUCTION_FIELDS = _LINE_FIELDS | {
    "mw": pa.float64(),
    "turbines_on": pa.int32(),
    "remark": pa.string(),
}
_SHEET_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("capacity_mw", "gps_lat", "gps_lon"), pa.float64()))
)
SCHEMAS = {
    "production": _PRODUCTION_FIELDS,
    "production_delta": _PRODUCTION_FIELDS,
    "park_weather": _LINE_FIELDS | dict.fromkeys(_VARIABLES, pa.float64()),
    "park_info": {"park_id": pa.int64(), "park_name": pa.string()}
    | dict.fromkeys(("new_rated", "rated", "capacity", "lat", "lon"), pa.float64())
    | {"info": _SHEET_TYPE},
    "nwp_archive": {
        "source_file": pa.string(),
        "entry_pos": pa.int64(),
        "hour_key": pa.string(),
    }
    | dict.fromkeys(_VARIABLES, _GRID),
    "park_files": dict.fromkeys(("folder", "file_name", "file_text"), pa.string()),
    "scada_feed": _LINE_FIELDS
    | {"mw": pa.float64(), "ws": pa.float64(), "mode": pa.string(), "block": pa.int32()}
    | {"score": pa.float64(), "threshold": pa.float64()},
}


def wind_at(ts: datetime) -> float:
    hours = (ts - START_TS).total_seconds() / 3600
    return 7.5 + 5 * np.sin(hours / 23)


def power_at(ts: datetime, random: np.random.Generator) -> float:
    return round(
        float(np.clip(wind_at(ts) - 3.5, 0, 8) * 4.5 + random.normal(0.2, 0.1)), 3
    )


def _generate_faulty_readings(
    clock: list[datetime], random: np.random.Generator
) -> list[tuple]:
    values = [power_at(ts, random) for ts in clock]
    spikes = {40: 105.0, 45: 75.0, 50: 45.0, 200: 0.0}
    garbage = {420: -999.0, 430: 9999.0, 500: None, 505: nan, 510: inf, 515: -inf}
    stuck = (range(300, 390), 12.5)
    negative = (range(600, 614), -2.0)
    windless = (range(648, 660), 9.0)
    faults = (
        spikes
        | garbage
        | dict.fromkeys(*stuck)
        | dict.fromkeys(*negative)
        | dict.fromkeys(*windless)
    )
    return [(ts, faults.get(at, mw)) for at, (ts, mw) in enumerate(zip(clock, values))]


def _to_feed_lines(
    park_id: int, readings: list[tuple], random: np.random.Generator
) -> list[tuple]:
    """Some readings come late, some times come again with another value, and some rows come twice."""
    order = np.argsort(
        np.arange(len(readings)) + 300 * (random.random(len(readings)) < 0.03),
        kind="stable",
    )
    feed = (
        [readings[at] for at in order]
        + [(ts, 1.0) for ts, _ in readings[::25]]
        + [(None, 2.0)]
    )
    remarks = (None, None, "", " Böe\nzwei Zeilen ")
    lines = [
        (
            park_id,
            1000 * at - 5000,
            ts,
            mw,
            None if at % 7 == 0 else at % 12,
            remarks[at % 4],
        )
        for at, (ts, mw) in enumerate(feed)
    ]
    return lines + lines[::40]


def _generate_production(
    random: np.random.Generator,
) -> tuple[list[tuple], list[tuple]]:
    hybrid = _generate_faulty_readings(make_timestamps(1100, 10, START_TS), random)
    after_a_gap = make_timestamps(30, 60, START_TS) + make_timestamps(
        20, 60, START_TS + timedelta(days=25)
    )
    stored = {
        HYBRID: hybrid[:320] + hybrid[360:900],
        FEW_HOURS: _generate_faulty_readings(
            make_timestamps(240, 15, START_TS), random
        ),
        OLD: _generate_faulty_readings(make_timestamps(700, 10, OLD_START_TS), random),
        FAST: [
            (ts, round(random.random() * 8, 2))
            for ts in make_timestamps(
                300, 1 / 240, START_TS + timedelta(microseconds=1)
            )
        ],
        TINY: [(ts, 3.0) for ts in after_a_gap],
        TIMELESS: [],
        VALUELESS: [(ts, None) for ts in make_timestamps(70, 30, START_TS)],
        IN_KW: [
            (ts, 5.0 if at % 6 == 0 else 5000.0 + at)
            for at, ts in enumerate(make_timestamps(420, 10, START_TS))
        ],
        NEGATIVE_RATING: [
            (ts, -0.5 * (at % 3))
            for at, ts in enumerate(make_timestamps(2, 10, START_TS))
        ],
        UNSERVED: _generate_faulty_readings(make_timestamps(230, 30, START_TS), random),
    }
    delivered = {
        HYBRID: hybrid[320:360]
        + [(ts, 7.0) for ts, _ in hybrid[100:130]]
        + hybrid[900:],
        OLD: [(OLD_START_TS + timedelta(minutes=3755), 30.0)],
        TINY: [(ts, 4.0) for ts in after_a_gap[:5]],
        NEWCOMER: [
            (ts, 12.0 * (at % 2))
            for at, ts in enumerate(make_timestamps(20, 10, START_TS))
        ],
    }
    return tuple(
        [line for park in parks.items() for line in _to_feed_lines(*park, random)]
        for parks in (stored, delivered)
    )


def _generate_scada(random: np.random.Generator) -> list[tuple]:
    """The hybrid park's control system runs five hours ahead."""
    ahead = [
        (ts + timedelta(hours=5), mw)
        for ts, mw in _generate_faulty_readings(
            make_timestamps(340, 30, START_TS), random
        )
    ]
    feeds = {
        HYBRID: ahead,
        FEW_HOURS: ahead[:100],
        TINY: [(ts, 2.0) for ts in make_timestamps(33, 60, START_TS)],
        98: ahead[:150],
    }
    lines = [line for park in feeds.items() for line in _to_feed_lines(*park, random)]
    return [
        (*line[:4], (nan, None, 0.0)[line[1] % 3], line[5], line[4], nan, -0.5)
        for line in lines
    ]


def _generate_weather(random: np.random.Generator) -> list[tuple]:
    clocks = {
        HYBRID: make_timestamps(190, 60, START_TS),
        FEW_HOURS: make_timestamps(120, 30, START_TS),
        OLD: make_timestamps(120, 60, OLD_START_TS),
    }
    clocks[99] = [START_TS]
    lines = [(TINY, 0, None, *[1.0] * 7)]
    for park_id, clock in clocks.items():
        for at, ts in enumerate(clock + clock[:10]):
            ws = {3: None, 5: nan, 7: inf, 9: -1.0}.get(at, round(wind_at(ts), 2))
            lines.append(
                (
                    park_id,
                    at,
                    ts,
                    40.0,
                    0.0,
                    nan,
                    None,
                    ws,
                    round(random.random() * 360, 1),
                    280.0,
                )
            )
    return lines + lines[::30]


def _generate_park_info() -> list[tuple]:
    return [
        (
            HYBRID,
            " Höhe ",
            100.0,
            80.0,
            60.0,
            10.0,
            10.0,
            [(5.0, 40.25, 0.25), (1.0, 2.0, 3.0)],
        ),
        (FEW_HOURS, "twin", 0.0, 100.0, None, 40.0, 0.0, []),
        (OLD, "twin", nan, 0.0, nan, 41.0, 1.0, [(100.0, 40.5, None)]),
        (TINY, None, None, None, 0.0, 40.0, 0.0, [(2.0, None, 7.0)]),
        (IN_KW, "swapped", None, None, 20.0, 0.0, 40.9, None),
        (SILENT, "silent", None, None, None, nan, 1.0, [None]),
        (NEGATIVE_RATING, "negative", -4.0, None, None, None, None, None),
        (UNSERVED, "unserved", None, 100.0, None, 40.9, 0.6, [(None, nan, 3.0)]),
    ]


def _generate_archive(random: np.random.Generator) -> list[tuple]:
    def record(ts: datetime, side: int = 3, **changes) -> dict:
        lon, lat = np.meshgrid(
            np.linspace(0, 1, side),
            np.linspace(40, 41, side)[:: 1 if side == 3 else -1],
        )
        noise = random.normal(size=(3, side, side)).round(2)
        u = noise[0] + round(wind_at(ts), 2)
        grids = {
            "lat": lat,
            "lon": lon,
            "u": u,
            "v": noise[1],
            "temperature": noise[2] + 280,
        }
        return (
            {"hour_key": f"{ts:%d%m%y%H%M}"}
            | {name: grid.tolist() for name, grid in grids.items()}
            | changes
        )

    clock = make_timestamps(120, 60, START_TS)
    level = [[3.5] * 3] * 3
    faults = [
        *(
            {"hour_key": key}
            for key in (
                None,
                "",
                "3102230000",
                "0101232400",
                "0101230000\n",
                "١٢٠٣٢٣٠٠٠٠",
            )
        ),
        *({"hour_key": key} for key in ("0101690000", "3112682359", "1203230230")),
        {"lon": None},
        {"u": None, "ws": level},
        {"u": None, "v": None, "ws": [[nan, None, 1.0]] * 3, "wd": level},
        {"temperature": [[1.0]]},
        {"lat": [[nan, None, inf]] * 3},
        {"lat": [[None, 40.0, 40.0], None, [40.5] * 3 + [41.0] * 3]},
        {"lat": [[40.0, None, 40.0], None, [40.5] * 3 + [41.0] * 3]},
        {"u": [[0.0] * 3] * 3, "v": [[0.0, None, nan]] * 3},
        dict.fromkeys(("lat", "lon", "u", "v", "temperature"), []),
    ]
    files = {
        "ecmwf_b": [record(ts) for ts in clock[:70]],
        "ecmwf_c": [record(ts, side=4) for ts in clock[60:]],
        "ecmwf_Z": [record(ts, **fault) for ts, fault in zip(clock, faults)],
        "ecmwf_é": [record(ts) for ts in clock[:5] * 2],
        "ECMWF_a": [record(clock[0])],
    }
    return [
        (name, 3 * at, entry["hour_key"], *map(entry.get, _VARIABLES))
        for name, entries in files.items()
        for at, entry in enumerate(entries)
    ]


def park_files() -> list[tuple]:
    random = np.random.default_rng(3)

    def meter(
        header: str,
        line: str,
        count: int,
        minutes: int,
        begin: datetime = START_TS,
        end: str = "\n",
    ) -> str:
        readings = _generate_faulty_readings(
            make_timestamps(count, minutes, begin), random
        )
        return end.join(
            [
                header,
                *(
                    line.format(ts=ts, mw="" if mw is None else mw)
                    for ts, mw in readings
                ),
                "",
            ]
        )

    def wind(hours: int) -> str:
        return ",WD,WS,WS\n" + "".join(
            f"{ts},{ts.hour * 9}, {wind_at(ts):.2f},0\n"
            for ts in make_timestamps(hours, 60, START_TS)
        )

    messy = [
        '﻿note,"Net Power, avg.",TIME,MW,MW_4,FINAL_OUTLIER',
        '"a, ""b""",1e0,2023-03-12T02:30, x ,é,',
        "",
        "   ",
        'note,"Net Power, avg.",TIME,MW,MW_4,FINAL_OUTLIER',
        ", NaN , 2023-03-12 02:40:00 ",
        ",5,2023-03-12 02:40",
        ",n/a,2023-03-12 02:10,1,2,3,4,5",
        ",1d,2023-03-12 02:11",
        ',"+.5","2023-03-12 02:12",5" pipe',
        ",1,2023-02-30 00:00",
        ",1,2023-03-12 24:00",
        ",1,2023-03-12",
        ",1,2023-3-12 02:13",
        ',-3.,2023-03-12 02:50,"cut, of',
    ]
    rated = json.dumps({"rated": 100, "lat": 40.1, "long": 0})
    nested = '{\n "capacity": null, "Rated": 1,\n "info": [{"CAPACITY [MW]": 1e2, "GPS Lat": 0}, 7]}\n'
    mistyped = '{"new_rated": "9", "rated": [1], "capacity": 100, "lat": true, "long": 2, "info": {"a": 1}}'
    folders = {
        "Stored Wind": {
            "b.csv": "TIME,MW\n",
            "a.v2.csv": meter("TIME,MW,n", "{ts},{mw},3", 760, 10, end="\r\n"),
            ".a.csv": "TIME,MW\n",
            "A.CSV": "TIME,MW\n",
            "0_CLEANED.csv": "TIME,MW\n",
            "0_wind_ts.csv": "TIME,MW\n",
            "timeseries_weather.csv": wind(130) + "end of export",
            "park_info.json": nested,
        },
        "_archive wind_ts": {
            "_meter.csv": meter("when,Power", "{ts:%Y-%m-%dT%H:%M},{mw}", 230, 30),
            "park_info.json": rated,
        },
        "few [hours]: 50%": {
            "m.csv": meter("TIME,MW", "{ts},{mw}", 120, 30),
            "timeseries_weather.csv": wind(40),
        },
        "Παλιό": {
            "m.csv": meter("MW,TIME", "{mw},{ts}", 450, 10, OLD_START_TS),
            "timeseries_weather.csv": "",
            "park_info.json": mistyped,
        },
        "messy": {"m.csv": "\n".join(messy), "park_info.json": rated[:-1]},
        "empty file": {
            "a.csv": "",
            "b.csv": "TIME,MW\n2023-01-01 00:00,1\n",
            "park_info.json": "",
        },
        "header only": {"a.csv": "MW,Power", "park_info.json": rated},
        "no power": {
            "a.csv": "TIME,power,mw\n",
            "timeseries_weather.csv": wind(3),
            "park_info.json": rated + " x",
        },
        "no meter": {"notes.txt": "mast moved", "park_info.json": f"[{rated}]"},
    }
    return [
        (folder, name, text)
        for folder, files in folders.items()
        for name, text in files.items()
    ]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    schema = SCHEMAS[name]
    records = [dict(zip(schema, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(schema)), folder / f"{name}.parquet"
    )


def write_tables(folder: Path) -> None:
    random = np.random.default_rng(7)
    contents = [
        *_generate_production(random),
        _generate_weather(random),
        _generate_park_info(),
        _generate_archive(random),
        park_files(),
        _generate_scada(random),
    ]
    for name, rows in zip(SCHEMAS, contents):
        write_table(folder, name, [rows[at] for at in random.permutation(len(rows))])

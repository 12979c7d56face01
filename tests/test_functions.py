import csv
from datetime import date, datetime
from math import nan

import pytest
from pyspark.sql import functions as F

from galesift import Settings
from galesift.functions import csv_text, rules, times, wind
from galesift.operators.parks import resolve_park_metadata
from galesift.sources.tables import PARK_INFO_SCHEMA
from tests.support import table

SETTINGS = Settings()


def evaluate(spark, column_fn, schema, rows):
    input_df = table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return (
        input_df.select(column_fn(*map(F.col, input_df.columns)))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_rules_use_strict_comparisons_and_never_return_null(spark):
    def evaluate_rule(rule, schema, rows):
        return evaluate(spark, lambda *columns: rule(*columns, SETTINGS), schema, rows)

    pair_schema = "a DOUBLE, b DOUBLE"
    assert evaluate_rule(rules.negative_power, "mw DOUBLE", [-0.1, -0.11, None]) == [
        False,
        True,
        False,
    ]
    assert evaluate_rule(
        rules.over_capacity, pair_schema, [(11.0, 10.0), (11.01, 10.0), (None, 10.0)]
    ) == [False, True, False]
    assert evaluate_rule(
        rules.power_without_wind, pair_schema, [(1.0, 3.5), (0.6, 3.4), (0.5, 3.4)]
    ) == [False, True, False]
    assert evaluate_rule(
        rules.high_production, pair_schema, [(3.0, 10.0), (3.01, 10.0), (None, 10.0)]
    ) == [False, True, False]
    assert evaluate_rule(
        rules.frozen, pair_schema, [(0.1, 0.0), (0.2, 0.0), (0.2, 0.0001)]
    ) == [False, True, False]


def test_wind_functions_follow_meteorological_convention(spark):
    components = [
        (0.0, -1.0),
        (-1.0, 0.0),
        (0.0, 1.0),
        (1.0, 0.0),
        (0.0, 0.0),
        (3.0, 4.0),
    ]
    bearings = evaluate(spark, wind.wind_direction, "u DOUBLE, v DOUBLE", components)
    assert bearings == pytest.approx([0, 90, 180, 270, 270, 216.869898])
    assert evaluate(
        spark, wind.wind_speed, "u DOUBLE, v DOUBLE", [(3.0, -4.0), (None, 1.0)]
    ) == [5.0, None]
    assert evaluate(
        spark, wind.angle_between, "a DOUBLE, b DOUBLE", [(350.0, 10.0), (0.0, 540.0)]
    ) == [20.0, 180.0]


def test_hour_start_truncates_dst_and_pre_epoch_timestamps(spark):
    def truncate_to_hour(text):
        return times.hour_start(text.cast("timestamp_ntz")).cast("string")

    timestamps = [
        "2023-03-12 02:59:59.999999",
        "2023-11-05 01:00:00",
        "1969-12-31 23:30:00",
    ]
    assert evaluate(spark, truncate_to_hour, "text STRING", timestamps) == [
        ts[:13] + ":00:00" for ts in timestamps
    ]


def test_weeks_end_on_sunday(spark):
    timestamps = ["2023-01-08 23:59:59", "2023-01-09 00:00:00", "2022-12-31 12:00:00"]
    week_end_dates = evaluate(
        spark,
        lambda text: times.week_end(text.cast("timestamp_ntz")),
        "text STRING",
        timestamps,
    )
    assert week_end_dates == [date(2023, 1, 8), date(2023, 1, 15), date(2023, 1, 1)]


def test_forecast_keys_parse_to_timestamp_or_null(spark):
    keys = [
        "0401231300",
        "0101690000",
        "3112682359",
        "3102230000",
        " 0401231300",
        "040123130",
        "0401231360",
        None,
    ]
    parsed = evaluate(
        spark,
        lambda key: times.parse_forecast_time(key).cast("string"),
        "key STRING",
        keys,
    )
    assert (
        parsed
        == ["2023-01-04 13:00:00", "1969-01-01 00:00:00", "2068-12-31 23:59:00"]
        + [None] * 5
    )


def test_split_fields_matches_csv_module(spark):
    lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        '5" pipe,x',
        '"",""""',
        'a,"cut, of',
        f'"{"long, " * 9000}",1',
    ]
    assert evaluate(spark, csv_text.split_fields, "line STRING", lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_quoted_fields_round_trip(spark):
    def round_trip(fields):
        return csv_text.split_fields(
            F.concat_ws(",", F.transform(fields, csv_text.quote_field))
        )

    records = [["", " a ", "é,ü"], ['"', '""', '",'], ["a\rb", "\\", ""]]
    assert evaluate(spark, round_trip, "fields ARRAY<STRING>", records) == records


def test_parse_number_accepts_only_finite_decimals(spark):
    fields = [
        " 1.5 ",
        "-.5",
        "+2.",
        "1E-2",
        "",
        "NaN",
        "inf",
        "1d",
        "0x10",
        "1,5",
        "\t1",
        "1e999",
    ]
    assert (
        evaluate(spark, csv_text.parse_number, "field STRING", fields)
        == [1.5, -0.5, 2.0, 0.01] + [None] * 8
    )


def test_capacity_and_coordinate_precedence(spark):
    raw_metadata = [
        (30.0, 20.0, 15.0, 40.0, 25.0, [(5.0, 38.0, 23.0), (1.0, 1.0, 1.0)]),
        (0.0, 20.0, None, 0.0, 25.0, [(5.0, nan, 23.0)]),
        (0.0, nan, None, 40.0, 25.0, [(5.0, 38.0, None)]),
        (None, None, 0.0, None, 25.0, [(5.0, None, None)]),
        (None, None, -3.0, None, None, []),
    ]
    parks = resolve_park_metadata(
        table(
            spark,
            [(park_id, None, *row) for park_id, row in enumerate(raw_metadata)],
            PARK_INFO_SCHEMA,
        )
    )
    assert parks.orderBy("park_id").select(
        "capacity_mw", "capacity_source", "lat", "lon"
    ).collect() == [
        (30.0, "NEW_RATED", 38.0, 23.0),
        (20.0, "RATED", 0.0, 25.0),
        (5.0, "INFO", 38.0, None),
        (10.0, "DEFAULT", None, 25.0),
        (-3.0, "CAPACITY", None, None),
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"isolated_method": "FOREST"},
        {"contamination": 0},
        {"window_rows": 1},
        {"buffer_mw": -1},
    ],
)
def test_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_timestamp_is_parsed_only_when_format_regex_matches(spark):
    examples_by_pattern = {
        "yyyy/MM/dd HH:mm": "2023/01/04 13:00",
        "MM/dd/yyyy hh:mm:ss a": "01/04/2023 01:00:00 pm",
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSS": "2023-01-04t13:00:00.0",
        "dd-MMM-yyyy HH:mm:ss": "04-JAN-2023 13:00:00",
        "yyyyMMddHHmmss": "20230104130000",
        "d.M.yy, H 'o''clock'": "4.1.23, 13 o'clock",
    }
    texts = list(examples_by_pattern.values())
    for pattern, example in examples_by_pattern.items():
        regex_matches = evaluate(
            spark,
            lambda text: text.rlike(csv_text.datetime_format_to_regex(pattern)),
            "text STRING",
            texts,
        )
        parsed = evaluate(
            spark,
            lambda text: csv_text.parse_timestamp_with_format(text, pattern),
            "text STRING",
            texts,
        )
        assert regex_matches == [text == example for text in texts]
        assert parsed == [
            datetime(2023, 1, 4, 13) if text == example else None for text in texts
        ]


def test_timestamp_formats_support_optional_sections(spark):
    texts = ["2023/01/04", "2023/01/04 13:00", "2023"]
    parsed = evaluate(
        spark,
        lambda text: csv_text.parse_timestamp_with_format(text, "yyyy/MM/dd[ HH:mm]"),
        "text STRING",
        texts,
    )
    assert parsed == [datetime(2023, 1, 4), datetime(2023, 1, 4, 13), None]

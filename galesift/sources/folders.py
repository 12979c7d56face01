"""Parse the files in park folders into typed DataFrames. The folder name becomes the ``park_id``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.functions.csv_text import (
    field_at,
    parse_number,
    parse_timestamp,
    parse_timestamp_with_format,
    split_fields,
    strip_bom,
    strip_trailing_cr,
)
from galesift.functions.numeric import finite_or_null, null_to_false
from galesift.operators.forecasts import named_values
from galesift.operators.layout import PartitionLayout
from galesift.operators.parks import resolve_park_metadata
from galesift.operators.relational import with_columns_computed_once, look_up, union_all
from galesift.operators.series import deduplicate_by_timestamp
from galesift.session import materialize
from galesift.settings import Settings
from galesift.sources.files import ParkFiles

METADATA_FILE = "park_info.json"
WEATHER_FILE = "timeseries_weather.csv"

# Production file headers: the name of the time column, and keywords that identify the power column.
TIME_HEADER = "TIME"
POWER_HEADER_KEYWORDS = ("MW", "Power")

# Approximate lower bound on the size of a line that contains a timestamp.
MIN_LINE_BYTES = 16

# The header name of each weather variable.
WEATHER_HEADERS = {
    "lat": "lat",
    "lon": "long",
    "u": "Uwind",
    "v": "Vwind",
    "ws": "WS",
    "wd": "WD",
    "temperature": "Temperature",
}

# Fields of the metadata file and of the first element of its ``info`` array. Type mismatches are read as null.
METADATA_SCHEMA = "new_rated DOUBLE, rated DOUBLE, capacity DOUBLE, lat DOUBLE, long DOUBLE, info ARRAY<STRING>"
SHEET_FIELDS = {
    "capacity_mw": "CAPACITY [MW]",
    "gps_lat": "GPS Lat",
    "gps_lon": "GPS Lon",
}
STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


class ParseResult(NamedTuple):
    """The materialized ``lines`` of fully read files, and ``park_id, file_name, error`` for the ``unreadable`` ones."""

    lines: DataFrame
    unreadable: DataFrame


def build_production_catalog(
    files: ParkFiles, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per folder with its production file (the first candidate by name) and its column layout."""
    name = F.col("file_name")
    is_candidate = name.endswith(".csv") & ~name.startswith(".")
    for word in settings.excluded_words:
        is_candidate &= ~name.contains(word)
    is_placeholder = name.isNull()
    selected = files.listing.groupBy("folder").agg(
        F.count_if(is_candidate).alias("n_candidates"),
        F.bool_or(null_to_false(name == WEATHER_FILE)).alias("has_weather_file"),
        F.min(
            F.when(
                is_candidate | is_placeholder,
                F.struct("file_name", "size", "first_line", "error"),
            )
        ).alias("file"),
    )
    return with_column_roles(
        selected.select("folder", "n_candidates", "has_weather_file", "file.*")
    )


def with_column_roles(listing: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``status``, and the names and positions of its time and power columns.

    The time column is the one named TIME, falling back to the first column. The power column is the first
    remaining column whose name contains MW or Power.
    """
    is_power = F.transform(
        "header",
        lambda name, i: (i != F.col("time_pos"))
        & name.rlike("|".join(POWER_HEADER_KEYWORDS)),
    )
    has_power_column = null_to_false(F.col("power_pos") >= 0)
    status = (
        F.when(F.col("error").isNotNull(), "UNREADABLE")
        .when(F.col("file_name").isNull(), "NO_PRODUCTION_FILE")
        .when(has_power_column, "OK")
        .otherwise("NO_POWER_COLUMN")
    )
    return (
        _with_header(listing)
        .withColumn(
            "time_pos",
            F.greatest(F.array_position("header", TIME_HEADER) - 1, F.lit(0)).cast(
                "int"
            ),
        )
        .withColumn("power_pos", (F.array_position(is_power, True) - 1).cast("int"))
        .withColumns(
            {
                "status": status,
                "time_column": F.when(has_power_column, F.get("header", "time_pos")),
                "power_column": F.when(has_power_column, F.get("header", "power_pos")),
            }
        )
    )


def parse_production_lines(
    files: ParkFiles, catalog: DataFrame, settings: Settings = Settings()
) -> ParseResult:
    """Parse each line of the catalog's usable files once, using the header of its own file.

    ``ts`` and ``mw`` are null when unparseable, ``bad_power`` distinguishes malformed from missing power
    values, and ``extras`` holds the other fields in header order. ``time_form`` is the index of the
    matching pattern in ``settings.time_formats``, or null for ISO formats.
    """
    selected = catalog.where("status = 'OK'").selectExpr(
        "folder",
        "file_name",
        "size",
        "time_pos",
        "power_pos",
        "array_except(sequence(0, size(header) - 1), array(time_pos, power_pos)) AS extra_pos",
    )
    fields = F.col("fields")
    power = field_at(fields, F.col("power_pos"))
    time = field_at(fields, F.col("time_pos"))
    fallbacks = {
        f"ts_as_{i}": parse_timestamp_with_format(time, fmt)
        for i, fmt in enumerate(settings.time_formats)
    }
    extras = F.transform("extra_pos", lambda i: field_at(fields, i))
    parsed_columns = {
        "ts": parse_timestamp(time),
        **fallbacks,
        "mw": parse_number(power),
        "extras": extras,
    }
    parsed = _read_data_lines(files, selected).withColumns(parsed_columns)
    matches = [F.when(F.col(name).isNotNull(), i) for i, name in enumerate(fallbacks)]
    format_index = (
        F.when(F.col("ts").isNull(), F.coalesce(*matches))
        if matches
        else F.lit(None).cast("int")
    )
    bad_power = F.col("mw").isNull() & ~F.trim(power).isin("", "NaN")
    lines = parsed.withColumns(
        {
            "ts": F.coalesce("ts", *fallbacks),
            "time_form": format_index,
            "bad_power": bad_power,
        }
    )
    return _keep_fully_read_files(
        catalog, lines, "mw", "extras", "raw_line", "bad_power", "time_form"
    )


def estimate_line_layout(
    listing: DataFrame, settings: Settings = Settings()
) -> PartitionLayout:
    """Estimate the partition layout from each file's ``size`` without reading it. Expects one file per park."""
    max_size = listing.agg(F.max("size")).first()[0] or 0
    return PartitionLayout(split=max_size > settings.max_task_rows * MIN_LINE_BYTES)


def deduplicate_production_lines(
    lines: DataFrame, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Keep the first line for each park and timestamp."""
    return deduplicate_by_timestamp(
        lines.select("park_id", "line_no", "ts", "mw", "extras"), layout
    ).drop("line_no")


def deduplicate_with_time_format(lines: DataFrame) -> DataFrame:
    """Return the power and ``time_form`` of the first line for each park and timestamp.

    A high ``n_lines`` indicates that the timestamp format is too coarse.
    """
    first_values = [
        F.min_by(name, "line_no").alias(name) for name in ("mw", "time_form")
    ]
    return (
        lines.where("ts IS NOT NULL")
        .groupBy("park_id", "ts")
        .agg(*first_values, F.count("*").alias("n_lines"))
    )


def get_quarantined_lines(production: ParseResult, *others: ParseResult) -> DataFrame:
    """Return production lines with unparseable timestamps (including repeated headers) and all unreadable files."""
    files = union_all(parsed.unreadable for parsed in (production, *others))
    file_errors = files.selectExpr(
        "park_id", "file_name", "'UNREADABLE_FILE' AS reason", "error AS raw_line"
    )
    return union_all(
        [
            _format_rejects(production.lines.where("ts IS NULL"), F.lit("BAD_TIME")),
            file_errors,
        ]
    )


def get_rejected_lines(production: ParseResult) -> DataFrame:
    """Return `get_quarantined_lines` plus dropped duplicates (REPEATED_TIME) and nulled power values (BAD_POWER)."""
    lines = production.lines
    timestamped = lines.where("ts IS NOT NULL")
    counts = timestamped.groupBy("park_id", "ts").agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("n")
    )
    reason = F.when(F.col("line_no") > F.col("first_line_no"), "REPEATED_TIME").when(
        F.col("bad_power"), "BAD_POWER"
    )
    classified = _format_rejects(
        timestamped.join(counts.where("n > 1"), ["park_id", "ts"], "left"), reason
    )
    return union_all(
        [get_quarantined_lines(production), classified.where("reason IS NOT NULL")]
    )


def load_weather_files(
    files: ParkFiles, settings: Settings = Settings()
) -> ParseResult:
    """Parse all weather files, keeping the first line per timestamp. No variables are derived.

    The first column is the timestamp. Variables not in `WEATHER_HEADERS` go into ``extras`` as `named_values`.
    For duplicate column names, the first occurrence is used.
    """
    variable_names = F.slice("header", 2, F.size("header"))

    def find_position(header: Column | str) -> Column:
        return F.nullif(F.array_position(variable_names, header), F.lit(0)).cast("int")

    extra_names = F.sort_array(
        F.array_except(variable_names, F.lit(list(WEATHER_HEADERS.values())))
    )
    listing = _with_header(files.listing.where(F.col("file_name") == WEATHER_FILE))
    selected = listing.where("error IS NULL").select(
        "folder",
        "file_name",
        "size",
        *[
            find_position(header).alias(f"{name}_pos")
            for name, header in WEATHER_HEADERS.items()
        ],
        extra_names.alias("further"),
        F.transform(extra_names, find_position).alias("further_pos"),
    )
    parsed = with_columns_computed_once(
        _read_data_lines(files, selected),
        ts=_parse_timestamp(F.get("fields", 0), settings),
        **{
            name: parse_number(F.get("fields", f"{name}_pos"))
            for name in WEATHER_HEADERS
        },
        extras=named_values(
            F.col("further"),
            F.transform("further_pos", lambda i: parse_number(F.get("fields", i))),
        ),
    )
    lines, unreadable = _keep_fully_read_files(
        listing, parsed, *WEATHER_HEADERS, "extras"
    )
    return ParseResult(
        deduplicate_by_timestamp(
            lines.drop("file_name"), estimate_line_layout(listing, settings)
        ).drop("line_no"),
        unreadable,
    )


def exclude_unreadable_parks(lines: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Drop the lines of parks that have an unreadable file. Skip the join in the common case that there are none."""
    n_files = unreadable.count()
    return (
        look_up(lines, unreadable.select("park_id"), ["park_id"], "left_anti", n_files)
        if n_files
        else lines
    )


def load_park_metadata(files: ParkFiles, settings: Settings = Settings()) -> DataFrame:
    """Return one row per folder: ``record_state`` (OK, MISSING or UNREADABLE) and `resolve_park_metadata` output."""
    selected = files.listing.where(F.col("file_name") == METADATA_FILE).select(
        "folder", "file_name", "size"
    )
    text = strip_bom(F.col("text"))
    docs = files.pieces(selected, whole=True).select(
        "folder", F.when(_is_single_json_object(text), text).alias("json")
    )
    sheet_schema = ", ".join(f"`{key}` DOUBLE" for key in SHEET_FIELDS.values())
    folders = (
        files.listing.select("folder")
        .distinct()
        .join(docs.withColumn("found", F.lit(True)), "folder", "left")
        .withColumn("record", F.from_json("json", METADATA_SCHEMA, STRICT_JSON_OPTIONS))
        .withColumn(
            "sheet",
            F.from_json(F.get("record.info", 0), sheet_schema, STRICT_JSON_OPTIONS),
        )
    )

    def get_sheet_field(key: str) -> Column:
        """Read a field of ``info[0]``. The JSON path check rejects strings that only contain an encoded object."""
        return F.when(
            F.get_json_object("json", f"$.info[0]['{key}']").isNotNull(),
            finite_or_null(F.col("sheet")[key]),
        )

    state = (
        F.when(F.col("json").isNotNull(), "OK")
        .when(F.col("found"), "UNREADABLE")
        .otherwise("MISSING")
    )
    park_info = folders.select(
        F.col("folder").alias("park_id"),
        state.alias("record_state"),
        *[
            finite_or_null(F.col("record")[name]).alias(name)
            for name in ("new_rated", "rated", "capacity", "lat")
        ],
        finite_or_null("record.long").alias("lon"),
        F.array(
            F.struct(
                *[
                    get_sheet_field(key).alias(name)
                    for name, key in SHEET_FIELDS.items()
                ]
            )
        ).alias("info"),
    )
    return resolve_park_metadata(park_info, settings)


def _is_single_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object.

    Spark's parser ignores anything after the first value, so the text is wrapped once in an object and once in an
    array, each followed by a sentinel field. Trailing content cannot be valid in both contexts.
    """

    def parses_when_wrapped(prefix: str, suffix: str, data_type: str) -> Column:
        wrapped = F.concat(
            F.lit('{"value":' + prefix), text, F.lit(suffix + ',"complete":true}')
        )
        parsed = F.from_json(
            wrapped,
            f"value {data_type}, complete BOOLEAN, corrupt STRING",
            STRICT_JSON_OPTIONS,
        )
        return (
            parsed["value"].isNotNull()
            & parsed["complete"]
            & parsed["corrupt"].isNull()
        )

    return parses_when_wrapped("", "", "STRUCT<any: STRING>") & parses_when_wrapped(
        "[", "]", "ARRAY<STRUCT<any: STRING>>"
    )


def _parse_timestamp(field: Column, settings: Settings) -> Column:
    return F.coalesce(
        parse_timestamp(field),
        *[parse_timestamp_with_format(field, fmt) for fmt in settings.time_formats],
    )


def _keep_fully_read_files(
    listing: DataFrame, parsed: DataFrame, *columns: str
) -> ParseResult:
    """Materialize the parsed output of `_read_data_lines`, excluding any file with an unreadable chunk."""
    lines = materialize(
        parsed.select("park_id", "line_no", "ts", *columns, "file_name", "error")
    )
    read_errors = (
        lines.where("error IS NOT NULL")
        .groupBy("park_id", "file_name")
        .agg(F.min("error").alias("error"))
    )
    listing_errors = listing.where("error IS NOT NULL").selectExpr(
        "folder AS park_id", "file_name", "error"
    )
    unreadable = materialize(union_all([read_errors, listing_errors]))
    return ParseResult(
        exclude_unreadable_parks(lines.drop("error"), unreadable), unreadable
    )


def _with_header(listing: DataFrame) -> DataFrame:
    return listing.withColumn(
        "header", split_fields(strip_trailing_cr(strip_bom(F.col("first_line"))))
    ).drop("first_line")


def _read_data_lines(files: ParkFiles, selected: DataFrame) -> DataFrame:
    """Read the non-blank lines after the header as ``raw_line`` and ``fields``, with their physical ``line_no``.

    An unreadable chunk produces one row with its ``error``.
    """
    return (
        files.pieces(selected)
        .select("*", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .drop("text")
        .withColumns(
            {
                "line_no": F.expr("lines_before + at + 1"),
                "raw_line": strip_trailing_cr(F.col("line")),
            }
        )
        .where("line_no > 1 AND trim(raw_line) != '' OR error IS NOT NULL")
        .withColumns(
            {"park_id": F.col("folder"), "fields": split_fields(F.col("raw_line"))}
        )
    )


def _format_rejects(lines: DataFrame, reason: Column) -> DataFrame:
    return lines.select(
        "park_id", "line_no", "file_name", reason.alias("reason"), "raw_line"
    )

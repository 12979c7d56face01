"""Validation and flattening of records from the gridded forecast archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.functions.numeric import null_to_false, is_finite, nan_to_null
from galesift.functions.times import parse_forecast_time
from galesift.functions.wind import wind_direction, wind_speed
from galesift.operators.relational import with_columns_computed_once

# Only files with this name prefix contain forecasts.
FORECAST_FILE_PREFIX = "ecmwf_"

VARIABLES = ("lat", "lon", "u", "v", "ws", "wd", "temperature")
RECORD_ORDER_COLUMNS = ("source_file", "entry_pos")
NAMED_VALUES_TYPE = "ARRAY<STRUCT<name: STRING, value: DOUBLE>>"


def get_grid_columns(records: DataFrame) -> list[str]:
    """Return the grid column names. Grids not in `VARIABLES` are validated for size and passed through."""
    return [name for name, dtype in records.dtypes if dtype.startswith("array<")]


def validate_records(archive: DataFrame) -> DataFrame:
    """Add each record's ``ts``, ``status`` and ``n_cells``, and flatten every grid in row-major order.

    The status is OK or the first validation error. An invalid record never invalidates the rest of its file.
    """
    grid_columns = get_grid_columns(archive)
    flattened = with_columns_computed_once(
        archive, **{name: F.flatten(F.array_compact(name)) for name in grid_columns}
    )
    sizes = [F.array_size(name) for name in grid_columns]
    has_grids = F.expr(
        "lat IS NOT NULL AND lon IS NOT NULL AND (u IS NOT NULL AND v IS NOT NULL OR ws IS NOT NULL AND wd IS NOT NULL)"
    )
    has_coordinates = F.exists(
        F.arrays_zip("lat", "lon"),
        lambda cell: is_finite(cell["lat"]) & is_finite(cell["lon"]),
    )
    status = (
        F.when(~F.col("source_file").startswith(FORECAST_FILE_PREFIX), "IGNORED_FILE")
        .when(F.col("ts").isNull(), "BAD_KEY")
        .when(~has_grids, "MISSING_GRID")
        .when(F.least(*sizes) != F.greatest(*sizes), "SIZE_MISMATCH")
        .when(~null_to_false(has_coordinates), "NO_COORDINATES")
        .otherwise("OK")
    )
    return (
        flattened.withColumn("ts", parse_forecast_time(F.col("hour_key")))
        .withColumn("status", status)
        .withColumn(
            "n_cells", F.when(F.col("status") == "OK", F.array_size("lat")).cast("long")
        )
    )


def deduplicate_records(validated: DataFrame) -> DataFrame:
    """Keep the first valid record per timestamp, by file name and then position, since forecast runs overlap."""
    row_number = F.row_number().over(
        Window.partitionBy("ts").orderBy(*RECORD_ORDER_COLUMNS)
    )
    return (
        validated.where("status = 'OK'")
        .withColumn("place", row_number)
        .where("place = 1")
        .drop("place")
    )


def build_record_report(validated: DataFrame) -> DataFrame:
    """Return one row per record, without its grids. ``is_first`` marks the records kept by deduplication."""
    report = validated.select(*RECORD_ORDER_COLUMNS, "ts", "status", "n_cells")
    first_records = deduplicate_records(report).select(
        *RECORD_ORDER_COLUMNS, F.lit(True).alias("is_first")
    )
    return report.join(first_records, list(RECORD_ORDER_COLUMNS), "left").withColumn(
        "is_first", null_to_false("is_first")
    )


def cell_values(validated: DataFrame) -> list[Column]:
    """Return column expressions for a validated record's variables at ``cell_pos``.

    Wind speed and direction are derived only if the record lacks the corresponding grid. Missing values
    in a supplied grid are not filled.
    """
    values = {
        name: nan_to_null(F.get(name, "cell_pos"))
        for name in get_grid_columns(validated)
    }
    for name, derive in (("ws", wind_speed), ("wd", wind_direction)):
        derived = nan_to_null(derive(values["u"], values["v"]))
        values[name] = F.when(F.col(name).isNull(), derived).otherwise(values[name])
    return [value.alias(name) for name, value in values.items()]


def named_values(names: Column, values: Column) -> Column:
    """Zip extra weather variables into an array of ``name, value``, dropping null values. ``names`` must be sorted."""
    return F.filter(
        F.arrays_zip(names, values).cast(NAMED_VALUES_TYPE),
        lambda pair: pair["value"].isNotNull(),
    )


def explode_grid_cells(validated: DataFrame) -> DataFrame:
    """Explode each valid record into one row per grid cell."""
    positions = F.explode(F.sequence(F.lit(0), F.array_size("lat") - 1))
    cells = validated.where("status = 'OK'").withColumn("cell_pos", positions)
    return cells.select(
        *RECORD_ORDER_COLUMNS,
        F.col("cell_pos").cast("long"),
        "ts",
        *cell_values(validated),
    )

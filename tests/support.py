"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import os
import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from galesift.session import session_builder

START = datetime(2023, 1, 2)


def local_session() -> SparkSession:
    """Return a local SparkSession whose time zone observes DST, to expose time zone dependencies."""
    return (
        session_builder()
        .master("local[*]")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by all non-nested columns (doubles last) for a deterministic row order."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_cols = [
        field.name
        for field in arrow_table.schema
        if not pa.types.is_nested(field.type) and field.type != pa.float64()
    ]
    double_cols = [
        field.name for field in arrow_table.schema if field.type == pa.float64()
    ]
    return arrow_table.sort_by(
        [(name, "ascending") for name in exact_cols + double_cols]
    ).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 2e-9,
) -> None:
    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual),
        to_sorted_pandas(expected),
        rtol=tolerance / 1000,
        atol=tolerance,
    )


def make_timestamps(
    count: int, minutes: float = 10, start: datetime = START
) -> list[datetime]:
    return [start + timedelta(minutes=minutes * step) for step in range(count)]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def make_production_df(
    spark: SparkSession,
    mw_by_park: dict[int, Sequence[float | None]],
    minutes: float = 10,
) -> DataFrame:
    """Build a production DataFrame with each park's values at a fixed interval."""
    rows = [
        (park_id, line_no, ts, None if mw is None else float(mw))
        for park_id, values in mw_by_park.items()
        for line_no, (ts, mw) in enumerate(
            zip(make_timestamps(len(values), minutes), values)
        )
    ]
    return table(
        spark, rows, "park_id BIGINT, line_no BIGINT, ts TIMESTAMP_NTZ, mw DOUBLE"
    )


def make_wind_df(
    spark: SparkSession, speeds: Sequence[float], park_ids: Iterable[int]
) -> DataFrame:
    """Build a weather DataFrame with the same hourly wind speeds for each park."""
    rows = [
        (park_id, ts, float(ws), 90.0)
        for park_id in park_ids
        for ts, ws in zip(make_timestamps(len(speeds), 60), speeds)
    ]
    return table(spark, rows, "park_id BIGINT, ts TIMESTAMP_NTZ, ws DOUBLE, wd DOUBLE")


def make_capacities_df(
    spark: SparkSession, capacity_by_park: dict[int, float]
) -> DataFrame:
    rows = [
        (park_id, float(mw), "RATED", None, None)
        for park_id, mw in capacity_by_park.items()
    ]
    return table(
        spark,
        rows,
        "park_id BIGINT, capacity_mw DOUBLE, capacity_source STRING, lat DOUBLE, lon DOUBLE",
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*(order_by or ("park_id", "ts"))).collect()]


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def broadcast_join_keys(df: DataFrame) -> set[str]:
    """Return the join key names of all broadcast hash joins in the physical plan."""
    joins = re.findall(r"BroadcastHashJoin \[(.*?)\]", physical_plan(df))
    return {name for keys in joins for name in re.findall(r"(\w+)#\d+", keys)}


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that is incremented each time a row is read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its Parquet scans. The plan must have no shuffles."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = (
        plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).collectLeaves()
    scans = (
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under a folder, recursively, to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }

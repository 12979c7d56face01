"""Rolling window statistics over readings.

Window frames are row-based rather than time-based, and skip excluded rows. Spark re-aggregates a sliding
frame for every row, which is slow for 60-row frames, so Spark splits the series into bounded blocks and
numpy computes the rolling statistics within each block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from galesift.operators.layout import PartitionLayout


class WindowFrame(NamedTuple):
    """A window frame covering the current row, ``before`` preceding rows and ``after`` following rows."""

    before: int
    after: int

    @classmethod
    def centred(cls, window_size: int) -> WindowFrame:
        return cls(window_size // 2, (window_size - 1) // 2)

    @classmethod
    def trailing(cls, window_size: int) -> WindowFrame:
        return cls(window_size - 1, 0)

    @property
    def rows(self) -> int:
        return self.before + 1 + self.after


def sliding_moments(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample standard deviation of each sliding window; NaN unless all its values are finite.

    Windows are built by merging shorter windows of doubling length (Chan, Golub and LeVeque, 1979). Unlike
    running sums, this avoids catastrophic cancellation, so a constant window has a standard deviation of
    exactly 0, and a window's result does not depend on where the array starts.
    """

    def merge_moments(left: tuple, right: tuple) -> tuple:
        (n_left, mean_left, m2_left), (n_right, mean_right, m2_right) = left, right
        n = n_left + n_right
        delta = mean_right[n_left:] - mean_left[:-n_right]
        m2 = (
            m2_left[:-n_right]
            + m2_right[n_left:]
            + delta * delta * (n_left * n_right / n)
        )
        return n, mean_left[:-n_right] + delta * (n_right / n), m2

    base_moments = moments = (
        1,
        np.where(np.isfinite(values), values, np.nan),
        np.zeros(len(values)),
    )
    with np.errstate(over="ignore", invalid="ignore"):
        for bit in bin(window_size)[3:]:
            moments = merge_moments(moments, moments)
            if bit == "1":
                moments = merge_moments(moments, base_moments)
    return moments[1], np.sqrt(moments[2] / (window_size - 1))


def align_to_frame(
    statistic: np.ndarray, frame: WindowFrame, length: int
) -> np.ndarray:
    """Align each window's statistic with the frame's current row, padding the edges with NaN."""
    aligned = np.full(length, np.nan)
    aligned[frame.before : frame.before + len(statistic)] = statistic
    return aligned


def map_series(
    df: DataFrame,
    layout: PartitionLayout,
    compute_fn: Callable[[pa.Table], Mapping[str, pa.Array]],
    output_types: Mapping[str, DataType],
    overlap: WindowFrame,
    counted: Column | None = None,
) -> DataFrame:
    """Add the columns that ``compute_fn`` derives from ``ts`` and ``mw`` for each block of a park's series.

    ``compute_fn`` receives the rows that satisfy ``counted``, sorted by timestamp, and may look behind and
    ahead of each row by up to ``overlap``. Other rows are kept, with nulls in the new columns.
    """
    counted = F.lit(True) if counted is None else counted
    input_cols = df.columns
    output_cols = list(output_types)

    def process_block(block: pa.Table) -> pa.Table:
        block = block.take(np.argsort(block["ts"].to_numpy().view(np.int64)))
        is_counted = block["_counted"].to_numpy()
        results = compute_fn(block.select(["ts", "mw"]).filter(is_counted))
        result_idx = pa.array(np.cumsum(is_counted) - 1, mask=~is_counted)
        columns = [block[name] for name in input_cols] + [
            results[name].take(result_idx) for name in output_cols
        ]
        return pa.table(columns, names=input_cols + output_cols).filter(block["owned"])

    schema = StructType(
        df.schema.fields
        + [StructField(name, dtype) for name, dtype in output_types.items()]
    )
    blocks = layout.blocks(df, overlap.before, overlap.after, counted).withColumn(
        "_counted", counted
    )
    return blocks.groupBy(*layout.block_key).applyInArrow(process_block, schema)


def rolling(
    df: DataFrame,
    layout: PartitionLayout,
    frames: Mapping[str, WindowFrame],
    lags: Mapping[str, tuple[str, int]] | None = None,
    counted: Column | None = None,
) -> DataFrame:
    """Add ``<name>_mean`` and ``<name>_std`` of ``mw`` per frame; null unless the frame is complete and all finite.

    ``lags`` maps additional column names to ``(column, offset)``: the value of ``ts``, ``mw`` or one of
    the statistics, lagged by ``offset`` rows that satisfy ``counted``.
    """
    lags = lags or {}

    def compute_rolling_stats(series: pa.Table) -> dict[str, pa.Array]:
        mw = series["mw"].to_numpy()
        moments = {
            size: sliding_moments(mw, size)
            for size in {frame.rows for frame in frames.values()}
        }
        results = {"ts": series["ts"], "mw": series["mw"]}
        for name, frame in frames.items():
            for suffix, statistic in zip(("mean", "std"), moments[frame.rows]):
                results[f"{name}_{suffix}"] = pa.array(
                    align_to_frame(statistic, frame, len(mw)), from_pandas=True
                )
        for name, (column, offset) in lags.items():
            source_idx = np.arange(len(mw)) - offset
            results[name] = results[column].take(
                pa.array(source_idx, mask=source_idx < 0)
            )
        return results

    output_types = {
        f"{name}_{suffix}": DoubleType()
        for name in frames
        for suffix in ("mean", "std")
    }
    output_types |= {
        name: output_types.get(column) or df.schema[column].dataType
        for name, (column, _) in lags.items()
    }
    overlap = WindowFrame(
        max(frame.before for frame in frames.values())
        + max((offset for _, offset in lags.values()), default=0),
        max(frame.after for frame in frames.values()),
    )
    return map_series(df, layout, compute_rolling_stats, output_types, overlap, counted)

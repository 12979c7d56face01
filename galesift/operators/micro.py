"""The micro checks: spikes, dips and frozen meters among the readings that no macro rule has flagged."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from galesift.functions import rules
from galesift.operators.layout import Layout
from galesift.operators.relational import union_all
from galesift.operators.rolling import (
    Frame,
    aligned,
    map_series,
    rolling,
    sliding_moments,
)
from galesift.session import materialize
from galesift.settings import Settings

FLAGS = ("is_macro_outlier", "is_micro_outlier", "final_outlier")


def micro_checks(
    rows: DataFrame, sigma: Column | float, settings: Settings, layout: Layout
) -> DataFrame:
    """Check readings that carry ``is_macro_outlier`` against their neighbours.

    Adds ``is_micro_outlier`` and ``final_outlier``, and the evidence for them: ``roll_mean``,
    ``roll_std``, ``band_low``, ``band_high``, ``verdict`` and ``frozen``. Macro rows take no part in any
    frame and have no verdict. A reading without power is not flagged, but silences the frames it is in.
    """
    mw = F.col("mw")
    checked = ~F.col("is_macro_outlier")
    frames = {
        "roll": Frame.centred(settings.window_rows),
        "trail": Frame.trailing(settings.frozen_rows),
    }
    low, high = rules.band(
        F.col("roll_mean"), F.col("roll_std"), sigma, settings.buffer_mw
    )
    evidence = {
        "band_low": low,
        "band_high": high,
        "verdict": F.when(checked, rules.band_verdict(mw, low, high)),
        "frozen": rules.frozen(mw, F.col("trail_std"), settings),
    }
    return (
        rolling(rows, layout, frames, counted=checked)
        .withColumns(evidence)
        .withColumn(
            "is_micro_outlier",
            checked & F.expr("frozen OR verdict IN ('SPIKE', 'DIP')"),
        )
        .withColumn("final_outlier", F.expr("is_macro_outlier OR is_micro_outlier"))
        .drop("trail_mean", "trail_std")
    )


def frozen_readings(rows: DataFrame, settings: Settings, layout: Layout) -> DataFrame:
    """Keep the rows at which the meter is frozen.

    Adds ``frame_start_ts``, the time of the frame's first row, and ``is_onset``, which is true where
    the row before was not frozen.
    """
    frame = Frame.trailing(settings.frozen_rows)
    lags = {
        "frame_start_ts": ("ts", frame.before),
        "last_mw": ("mw", 1),
        "last_std": ("trail_std", 1),
    }
    was_frozen = rules.frozen(F.col("last_mw"), F.col("last_std"), settings)
    return (
        rolling(rows, layout, {"trail": frame}, lags)
        .where(rules.frozen(F.col("mw"), F.col("trail_std"), settings))
        .select(*rows.columns, "frame_start_ts", (~was_frozen).alias("is_onset"))
    )


def peel_spikes(
    rows: DataFrame, sigma: float, passes: int, settings: Settings, layout: Layout
) -> DataFrame:
    """Repeat the band check, each time without the rows found so far, and keep the rows found.

    A tall spike widens its neighbours' bands and so hides smaller faults. Adds ``round_no``, the pass
    that found the row, and its ``verdict``.

    Parks that fit a task run all passes there. Removing rows widens what a frame reaches, so split parks
    are cut into blocks anew for each pass, until one finds nothing.
    """
    if layout.split:
        found = []
        for number in range(1, passes + 1):
            judged = materialize(_peel(rows, sigma, [number], settings, layout))
            found.append(judged.where("found != 0"))
            if found[-1].isEmpty():
                break
            rows = judged.where("found = 0").drop("found")
    else:
        found = [
            _peel(rows, sigma, range(1, passes + 1), settings, layout).where(
                "found != 0"
            )
        ]
    verdicts = {
        "round_no": F.abs("found"),
        "verdict": F.expr("IF(found > 0, 'SPIKE', 'DIP')"),
    }
    return union_all(found).withColumns(verdicts).drop("found")


def _peel(
    rows: DataFrame,
    sigma: float,
    passes: Sequence[int],
    settings: Settings,
    layout: Layout,
) -> DataFrame:
    """Add ``found``: the number of the pass that finds the row, negative for a dip, or else 0."""
    frame = Frame.centred(settings.window_rows)
    buffer_mw = settings.buffer_mw

    def compute(series: pa.Table) -> dict[str, pa.Array]:
        mw = series["mw"].to_numpy()
        found = np.zeros(len(mw), np.int32)
        left = np.arange(len(mw))
        for number in passes:
            values = mw[left]
            mean, std = (
                aligned(moment, frame, len(values))
                for moment in sliding_moments(values, frame.rows)
            )
            low, high = rules.band(mean, std, sigma, buffer_mw)
            side = (values > high).astype(np.int32) - (values < low)
            if not side.any():
                break
            found[left] = side * number
            left = left[side == 0]
        return {"found": pa.array(found)}

    return map_series(rows, layout, compute, {"found": IntegerType()}, frame)

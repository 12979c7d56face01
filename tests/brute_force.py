"""Brute-force reference implementations of the detector steps, processing one park at a time."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd


def micro_flags(mw: list[float], macro_flags: list[bool], sigma: float) -> list[bool]:
    valid_indices = [
        index for index, is_macro in enumerate(macro_flags) if not is_macro
    ]
    values = np.array([mw[index] for index in valid_indices], float)

    def get_complete_window(start: int) -> np.ndarray | None:
        window = values[max(start, 0) : start + 60]
        return window if len(window) == 60 and np.isfinite(window).all() else None

    flags = [False] * len(mw)
    for position, index in enumerate(valid_indices):
        centred = get_complete_window(position - 30)
        trailing = get_complete_window(position - 59)
        is_outside_band = centred is not None and abs(
            mw[index] - centred.mean()
        ) > sigma * (centred.std(ddof=1) + 1.5)
        is_frozen = (
            trailing is not None and trailing.std(ddof=1) < 0.0001 and mw[index] > 0.1
        )
        flags[index] = bool(is_outside_band or is_frozen)
    return flags


def with_micro_outlier_flags(readings: pd.DataFrame, sigma: float) -> pd.DataFrame:
    readings = readings.sort_values(["park_id", "ts"], ignore_index=True)
    parks = readings.groupby("park_id")
    flags = [
        flag
        for _, park in parks
        for flag in micro_flags(list(park.mw), list(park.is_macro_outlier), sigma)
    ]
    return readings.assign(
        is_micro_outlier=flags,
        final_outlier=readings.is_macro_outlier | np.array(flags),
    )


def summary(flagged: pd.DataFrame) -> dict:
    week_end_dates = flagged.ts.map(
        lambda ts: (ts + pd.Timedelta(days=6 - ts.weekday())).date()
    )
    weekly_outlier_counts = flagged.final_outlier.groupby(week_end_dates).sum()
    return {
        "data_year": flagged.ts.min().year,
        "n_readings": len(flagged),
        "outlier_pct": 100 * int(flagged.final_outlier.sum()) / len(flagged),
        "worst_week_end": weekly_outlier_counts.idxmax(),
    }


def average_path_length(n_rows: int) -> float:
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def forest_scores(points: np.ndarray, trees: int, seed: int = 0) -> np.ndarray:
    """Score points with a recursive Isolation Forest using its own RNG. Scores converge as the tree count grows."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        accumulate_path_lengths(
            sample[sample[:, feature] <= split],
            indices[points[indices, feature] <= split],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > split],
            indices[points[indices, feature] > split],
            depth + 1,
        )

    for _ in range(trees):
        accumulate_path_lengths(
            points[rng.permutation(len(points))[:sample_size]],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / trees / average_path_length(sample_size))


def score_with_stored_trees(trees: list[dict[int, dict]], point: dict) -> float:
    """Compute one point's anomaly score from stored trees, each a mapping of node ID to node."""

    def get_path_length(nodes: dict[int, dict]) -> float:
        node_id = 1
        while nodes[node_id]["feature"] is not None:
            node_id = 2 * node_id + int(
                point[nodes[node_id]["feature"]] > nodes[node_id]["split_value"]
            )
        return node_id.bit_length() - 1 + average_path_length(nodes[node_id]["n_rows"])

    return 2 ** (
        -statistics.fmean(map(get_path_length, trees))
        / average_path_length(trees[0][1]["n_rows"])
    )

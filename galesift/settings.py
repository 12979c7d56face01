"""Detector thresholds, model parameters and park folder conventions."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from importlib import resources

ISOLATED_METHODS = ("ISO_FOREST", "STATISTICAL")
SITE_CONFIG = tomllib.loads(
    resources.files(__package__).joinpath("site.toml").read_text(encoding="utf-8")
)


@dataclass(frozen=True)
class ForestSpec:
    """Feature columns and hyperparameters of a per-park Isolation Forest."""

    features: tuple[str, ...]
    time: str
    trees: int
    seed: int
    min_rows: int
    sample_rows: int = 256

    def __post_init__(self) -> None:
        if self.trees < 1 or min(self.min_rows, self.sample_rows) < 2:
            raise ValueError("a forest needs at least one tree and two rows")


@dataclass(frozen=True)
class Settings:
    """All tunable parameters. Power is in MW and wind speed in m/s; comparisons are strict."""

    # Physical rules.
    default_capacity_mw: float = 10.0
    negative_mw: float = -0.1
    over_capacity_factor: float = 1.1
    cut_in_speed: float = 3.5
    idle_mw: float = 0.5
    high_production_factor: float = 0.3

    # Spikes and dips lie outside mean +/- sigma * (stddev + buffer) over a centred window.
    window_rows: int = 60
    buffer_mw: float = 1.5
    hybrid_sigma: float = 5.0
    forest_sigma: float = 4.5
    statistical_sigma: float = 3.5

    # A meter is frozen when power is nearly constant over a trailing window while the park is producing.
    frozen_rows: int = 60
    frozen_std: float = 0.0001
    frozen_min_mw: float = 0.1

    # Isolation Forests flag the most anomalous `contamination` fraction of a park's rows.
    contamination: float = 0.04
    weather_forest: ForestSpec = ForestSpec(
        ("mw", "ws", "wd"), "hour_ts", trees=200, seed=42, min_rows=100
    )
    power_forest: ForestSpec = ForestSpec(
        ("mw", "hour_of_day"), "ts", trees=100, seed=50, min_rows=101
    )

    # A park is routed to the weather-aware detector if its data starts in `hybrid_year` and shares enough
    # timestamps with its weather data. Other parks use the power-only detector named by `isolated_method`.
    hybrid_year: int = 2023
    min_common_times: int = 25
    isolated_method: str = "ISO_FOREST"

    # A CSV whose name contains any of `excluded_words` is not a production file. Timestamps are parsed as ISO with
    # minute or second precision, falling back to the first matching Spark datetime pattern in `time_formats`.
    excluded_words: tuple[str, ...] = tuple(SITE_CONFIG["excluded_words"])
    time_formats: tuple[str, ...] = ()

    # Longer series are split into blocks that are processed in parallel. This never affects results.
    max_task_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.isolated_method not in ISOLATED_METHODS:
            raise ValueError(
                f"unknown isolated method {self.isolated_method!r}; use one of {ISOLATED_METHODS}"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must lie in (0, 0.5]")
        if min(self.window_rows, self.frozen_rows) < 2:
            raise ValueError("a frame needs at least two rows")
        if (
            min(self.hybrid_sigma, self.forest_sigma, self.statistical_sigma) <= 0
            or self.buffer_mw < 0
        ):
            raise ValueError(
                "sigma must be positive and the buffer must not be negative"
            )
        if self.max_task_rows < 1:
            raise ValueError("max_task_rows must be positive")

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galesift import Fleet, Settings
from galesift.operators.detectors import statistical_evidence
from galesift.operators.layout import PartitionLayout
from galesift.operators.micro import find_spikes_iteratively
from galesift.operators.rolling import WindowFrame, align_to_frame, sliding_moments
from tests.support import (
    assert_same_rows,
    make_capacities_df,
    column,
    to_sorted_pandas,
    make_production_df,
)

SERIES = {
    "ramp": list(range(60)),
    "small jump": [0] * 100 + [9.8] + [0] * 99,
    "large jump": [0] * 100 + [10] + [0] * 99,
    "dip": [40 + i % 2 for i in range(50)] + [1] + [40 + i % 2 for i in range(50)],
    "plateau": [5] * 70,
    "idle plateau": [0.1] * 70,
    "short plateau": [5] * 59,
    "plateau around a macro row": [5] * 30 + [-7] + [5] * 30,
    "plateau around a null": [5] * 30 + [None] + [5] * 30,
}


@pytest.fixture(scope="module")
def evidence(spark):
    parks = make_capacities_df(spark, dict.fromkeys(range(len(SERIES)), 100))
    diagnostics = to_sorted_pandas(
        statistical_evidence(
            Fleet(make_production_df(spark, dict(enumerate(SERIES.values()))), parks)
        )
    )
    return {
        name: diagnostics[diagnostics.park_id == park_id].reset_index()
        for park_id, name in enumerate(SERIES)
    }


def test_centred_window_spans_30_preceding_and_29_following_rows(evidence):
    full_windows = evidence["ramp"].dropna(subset="roll_mean")
    assert list(full_windows.index) == [30]
    assert (full_windows.roll_mean[30], full_windows.roll_std[30]) == pytest.approx(
        (29.5, 305**0.5)
    )


@pytest.mark.parametrize(
    "name, flagged",
    [
        ("small jump", []),
        ("large jump", [100]),
        ("dip", [50]),
        ("plateau", list(range(59, 70))),
        ("idle plateau", []),
        ("short plateau", []),
        ("plateau around a macro row", [60]),
        ("plateau around a null", []),
    ],
)
def test_micro_outlier_flags(evidence, name, flagged):
    assert list(np.flatnonzero(evidence[name].is_micro_outlier)) == flagged


@settings(deadline=None, database=None)
@given(
    st.lists(st.floats(-1e5, 1e5) | st.sampled_from([np.nan, np.inf]), max_size=40),
    st.integers(2, 13),
)
def test_sliding_moments_match_per_window_mean_and_std(values, size):
    mean, std = sliding_moments(np.array(values, float), size)
    cleaned = np.nan_to_num(values, nan=np.nan, posinf=np.nan)
    windows = [cleaned[start : start + size] for start in range(len(values) - size + 1)]
    np.testing.assert_allclose(mean, [window.mean() for window in windows], atol=1e-9)
    np.testing.assert_allclose(
        std, [window.std(ddof=1) for window in windows], atol=1e-9
    )


@pytest.mark.parametrize("size", [7, 60])
def test_centred_window_matches_pandas_rolling(size):
    values = np.random.default_rng(0).random(150)
    aligned_std = align_to_frame(
        sliding_moments(values, size)[1], WindowFrame.centred(size), len(values)
    )
    np.testing.assert_allclose(
        aligned_std, pd.Series(values).rolling(size, center=True).std()
    )


def test_constant_window_after_large_values_has_zero_std():
    assert sliding_moments(np.array([1e15, -1e15] + [75417.123] * 60), 60)[1][-1] == 0


def test_iterative_detection_finds_masked_spikes(spark):
    production = make_production_df(
        spark, {1: [0] * 80 + [400, 0, 100, 0, 25] + [0] * 80}
    )
    spikes = find_spikes_iteratively(
        production, 3.5, 10, Settings(), PartitionLayout(split=False)
    )
    assert column(spikes, "round_no") == [1, 2, 3]


def test_iterative_detection_in_blocks_matches_unsplit_for_dense_spikes(spark):
    values = 4.0 ** np.random.default_rng(0).integers(0, 14, 9000)
    production = make_production_df(spark, {1: values})
    unsplit_df, split_df = (
        find_spikes_iteratively(
            production, 3.5, 10, Settings(), PartitionLayout(split, 1000)
        )
        for split in (False, True)
    )
    assert unsplit_df.where("round_no = 10").count() > 0
    assert_same_rows(split_df, unsplit_df, tolerance=0)


@pytest.mark.parametrize("sigma", [1.9, 2.5])
def test_iterative_detection_in_blocks_matches_unsplit_for_low_sigma(spark, sigma):
    production = make_production_df(
        spark, {1: np.random.default_rng(1).standard_t(2, 600) * 50}
    )
    unsplit_df, split_df = (
        find_spikes_iteratively(
            production, sigma, 4, Settings(), PartitionLayout(split, 100)
        )
        for split in (False, True)
    )
    assert unsplit_df.where("round_no = 3").count() > 0
    assert_same_rows(split_df, unsplit_df, tolerance=0)

import math
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringplan.operators import outliers, smoothing
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.queries import series as queries
from tests.support import data_dir, collect_rows, make_volumes_df, make_weekly_rows


def add_noise(values, seed=1, noise=4):
    rng = random.Random(seed)
    return [value + rng.uniform(-noise, noise) for value in values]


def replace_values(values, replacements):
    return [replacements.get(i, value) for i, value in enumerate(values)]


SEASONAL_VALUES = [200, 250, 300, 220, 160, 120, 150] * 12
SERIES = {
    "spiky": replace_values(
        add_noise(range(100, 200)), {0: 900, 30: 1300, 31: None, 60: 0, 99: 2000}
    ),
    "seasonal": replace_values(add_noise(SEASONAL_VALUES), {40: 260, 44: None}),
    "peak every seventh week": add_noise([200, 200, 200, 500, 200, 200, 200] * 12),
    "flat with a spike": replace_values([100] * 40, {20: 1000}),
    **{
        f"outage of {n}": replace_values(
            add_noise([200] * 150, seed=n), dict.fromkeys(range(70, 70 + n), 0)
        )
        for n in (3, 4, 5)
    },
    "outage at the end": replace_values(add_noise([200] * 150), {148: 0, 149: 0}),
    "long outage at the end": add_noise([200] * 145) + [0] * 5,
    "closed lately": add_noise([200] * 144) + [0] * 6,
    "doubled": replace_values(add_noise([200] * 70 + [400] * 80), {68: 160, 72: 440}),
    "slight spike": replace_values(add_noise([5000] * 150, noise=2), {70: 5120}),
    "constant": replace_values([5.1] * 40, {3: None}),
    "straight": list(range(50)),
    "opened late": [0] * 90 + add_noise([300] * 60, noise=40),
    "paused": add_noise([350] * 140, noise=20)
    + [0] * 11
    + add_noise([480] * 6, noise=20),
    "closed": [0] * 40,
    "unknown": [None] * 3,
    "single": [7],
    "pair": [None, 7],
}


def group_by_series(df):
    rows_by_series = defaultdict(list)
    for row in df.orderBy("call_date").collect():
        rows_by_series[row.staff_group, row.call_date.weekday()].append(row)
    return rows_by_series


def run(operator, names):
    df = make_volumes_df(
        row for name in names for row in make_weekly_rows(name, SERIES[name])
    )
    return {
        group: rows
        for (group, _), rows in group_by_series(operator(df, VOICE_SERIES)).items()
    }


@pytest.fixture(scope="module")
def cleaned():
    return run(outliers.clean_and_smooth, SERIES)


def get_outlier_indices(rows):
    return [i for i, row in enumerate(rows) if row.is_outlier]


def test_replaces_spikes_outages_and_nulls_including_at_boundaries(cleaned):
    assert get_outlier_indices(cleaned["spiky"]) == [0, 30, 60, 99]
    assert [row.clean_volume for row in cleaned["spiky"]] == pytest.approx(
        list(range(100, 200)), abs=8
    )


@pytest.mark.parametrize(
    "name", [*(name for name in SERIES if "outage" in name), "slight spike"]
)
def test_detects_and_imputes_long_outages_and_small_spikes(cleaned, name):
    baseline = median(SERIES[name])
    assert get_outlier_indices(cleaned[name]) == [
        i for i, value in enumerate(SERIES[name]) if abs(value - baseline) > 100
    ]
    assert [row.clean_volume for row in cleaned[name]] == pytest.approx(
        [baseline] * 150, abs=6
    )


def test_detects_seasonal_outlier(cleaned):
    assert get_outlier_indices(cleaned["seasonal"]) == [40]
    assert [row.clean_volume for row in cleaned["seasonal"]] == pytest.approx(
        SEASONAL_VALUES, abs=8
    )


def test_detects_spike_in_noise_free_series(cleaned):
    assert get_outlier_indices(cleaned["flat with a spike"]) == [20]
    assert {row.clean_volume for row in cleaned["flat with a spike"]} == {100}


@pytest.mark.parametrize(
    "name",
    [
        "peak every seventh week",
        "constant",
        "straight",
        "paused",
        "closed",
        "unknown",
        "single",
        "pair",
    ],
)
def test_regular_series_have_no_outliers(cleaned, name):
    assert get_outlier_indices(cleaned[name]) == []


def test_trend_follows_sustained_level_shift(cleaned):
    assert get_outlier_indices(cleaned["closed lately"]) == []
    assert get_outlier_indices(cleaned["doubled"]) == [68, 72]


@pytest.mark.parametrize(
    "name", ["spiky", "seasonal", "doubled", "outage of 5", "slight spike"]
)
def test_outlier_flags_and_quartiles_use_same_residuals(monkeypatch, name):
    values = np.array([SERIES[name]], float)
    residuals = []
    original_trend = outliers._trend

    def trend_spy(adjusted, *args):
        residuals.append(adjusted - original_trend(adjusted, *args))
        return original_trend(adjusted, *args)

    monkeypatch.setattr(outliers, "_trend", trend_spy)
    _, outlier_mask, _ = outliers._clean_outliers(
        values, np.ones(values.shape, bool), period=7
    )
    expected = np.zeros_like(outlier_mask)
    for residual in residuals:
        q1, q3 = np.quantile(
            residual[outliers._noise_estimation_values(values)], [0.25, 0.75]
        )
        expected |= (np.abs(residual - (q1 + q3) / 2) > 3.5 * (q3 - q1)) & ~np.isnan(
            values
        )
    assert (
        len(residuals) == 2 and outlier_mask.any() and (outlier_mask == expected).all()
    )


def test_leading_zeros_do_not_inflate_outlier_count(cleaned):
    assert len(get_outlier_indices(cleaned["opened late"])) <= 4


def test_only_all_null_series_stays_null(cleaned):
    assert {
        name
        for name, rows in cleaned.items()
        if any(row.clean_volume is None for row in rows)
    } == {"unknown"}
    assert [row.clean_volume for row in cleaned["pair"]] == [7, 7]


def test_series_are_cleaned_independently(cleaned):
    assert (
        run(outliers.clean_and_smooth, ["seasonal"])["seasonal"] == cleaned["seasonal"]
    )


def test_cleaned_values_are_finite_and_within_inlier_range():
    rng = random.Random(4)
    value_pools = [
        [None, 0, 0, 0, 1],
        [None, None, 5],
        [-6, 0, 3.5, 1e12],
        [1e-9, 2e-9],
        [100] * 9 + [0],
        range(1000),
    ]
    rows = []
    for series_id in range(1500):
        rows += make_weekly_rows(
            str(series_id), rng.choices(rng.choice(value_pools), k=rng.randint(1, 60))
        )
    for series in group_by_series(
        outliers.clean_and_smooth(make_volumes_df(rows), VOICE_SERIES)
    ).values():
        inliers = [
            row.volume
            for row in series
            if row.volume is not None and not row.is_outlier
        ]
        assert inliers or all(
            row.volume is None and row.clean_volume is None for row in series
        )
        assert not any(row.is_outlier for row in series if row.volume is None)
        assert not inliers or all(
            min(inliers) <= row.clean_volume <= max(inliers) for row in series
        )
        assert [
            row.clean_volume
            for row in series
            if row.volume is not None and not row.is_outlier
        ] == inliers


def test_decomposition_is_additive_and_detects_strong_seasonality():
    decomposed = run(outliers.decompose, SERIES)
    for row in (
        row for rows in decomposed.values() for row in rows if row.volume is not None
    ):
        assert row.trend + row.seasonal + row.remainder == pytest.approx(
            row.volume, abs=1e-9
        )
        assert 0 <= row.seasonal_strength <= 1
    assert {name for name, rows in decomposed.items() if rows[0].is_seasonal} == {
        "seasonal",
        "peak every seventh week",
    }
    assert [row.trend for row in decomposed["spiky"]] == pytest.approx(
        list(range(100, 200)), abs=6
    )
    assert [row.seasonal for row in decomposed["seasonal"]] == pytest.approx(
        [value - 200 for value in SEASONAL_VALUES], abs=6
    )


def test_rejects_seasonal_period_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        outliers.clean_and_smooth(make_volumes_df([]), VOICE_SERIES, period=1)


@settings(deadline=None, database=None)
@given(
    st.lists(st.just(math.nan) | st.integers(-(10**6), 10**6), min_size=1, max_size=40),
    st.floats(0, 1),
)
def test_interpolation_and_quantiles_match_numpy(values, probability):
    row = np.array([*values, 1.0])
    valid_indices = np.flatnonzero(~np.isnan(row))
    assert smoothing.interpolate(row[None])[0] == pytest.approx(
        np.interp(range(len(row)), valid_indices, row[valid_indices]), abs=1e-6
    )
    assert smoothing.quantile(row[None], probability).item() == pytest.approx(
        np.nanquantile(row, probability), abs=1e-6
    )


def test_super_smoother_preserves_line_and_denoises_sine_wave():
    x = np.arange(150.0)
    line, sine_wave = 3 * x + 2, 50 * np.sin(x / 10)
    smoothed = smoothing.super_smooth(np.array([line, add_noise(sine_wave, noise=10)]))
    assert smoothed[0] == pytest.approx(line)
    assert np.abs(smoothed[1] - sine_wave).mean() < 3


@pytest.mark.parametrize(
    ("table", "flagged_share"), [("voice_daily", 0.04), ("voice_rounds", 0.05)]
)
def test_cleans_spikes_in_sample_data_with_low_flag_rate(
    spark, tmp_path, table, flagged_share
):
    (tmp_path / "voice_daily.parquet").symlink_to(
        f"{data_dir('sf0.01')}/{table}.parquet"
    )
    series = group_by_series(queries.clean_outliers(spark, str(tmp_path))).values()
    non_null_series = [
        [row for row in rows if row.volume is not None] for rows in series
    ]
    non_null_rows = [row for rows in non_null_series for row in rows]
    assert all(
        row.clean_volume == row.volume for row in non_null_rows if not row.is_outlier
    )
    assert sum(row.is_outlier for row in non_null_rows) < flagged_share * len(
        non_null_rows
    )
    spikes = []
    for rows in non_null_series:
        if (
            len(rows) >= 30
            and (median_volume := median(row.volume for row in rows)) >= 20
        ):
            spikes += [row for row in rows if row.volume > 5 * median_volume]
    assert spikes and all(
        row.is_outlier and row.clean_volume <= row.volume / 2 for row in spikes
    )


def test_series_preparation_computes_moving_average_of_cleaned_values(spark):
    prepared_df = queries.voice_series_preparation(spark, data_dir("sf0.001"))
    assert prepared_df.count() == 3 * len(
        collect_rows(queries.clean_outliers(spark, data_dir("sf0.001")))
    )
    for rows in group_by_series(prepared_df).values():
        clean_volumes = [row.amount for row in rows if row.measure == "clean_volume"]
        moving_averages = [row.amount for row in rows if row.measure == "weekday_avg"]
        assert moving_averages == pytest.approx(
            [
                np.mean(clean_volumes[max(i - 1, 0) : i + 2])
                for i in range(len(clean_volumes))
            ]
        )
        assert {row.weekday_name for row in rows} == {f"{rows[0].call_date:%A}"}


def test_interpolate_returns_same_array_when_no_values_are_missing():
    values = np.arange(12.0).reshape(2, 6)
    assert smoothing.interpolate(values) is values


@pytest.mark.parametrize("step", [1, 7])
def test_window_sum_exactly_matches_naive_implementation(step):
    values = np.random.default_rng(3).random((4, 30))
    kernel = np.array([0.1, 0.7, 0.3])
    padded = np.pad(values, ((0, 0), (step, step)))
    expected = sum(
        weight * padded[:, tap * step : tap * step + 30]
        for tap, weight in enumerate(kernel)
    )
    assert np.array_equal(smoothing._window_sum(values, kernel, step), expected)

import math
from itertools import product

import numpy as np
import pytest

from ringplan.models.changepoints import SparseTrend, common_level, lasso
from ringplan.models.forecaster import fit_forecasters
from ringplan.models.learners import TrendSeasonal
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.queries import models
from tests.support import (
    assert_rows_equal,
    data_dir,
    day,
    days,
    make_df,
    make_volumes_df,
)

DAYS = days("2022-01-01", "2024-09-26")
TIME = np.linspace(0, 1, len(DAYS))
# Day index of the 15th of 25 candidate changepoints in a 1,000-day series.
CHANGEPOINT_INDEX = 479


def fit_trend(values, dates=DAYS):
    levels_df = make_df(
        "call_date date, level double", zip(dates, np.asarray(values, float).tolist())
    ).coalesce(3)
    model = SparseTrend().fit(levels_df, "call_date")
    return model, model.transform(levels_df).orderBy("call_date").toPandas()


def test_detects_known_changepoint_despite_seasonality_and_noise():
    trend = 1 + 0.2 * TIME - 0.9 * np.maximum(TIME - TIME[CHANGEPOINT_INDEX], 0)
    seasonality = 0.3 * np.sin(np.arange(1000) * math.tau / 7) + 0.1 * np.cos(
        np.arange(1000) * math.tau / 365.25
    )
    model, pdf = fit_trend(
        trend + seasonality + np.random.default_rng(1).normal(0, 0.01, 1000)
    )
    assert (
        1 <= len(model.changepoints) <= 3
        and min(model.slope_changes, key=model.slope_changes.get)
        == DAYS[CHANGEPOINT_INDEX]
    )
    assert pdf.slope_change.sum() == pytest.approx(-0.9, abs=0.03)
    assert pdf.trend.to_numpy() == pytest.approx(trend, abs=0.01)
    assert pdf.seasonal.to_numpy() == pytest.approx(seasonality, abs=0.01)


@pytest.mark.parametrize(
    ("values", "n_candidates"),
    [(1 + TIME / 2, 25), ([0] * 33, 25), (TIME[:32], 0), ([4], 0)],
)
def test_linear_series_has_no_changepoints(values, n_candidates):
    _, pdf = fit_trend(values)
    assert pdf.is_candidate.sum() == n_candidates and not pdf.is_changepoint.any()
    assert (pdf.trend + pdf.seasonal).to_numpy() == pytest.approx(values, abs=1e-6)


def test_empty_input_returns_no_rows():
    assert fit_trend([])[1].empty


@pytest.mark.parametrize("n_rows", [3, 40])
@pytest.mark.parametrize("penalty", [0.01, 0.5, 1000])
def test_lasso_loss_matches_brute_force_sign_search(n_rows, penalty):
    rng = np.random.default_rng(n_rows)
    design = np.cumsum(rng.normal(size=(n_rows, 6)), axis=1)
    target = rng.normal(size=n_rows)

    def loss(weights):
        return (
            np.sum((target - design @ weights) ** 2) + penalty * np.abs(weights).sum()
        )

    def solve_for_signs(signs):
        active_design = design * np.abs(signs)
        return np.linalg.lstsq(
            active_design.T @ active_design,
            active_design.T @ target - penalty / 2 * signs,
        )[0]

    min_loss = min(
        loss(solve_for_signs(np.array(signs)))
        for signs in product([-1, 0, 1], repeat=6)
    )
    assert loss(lasso(design, target, penalty)) == pytest.approx(min_loss, rel=1e-6)


def test_common_level_adjusts_for_added_and_removed_groups():
    first, second, third = days("2024-01-01", "2024-01-03")
    rows = [
        ("a", first, 10),
        ("a", second, 30),
        ("b", second, 500),
        ("b", third, None),
        ("idle", third, 0),
    ]
    assert_rows_equal(
        common_level(make_volumes_df(rows), VOICE_SERIES),
        [(first, 1, 0.5), (second, 2, 530 / 520), (third, 1, 0.0)],
    )


def test_trend_model_changes_slope_only_near_true_changepoint():
    calls = (
        100
        + 150 * np.maximum(TIME - TIME[CHANGEPOINT_INDEX], 0)
        + np.random.default_rng(2).normal(0, 1, 1000)
    )
    (model,) = fit_forecasters(
        make_volumes_df(zip(["a"] * 1000, DAYS, calls.tolist())),
        VOICE_SERIES,
        [TrendSeasonal()],
    )
    changepoints = TrendSeasonal.changepoints(model.model)
    assert DAYS[CHANGEPOINT_INDEX] in changepoints and all(
        abs((date - DAYS[CHANGEPOINT_INDEX]).days) <= 32 for date in changepoints
    )


def test_trend_satisfies_lasso_optimality_conditions_on_sample_data(spark):
    pdf = (
        models.trend_changepoints(spark, data_dir("sf0.01"))
        .orderBy("call_date")
        .toPandas()
    )
    epoch_days = np.array(
        [(call_date - day("1970-01-01")).days for call_date in pdf.call_date]
    )
    time = (epoch_days - epoch_days[0]) / np.ptp(epoch_days)
    max_candidate_index = len(pdf) * 4 // 5 - 1
    assert list(np.flatnonzero(pdf.is_candidate)) == [
        round(k * max_candidate_index / 25) for k in range(1, 26)
    ]
    angles = np.outer(
        math.tau * epoch_days, [*np.arange(1, 4) / 7, *np.arange(1, 11) / 365.25]
    )
    unpenalized = np.column_stack(
        [np.ones(len(time)), time, np.sin(angles), np.cos(angles)]
    )
    hinges = np.maximum(time[:, None] - time[pdf.is_candidate], 0)
    slope_changes = pdf.slope_change[pdf.is_candidate]
    penalty = 40 * np.linalg.lstsq(unpenalized, pdf.level)[1].item() / len(pdf)
    residuals = (pdf.level - pdf.trend - pdf.seasonal).to_numpy()
    subgradient = 2 * residuals @ hinges / penalty
    assert (
        np.abs(residuals @ unpenalized).max() < 1e-8
        and np.abs(subgradient).max() < 1 + 1e-6
    )
    assert subgradient[slope_changes != 0] == pytest.approx(
        np.sign(slope_changes[slope_changes != 0])
    )
    assert (
        np.linalg.lstsq(unpenalized[:, :2], pdf.trend - hinges @ slope_changes)[
            1
        ].item()
        < 1e-16
    )
    assert (
        0 < pdf.is_changepoint.sum() < 10
        and (pdf.is_changepoint == (pdf.slope_change.abs() >= 0.01)).all()
    )

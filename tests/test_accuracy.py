import pytest

from ringplan.operators.accuracy import accuracy_metrics, with_prediction_bands
from ringplan.plans import forecast_review
from ringplan.plans.voice_volumes import VOICE_SERIES
from tests.support import (
    assert_rows_equal,
    day,
    days,
    make_df,
    collect_rows,
    make_volumes_df,
)

DAYS = days("2025-01-01", "2025-01-09")


def make_scored_df(*runs):
    """Create a scored DataFrame from (model, group, actuals, predictions) tuples."""
    rows = [
        (model, group, *entry)
        for model, group, *values in runs
        for entry in zip(DAYS, *values)
    ]
    return make_df(
        "model_name string, staff_group string, call_date date, volume double, prediction double",
        rows,
    )


def test_metrics_match_worked_example():
    df = make_scored_df(
        ("m", "a", [10, 20, None, 30, 40, 50], [12, 18, 1, 33, 39, None])
    )
    ((_, *metrics),) = collect_rows(accuracy_metrics(df, VOICE_SERIES, ["model_name"]))
    assert metrics == pytest.approx(
        [4, 2, 10.625, 0.2, 10.1909, 2.1213, 0.9660], abs=1e-4
    )


def test_metrics_with_zero_denominator_are_null():
    df = make_scored_df(("m", "a", [0, 0], [0, 0]))
    assert_rows_equal(
        accuracy_metrics(df, VOICE_SERIES, ["model_name"]),
        [("m", 2, 0.0, None, None, None, 0.0, None)],
    )


def test_mase_uses_differences_within_each_group():
    df = make_scored_df(
        ("m", "small", [1, 3], [2, 4]), ("m", "large", [1000, 1002], [1001, 1003])
    )
    assert_rows_equal(
        accuracy_metrics(df, VOICE_SERIES, ["model_name"]).select("mase"), [(0.5,)]
    )


def test_prediction_bands_are_per_model_and_null_without_residuals():
    calibration_df = make_scored_df(("m", "a", [10, 20, 30, 40], [12, 18, 33, 39]))
    predictions_df = make_scored_df(
        ("m", "b", [None], [1]), ("untested", "b", [None], [1])
    )
    result_df = with_prediction_bands(
        predictions_df, calibration_df, VOICE_SERIES, ["model_name"]
    )
    bands = {
        name: band
        for name, *band in collect_rows(
            result_df.select("model_name", "conf_lo", "conf_hi")
        )
    }
    assert bands == {
        "m": pytest.approx([-3.4448, 5.4448], abs=1e-4),
        "untested": [None, None],
    }


def test_model_selection_breaks_ties_alphabetically():
    predictions_df = make_scored_df(
        ("b", "g", [0], [11]),
        ("a", "g", [0], [9]),
        ("c", "g", [0], [15]),
        ("d", "g", [0], [None]),
    )
    best_df = forecast_review.select_best_models(
        predictions_df.drop("volume"), make_volumes_df([("g", DAYS[0], 10)])
    )
    assert_rows_equal(best_df, [("g", "a", 1.0, 1, 3, 1.0)])


def test_revisions_compare_only_consecutive_runs():
    first, second, third = map(day, ["2024-10-01", "2024-11-01", "2024-12-01"])
    runs = [("steady", first, 0), ("steady", second, 10), ("steady", third, 15)]
    runs += [("skips", first, 1), ("skips", third, 2)]
    df = make_df(
        "staff_group string, run_date date, prediction double, call_date date, model_name string",
        [(*run, DAYS[1], "m") for run in runs],
    )
    assert_rows_equal(
        forecast_review.compute_revisions(df),
        [
            (second, first, "steady", DAYS[0], 1, 10.0, 0.0, None),
            (third, second, "steady", DAYS[0], 1, 15.0, 10.0, 1.5),
        ],
    )

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ringplan.models.learners import BoostedTrees, RandomForest
from ringplan.plans.volume_forecast import (
    ForecastExperiment,
    backtest,
    predict_on_log_scale,
    predict_with_units,
    run_forecast_job,
)
from ringplan.settings import DEFAULT_PLAN
from tests.support import (
    assert_rows_equal,
    day,
    days,
    make_df,
    collect_rows,
    make_seasonal_rows,
    stop,
    make_volumes_df,
)

ROWS = make_seasonal_rows({"small": 100, "large": 600})
# Small models are enough because these tests cover the job logic around them.
TREES = BoostedTrees(n_trees=2)
FOREST = RandomForest(n_trees=5, max_depth=5)


def relative_error(predictions_df):
    return predictions_df.selectExpr(
        "sum(abs(volume - prediction)) / sum(volume)"
    ).first()[0]


def test_forecast_job_publishes_report_and_accuracy(tmp_path):
    edge_case_rows = [
        ("tiny", call_date, 2) for call_date in days("2024-06-01", "2025-02-10")
    ] + [("unknown", day("2025-02-14"), None)]
    outlier_rows = [("large", day("2025-01-15"), 9000), (None, day("2025-01-15"), 1)]
    run = run_forecast_job(
        make_volumes_df(ROWS + edge_case_rows + outlier_rows),
        str(tmp_path),
        learners=[TREES, FOREST],
    )
    assert (
        tmp_path / "forecasts" / "channel=voice" / "snapshot_date=2025-03-15"
    ).is_dir()
    assert sorted(row.model_desc for row in run.accuracy.collect()) == [
        "boosted_trees",
        "ensemble",
        "random_forest",
    ]

    report = {(row.brand, row.call_date): row for row in run.report.collect()}
    assert max(call_date for brand, call_date in report if brand == "tiny") == day(
        "2025-12-27"
    )
    assert all(
        row.forecast == 0 or (row.forecast >= 5 and row.call_date.year == 2025)
        for row in report.values()
    )
    assert report["unknown", day("2025-02-14")].forecast > 0
    assert (
        report["large", day("2025-01-15")].forecast
        < 1000
        < report["large", day("2025-01-15")].volume
    )
    assert (
        report["large", day("2025-12-01")].lag_volume_2024
        == report["large", day("2024-12-02")].volume
    )

    december_rows = [
        row
        for row in make_seasonal_rows({"large": 600}, last="2025-12-31")
        if row[1] >= day("2025-12-01")
    ]
    forecast_total = sum(
        report[brand, call_date].forecast for brand, call_date, _ in december_rows
    )
    assert forecast_total == pytest.approx(
        sum(calls for *_, calls in december_rows), rel=0.15
    )


def test_prediction_intervals_use_holdout_residuals_before_refit():
    experiment = ForecastExperiment(
        make_volumes_df(ROWS), plan=replace(DEFAULT_PLAN, plan_end=day("2025-02-20"))
    )
    holdout_rows = (
        experiment.predict_holdout(TREES)
        .join(experiment.test.drop("volume"), ["staff_group", "call_date"])
        .collect()
    )
    sse = sum((row.weekday_avg - row.prediction) ** 2 for row in holdout_rows)
    half_width = 1.959964 * math.sqrt(2 * sse / (2 * len(holdout_rows) - 1))
    forecast = experiment.forecast_with_bands([TREES]).collect()
    assert len(forecast) == 2 * 6
    for row in forecast:
        assert (row.conf_lo, row.conf_hi) == pytest.approx(
            (row.prediction - half_width, row.prediction + half_width)
        )


def test_backtest_does_not_leak_future_volumes():
    tripled_rows = [
        (group, call_date, calls * (3 if call_date > day("2024-10-14") else 1))
        for group, call_date, calls in ROWS
    ]
    baseline_df, perturbed_df = (
        backtest(make_volumes_df(rows), TREES, n_folds=2)
        for rows in (ROWS, tripled_rows)
    )
    fold_ranges_df = baseline_df.groupBy("fold", "cutoff_date").agg(
        F.min("call_date"), F.max("call_date")
    )
    expected = {
        1: ["2024-12-14", "2024-12-15", "2025-02-14"],
        2: ["2024-10-14", "2024-10-15", "2024-12-14"],
    }
    assert_rows_equal(
        fold_ranges_df, [(fold, *map(day, dates)) for fold, dates in expected.items()]
    )
    assert relative_error(baseline_df) < 0.08
    assert_rows_equal(
        perturbed_df.filter("fold = 2").drop("volume"),
        collect_rows(baseline_df.filter("fold = 2").drop("volume")),
    )


def test_log_scale_predictions_are_back_transformed():
    predictions_df = predict_on_log_scale(
        make_volumes_df([*ROWS, ("refund", day("2025-01-01"), -3)]), TREES
    )
    assert relative_error(predictions_df) < 0.1
    for row in predictions_df.collect():
        assert row.log_volume == pytest.approx(math.log1p(max(row.volume, 0)))
        assert row.prediction == pytest.approx(math.expm1(row.log_prediction))


def test_business_volume_regressor_improves_on_calendar_features():
    def demand_factor(call_date):
        return random.Random(call_date.toordinal() // 40).uniform(0.6, 1.4)

    panel_df = make_volumes_df(
        (group, call_date, calls * demand_factor(call_date))
        for group, call_date, calls in ROWS
    )
    unit_rows = [
        (call_date, 1000 * demand_factor(call_date))
        for call_date in days("2022-01-01", "2025-02-12")
    ]
    units_df = make_df(
        "call_date date, units double",
        [*unit_rows, unit_rows[-1], (day("2025-02-13"), None)],
    )
    predictions_df = predict_with_units(panel_df, units_df, TREES)
    assert (
        predictions_df.count(),
        predictions_df.filter("units IS NULL AND prediction > 0").count(),
    ) == (2 * 62, 2 * 2)
    assert relative_error(predictions_df) < relative_error(
        ForecastExperiment(panel_df).predict_holdout(TREES)
    )

"""Tests for the built-in model queries, using a small synthetic warehouse with a known seasonal pattern."""

import math

import pytest
from pyspark.sql.functions import avg, col, stddev_samp

from ringplan.queries import forecast_steps, models
from tests.support import (
    assert_rows_equal,
    day,
    days,
    make_df,
    run_for_selected_params,
    make_seasonal_rows,
    make_volumes_df,
)

CUTOFF = day("2024-12-14")
REGULAR_ROWS = make_seasonal_rows({"small": 100, "large": 600}, first="2021-07-01")
EDGE_CASE_ROWS = [
    ("large", day("2023-06-05"), 7000),
    ("large", CUTOFF, 7000),
    ("small", day("2024-02-29"), float("nan")),
    ("small", None, 1),
    (None, day("2025-01-20"), 1),
    ("Small", day("2023-01-20"), -6),
    ("unseen", day("2025-01-20"), 50),
    ("unknown", day("2025-01-20"), None),
]
HOLDOUT_KEYS = [
    (group, call_date)
    for group, call_date, _ in REGULAR_ROWS + EDGE_CASE_ROWS
    if group and call_date and call_date > CUTOFF
]


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    make_volumes_df(REGULAR_ROWS + EDGE_CASE_ROWS).write.parquet(
        str(warehouse_dir / "voice_daily.parquet")
    )
    unit_rows = [
        (unit_date, None if unit_date.day == 1 else unit_date.month)
        for unit_date in days("2022-01-01", "2025-02-01")
    ]
    make_df("unit_date date, united_states double", unit_rows * 2).write.parquet(
        str(warehouse_dir / "daily_units.parquet")
    )
    return str(warehouse_dir)


@pytest.fixture(scope="module")
def predictions(request, spark, warehouse):
    return run_for_selected_params(
        request, "query", lambda query: query(spark, warehouse)
    )


def assert_accurate(scored_df):
    """Assert that WAPE is below 8%. Noise alone gives 3%; predicting each group's training mean gives 30%."""
    regular_df = scored_df.filter(col("staff_group").isin("small", "large"))
    assert (
        regular_df.selectExpr("sum(abs(volume - prediction)) / sum(volume)").first()[0]
        < 0.08
    )


@pytest.mark.parametrize(
    ("query", "further_columns"),
    [
        (models.model_trend_seasonal, ["trend", "seasonal"]),
        (models.model_boosted_trees, []),
        (models.model_random_forest, []),
        (models.model_rbf_kernel, []),
        (models.model_trend_seasonal_boost, ["base_prediction", "residual_prediction"]),
        (models.log_scale_forecast, ["log_volume", "log_prediction"]),
        (models.driver_forecast, ["units"]),
    ],
)
def test_returns_one_accurate_prediction_per_holdout_row(
    predictions, query, further_columns
):
    scored_df = predictions[query].result()
    assert scored_df.columns == [
        "staff_group",
        "call_date",
        "volume",
        *further_columns,
        "prediction",
    ]
    assert_rows_equal(scored_df.select("staff_group", "call_date"), HOLDOUT_KEYS)
    assert all(math.isfinite(row.prediction) for row in scored_df.collect())
    assert_accurate(scored_df)


def test_per_group_forecast_is_null_for_groups_without_training_data(spark, warehouse):
    scored_df = models.per_group_forecast(spark, warehouse)
    assert_rows_equal(scored_df.select("staff_group", "call_date"), HOLDOUT_KEYS)
    assert_rows_equal(
        scored_df.filter("prediction IS NULL").select("staff_group", "n_train"),
        [("unseen", 0), ("unknown", 0)],
    )
    assert_accurate(scored_df)


def test_score_model_set_skips_excluded_models(spark, warehouse):
    scored_df = models.score_model_set(spark, warehouse, leave_out=[1])
    expected = [(2, "random_forest", *key) for key in HOLDOUT_KEYS]
    assert_rows_equal(
        scored_df.select("model_id", "model_desc", "staff_group", "call_date"), expected
    )
    assert scored_df.filter("NOT residual <=> volume - prediction").isEmpty()
    assert_accurate(scored_df)


def test_refitted_models_forecast_accurately_to_year_end(spark, warehouse):
    forecast_df = models.refit_full_history(spark, warehouse)
    assert_rows_equal(
        forecast_df.groupBy("model_desc").count(),
        [("boosted_trees", 5 * 320), ("random_forest", 5 * 320)],
    )
    actuals_df = make_volumes_df(
        make_seasonal_rows(
            {"small": 100, "large": 600}, first="2021-07-01", last="2025-12-31"
        )
    )
    assert_accurate(forecast_df.join(actuals_df, ["staff_group", "call_date"]))


def test_features_are_finite_and_standardized_on_training_data(spark, warehouse):
    features_df = forecast_steps.feature_recipe(spark, warehouse)
    assert all(
        math.isfinite(value) for row in features_df.collect() for value in row[3:]
    )
    train_df = features_df.filter(col("call_date") <= CUTOFF)
    assert_rows_equal(
        train_df.agg(avg("date_index_num"), stddev_samp("date_index_num")), [(0.0, 1.0)]
    )

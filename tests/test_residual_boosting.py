from pyspark.sql.functions import col

from ringplan.models.forecaster import prepare_training_data
from ringplan.models.learners import BoostedTrees, TrendSeasonalBoost
from ringplan.plans.voice_volumes import VOICE_SERIES
from tests.support import (
    days,
    physical_plan,
    collect_rows,
    make_seasonal_rows,
    make_volumes_df,
)


def test_trees_receive_exact_ordered_residuals_without_per_row_fourier_terms(
    monkeypatch,
):
    intermittent_rows = [
        ("resting", call_date, 40 * (call_date.day % 3))
        for call_date in days("2024-03-01", "2025-02-14")
    ]
    history_df = make_volumes_df(
        make_seasonal_rows(
            {"small": 100, "medium": 300, "large": 600}, first="2024-01-01"
        )
        + intermittent_rows
    )
    features, train_df = prepare_training_data(history_df, VOICE_SERIES)
    learner, captured = TrendSeasonalBoost(), {}

    def fit_spy(_, residuals_df, __):
        captured.update(
            plan=physical_plan(residuals_df),
            residuals=collect_rows(residuals_df.select("row_id", "label")),
        )

    monkeypatch.setattr(BoostedTrees, "fit", fit_spy)
    base_model, _ = learner.fit(train_df, features).stages
    expected_df = learner._with_base(base_model, train_df, features).select(
        "row_id", col("label") - col("base_prediction")
    )
    assert captured["residuals"] == collect_rows(expected_df)
    assert (
        "SIN(" in physical_plan(expected_df).upper()
        and "SIN(" not in captured["plan"].upper()
    )

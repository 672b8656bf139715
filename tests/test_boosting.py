from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor

from ringplan.models import boosting, learners
from ringplan.models.boosting import GradientBoosting
from ringplan.models.forecaster import prepare_training_data
from ringplan.models.learners import BoostedTrees
from ringplan.plans.voice_volumes import VOICE_SERIES
from tests.support import make_df, make_seasonal_rows, make_volumes_df

SMALL_BOOSTER = GradientBoosting(
    ["x"], n_trees=2, max_depth=2, learning_rate=0.5, max_bins=8, seed=1
)


def collect_predictions(model, df, sort_key):
    return (
        model.transform(df)
        .select(sort_key, "prediction")
        .toArrow()
        .sort_by(sort_key)["prediction"]
        .to_numpy()
    )


def test_large_training_set_matches_mllib_without_using_its_cache(
    monkeypatch, tmp_path
):
    levels = {f"group {i}": 40 * i for i in range(1, 31)}
    features, train_df = prepare_training_data(
        make_volumes_df(make_seasonal_rows(levels, first="2024-01-01")), VOICE_SERIES
    )
    assert train_df.count() > boosting._BINNING_ROWS
    learner = BoostedTrees(n_trees=3, max_depth=3)
    expected = collect_predictions(learner.fit(train_df, features), train_df, "row_id")

    monkeypatch.setattr(learners, "_CACHED_ROWS", 1000)
    monkeypatch.setattr(
        GBTRegressor, "_fit", lambda *_: pytest.fail("MLlib would cache every row.")
    )
    learner.fit(train_df, features).save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert collect_predictions(loaded_model, train_df, "row_id") == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ([(1, 3)], [3]),
        ([(0, 1), (0, 2)], [1.5, 1.5]),
        ([(-1, 2), (0, 2), (1, 5)], [2, 2, 5]),
    ],
)
def test_nodes_that_cannot_split_predict_their_mean(cells, expected):
    df = make_df("x double, label double", cells)
    assert collect_predictions(SMALL_BOOSTER.fit(df), df, "x") == pytest.approx(
        expected
    )


def test_rejects_invalid_hyperparameters_and_non_finite_labels():
    df = make_df("x double, label double", [(1, 1), (2, np.inf)])
    for params in ({"n_trees": 0}, {"max_depth": 9}, {"max_bins": 129}):
        with pytest.raises(ValueError, match="Boosting needs a"):
            replace(SMALL_BOOSTER, **params).fit(df)
    with pytest.raises(ValueError, match="finite labels"):
        SMALL_BOOSTER.fit(df)


@pytest.mark.parametrize(
    "daily_inputs", [["weekday", "week"], ["weekday", "week", "season"]]
)
def test_daily_features_are_stored_per_day_without_changing_predictions(
    spark, monkeypatch, daily_inputs
):
    train_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "id",
        "date_from_unix_date(int(id % 300)) AS date",
        "id % 300 % 7 AS weekday",
        "id % 300 div 7 AS week",
        "cos(id % 300 / 50) AS season",
        "sin(weekday) + season * week / 40 + sin(id) AS label",
    )
    checkpoints, checkpoint = [], boosting.checkpoint
    monkeypatch.setattr(
        boosting,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    baseline = replace(SMALL_BOOSTER, inputs=["weekday", "season", "week"], max_depth=3)
    date_aware = replace(baseline, date_column="date", daily_inputs=daily_inputs)
    expected, actual = (
        collect_predictions(learner.fit(train_df), train_df, "id")
        for learner in (baseline, date_aware)
    )
    assert actual == pytest.approx(expected, abs=1e-12)
    bytes_per_row = [
        blocks_df.selectExpr("sum(length(row_bins)) / 30000").first()[0]
        for blocks_df in checkpoints
    ]
    assert bytes_per_row == [3, 3 - len(daily_inputs)]

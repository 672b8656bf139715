from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit, pmod

from ringplan.models import learners, support_vectors
from ringplan.models.forecaster import prepare_training_data
from ringplan.models.learners import TrendSeasonal
from ringplan.models.support_vectors import SupportVectorRegression
from ringplan.operators.reduction import compress_by_moments
from ringplan.plans.voice_volumes import VOICE_SERIES
from tests.support import make_df, make_seasonal_rows, make_volumes_df


def test_compression_preserves_weight_means_and_covariances_per_key():
    rng = np.random.default_rng(2)
    # Key 1 has a single row, and key 2 has zero total weight.
    keys = np.array([0] * 40 + [1, 2, 2])
    points = rng.normal(3, 1, (43, 2)) @ [[1, 0.5], [0, 2]]
    weights = rng.random(43) * (keys < 2)
    df = make_df(
        "key double, x double, y double, w double",
        np.column_stack([keys, points, weights]).tolist(),
    )
    compressed_pdf = compress_by_moments(df, "key", ["x", "y"], col("w")).toPandas()

    def compute_moments(points, weights):
        design = np.column_stack([np.ones(len(points)), points])
        return design.T * weights @ design

    for key in range(3):
        group = compressed_pdf[compressed_pdf.key == key]
        mask = keys == key
        assert len(group) == 4 and group.n_rows.sum() == mask.sum()
        assert compute_moments(
            group[["x", "y"]], group.weight.to_numpy()
        ) == pytest.approx(compute_moments(points[mask], weights[mask]))


@pytest.mark.parametrize(("regressors", "weight"), [(True, None), (False, "weight")])
def test_compressing_large_training_set_by_day_preserves_trend(
    monkeypatch, regressors, weight
):
    levels = {f"group {i}": 40 * i for i in range(1, 16)}
    features, train_df = prepare_training_data(
        make_volumes_df(make_seasonal_rows(levels, first="2024-06-01")), VOICE_SERIES
    )
    train_df, learner = train_df.withColumn(
        "weight", pmod("row_id", lit(3)) / 2
    ), TrendSeasonal(regressors=regressors)

    def fit_and_predict():
        scored_df = learner.predict(
            learner.fit(train_df, features, weight), train_df, features
        )
        return (
            scored_df.orderBy("row_id")
            .select("prediction", "trend")
            .toPandas()
            .to_numpy()
        )

    expected = fit_and_predict()
    fit = LinearRegression._fit
    row_counts = []
    monkeypatch.setattr(learners, "_REGRESSED_ROWS", 100)
    monkeypatch.setattr(
        LinearRegression,
        "_fit",
        lambda ridge, df: row_counts.append(df.count()) or fit(ridge, df),
    )
    assert fit_and_predict() == pytest.approx(expected, abs=1e-8)
    assert row_counts == [
        (10 if regressors else 2)
        * train_df.select(VOICE_SERIES.date).distinct().count()
    ]


def test_kernel_passes_skip_daily_features_without_changing_predictions(
    spark, monkeypatch
):
    train_df = spark.range(0, 1500, 1, 2).selectExpr(
        "id",
        "date_from_unix_date(int(sqrt(id))) AS date",
        "int(sqrt(id)) % 7 AS weekday",
        "cos(id) AS x",
        "sin(weekday) + x + sin(7 * id) / 9 AS label",
    )
    baseline = SupportVectorRegression(["weekday", "x"], n_landmarks=20, tolerance=0.2)
    expected = (
        baseline.fit(train_df).transform(train_df).toPandas().prediction.to_numpy()
    )
    reduce_batches = support_vectors.reduce_batches
    columns_read = set()

    def spy_reduce_batches(df, summarize):
        columns_read.update(df.columns)
        return reduce_batches(df, summarize)

    monkeypatch.setattr(support_vectors, "reduce_batches", spy_reduce_batches)
    date_aware_model = replace(
        baseline, date_column="date", daily_inputs=["weekday"]
    ).fit(train_df)
    assert date_aware_model.transform(
        train_df
    ).toPandas().prediction.to_numpy() == pytest.approx(expected, abs=1e-8)
    assert columns_read == {"day", "own_0", "label"}

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, xxhash64

from ringplan.filesystem import Location
from ringplan.models import forest as forests
from ringplan.models.forecaster import Forecaster, fit_forecasters
from ringplan.models.forest import BaggedForest, bootstrap_counts
from ringplan.models.learners import RandomForest
from ringplan.plans.volume_forecast import ForecastExperiment
from ringplan.queries import inputs, models
from tests.support import data_dir, make_df

RNG = np.random.default_rng(5)
POINTS = RNG.integers(0, 12, (1500, 2)).astype(float)
LABELS = (
    (np.sin(POINTS[:, 0]) + POINTS[:, 1] / 6 + RNG.normal(0, 0.5, 1500))
    .astype(np.float32)
    .astype(float)
)
UNITS = 1 + np.arange(1500) % 3
# With two features, both are split candidates at every node, so each tree depends only on its bootstrap sample.
SMALL_FOREST = BaggedForest(["x", "y"], "id", "unit", n_trees=6, max_depth=4)


@pytest.fixture(scope="module")
def rows():
    data = np.column_stack([np.arange(1500), POINTS, UNITS, LABELS]).tolist()
    return make_df(
        "id double, x double, y double, unit double, label double", data
    ).coalesce(2)


@pytest.fixture(scope="module")
def small(rows):
    return SMALL_FOREST.fit(rows)


def fit_reference_tree(weights, node_mask, depth):
    """Fit a regression tree by exhaustive split search and return its fitted values."""

    def weighted_sse(mask):
        return (
            weights[mask]
            @ (LABELS[mask] - np.average(LABELS[mask], weights=weights[mask])) ** 2
        )

    splits = (
        node_mask & (values <= threshold)
        for values in POINTS.T
        for threshold in np.unique(values[node_mask & (weights > 0)])
    )
    valid_splits = [
        left
        for left in splits
        if depth and min(weights[left].sum(), weights[node_mask & ~left].sum()) >= 5
    ]
    if not valid_splits:
        return node_mask * np.average(LABELS[node_mask], weights=weights[node_mask])
    best_left = min(
        valid_splits,
        key=lambda left: weighted_sse(left) + weighted_sse(node_mask & ~left),
    )
    return fit_reference_tree(weights, best_left, depth - 1) + fit_reference_tree(
        weights, node_mask & ~best_left, depth - 1
    )


def test_predictions_and_out_of_bag_errors_match_reference_trees(rows, small):
    scored = (
        small.transform(rows).withColumn("hash", xxhash64("id")).orderBy("id").toArrow()
    )
    sample_counts = np.array(
        [
            bootstrap_counts(scored["hash"].to_numpy().view(np.uint64), 1, tree)
            for tree in range(6)
        ],
        float,
    )
    tree_predictions = np.array(
        [
            fit_reference_tree(weights, np.ones(1500, bool), 4)
            for weights in sample_counts
        ]
    )
    assert scored["prediction"].to_numpy() == pytest.approx(
        tree_predictions.mean(axis=0), abs=1e-6
    )
    for n_trees in (1, 2, 6):
        oob_predictions = np.ma.masked_where(
            sample_counts[:n_trees] > 0, tree_predictions[:n_trees]
        ).mean(axis=0)
        expected = oob_predictions.count(), np.sqrt(
            np.mean(((oob_predictions - LABELS) * UNITS) ** 2)
        )
        assert small.out_of_bag_error(n_trees) == pytest.approx(expected, rel=1e-5)


def test_bootstrap_samples_are_full_size_and_independent():
    ids = RNG.integers(0, 2**64, 100_000, np.uint64)
    sample_counts = np.array([bootstrap_counts(ids, 1, tree) for tree in range(5)])
    assert sample_counts.mean(axis=1) == pytest.approx([1] * 5, abs=0.01)
    oob_fractions = np.logical_or.accumulate(sample_counts == 0).mean(axis=1)
    assert oob_fractions == pytest.approx(1 - 0.632 ** np.arange(1, 6), abs=0.01)


def test_forest_is_invariant_to_partitioning_and_batch_size(rows, small, monkeypatch):
    monkeypatch.setattr(forests, "_NODES_PER_GROUP", 3)
    model = replace(SMALL_FOREST, n_trees=4, batch_trees=3).fit(rows.repartition(5))
    assert model.nodes.tobytes() == small.first(4).nodes.tobytes()


def test_early_stopping_triggers_at_first_batch_within_tolerance(rows):
    model = replace(
        SMALL_FOREST, n_trees=None, max_depth=2, batch_trees=10, tolerance=0.0015
    ).fit(rows)
    assert 10 < model.n_trees < 100
    assert model.gain_left() <= 0.0015 < model.first(model.n_trees - 10).gain_left()


@pytest.mark.parametrize(
    ("condition", "expected"), [("id < 0", 0.0), ("id = 0", LABELS[0])]
)
def test_empty_or_single_row_training_set_predicts_constant(rows, condition, expected):
    model = replace(SMALL_FOREST, n_trees=None).fit(rows.filter(condition))
    assert [
        row.prediction for row in model.transform(rows.limit(2)).collect()
    ] == pytest.approx([expected] * 2)


def test_rejects_invalid_hyperparameters(rows):
    for params in ({"n_trees": 0}, {"max_bins": 257}):
        with pytest.raises(ValueError, match="A forest needs"):
            replace(SMALL_FOREST, **params).fit(rows)


def test_default_depth_matches_full_depth_accuracy_on_sample_data(spark):
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir("sf0.01")))
    learners = [RandomForest(n_trees=50), RandomForest(n_trees=50, max_depth=255)]
    default_depth_mae, full_depth_mae = (
        forecaster.predict(experiment.test)
        .selectExpr("avg(abs(volume - prediction))")
        .first()[0]
        for forecaster in fit_forecasters(experiment.train, experiment.target, learners)
    )
    assert default_depth_mae <= 1.005 * full_depth_mae


def test_error_curve_decreases_and_selected_forest_is_saved(spark, tmp_path):
    curve = {
        row.n_trees: row
        for row in models.forest_error_curve(
            spark, data_dir("sf0.001"), str(tmp_path)
        ).collect()
    }
    assert (
        list(curve) == [1, 2, 5, 10, *range(25, 501, 25)]
        and curve[500].oob_rmse < curve[1].oob_rmse
    )
    assert all(
        row.n_oob / row.n_train == pytest.approx(1 - 0.632**n_trees, abs=0.03)
        for n_trees, row in curve.items()
    )
    selected_n_trees = min(
        n_trees
        for n_trees, row in curve.items()
        if n_trees >= 25 and row.oob_rmse <= 1.01 * curve[500].oob_rmse
    )
    assert [n_trees for n_trees, row in curve.items() if row.is_chosen] == [
        selected_n_trees
    ]

    panel_df, train_df = inputs.load_split_panel(spark, data_dir("sf0.001"))
    means_df = train_df.groupBy("staff_group").agg(avg("volume").alias("mean"))
    saved_forecaster = Forecaster.load(spark, Location(spark, str(tmp_path)))
    predictions_df = saved_forecaster.predict(
        panel_df.filter("split_name = 'test'").join(means_df, "staff_group")
    )
    mae, baseline_mae = predictions_df.selectExpr(
        "avg(abs(volume - prediction))", "avg(abs(volume - mean))"
    ).first()
    assert saved_forecaster.model.stages[0].n_trees == selected_n_trees and curve[
        selected_n_trees
    ].holdout_mae == pytest.approx(mae)
    assert all(
        row.holdout_mae < baseline_mae
        for n_trees, row in curve.items()
        if n_trees >= 25
    )


def test_wide_levels_are_split_across_jobs_with_immediate_shuffle_cleanup(
    spark, rows, small, monkeypatch
):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_best_splits = forests._best_splits
    nodes_per_job = []
    leaked_files = set()

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def spy_best_splits(blocks, trees, *args):
        files_before = list_shuffle_files()
        splits = original_best_splits(blocks, trees, *args)
        leaked_files.update(list_shuffle_files() - files_before)
        nodes_per_job.append(sum(len(candidates) for _, candidates in trees.values()))
        return splits

    monkeypatch.setattr(forests, "_best_splits", spy_best_splits)
    monkeypatch.setattr(forests, "_NODES_PER_JOB", 24)
    assert SMALL_FOREST.fit(rows).nodes.tobytes() == small.nodes.tobytes()
    assert (
        max(nodes_per_job) <= 24
        and len(nodes_per_job) > SMALL_FOREST.max_depth
        and not leaked_files
    )


@pytest.mark.parametrize("n_levels", [0, 2, 8])
def test_vectorized_leaf_finder_matches_recursive_traversal(
    rows, monkeypatch, n_levels
):
    model = replace(SMALL_FOREST, n_trees=1, max_depth=6, min_leaf_rows=100).fit(rows)
    bins = np.array(list(map(np.searchsorted, model.edges, POINTS.T)), np.uint8)

    def find_leaf(row, node=0):
        _, feature, threshold, left, _ = model.nodes[node].tolist()
        return (
            node
            if left == node
            else find_leaf(row, left + int(bins[feature, row] > threshold))
        )

    monkeypatch.setattr(forests, "_NARROW_LEVELS", n_levels)
    row_indices = np.arange(0, 1500, 3)
    assert forests._make_leaf_finder(model.nodes)(bins, row_indices).tolist() == list(
        map(find_leaf, row_indices)
    )

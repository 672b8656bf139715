from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    length,
    rand,
    spark_partition_id,
)

from ringplan.models import forest as forests
from ringplan.models.day_trees import DayRows
from ringplan.models.forest import BaggedForest

BASE_FOREST = BaggedForest(
    ["weekday", "x", "week", "y", "z"], "id", n_trees=3, max_depth=5
)
DATE_AWARE_FOREST = replace(
    BASE_FOREST, date_column="date", daily_inputs=["weekday", "week"]
)


@pytest.fixture(scope="module")
def rows(spark):
    """Create twelve days of skewed training data, with about half of all rows on the first day."""
    day = expr("int(if(id % 2 = 0, 0, pmod(hash(id), 12)))")
    random_features = {name: rand(seed) for seed, name in enumerate("xyz")}
    calendar_features = {
        "date": date_from_unix_date(day),
        "weekday": day % 7,
        "week": floor(day / 7),
    }
    label = expr("sin(weekday) + week * x + y * z")
    return (
        spark.range(0, 40_000, 1, 2)
        .withColumns(random_features | calendar_features)
        .withColumn("label", label)
    )


def test_date_ordered_rows_are_evenly_partitioned_and_produce_same_forest(
    rows, monkeypatch
):
    expected, checkpoints = BASE_FOREST.fit(rows), []
    checkpoint = forests.checkpoint
    monkeypatch.setattr(
        forests,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    actual = DATE_AWARE_FOREST.fit(rows)
    assert actual.nodes.tobytes() == expected.nodes.tobytes()
    assert actual.out_of_bag == pytest.approx(expected.out_of_bag)

    count_exprs = (F.sum(length(name) / 8) for name in ("ids", "day_starts"))
    _, partition_sizes, day_counts = zip(
        *checkpoints[0].groupBy(spark_partition_id()).agg(*count_exprs).collect()
    )
    assert (
        sum(partition_sizes) == 40_000
        and max(partition_sizes) < 1.3 * 40_000 / checkpoints[0].rdd.getNumPartitions()
    )
    assert 12 <= sum(day_counts) <= 12 + len(partition_sizes)


@pytest.mark.parametrize("daily", [[1, 0, 1, 0], [0, 0, 0, 0], [1, 1, 1, 1]])
@pytest.mark.parametrize("n_bins", [2, 20, 256])
def test_per_day_aggregation_matches_per_row_aggregation(daily, n_bins):
    rng = np.random.default_rng(3)
    daily = np.array(daily, bool)
    days = np.sort(rng.integers(0, 5, 4000))
    bins = np.where(
        daily[:, None],
        rng.integers(0, n_bins, (4, 5))[:, days],
        rng.integers(0, n_bins, (4, 4000)),
    )
    tree = np.array([(0, 0, 255, 0, 0)], forests._NODE)
    feature_subsets = np.array([[1, 2, 3]])
    for _ in range(5):
        # Every third node stays a leaf.
        splits = np.zeros(
            len(nodes := np.flatnonzero(np.arange(len(feature_subsets)) % 3 < 2)),
            forests._SPLIT,
        )
        splits["node"], splits["cut"] = nodes, rng.integers(0, n_bins - 1, len(nodes))
        tree = forests._with_splits(tree, feature_subsets, splits)
        feature_subsets = rng.random((2 * len(splits), 4)).argsort(axis=1)[:, :3]

    row_stats = 1 + 1j * rng.integers(-9, 9, 4000)
    in_bag = rng.random(4000) < 0.6
    expected = np.zeros((*feature_subsets.shape, n_bins), complex)
    level_start = len(tree) - len(feature_subsets)
    for row, node in enumerate(
        forests._make_leaf_finder(tree)(bins, np.arange(4000)) - level_start
    ):
        if in_bag[row] and node >= 0:
            expected[node, range(3), bins[feature_subsets[node], row]] += row_stats[row]

    block_slices = slice(0, 1500), slice(1500, None)
    blocks = [
        (bins[:, block].astype(np.uint8), np.unique(days[block], return_index=True)[1])
        for block in block_slices
    ]
    day_rows = DayRows(blocks, daily, n_bins)
    samples = (
        (np.flatnonzero(in_bag[block]), row_stats[block][in_bag[block]])
        for block in block_slices
    )
    actual = day_rows.cell_sums(
        day_rows.prune(tree), level_start, feature_subsets, samples
    )
    assert np.array_equal(actual, expected.reshape(len(feature_subsets), -1))


def test_falls_back_to_per_row_aggregation_with_too_few_rows_per_day_or_too_many_bins():
    one_row_per_day = DayRows(
        [(np.zeros((2, 9), np.uint8), np.arange(9))], np.array([True, False]), 32
    )
    assert one_row_per_day.prune(np.array([(0, 0, 255, 0, 0)], forests._NODE)) is None
    assert DayRows.can_pack(np.zeros(6, bool), 32) and not DayRows.can_pack(
        np.zeros(7, bool), 32
    )

"""Gradient-boosted regression trees (Friedman 2001) for tables with many rows, producing the same splits as MLlib.

MLlib caches about 300 bytes of objects per row and rereads whatever doesn't fit for every level of every tree. This
implementation stores rows once, in blocks with one byte per feature, and caches nothing. Each Spark job grows a tree by
one level: tasks sum residuals per node, feature and bin, and only those histograms are returned to the driver. Only the
smaller of two sibling nodes is aggregated, since the other's histogram follows by subtraction from the parent's.
Date-derived features are stored once per day in each block, and their histograms are updated from sums pre-aggregated
by day and node.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ringplan.models.day_table import DayTable
from ringplan.models.stages import Stage
from ringplan.models.tree_levels import bin_features, leaf_indices
from ringplan.operators.reduction import (
    to_matrix,
    to_double_array,
    coalesce_batches,
    reduce_batches,
)
from ringplan.workspace import checkpoint

# These limits ensure that node and bin indices each fit in one byte.
MAX_DEPTH, MAX_BINS = 8, 128
_NO_CUT = 255

_BLOCK_ROWS, _TASK_ROWS = 50_000, 4_000_000
# Approximate sample size for quantile binning. The number of bins squared is used instead if that is larger.
_BINNING_ROWS = 10_000
# Gains within this tolerance differ only by rounding. The first is chosen, regardless of summation order.
_TIE = 1e-9


def _edges(sample: np.ndarray, expected_count: float, max_bins: int) -> list[float]:
    """Return roughly equal-frequency bin edges at midpoints between a feature's distinct values.

    If the sample has fewer than `expected_count` rows, the missing rows are counted as zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_count - counts.sum()) > _TIE * expected_count:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < max_bins:
        return midpoints
    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    target = expected_count / max_bins
    for midpoint, before, after in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
            target += expected_count / max_bins
    return edges


@dataclass(frozen=True)
class _Tree:
    """A perfect binary tree of level-order splits and leaf values. A node without a split sends all rows left."""

    predictors: list[int]
    cuts: list[int]
    values: np.ndarray

    def places(self, bins: np.ndarray) -> np.ndarray:
        return leaf_indices(bins, self.predictors, self.cuts)


@dataclass(frozen=True)
class _Block:
    """A block of training rows packed into one Spark row.

    Bins are stored feature-major, with one value per day for `daily` features and one per row for the rest.
    """

    daily: np.ndarray
    day_bins: np.ndarray
    row_bins: np.ndarray
    days: np.ndarray
    labels: np.ndarray

    SCHEMA = (
        "daily binary, day_bins binary, row_bins binary, days binary, labels binary"
    )

    def pack(self) -> pa.RecordBatch:
        arrays = vars(self) | {
            "days": self.days.astype(np.min_scalar_type(self.days.max()))
        }
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Iterator["_Block"]:
        for row in zip(*batch.columns):
            daily, day_bins, row_bins, days, labels = (
                np.frombuffer(field.as_buffer(), "u1") for field in row
            )
            labels = labels.view("f8")
            days = days.view(f"u{len(days) // len(labels)}").astype(int)
            day_bins = day_bins.reshape(-1, days.max() + 1)
            row_bins = row_bins.reshape(-1, len(days))
            yield cls(daily.view(bool), day_bins, row_bins, days, labels)

    def take(self, rows: np.ndarray) -> "_Block":
        row_arrays = (
            array.take(rows, axis=-1, mode="wrap")
            for array in (self.row_bins, self.days, self.labels)
        )
        return _Block(self.daily, self.day_bins, *row_arrays)

    def bins(self, trees: Sequence[_Tree]) -> np.ndarray:
        """Return the feature-by-row bin matrix. Daily features are populated only if `trees` split on them."""
        split_features = {feature for tree in trees for feature in tree.predictors}
        bins = np.zeros((len(self.daily), len(self.days)), np.uint8)
        bins[~self.daily] = self.row_bins
        for feature, bins_by_day in zip(np.flatnonzero(self.daily), self.day_bins):
            if feature in split_features:
                bins[feature] = bins_by_day.take(self.days, mode="wrap")
        return bins


def _residual_histograms(
    blocks: DataFrame,
    earlier: Sequence[_Tree],
    tree: _Tree,
    leaves: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute residual histograms for the given `leaves` of `tree`, indexed by leaf, feature and bin.

    The real part of each value is the row count. The imaginary part is the sum of residuals from the `earlier` trees.
    """
    n_features, n_bins = shape
    leaf_positions = np.full(len(tree.values), -1)
    leaf_offsets = np.arange(len(leaves)) * n_bins
    leaf_positions[leaves] = np.arange(len(leaves))

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((n_features, len(leaves) * n_bins), complex)
        for block in _Block.unpack(batch):
            nodes = leaf_positions.take(tree.places(block.bins([tree])), mode="wrap")
            if len(rows := np.flatnonzero(nodes >= 0)) < len(nodes):
                block = block.take(rows)
                nodes = nodes.take(rows, mode="wrap")
            bins, stats, offsets = (
                block.bins(earlier),
                np.ones(len(rows), complex),
                nodes * n_bins,
            )
            stats.imag = block.labels - sum(
                prev.values.take(prev.places(bins), mode="wrap") for prev in earlier
            )
            for feature, column in zip(np.flatnonzero(~block.daily), block.row_bins):
                np.add.at(sums[feature], offsets + column, stats)
            daily_sums = np.zeros(block.day_bins.shape[1] * len(leaves), complex)
            np.add.at(daily_sums, block.days * len(leaves) + nodes, stats)
            nonempty_indices = np.flatnonzero(daily_sums.real > 0)
            (days, nodes), stats = (
                np.divmod(nonempty_indices, len(leaves)),
                daily_sums[nonempty_indices],
            )
            for feature, column in zip(np.flatnonzero(block.daily), block.day_bins):
                np.add.at(
                    sums[feature], leaf_offsets.take(nodes) + column.take(days), stats
                )
        return sums

    return (
        reduce_batches(blocks, aggregate_batch)
        .reshape(n_features, len(leaves), n_bins)
        .swapaxes(0, 1)
    )


def _find_best_split(cells: np.ndarray) -> tuple[int, int, complex, complex]:
    """Return the best feature and split bin for a node's histogram (`cells`), with the left and right child sums."""
    left_sums = cells.cumsum(axis=1)
    right_sums = left_sums[:, -1:] - left_sums
    is_valid = (cells.real > 0) & (right_sums.real > 0)
    gains = np.zeros(cells.shape)
    left = left_sums[is_valid]
    right = right_sums[is_valid]
    gains[is_valid] = (
        (left.imag / left.real - right.imag / right.real) ** 2 * left.real * right.real
    )
    if not gains.max() > 0:
        return 0, _NO_CUT, left_sums[0, -1], 0j
    feature, split_bin = divmod(
        int(np.argmax(gains >= gains.max() * (1 - _TIE))), cells.shape[1]
    )
    return (
        feature,
        split_bin,
        left_sums[feature, split_bin],
        right_sums[feature, split_bin],
    )


@dataclass(eq=False)
class GradientBoosting(Estimator, Stage):
    """Squared-loss estimator that predicts `label` from the numeric `inputs` of a materialized table without nulls.

    The first tree is fitted to the label with weight 1. Each later tree is fitted to the residuals and scaled by
    `learning_rate`. Setting `daily_inputs`, the features determined by `date_column` alone, speeds up training without
    changing the trees.
    """

    inputs: Sequence[str]
    n_trees: int
    max_depth: int
    learning_rate: float
    max_bins: int
    seed: int
    date_column: str | None = None
    daily_inputs: Collection[str] = ()

    def _fit(self, rows: DataFrame) -> "BoostedModel":
        if not (1 <= self.max_depth <= MAX_DEPTH and 2 <= self.max_bins <= MAX_BINS):
            raise ValueError(
                f"Boosting needs a depth of 1 to {MAX_DEPTH} and 2 to {MAX_BINS} bins."
            )
        if self.n_trees < 1 or self.learning_rate <= 0:
            raise ValueError("Boosting needs a tree and a positive learning rate.")
        table = DayTable.of(rows, self.inputs, self.date_column, self.daily_inputs)
        if not (n_rows := table.n_rows) or not math.isfinite(table.mean_label):
            raise ValueError("Boosting needs rows to learn from, and finite labels.")
        fraction = min(max(_BINNING_ROWS, self.max_bins**2) / n_rows, 1.0)
        sample = self._sample(rows, table, fraction)
        edges = [
            _edges(values, fraction * n_rows, min(self.max_bins, n_rows))
            for values in sample
        ]
        cores = rows.sparkSession.sparkContext.defaultParallelism
        blocks = checkpoint(self._packed(rows, table, edges)).coalesce(
            cores * math.ceil(n_rows / (cores * _TASK_ROWS))
        )
        trees = []
        shape = (len(edges), 1 + max(map(len, edges)))
        for tree_weight in [1.0, *[self.learning_rate] * (self.n_trees - 1)]:
            trees.append(self._grow(blocks, trees, tree_weight, shape))
        thresholds = np.array(
            [[*row, *[math.inf] * (_NO_CUT + 1 - len(row))] for row in edges]
        )
        features, split_bins, values = map(
            np.array,
            zip(*((tree.predictors, tree.cuts, tree.values) for tree in trees)),
        )
        return BoostedModel(
            self.inputs, features, thresholds[features, split_bins], values
        )

    def _sample(self, rows: DataFrame, table: DayTable, fraction: float) -> np.ndarray:
        """Sample the rows MLlib would use for binning. Only JVM RDD sampling with the same seed reproduces them."""
        spark = rows.sparkSession
        features_df = rows.select(table.columns())
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            self.seed
        ).nextInt()
        sampled_jdf = spark._jsparkSession.createDataFrame(
            features_df._jdf.javaRDD().sample(False, fraction, seed),
            features_df._jdf.schema(),
        )
        return table.points(DataFrame(sampled_jdf, spark).toArrow())

    def _packed(
        self, rows: DataFrame, table: DayTable, edges: Sequence[Sequence[float]]
    ) -> DataFrame:
        day_bins = bin_features(table.values, compress(edges, table.daily))
        row_edges = list(compress(edges, ~table.daily))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(_BLOCK_ROWS, batches):
                (day_indices, row_features), labels = (
                    table.read(batch),
                    batch["label"].to_numpy(),
                )
                unique_days, days = np.unique(day_indices, return_inverse=True)
                yield _Block(
                    table.daily,
                    day_bins[:, unique_days],
                    bin_features(row_features, row_edges),
                    days,
                    labels,
                ).pack()

        return rows.select(*table.columns(), col("label").cast("double")).mapInArrow(
            pack, _Block.SCHEMA
        )

    def _grow(
        self,
        blocks: DataFrame,
        earlier: Sequence[_Tree],
        tree_weight: float,
        shape: tuple[int, int],
    ) -> _Tree:
        tree = _Tree([], [], np.zeros(1))
        histograms = _residual_histograms(
            blocks, earlier, tree, np.zeros(1, int), shape
        )
        for depth in range(1, self.max_depth + 1):
            features, split_bins, *child_sums = zip(*map(_find_best_split, histograms))
            sums = np.column_stack(child_sums)
            values = tree_weight * (sums.imag / np.maximum(sums.real, 1)).ravel()
            tree = _Tree(
                [*tree.predictors, *features], [*tree.cuts, *split_bins], values
            )
            if depth < self.max_depth:
                smaller_children = 2 * np.arange(len(histograms)) + sums.real.argmin(
                    axis=1
                )
                parent_histograms = histograms
                histograms = np.empty((len(values), *shape), complex)
                histograms[smaller_children] = _residual_histograms(
                    blocks, earlier, tree, smaller_children, shape
                )
                histograms[smaller_children ^ 1] = (
                    parent_histograms - histograms[smaller_children]
                )
        return tree


@dataclass(eq=False)
class BoostedModel(Model, Stage):
    """Fitted ensemble that adds a `prediction` column with the sum of all trees. Each array has one row per tree."""

    inputs: Sequence[str]
    predictors: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def _transform(self, rows: DataFrame) -> DataFrame:
        trees = list(zip(self.predictors.tolist(), self.limits.tolist(), self.values))
        n_features = len(self.inputs)

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            columns = to_matrix(features, n_features).T.copy()
            return pa.array(
                sum(
                    values.take(leaf_indices(columns, *splits))
                    for *splits, values in trees
                )
            )

        return rows.withColumn("prediction", predict(to_double_array(self.inputs)))

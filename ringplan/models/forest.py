"""Random forest regression that uses out-of-bag error to choose the number of trees (Breiman 2001).

MLlib's forest doesn't expose each tree's bootstrap sample and can't be trained incrementally. Here a row's weight in a
tree is a Poisson draw derived from the row's id, so any task can reproduce it. A batch of trees grows by one level per
Spark job: tasks build histograms per node, predictor and bin, the histograms are shuffled by tree and node, and the
reducers select the splits. Only the splits are collected to the driver. A wide level takes several jobs, and each job's
shuffle files are deleted when it ends, so disk usage doesn't grow with the number or depth of the trees.

Training rows are shuffled at most once: when there are many rows per day, they are partitioned and sorted by day, then
aggregated with `DayRows`.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from ringplan.models.day_table import DayTable
from ringplan.models.day_trees import DayRows
from ringplan.models.stages import Stage
from ringplan.models.tree_levels import bin_features, leaf_indices
from ringplan.operators.reduction import (
    to_matrix,
    to_double_array,
    coalesce_batches,
    reduce_batches,
    sample_points,
)
from ringplan.workspace import checkpoint, drop_unused_files

# A tree is an array of nodes in level order. A row is routed to node `left`, or to `left + 1` if its bin for the
# predictor is above `cut`. A leaf points to itself.
_NODE = np.dtype(
    [
        ("depth", "u1"),
        ("predictor", "u2"),
        ("cut", "u1"),
        ("left", "i4"),
        ("value", "f4"),
    ]
)
_NO_CUT = 255
_CELL = np.dtype([("cell", "i4"), ("weight", "f4"), ("total", "f8")])
_SPLIT = np.dtype(
    [("node", "i4"), ("choice", "u2"), ("cut", "u1"), ("values", "f4", 2)]
)

_BLOCK_ROWS = 30_000
_BLOCKS_AT_ONCE = 64
_NODES_PER_GROUP = 1024
# A task's histograms for this many nodes use about as much memory as the rows it loads at once.
_NODES_PER_JOB = 2**17
# Sample size used to compute the quantile bin edges.
_BINNING_ROWS = 10_000
# Number of top tree levels traversed with whole-column comparisons. Deeper levels use index lookups.
_NARROW_LEVELS = 4
# Minimum average rows per day for sorting by day to be worth the cost.
_ROWS_PER_DAY = 500

# Poisson(1) lookup table: maps each of 2**16 uniform draws to a row's count in a full-size bootstrap sample.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class _Block:
    """Training rows packed into one Spark row to avoid per-row JVM overhead. Bins are stored predictor-major.

    If the rows are sorted by day, `day_starts` holds the offset of each day's first row. Otherwise it is empty.
    """

    bins: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    units: np.ndarray
    day_starts: np.ndarray

    SCHEMA = "bins binary, ids binary, labels binary, units binary, day_starts binary"

    def pack(self) -> pa.RecordBatch:
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in vars(self).items()}
        )

    @classmethod
    def unpack(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["_Block"]:
        for batch in batches:
            for fields in zip(*batch.columns):
                buffers = (field.as_buffer() for field in fields)
                bins, ids, *other_arrays = map(
                    np.frombuffer, buffers, ("u1", "u8", "f4", "f4", "i8")
                )
                yield cls(bins.reshape(-1, len(ids)), ids, *other_arrays)

    def resample(self, seed: int, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in a tree's bootstrap sample and, for each, `weight + 1j * weight * label`."""
        counts = bootstrap_counts(self.ids, seed, tree)
        rows = np.flatnonzero(counts > 0)
        row_stats = counts.take(rows, mode="wrap").astype(complex)
        np.multiply(
            row_stats.real, self.labels.take(rows, mode="wrap"), out=row_stats.imag
        )
        return rows, row_stats


def bootstrap_counts(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample. `ids` are unsigned 64-bit hashes."""
    (multiplier,) = (
        np.random.SeedSequence([seed, tree]).generate_state(1, np.uint64) | 1
    )
    draws = ids * multiplier
    draws >>= 48
    return _TIMES_DRAWN.take(draws.view(np.int64), mode="wrap")


def _bin_features_float32(columns: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin features in single precision so that splits can't depend on rounding errors in aggregated values."""
    return bin_features(columns.astype(np.float32), edges)


def _packed(examples: DataFrame, table: DayTable, edges: np.ndarray) -> DataFrame:
    """Bin the rows and pack them into blocks without a shuffle."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(_BLOCK_ROWS, batches):
            other_arrays = (batch[name].to_numpy() for name in ("id", "label", "unit"))
            yield _Block(
                _bin_features_float32(table.points(batch), edges),
                *other_arrays,
                np.zeros(0, int),
            ).pack()

    return examples.mapInArrow(pack_partition, _Block.SCHEMA)


def _pack_blocks_by_day(
    examples: DataFrame, table: DayTable, edges: np.ndarray, n_partitions: int
) -> DataFrame:
    """Bin the rows and pack them into blocks sorted by day, in evenly sized partitions."""
    day_bins = _bin_features_float32(table.values, edges[table.daily])
    row_edges = edges[~table.daily]
    dtype = np.dtype(
        [
            ("bins", "u1", (len(row_edges),)),
            ("day", "i4"),
            ("id", "u8"),
            ("label", "f4"),
            ("unit", "f4"),
        ]
    )
    day_offsets = np.cumsum(table.counts) - table.counts

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(_BLOCK_ROWS, batches):
            (day, row_features), records = table.read(batch), np.empty(
                len(batch), dtype
            )
            records["bins"], records["day"] = (
                _bin_features_float32(row_features, row_edges).T,
                day,
            )
            for name in dtype.names[2:]:
                records[name] = batch[name].to_numpy()
            # Use the row's hash as its offset within the day, so an oversized day spans several partitions.
            partitions = (
                (day_offsets[day] + batch["id"].to_numpy() % table.counts[day])
                * n_partitions
                // table.n_rows
            )
            order = partitions.argsort()
            partition_ids, starts = np.unique(partitions[order], return_index=True)
            payloads = [
                chunk.tobytes() for chunk in np.split(records.take(order), starts[1:])
            ]
            yield pa.record_batch(
                {"task": partition_ids.astype(np.int32), "records": payloads}
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = np.frombuffer(
            b"".join(
                blob.as_buffer() for batch in batches for blob in batch["records"]
            ),
            dtype,
        )
        order = records["day"].argsort()
        for start in range(0, len(order), _BLOCK_ROWS):
            chunk = records.take(order[start : start + _BLOCK_ROWS])
            _, day_starts = np.unique(chunk["day"], return_index=True)
            bins = table.spread(day_bins, chunk["day"], chunk["bins"].T)
            yield _Block(
                bins, chunk["id"], chunk["label"], chunk["unit"], day_starts
            ).pack()

    shuffled = examples.mapInArrow(
        assign_partitions, "task int, records binary"
    ).repartitionById(n_partitions, "task")
    return shuffled.mapInArrow(pack_partition, _Block.SCHEMA)


def _make_leaf_finder(
    tree: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that takes binned predictors and row indices and returns each row's leaf node index."""
    predictor = tree["predictor"].astype(int)
    depth = int(tree["depth"][-1])
    # Adding a bin to the low byte carries into the node index exactly when the bin is above the split threshold.
    transitions = (tree["left"].astype(int) << 8) + (_NO_CUT - tree["cut"])
    frontier, top_nodes = np.zeros(1, int), []
    for _ in range(min(depth, _NARROW_LEVELS)):
        top_nodes += frontier.tolist()
        frontier = (transitions[frontier, None] + [0, _NO_CUT]).ravel() >> 8
    splits = predictor[top_nodes].tolist(), tree["cut"][top_nodes].tolist()

    def find_leaves(bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        nodes = frontier.take(leaf_indices(bins, *splits).take(rows))
        predictor_offsets = predictor * bins.shape[1]
        for _ in range(depth - _NARROW_LEVELS):
            indices = predictor_offsets.take(nodes, mode="wrap")
            indices += rows
            nodes = transitions.take(nodes, mode="wrap")
            nodes += bins.take(indices, mode="wrap")
            nodes >>= 8
        return nodes

    return find_leaves


def _batch_trees(
    trees: dict[int, tuple[np.ndarray, np.ndarray]],
) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Split trees into batches of at most `_NODES_PER_JOB` last-level nodes, unless a single tree exceeds that."""
    max_width = max(len(choices) for _, choices in trees.values())
    n_jobs = math.ceil(len(trees) / max(_NODES_PER_JOB // max_width, 1))
    return map(dict, batched(trees.items(), math.ceil(len(trees) / n_jobs)))


def _best_splits(
    blocks: DataFrame,
    trees: dict[int, tuple[np.ndarray, np.ndarray]],
    daily: np.ndarray,
    n_bins: int,
    min_leaf_rows: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """Find the best split, if any, for each last-level node, keyed by tree id.

    `trees` maps each tree id to the tree and the candidate predictors of its last-level nodes.
    """
    shapes = {tree_id: choices.shape for tree_id, (_, choices) in trees.items()}

    def build_histograms(
        tree_id: int, loaded_blocks: Sequence[_Block], day_rows: DayRows | None
    ) -> np.ndarray:
        """Return one histogram row per node. Complex values accumulate weight and weighted label in one operation."""
        tree, choices = trees[tree_id]
        if day_rows and (pruned := day_rows.prune(tree)):
            samples = (block.resample(seed, tree_id) for block in loaded_blocks)
            return day_rows.cell_sums(
                pruned, len(tree) - len(choices), choices, samples
            )
        find_leaves = _make_leaf_finder(tree)
        # Rows that reached a leaf at an earlier level accumulate in a dummy node at index 0.
        predictors = np.pad(choices, ((1, 0), (0, 0))).T.astype(int, order="C")
        # Each candidate predictor gets its own contiguous histogram, small enough to fit in the CPU cache.
        histograms = np.zeros((len(predictors), (1 + len(choices)) * n_bins), complex)
        for block in loaded_blocks:
            rows, row_stats = block.resample(seed, tree_id)
            nodes = np.maximum(
                find_leaves(block.bins, rows) - (len(tree) - len(choices) - 1), 0
            )
            node_offsets = nodes * n_bins
            for histogram, predictor_offsets in zip(
                histograms, predictors * len(block.ids)
            ):
                indices = predictor_offsets.take(nodes, mode="wrap")
                indices += rows
                np.add.at(
                    histogram,
                    np.add(
                        node_offsets, block.bins.take(indices, mode="wrap"), out=indices
                    ),
                    row_stats,
                )
        return (
            histograms.reshape(len(histograms), -1, n_bins)[:, 1:]
            .swapaxes(0, 1)
            .reshape(len(choices), -1)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for loaded_blocks in batched(_Block.unpack(batches), _BLOCKS_AT_ONCE):
            sorted_blocks = [
                (block.bins, block.day_starts)
                for block in loaded_blocks
                if len(block.day_starts)
            ]
            day_rows = DayRows(sorted_blocks, daily, n_bins) if sorted_blocks else None
            for tree_id in shapes:
                histograms = build_histograms(tree_id, loaded_blocks, day_rows)
                first_nodes = range(0, len(histograms), _NODES_PER_GROUP)
                payloads = []
                for first_node in first_nodes:
                    cells = histograms[
                        first_node : first_node + _NODES_PER_GROUP
                    ].ravel()
                    nonempty = np.flatnonzero(cells.real > 0)
                    cells = cells.take(nonempty)
                    payloads.append(
                        np.rec.fromarrays(
                            [nonempty, cells.real, cells.imag], dtype=_CELL
                        ).tobytes()
                    )
                yield pa.record_batch(
                    {
                        "tree": [tree_id] * len(payloads),
                        "first": list(first_nodes),
                        "cells": payloads,
                    }
                )

    def select_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_id, first_node = (field.as_py() for field in key)
        n_nodes = min(shapes[tree_id][0] - first_node, _NODES_PER_GROUP)
        n_choices = shapes[tree_id][1]
        weights, label_sums = histograms = np.zeros((2, n_nodes * n_choices * n_bins))
        for partial in (
            np.frombuffer(blob.as_py(), _CELL)
            for batch in batches
            for blob in batch["cells"]
        ):
            weights[partial["cell"]] += partial["weight"]
            label_sums[partial["cell"]] += partial["total"]
        cumulative = histograms.reshape(2, -1, n_bins).cumsum(axis=2).reshape(2, -1)
        cells = np.flatnonzero(weights > 0)
        left_stats = cumulative[:, cells]
        right_stats = cumulative[:, cells - cells % n_bins + n_bins - 1] - left_stats
        is_valid = np.minimum(left_stats[0], right_stats[0]) >= min_leaf_rows
        cells, (n_left, left), (n_right, right) = (
            cells[is_valid],
            left_stats[:, is_valid],
            right_stats[:, is_valid],
        )
        left = left / n_left
        right = right / n_right
        gains = np.zeros((n_nodes, n_choices * n_bins))
        gains.flat[cells] = (left - right) ** 2 * n_left * n_right / (n_left + n_right)
        nodes = np.flatnonzero(gains.max(axis=1) > 0)
        best_cells = gains.argmax(axis=1)[nodes]
        best_indices = np.searchsorted(cells, nodes * gains.shape[1] + best_cells)
        splits = np.zeros(len(nodes), _SPLIT)
        splits["node"], (splits["choice"], splits["cut"]) = (
            first_node + nodes,
            np.divmod(best_cells, n_bins),
        )
        splits["values"] = np.column_stack([left[best_indices], right[best_indices]])
        yield pa.record_batch(
            {"tree": [tree_id], "first": [first_node], "splits": [splits.tobytes()]}
        )

    partials = blocks.mapInArrow(
        aggregate_partition, "tree long, first long, cells binary"
    )
    splits_rdd = (
        partials.groupBy("tree", "first")
        .applyInArrow(select_splits, "tree long, first long, splits binary")
        .rdd
    )
    splits_by_tree = dict.fromkeys(trees, b"")
    for tree_id, _, splits in sorted(splits_rdd.collect()):
        splits_by_tree[tree_id] += splits
    splits_rdd.cleanShuffleDependencies(blocking=True)
    return {
        tree_id: np.frombuffer(splits, _SPLIT)
        for tree_id, splits in splits_by_tree.items()
    }


def _with_splits(
    tree: np.ndarray, choices: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    children = np.zeros(2 * len(splits), _NODE)
    parents = len(tree) - len(choices) + splits["node"]
    children["depth"], children["cut"] = tree["depth"][-1] + 1, _NO_CUT
    children["left"], children["value"] = (
        len(tree) + np.arange(len(children)),
        splits["values"].ravel(),
    )
    new_tree = np.concatenate([tree, children])
    new_tree["predictor"][parents], new_tree["cut"][parents] = (
        choices[splits["node"], splits["choice"]],
        splits["cut"],
    )
    new_tree["left"][parents] = children["left"][::2]
    return new_tree


def _out_of_bag_sums(
    blocks: DataFrame, trees: Sequence[np.ndarray], seed: int
) -> np.ndarray:
    """Compute the four statistics in `ForestModel.out_of_bag` for each prefix of `trees`."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((len(trees), 4))
        leaf_finders = list(map(_make_leaf_finder, trees))
        for block in _Block.unpack([batch]):
            counts, error_sums, squared_error_sums = np.zeros((3, len(block.ids)))
            for tree_id, (tree, find_leaves) in enumerate(zip(trees, leaf_finders)):
                oob_rows = np.flatnonzero(
                    bootstrap_counts(block.ids, seed, tree_id) == 0
                )
                predictions = tree["value"][find_leaves(block.bins, oob_rows)].astype(
                    float
                )
                errors = (predictions - block.labels[oob_rows]) * block.units[oob_rows]
                counts[oob_rows] += 1
                error_sums[oob_rows] += errors
                squared_error_sums[oob_rows] += errors**2
                mean = error_sums / np.maximum(counts, 1)
                variance = (squared_error_sums - error_sums * mean) / np.maximum(
                    counts - 1, 1
                )
                sums[tree_id] += (
                    np.count_nonzero(counts),
                    mean @ mean,
                    variance.sum(),
                    variance @ (1 / counts.clip(1)),
                )
        return sums

    sums = reduce_batches(blocks, aggregate_batch)
    return np.zeros((len(trees), 4)) if sums is None else sums


@dataclass(eq=False)
class BaggedForest(Estimator, Stage):
    """Fit a random forest that predicts `label` from the numeric `inputs` of a materialized table without nulls.

    Attributes:
        id_column: Row identifier for bootstrap sampling. The forest depends on it and on `seed`, not on partitioning.
        unit_column: Scale factor applied to a row's out-of-bag error. Defaults to 1.
        n_trees: Fixed number of trees. If unset, trees are added in batches until an infinite forest would reduce the
            RMSE by no more than the fraction `tolerance`, or until `max_trees` is reached.
        max_depth: Limits the size of the model, which every task loads, to 0.4 MB per tree by default. Without a limit
            the model would grow with the data.
        date_column, daily_inputs: The date column and the inputs that depend only on it. Setting them speeds up
            training when there are many rows per day, without changing the result.
    """

    inputs: Sequence[str]
    id_column: str
    unit_column: str | None = None
    n_trees: int | None = None
    max_trees: int = 500
    batch_trees: int = 50
    tolerance: float = 0.01
    max_depth: int = 14
    min_leaf_rows: int = 5
    max_bins: int = 32
    seed: int = 1
    date_column: str | None = None
    daily_inputs: Collection[str] = ()

    def _fit(self, rows: DataFrame) -> "ForestModel":
        tree_limit = self.max_trees if self.n_trees is None else self.n_trees
        counts = tree_limit, self.batch_trees, self.min_leaf_rows, self.max_bins - 1
        if min(counts) < 1 or max(self.max_bins - 1, self.max_depth) > _NO_CUT:
            raise ValueError(
                "A forest needs a tree, a row per leaf, 2 to 256 bins and a depth under 256."
            )
        table = DayTable.of(rows, self.inputs, self.date_column, self.daily_inputs)
        n_rows = table.n_rows
        mean_label = table.mean_label
        sample = sample_points(
            rows, list(self.inputs), _BINNING_ROWS, n_rows, self.seed
        )
        edges = np.array(
            [self._edges(values) for values in sample.astype(np.float32).T]
        )
        # Every task emits histograms for all nodes, so use only as many partitions as the cores and memory require.
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = n_cores * max(
            math.ceil(n_rows / (n_cores * _BLOCK_ROWS * _BLOCKS_AT_ONCE)), 1
        )
        blocks = self._stored(rows, table, edges, n_partitions)
        trees = []
        while True:
            trees += self._grow(
                blocks,
                range(len(trees), min(len(trees) + self.batch_trees, tree_limit)),
                mean_label,
            )
            if self.n_trees is not None and len(trees) < tree_limit:
                continue
            oob_stats = _out_of_bag_sums(blocks, trees, self.seed)
            model = ForestModel(
                self.inputs,
                edges,
                np.concatenate(trees),
                list(map(len, trees)),
                n_rows,
                oob_stats,
            )
            if len(trees) == tree_limit or model.gain_left() <= self.tolerance:
                return model

    @property
    def _daily(self) -> np.ndarray:
        return np.array([name in self.daily_inputs for name in self.inputs])

    def _edges(self, values: np.ndarray) -> np.ndarray:
        edges = np.unique(values)[:-1]
        if len(edges) >= self.max_bins:
            edges = np.unique(
                np.quantile(
                    values, np.arange(1, self.max_bins) / self.max_bins, method="lower"
                )
            )
        return np.pad(
            edges, (0, self.max_bins - 1 - len(edges)), constant_values=np.inf
        )

    def _stored(
        self, rows: DataFrame, table: DayTable, edges: np.ndarray, n_partitions: int
    ) -> DataFrame:
        """Pack the rows into `_Block`s and checkpoint them."""
        # Sums of single-precision labels are nearly exact, so summation order can't change a split.
        label = col("label")
        unit = col(self.unit_column) if self.unit_column else lit(1)
        columns = {
            "id": xxhash64(self.id_column),
            "label": label.cast("float"),
            "unit": unit.cast("float"),
        }
        examples = rows.select(
            *table.columns(), *(column.alias(name) for name, column in columns.items())
        )
        has_many_rows_per_day = (
            table.n_rows > _BLOCK_ROWS
            and table.n_rows >= _ROWS_PER_DAY * len(table.days)
        )
        if (
            self.date_column
            and has_many_rows_per_day
            and DayRows.can_pack(self._daily, self.max_bins)
        ):
            blocks = checkpoint(
                _pack_blocks_by_day(examples, table, edges, n_partitions)
            )
            drop_unused_files(rows.sparkSession)
            return blocks
        return checkpoint(_packed(examples, table, edges)).coalesce(n_partitions)

    def _grow(
        self, blocks: DataFrame, tree_ids: range, mean_label: float
    ) -> list[np.ndarray]:
        trees = {
            tree_id: np.array([(0, 0, _NO_CUT, 0, mean_label)], _NODE)
            for tree_id in tree_ids
        }
        for depth in range(self.max_depth):
            active_trees = {
                tree_id: (tree, self._choices(tree_id, depth, n_nodes))
                for tree_id, tree in trees.items()
                if (n_nodes := np.count_nonzero(tree["depth"] == depth))
            }
            if not active_trees:
                break
            for batch in _batch_trees(active_trees):
                splits_by_tree = _best_splits(
                    blocks,
                    batch,
                    self._daily,
                    self.max_bins,
                    self.min_leaf_rows,
                    self.seed,
                )
                for tree_id, splits in splits_by_tree.items():
                    trees[tree_id] = _with_splits(*active_trees[tree_id], splits)
        return list(trees.values())

    def _choices(self, tree: int, depth: int, n_nodes: int) -> np.ndarray:
        """Randomly sample `ceil(sqrt(len(inputs)))` candidate predictors for each node of a level."""
        draws = np.random.default_rng([self.seed, tree, depth + 1]).random(
            (n_nodes, len(self.inputs))
        )
        return draws.argsort(axis=1)[
            :, : math.ceil(math.sqrt(len(self.inputs)))
        ].astype(np.uint16)


@dataclass(eq=False)
class ForestModel(Model, Stage):
    """Fitted forest that adds `prediction`, the mean prediction of all trees.

    `out_of_bag` has one row for each prefix of the trees. A training row's out-of-bag (OOB) predictions come from the
    trees in that prefix that weren't trained on it. The columns are the number of rows with an OOB prediction, the sum
    of squared errors of their mean OOB predictions, the sum of their OOB prediction variances, and the part of the
    squared error caused by averaging a finite number of predictions.
    """

    inputs: Sequence[str]
    edges: np.ndarray
    nodes: np.ndarray
    tree_sizes: Sequence[int]
    n_training_rows: int
    out_of_bag: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.tree_sizes)

    def out_of_bag_error(self, n_trees: int) -> tuple[int, float | None]:
        """Return the number of rows with an out-of-bag prediction from the first `n_trees` trees, and their RMSE."""
        n_rows, sse, _, _ = self.out_of_bag[n_trees - 1].tolist()
        return int(n_rows), math.sqrt(sse / n_rows) if n_rows else None

    def gain_left(self) -> float:
        """Return the out-of-bag estimate of the relative RMSE reduction from using infinitely many trees."""
        _, sse, variance_sum, sampling_sse = self.out_of_bag[-1].tolist()
        sse_limit = max(sse - sampling_sse, 0)
        return (
            1 - math.sqrt(sse_limit / (sse_limit + variance_sum / self.n_trees))
            if variance_sum > 0
            else 0.0
        )

    def first(self, n_trees: int) -> "ForestModel":
        """Return the model truncated to its first `n_trees` trees."""
        sizes = self.tree_sizes[:n_trees]
        return replace(
            self,
            nodes=self.nodes[: sum(sizes)],
            tree_sizes=sizes,
            out_of_bag=self.out_of_bag[:n_trees],
        )

    def staged_predictions(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column with the mean prediction of the first n trees for each n in ascending `tree_counts`."""
        edges = self.edges
        trees = np.split(self.nodes, np.cumsum(self.tree_sizes)[:-1])

        @arrow_udf("array<double>")
        def predict_stages(points: pa.Array) -> pa.Array:
            bins = _bin_features_float32(to_matrix(points, len(edges)).T, edges)
            total = np.zeros(len(points))
            stages = []
            rows = np.arange(len(points))
            for n_trees, tree in enumerate(trees, start=1):
                total += tree["value"][_make_leaf_finder(tree)(bins, rows)]
                if n_trees in tree_counts:
                    stages.append(total / n_trees)
            return pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * len(stages),
                np.column_stack(stages).ravel(),
            )

        return predict_stages(to_double_array(self.inputs))

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", self.staged_predictions([self.n_trees])[0])

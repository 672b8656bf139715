"""Support vector regression with a Gaussian (RBF) kernel, which MLlib does not provide.

The exact solution has one weight per training row and needs the full kernel matrix. This module uses the Nystroem
approximation (Williams and Seeger 2001) with a fixed number of landmark rows, while computing the loss over all rows.
Newton's method (Chapelle 2007) minimizes the loss using per-task partial sums at each step. The result is exact when
every row is a landmark.

Tasks aggregate kernel values directly. Only the aggregates are projected into the weight basis.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, stddev_pop

from ringplan.models.day_table import DayTable
from ringplan.models.stages import Stage
from ringplan.operators.reduction import (
    to_matrix,
    to_double_array,
    reduce_batches,
    sample_points,
)
from ringplan.workspace import temporary_table

# Candidate Newton step sizes for the line search, all evaluated in one pass.
_STEP_LENGTHS = 2.0 ** np.array([1, 0.5, 0, -0.5, *range(-1, -12, -1), -14, -17, -20])
_MAX_STEPS = 200
# Eigenvalues of the landmark kernel matrix below this fraction of the largest are treated as rounding noise.
_LEAST_EIGENVALUE = 1e-9
# Small enough for a chunk's kernel values to fit in the CPU cache.
_CHUNK_ROWS = 512


def _scale_points(points: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Clip and scale points to kernel units. `ranges` holds each input's minimum, maximum, scale and period."""
    lower, upper, scale, period = ranges
    # Wrap cyclic inputs, such as the month, which may be closer to the other end of the range in an adjacent cycle.
    offsets = points - (lower + upper) / 2
    points = np.where(
        np.abs(offsets) > period / 2, points - np.copysign(period, offsets), points
    )
    return (points.clip(lower, upper) - lower) / scale


def _kernel_matrix(
    points: np.ndarray, landmarks: np.ndarray, ranges: np.ndarray
) -> np.ndarray:
    """Compute the RBF kernel matrix between points and landmarks."""
    x = _scale_points(points, ranges)
    z = _scale_points(landmarks, ranges)
    return np.exp(2 * x @ z.T - np.sum(x**2, axis=1)[:, None] - np.sum(z**2, axis=1))


def _design_matrices(
    rows: np.ndarray, landmarks: np.ndarray, kernel_mean: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a design matrix per chunk: an intercept column and the centered kernel of scaled rows and landmarks."""
    # Augment both sides with their squared norms and a 1, so a single matrix product gives all squared distances.
    rows = np.column_stack(
        [rows, np.einsum("ij,ij->i", rows, rows), np.ones(len(rows))]
    )
    landmarks = np.vstack(
        [2 * landmarks.T, -np.ones(len(landmarks)), -np.sum(landmarks**2, axis=1)]
    )
    landmarks = np.pad(landmarks, ((0, 0), (1, 0)))
    kernel_mean = np.append(0, kernel_mean)
    for start in range(0, len(rows), _CHUNK_ROWS):
        design = rows[start : start + _CHUNK_ROWS] @ landmarks
        yield np.subtract(np.exp(design, out=design), kernel_mean, out=design)


def _compute_scaling_stats(
    rows: DataFrame, table: DayTable
) -> tuple[np.ndarray, float]:
    """Return each input's minimum, maximum and standard deviation, and the label's standard deviation."""
    agg_exprs = (
        to_double_array(map(agg_func, table.own_inputs))
        for agg_func in (F.min, F.max, stddev_pop)
    )
    label_std, *row_input_stats = rows.agg(stddev_pop("label"), *agg_exprs).first()
    centered = table.values - (table.values @ table.counts)[:, None] / table.n_rows
    daily_stds = np.sqrt(centered**2 @ table.counts / table.n_rows)
    stats = np.empty((3, len(table.inputs)))
    stats[:, table.daily], stats[:, ~table.daily] = (
        table.values.min(1),
        table.values.max(1),
        daily_stds,
    ), row_input_stats
    return stats, label_std


@dataclass(frozen=True)
class _EpsilonInsensitiveLoss:
    """Loss that is 0 within `epsilon` and linear beyond it, with both hinges smoothed over a width of `smoothing`."""

    epsilon: float
    smoothing: float

    def _beyond(self, errors: np.ndarray) -> np.ndarray:
        return (np.stack([errors, -errors]) - self.epsilon) / self.smoothing

    def rounded_loss(self, errors: np.ndarray) -> np.ndarray:
        # Softplus, equivalent to np.logaddexp(0, excess) but built from SIMD-vectorized functions.
        excess = self._beyond(errors)
        correction = np.log1p(np.exp(-np.minimum(np.abs(excess), 60)))
        return self.smoothing * (np.maximum(excess, 0) + correction).sum(axis=(0, -1))

    def slopes(self, design: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Return the exact loss, its duality gap term, and the smoothed loss's gradient and Hessian as a flat array."""
        over, under = (1 + np.tanh(self._beyond(errors) / 2)) / 2
        derivative = over - under
        curvature = (over * (1 - over) + under * (1 - under)) / self.smoothing
        loss = np.maximum(np.abs(errors) - self.epsilon, 0).sum()
        gap = loss - derivative @ errors + self.epsilon * np.abs(derivative).sum()
        active_design = design[curvature > 0]
        active_design *= np.sqrt(curvature[curvature > 0, None])
        return np.concatenate(
            [
                [loss, gap],
                -derivative @ design,
                (active_design.T @ active_design).ravel(),
            ]
        )


@dataclass(eq=False)
class SupportVectorRegression(Estimator, Stage):
    """Fit `label` on the numeric `inputs` of a materialized DataFrame without nulls. Both are standardized first.

    Attributes:
        penalty: Regularization strength: the weight of half the function's squared norm relative to the mean loss. The
            usual C is 1 / (penalty * n_rows). This form keeps the fit's smoothness independent of the row count.
        epsilon: Half-width of the epsilon tube, in standard deviations of the label.
        width: Kernel bandwidth, as a multiple of the typical distance between a row and the mean row.
        n_landmarks: Number of landmark rows, sampled by hash.
        tolerance: Training stops when the objective can improve by at most this fraction. Raises if that never happens.
        periods: Period of each cyclic input. For example, a January unseen in training is then treated as December
            rather than as the first month that was seen.
        date_column, daily_inputs: The date column and the inputs that depend only on it. Setting these speeds up
            training without changing the result.
    """

    inputs: Sequence[str]
    penalty: float = 1e-5
    epsilon: float = 0.1
    width: float = 1.0
    n_landmarks: int = 128
    tolerance: float = 0.01
    seed: int = 1
    periods: Mapping[str, float] = field(default_factory=dict)
    date_column: str | None = None
    daily_inputs: Collection[str] = ()

    def _fit(self, rows: DataFrame) -> "SupportVectorModel":
        inputs = list(self.inputs)
        table = DayTable.of(rows, self.inputs, self.date_column, self.daily_inputs)
        n_rows = table.n_rows
        label_mean = table.mean_label
        if not n_rows:
            raise ValueError("There are no rows to learn from.")
        (*bounds, input_stds), label_std = _compute_scaling_stats(rows, table)
        scales = (
            np.where(np.less(*bounds), input_stds, 1)
            * self.width
            * math.sqrt(2 * len(inputs))
        )
        periods = [self.periods.get(name, math.inf) for name in inputs]
        ranges = np.array([*bounds, scales, periods])
        label_std = label_std or 1.0
        landmarks = sample_points(rows, inputs, self.n_landmarks, n_rows, self.seed)
        # In this basis, the function's norm equals the Euclidean norm of its weights.
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel := _kernel_matrix(landmarks, landmarks, ranges)
        )
        is_significant = eigenvalues > _LEAST_EIGENVALUE * eigenvalues.max()
        basis = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        # Center the kernel values so their sums retain enough precision for the smallest eigenvalues.
        scaled_landmarks = _scale_points(landmarks, ranges)
        kernel_mean = kernel.mean(axis=0)
        projection = np.block(
            [[1, kernel_mean @ basis], [np.zeros((len(basis), 1)), basis]]
        )

        def average(
            train_df: DataFrame,
            chunk_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
        ) -> np.ndarray:
            def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
                labels = np.split(
                    batch["label"].to_numpy(),
                    range(_CHUNK_ROWS, len(batch), _CHUNK_ROWS),
                )
                # Training rows are already within range, so they need no wrapping or clipping.
                scaled_points = (table.points(batch).T - ranges[0]) / scales
                return sum(
                    map(
                        chunk_func,
                        _design_matrices(scaled_points, scaled_landmarks, kernel_mean),
                        labels,
                    )
                )

            return reduce_batches(train_df, sum_batch) / n_rows

        label = ((col("label") - label_mean) / label_std).alias("label")
        with temporary_table(
            rows.select(*table.columns(), label), "kernel-examples"
        ) as train_df:
            intercept, *weights = self._minimize(partial(average, train_df), projection)
        return SupportVectorModel(
            inputs,
            ranges,
            landmarks,
            label_std * basis @ weights,
            label_mean + label_std * intercept,
        )

    def _minimize(self, average: Callable, projection: np.ndarray) -> list[float]:
        """Solve for the unpenalized intercept and the weights, reducing the smoothing whenever it limits convergence.

        `projection` maps these parameters to one coefficient per design matrix column.
        """

        def compute_derivatives(
            loss_func: _EpsilonInsensitiveLoss,
            weights: np.ndarray,
            design: np.ndarray,
            labels: np.ndarray,
        ) -> np.ndarray:
            return loss_func.slopes(design, labels - design @ weights)

        def compute_losses(
            loss_func: _EpsilonInsensitiveLoss,
            candidates: np.ndarray,
            design: np.ndarray,
            labels: np.ndarray,
        ) -> np.ndarray:
            return loss_func.rounded_loss(labels - candidates @ design.T)

        n_columns, n_params = projection.shape
        weights, ridge, loss_func = (
            np.zeros(n_params),
            self.penalty * (np.arange(n_params) > 0),
            _EpsilonInsensitiveLoss(self.epsilon, smoothing=0.5),
        )
        for _ in range(_MAX_STEPS):
            aggregates = average(
                partial(compute_derivatives, loss_func, projection @ weights)
            )
            (loss, gap), gradient, hessian = np.split(aggregates, [2, 2 + n_columns])
            gradient = gradient @ projection + ridge * weights
            hessian = projection.T @ hessian.reshape(n_columns, n_columns) @ projection
            step = -np.linalg.solve(
                hessian + np.diag(ridge + 1e-6 * self.penalty), gradient
            )
            expected_decrease = -gradient @ step / 2
            if expected_decrease + gap <= self.tolerance * max(
                loss + ridge @ weights**2 / 2, self.penalty
            ):
                return weights.tolist()
            candidates = weights + _STEP_LENGTHS[:, None] * step
            objectives = (
                average(partial(compute_losses, loss_func, candidates @ projection.T))
                + candidates**2 @ ridge / 2
            )
            weights = candidates[np.argmin(objectives)]
            if expected_decrease < gap:
                loss_func = _EpsilonInsensitiveLoss(
                    self.epsilon, loss_func.smoothing / 5
                )
        raise RuntimeError(
            f"The fit didn't come within {self.tolerance} of its optimum in {_MAX_STEPS} steps."
        )


@dataclass(eq=False)
class SupportVectorModel(Model, Stage):
    """Add `prediction`. Inputs are clipped to their training range, outside which the kernel would decay to a constant."""

    inputs: Sequence[str]
    ranges: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float

    def _transform(self, rows: DataFrame) -> DataFrame:
        ranges = self.ranges
        landmarks = self.landmarks
        weights = self.weights

        @arrow_udf("double")
        def weighted_kernel_sum(points: pa.Array) -> pa.Array:
            return pa.array(
                _kernel_matrix(to_matrix(points, landmarks.shape[1]), landmarks, ranges)
                @ weights
            )

        return rows.withColumn(
            "prediction",
            self.intercept + weighted_kernel_sum(to_double_array(self.inputs)),
        )

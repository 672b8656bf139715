"""Cumulative-link ordinal regression (McCullagh, 1980): P(grade > k) = sigmoid(score - threshold k)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 20_000
# A fit has converged when no gradient component exceeds this. A single misclassified example contributes nearly 1.
TOLERANCE = 1e-3


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


@dataclass(frozen=True)
class Indicators:
    """A sparse binary matrix in coordinate (COO) format: the row and column index of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def row_sums(self, column_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, column_values[self.columns], self.shape[0]
        ).astype(float)

    def column_sums(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_values[self.rows], self.shape[1]).astype(
            float
        )

    def only(self, row_mask: np.ndarray) -> "Indicators":
        """Select rows by boolean mask."""
        entry_mask = row_mask[self.rows]
        row_ids = np.cumsum(row_mask) - 1
        return Indicators(
            row_ids[self.rows[entry_mask]],
            self.columns[entry_mask],
            (int(row_mask.sum()), self.shape[1]),
        )


@dataclass(frozen=True)
class CumulativeLink:
    """A model with one weight per feature, shared by all grades, and ascending thresholds between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, features: Indicators) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        return np.diff(_sigmoid(self._edges - features.row_sums(self.weights)[:, None]))

    def loss(self, features: Indicators, labels: np.ndarray) -> float:
        """Return the negative log-likelihood of the labels."""
        likelihoods = self.probabilities(features)[
            np.arange(len(labels)), self.grades.searchsorted(labels)
        ]
        return -np.log(likelihoods.clip(1e-15)).sum()

    def residuals(self, features: Indicators, labels: np.ndarray) -> np.ndarray:
        """Return d(log-likelihood)/d(score) for each row. Summing over a feature's rows gives its gradient."""
        lower, upper = self._margins(features, self.grades.searchsorted(labels))
        return _sigmoid(lower) - _sigmoid(-upper)

    @classmethod
    def fit(
        cls,
        features: Indicators,
        labels: np.ndarray,
        penalty: float,
        l1_penalty: np.ndarray | float = 0.0,
        start: "CumulativeLink | None" = None,
    ) -> "CumulativeLink":
        """Fit by maximum likelihood with L2 (`penalty * w**2 / 2`) and L1 (`l1_penalty * |w|`) regularization.

        The grades are the distinct labels. With only one, it is always predicted; with none, grade 0 is. `start` is a
        warm start, fitted on the same labels and a prefix of the features, and only affects speed. Raises RuntimeError
        if the fit doesn't converge.
        """
        grades, ranks = np.unique(labels, return_inverse=True)
        n_weights = features.shape[1]
        n_thresholds = len(grades) - 1
        if n_thresholds < 1:
            return cls(
                grades if len(grades) else np.zeros(1, int),
                np.zeros(n_weights),
                np.empty(0),
            )

        def unpack(parameters: np.ndarray) -> CumulativeLink:
            # Thresholds after the first are parameterized as positive increments, which keeps them ordered.
            weights, first_threshold, increments = np.split(
                parameters, [n_weights, n_weights + 1]
            )
            return cls(
                grades,
                weights,
                np.cumsum(np.concatenate([first_threshold, _softplus(increments)])),
            )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            model = unpack(parameters)
            lower, upper = model._margins(features, ranks)
            p_below = _sigmoid(lower)
            p_above = _sigmoid(-upper)
            # Compute sigmoid(upper) - sigmoid(lower) as three factors, for numerical stability in the tails.
            gap_factors = np.maximum(-np.expm1(-np.diff(model._edges)), 1e-100)
            nll = (
                _softplus(-upper).sum()
                + _softplus(lower).sum()
                - grade_counts @ np.log(gap_factors)
            )
            gap_grad = grade_counts * (1 / gap_factors - 1)
            threshold_grad = (np.bincount(ranks, p_below) + gap_grad)[1:] - (
                np.bincount(ranks, p_above) + gap_grad
            )[:-1]
            increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
                [[1], _sigmoid(parameters[n_weights + 1 :])]
            )
            weight_grad = penalty * model.weights - features.column_sums(
                p_below - p_above
            )
            row_hess = p_below * (1 - p_below) + p_above * (1 - p_above)
            hess_diag = (
                np.append(
                    features.column_sums(row_hess),
                    np.full(n_thresholds, row_hess.sum()),
                )
                + penalty
                + 1e-9
            )
            return (
                nll + penalty * model.weights @ model.weights / 2,
                np.append(weight_grad, increment_grad),
                hess_diag,
            )

        grade_counts = np.bincount(ranks)
        x0 = np.zeros(n_weights + n_thresholds)
        if start is not None:
            x0[: len(start.weights)] = start.weights
            x0[n_weights:] = start.thresholds[0], *np.log(
                np.expm1(np.diff(start.thresholds))
            )
        return unpack(
            _minimize(
                objective,
                np.append(
                    np.broadcast_to(l1_penalty, n_weights), np.zeros(n_thresholds)
                ),
                x0,
            )
        )

    @property
    def _edges(self) -> np.ndarray:
        return np.concatenate([[-np.inf], self.thresholds, [np.inf]])

    def _margins(
        self, features: Indicators, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper thresholds of each row's grade, minus the row's score."""
        scores = features.row_sums(self.weights)
        return self._edges[ranks] - scores, self._edges[ranks + 1] - scores


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    l1_penalty: np.ndarray,
    x: np.ndarray,
) -> np.ndarray:
    """Minimize `objective` plus an L1 penalty, using orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007).

    `objective` returns its value, its gradient and an approximate Hessian diagonal.
    """
    (value, gradient, hess_diag), history = objective(x), deque(maxlen=20)
    for _ in range(_MAX_STEPS):
        signs = np.where(
            x != 0, np.sign(x), -np.sign(gradient) * (np.abs(gradient) > l1_penalty)
        )
        is_free = signs != 0
        pseudo_grad = (gradient + l1_penalty * signs) * is_free
        if np.abs(pseudo_grad).max() <= TOLERANCE:
            return x
        step = _quasi_newton_step(
            pseudo_grad,
            hess_diag,
            [(dx * is_free, dgrad * is_free) for dx, dgrad in history],
        )
        while True:
            # Clip any weight that would change sign to 0.
            dx = np.where(((x + step) * signs < 0) & (l1_penalty > 0), -x, step)
            trial = objective(x + dx)
            if (
                trial[0] + (l1_penalty * signs) @ dx
                <= value + 1e-4 * min(pseudo_grad @ dx, 0) + 1e-13 * value
            ):
                break
            step = step / 2
        history.append((dx, trial[1] - gradient))
        x, (value, gradient, hess_diag) = x + dx, trial
    raise RuntimeError(
        f"The ordinal regression didn't reach its optimum in {_MAX_STEPS} steps."
    )


def _quasi_newton_step(
    grad: np.ndarray, hess_diag: np.ndarray, history: list[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the L-BFGS step. `history` holds the most recent (parameter change, gradient change) pairs."""
    history = [
        (dx, dgrad) for dx, dgrad in history if dx @ dgrad > 1e-4 * dx**2 @ hess_diag
    ]
    step, alphas = -grad, []
    for dx, dgrad in reversed(history):
        alphas.append(dx @ step / (dx @ dgrad))
        step = step - alphas[-1] * dgrad
    step = step / hess_diag
    for dx, dgrad in history[-1:]:
        step = step * (dx @ dgrad) / (dgrad**2 @ (1 / hess_diag))
    for (dx, dgrad), alpha in zip(history, reversed(alphas)):
        step = step + (alpha - dgrad @ step / (dx @ dgrad)) * dx
    return step

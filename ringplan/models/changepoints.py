"""Trend changepoint detection, using an L1 penalty to select a few dates from many candidates.

Spark aggregates the panel to one level per day, and tasks reduce the daily design matrix to the R factor of its QR
decomposition. The remaining problem has one unknown per candidate, regardless of the number of groups and days.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    lit,
    sort_array,
    try_divide,
)

from ringplan.functions.calendar import fourier_terms
from ringplan.functions.numbers import zero_if_null
from ringplan.operators.reduction import to_matrix, to_double_array, reduce_batches
from ringplan.operators.series import Series

# A smaller slope change shifts the level by less than 1% of its typical value over the whole history.
MIN_CHANGE = 0.01

_DAYS_PER_YEAR = 365.25
_ROUNDING_TOLERANCE = 1e-10


def common_level(history: DataFrame, series: Series) -> DataFrame:
    """Return the number of groups with a value (`n_groups`) and their normalized `level` for each day.

    The level is sum(values) / sum(group means), or 0 if undefined, so groups entering or leaving don't shift it.
    """
    non_null_df = history.filter(col(series.value).isNotNull())
    with_means = non_null_df.withColumn(
        "_mean", avg(series.value).over(Window.partitionBy(*series.keys))
    )
    level = zero_if_null(try_divide(F.sum(series.value), F.sum("_mean")))
    return with_means.groupBy(series.date).agg(
        count("*").alias("n_groups"), level.alias("level")
    )


@dataclass(frozen=True)
class SparseTrend:
    """A continuous piecewise-linear trend with weekly and yearly Fourier seasonality (Taylor and Letham 2018).

    The fit minimizes the sum of squared errors plus an L1 penalty on slope changes, weighted by `strictness` times the
    MSE of a fit without changepoints. Time is scaled from 0 on the first day to 1 on the last. Candidates are evenly
    spaced by rank over the first `candidate_range` of the days, leaving enough data to estimate the final slope. If
    that range has too few days to give each candidate its own, no candidates are used.
    """

    n_candidates: int = 25
    candidate_range: float = 0.8
    weekly_orders: int = 3
    yearly_orders: int = 10
    strictness: float = 40.0

    def fit(self, levels: DataFrame, date_column: str) -> "FittedTrend":
        """Fit the trend to the `level` column of a materialized DataFrame with one row per day."""
        # Safe to collect: the list is bounded by the number of calendar days.
        days = levels.agg(sort_array(collect_list(date_column))).first()[0]
        max_index = math.floor(self.candidate_range * len(days)) - 1
        ranks = (
            range(1, self.n_candidates + 1) if max_index >= self.n_candidates else ()
        )
        candidates = [
            days[round(rank * max_index / self.n_candidates)] for rank in ranks
        ]
        first, last = (days[0], days[-1]) if days else (date.max, date.max)
        trend = FittedTrend(
            self, date_column, first, last, dict.fromkeys(candidates, 0.0)
        )
        if not days:
            return trend

        unpenalized_terms = [*trend.line_terms(), *trend.wave_terms()]
        r_factor = _triangular_factor(
            levels, [*unpenalized_terms, *trend.bend_terms(), col("level")]
        )
        unpenalized, targets = np.split(r_factor, [len(unpenalized_terms)], axis=1)
        # Linear and seasonal terms are unpenalized, so regress them out of the hinge terms and level before the lasso.
        ols_coefs = np.linalg.lstsq(unpenalized, targets)[0]
        residuals = targets - unpenalized @ ols_coefs
        hinge_residuals = residuals[:, :-1]
        level_residuals = residuals[:, -1]
        changes = np.zeros(len(candidates))
        if np.linalg.norm(level_residuals) > _ROUNDING_TOLERANCE * np.linalg.norm(
            targets[:, -1]
        ):
            changes = lasso(
                hinge_residuals,
                level_residuals,
                self.strictness * (level_residuals @ level_residuals) / len(days),
            )
        intercept, slope, *seasonal = (
            ols_coefs[:, -1] - ols_coefs[:, :-1] @ changes
        ).tolist()
        return replace(
            trend,
            slope_changes=dict(zip(candidates, changes.tolist())),
            line=(intercept, slope),
            waves=seasonal,
        )


@dataclass(frozen=True)
class FittedTrend:
    """A fitted trend: intercept, initial slope, slope change at each candidate, and Fourier coefficients."""

    settings: SparseTrend
    date_column: str
    first_day: date
    last_day: date
    slope_changes: Mapping[date, float]
    line: Sequence[float] = ()
    waves: Sequence[float] = ()

    @property
    def changepoints(self) -> list[date]:
        return [
            day
            for day, change in self.slope_changes.items()
            if abs(change) >= MIN_CHANGE
        ]

    def line_terms(self) -> list[Column]:
        return [lit(1.0), self._time_since(self.first_day)]

    def bend_terms(self) -> list[Column]:
        return [greatest(self._time_since(day), lit(0.0)) for day in self.slope_changes]

    def wave_terms(self) -> list[Column]:
        weekly = fourier_terms(self.date_column, [7], self.settings.weekly_orders)
        return list(
            (
                weekly
                | fourier_terms(
                    self.date_column, [_DAYS_PER_YEAR], self.settings.yearly_orders
                )
            ).values()
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add trend, seasonal, is_candidate, slope_change and is_changepoint. Future dates use the final slope."""
        day = col(self.date_column)
        changes = list(self.slope_changes.values())
        candidate_indicators = [
            (day == candidate).cast("int") for candidate in self.slope_changes
        ]
        return df.withColumns(
            {
                "trend": _weighted_sum(
                    [*self.line, *changes], [*self.line_terms(), *self.bend_terms()]
                ),
                "seasonal": _weighted_sum(self.waves, self.wave_terms()),
                "is_candidate": day.isin(list(self.slope_changes)),
                "slope_change": _weighted_sum(changes, candidate_indicators),
                "is_changepoint": day.isin(self.changepoints),
            }
        )

    def _time_since(self, day: date) -> Column:
        return datediff(self.date_column, lit(day)) / max(
            (self.last_day - self.first_day).days, 1
        )


def _weighted_sum(weights: Sequence[float], terms: Sequence[Column]) -> Column:
    return sum(
        (weight * term for weight, term in zip(weights, terms) if weight), lit(0.0)
    )


def _triangular_factor(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute R by tall-skinny QR, preserving the least-squares solution and its accuracy (Demmel et al. 2012)."""
    n_columns = len(columns)
    return reduce_batches(
        df.select(to_double_array(columns).alias("point")),
        lambda batch: np.linalg.qr(to_matrix(batch["point"], n_columns), mode="r"),
        lambda left, right: np.linalg.qr(np.vstack([left, right]), mode="r"),
    )


def lasso(design: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    """Return the weights that minimize squared error plus `penalty` times their L1 norm (Osborne et al. 2000).

    Adjacent hinge terms are nearly collinear, so gradient methods such as MLlib's spread one change over several of
    them. This active-set method adds one weight at a time and solves exactly. Each iteration lowers the loss, so no
    sign pattern can repeat.
    """
    gram, xty = design.T @ design, design.T @ target
    # A tiny ridge term keeps the system solvable when there are too few days to identify all hinge terms.
    gram += 1e-14 * np.trace(gram) * np.eye(len(gram))
    weights, best_loss = np.zeros(len(gram)), math.inf
    while (
        loss := np.sum((target - design @ weights) ** 2)
        + penalty * np.abs(weights).sum()
    ) < best_loss:
        best_loss, signs = loss, np.sign(weights)
        inactive_correlations = (xty - gram @ weights) * (signs == 0)
        if not (np.abs(inactive_correlations) > penalty / 2).any():
            break
        entering = np.abs(inactive_correlations).argmax()
        signs[entering] = np.sign(inactive_correlations[entering])
        while True:
            active, solution = signs != 0, np.zeros(len(gram))
            solution[active] = np.linalg.solve(
                gram[np.ix_(active, active)], (xty - penalty / 2 * signs)[active]
            )
            sign_flips = np.flatnonzero(solution * signs < 0)
            if not len(sign_flips):
                break
            # Step to the first zero crossing and drop that weight from the active set.
            step_sizes = weights[sign_flips] / (weights - solution)[sign_flips]
            weights = weights + step_sizes.min() * (solution - weights)
            signs[sign_flips[step_sizes.argmin()]] = 0
        weights = solution
    return weights

"""Model families, each fitted as one global model across all groups.

Learners train on `label`, the target divided by its group's level, so small and large groups have equal weight and
share common patterns. A learner holds only hyperparameters; the fitted state is returned as a PipelineModel.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import ClassVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    try_divide,
)

from ringplan.functions.calendar import fourier_terms
from ringplan.models.boosting import MAX_BINS, MAX_DEPTH, GradientBoosting
from ringplan.models.changepoints import SparseTrend
from ringplan.models.features import (
    CYCLE_PREDICTORS,
    TIME_PREDICTORS,
    FeatureSet,
    with_calendar_features,
)
from ringplan.models.forest import BaggedForest
from ringplan.models.group_encoding import BUSY_FACTORS
from ringplan.models.support_vectors import SupportVectorRegression
from ringplan.operators.reduction import compress_by_moments
from ringplan.workspace import temporary_table

_BUSY_SHARE = " * ".join(BUSY_FACTORS)
_BEND = "bend_"
_STEPS_PER_YEAR = {
    "date_quarter": 4,
    "date_month": 12,
    "date_week": 53,
    "date_yday": 366,
}
# MLlib's boosting is faster up to this row count, since its tasks start sooner and its cached training data is small.
_CACHED_ROWS = 1_000_000
# Above this row count, the regression is fitted on per-day moments instead of individual rows.
_REGRESSED_ROWS = 1_000_000


class Learner(ABC):
    """Base class for a model family and its hyperparameters."""

    name: ClassVar[str]
    # Component columns added by `predict`, which sum to the prediction.
    parts: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def fit(self, rows: DataFrame, features: FeatureSet) -> PipelineModel:
        """Fit a model that predicts `label` from the feature columns in `rows`."""

    def predict(
        self, model: PipelineModel, rows: DataFrame, features: FeatureSet
    ) -> DataFrame:
        """Add `prediction` and any `parts` columns, on the same scale as the label."""
        return model.transform(rows)


def _make_assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features")


def _calendar_params(features: FeatureSet) -> dict[str, str | Sequence[str]]:
    """Return estimator parameters naming the date column and the predictors that depend only on the date."""
    return {
        "date_column": features.series.date,
        "daily_inputs": (*TIME_PREDICTORS, *CYCLE_PREDICTORS),
    }


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted regression trees with squared loss (Friedman 2001).

    Large datasets use `GradientBoosting`, subject to its depth and bin limits. Otherwise MLlib fits the same trees.
    """

    name = "boosted_trees"

    n_trees: int = 10
    max_depth: int = 5
    learning_rate: float = 0.3
    max_bins: int = 64
    seed: int = 1

    def fit(self, rows: DataFrame, features: FeatureSet) -> PipelineModel:
        n_rows = features.encoding.overall["n_rows"] or 0
        if (
            n_rows > _CACHED_ROWS
            and 1 <= self.max_depth <= MAX_DEPTH
            and self.max_bins <= MAX_BINS
        ):
            boosting = GradientBoosting(
                features.predictors, **asdict(self), **_calendar_params(features)
            )
            return Pipeline(stages=[boosting]).fit(rows)
        # Halve the step size because MLlib fits each tree to twice the residual.
        gbt = GBTRegressor(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2,
            maxBins=self.max_bins,
            seed=self.seed,
        )
        return Pipeline(stages=[_make_assembler(features.predictors), gbt]).fit(rows)


@dataclass(frozen=True)
class RandomForest(Learner):
    """Average of trees trained on bootstrap samples and random predictor subsets. See `BaggedForest`.

    Unless `n_trees` is set, the number of trees is chosen from the out-of-bag error, measured in calls.
    """

    name = "random_forest"

    n_trees: int | None = None
    max_trees: int = BaggedForest.max_trees
    batch_trees: int = BaggedForest.batch_trees
    tolerance: float = BaggedForest.tolerance
    max_depth: int = BaggedForest.max_depth
    min_leaf_rows: int = BaggedForest.min_leaf_rows
    max_bins: int = BaggedForest.max_bins
    seed: int = 1

    def fit(self, rows: DataFrame, features: FeatureSet) -> PipelineModel:
        forest = BaggedForest(
            features.predictors,
            "row_id",
            "group_scale",
            **asdict(self),
            **_calendar_params(features),
        )
        return Pipeline(stages=[forest]).fit(rows)


@dataclass(frozen=True)
class TrendSeasonal(Learner):
    """Ridge regression with a piecewise-linear trend plus weekly and yearly seasonality (Taylor and Letham 2018).

    `SparseTrend` selects the changepoints from `n_changepoints` candidates, using the level pooled across groups.
    With `regressors`, the model also includes calendar features, the group encoding and any extra predictors. All inputs
    are centred on their training means, so the trend includes the group's level and `seasonal` varies around 0.
    """

    name = "trend_seasonal"
    parts = ("trend", "seasonal")

    n_changepoints: int = SparseTrend.n_candidates
    changepoint_range: float = SparseTrend.candidate_range
    weekly_orders: int = SparseTrend.weekly_orders
    yearly_orders: int = SparseTrend.yearly_orders
    strictness: float = SparseTrend.strictness
    penalty: float = 0.001
    regressors: bool = True

    def fit(
        self, rows: DataFrame, features: FeatureSet, weight: str | None = None
    ) -> PipelineModel:
        changepoints = self._pick_changepoints(
            rows, features.series.date, col(weight) if weight else lit(1)
        )
        terms = self._trend_terms(features, changepoints) | self._seasonal_terms(
            features
        )
        regressor_columns = [
            *CYCLE_PREDICTORS,
            "group_weekday",
            "group_month",
            *features.calendar.extra_predictors,
        ]
        scaler = StandardScaler(
            inputCol="features", outputCol="centred", withMean=True, withStd=False
        )
        # The normal equations need only one pass. Without standardization, the penalty mostly affects slope changes.
        ridge = LinearRegression(
            featuresCol="centred",
            solver="normal",
            regParam=self.penalty,
            standardization=False,
        )
        if weight:
            ridge.setWeightCol(weight)
        columns = [*terms, *(regressor_columns if self.regressors else ())]
        if (features.encoding.overall["n_rows"] or 0) <= _REGRESSED_ROWS:
            return Pipeline(stages=[_make_assembler(columns), scaler, ridge]).fit(
                rows.withColumns(terms)
            )

        # Group terms and extra predictors vary within a day. All other columns depend only on the date.
        date_column = features.series.date
        assembler = _make_assembler(columns)
        row_inputs = [
            name
            for name in columns
            if name.startswith("group_") or name in features.calendar.extra_predictors
        ]
        moments = compress_by_moments(
            rows.withColumns(terms),
            date_column,
            [*row_inputs, "label"],
            col(weight) if weight else lit(1),
        )
        with temporary_table(moments, "day-moments") as stored_moments:
            daily_terms = {
                name: term for name, term in terms.items() if name not in row_inputs
            }
            daily_df = assembler.transform(
                with_calendar_features(stored_moments, date_column).withColumns(
                    daily_terms
                )
            )
            scaler_model = scaler.fit(
                daily_df.agg(
                    Summarizer.mean(col("features"), col("n_rows")).alias("features")
                )
            )
            return PipelineModel(
                [
                    assembler,
                    scaler_model,
                    ridge.setWeightCol("weight").fit(scaler_model.transform(daily_df)),
                ]
            )

    def predict(
        self, model: PipelineModel, rows: DataFrame, features: FeatureSet
    ) -> DataFrame:
        (_, scaler_model, ridge), trend_terms = model.stages, self._trend_terms(
            features, self.changepoints(model)
        )
        trend_params = zip(
            trend_terms,
            ridge.coefficients.toArray().tolist(),
            scaler_model.mean.toArray().tolist(),
        )
        trend = (
            expr(
                " + ".join(
                    f"{slope!r}D * ({name} - {mean!r}D)"
                    for name, slope, mean in trend_params
                )
            )
            + ridge.intercept
        )
        scored = model.transform(
            rows.withColumns(trend_terms | self._seasonal_terms(features))
        )
        return scored.withColumn("trend", trend).withColumn(
            "seasonal", col("prediction") - col("trend")
        )

    @staticmethod
    def changepoints(model: PipelineModel) -> list[date]:
        """Return the trend changepoint dates of a fitted model."""
        inputs = model.stages[0].getInputCols()
        return [
            date.fromisoformat(name.removeprefix(_BEND))
            for name in inputs
            if name.startswith(_BEND)
        ]

    def _pick_changepoints(
        self, rows: DataFrame, date_column: str, weight: Column
    ) -> list[date]:
        # The regressors already account for group inactivity, so it shouldn't count as a change in the pooled level.
        activity_rate = expr(_BUSY_SHARE if self.regressors else "1")
        level = try_divide(F.sum(weight * col("label")), F.sum(weight * activity_rate))
        orders = self.weekly_orders, self.yearly_orders
        detector = SparseTrend(
            self.n_changepoints, self.changepoint_range, *orders, self.strictness
        )
        with temporary_table(
            rows.groupBy(date_column).agg(level.alias("level")).dropna(), "levels"
        ) as levels:
            return detector.fit(levels, date_column).changepoints

    def _trend_terms(
        self, features: FeatureSet, changepoints: Sequence[date]
    ) -> dict[str, Column]:
        row_date = col(features.series.date)
        terms = {"time": features.elapsed(row_date)}
        terms |= {
            f"{_BEND}{day:%Y%m%d}": features.elapsed(greatest(row_date, lit(day)))
            for day in changepoints
        }
        return terms | (
            {"group_line": expr("group_mean * group_drift")} if self.regressors else {}
        )

    def _seasonal_terms(self, features: FeatureSet) -> dict[str, Column]:
        date_column = features.series.date
        terms = fourier_terms(date_column, [7], self.weekly_orders) | fourier_terms(
            date_column, [365], self.yearly_orders
        )
        return terms | (
            {"group_swing": expr("group_profile - group_mean * group_drift")}
            if self.regressors
            else {}
        )


@dataclass(frozen=True)
class TrendSeasonalBoost(Learner):
    """A date-only trend and seasonality model, plus boosted trees fitted to its residuals.

    The base prediction is scaled by the group's activity rate so that inactive groups don't distort the trend.
    """

    name = "trend_seasonal_boost"
    parts = ("base_prediction", "residual_prediction")

    n_trees: int = BoostedTrees.n_trees
    max_depth: int = BoostedTrees.max_depth

    _BASE = TrendSeasonal(regressors=False)

    def fit(self, rows: DataFrame, features: FeatureSet) -> PipelineModel:
        activity_rate = expr(_BUSY_SHARE)
        date_column = features.series.date
        unscaled = rows.withColumns(
            {
                "label": coalesce(try_divide("label", activity_rate), lit(0.0)),
                "weight": activity_rate * activity_rate,
            }
        )
        base = self._BASE.fit(unscaled, features, "weight")
        daily_df = self._BASE.predict(
            base, rows.select(date_column).distinct(), features
        ).select(date_column, "prediction")
        with temporary_table(daily_df, "base-curve") as base_predictions:
            # A broadcast join preserves partitioning and row order, which MLlib's sampling depends on.
            joined = rows.join(broadcast(base_predictions), date_column, "left")
            residuals = joined.withColumn(
                "label", col("label") - col("prediction") * activity_rate
            ).drop("prediction")
            return PipelineModel(
                [
                    base,
                    BoostedTrees(self.n_trees, self.max_depth).fit(residuals, features),
                ]
            )

    def predict(
        self, model: PipelineModel, rows: DataFrame, features: FeatureSet
    ) -> DataFrame:
        base, residual_model = model.stages
        return residual_model.transform(
            self._with_base(base, rows, features)
        ).withColumns(
            {
                "residual_prediction": col("prediction"),
                "prediction": col("base_prediction") + col("prediction"),
            }
        )

    def _with_base(
        self, base: PipelineModel, rows: DataFrame, features: FeatureSet
    ) -> DataFrame:
        scored = self._BASE.predict(base, rows, features)
        return scored.select(
            *rows.columns,
            (col("prediction") * expr(_BUSY_SHARE)).alias("base_prediction"),
        )


@dataclass(frozen=True)
class RadialKernel(Learner):
    """Regression with a Gaussian (RBF) kernel and epsilon-insensitive loss. See `SupportVectorRegression`."""

    name = "rbf_kernel"

    penalty: float = SupportVectorRegression.penalty
    epsilon: float = SupportVectorRegression.epsilon
    # A narrower kernel overfits to individual training days, whose noise all groups share, and generalizes worse.
    width: float = 16.0
    n_landmarks: int = SupportVectorRegression.n_landmarks
    tolerance: float = SupportVectorRegression.tolerance
    seed: int = 1

    def fit(self, rows: DataFrame, features: FeatureSet) -> PipelineModel:
        params = asdict(self) | _calendar_params(features)
        regression = SupportVectorRegression(
            features.predictors, periods=_STEPS_PER_YEAR, **params
        )
        return Pipeline(stages=[regression]).fit(rows)


LEARNERS = {
    learner.name: learner
    for learner in (
        BoostedTrees,
        RandomForest,
        TrendSeasonal,
        TrendSeasonalBoost,
        RadialKernel,
    )
}


def parse_learner(text: str) -> Learner:
    """Parse a learner from its name and optional hyperparameters, e.g. 'random_forest:n_trees=500,max_depth=20'."""
    name, _, params_text = text.partition(":")
    if name not in LEARNERS:
        raise ValueError(
            f"There is no model {name!r}; choose from {', '.join(LEARNERS)}."
        )
    params = (pair.split("=") for pair in params_text.split(",") if pair)
    return LEARNERS[name](**{key: json.loads(value) for key, value in params})

"""The forecast job: clean the daily volumes, evaluate the models, refit them and publish the forecast."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, isnull, lit, row_number

from ringplan.functions.numbers import from_log_scale, to_log_scale
from ringplan.models.forecaster import ModelSet, fit_forecasters, run_fits
from ringplan.models.learners import (
    BoostedTrees,
    Learner,
    RadialKernel,
    RandomForest,
    TrendSeasonal,
    TrendSeasonalBoost,
)
from ringplan.operators.accuracy import (
    union_with_actuals,
    summarize_errors,
    with_absolute_changes,
    with_prediction_bands,
)
from ringplan.operators.adjustments import join_by_date
from ringplan.operators.columns import move_to_front
from ringplan.operators.outliers import clean_and_smooth
from ringplan.operators.panel import build_future_days, split_train_test
from ringplan.operators.series import Series
from ringplan.plans.forecast_report import build_cycle_report, build_report
from ringplan.plans.voice_volumes import VOICE_SERIES, build_voice_panel
from ringplan.settings import DEFAULT_PLAN, PlanSettings
from ringplan.sinks.exports import publish_version
from ringplan.workspace import materialize

_LOG = logging.getLogger(__name__)

TREE_MODELS = (BoostedTrees(), RandomForest())
ALL_MODELS = (TrendSeasonal(), *TREE_MODELS, RadialKernel(), TrendSeasonalBoost())


class ForecastExperiment:
    """Cleans and smooths a panel once so that multiple models can be evaluated and refitted on it.

    Attributes:
        history: The panel with weekday_avg, the target column for all models.
        target: The series definition, with weekday_avg as its value column.
        train, test: The history before and within the plan's holdout period, respectively.
    """

    def __init__(
        self,
        panel: DataFrame,
        series: Series = VOICE_SERIES,
        plan: PlanSettings = DEFAULT_PLAN,
    ):
        self._plan = plan
        self.target = replace(series, value="weekday_avg")
        self.history = materialize(
            clean_and_smooth(panel, series).select(*panel.columns, "weekday_avg"),
            "history",
        )
        self.train, self.test = split_train_test(
            self.history, series, plan.holdout_months
        )

    @cached_property
    def future(self) -> DataFrame:
        """The days to forecast."""
        return build_future_days(self.history, self.target, self._plan.plan_end)

    @cached_property
    def open_days(self) -> DataFrame:
        """Row keys with no target: future dates, plus past dates on weekdays for which a group has no volume data."""
        return (
            self.history.filter(isnull(self.target.value))
            .select(self.target.row_key)
            .unionByName(self.future)
        )

    def predict_holdout(
        self, learner: Learner, extras: Sequence[str] = ()
    ) -> DataFrame:
        """Fit the learner on the training set and predict the holdout set."""
        (forecaster,) = fit_forecasters(self.train, self.target, [learner], extras)
        return forecaster.predict(self.test.drop(self.target.value))

    def fit_and_refit(self, learners: Sequence[Learner]) -> list[ModelSet]:
        """Fit the learners twice: on the training set for evaluation, and on the full history for forecasting."""
        fit_tasks = (
            partial(ModelSet.fit, df, self.target, learners)
            for df in (self.train, self.history)
        )
        return run_fits(self.history, fit_tasks)

    def compare(self, eval_models: ModelSet) -> DataFrame:
        """Compute holdout accuracy against the target for the mean ensemble (model 1) and each of its members."""
        predictions = self._with_ensemble(
            eval_models, with_absolute_changes(self.test, self.target)
        )
        return summarize_errors(predictions, self.target, ["model_id", "model_desc"])

    def rank_ensembles(self, eval_models: ModelSet) -> DataFrame:
        """Rank the mean ensemble of every non-empty subset of models by holdout RMSE, with rank_no 1 the lowest."""
        predictions = eval_models.predict_every_mean(
            with_absolute_changes(self.test, self.target)
        )
        scores = summarize_errors(predictions, self.target, ["members", "n_members"])
        # An unpartitioned window is fine here: there is only one row per subset (31 for five models).
        rank = row_number().over(Window.orderBy("rmse", "n_members", "members"))
        return move_to_front(
            scores.withColumn("rank_no", rank), ["members", "n_members", "rank_no"]
        )

    def chart_table(
        self, models: ModelSet, df: DataFrame, beside: str = ""
    ) -> DataFrame:
        """Union the target's history with member and ensemble predictions for `df` (the test or future rows)."""
        value_col = beside or self.target.value
        actual = (
            df[value_col]
            if value_col in df.columns
            else lit(None).cast("double").alias(value_col)
        )
        predictions = self._with_ensemble(
            models, df.select(*self.target.row_key, actual)
        )
        renamed_df = predictions.withColumnRenamed("model_desc", "model_name")
        return union_with_actuals(renamed_df, self.history, self.target, beside)

    def forecast_with_bands(self, learners: Sequence[Learner]) -> DataFrame:
        """Forecast with each refitted learner, adding a 95% prediction interval calibrated on its holdout errors."""
        eval_models, final_models = self.fit_and_refit(learners)
        calibration_df = eval_models.predict_each(self.test)
        return with_prediction_bands(
            final_models.predict_each(self.future),
            calibration_df,
            self.target,
            ["model_id"],
        )

    @staticmethod
    def _with_ensemble(models: ModelSet, df: DataFrame) -> DataFrame:
        return ModelSet(dict(enumerate(models.members.values(), start=2))).predict_each(
            df, ensemble_id=1
        )


def predict_on_log_scale(
    panel: DataFrame, learner: Learner, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Predict the holdout set with a model fitted on log_volume, then back-transform the predictions to calls."""
    log_panel = panel.withColumn("log_volume", to_log_scale(col("volume")))
    predictions = ForecastExperiment(
        log_panel, replace(VOICE_SERIES, value="log_volume"), plan
    ).predict_holdout(learner)
    log_predictions = predictions.withColumnRenamed("prediction", "log_prediction")
    return log_predictions.withColumn(
        "prediction", from_log_scale(col("log_prediction"))
    )


def predict_with_units(
    panel: DataFrame,
    units: DataFrame,
    learner: Learner,
    plan: PlanSettings = DEFAULT_PLAN,
) -> DataFrame:
    """Predict the holdout set using daily business volume, which is planned in advance, as an extra predictor."""
    daily_units = units.groupBy(VOICE_SERIES.date).agg(avg("units").alias("units"))
    return ForecastExperiment(
        join_by_date(panel, VOICE_SERIES, daily_units), VOICE_SERIES, plan
    ).predict_holdout(learner, extras=["units"])


def backtest(
    panel: DataFrame,
    learner: Learner,
    n_folds: int = 3,
    plan: PlanSettings = DEFAULT_PLAN,
) -> DataFrame:
    """Run a rolling-origin backtest, where fold 1 is the most recent.

    Each fold cleans, smooths and fits only on data up to its cutoff_date, to prevent data leakage.
    """
    if n_folds < 1:
        raise ValueError(f"n_folds must be at least 1, not {n_folds}.")
    panel, day = materialize(panel, "panel"), col(VOICE_SERIES.date)
    bounds = panel.agg(
        *(
            add_months(F.max(day), -fold * plan.holdout_months)
            for fold in range(n_folds + 1)
        )
    ).first()

    def run_fold(fold: int) -> DataFrame:
        cutoff, end = (lit(bounds[i]).cast("date") for i in (fold, fold - 1))
        history = materialize(
            clean_and_smooth(panel.filter(day <= cutoff), VOICE_SERIES), "fold-history"
        )
        (forecaster,) = fit_forecasters(
            history, replace(VOICE_SERIES, value="weekday_avg"), [learner]
        )
        predictions = forecaster.predict(panel.filter((day > cutoff) & (day <= end)))
        return predictions.select(
            lit(fold).alias("fold"), cutoff.alias("cutoff_date"), "*"
        )

    fold_predictions = run_fits(
        panel, (partial(run_fold, fold) for fold in range(1, n_folds + 1))
    )
    return reduce(DataFrame.unionByName, fold_predictions)


@dataclass(frozen=True)
class ForecastRun:
    """The report and accuracy tables published by a forecast run, as stored."""

    report: DataFrame
    accuracy: DataFrame


def run_forecast_job(
    voice_daily: DataFrame,
    output_dir: str,
    plan: PlanSettings = DEFAULT_PLAN,
    learners: Sequence[Learner] = TREE_MODELS,
    rules: DataFrame | None = None,
    holidays: DataFrame | None = None,
) -> ForecastRun:
    """Forecast every staff group through `plan.plan_end` and publish it as the version for the month of `plan.as_of`.

    Writes the report to `output_dir`/forecasts and the holdout accuracy to `output_dir`/accuracy. The forecast is the
    smoothed history on observed days, and otherwise the mean prediction of the learners refitted on the full history.
    By default, it is adjusted by the plan's standing uplifts. If the cycle's uplift `rules` or `holidays` are provided,
    the report applies those and includes each factor alongside the unadjusted forecast.
    """
    if not learners:
        raise ValueError("A forecast needs at least one model.")
    uplifts = [uplift for layer in plan.uplifts for uplift in layer]
    if (
        rules is None
        and uplifts
        and not any(
            x.start <= plan.plan_end and x.end >= plan.plan_start for x in uplifts
        )
    ):
        _LOG.warning(
            "No standing uplift lies between %s and %s. Pass this cycle's rules.",
            plan.plan_start,
            plan.plan_end,
        )
    experiment = ForecastExperiment(
        build_voice_panel(voice_daily, plan), VOICE_SERIES, plan
    )
    eval_models, final_models = experiment.fit_and_refit(learners)
    accuracy = publish_version(
        experiment.compare(eval_models),
        f"{output_dir}/accuracy",
        plan.channel,
        plan.as_of,
    )

    smoothed_df = experiment.history.select(
        *VOICE_SERIES.row_key, col("weekday_avg").alias("forecast")
    ).dropna(subset="forecast")
    forecast = smoothed_df.unionByName(
        final_models.predict_mean(experiment.open_days).withColumnRenamed(
            "prediction", "forecast"
        )
    )
    if rules is None and holidays is None:
        report = build_report(experiment.history, forecast, plan)
    else:
        report = build_cycle_report(experiment.history, forecast, rules, holidays, plan)
    return ForecastRun(
        publish_version(report, f"{output_dir}/forecasts", plan.channel, plan.as_of),
        accuracy,
    )

"""Queries that fit models to the cleaned, smoothed volume. The holdout set is the last two months of history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringplan.models.changepoints import SparseTrend, common_level
from ringplan.models.forecaster import ModelSet
from ringplan.models.learners import (
    BoostedTrees,
    RadialKernel,
    RandomForest,
    TrendSeasonal,
    TrendSeasonalBoost,
)
from ringplan.models.per_group import forecast_each_group
from ringplan.operators.adjustments import country_units
from ringplan.operators.outliers import clean_and_smooth
from ringplan.plans.forest_sizing import tune_forest_size
from ringplan.plans.hierarchy_forecast import run_hierarchy_job
from ringplan.plans.indicator_forecast import (
    save_indicator_model,
    score_indicator_model,
)
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.plans.volume_forecast import (
    ALL_MODELS,
    TREE_MODELS,
    ForecastExperiment,
    backtest,
    predict_on_log_scale,
    predict_with_units,
    run_forecast_job,
)
from ringplan.queries import inputs
from ringplan.sources.tables import read_table
from ringplan.workspace import materialize, new_scratch_path


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return its report: actuals, adjusted forecast to year end and two prior years."""
    return run_forecast_job(
        read_table(spark, data_dir, "voice_daily"),
        new_scratch_path(spark, "volume-forecast"),
    ).report


def planning_cycle_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job with the planning cycle's uplift rules and holiday factors.

    The report includes each factor and the opening hours.
    """
    volumes, rules, holidays = inputs.load_tables(
        spark, data_dir, "voice_daily", "uplift_rules", "holiday_factors"
    )
    return run_forecast_job(
        volumes,
        new_scratch_path(spark, "planning-cycle"),
        rules=rules,
        holidays=holidays,
    ).report


def model_trend_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout set with a global trend and seasonality model, returning both components as well."""
    return ForecastExperiment(inputs.load_panel(spark, data_dir)).predict_holdout(
        TrendSeasonal()
    )


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups' common level per training day, with its trend, seasonality and sparse changepoints."""
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir))
    levels = materialize(common_level(experiment.train, experiment.target), "levels")
    return SparseTrend().fit(levels, VOICE_SERIES.date).transform(levels)


def model_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout set with one gradient-boosted tree model trained on all groups."""
    return ForecastExperiment(inputs.load_panel(spark, data_dir)).predict_holdout(
        BoostedTrees()
    )


def model_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout set with one random forest trained on all groups."""
    return ForecastExperiment(inputs.load_panel(spark, data_dir)).predict_holdout(
        RandomForest()
    )


def forest_error_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute out-of-bag and holdout error for 1 to 500 trees, and save the forest with the selected size."""
    return tune_forest_size(
        ForecastExperiment(inputs.load_panel(spark, data_dir)),
        output or new_scratch_path(spark, "sized-forest"),
    )


def model_rbf_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout set with one RBF-kernel support vector regression trained on all groups."""
    return ForecastExperiment(inputs.load_panel(spark, data_dir)).predict_holdout(
        RadialKernel()
    )


def model_trend_seasonal_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout set with a trend and seasonality model plus boosted trees fitted to its residuals."""
    return ForecastExperiment(inputs.load_panel(spark, data_dir)).predict_holdout(
        TrendSeasonalBoost()
    )


def indicator_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a pipeline of multiplicative month, weekday and group effects, then score the holdout set."""
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir))
    model_dir = new_scratch_path(spark, "indicator-model")
    save_indicator_model(experiment.train, experiment.target, model_dir)
    return score_indicator_model(
        model_dir, experiment.test.drop(experiment.target.value)
    )


def score_model_set(
    spark: SparkSession, data_dir: str, leave_out: Collection[int] = ()
) -> DataFrame:
    """Save and reload both tree models, then return their holdout predictions and residuals."""
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir))
    model_dir = new_scratch_path(spark, "models")
    ModelSet.fit_and_save(experiment.train, experiment.target, TREE_MODELS, model_dir)
    predictions = (
        ModelSet.load(spark, model_dir).without(leave_out).predict_each(experiment.test)
    )
    residual = (col("volume") - col("prediction")).alias("residual")
    return predictions.select(
        "model_id",
        "model_desc",
        *VOICE_SERIES.row_key,
        "volume",
        "prediction",
        residual
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of both tree models and their ensemble mean."""
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir))
    return experiment.compare(
        ModelSet.fit(experiment.train, experiment.target, TREE_MODELS)
    )


def rank_model_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all five models and every mean ensemble of them by holdout error, for selecting ensemble members."""
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir))
    return experiment.rank_ensembles(
        ModelSet.fit(experiment.train, experiment.target, ALL_MODELS)
    )


def future_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union smoothed history with unadjusted forecasts to year end from both refitted tree models and their mean."""
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir))
    return experiment.chart_table(
        ModelSet.fit(experiment.history, experiment.target, TREE_MODELS),
        experiment.open_days,
        beside="volume",
    )


def holdout_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union smoothed history with holdout predictions from both tree models and their mean, for charts."""
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir))
    return experiment.chart_table(
        ModelSet.fit(experiment.train, experiment.target, TREE_MODELS), experiment.test
    )


def refit_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit both tree models on all history and forecast to year end, with holdout-based 95% prediction intervals."""
    forecast = ForecastExperiment(
        inputs.load_panel(spark, data_dir)
    ).forecast_with_bands(TREE_MODELS)
    return forecast.select(
        "model_desc", *VOICE_SERIES.row_key, "prediction", "conf_lo", "conf_hi"
    )


def log_scale_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout set with boosted trees on a log scale, then back-transform to call counts."""
    return predict_on_log_scale(inputs.load_panel(spark, data_dir), BoostedTrees())


def driver_forecast(
    spark: SparkSession, data_dir: str, country: str = "united_states"
) -> DataFrame:
    """Predict the holdout set with boosted trees, using the country's daily business volume as an extra feature."""
    units = country_units(
        read_table(spark, data_dir, "daily_units"), country, VOICE_SERIES.date
    )
    return predict_with_units(inputs.load_panel(spark, data_dir), units, BoostedTrees())


def per_group_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout set with a separate trend and seasonality model for each group."""
    panel, _ = inputs.load_split_panel(spark, data_dir)
    return forecast_each_group(
        clean_and_smooth(panel, VOICE_SERIES), VOICE_SERIES, target="weekday_avg"
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest boosted trees on three consecutive holdout windows, training on the data before each one."""
    return backtest(inputs.load_panel(spark, data_dir), BoostedTrees())


def queue_hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast offered calls per hierarchy from the raw exports, for the holdout period and through year end."""
    tables = inputs.load_tables(
        spark, data_dir, "queue_export", "column_mapping", "queue_list"
    )
    return run_hierarchy_job(*tables, new_scratch_path(spark, "hierarchy-forecast"))

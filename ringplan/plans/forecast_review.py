"""Ensemble and evaluate predictions from external tools, and compare them across runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    dayofweek,
    explode,
    lag,
    lead,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from ringplan.functions.dates import month_start
from ringplan.functions.numbers import null_if_nan
from ringplan.operators.accuracy import accuracy_metrics, compute_residuals
from ringplan.operators.panel import first_date, last_date
from ringplan.operators.prior_years import get_lag_column_names, with_prior_years
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.settings import DEFAULT_PLAN, PlanSettings
from ringplan.sinks.exports import publish_version
from ringplan.workspace import materialize

_RESIDUAL_QUANTILES = {
    "residual_lo": 0.025,
    "residual_median": 0.5,
    "residual_hi": 0.975,
}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# The revision ratio is not meaningful when the previous forecast is below this threshold.
_MIN_COMPARABLE_VALUE = 0.001


def deduplicate_predictions(model_forecasts: DataFrame) -> DataFrame:
    """Deduplicate to one row per run, model, group and day, keeping the largest non-NaN prediction."""
    prediction = F.max(null_if_nan(col("prediction"))).alias("prediction")
    return model_forecasts.groupBy("run_date", "model_name", *VOICE_SERIES.row_key).agg(
        prediction
    )


def get_latest_predictions(model_forecasts: DataFrame) -> DataFrame:
    """Return one row per model, group and day from the latest run."""
    latest_run = model_forecasts.filter(
        col("run_date") == last_date(model_forecasts, "run_date")
    )
    return deduplicate_predictions(latest_run).drop("run_date")


def compute_ensemble_mean(predictions: DataFrame) -> DataFrame:
    """Return the unweighted mean across models as forecast, and the count of non-null predictions as n_models."""
    keys = predictions.drop("model_name", "prediction").columns
    return predictions.groupBy(keys).agg(
        count("prediction").alias("n_models"), avg("prediction").alias("forecast")
    )


def compute_latest_ensemble(model_forecasts: DataFrame) -> DataFrame:
    """Return the latest run's ensemble forecast per group and day."""
    return compute_ensemble_mean(get_latest_predictions(model_forecasts)).drop(
        "n_models"
    )


def publish_runs(model_forecasts: DataFrame, folder: str, channel: str) -> None:
    """Publish every run's ensemble, oldest first, so that each monthly version holds its latest run."""
    runs = materialize(
        compute_ensemble_mean(deduplicate_predictions(model_forecasts)).drop(
            "n_models"
        ),
        "runs",
        ["run_date"],
    )
    # There is at most one run per calendar day, so the run dates are safe to collect to the driver.
    for (run_date,) in sorted(runs.select("run_date").distinct().collect()):
        publish_version(
            runs.filter(col("run_date") == run_date), folder, channel, run_date
        )


def join_actuals(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Inner join predictions to the panel's actual volumes by group and day.

    Years of history and months of predictions overlap by only a few weeks. Explicit date filters prune both scans.
    """
    date_col = col(VOICE_SERIES.date)
    past_predictions = predictions.filter(
        date_col <= last_date(panel, VOICE_SERIES.date)
    )
    return past_predictions.join(
        panel.filter(date_col >= first_date(predictions, VOICE_SERIES.date)),
        VOICE_SERIES.row_key,
    )


def residuals(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Return predictions for observed days with volume and residual. A positive residual is an under-forecast."""
    return join_actuals(predictions, panel).withColumn(
        "residual", col("volume") - col("prediction")
    )


def _score_against_actuals(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    return compute_residuals(join_actuals(predictions, panel), "volume")


def compute_model_accuracy(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute accuracy metrics for each model in a single run and for their ensemble mean."""
    observed = join_actuals(predictions, panel)
    ensemble = compute_ensemble_mean(observed).withColumns(
        {
            "model_name": lit("ensemble"),
            "prediction": col("forecast"),
            "is_ensemble": lit(True),
        }
    )
    members = observed.withColumn("is_ensemble", lit(False))
    return accuracy_metrics(
        members.unionByName(ensemble.select(members.columns)),
        VOICE_SERIES,
        ["model_name", "is_ensemble"],
    )


def select_best_models(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Select the model with the lowest MAE to date for each group, and include the runner-up's MAE."""
    # Round so that floating-point summation order cannot break ties.
    rank_window = Window.partitionBy("staff_group").orderBy(
        F.round("mae", 10), "model_name"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _score_against_actuals(predictions, panel)
        .groupBy("staff_group", "model_name")
        .agg(avg(F.abs("residual")).alias("mae"), count("*").alias("n_rows"))
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "n_models": count("*").over(group_window),
                "runner_up_mae": lead("mae").over(rank_window),
            }
        )
        .filter(col("rank") == 1)
        .drop("rank")
    )


def compute_accuracy_by_lead_time(
    predictions: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compute each model's bias, MAE and RMSE by lead time, in weeks from the run date to the predicted day."""
    lead_week = ceil(datediff(VOICE_SERIES.date, "run_date") / 7).cast("int")
    error = col("residual")
    return (
        _score_against_actuals(
            predictions.filter(col(VOICE_SERIES.date) > col("run_date")), panel
        )
        .groupBy("model_name", lead_week.alias("lead_week"))
        .agg(
            count("*").alias("n_rows"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def estimate_residual_bands(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Estimate the median and empirical 95% interval of residuals per model and weekday, using quantile sketches."""
    quantiles = percentile_approx(
        "residual", list(_RESIDUAL_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _score_against_actuals(predictions, panel)
        .groupBy("model_name", dayofweek(VOICE_SERIES.date).alias("weekday_no"))
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(_RESIDUAL_QUANTILES)),
        )
    )


def compare_to_prior_year_baseline(
    forecast: DataFrame, panel: DataFrame, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Compare each group's forecast MAE with a seasonal naive baseline that repeats last year's matching weekday."""
    (baseline_column,) = get_lag_column_names("volume", 1, plan.as_of)
    return (
        join_actuals(
            forecast, with_prior_years(panel, VOICE_SERIES, plan.as_of, years_back=1)
        )
        .dropna(subset=["volume", "forecast", baseline_column])
        .groupBy("staff_group")
        .agg(
            count("*").alias("n_days"),
            avg(F.abs(col("volume") - col("forecast"))).alias("ensemble_mae"),
            avg(F.abs(col("volume") - col(baseline_column))).alias("baseline_mae"),
        )
        .withColumn("mae_ratio", try_divide("ensemble_mae", "baseline_mae"))
    )


def compute_revisions(model_forecasts: DataFrame) -> DataFrame:
    """Compare each group's monthly forecast between consecutive runs, over the days that both runs cover."""
    # There is at most one run per calendar day, so the set of run dates is small.
    run_numbers = model_forecasts.agg(
        sort_array(collect_set("run_date")).alias("runs")
    ).select(posexplode("runs").alias("run_no", "run_date"))
    revision_window = Window.partitionBy(*VOICE_SERIES.row_key).orderBy("run_no")
    previous_forecast = col("previous_forecast")
    return (
        compute_ensemble_mean(deduplicate_predictions(model_forecasts))
        .filter(col("forecast").isNotNull())
        .join(broadcast(run_numbers), "run_date")
        .withColumns(
            {
                f"previous_{name}": lag(name).over(revision_window)
                for name in ("run_no", "run_date", "forecast")
            }
        )
        .filter(col("previous_run_no") == col("run_no") - 1)
        .groupBy(
            "run_date",
            "previous_run_date",
            "staff_group",
            month_start(VOICE_SERIES.date).alias("month_start"),
        )
        .agg(
            count("*").alias("n_days"),
            *(F.sum(name).alias(name) for name in ("forecast", "previous_forecast")),
        )
        .withColumn(
            "revision_ratio",
            when(
                previous_forecast >= _MIN_COMPARABLE_VALUE,
                col("forecast") / previous_forecast,
            ),
        )
    )


def compute_holiday_effects(panel: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each holiday's configured and observed factor: its volume over the mean of 7 days before and after."""
    holiday_factors = holidays.groupBy("holiday_date").agg(
        avg("factor").alias("listed_factor")
    )
    # Safe to broadcast: at most three rows per calendar day, regardless of the holiday sheet's size.
    date_lookup = broadcast(
        holiday_factors.withColumn("offset", explode(lit([-7, 0, 7])))
    )
    is_holiday = col("offset") == 0
    join_condition = col(VOICE_SERIES.date) == date_add("holiday_date", "offset")
    # Unlike the inner join, the semi-join is pushed down below the panel's aggregation and shuffle.
    return (
        panel.join(date_lookup, join_condition, "left_semi")
        .join(date_lookup, join_condition)
        .groupBy("holiday_date", "listed_factor", "staff_group")
        .agg(
            count("volume").alias("n_known"),
            F.sum(when(is_holiday, col("volume"))).alias("volume"),
            avg(when(~is_holiday, col("volume"))).alias("usual_volume"),
        )
        .filter(col("n_known") == 3)
        .groupBy("holiday_date")
        .agg(
            count("*").alias("n_groups"),
            F.sum("volume").alias("volume"),
            F.sum("usual_volume").alias("usual_volume"),
            try_divide(F.sum("volume"), F.sum("usual_volume")).alias("observed_factor"),
            F.max("listed_factor").alias("listed_factor"),
        )
    )

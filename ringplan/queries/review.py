"""Queries that evaluate and compare predictions from external tools."""

from pyspark.sql import DataFrame, SparkSession

from ringplan.operators.accuracy import union_with_actuals, with_prediction_bands
from ringplan.plans import forecast_review
from ringplan.plans.track_record import TrackRecordTables
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.sources.tables import read_table
from ringplan.workspace import new_scratch_path

_PAIRS = f"""{sql.PANEL}, {sql.PREDICTIONS},
pairs AS (
    SELECT *, volume - prediction AS e FROM latest JOIN panel USING (staff_group, call_date) WHERE e IS NOT NULL)"""


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the model predictions per planning run, group and day."""
    return forecast_review.compute_ensemble_mean(
        inputs.load_all_predictions(spark, data_dir)
    )


ENSEMBLE_MEAN_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT run_date, staff_group, call_date, count(prediction) AS n_models, avg(prediction) AS forecast
FROM runs GROUP BY ALL"""


def calibrate_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest run's predictions to actuals and compute the residuals."""
    residuals = forecast_review.residuals(
        inputs.load_latest_predictions(spark, data_dir),
        inputs.load_panel(spark, data_dir),
    )
    return residuals.select(
        "model_name", *VOICE_SERIES.row_key, "volume", "prediction", "residual"
    )


CALIBRATE_RESIDUALS_SQL = f"""
WITH {sql.PANEL}, {sql.PREDICTIONS}
SELECT model_name, staff_group, call_date, volume, prediction, volume - prediction AS residual
FROM latest JOIN panel USING (staff_group, call_date)"""


def accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MAPE, MASE, sMAPE, RMSE and R-squared for each model in the latest run and the ensemble mean."""
    return forecast_review.compute_model_accuracy(
        inputs.load_latest_predictions(spark, data_dir),
        inputs.load_panel(spark, data_dir),
    )


ACCURACY_METRICS_SQL = f"""
WITH {sql.PANEL}, {sql.PREDICTIONS},
models AS (SELECT *, false AS is_ensemble FROM latest UNION ALL SELECT 'ensemble', *, true FROM ensemble),
pairs AS (
    SELECT *, abs(volume - prediction) AS e,
        abs(volume - lag(volume) OVER (PARTITION BY model_name, is_ensemble, staff_group ORDER BY call_date)) AS change
    FROM models JOIN panel USING (staff_group, call_date) WHERE e IS NOT NULL)
SELECT model_name, is_ensemble, count(*) AS n_rows, avg(e) AS mae, 100 * avg(e / nullif(abs(volume), 0)) AS mape,
    mae / nullif(avg(change), 0) AS mase, 100 * avg(2 * e / nullif(abs(volume) + abs(prediction), 0)) AS smape,
    sqrt(avg(e * e)) AS rmse, nullif(corr(volume, prediction), 'NaN') ** 2 AS rsq
FROM pairs GROUP BY model_name, is_ensemble"""


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union actuals with every model's latest predictions in long format, for charts and review."""
    return union_with_actuals(
        inputs.load_latest_predictions(spark, data_dir),
        inputs.load_panel(spark, data_dir),
        VOICE_SERIES,
    )


FORECAST_TABLE_SQL = f"""
WITH {sql.PANEL}, {sql.PREDICTIONS}
SELECT 'actual' AS row_kind, 'ACTUAL' AS model_name, staff_group, call_date, volume AS amount, volume
FROM panel WHERE volume IS NOT NULL
UNION ALL
SELECT 'prediction', model_name, staff_group, call_date, prediction, volume
FROM latest LEFT JOIN panel USING (staff_group, call_date)"""


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 95% prediction intervals to the latest predictions, based on each model's residuals to date."""
    predictions = inputs.load_latest_predictions(spark, data_dir)
    predictions_with_actuals = forecast_review.join_actuals(
        predictions, inputs.load_panel(spark, data_dir)
    )
    return with_prediction_bands(
        predictions, predictions_with_actuals, VOICE_SERIES, ["model_name"]
    )


PREDICTION_INTERVALS_SQL = f"""
WITH {_PAIRS},
widths AS (SELECT model_name, 1.959964 * sqrt(2 * sum(e * e) / (2 * count(*) - 1)) AS half FROM pairs GROUP BY ALL)
SELECT latest.*, prediction - half AS conf_lo, prediction + half AS conf_hi
FROM latest LEFT JOIN widths USING (model_name)"""


def best_model_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model in the latest run with the lowest MAE to date for each staff group."""
    return forecast_review.select_best_models(
        inputs.load_latest_predictions(spark, data_dir),
        inputs.load_panel(spark, data_dir),
    )


BEST_MODEL_PER_GROUP_SQL = f"""
WITH {_PAIRS},
errors AS (SELECT staff_group, model_name, avg(abs(e)) AS mae, count(*) AS n_rows FROM pairs GROUP BY ALL),
ranked AS (SELECT list(errors ORDER BY mae, model_name) AS models FROM errors GROUP BY staff_group)
SELECT unnest(models[1]), len(models) AS n_models, models[2].mae AS runner_up_mae FROM ranked"""


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by forecast lead time in weeks, across all runs."""
    return forecast_review.compute_accuracy_by_lead_time(
        inputs.load_all_predictions(spark, data_dir), inputs.load_panel(spark, data_dir)
    )


ACCURACY_BY_LEAD_TIME_SQL = f"""
WITH {sql.PANEL}, {sql.PREDICTIONS}
SELECT model_name, ((call_date - run_date + 6) // 7)::INT AS lead_week, count(*) AS n_rows, avg(e) AS bias,
    avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (SELECT *, volume - prediction AS e FROM runs JOIN panel USING (staff_group, call_date))
WHERE e IS NOT NULL AND call_date > run_date GROUP BY ALL"""


def approx_residual_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate empirical 95% residual intervals per model and weekday over all runs, to check the Gaussian ones."""
    return forecast_review.estimate_residual_bands(
        inputs.load_all_predictions(spark, data_dir), inputs.load_panel(spark, data_dir)
    )


def prior_year_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest ensemble's MAE per group with a seasonal naive baseline (last year's matching weekday)."""
    return forecast_review.compare_to_prior_year_baseline(
        inputs.load_latest_ensemble(spark, data_dir), inputs.load_panel(spark, data_dir)
    )


PRIOR_YEAR_BASELINE_ACCURACY_SQL = f"""
WITH {sql.PANEL}, {sql.PREDICTIONS}, {sql.lagged_cte("panel", ["staff_group"], "call_date", 1)}
SELECT staff_group, count(*) AS n_days, avg(abs(volume - forecast)) AS ensemble_mae,
    avg(abs(volume - lag_volume_2024)) AS baseline_mae, ensemble_mae / nullif(baseline_mae, 0) AS mae_ratio
FROM lagged JOIN ensemble USING (staff_group, call_date)
WHERE volume + forecast + lag_volume_2024 IS NOT NULL GROUP BY staff_group"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each group's monthly forecast between consecutive planning runs."""
    return forecast_review.compute_revisions(
        read_table(spark, data_dir, "model_forecasts")
    )


FORECAST_REVISIONS_SQL = f"""
WITH {sql.PREDICTIONS},
daily AS (SELECT run_date, staff_group, call_date, avg(prediction) AS f FROM runs GROUP BY ALL HAVING f IS NOT NULL),
steps AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date FROM runs GROUP BY run_date)
SELECT a.run_date, previous_run_date, a.staff_group, date_trunc('month', a.call_date)::DATE AS month_start,
    count(*) AS n_days, sum(a.f) AS forecast, sum(b.f) AS previous_forecast,
    if(sum(b.f) >= 0.001, sum(a.f) / sum(b.f), NULL) AS revision_ratio
FROM daily a JOIN steps USING (run_date)
JOIN daily b ON b.run_date = previous_run_date AND b.staff_group = a.staff_group AND b.call_date = a.call_date
GROUP BY ALL"""


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the observed volume change on each holiday in the plan's country, to validate the planners' factors."""
    return forecast_review.compute_holiday_effects(
        inputs.load_panel(spark, data_dir), inputs.load_holidays(spark, data_dir)
    )


HOLIDAY_EFFECTS_SQL = f"""
WITH {sql.PANEL}, {sql.HOLIDAYS},
compared AS (
    SELECT *, (max(volume) OVER (w RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
        + max(volume) OVER (w RANGE BETWEEN INTERVAL 7 DAY FOLLOWING AND INTERVAL 7 DAY FOLLOWING)) / 2 AS usual
    FROM panel WINDOW w AS (PARTITION BY staff_group ORDER BY call_date))
SELECT holiday_date, count(*) AS n_groups, sum(volume) AS volume, sum(usual) AS usual_volume,
    sum(volume) / nullif(usual_volume, 0) AS observed_factor, listed_factor
FROM (SELECT holiday_date, avg(factor) AS listed_factor FROM holidays GROUP BY ALL)
JOIN compared ON call_date = holiday_date
WHERE volume + usual IS NOT NULL GROUP BY holiday_date, listed_factor"""


def forecast_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store actuals and all runs' forecasts in the catalog, and join each day to the latest forecast made before it."""
    tables = TrackRecordTables()
    forecasts = read_table(spark, data_dir, "model_forecasts")
    tables.store(
        inputs.load_panel(spark, data_dir),
        forecasts,
        new_scratch_path(spark, "track-record"),
    )
    return tables.read(spark)


FORECAST_TRACK_RECORD_SQL = f"""
WITH {sql.PANEL}, {sql.PREDICTIONS},
made AS (
    SELECT staff_group, call_date, run_date, avg(prediction) AS forecast
    FROM runs WHERE run_date < call_date AND prediction IS NOT NULL GROUP BY ALL),
last_made AS (
    SELECT *, count(*) OVER same_day AS n_runs FROM made
    WINDOW same_day AS (PARTITION BY staff_group, call_date) QUALIFY run_date = max(run_date) OVER same_day)
SELECT staff_group, call_date, volume, coalesce(n_runs, 0) AS n_runs, run_date,
    (call_date - run_date)::INT AS lead_days, forecast, volume - forecast AS residual
FROM panel LEFT JOIN last_made USING (staff_group, call_date)"""

"""Queries that adjust, report and publish the ensemble mean of predictions from external tools."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayname

from ringplan.operators import adjustments
from ringplan.plans import forecast_report as reporting
from ringplan.plans.forecast_review import publish_runs
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.settings import (
    DEFAULT_PLAN,
    OPENING_HOURS,
    YEAR_END_UPLIFTS,
    PlanSettings,
)
from ringplan.sinks.exports import read_versions
from ringplan.sources.tables import read_table
from ringplan.workspace import new_scratch_path

_REPORT = f"{sql.REPORT_TOTALS}, {sql.lagged_cte('totals', ['brand'], 'call_date', 2)}"


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report of actuals, the adjusted latest ensemble forecast and two prior years, per brand and day."""
    panel = inputs.load_panel(spark, data_dir)
    ensemble = inputs.load_latest_ensemble(spark, data_dir)
    return reporting.publish_report(
        panel, ensemble, new_scratch_path(spark, "forecasts")
    )


FORECAST_REPORT_SQL = f"WITH {_REPORT} FROM lagged"


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the report's plan year to long format, for comparing forecast, actuals and prior years."""
    report = reporting.build_report(
        inputs.load_panel(spark, data_dir), inputs.load_latest_ensemble(spark, data_dir)
    )
    return reporting.unpivot_plan_year_measures(report)


UNPIVOT_MEASURES_SQL = f"""
WITH {_REPORT}
SELECT brand, call_date, measure, amount
FROM lagged UNPIVOT INCLUDE NULLS (amount FOR measure IN (forecast, volume, lag_volume_2024, lag_volume_2023))
WHERE call_date >= '2025-01-01'"""


def attach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the raw actuals through the horizon and join the plan year's unadjusted ensemble forecast."""
    return reporting.attach_forecast(
        inputs.load_panel(spark, data_dir), inputs.load_latest_ensemble(spark, data_dir)
    )


ATTACH_FORECAST_SQL = (
    f"WITH {sql.PANEL}, {sql.EXTENDED}, {sql.PREDICTIONS}, {sql.ATTACHED} FROM attached"
)


def export_monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every planning run and read back the monthly snapshots, each holding that month's latest run."""
    snapshot_dir = new_scratch_path(spark, "versions")
    publish_runs(
        read_table(spark, data_dir, "model_forecasts"),
        snapshot_dir,
        DEFAULT_PLAN.channel,
    )
    return read_versions(
        spark,
        snapshot_dir,
        "run_date date, staff_group string, call_date date, forecast double",
    )


EXPORT_MONTHLY_SNAPSHOT_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT 'voice' AS channel, make_date(year(run_date), month(run_date), 15) AS snapshot_date,
    'voice_forecasts_' || snapshot_date AS version_name, run_date, staff_group, call_date, avg(prediction) AS forecast
FROM runs GROUP BY run_date, staff_group, call_date
QUALIFY run_date = max(run_date) OVER (PARTITION BY snapshot_date)"""


def date_range_uplift(
    spark: SparkSession, data_dir: str, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Apply the plan's rules to the latest ensemble: set near-zero values to 0, then apply seasonal uplift layers."""
    forecast = reporting.adjust_forecast(col("base_forecast"), plan)
    return inputs.base_forecast(spark, data_dir).withColumn("forecast", forecast)


DATE_RANGE_UPLIFT_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT staff_group, call_date, forecast AS base_forecast, {sql.adjusted_forecast_sql("forecast")} AS forecast FROM ensemble"""


def weekday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the optional year-end uplifts to the latest ensemble. The December and Monday factors compound."""
    forecast = adjustments.apply_uplifts(
        col("base_forecast"), col(VOICE_SERIES.date), YEAR_END_UPLIFTS
    )
    return inputs.base_forecast(spark, data_dir).withColumn("forecast", forecast)


WEEKDAY_UPLIFT_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT staff_group, call_date, forecast AS base_forecast,
    forecast * if(call_date BETWEEN '2025-12-08' AND '2025-12-31', 1.35, 1)
        * if(call_date BETWEEN '2025-11-15' AND '2025-12-31' AND dayname(call_date) = 'Monday', 1.2, 1) AS forecast
FROM ensemble"""


def rule_table_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a what-if rule table to the latest ensemble, multiplying by the first matching factor in each layer."""
    rules = read_table(spark, data_dir, "uplift_rules")
    forecast_with_factors = adjustments.with_rule_factors(
        inputs.base_forecast(spark, data_dir), VOICE_SERIES.date, rules
    )
    return forecast_with_factors.withColumn(
        "forecast", col("base_forecast") * col("total_factor")
    )


RULE_TABLE_UPLIFT_SQL = f"""
WITH {sql.PREDICTIONS},
applied AS (
    SELECT staff_group, call_date, forecast AS base_forecast, factor
    FROM ensemble LEFT JOIN uplift_rules
        ON call_date BETWEEN start_date AND end_date AND coalesce(weekday_no = dayofweek(call_date) + 1, true)
    QUALIFY row_number() OVER (PARTITION BY staff_group, call_date, layer_no ORDER BY priority, rule_id) = 1)
SELECT staff_group, call_date, base_forecast, count(factor)::INT AS n_rules,
    coalesce(product(factor), 1) AS total_factor, base_forecast * total_factor AS forecast
FROM applied GROUP BY staff_group, call_date, base_forecast"""


def apply_holiday_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the latest ensemble forecast by the holiday factors for the plan's country."""
    base_forecast = inputs.base_forecast(spark, data_dir)
    holidays = inputs.load_holidays(spark, data_dir)
    adjusted_forecast = adjustments.apply_holiday_factors(
        base_forecast, replace(VOICE_SERIES, value="base_forecast"), holidays
    )
    return adjusted_forecast.select(
        *VOICE_SERIES.row_key, "holiday_name", "factor", "base_forecast", "forecast"
    )


APPLY_HOLIDAY_FACTORS_SQL = f"""
WITH {sql.PREDICTIONS}, {sql.HOLIDAYS}
SELECT staff_group, call_date, holiday_name, factor, forecast AS base_forecast,
    forecast * coalesce(factor, 1) AS forecast
FROM ensemble LEFT JOIN holidays ON holiday_date = call_date"""


def hours_of_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add opening and closing times to each day of the latest ensemble forecast."""
    forecast_with_hours = adjustments.with_opening_hours(
        inputs.load_latest_ensemble(spark, data_dir), VOICE_SERIES.date, OPENING_HOURS
    )
    weekday = dayname(VOICE_SERIES.date).alias("weekday_name")
    return forecast_with_hours.select(
        *VOICE_SERIES.row_key, weekday, "open_seconds", "close_seconds", "forecast"
    )


HOURS_OF_OPERATION_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT staff_group, call_date, strftime(call_date, '%a') AS weekday_name,
    if(weekday_name = 'Sun', NULL, 7 * 3600) AS open_seconds,
    CASE weekday_name WHEN 'Sun' THEN NULL WHEN 'Sat' THEN 18 * 3600 ELSE 20 * 3600 END AS close_seconds, forecast
FROM ensemble"""


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum calls per calendar month across all groups, using actuals for history and the latest ensemble after it."""
    return reporting.compute_monthly_totals(
        inputs.load_panel(spark, data_dir), inputs.load_latest_ensemble(spark, data_dir)
    )


MONTHLY_TOTALS_SQL = f"""
WITH {sql.PANEL}, {sql.PREDICTIONS},
ahead AS (
    FROM ensemble e WHERE NOT EXISTS (FROM panel p WHERE p.staff_group = e.staff_group AND p.call_date >= e.call_date))
SELECT year(call_date)::INT AS year_no, month(call_date)::INT AS month_no, coalesce(sum(volume), 0) AS actual_volume,
    coalesce(sum(forecast), 0) AS forecast_volume, actual_volume + forecast_volume AS total_volume
FROM (FROM panel UNION ALL BY NAME FROM ahead) GROUP BY year_no, month_no ORDER BY year_no, month_no"""


def daily_total_excluding(
    spark: SparkSession, data_dir: str, excluded_group: str = "Retention"
) -> DataFrame:
    """Sum actual calls per day of the plan year across all brands except excluded_group."""
    return reporting.compute_daily_totals(
        inputs.load_panel(spark, data_dir), excluded_group
    )


DAILY_TOTAL_EXCLUDING_SQL = f"""
WITH {sql.PANEL}, {sql.EXTENDED}
SELECT call_date, coalesce(sum(volume), 0) AS volume
FROM extended WHERE staff_group <> 'Retention' AND call_date >= '2025-01-01' GROUP BY call_date"""

"""Build the planning report: join the forecast to actuals, apply adjustments and add prior-year comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, month, year

from ringplan.functions.numbers import zero_below, zero_if_null
from ringplan.operators.adjustments import (
    join_by_date,
    country_holidays,
    apply_uplifts,
    with_opening_hours,
    with_rule_factors,
)
from ringplan.operators.columns import fill_numeric_zero, move_to_front, sum_numeric
from ringplan.operators.panel import extend_to_horizon, get_group_last_dates
from ringplan.operators.prior_years import get_lag_column_names, with_prior_years
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.settings import DEFAULT_PLAN, OPENING_HOURS, PlanSettings
from ringplan.sinks.exports import publish_version
from ringplan.workspace import materialize


def adjust_forecast(forecast: Column, plan: PlanSettings = DEFAULT_PLAN) -> Column:
    """Apply the plan's uplifts. Values below the minimum are zeroed first, so an uplift cannot push them over it."""
    return apply_uplifts(
        zero_below(forecast, plan.min_forecast), col(VOICE_SERIES.date), plan.uplifts
    )


def attach_forecast(
    panel: DataFrame, forecast: DataFrame, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Extend the raw volumes to the horizon and left join the forecast from the plan start date onward."""
    extended = extend_to_horizon(
        panel.select(*VOICE_SERIES.row_key, "volume"), VOICE_SERIES, plan.plan_end
    ).drop("is_future")
    plan_forecast = forecast.filter(col(VOICE_SERIES.date) >= plan.plan_start).select(
        *VOICE_SERIES.row_key, "forecast"
    )
    return extended.join(plan_forecast, VOICE_SERIES.row_key, "left")


def with_report_dimensions(
    df: DataFrame, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Rename staff_group to brand, add the plan's continent, country and channel, and move all four to the front."""
    dimensions = {
        name: lit(getattr(plan, name)) for name in ("continent", "country", "channel")
    }
    enriched = df.withColumnRenamed("staff_group", "brand").withColumns(dimensions)
    return move_to_front(enriched, ["continent", "country", "brand", "channel"])


def compute_report_totals(
    panel: DataFrame, forecast: DataFrame, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Return total volume and adjusted forecast per group and day through the horizon, filling nulls with 0."""
    joined = attach_forecast(panel, forecast, plan)
    return fill_numeric_zero(
        joined.withColumn("forecast", adjust_forecast(col("forecast"), plan))
    )


def build_report(
    panel: DataFrame, forecast: DataFrame, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Return one row per brand and day with volume, adjusted forecast and prior-year volumes."""
    totals = compute_report_totals(panel, forecast, plan)
    return with_report_dimensions(
        with_prior_years(totals, VOICE_SERIES, plan.as_of, plan.years_back), plan
    )


def build_cycle_report(
    panel: DataFrame,
    forecast: DataFrame,
    rules: DataFrame | None,
    holidays: DataFrame | None,
    plan: PlanSettings,
) -> DataFrame:
    """Build the report from a cycle's rules and holidays, including base_forecast, both factors and opening hours.

    If given, `rules` overrides the plan's uplifts. Duplicate holiday entries use their mean factor.
    """
    joined = attach_forecast(panel, forecast, plan).withColumnRenamed(
        "forecast", "base_forecast"
    )
    daily = materialize(
        with_prior_years(
            joined.fillna(0, "volume"), VOICE_SERIES, plan.as_of, plan.years_back
        ),
        "cycle-days",
    )
    if rules is None:
        daily = daily.withColumn(
            "rule_factor", apply_uplifts(lit(1.0), col(VOICE_SERIES.date), plan.uplifts)
        )
    else:
        daily = with_rule_factors(daily, VOICE_SERIES.date, rules).withColumnRenamed(
            "total_factor", "rule_factor"
        )
    holiday_factor = lit(1.0)
    if holidays is not None:
        plan_holidays = country_holidays(
            holidays, plan.continent, plan.country
        ).withColumnRenamed("holiday_date", VOICE_SERIES.date)
        daily = join_by_date(
            daily,
            VOICE_SERIES,
            plan_holidays.groupBy(VOICE_SERIES.date).agg(avg("factor").alias("factor")),
        )
        holiday_factor = coalesce("factor", holiday_factor)
    base_forecast = zero_if_null(zero_below(col("base_forecast"), plan.min_forecast))
    daily = daily.withColumns(
        {
            "holiday_factor": holiday_factor,
            "forecast": base_forecast * col("rule_factor") * holiday_factor,
        }
    )
    measure_columns = [
        "volume",
        "base_forecast",
        "rule_factor",
        "holiday_factor",
        "forecast",
        "open_seconds",
        "close_seconds",
    ]
    lag_columns = get_lag_column_names("volume", plan.years_back, plan.as_of)
    return with_report_dimensions(
        with_opening_hours(daily, VOICE_SERIES.date, OPENING_HOURS).select(
            *VOICE_SERIES.row_key, *measure_columns, *lag_columns
        ),
        plan,
    )


def publish_report(
    panel: DataFrame,
    forecast: DataFrame,
    folder: str,
    plan: PlanSettings = DEFAULT_PLAN,
) -> DataFrame:
    """Write the report as the plan's monthly version and return the stored table."""
    return publish_version(
        build_report(panel, forecast, plan), folder, plan.channel, plan.as_of
    )


def unpivot_plan_year_measures(
    report: DataFrame, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Unpivot the report from the plan start date onward to one row per brand, day and measure, keeping nulls."""
    measure_columns = [
        "forecast",
        "volume",
        *get_lag_column_names("volume", plan.years_back, plan.as_of),
    ]
    plan_year = report.filter(col(VOICE_SERIES.date) >= plan.plan_start)
    return plan_year.unpivot(
        ["brand", VOICE_SERIES.date], measure_columns, "measure", "amount"
    )


def compute_daily_totals(
    panel: DataFrame, excluded_group: str, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Sum actual calls per day of the plan across all groups except `excluded_group`. Future days have a total of 0."""
    extended = extend_to_horizon(panel, VOICE_SERIES, plan.plan_end)
    filtered = extended.filter(
        (col("staff_group") != excluded_group)
        & (col(VOICE_SERIES.date) >= plan.plan_start)
    )
    return sum_numeric(
        filtered.select(VOICE_SERIES.date, "volume"), [VOICE_SERIES.date]
    )


def compute_monthly_totals(panel: DataFrame, forecast: DataFrame) -> DataFrame:
    """Sum calls per calendar month in date order, using each group's actuals and then its forecast once they end."""
    future_forecast = (
        forecast.join(get_group_last_dates(panel, VOICE_SERIES), "staff_group", "left")
        .filter(col("last_date").isNull() | (col(VOICE_SERIES.date) > col("last_date")))
        .select(VOICE_SERIES.date, "forecast")
    )
    combined = panel.unionByName(future_forecast, allowMissingColumns=True).select(
        year(VOICE_SERIES.date).alias("year_no"),
        month(VOICE_SERIES.date).alias("month_no"),
        col("volume").alias("actual_volume"),
        col("forecast").alias("forecast_volume"),
    )
    return (
        sum_numeric(combined, ["year_no", "month_no"])
        .withColumn("total_volume", col("actual_volume") + col("forecast_volume"))
        .orderBy("year_no", "month_no")
    )

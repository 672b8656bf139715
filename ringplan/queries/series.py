"""Queries that profile, clean and prepare each staff group's daily volume series for forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringplan.functions.calendar import weekday_name
from ringplan.operators import outliers, panel, series
from ringplan.operators.prior_years import with_prior_years
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.settings import DEFAULT_PLAN
from ringplan.sources.tables import read_table


def voice_series_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job's first stage, returning each group's raw, cleaned and smoothed volume in long format."""
    prepared_df = outliers.clean_and_smooth(
        inputs.load_panel(spark, data_dir), VOICE_SERIES
    )
    id_columns = [
        *VOICE_SERIES.row_key,
        weekday_name(VOICE_SERIES.date).alias("weekday_name"),
    ]
    return prepared_df.unpivot(
        id_columns, ["volume", "clean_volume", "weekday_avg"], "measure", "amount"
    )


def clean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and replace spikes, outages and nulls in each group's weekday series."""
    return outliers.clean_and_smooth(
        inputs.load_panel(spark, data_dir), VOICE_SERIES
    ).drop("weekday_no", "weekday_avg")


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust trend, seven-week seasonality, remainder and seasonal strength for each group's weekday series."""
    return outliers.decompose(inputs.load_panel(spark, data_dir), VOICE_SERIES)


def interpolate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null volumes by linear interpolation between the nearest non-null values for the same weekday."""
    filled_df = series.interpolate_missing(
        inputs.load_panel(spark, data_dir), VOICE_SERIES, "filled_volume"
    )
    return filled_df.withColumn(
        "is_filled", col("volume").isNull() & col("filled_volume").isNotNull()
    )


INTERPOLATE_MISSING_SQL = f"""
WITH {sql.PANEL},
placed AS (
    SELECT *, dayofweek(call_date) AS weekday,
        row_number() OVER (PARTITION BY staff_group, weekday ORDER BY call_date) AS place
    FROM panel),
known AS (FROM placed WHERE volume IS NOT NULL)
SELECT p.staff_group, p.call_date, p.volume,
    coalesce(p.volume, a.volume + (b.volume - a.volume) * (p.place - a.place) / (b.place - a.place), a.volume, b.volume)
        AS filled_volume,
    p.volume IS NULL AND filled_volume IS NOT NULL AS is_filled
FROM placed p
ASOF LEFT JOIN known a ON a.staff_group = p.staff_group AND a.weekday = p.weekday AND p.place > a.place
ASOF LEFT JOIN known b ON b.staff_group = p.staff_group AND b.weekday = p.weekday AND p.place < b.place"""


def weekday_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each group's raw volume with a centred three-week moving average over the same weekday."""
    return series.with_weekday_average(
        inputs.load_panel(spark, data_dir), VOICE_SERIES
    ).select(
        *VOICE_SERIES.row_key,
        "weekday_no",
        weekday_name(VOICE_SERIES.date).alias("weekday_name"),
        "volume",
        "weekday_avg",
    )


WEEKDAY_MOVING_AVERAGE_SQL = f"""
WITH {sql.PANEL}
SELECT staff_group, call_date, (dayofweek(call_date) + 1)::INT AS weekday_no, dayname(call_date) AS weekday_name,
    volume,
    avg(volume) OVER (PARTITION BY staff_group, weekday_no ORDER BY call_date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
        AS weekday_avg
FROM panel"""


def series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length and regularity of each group's history to assess whether it can be forecast."""
    return series.compute_diagnostics(inputs.load_panel(spark, data_dir), VOICE_SERIES)


_GAP_DAYS = "(call_date - lag(call_date) OVER (PARTITION BY staff_group ORDER BY call_date))::DOUBLE"
_GAP_SPREAD = """
    CASE WHEN median(days) >= 365 THEN 'year' WHEN median(days) >= 89 THEN 'quarter'
        WHEN median(days) >= 28 THEN 'month' WHEN median(days) >= 7 THEN 'week'
        WHEN median(days) > 0 THEN 'day' END AS time_scale,
    min(gap) AS gap_min, quantile_cont(gap, 0.25) AS gap_q1, median(gap) AS gap_median, avg(gap) AS gap_mean,
    quantile_cont(gap, 0.75) AS gap_q3, max(gap) AS gap_max"""

SERIES_DIAGNOSTICS_SQL = f"""
WITH {sql.PANEL},
gaps AS (SELECT *, {_GAP_DAYS} AS days, days * 86400 AS gap FROM panel WHERE volume IS NOT NULL)
SELECT staff_group, count(*) AS n_obs, min(call_date) AS start_date, max(call_date) AS end_date, {_GAP_SPREAD}
FROM gaps GROUP BY staff_group"""


def future_frame_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group's prediction dates: their range, regularity and shortfall against the plan end date."""
    return panel.compute_future_diagnostics(
        inputs.load_panel(spark, data_dir), VOICE_SERIES, DEFAULT_PLAN.plan_end
    )


FUTURE_FRAME_DIAGNOSTICS_SQL = f"""
WITH {sql.PANEL}, {sql.EXTENDED},
unknown AS (FROM extended QUALIFY is_future OR count(volume) OVER (PARTITION BY staff_group, dayofweek(call_date)) = 0),
gaps AS (SELECT *, {_GAP_DAYS} AS days, days * 86400 AS gap FROM unknown)
SELECT staff_group, count(*) AS n_obs, count(*) FILTER (is_future) AS n_added, min(call_date) AS start_date,
    max(call_date) AS end_date, greatest(DATE '2025-12-31' - max(call_date), 0)::INT AS days_short, {_GAP_SPREAD}
FROM gaps GROUP BY staff_group"""


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each group's series over the planning horizon with null-volume rows."""
    history_df = inputs.load_panel(spark, data_dir)
    horizon_days = panel.get_horizon_days(
        history_df, VOICE_SERIES, DEFAULT_PLAN.plan_end
    )
    return panel.extend_to_horizon(
        history_df, VOICE_SERIES, DEFAULT_PLAN.plan_end
    ).withColumn("horizon_days", horizon_days)


FUTURE_FRAME_SQL = f"WITH {sql.PANEL}, {sql.EXTENDED} FROM extended, horizon"


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel at a single cutoff date into a training set and a two-month holdout set."""
    return panel.time_split(
        inputs.load_panel(spark, data_dir), VOICE_SERIES, DEFAULT_PLAN.holdout_months
    )


TIME_SPLIT_SQL = f"WITH {sql.PANEL}, {sql.SPLIT} FROM split"


def yoy_weekday_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekday-aligned volume lags for the previous seven years to each group's full daily history."""
    history_df = panel.daily_panel(
        read_table(spark, data_dir, "voice_daily"), VOICE_SERIES
    )
    return with_prior_years(history_df, VOICE_SERIES, DEFAULT_PLAN.as_of, years_back=7)


YOY_WEEKDAY_LAG_SQL = f"""
WITH all_years AS (
    SELECT staff_group, call_date, sum(volume) FILTER (NOT isnan(volume)) AS volume
    FROM voice_daily WHERE staff_group IS NOT NULL AND call_date IS NOT NULL GROUP BY staff_group, call_date),
{sql.lagged_cte("all_years", ["staff_group"], "call_date", 7)}
FROM lagged"""

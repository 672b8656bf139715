"""Queries that run individual steps of the forecast job, for inspecting model and report inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, dayname, dayofweek, lit, month, year

from ringplan.functions import dates
from ringplan.functions.calendar import weekday_name
from ringplan.functions.numbers import from_log_scale, to_log_scale, zero_below
from ringplan.models.features import TIME_PREDICTORS, FeatureSet, with_calendar_features
from ringplan.operators import panel
from ringplan.operators.series import fill_from_previous
from ringplan.plans.forecast_report import with_report_dimensions, compute_report_totals
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.plans.volume_forecast import ForecastExperiment
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.queries.features import feature_matrix
from ringplan.settings import DEFAULT_PLAN
from ringplan.sources.tables import read_table


def filter_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw volume records to dates between the plan's history start and as-of date, inclusive."""
    in_bounds = col(VOICE_SERIES.date).between(
        DEFAULT_PLAN.history_start, DEFAULT_PLAN.as_of
    )
    return read_table(spark, data_dir, "voice_daily").filter(in_bounds)


FILTER_DATE_BOUNDS_SQL = (
    "SELECT * FROM voice_daily WHERE call_date BETWEEN '2022-01-01' AND '2025-03-01'"
)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date of the panel."""
    return panel.date_range(inputs.load_panel(spark, data_dir), VOICE_SERIES.date)


DATE_RANGE_SQL = f"WITH {sql.PANEL} SELECT min(call_date) AS first_date, max(call_date) AS last_date FROM panel"


def horizon_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's last date, forecast horizon in days and forecast end date."""
    return panel.get_group_horizons(
        inputs.load_panel(spark, data_dir), VOICE_SERIES, DEFAULT_PLAN.plan_end
    )


HORIZON_DAYS_SQL = f"""
WITH {sql.PANEL}, {sql.EXTENDED}
SELECT *, last_date + horizon_days AS end_date
FROM (SELECT staff_group, max(call_date) AS last_date FROM panel GROUP BY staff_group), horizon"""


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add log-transformed and back-transformed volumes to the panel. The round trip clips negative values to 0."""
    log_panel = inputs.load_panel(spark, data_dir).withColumn(
        "log_volume", to_log_scale(col("volume"))
    )
    return log_panel.withColumn("restored_volume", from_log_scale(col("log_volume")))


LOG_TRANSFORM_SQL = f"""
WITH {sql.PANEL}
SELECT *, ln(1 + if(volume < 0, 0, volume)) AS log_volume, if(volume < 0, 0, volume) AS restored_volume FROM panel"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the weekday, month and year columns used to group series, rules and totals."""
    extractors = {
        "weekday_no": dayofweek,
        "weekday_name": weekday_name,
        "weekday_short": dayname,
        "month_no": month,
        "year_no": year,
    }
    return inputs.load_panel(spark, data_dir).withColumns(
        {name: extract(VOICE_SERIES.date) for name, extract in extractors.items()}
    )


CALENDAR_PARTS_SQL = f"""
WITH {sql.PANEL}
SELECT *, (dayofweek(call_date) + 1)::INT AS weekday_no, dayname(call_date) AS weekday_name,
    left(weekday_name, 3) AS weekday_short, month(call_date)::INT AS month_no, year(call_date)::INT AS year_no
FROM panel"""


def drop_columns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unscaled calendar features to the panel, dropping the ISO, zero-based and time-of-day ones by name."""
    return with_calendar_features(inputs.load_panel(spark, data_dir), VOICE_SERIES.date)


DROP_COLUMNS_MATCHING_SQL = f"""
WITH {sql.PANEL}
SELECT *, epoch(call_date)::BIGINT AS date_index_num, year(call_date)::INT AS date_year, {sql.calendar_features_sql("call_date")}
FROM panel"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the time index and year to z-scores using training set statistics."""
    return interaction_term(spark, data_dir).drop("index_x_year")


STANDARDIZE_SQL = f"WITH {sql.PANEL}, {sql.SPLIT}, {sql.STANDARDIZED} FROM standardized"


def interaction_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's standardized time index and year, and their product."""
    return feature_matrix(spark, data_dir).select(
        *VOICE_SERIES.row_key, "volume", "split_name", *TIME_PREDICTORS
    )


INTERACTION_TERM_SQL = (
    f"SELECT *, date_index_num * date_year AS index_x_year FROM ({STANDARDIZE_SQL})"
)


def feature_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's target and all predictors as passed to the models, including the staff group encoding."""
    experiment = ForecastExperiment(inputs.load_panel(spark, data_dir))
    features = FeatureSet.fit(
        experiment.train.dropna(subset=experiment.target.value), experiment.target
    )
    return features.transform(experiment.history).select(
        *VOICE_SERIES.row_key, experiment.target.value, *features.predictors
    )


def zero_below_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ensemble forecast with values below the plan's minimum set to 0, before any uplift."""
    forecast = zero_below(col("base_forecast"), DEFAULT_PLAN.min_forecast)
    return inputs.base_forecast(spark, data_dir).withColumn("forecast", forecast)


ZERO_BELOW_THRESHOLD_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT staff_group, call_date, forecast AS base_forecast, if(forecast < 5, 0, forecast) AS forecast FROM ensemble"""


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the report dimensions to the panel: the plan's geography and channel, and staff group as brand."""
    return with_report_dimensions(inputs.load_panel(spark, data_dir))


CONSTANT_COLUMNS_SQL = f"""
WITH {sql.PANEL}
SELECT 'North America' AS continent, 'United States' AS country, staff_group AS brand, 'voice' AS channel, call_date,
    volume
FROM panel"""


def actual_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and adjusted forecast by brand and day, before the report adds prior-year values."""
    return with_report_dimensions(
        compute_report_totals(
            inputs.load_panel(spark, data_dir),
            inputs.load_latest_ensemble(spark, data_dir),
        )
    )


ACTUAL_FORECAST_ROLLUP_SQL = f"WITH {sql.REPORT_TOTALS} FROM totals"


def weekday_aligned_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday-aligned comparison dates one and two years before each panel date."""
    keys_df = inputs.load_panel(spark, data_dir).select(VOICE_SERIES.row_key)
    return keys_df.withColumns(
        {
            f"aligned_{i}": dates.weekday_aligned_date(col(VOICE_SERIES.date), i)
            for i in (1, 2)
        }
    )


WEEKDAY_ALIGNED_DATE_SQL = f"""
WITH {sql.PANEL}
SELECT staff_group, call_date, {sql.aligned_date_sql("call_date", 1)} AS aligned_1,
    {sql.aligned_date_sql("call_date", 2)} AS aligned_2
FROM panel"""


def fill_from_previous_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null volumes within each group by at most one row, as is done for prior-year lookups."""
    return inputs.load_panel(spark, data_dir).withColumn(
        "filled_volume", fill_from_previous(col("volume"), VOICE_SERIES.by_date())
    )


FILL_FROM_PREVIOUS_ROW_SQL = f"""
WITH {sql.PANEL}
SELECT *, coalesce(volume, lag(volume) OVER (PARTITION BY staff_group ORDER BY call_date)) AS filled_volume
FROM panel"""


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, snapshot date and published version name of each planning run."""
    runs = (
        read_table(spark, data_dir, "model_forecasts")
        .groupBy("run_date")
        .agg(count("*").alias("n_rows"))
    )
    snapshot_date = dates.snapshot_date(col("run_date"))
    version_name = dates.version_name(lit(DEFAULT_PLAN.channel), snapshot_date)
    return runs.withColumns(
        {"snapshot_date": snapshot_date, "version_name": version_name}
    )


PERIOD_LABELS_SQL = """
SELECT run_date, count(*) AS n_rows, strftime(run_date, '%Y-%m-15')::DATE AS snapshot_date,
    strftime(run_date, 'voice_forecasts_%Y-%m-15') AS version_name
FROM model_forecasts GROUP BY run_date"""

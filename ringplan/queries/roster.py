"""Queries over the employee roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringplan.plans import roster
from ringplan.plans.forecast_report import adjust_forecast
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.settings import DEFAULT_PLAN
from ringplan.sinks.exports import export_table
from ringplan.sources.sheets import read_snapshot
from ringplan.sources.tables import ROSTER_SCHEMA, read_table
from ringplan.workspace import new_scratch_path


def roster_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full roster job, counting active front-line staff by main channel and role."""
    return roster.compute_headcount(
        read_table(spark, data_dir, "roster"), DEFAULT_PLAN.as_of
    )


ROSTER_HEADCOUNT_SQL = f"""
WITH {sql.STAFF} SELECT main_channel AS channel, job_role, count(*) AS total FROM staff GROUP BY ALL"""


def roster_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active front-line staff by site, main channel and second channel to show cross-channel coverage."""
    return roster.compute_channel_mix(
        read_table(spark, data_dir, "roster"), DEFAULT_PLAN.as_of
    )


ROSTER_CHANNEL_MIX_SQL = f"""
WITH {sql.STAFF} SELECT site_id, main_channel, second_channel, count(*) AS total FROM staff GROUP BY ALL"""


def forecast_calls_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's adjusted monthly forecast per active voice agent to identify staffing shortfalls."""
    forecast = inputs.load_latest_ensemble(spark, data_dir).withColumn(
        "forecast", adjust_forecast(col("forecast"))
    )
    return roster.compute_calls_per_agent(
        forecast, read_table(spark, data_dir, "roster"), DEFAULT_PLAN.as_of
    )


FORECAST_CALLS_PER_AGENT_SQL = f"""
WITH {sql.PREDICTIONS}, {sql.STAFF}
SELECT *, forecast / nullif(agents, 0) AS calls_per_agent
FROM (
    SELECT staff_group, date_trunc('month', call_date)::DATE AS month_start,
        coalesce(sum({sql.adjusted_forecast_sql("forecast")}), 0) AS forecast,
        (SELECT count(*) FROM staff WHERE staff.staff_group = e.staff_group AND main_channel = 'Voice') AS agents
    FROM ensemble e WHERE call_date >= '2025-03-01' GROUP BY staff_group, month_start)"""


def scan_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the roster losslessly through a CSV snapshot, reading it back with its declared schema."""
    snapshot_path = new_scratch_path(spark, "roster-snapshot")
    export_table(read_table(spark, data_dir, "roster"), snapshot_path, "csv")
    return read_snapshot(spark, snapshot_path, ROSTER_SCHEMA)


SCAN_LOOKUP_TABLE_SQL = "SELECT * FROM roster"


def filter_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the roster to active employees outside the back office."""
    return roster.filter_active_service_staff(read_table(spark, data_dir, "roster"))


FILTER_EQUALITY_SQL = "SELECT * FROM roster WHERE employment_status = 'Active' AND channel <> 'Back Office'"


def filter_regex_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude management and sales roles from the roster, keeping rows with a null role."""
    return roster.drop_excluded_roles(read_table(spark, data_dir, "roster"))


FILTER_REGEX_EXCLUDE_SQL = """
SELECT * FROM roster WHERE job_role IS NULL OR NOT regexp_matches(job_role, 'vp|manager|director|sales', 'i')"""


def split_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each roster row's channel list into main and second channel columns, keeping the original list."""
    return roster.with_channels(
        read_table(spark, data_dir, "roster").select("employee_id", "channel")
    )


SPLIT_DELIMITED_SQL = """
SELECT employee_id, channel, string_split(channel, ',')[1] AS main_channel,
    string_split(channel, ',')[2] AS second_channel
FROM roster"""


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all roster rows by main channel and role, before any headcount filters."""
    return roster.count_by_role(
        roster.with_channels(read_table(spark, data_dir, "roster"))
    )


COUNT_BY_GROUP_SQL = """
SELECT string_split(channel, ',')[1] AS channel, job_role, count(*) AS total FROM roster GROUP BY ALL"""

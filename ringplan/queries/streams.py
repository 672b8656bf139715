"""Queries that stream a warehouse table into a live table and return it once all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.queries.series import WEEKDAY_MOVING_AVERAGE_SQL
from ringplan.sources.tables import (
    QUEUE_EXPORT_SCHEMA,
    VOICE_DAILY_SCHEMA,
    read_table,
    stream_parquet,
    table_path,
)
from ringplan.streaming.queues import (
    QueueActivitySessions,
    DeliveryMonitor,
    LiveQueueTotals,
)
from ringplan.streaming.volumes import LiveForecastError, LiveWeekdayAverage
from ringplan.workspace import new_scratch_path


def _read_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "queue_export"), QUEUE_EXPORT_SCHEMA
    )


def _read_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "voice_daily"), VOICE_DAILY_SCHEMA
    )


def stream_queue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate offered calls by hierarchy and day, accepting arbitrarily late export rows."""
    totals = LiveQueueTotals(
        spark,
        new_scratch_path(spark, "live-totals"),
        read_table(spark, data_dir, "queue_list"),
    )
    return totals.catch_up(_read_export_stream(spark, data_dir))


STREAM_QUEUE_DAILY_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED}
SELECT {sql.HIERARCHY}, interaction_date, count(*) AS n_rows, sum(calls_offered_adjusted) AS calls_offered_adjusted
FROM placed WHERE continent IS NOT NULL AND interaction_date IS NOT NULL GROUP BY ALL"""


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export stream and compute late-arrival metrics by site and delivery date."""
    return DeliveryMonitor(spark, new_scratch_path(spark, "deliveries")).catch_up(
        _read_export_stream(spark, data_dir)
    )


STREAM_DELIVERY_MONITOR_SQL = f"""
WITH {sql.TYPED},
lines AS (
    SELECT DISTINCT ON (source_file, line_no) site_id, delivered_at::DATE AS delivery_date,
        delivery_date - interaction_date AS delay
    FROM typed)
SELECT site_id, delivery_date, count(*) AS n_rows, count(*) - count(delay) AS n_undated,
    count(*) FILTER (delay > 2) AS n_late, max(delay)::INT AS max_delay_days
FROM lines GROUP BY ALL"""


def stream_queue_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each queue's reporting activity to distinguish feed outages from days without calls."""
    return QueueActivitySessions(spark, new_scratch_path(spark, "spells")).catch_up(
        _read_export_stream(spark, data_dir)
    )


STREAM_QUEUE_ACTIVE_SPELLS_SQL = f"""
WITH {sql.TYPED},
gaps AS (
    SELECT site_id, queue_name, interaction_date AS day,
        day - lag(day) OVER (PARTITION BY site_id, queue_name ORDER BY day) AS gap
    FROM typed WHERE interaction_date IS NOT NULL AND queue_name IS NOT NULL),
spells AS (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY site_id, queue_name ORDER BY day) AS spell FROM gaps)
SELECT site_id, queue_name, min(day) AS first_date, max(day) AS last_date, count(*) AS n_rows
FROM spells GROUP BY site_id, queue_name, spell"""


def stream_weekday_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekday moving average as daily volumes and corrections arrive out of order."""
    return LiveWeekdayAverage(spark, new_scratch_path(spark, "live-average")).catch_up(
        _read_volume_stream(spark, data_dir)
    )


STREAM_WEEKDAY_AVERAGE_SQL = f"SELECT staff_group, call_date, volume, weekday_avg FROM ({WEEKDAY_MOVING_AVERAGE_SQL})"


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest ensemble's forecast error by group and month as actual volumes arrive."""
    errors = LiveForecastError(
        spark,
        new_scratch_path(spark, "live-error"),
        inputs.load_latest_ensemble(spark, data_dir),
    )
    return errors.catch_up(_read_volume_stream(spark, data_dir))


STREAM_FORECAST_ERROR_SQL = f"""
WITH {sql.PANEL}, {sql.PREDICTIONS}
SELECT staff_group, date_trunc('month', call_date)::DATE AS month_start, count(*) AS n_days, sum(volume) AS volume,
    sum(forecast) AS forecast, avg(abs(volume - forecast)) AS mae
FROM panel JOIN ensemble USING (staff_group, call_date) WHERE volume + forecast IS NOT NULL GROUP BY ALL"""

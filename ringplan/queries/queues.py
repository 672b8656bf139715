"""Queries over the raw queue exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringplan.operators import panel
from ringplan.operators.columns import sum_numeric
from ringplan.operators.series import Series, with_date_bounds
from ringplan.plans import queue_audits, queue_metrics
from ringplan.plans.queue_metrics import DAY, HIERARCHY_SERIES, OFFERED, conform_exports
from ringplan.plans.queue_refresh import CurrentExports, DailyOfferedCalls
from ringplan.plans.service_scorecard import build_service_scorecard
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.sources.tables import read_table
from ringplan.workspace import materialize, new_scratch_path


def conform_queue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the exports to the column mapping: rename, select, parse, zero-fill and adjust offered calls."""
    return conform_exports(
        read_table(spark, data_dir, "queue_export"),
        inputs.load_column_mapping(spark, data_dir),
    )


CONFORM_QUEUE_EXPORT_SQL = f"""
WITH {sql.TYPED}
SELECT queue, interaction_date, {sql.METRICS}, calls_offered_adjusted, 'Voice' AS channel FROM typed"""


def queue_history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queue job over all history, writing and returning gap-filled active metrics per hierarchy and day."""
    tables = inputs.load_tables(
        spark, data_dir, "queue_export", "column_mapping", "queue_list"
    )
    return queue_metrics.run_history_job(
        *tables, new_scratch_path(spark, "queue-history")
    )


QUEUE_HISTORY_METRICS_SQL = f"WITH {sql.TYPED}, {sql.PLACED}, {sql.DAILY} FROM daily"


def queue_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly calls and call-weighted abandon rate, service level and handle time to every hierarchy level."""
    exports, queue_list = inputs.load_tables(
        spark, data_dir, "queue_export", "queue_list"
    )
    return build_service_scorecard(
        exports, inputs.load_column_mapping(spark, data_dir), queue_list
    )


def _rate_sql(numerator: str, denominator: str) -> str:
    filter_clause = f"FILTER ({numerator} IS NOT NULL AND {denominator} > 0)"
    return f"sum({numerator}) {filter_clause} / sum({denominator}) {filter_clause}"


QUEUE_SERVICE_SCORECARD_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED},
dated AS (
    SELECT *, date_trunc('month', interaction_date)::DATE AS month_start, {sql.parse_number_sql("handle_seconds")} AS seconds,
        {sql.parse_number_sql("contacts_abandoned")} AS abandoned, {sql.parse_number_sql("service_level_pct")} AS served
    FROM placed WHERE continent IS NOT NULL AND interaction_date IS NOT NULL)
SELECT (4 - bit_count(grouping({sql.HIERARCHY})))::INT AS level_no, {sql.HIERARCHY}, month_start, count(*) AS n_rows,
    sum(calls_offered_adjusted) AS calls_offered_adjusted, {_rate_sql("100 * abandoned", "calls_incoming")} AS abandon_pct,
    {_rate_sql("served * calls_incoming", "calls_incoming")} AS service_level_pct,
    {_rate_sql("seconds", "calls_handled_inbound")} AS avg_handle_seconds
FROM dated GROUP BY month_start, ROLLUP ({sql.HIERARCHY})"""


def queue_yoy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily offered calls per brand and country with the matching weekday one and two years earlier."""
    exports, queue_list = inputs.load_tables(
        spark, data_dir, "queue_export", "queue_list"
    )
    return queue_metrics.build_year_over_year_report(
        exports, inputs.load_column_mapping(spark, data_dir), queue_list
    )


QUEUE_YOY_REPORT_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED}, {sql.DAILY},
brands AS (
    SELECT continent, country, brand, interaction_date, sum(calls_offered_adjusted) AS volume
    FROM daily WHERE interaction_date IS NOT NULL GROUP BY ALL),
{sql.lagged_cte("brands", ["continent", "country", "brand"], "interaction_date", 2)}
FROM lagged"""


def complete_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily offered calls per queue over the full date range, flagging gap-filled rows with is_added."""
    queue_series = Series(("queue_name",), DAY, OFFERED)
    conformed = conform_exports(
        read_table(spark, data_dir, "queue_export"), keep=queue_series.keys
    )
    daily_totals = sum_numeric(
        conformed.select(*queue_series.row_key, OFFERED), queue_series.row_key
    )
    return panel.complete_daily_grid(
        materialize(daily_totals, "queue-days"), queue_series
    )


COMPLETE_DAILY_GRID_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED}, {sql.DAILY}
SELECT queue_name, interaction_date, coalesce(sum(t.calls_offered_adjusted), 0) AS calls_offered_adjusted,
    count(t.calls_offered_adjusted) = 0 AS is_added
FROM (FROM typed UNION ALL BY NAME FROM (SELECT DISTINCT queue_name FROM typed), span) t
GROUP BY queue_name, interaction_date"""


def group_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each hierarchy's first and last reported dates to its daily rows, to distinguish its range from padding."""
    exports, queue_list = inputs.load_tables(
        spark, data_dir, "queue_export", "queue_list"
    )
    daily_counts = queue_metrics.aggregate_by_hierarchy(
        conform_exports(exports).select("queue", DAY), queue_list
    )
    return with_date_bounds(daily_counts, HIERARCHY_SERIES)


GROUP_DATE_BOUNDS_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED}
SELECT {sql.HIERARCHY}, interaction_date, count(*) AS n_rows,
    min(interaction_date) OVER w AS first_date, max(interaction_date) OVER w AS last_date
FROM placed GROUP BY {sql.HIERARCHY}, interaction_date
WINDOW w AS (PARTITION BY {sql.HIERARCHY})"""


def metric_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values the queue job zero-fills, per site and metric, and quarantine the unparseable ones."""
    exports = read_table(spark, data_dir, "queue_export")
    mapping = inputs.load_column_mapping(spark, data_dir)
    return queue_audits.audit_metric_cells(
        exports, mapping, new_scratch_path(spark, "junk-cells")
    )


METRIC_PARSE_AUDIT_SQL = f"""
WITH cells AS (
    SELECT site_id, new_name AS metric, trim(replace(coalesce(cell, ''), '%', ''), ' ') = '' AS is_blank,
        {sql.parse_number_sql("cell")} AS number
    FROM queue_export UNPIVOT INCLUDE NULLS (cell FOR original_name IN (
        contacts_incoming, contacts_handled, contacts_abandoned, contacts_abandoned_30s, service_level_pct,
        handle_seconds, occupancy_pct))
    JOIN column_mapping USING (original_name)
    WHERE active = 'Yes')
SELECT site_id, metric, count(*) AS n_cells, count(*) FILTER (is_blank) AS n_blank, count(number) AS n_parsed,
    n_cells - n_blank - n_parsed AS n_junk, count(*) FILTER (number < 0) AS n_negative
FROM cells GROUP BY site_id, metric"""


def unmapped_queue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the queues excluded from the daily table, with the reason and the number of calls lost."""
    return queue_audits.find_unmapped_queues(
        *inputs.load_tables(spark, data_dir, "queue_export", "queue_list")
    )


UNMAPPED_QUEUE_REPORT_SQL = f"""
WITH {sql.TYPED}
SELECT queue_name,
    CASE WHEN EXISTS (FROM queue_list l WHERE l.queue IS NOT DISTINCT FROM queue_name AND channel = 'Voice')
            THEN 'no_continent'
        WHEN EXISTS (FROM queue_list l WHERE l.queue IS NOT DISTINCT FROM queue_name) THEN 'other_channel'
        ELSE 'unlisted' END AS reason,
    count(*) AS n_rows, sum(calls_offered_adjusted) AS lost_calls,
    min(interaction_date) AS first_date, max(interaction_date) AS last_date
FROM typed
WHERE NOT EXISTS (
    FROM queue_list l WHERE l.queue IS NOT DISTINCT FROM queue_name AND channel = 'Voice' AND continent IS NOT NULL)
GROUP BY queue_name"""


def queue_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the queues with multiple voice listings and the calls overcounted by the resulting join fan-out."""
    return queue_audits.find_listing_conflicts(
        *inputs.load_tables(spark, data_dir, "queue_export", "queue_list")
    )


QUEUE_LIST_CONFLICTS_SQL = f"""
WITH {sql.TYPED},
conflicts AS (
    SELECT queue, count(*) AS n_listings, count(DISTINCT [{sql.HIERARCHY}]) AS n_hierarchies
    FROM queue_list WHERE channel = 'Voice' GROUP BY queue HAVING count(*) > 1)
SELECT c.*, count(calls_offered_adjusted) AS n_export_rows,
    coalesce(sum(calls_offered_adjusted), 0) * (n_listings - 1) AS surplus_calls
FROM conflicts c LEFT JOIN typed ON c.queue IS NOT DISTINCT FROM queue_name
GROUP BY c.queue, n_listings, n_hierarchies"""


def queue_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports delivered before 2024, upsert the rest, and return the latest row per site, queue and day."""
    exports = read_table(spark, data_dir, "queue_export")
    before_2024 = col("delivered_at") < lit(date(2024, 1, 1))
    current_exports = CurrentExports(spark, new_scratch_path(spark, "current-exports"))
    current_exports.merge("before-2024", exports.filter(before_2024))
    current_exports.merge("since-2024", exports.filter(~before_2024))
    return current_exports.read().drop("delivered_at")


QUEUE_EXPORT_UPSERT_SQL = f"""
WITH {sql.TYPED}
SELECT site_id, queue_name, interaction_date, source_file, line_no, calls_offered_adjusted
FROM typed WHERE interaction_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, queue_name, interaction_date
    ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1"""


def queue_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table incrementally from exports delivered before 2025, in January 2025 and after that."""
    exports, queue_list = inputs.load_tables(
        spark, data_dir, "queue_export", "queue_list"
    )
    before_january, before_february = (
        col("delivered_at") < lit(date(2025, month, 1)) for month in (1, 2)
    )
    daily_table = DailyOfferedCalls(spark, new_scratch_path(spark, "daily-calls"))
    daily_table.refresh("before-2025", exports.filter(before_january), queue_list)
    daily_table.refresh(
        "2025-01", exports.filter(~before_january & before_february), queue_list
    )
    daily_table.refresh("since-2025-02", exports.filter(~before_february), queue_list)
    return daily_table.publish()


QUEUE_DAILY_INCREMENTAL_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED}, {sql.DAILY}
SELECT interaction_date, {sql.HIERARCHY}, channel, calls_offered_adjusted FROM daily"""


def approx_queue_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each queue's typical and peak daily load quantiles, for capacity planning and outlier thresholds."""
    return queue_audits.estimate_load_quantiles(
        read_table(spark, data_dir, "queue_export")
    )


def approx_active_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of reporting queues per country and month."""
    return queue_audits.active_queues(
        *inputs.load_tables(spark, data_dir, "queue_export", "queue_list")
    )

"""Individual steps of the queue job, for tracing a value in the daily table back to the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from ringplan.functions import dates
from ringplan.functions.numbers import metric_text, parse_metric
from ringplan.operators import columns
from ringplan.operators.joins import join_lookup
from ringplan.plans import queue_metrics
from ringplan.plans.queue_metrics import (
    DAY,
    HIERARCHY,
    HIERARCHY_SERIES,
    OFFERED,
    REPORT_COLUMNS,
    conform_exports,
)
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.sinks import exports
from ringplan.sources.tables import read_table
from ringplan.workspace import new_scratch_path


def _metrics_sql(template: str) -> str:
    """Build a SQL select list by substituting each active metric's raw column for {cell} in the template."""
    return ", ".join(
        f"{template.replace('{cell}', source_col)} AS {alias}"
        for source_col, alias in sql.METRIC_NAMES.items()
    )


def _load_offered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_exports(read_table(spark, data_dir, "queue_export")).select(
        "queue", "channel", DAY, OFFERED
    )


def _load_offered_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_metrics.aggregate_by_hierarchy(
        _load_offered_calls(spark, data_dir), read_table(spark, data_dir, "queue_list")
    )


_OFFERED_TOTALS = f"""
WITH {sql.TYPED}, {sql.PLACED}
SELECT {sql.HIERARCHY}, interaction_date, sum(calls_offered_adjusted) AS calls_offered_adjusted, count(*) AS n_rows
FROM placed GROUP BY ALL"""


def rename_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename export columns using the column mapping, leaving unmapped columns unchanged."""
    return inputs.load_column_mapping(spark, data_dir).rename(
        read_table(spark, data_dir, "queue_export")
    )


RENAME_BY_MAPPING_SQL = f"""
SELECT queue_name AS queue, start_interval AS startinterval, end_interval AS endinterval, {_metrics_sql("{cell}")},
    occupancy_pct AS occupancy, remarks AS export_remarks, site_id, source_file, line_no, delivered_at
FROM queue_export"""


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's interval string and delivery timestamp with the UTC dates derived from them."""
    df = read_table(spark, data_dir, "queue_export")
    date_aliases = {"start_interval": DAY, "delivered_at": "delivery_date"}
    date_cols = (
        dates.coerce_date(col(source_col), df.schema[source_col].dataType).alias(alias)
        for source_col, alias in date_aliases.items()
    )
    return df.select("source_file", "line_no", *date_aliases, *date_cols)


COERCE_DATE_SQL = f"""
WITH {sql.TYPED}
SELECT source_file, line_no, start_interval, delivered_at, interaction_date, delivered_at::DATE AS delivery_date
FROM typed"""


def select_active_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns marked active in the column mapping, in mapping order, leaving metrics as strings."""
    mapping = inputs.load_column_mapping(spark, data_dir)
    return mapping.select_active(
        queue_metrics.rename_and_add_date(
            read_table(spark, data_dir, "queue_export"), mapping
        )
    )


def select_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the active columns with queue and date first, leaving metrics as strings."""
    return queue_metrics.select_mapped_columns(
        read_table(spark, data_dir, "queue_export"),
        inputs.load_column_mapping(spark, data_dir),
    )


SELECT_REORDER_SQL = f"WITH {sql.TYPED} SELECT queue, interaction_date, {_metrics_sql('{cell}')} FROM typed"
SELECT_ACTIVE_COLUMNS_SQL = f"""
SELECT calls_incoming, * EXCLUDE (calls_incoming, interaction_date), interaction_date FROM ({SELECT_REORDER_SQL})"""


def map_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip percent signs and surrounding spaces from every active string column except queue."""
    return columns.map_columns(
        select_reorder(spark, data_dir), StringType, metric_text, exclude=["queue"]
    )


MAP_COLUMNS_BY_TYPE_SQL = f"""
WITH {sql.TYPED} SELECT queue, interaction_date, {_metrics_sql("trim(replace({cell}, '%', ''), ' ')")} FROM typed"""


def parse_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the active metrics as numbers, returning null for blank and unparseable values."""
    return columns.map_columns(
        select_reorder(spark, data_dir), StringType, parse_metric, exclude=["queue"]
    )


PARSE_NUMERIC_TEXT_SQL = f"WITH {sql.TYPED} SELECT queue, interaction_date, {_metrics_sql(sql.parse_number_sql('{cell}'))} FROM typed"


def fill_numeric_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the active metrics as numbers, filling blank and unparseable values with 0."""
    return columns.fill_numeric_zero(parse_numeric_text(spark, data_dir))


FILL_NUMERIC_ZERO_SQL = (
    f"WITH {sql.TYPED} SELECT queue, interaction_date, {sql.METRICS} FROM typed"
)


def adjusted_offered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's adjusted offered calls with its three input counts, source file and line number."""
    return conform_exports(
        read_table(spark, data_dir, "queue_export"), keep=["source_file", "line_no"]
    ).drop("channel")


ADJUSTED_OFFERED_CALLS_SQL = f"""
WITH {sql.TYPED}
SELECT queue, interaction_date, calls_incoming, calls_abandoned_30s, calls_handled_inbound, source_file, line_no,
    calls_offered_adjusted
FROM typed"""


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated voice queue listings with string join keys and an occurrence count."""
    return queue_metrics.get_voice_listings(read_table(spark, data_dir, "queue_list"))


NORMALIZE_KEYS_SQL = f"""
SELECT queue::VARCHAR AS queue, {sql.HIERARCHY}, count(*) AS n_listings
FROM queue_list WHERE channel = 'Voice' GROUP BY ALL"""


def enrich_with_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join offered calls to the queue list, giving one row per match. Unmatched rows get a null hierarchy."""
    join_keys = ["queue", "channel"]
    listings = queue_metrics.cast_queue_to_string(
        read_table(spark, data_dir, "queue_list")
    ).select(*join_keys, *HIERARCHY)
    return join_lookup(
        _load_offered_calls(spark, data_dir),
        listings,
        join_keys,
        spread_by=[DAY, OFFERED],
    )


ENRICH_WITH_DIMENSION_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED}
SELECT queue, 'Voice' AS channel, interaction_date, calls_offered_adjusted, {sql.HIERARCHY} FROM placed"""


def sum_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every active metric by hierarchy and date, without filling date gaps or dropping unmapped rows."""
    conformed = conform_exports(
        read_table(spark, data_dir, "queue_export"),
        inputs.load_column_mapping(spark, data_dir),
    )
    return queue_metrics.aggregate_by_hierarchy(
        conformed, read_table(spark, data_dir, "queue_list")
    )


SUM_ALL_NUMERIC_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED}
SELECT {sql.HIERARCHY}, interaction_date, {_metrics_sql(f"coalesce(sum({sql.parse_number_sql('{cell}')}), 0)")},
    sum(calls_offered_adjusted) AS calls_offered_adjusted, count(*) AS n_rows
FROM placed GROUP BY ALL"""


def distinct_key_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hierarchy keys of the export rows, including the all-null key for unmapped rows."""
    return _load_offered_totals(spark, data_dir).select(*HIERARCHY).distinct()


DISTINCT_KEY_TUPLES_SQL = (
    f"WITH {sql.TYPED}, {sql.PLACED} SELECT DISTINCT {sql.HIERARCHY} FROM placed"
)


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily hierarchy totals to rows with a non-null continent, as the reports do."""
    return queue_metrics.filter_mapped_rows(_load_offered_totals(spark, data_dir))


FILTER_NULLS_SQL = f"{_OFFERED_TOTALS} HAVING continent IS NOT NULL"


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily totals by hierarchy, then date, with nulls last."""
    return columns.sort_nulls_last(
        _load_offered_totals(spark, data_dir), HIERARCHY_SERIES.row_key
    )


SORT_MULTI_KEY_SQL = f"{_OFFERED_TOTALS} ORDER BY ALL NULLS LAST"


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full gap-filled history of daily offered calls to CSV and read it back."""
    daily_metrics = queue_metrics.build_daily_metrics(
        _load_offered_calls(spark, data_dir), read_table(spark, data_dir, "queue_list")
    )
    return exports.store_table(
        daily_metrics.select(*REPORT_COLUMNS),
        new_scratch_path(spark, "daily-csv"),
        "csv",
    )


EXPORT_TABLE_SQL = f"""
WITH {sql.TYPED}, {sql.PLACED}, {sql.DAILY}
SELECT interaction_date, {sql.HIERARCHY}, channel, calls_offered_adjusted FROM daily"""

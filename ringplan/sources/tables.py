"""Schemas and readers for the warehouse, a folder with one Parquet file or dataset per input table."""

import re

from pyspark.sql import DataFrame, SparkSession

from ringplan.filesystem import Location

QUEUE_EXPORT_SCHEMA = (
    "queue_name string, start_interval string, end_interval string, contacts_incoming string, "
    "contacts_handled string, contacts_abandoned string, contacts_abandoned_30s string, service_level_pct string, "
    "handle_seconds string, occupancy_pct string, remarks string, site_id bigint, source_file string, line_no int, "
    "delivered_at timestamp_ntz"
)
VOICE_DAILY_SCHEMA = "staff_group string, call_date date, volume double"
COLUMN_MAPPING_SCHEMA = (
    "original_name string, new_name string, active string, sheet_row int"
)
QUEUE_LIST_SCHEMA = "queue string, channel string, continent string, country string, brand string, category string, notes string"
UPLIFT_RULES_SCHEMA = "rule_id bigint, layer_no int, priority int, start_date date, end_date date, weekday_no int, factor double"
HOLIDAY_FACTORS_SCHEMA = "continent string, country string, holiday_date date, holiday_name string, factor double"
ROSTER_SCHEMA = (
    "employee_id bigint, full_name string, site_id bigint, staff_group string, employment_status string, "
    "channel string, start_date date, job_role string, notes string"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its stored schema, so that missing columns are detected instead of read as null."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet folder or single file as a stream that picks up files as they arrive."""
    if Location(spark, path).is_file():
        # The streaming file source accepts only directories and globs, so rewrite the file name as a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(path)
    )

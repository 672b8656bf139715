"""Queries that read CSV exports and workbooks from the drop folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ringplan.operators.columns import rename_all, with_unique_column_names
from ringplan.plans import queue_audits, queue_metrics
from ringplan.plans.queue_metrics import DAY, OFFERED
from ringplan.plans.voice_volumes import WORKBOOK_HEADERS, VolumeTable, read_workbooks
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.sinks.exports import export_table
from ringplan.sources.folders import read_folder
from ringplan.sources.tables import read_table
from ringplan.sources.typed_folders import TypedFolder
from ringplan.streaming.export_ingest import ExportIngest
from ringplan.workspace import new_scratch_path

EXPORT_HEADERS = (
    "queue_name",
    "start_interval",
    "end_interval",
    "contacts_incoming",
    "contacts_handled",
    "contacts_abandoned",
    "contacts_abandoned_30s",
    "service_level_pct",
    "handle_seconds",
    "occupancy_pct",
    "callbacks_requested",
    "remarks",
)

_CELLS = ", ".join(
    f"nullif(nullif(trim(cells[list_position(headers, '{name}')], ' '), ''), 'NA') AS {name}"
    for name in EXPORT_HEADERS
)
_SCANNED = rf"""
texts AS (
    SELECT file_path AS source_file,
        regexp_extract_all(ltrim(decode(file_bytes), chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records,
        [',', ';', chr(9), '|'] AS candidates,
        [len(string_split(records[1], d)) FOR d IN candidates] AS counts,
        candidates[list_position(counts, list_max(counts))] AS sep
    FROM export_files
    WHERE regexp_full_match(file_path, '[^./][^/]*\.csv')),
records AS (
    SELECT source_file, record_no,
        [if(c LIKE '"%', replace(c[2:-2], '""', '"'), c)
         FOR c IN regexp_extract_all(record || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)[' || sep || ']', 1)] AS cells
    FROM (SELECT source_file, sep, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM texts)),
files AS (
    SELECT source_file, coalesce(cells, []) AS headers, greatest(len(records) - 1, 0) AS n_rows
    FROM texts LEFT JOIN (FROM records WHERE record_no = 1) USING (source_file)),
scanned AS (SELECT source_file, {_CELLS} FROM records JOIN files USING (source_file) WHERE record_no > 1)"""


def _select_known_headers(table: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Select source_file and `headers`, using null for missing columns. Unlike Spark, match names case-sensitively."""
    columns = ["source_file", *headers]
    aliases = {name: f"column_{i}" for i, name in enumerate(table.columns)}
    null_col = lit(None).cast("string")
    return (
        rename_all(table, aliases.get)
        .select(*(aliases.get(name, null_col) for name in columns))
        .toDF(*columns)
    )


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports with varying schemas and dialects into one DataFrame of the known headers and source_file."""
    exports_df = read_folder(
        spark, inputs.restore_drop_folder(spark, data_dir, "export_files").path, "csv"
    )
    return _select_known_headers(exports_df, EXPORT_HEADERS)


SCAN_CSV_FOLDER_SQL = f"WITH {_SCANNED} FROM scanned"


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each CSV file."""
    exports_df = queue_metrics.rename_and_add_date(
        scan_csv_folder(spark, data_dir), queue_metrics.STANDARD_MAPPING
    )
    return exports_df.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
    )


SOURCE_FILE_LINEAGE_SQL = f"""
WITH {_SCANNED}, {sql.typed_cte("scanned")}
SELECT source_file, count(*) AS n_rows, min(interaction_date) AS first_date, max(interaction_date) AS last_date
FROM typed GROUP BY ALL"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ingested export rows with those still in the drop folder by column name. Missing columns are null."""
    ingested_df = read_table(spark, data_dir, "queue_export")
    return ingested_df.unionByName(
        scan_csv_folder(spark, data_dir), allowMissingColumns=True
    )


UNION_BY_NAME_SQL = f"WITH {_SCANNED} FROM queue_export UNION ALL BY NAME FROM scanned"


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV header against the column mapping to detect schema drift that would zero out a metric."""
    folder = inputs.restore_drop_folder(spark, data_dir, "export_files")
    return queue_audits.audit_headers(
        spark, folder.path, inputs.load_column_mapping(spark, data_dir)
    )


EXPORT_HEADER_AUDIT_SQL = f"""
WITH {_SCANNED},
sheet AS (
    SELECT list(original_name) AS listed,
        list(original_name) FILTER (active = 'Yes' AND original_name NOT IN ('interaction_date', 'source_file')) AS used
    FROM column_mapping)
SELECT source_file, len(headers)::INT AS n_columns, n_rows,
    coalesce(array_to_string(list_sort([n FOR n IN used IF n NOT IN headers]), ','), '') AS missing_active,
    coalesce(array_to_string(list_sort(list_distinct([n FOR n IN headers IF n NOT IN listed])), ','), '')
        AS unmapped_headers
FROM files, sheet"""


def infer_export_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the CSV exports as one typed table, and compare each file's inferred types with the other files'."""
    typed_folder = TypedFolder(
        spark, inputs.restore_drop_folder(spark, data_dir, "export_files").path
    )
    export_table(
        with_unique_column_names(typed_folder.rows()),
        output or new_scratch_path(spark, "typed-exports"),
    )
    return typed_folder.file_types()


def _infer_type_sql(threshold: str) -> str:
    cases = (
        f"WHEN avg(is_{name}::INT) {threshold} THEN '{name}'"
        for name in ("boolean", "double", "date", "timestamp")
    )
    return f"CASE WHEN count(cell) = 0 THEN NULL {' '.join(cases)} ELSE 'string' END"


_FITS = rf"""{_SCANNED},
headers AS (SELECT source_file, headers, unnest(list_distinct(headers)) AS column_name FROM files),
fits AS (
    SELECT source_file, column_name,
        nullif(nullif(trim(cells[list_position(headers, column_name)], ' '), ''), 'NA') AS cell,
        lower(cell) IN ('true', 'false') AS is_boolean,
        regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND NOT regexp_matches(cell, '^[+-]?0\d')
            AS is_double,
        ({sql.utc_timestamp_sql("cell")}) IS NOT NULL AS is_timestamp, is_timestamp AND length(cell) = 10 AS is_date
    FROM records JOIN headers USING (source_file) WHERE record_no > 1 AND cell IS NOT NULL)"""

INFER_EXPORT_SCHEMA_SQL = f"""
WITH {_FITS},
per_file AS (
    SELECT source_file, column_name, count(cell) AS n_values, {_infer_type_sql("= 1")} AS file_type
    FROM headers LEFT JOIN fits USING (source_file, column_name) GROUP BY ALL),
per_folder AS (SELECT column_name, {_infer_type_sql("= 1")} AS folder_type FROM fits GROUP BY ALL),
votes AS (SELECT column_name, file_type, count(*) AS n_files FROM per_file WHERE n_values > 0 GROUP BY ALL),
usual AS (
    SELECT DISTINCT ON (column_name) column_name, file_type AS usual_type FROM votes
    ORDER BY n_files DESC, list_position(['boolean', 'double', 'date', 'timestamp', 'string'], file_type))
SELECT *, coalesce(file_type <> usual_type, false) AS disagrees
FROM per_file LEFT JOIN per_folder USING (column_name) LEFT JOIN usual USING (column_name)"""


def export_type_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in each CSV export that prevent a column from being inferred as its majority type."""
    return TypedFolder(
        spark, inputs.restore_drop_folder(spark, data_dir, "export_files").path
    ).misfits()


EXPORT_TYPE_MISFITS_SQL = f"""
WITH {_FITS}
SELECT source_file, column_name, main_type, cell, count(*) AS n_cells
FROM fits JOIN (SELECT column_name, {_infer_type_sql("> 0.5")} AS main_type FROM fits GROUP BY ALL) USING (column_name)
WHERE NOT CASE main_type
    WHEN 'boolean' THEN is_boolean WHEN 'double' THEN is_double WHEN 'date' THEN is_date
    WHEN 'timestamp' THEN is_timestamp END
GROUP BY ALL"""


def queue_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queue job end to end: read the CSV exports and write the gap-filled table of offered calls."""
    folder = inputs.restore_drop_folder(spark, data_dir, "export_files")
    lookup_tables = inputs.load_tables(spark, data_dir, "column_mapping", "queue_list")
    return queue_metrics.run_folder_job(
        spark, folder.path, *lookup_tables, new_scratch_path(spark, "queue-daily")
    )


QUEUE_DAILY_METRICS_SQL = f"""
WITH {_SCANNED}, {sql.typed_cte("scanned")}, {sql.PLACED}, {sql.DAILY}
SELECT interaction_date, {sql.HIERARCHY}, channel, calls_offered_adjusted FROM daily"""


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on the drop folder and return row counts and offered calls per file and day."""
    folder = inputs.restore_drop_folder(spark, data_dir, "export_files")
    ingest = ExportIngest(
        spark,
        folder.path,
        inputs.load_column_mapping(spark, data_dir),
        new_scratch_path(spark, "ingest"),
    )
    ingested_df = ingest.catch_up()
    return ingested_df.groupBy("source_file", DAY).agg(
        count("*").alias("n_rows"), F.sum(OFFERED).alias(OFFERED)
    )


STREAM_EXPORT_INGEST_SQL = f"""
WITH {_SCANNED}, {sql.typed_cte("scanned")}
SELECT source_file, interaction_date, count(*) AS n_rows, sum(calls_offered_adjusted) AS calls_offered_adjusted
FROM typed GROUP BY ALL"""


def scan_xlsx_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every workbook as typed daily volumes, with source file and row number."""
    folder = inputs.restore_drop_folder(spark, data_dir, "workbook_files")
    return read_workbooks(
        folder,
        folder.files(spark, "xlsx"),
        new_scratch_path(spark, "unreadable-workbooks"),
    )


def infer_workbook_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the workbooks as one typed table and return each file's inferred types, detecting dates by cell format."""
    typed_folder = TypedFolder(
        spark,
        inputs.restore_drop_folder(spark, data_dir, "workbook_files").path,
        "xlsx",
    )
    export_table(
        with_unique_column_names(typed_folder.rows()),
        output or new_scratch_path(spark, "typed-workbooks"),
    )
    return typed_folder.file_types()


def rename_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read workbook cells as strings with warehouse column names: lowercased, with date renamed to call_date."""
    cells_df = read_folder(
        spark,
        inputs.restore_drop_folder(spark, data_dir, "workbook_files").path,
        "xlsx",
    )
    return rename_all(
        _select_known_headers(cells_df, WORKBOOK_HEADERS), str.lower
    ).withColumnRenamed("date", "call_date")


def voice_workbook_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the site workbooks into the daily volumes, keeping the latest value for each staff group and day."""
    folder = inputs.restore_drop_folder(spark, data_dir, "workbook_files")
    # Restoring the files resets their modification times, so take the original timestamps from the archive table.
    mtimes_df = read_table(spark, data_dir, "workbook_files").select(
        col("file_path").alias("source_file"), "modified_at"
    )
    files_df = (
        folder.files(spark, "xlsx").drop("modified_at").join(mtimes_df, "source_file")
    )
    volume_table = VolumeTable(spark, new_scratch_path(spark, "volumes"))
    volume_table.load_base(read_table(spark, data_dir, "voice_daily"))
    volume_table.merge_workbooks("workbooks", folder, files_df)
    return volume_table.read()

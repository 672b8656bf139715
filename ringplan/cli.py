"""Command-line interface for the jobs. Run `python -m ringplan --help` to list the commands."""

import argparse
import csv
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringplan.models.learners import LEARNERS, Learner, parse_learner
from ringplan.operators.columns import with_unique_column_names
from ringplan.operators.mapping import ColumnMapping
from ringplan.plans import roster as staffing
from ringplan.plans.forecast_review import compute_latest_ensemble
from ringplan.plans.hierarchy_forecast import run_hierarchy_job
from ringplan.plans.queue_metrics import run_folder_job, run_history_job
from ringplan.plans.queue_refresh import CurrentExports, DailyOfferedCalls
from ringplan.plans.track_record import TrackRecordTables
from ringplan.plans.voice_volumes import VolumeTable, read_volumes, build_voice_panel
from ringplan.plans.volume_forecast import TREE_MODELS, run_forecast_job
from ringplan.queries.catalog import QUERIES
from ringplan.session import get_session
from ringplan.settings import DEFAULT_PLAN, PlanSettings
from ringplan.sinks.exports import export_table
from ringplan.sources.drop_folder import DropFolder
from ringplan.sources.sheets import read_sheet
from ringplan.sources.tables import (
    COLUMN_MAPPING_SCHEMA,
    HOLIDAY_FACTORS_SCHEMA,
    QUEUE_LIST_SCHEMA,
    ROSTER_SCHEMA,
    UPLIFT_RULES_SCHEMA,
    stream_parquet,
)
from ringplan.sources.typed_folders import TypedFolder
from ringplan.streaming.export_ingest import ExportIngest
from ringplan.streaming.queues import (
    QueueActivitySessions,
    DeliveryMonitor,
    LiveQueueTotals,
)
from ringplan.streaming.runner import LiveTable
from ringplan.streaming.volumes import LiveForecastError, LiveWeekdayAverage
from ringplan.workspace import scratch_scope

# argparse options, keyed by command parameter name. Parameters without a default become required options.
_OPTIONS = {
    "folder": {"help": "the drop folder"},
    "exports": {"help": "landed export rows, as Parquet"},
    "mapping": {"help": "the column mapping sheet, as Parquet, .csv or table:NAME"},
    "queues": {"help": "the queue list, as Parquet, .csv or table:NAME"},
    "roster": {"help": "the roster, as Parquet, .csv or table:NAME"},
    "volumes": {
        "help": "calls per staff group and day, as Parquet, .csv or one .xlsx workbook"
    },
    "table": {"help": "the folder of the table that the job maintains"},
    "batch": {"help": "a name for this batch; a batch of a known name is skipped"},
    "output": {"help": "where to write the result"},
    "file_type": {
        "help": "which of the folder's files to read",
        "choices": ["csv", "xlsx"],
    },
    "file_format": {"choices": ["parquet", "csv"]},
    "as_of": {"help": "the day of the run, yyyy-mm-dd", "type": date.fromisoformat},
    "plan_end": {
        "help": "the last day to forecast; by default the end of the as-of year",
        "type": date.fromisoformat,
    },
    "rules": {
        "help": "the cycle's uplift rules, as Parquet or .csv; they replace the standing uplifts"
    },
    "holidays": {"help": "the holiday factors, as Parquet or .csv"},
    "models": {
        "help": f"the members to average, of {', '.join(LEARNERS)}; settings follow as in random_forest:n_trees=500",
        "nargs": "+",
        "type": parse_learner,
    },
    "poll_seconds": {
        "help": "keep watching, looking this often; by default stop when caught up",
        "type": float,
    },
    "source": {"help": "the folder in which Parquet files of new rows appear"},
    "predictions": {"help": "other tools' predictions, as Parquet"},
    "lead_days": {
        "help": "count only forecasts made at least this many days ahead",
        "type": int,
    },
    "every": {
        "help": "keep running at an interval such as '5 minutes'; by default stop when caught up"
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "NAME",
    },
    "data": {"help": "the warehouse folder"},
}


def _read_lookup_sheets(
    spark: SparkSession, mapping: str, queues: str
) -> tuple[DataFrame, DataFrame]:
    return read_sheet(spark, mapping, COLUMN_MAPPING_SCHEMA), read_sheet(
        spark, queues, QUEUE_LIST_SCHEMA
    )


def _plan(as_of: date, plan_end: date | None) -> PlanSettings:
    plan_period = {
        "plan_start": date(as_of.year, 1, 1),
        "plan_end": plan_end or date(as_of.year, 12, 31),
    }
    return replace(DEFAULT_PLAN, as_of=as_of, **plan_period)


def _write_result(result: DataFrame, output: str | None, file_format: str) -> None:
    if output:
        export_table(result, output, file_format)
    else:
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())


def _run_stream(
    spark: SparkSession, table: LiveTable, source: str, every: str | None
) -> None:
    table.start(
        stream_parquet(spark, source, table.source_schema), every
    ).awaitTermination()


def type_folder(
    spark: SparkSession, folder: str, output: str, file_type: str = "csv"
) -> None:
    """Infer a drop folder's schema and write the typed rows, per-file column types and type mismatches."""
    typed_folder = TypedFolder(spark, folder, file_type)
    tables = {
        "rows": with_unique_column_names(typed_folder.rows()),
        "types": typed_folder.file_types(),
        "misfits": typed_folder.misfits(),
    }
    for name, table in tables.items():
        export_table(table, f"{output}/{name}")


def queue_metrics(
    spark: SparkSession,
    folder: str,
    mapping: str,
    queues: str,
    output: str,
    file_format: str = "parquet",
) -> None:
    """Build the gap-filled offered calls table from a folder of CSV exports."""
    run_folder_job(
        spark, folder, *_read_lookup_sheets(spark, mapping, queues), output, file_format
    )


def queue_history(
    spark: SparkSession, exports: str, mapping: str, queues: str, output: str
) -> None:
    """Build the gap-filled table of all active metrics from landed export rows."""
    run_history_job(
        spark.read.parquet(exports),
        *_read_lookup_sheets(spark, mapping, queues),
        output,
    )


def refresh_daily(
    spark: SparkSession, exports: str, queues: str, table: str, batch: str
) -> None:
    """Incrementally load new exports into the offered calls table and publish it."""
    daily_calls = DailyOfferedCalls(spark, table)
    daily_calls.refresh(
        batch, spark.read.parquet(exports), read_sheet(spark, queues, QUEUE_LIST_SCHEMA)
    )
    daily_calls.publish()


def upsert_exports(spark: SparkSession, exports: str, table: str, batch: str) -> None:
    """Upsert export rows into the current-state table, keyed by site, queue and day."""
    CurrentExports(spark, table).merge(batch, spark.read.parquet(exports))


def ingest_exports(
    spark: SparkSession,
    folder: str,
    mapping: str,
    table: str,
    poll_seconds: float | None = None,
) -> None:
    """Parse new CSV exports from a drop folder and append the typed rows to a table."""
    mapping_df = read_sheet(spark, mapping, COLUMN_MAPPING_SCHEMA)
    ingest = ExportIngest(spark, folder, ColumnMapping.from_sheet(mapping_df), table)
    if poll_seconds:
        ingest.watch(poll_seconds)
    else:
        ingest.catch_up()


def merge_workbooks(
    spark: SparkSession, volumes: str, folder: str, table: str, batch: str
) -> None:
    """Merge a folder of workbooks into the daily volumes table, seeding it from --volumes on the first run."""
    volume_table = VolumeTable(spark, table)
    drop_folder = DropFolder(spark, folder)
    volume_table.load_base(read_volumes(spark, volumes))
    volume_table.merge_workbooks(batch, drop_folder, drop_folder.files(spark, "xlsx"))


def forecast(
    spark: SparkSession,
    volumes: str,
    output: str,
    as_of: date,
    plan_end: date | None = None,
    models: Sequence[Learner] = TREE_MODELS,
    rules: str | None = None,
    holidays: str | None = None,
) -> None:
    """Forecast every staff group, publish the monthly version and show the holdout accuracy."""
    sheet_specs = ((rules, UPLIFT_RULES_SCHEMA), (holidays, HOLIDAY_FACTORS_SCHEMA))
    sheets = (
        read_sheet(spark, path, schema) if path else None
        for path, schema in sheet_specs
    )
    run = run_forecast_job(
        read_volumes(spark, volumes), output, _plan(as_of, plan_end), models, *sheets
    )
    run.accuracy.orderBy("model_id").show()


def hierarchy_forecast(
    spark: SparkSession,
    exports: str,
    mapping: str,
    queues: str,
    output: str,
    as_of: date,
    plan_end: date | None = None,
) -> None:
    """Forecast offered calls per hierarchy directly from landed export rows."""
    run_hierarchy_job(
        spark.read.parquet(exports),
        *_read_lookup_sheets(spark, mapping, queues),
        output,
        _plan(as_of, plan_end),
    )


def track_record(
    spark: SparkSession,
    volumes: str,
    predictions: str,
    table: str,
    output: str | None = None,
    lead_days: int = 1,
) -> None:
    """Store actuals and forecasts as catalog tables, and compare daily actuals with the latest prior forecast."""
    history = TrackRecordTables()
    history.store(
        build_voice_panel(read_volumes(spark, volumes)),
        spark.read.parquet(predictions),
        table,
    )
    _write_result(history.read(spark, lead_days), output, "parquet")


def look_back(
    spark: SparkSession, table: str, output: str | None = None, lead_days: int = 1
) -> None:
    """Set each day beside the last forecast made before it, from the tables that track-record has stored."""
    history = TrackRecordTables()
    history.attach(spark, table)
    _write_result(history.read(spark, lead_days), output, "parquet")


def headcount(
    spark: SparkSession,
    roster: str,
    as_of: date,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Count active front-line staff per main channel and role."""
    _write_result(
        staffing.compute_headcount(read_sheet(spark, roster, ROSTER_SCHEMA), as_of),
        output,
        file_format,
    )


def follow_queue_totals(
    spark: SparkSession, source: str, queues: str, table: str, every: str | None = None
) -> None:
    """Aggregate offered calls per hierarchy and day from a stream of export rows."""
    _run_stream(
        spark,
        LiveQueueTotals(spark, table, read_sheet(spark, queues, QUEUE_LIST_SCHEMA)),
        source,
        every,
    )


def follow_deliveries(
    spark: SparkSession, source: str, table: str, every: str | None = None
) -> None:
    """Count late-arriving and undated rows per site from a stream of export rows."""
    _run_stream(spark, DeliveryMonitor(spark, table), source, every)


def follow_spells(
    spark: SparkSession, source: str, table: str, every: str | None = None
) -> None:
    """Sessionize each queue's reporting activity from a stream of export rows."""
    _run_stream(spark, QueueActivitySessions(spark, table), source, every)


def follow_weekday_average(
    spark: SparkSession, source: str, table: str, every: str | None = None
) -> None:
    """Update the smoothed weekday series from a stream of volume records."""
    _run_stream(spark, LiveWeekdayAverage(spark, table), source, every)


def follow_forecast_error(
    spark: SparkSession,
    source: str,
    predictions: str,
    table: str,
    every: str | None = None,
) -> None:
    """Keep each group's monthly forecast error current while volume entries land."""
    _run_stream(
        spark,
        LiveForecastError(
            spark, table, compute_latest_ensemble(spark.read.parquet(predictions))
        ),
        source,
        every,
    )


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a predefined query on a warehouse folder."""
    _write_result(QUERIES[name](spark, data), output, file_format)


_COMMANDS = (
    type_folder,
    queue_metrics,
    queue_history,
    refresh_daily,
    upsert_exports,
    ingest_exports,
    merge_workbooks,
    forecast,
    hierarchy_forecast,
    track_record,
    look_back,
    headcount,
    follow_queue_totals,
    follow_deliveries,
    follow_spells,
    follow_weekday_average,
    follow_forecast_error,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ringplan",
        description="Contact-centre reporting and forecasting on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    with scratch_scope():
        options.pop("command")(get_session(), **options)

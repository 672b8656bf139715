"""Daily call volumes per staff group, and upserts of revised volumes from site workbooks."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from ringplan.functions.dates import iso_day, serial_to_date
from ringplan.functions.numbers import parse_number
from ringplan.functions.text import trimmed_or_null
from ringplan.operators.panel import daily_panel
from ringplan.operators.series import Series
from ringplan.settings import DEFAULT_PLAN, PlanSettings
from ringplan.sinks.exports import export_table
from ringplan.sinks.merge_table import MergeTable, month_partition, upsert_by_key
from ringplan.sources import workbooks
from ringplan.sources.drop_folder import DropFolder
from ringplan.sources.sheets import read_sheet
from ringplan.sources.tables import VOICE_DAILY_SCHEMA
from ringplan.workspace import materialize, new_scratch_path

VOICE_SERIES = Series(("staff_group",), "call_date", "volume")

WORKBOOK_HEADERS = ("date", "Staff_group", "volume")


def build_voice_panel(
    voice_daily: DataFrame, plan: PlanSettings = DEFAULT_PLAN
) -> DataFrame:
    """Build a panel with one row per staff group and day, starting at `plan.history_start`."""
    return daily_panel(voice_daily, VOICE_SERIES, since=plan.history_start)


def read_workbooks(
    folder: DropFolder, files_df: DataFrame, unreadable_path: str
) -> DataFrame:
    """Read the listed workbooks into source_file, sheet_row, call_date, staff_group and volume columns.

    Dates are parsed from Excel serial numbers or yyyy-mm-dd strings; anything else becomes null. Unreadable files
    produce no rows, and their names and errors are written to `unreadable_path`.
    """
    cells_df = materialize(
        workbooks.read_cells(folder, files_df, WORKBOOK_HEADERS), "workbook-cells"
    )
    export_table(
        cells_df.filter(col("problem").isNotNull()).select("source_file", "problem"),
        unreadable_path,
    )
    raw_date, group, volume = (
        trimmed_or_null(col("cells")[i]["text"]) for i in range(3)
    )
    call_date = when(
        col("cells")[0]["is_number"], serial_to_date(parse_number(raw_date))
    ).otherwise(iso_day(raw_date))
    return cells_df.filter(col("problem").isNull()).select(
        "source_file",
        "sheet_row",
        call_date.alias("call_date"),
        group.alias("staff_group"),
        parse_number(volume).alias("volume"),
    )


def read_volumes(spark: SparkSession, path: str) -> DataFrame:
    """Read volume records from a workbook, CSV snapshot or Parquet table, based on the file extension."""
    if not path.endswith(".xlsx"):
        return read_sheet(spark, path, VOICE_DAILY_SCHEMA)
    directory, name = posixpath.split(path)
    folder = DropFolder(spark, directory or ".")
    errors_path = new_scratch_path(spark, "unreadable-workbooks")
    df = read_workbooks(
        folder,
        spark.createDataFrame([(name, 0)], "source_file string, size bigint"),
        errors_path,
    )
    if error_row := spark.read.parquet(errors_path).first():
        raise ValueError(f"{path} is no readable workbook: {error_row.problem}")
    return df.select(*VOICE_SERIES.row_key, VOICE_SERIES.value)


class VolumeTable:
    """Daily volume table keyed by staff group and date, where the most recently modified workbook takes precedence.

    The outcome column tracks each row against the base load: 'kept', or 'updated' or 'inserted' by source_file.
    """

    _SCHEMA = (
        "staff_group string, call_date date, volume double, outcome string, source_file string, "
        "modified_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark, path, self._SCHEMA, month_partition(VOICE_SERIES.date)
        )
        self.quarantine = (self.table.folder / "quarantine").path
        self.unreadable = (self.table.folder / "unreadable").path

    def load_base(self, voice_daily: DataFrame) -> None:
        """Initialize the table with the planners' full volume history."""
        base_df = daily_panel(voice_daily, VOICE_SERIES).withColumns(
            {
                "outcome": lit("kept"),
                "source_file": lit(None).cast("string"),
                "modified_at": lit(None).cast("timestamp_ntz"),
            }
        )
        self.table.merge("base", base_df, upsert_by_key(VOICE_SERIES.row_key))

    def merge_workbooks(
        self, batch_id: str, folder: DropFolder, files_df: DataFrame
    ) -> None:
        """Upsert volumes from the listed workbooks, quarantining rows with a null staff group, date or volume."""
        if self.table.has_applied(batch_id):
            return
        batch_df = read_workbooks(
            folder, files_df, f"{self.unreadable}/batch={batch_id}"
        )
        is_incomplete = (
            col("staff_group").isNull()
            | col("call_date").isNull()
            | col("volume").isNull()
        )
        export_table(
            batch_df.filter(is_incomplete), f"{self.quarantine}/batch={batch_id}"
        )
        updates_df = (
            batch_df.filter(~is_incomplete)
            .groupBy("source_file", *VOICE_SERIES.row_key)
            .agg(F.sum("volume").alias("volume"))
            .join(files_df.select("source_file", "modified_at"), "source_file")
            .withColumn("outcome", lit("inserted"))
        )
        self.table.merge(batch_id, updates_df, self._newest)

    def read(self) -> DataFrame:
        return self.table.read().drop("modified_at")

    @staticmethod
    def _newest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # Base rows have a null modified_at, which sorts before any timestamp.
        latest = F.max(struct("modified_at", "source_file", "volume"))
        in_base = bool_or(col("outcome") != "inserted")
        outcome = (
            when(latest["source_file"].isNull(), "kept")
            .when(in_base, "updated")
            .otherwise("inserted")
        )
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*VOICE_SERIES.row_key)
            .agg(latest.alias("newest"), outcome.alias("outcome"))
            .select(*VOICE_SERIES.row_key, "outcome", "newest.*")
        )

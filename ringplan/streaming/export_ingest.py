"""Incremental, exactly-once ingestion of export files from the drop folder into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringplan.filesystem import Location
from ringplan.operators.mapping import ColumnMapping
from ringplan.plans.queue_metrics import conform_exports, get_required_headers
from ringplan.sinks.exports import export_table
from ringplan.sources import delimited
from ringplan.sources.drop_folder import DropFolder
from ringplan.streaming.runner import start_stream
from ringplan.workspace import temporary_table


class ExportIngest:
    """Appends the conformed rows of each new CSV file in a drop folder to `path`/rows.

    Files must land atomically: each file name is read once, even if its contents change later. Metrics missing from a
    file default to 0.
    """

    def __init__(
        self, spark: SparkSession, drop_folder: str, mapping: ColumnMapping, path: str
    ):
        self._spark = spark
        self._folder = DropFolder(spark, drop_folder)
        self._mapping = mapping
        self._rows, self._checkpoint = (
            Location(spark, path) / name for name in ("rows", "checkpoint")
        )

    def catch_up(self) -> DataFrame:
        """Ingest the files added since the last run, then stop and return the table."""
        self._start().awaitTermination()
        return self.read()

    def watch(self, poll_seconds: float = 60) -> None:
        """Poll for and ingest new files until the query is stopped or fails."""
        query = self._start(every=f"{round(1000 * poll_seconds)} milliseconds")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self._rows.path).drop("batch")

    def _start(self, every: str | None = None) -> StreamingQuery:
        return start_stream(
            self._folder.arrivals(self._spark, "csv"),
            self._checkpoint.path,
            self._append,
            every,
        )

    def _append(self, batch_df: DataFrame, batch_number: int) -> None:
        # Materialize the file listing once, so the stream records exactly the file names that are read here.
        with temporary_table(batch_df, "arrivals") as files_df:
            if batch_number == 0 or not files_df.isEmpty():
                exports_df = delimited.read_rows(
                    self._folder, files_df, get_required_headers(self._mapping)
                )
                # One directory per batch keeps the write idempotent: a replayed batch overwrites its own output.
                batch_dir = self._rows / f"batch={batch_number}"
                export_table(
                    conform_exports(exports_df, self._mapping, keep=["source_file"]),
                    batch_dir.path,
                )

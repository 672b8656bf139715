"""Queue tables that load new batches incrementally, without reprocessing earlier ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, row_number

from ringplan.operators.columns import filter_parsed
from ringplan.plans.queue_metrics import (
    DAY,
    HIERARCHY_SERIES,
    OFFERED,
    REPORT_COLUMNS,
    conform_exports,
    fill_date_gaps,
    aggregate_by_hierarchy,
)
from ringplan.sinks.exports import export_table, store_table
from ringplan.sinks.merge_table import MergeTable, sum_by_key, month_partition


class CurrentExports:
    """The latest record per site, queue and day, handling late-arriving, corrected and duplicate exports."""

    _KEY = ("site_id", "queue_name", DAY)
    _RECENCY = ("delivered_at", "source_file", "line_no")
    _SCHEMA = (
        f"site_id bigint, queue_name string, {DAY} date, "
        f"delivered_at timestamp_ntz, source_file string, line_no int, {OFFERED} double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(spark, path, self._SCHEMA, month_partition(DAY))
        self.quarantine = (self.table.folder / "quarantine").path

    def merge(self, batch_id: str, exports: DataFrame) -> None:
        """Upsert a batch of raw rows, keeping the most recently delivered record per key regardless of batch order.

        Rows without a valid date are quarantined instead.
        """
        if self.table.has_applied(batch_id):
            return
        conformed = conform_exports(exports, keep=exports.columns)
        export_table(
            conformed.filter(isnull(DAY)).select(exports.columns),
            f"{self.quarantine}/batch={batch_id}",
        )
        self.table.merge(
            batch_id,
            filter_parsed(conformed, DAY).select(*self._KEY, *self._RECENCY, OFFERED),
            self._latest,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _latest(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        # Spark applies the top-1 limit per key before the shuffle, so heavily duplicated keys don't cause skew.
        recency_window = Window.partitionBy(*self._KEY).orderBy(
            *map(desc, self._RECENCY)
        )
        ranked = existing.unionByName(incoming).withColumn(
            "rank", row_number().over(recency_window)
        )
        return ranked.filter(col("rank") == 1).drop("rank")


class DailyOfferedCalls:
    """Offered calls per hierarchy and day. Each incremental refresh gives the same result as a full rebuild.

    Only days with data are stored between refreshes. Storing zero-filled days too would rewrite every month partition
    for each new hierarchy. Unmapped rows are also stored, because they affect the table's overall date range.
    """

    _SCHEMA = f"continent string, country string, brand string, category string, {DAY} date, {OFFERED} double"

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(spark, path, self._SCHEMA, month_partition(DAY))

    def refresh(self, batch_id: str, exports: DataFrame, queue_list: DataFrame) -> None:
        """Add a batch of raw rows to the totals, unless `batch_id` has already been applied."""
        totals = aggregate_by_hierarchy(
            conform_exports(exports).select("queue", DAY, OFFERED), queue_list
        )
        self.table.merge(
            batch_id, totals.drop("n_rows"), sum_by_key(HIERARCHY_SERIES.row_key)
        )

    def publish(self) -> DataFrame:
        """Gap-fill the stored totals, write them to `path`/daily and return the written table."""
        return store_table(
            fill_date_gaps(self.table.read()).select(*REPORT_COLUMNS),
            (self.table.folder / "daily").path,
        )

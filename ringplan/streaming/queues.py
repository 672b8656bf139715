"""Tables maintained incrementally from the stream of raw queue export rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    expr,
    lit,
    when,
)

from ringplan.operators.columns import filter_parsed
from ringplan.plans.queue_metrics import (
    DAY,
    HIERARCHY_SERIES,
    OFFERED,
    conform_exports,
    aggregate_by_hierarchy,
    filter_mapped_rows,
)
from ringplan.sinks.merge_table import (
    MergeTable,
    sum_by_key,
    month_partition,
    upsert_by_key,
)
from ringplan.sinks.seen_rows import DeduplicationStore
from ringplan.sources.tables import QUEUE_EXPORT_SCHEMA
from ringplan.streaming.runner import LiveTable
from ringplan.workspace import temporary_table


class LiveQueueTotals(LiveTable):
    """Row counts and offered calls for each hierarchy and day present in the data."""

    source_schema = QUEUE_EXPORT_SCHEMA
    _SCHEMA = f"continent string, country string, brand string, category string, {DAY} date, n_rows bigint, {OFFERED} double"

    def __init__(self, spark: SparkSession, path: str, queue_list: DataFrame):
        self.table = MergeTable(spark, path, self._SCHEMA, month_partition(DAY))
        self._queue_list = queue_list

    def merge(self, batch_id: str, batch_df: DataFrame) -> None:
        dated_df = filter_parsed(
            conform_exports(batch_df).select("queue", DAY, OFFERED), DAY
        )
        self.table.merge(
            batch_id,
            filter_mapped_rows(aggregate_by_hierarchy(dated_df, self._queue_list)),
            sum_by_key(HIERARCHY_SERIES.row_key),
        )


class DeliveryMonitor(LiveTable):
    """Total, undated and late line counts, plus the maximum delay, per site and delivery date.

    Reloaded lines are deduplicated. A duplicate has the same delivery time as its original, so each batch is checked
    only against the lines recorded for its own delivery months.
    """

    source_schema = QUEUE_EXPORT_SCHEMA
    _KEY = ("site_id", "delivery_date")
    _LINE = ("source_file", "line_no")
    _SCHEMA = "site_id bigint, delivery_date date, n_rows bigint, n_undated bigint, n_late bigint, max_delay_days int"
    _LINES_SCHEMA = "source_file string, line_no int, delivery_date date, batch string"

    def __init__(self, spark: SparkSession, path: str, late_after_days: int = 2):
        self.table = MergeTable(
            spark, path, self._SCHEMA, month_partition("delivery_date")
        )
        self._seen = DeduplicationStore(
            spark,
            (self.table.folder / "lines").path,
            self._LINES_SCHEMA,
            month_partition("delivery_date"),
        )
        self._late_after_days = late_after_days

    def merge(self, batch_id: str, batch_df: DataFrame) -> None:
        delivery_date = col("delivered_at").cast("date")
        delay = col("delay")
        lines_df = (
            conform_exports(batch_df, keep=[*self._LINE, "site_id", "delivered_at"])
            .withColumns(
                {"delivery_date": delivery_date, "delay": datediff(delivery_date, DAY)}
            )
            .select(*self._LINE, *self._KEY, "delay", lit(batch_id).alias("batch"))
        )
        months = [
            month
            for (month,) in lines_df.select(month_partition("delivery_date"))
            .distinct()
            .collect()
        ]
        is_recorded = self._seen.has_applied(batch_id)
        # Lines recorded by an interrupted attempt at this same batch must not count as duplicates.
        seen_df = self._seen.read(months).filter(col("batch") != batch_id)
        deduplicated_df = lines_df.dropDuplicates(list(self._LINE)).join(
            seen_df, list(self._LINE), "left_anti"
        )
        with temporary_table(deduplicated_df, "new-lines") as new_df:
            if not is_recorded:
                self._seen.add(batch_id, new_df.drop("site_id", "delay"), months)
            counts_df = new_df.groupBy(*self._KEY).agg(
                count("*").alias("n_rows"),
                count_if(delay.isNull()).alias("n_undated"),
                count_if(delay > self._late_after_days).alias("n_late"),
                F.max(delay).alias("max_delay_days"),
            )
            self.table.merge(batch_id, counts_df, self._add_counts)

    def _add_counts(self, existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_undated", "n_late"))
        max_delay = F.max("max_delay_days").alias("max_delay_days")
        return (
            existing_df.unionByName(counts_df).groupBy(*self._KEY).agg(*sums, max_delay)
        )


class QueueActivitySessions(LiveTable):
    """Gap-based sessions of reporting activity per site and queue. A late row can extend a session or merge two.

    Sessions are partitioned by end month. A batch skips partitions that end well before its earliest date and rewrites
    only those with affected sessions. When a session's end date changes, its old row becomes a tombstone (n_rows = 0),
    which `read` filters out and the partition's next rewrite drops.
    """

    source_schema = QUEUE_EXPORT_SCHEMA
    _QUEUE = ("site_id", "queue_name")
    _SCHEMA = "site_id bigint, queue_name string, first_date date, last_date date, n_rows bigint"

    def __init__(self, spark: SparkSession, path: str, max_gap_days: int = 7):
        self.table = MergeTable(spark, path, self._SCHEMA, month_partition("last_date"))
        self._max_gap_days = max_gap_days

    def merge(self, batch_id: str, batch_df: DataFrame) -> None:
        daily_sessions_df = (
            filter_parsed(conform_exports(batch_df, keep=self._QUEUE), DAY)
            .filter(col("queue_name").isNotNull())
            .groupBy(*self._QUEUE, col(DAY).alias("first_date"))
            .agg(count("*").alias("n_rows"))
            .withColumn("last_date", col("first_date"))
        )
        merge_key = [*self._QUEUE, "last_date"]
        with temporary_table(daily_sessions_df, "reported-days") as new_df:
            affected_df = self._within_reach(new_df)
            changes_df = (
                self._join_spells(affected_df, new_df)
                .unionByName(affected_df.withColumn("n_rows", lit(0)))
                .groupBy(merge_key)
                .agg(
                    F.min("first_date").alias("first_date"),
                    F.max("n_rows").alias("n_rows"),
                )
            )
            self.table.merge(
                batch_id,
                changes_df,
                lambda existing_df, updates_df: upsert_by_key(merge_key)(
                    existing_df.filter("n_rows > 0"), updates_df
                ),
            )

    def read(self) -> DataFrame:
        return self.table.read().filter("n_rows > 0")

    def _within_reach(self, new_df: DataFrame) -> DataFrame:
        """Return the stored sessions within `max_gap_days` of their queue's date range in the batch."""
        bounds_df = new_df.groupBy(
            *(col(name).alias(f"new_{name}") for name in self._QUEUE)
        ).agg(
            date_sub(F.min("first_date"), self._max_gap_days).alias("since"),
            date_add(F.max("last_date"), self._max_gap_days).alias("until"),
        )
        first_month = bounds_df.agg(F.min(month_partition("since"))).first()[0]
        recent_df = self.table.read(
            [
                month
                for month in self.table.partitions()
                if first_month and month >= first_month
            ]
        )
        same_queue = [equal_null(name, f"new_{name}") for name in self._QUEUE]
        overlaps = expr("n_rows > 0 AND last_date >= since AND first_date <= until")
        return recent_df.join(bounds_df, [*same_queue, overlaps], "left_semi")

    def _join_spells(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        queue_window = Window.partitionBy(*self._QUEUE).orderBy(
            "first_date", "last_date"
        )
        previous_end = F.max("last_date").over(
            queue_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = previous_end.isNull() | (
            datediff("first_date", previous_end) > self._max_gap_days
        )
        return (
            existing_df.unionByName(new_df)
            .withColumn("opening", when(is_session_start, col("first_date")))
            .withColumn("first_date", F.max("opening").over(queue_window))
            .groupBy(*self._QUEUE, "first_date")
            .agg(F.max("last_date").alias("last_date"), F.sum("n_rows").alias("n_rows"))
        )

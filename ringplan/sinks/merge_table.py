"""Exactly-once batch upserts into partitioned Parquet."""

import re
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring
from pyspark.sql.types import StructType

from ringplan.filesystem import Location
from ringplan.operators.columns import sum_numeric
from ringplan.operators.joins import null_safe_join
from ringplan.sinks.exports import store_table

# Takes the existing rows of the affected partitions and the incoming changes, and returns the merged rows.
MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def month_partition(date_column: str) -> Column:
    """Return a yyyy-mm partition expression that maps null dates to `undated`."""
    return coalesce(substring(col(date_column).cast("string"), 1, 7), lit("undated"))


def sum_by_key(keys: Sequence[str]) -> MergeStrategy:
    """Return a merge strategy that adds changes to the existing totals for each key."""
    return lambda target_df, changes_df: sum_numeric(
        target_df.unionByName(changes_df), keys
    )


def upsert_by_key(keys: Sequence[str]) -> MergeStrategy:
    """Return a merge strategy that upserts by key. The changes must contain one row per key."""
    return lambda target_df, changes_df: null_safe_join(
        target_df, changes_df, keys, "left_anti"
    ).unionByName(changes_df)


class MergeTable:
    """A single-writer table that merges batches idempotently by batch ID.

    `path`/rows is plain Parquet, partitioned by the `partition` expression as column `part`. A merge reads and rewrites
    only the affected partitions. Partition overwrite isn't atomic, so merged rows are first written to `path`/staged,
    which lets the next run recover an interrupted merge. `path`/applied holds a commit marker for each applied batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: Column):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partition = partition.cast("string")
        self.folder = Location(spark, path)
        self._rows, self._staged, self._applied = (
            self.folder / name for name in ("rows", "staged", "applied")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default. Call again after every merge."""
        directories = (
            [self._rows]
            if partitions is None
            else [self._rows / f"part={name}" for name in partitions]
        )
        paths = (
            []
            if self._is_new()
            else [directory.path for directory in directories if directory.exists()]
        )
        df = (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(*self._schema.names)
        )
        return df if paths else df.limit(0)

    def partitions(self) -> list[str]:
        return [
            name.removeprefix("part=")
            for name in self._rows.names()
            if name.startswith("part=")
        ]

    def applied_batches(self) -> list[str]:
        """Return the sorted IDs of all applied batches."""
        return sorted(self._applied.names())

    def has_applied(self, batch_id: str) -> bool:
        """Recover any interrupted merge, then return whether the batch has been applied."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch_id):
            raise ValueError(
                f"A batch id names a file: use letters, digits, '.', '_' and '-', not {batch_id!r}."
            )
        for attempt_id in list(self._staged.names()):
            staged_batch_id = attempt_id.rpartition(".")[0]
            if (self._staged / attempt_id / "_complete").exists() and not (
                self._applied / staged_batch_id
            ).exists():
                self._publish(staged_batch_id, self._staged / attempt_id)
        return (self._applied / batch_id).exists()

    def merge(
        self, batch_id: str, changes_df: DataFrame, strategy: MergeStrategy
    ) -> None:
        """Merge a batch unless already applied. `strategy` must return at least one row per partition in its input."""
        if self.has_applied(batch_id):
            return
        if self._is_new():
            self._load(batch_id, strategy(self.read(), changes_df))
            return
        staging_dir = self._staged / f"{batch_id}.{uuid.uuid4().hex}"
        changes_df = store_table(changes_df, (staging_dir / "changes").path)
        affected_partitions = [
            name for (name,) in changes_df.select(self._partition).distinct().collect()
        ]
        strategy(self.read(affected_partitions), changes_df).write.parquet(
            (staging_dir / "rows").path
        )
        (staging_dir / "_complete").write_text()
        self._publish(batch_id, staging_dir)
        staging_dir.remove()

    def _is_new(self) -> bool:
        return next(self._applied.names(), None) is None

    def _load(self, batch_id: str, df: DataFrame) -> None:
        """Run the initial load without staging. No existing data is at risk, so an interrupted load can be retried."""
        status_file = self.folder / "first-load"
        if self._rows.exists() and not status_file.holds("started"):
            raise FileExistsError(
                f"{self._rows.path} has rows, but there is no record of the batches they came from."
            )
        status_file.write_text("started")
        self._write(df, "static")
        (self._applied / batch_id).write_text()
        status_file.write_text("finished")

    def _publish(self, batch_id: str, staging_dir: Location) -> None:
        self._write(
            self._spark.read.schema(self._schema).parquet((staging_dir / "rows").path),
            "dynamic",
        )
        (self._applied / batch_id).write_text()

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing writes one file per small partition and splits skewed partitions across multiple tasks.
        rebalanced_df = df.select(
            *self._schema.names, self._partition.alias("part")
        ).hint("rebalance", "part")
        writer = rebalanced_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self._rows.path, mode="overwrite", partitionBy="part")

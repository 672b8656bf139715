"""Append-only store of previously seen rows, used to deduplicate streaming micro-batches."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ringplan.sinks.merge_table import MergeTable

_COMPACT_EVERY = 32


class DeduplicationStore(MergeTable):
    """A store of seen rows that appends most batches and periodically compacts each partition's small files."""

    def add(self, batch_id: str, rows: DataFrame, partitions: Collection[str]) -> None:
        """Add rows belonging to the given partitions. A batch replayed after an interruption may be stored twice."""
        counter_files = [self.folder / "appended" / name for name in partitions]
        append_counts = [
            int(file.read_text() or 0) if file.exists() else 0 for file in counter_files
        ]
        should_compact = (
            self._is_new() or max(append_counts, default=0) >= _COMPACT_EVERY
        )
        if should_compact:
            self.merge(batch_id, rows, DataFrame.unionByName)
        else:
            rebalanced_df = rows.withColumn("part", self._partition).hint(
                "rebalance", "part"
            )
            rebalanced_df.write.parquet(
                self._rows.path, mode="append", partitionBy="part"
            )
        for file, count in zip(counter_files, append_counts):
            if count or not should_compact:
                file.write_text(str(0 if should_compact else count + 1))

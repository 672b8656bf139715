"""Helpers for writing a stream to a table with `foreachBatch`.

These jobs accept arbitrarily late data, so a watermark could never evict state held on executors. State is kept in the
target table instead: each micro-batch is aggregated and merged into the affected partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringplan.sinks.merge_table import MergeTable


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` per micro-batch, every `interval` (e.g. '5 minutes') or else with an available-now trigger."""
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


class LiveTable(ABC):
    """A table updated from a stream. It tracks applied batches, because Spark may replay one after a restart."""

    # Schema of the input stream.
    source_schema: ClassVar[str]
    table: MergeTable

    @abstractmethod
    def merge(self, batch_id: str, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. The checkpoint is stored with the table, since their batch numbers must match."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            batch_id = f"stream-{batch_number:09d}"
            if not self.table.has_applied(batch_id):
                self.merge(batch_id, batch_df)

        return start_stream(
            stream_df, (self.table.folder / "checkpoint").path, process_batch, interval
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read()

"""Estimate partition counts for stages where adaptive query execution (AQE) would choose too few."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

UNFOLDED_ROWS_PER_TASK = 2_000_000
# Sorting exploded rows keeps them in memory, so use the same rows per task as for an aggregation.
HELD_ROWS_PER_TASK = 500_000
# Compressed files of this size hold about half a million rows, or 100 MB in a hash table or a sort.
_SOURCE_BYTES_PER_TASK = 8 * 2**20


def heavy_task_count(table: DataFrame) -> int:
    """Return a task count of one per estimated megabyte, capped at the shuffle partitions but at least one per core.

    AQE coalesces partitions by size in bytes, ignoring that the next step explodes or smooths every row.
    """
    spark = table.sparkSession
    size_mb = (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) // 2**20
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, min(size_mb, shuffle_partitions))


def estimate_in_memory_partitions(table: DataFrame) -> int | None:
    """Estimate the partition count for an in-memory operation from the size of the table's sources.

    Scans and AQE size partitions by compressed bytes, but an aggregation or sort needs many times that in memory.
    Return None to defer to Spark if the sources are small or of unknown size.
    """
    spark = table.sparkSession
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    n_partitions = math.ceil(
        sum(size for size in sizes if size < default_size) / _SOURCE_BYTES_PER_TASK
    )
    return (
        n_partitions if n_partitions > spark.sparkContext.defaultParallelism else None
    )


def repartition_by_source_size(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key using `estimate_in_memory_partitions`, for a window or aggregation with few rows per key."""
    n_partitions = estimate_in_memory_partitions(table)
    return table.repartition(n_partitions, *keys) if n_partitions else table


def estimate_output_partitions(
    spark: SparkSession, n_rows: int, rows_per_task: int = UNFOLDED_ROWS_PER_TASK
) -> int:
    """Estimate the partition count for `n_rows` output rows, regardless of input size, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))

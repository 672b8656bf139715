"""Assign globally ordered row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from ringplan.workspace import materialize


def assign_row_numbers(
    distinct_df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in the given order as `output_col`, and return the result and its row count.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected.
    """
    # Range boundaries are sampled, so materialize to disk to ensure counting and numbering see the same partitions.
    partitioned_df = distinct_df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges_df = materialize(partitioned_df, "ranges")
    sizes = dict(sorted(ranges_df.groupBy("_range").count().collect()))
    *starts, n_rows = accumulate(sizes.values(), initial=0)
    offsets = pa.table(
        {
            "_range": pa.array(list(sizes), pa.int32()),
            "_start": pa.array(starts, pa.int64()),
        }
    )
    local_index = row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    joined_df = ranges_df.join(
        ranges_df.sparkSession.createDataFrame(offsets), "_range"
    )
    return (
        joined_df.select(
            *distinct_df.columns, (col("_start") + local_index).alias(output_col)
        ),
        n_rows,
    )

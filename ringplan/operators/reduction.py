"""Reduce tables of any size to fixed-size summaries for model fitting."""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, explode, lit, xxhash64

# Number of summaries merged by a single task or by the driver.
_FAN_IN = 64


def to_double_array(columns: Iterable[Column | str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return array(*columns).cast("array<double>")


def to_matrix(points: pa.Array, n_cols: int) -> np.ndarray:
    """Convert an Arrow column of `to_double_array` values to a matrix with one point per row."""
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), n_cols)


def coalesce_batches(
    min_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < min_rows
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        yield pa.concat_batches(buffer)


def reduce_batches(
    table: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray | None:
    """Summarize each batch of a materialized table and tree-reduce the summaries. Return None if the table is empty."""

    def merge_and_serialize(
        summaries: Iterator[np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        if (first := next(summaries, None)) is not None:
            np.save(
                buffer := io.BytesIO(),
                reduce(merge, summaries, first),
                allow_pickle=False,
            )
            yield pa.record_batch({"summary": [buffer.getvalue()]})

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.load(io.BytesIO(payload.as_py()))
            for batch in batches
            for payload in batch["summary"]
        )

    n_partitions = table.rdd.getNumPartitions()
    summary_df = table.mapInArrow(
        lambda batches: merge_and_serialize(map(summarize, batches)), "summary binary"
    )
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        summary_df = summary_df.repartition(n_partitions).mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), "summary binary"
        )
    summaries = list(deserialize(summary_df.toArrow().to_batches()))
    return reduce(merge, summaries) if summaries else None


def compress_by_moments(
    table: DataFrame, key: str, columns: list[str], weight: Column
) -> DataFrame:
    """Reduce each key to sigma points that preserve total `weight` and the weighted means and covariances of `columns`.

    A least-squares fit to these points equals a fit to all rows. They lie on both sides of the mean along each
    principal axis (Julier and Uhlmann 1997). Their `n_rows` values sum to the key's original row count.
    """
    n_cols, weight = len(columns), weight.cast("double")
    column_pairs = combinations_with_replacement([lit(1.0), *map(col, columns)], 2)
    weighted_sums = to_double_array(
        F.sum(weight * left * right) for left, right in column_pairs
    )

    @arrow_udf("array<array<double>>")
    def compute_sigma_points(batch: pa.Array) -> pa.Array:
        moments, (row_idx, col_idx) = np.empty(
            (len(batch), n_cols + 1, n_cols + 1)
        ), np.triu_indices(n_cols + 1)
        moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = to_matrix(
            batch, len(row_idx)
        )
        moments /= np.where(moments[:, :1, :1] > 0, moments[:, :1, :1], 1)
        means = moments[:, :1, 1:]
        variances, axes = np.linalg.eigh(moments[:, 1:, 1:] - means.mT * means)
        offsets = axes.mT * np.sqrt(n_cols * variances.clip(0))[..., None]
        return pa.array(
            np.concatenate([means + offsets, means - offsets], axis=1).tolist()
        )

    sums_df = table.groupBy(key).agg(
        count("*").alias("n_rows"), weighted_sums.alias("sums")
    )
    weight_cols = (col("sums")[0] / (2 * n_cols)).alias("weight"), (
        col("n_rows") / (2 * n_cols)
    ).alias("n_rows")
    points_df = sums_df.select(
        key, *weight_cols, explode(compute_sigma_points("sums")).alias("point")
    )
    return points_df.select(
        key,
        "weight",
        "n_rows",
        *(col("point")[i].alias(name) for i, name in enumerate(columns)),
    )


def sample_points(
    table: DataFrame, columns: list[str], size: int, n_rows: int, seed: int
) -> np.ndarray:
    """Sample up to `size` distinct points from a table of `n_rows` rows by hashing their values.

    The sample is independent of row order and partitioning, and tasks emit little more than the sampled rows. Values
    are hashed at single precision because the last digits of a derived value depend on summation order.
    """
    # Hash the columns directly so that point arrays are only built for sampled rows.
    row_hash = xxhash64(
        lit(seed), *(col(name).cast("double").cast("float") for name in columns)
    )
    hashed_df = table.select(
        to_double_array(columns).alias("point"), row_hash.alias("draw")
    )
    fraction = 2 * size / max(n_rows, 1)
    while True:
        sample = (
            hashed_df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
            .distinct()
            .orderBy("draw")
            .limit(size)
            .toArrow()
        )
        # Duplicate points can leave the sample too small. If so, retry with the fraction scaled up by the shortfall.
        if len(sample) == size or fraction >= 1:
            return to_matrix(sample["point"].combine_chunks(), len(columns))
        fraction *= max(16, 2 * size / max(len(sample), 1))

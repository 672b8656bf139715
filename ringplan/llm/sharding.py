"""Sharding by weighted rendezvous hashing, using only native Spark expressions.

Each key is assigned to the shard with the highest score. A score depends only on the key and the shard's index and
weight, so adding, removing or reweighting a shard only moves rows into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    floor,
    lit,
    ln,
    row_number,
    shiftright,
    transform,
    xxhash64,
    zip_with,
)

from ringplan.llm.corpus import uniform, unique_column_name
from ringplan.operators.columns import named


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for `key`. Shard i is selected with probability proportional to `weights[i]`.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so widening an id's type
    doesn't change its shard. Null is a valid key, and ties go to the lowest shard index.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive."
        )
    key_hash = xxhash64(key.cast("string"))
    # Hash the key once, outside the loop over shards.
    uniforms = transform(
        array_repeat(key_hash, len(weights)),
        lambda hashed, shard: uniform(hashed, shard),
    )
    scores = zip_with(
        uniforms,
        lit([float(weight) for weight in weights]),
        lambda u, weight: weight / -ln(u),
    )
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def assign_shards(
    df: DataFrame,
    key: str,
    weights: Sequence[float],
    tie_breakers: Sequence[str] = (),
    range_bits: int = 10,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and `tie_breakers`, giving a deterministic pseudorandom order. To avoid
    numbering a whole shard in one task, each shard is split into 2 ** `range_bits` hash ranges, each offset by the
    cumulative row count of the preceding ranges. The tie breakers also spread a hot key's rows across these ranges.

    Rows with the same key, including null, share a shard. Rows that also match on the tie breakers get consecutive
    slots. Existing `shard` and `slot` columns are overwritten and all others pass through, including long or null
    values. Empty input produces empty output. `df` is scanned twice, first for the key and tie breakers only.
    """
    sort_cols = [named(name) for name in (key, *tie_breakers)]
    range_col = unique_column_name(df, "hash_range")
    offset_col = unique_column_name(df, "range_start")
    sharded = df.withColumns(
        {
            "shard": rendezvous_shard(named(key), weights),
            range_col: shiftright(xxhash64(*sort_cols), 64 - range_bits),
        }
    )
    cum_count = F.sum("count").over(Window.partitionBy("shard").orderBy(range_col))
    offsets = (
        sharded.groupBy("shard", range_col)
        .count()
        .withColumn(offset_col, cum_count - col("count"))
        .drop("count")
    )
    row_num = row_number().over(
        Window.partitionBy("shard", range_col).orderBy(xxhash64(*sort_cols), *sort_cols)
    )
    numbered = sharded.join(offsets, ["shard", range_col], "left").withColumn(
        "slot", col(offset_col) + row_num - 1
    )
    passthrough_cols = (
        named(name) for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return numbered.select(*passthrough_cols, "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write `assign_shards` output to a new directory as `shard=<n>/part=<m>`, sorted by slot, one task per part.

    Rows are written unchanged, including nulls, duplicates and long texts. If the input already has a `part` column,
    an underscore is added to the partition column's name. Empty input produces a directory with no shards.
    """
    part_col = unique_column_name(sharded, "part")
    partitioned = sharded.withColumn(
        part_col, floor(col("slot") / rows_per_file)
    ).repartition("shard", part_col)
    partitioned.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(path)

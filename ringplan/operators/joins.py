"""Null-safe lookup joins that salt hot keys to mitigate skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ringplan.functions.numbers import zero_if_null
from ringplan.operators.columns import named

# Conservative per-cell estimate covering the fixed-width slot, padding and hash table overhead.
_CELL_OVERHEAD_BYTES = 32
_SALT_BUCKETS = 32
# Salt at most this many of the most frequent keys. Any other key has at most 1/257 of the rows.
_MAX_HOT_KEYS = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. Only the join keys from `left` are kept."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    cell_bytes = (
        zero_if_null(octet_length(named(name).cast("string"))) for name in df.columns
    )
    row_bytes = sum(cell_bytes) + _CELL_OVERHEAD_BYTES * len(df.columns)
    return df.agg(zero_if_null(F.sum(row_bytes))).first()[0] <= threshold


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join a lookup table to a fact table whose join keys may be skewed.

    The lookup is broadcast if its measured size allows. Otherwise the fact table's most frequent keys are salted, and
    only their lookup rows are replicated. The salt is a hash of the `spread_by` columns, so it is deterministic across
    task retries. `lookup_df` is read twice.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(fact_df, broadcast(lookup_df), keys)
    key_hash = xxhash64(
        *(col(key).try_cast(lookup_df.schema[key].dataType) for key in keys)
    )
    top_keys = (
        fact_df.groupBy(key_hash.alias("hash"))
        .count()
        .orderBy(desc("count"), "hash")
        .take(_MAX_HOT_KEYS)
    )
    n_salts = when(
        key_hash.isin(
            [row["hash"] for row in top_keys if row["count"] > _SALT_BUCKETS]
        ),
        _SALT_BUCKETS,
    ).otherwise(1)
    salted_df = fact_df.withColumn("_salt", pmod(F.hash(*spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")

"""Text normalization, hashing and document key helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    getbit,
    lit,
    lpad,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

# Caps the bitmap in `fetch_rows_by_key` at 2 ** this many 64-bit rows: 16 MB including the row indices.
_BITMAP_ROW_BITS = 20


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the replacement character."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def stripped(line: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return btrim(line, lit(" \t\r"))


def digest(*values: Column) -> Column:
    """Return a 128-bit hash of the values. A 64-bit hash would have collisions across billions of rows."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(salt), *values)), 16, "0") for salt in range(2)
    )
    return unhex(concat(*hex_hashes))


def row_key(row_id: Column, content: Column) -> Column:
    """Build a non-null key that sorts by id, nulls last, and distinguishes different content under the same id.

    The key depends only on the row, so it is stable across task retries and repeated scans.
    """
    fields = {"unnamed": row_id.isNull(), "id": row_id, "content": xxhash64(content)}
    # Stored fields are nullable. Match that here, or a join with a stored key would add a cast and another shuffle.
    return struct(
        *(when(value.isNotNull(), value).alias(name) for name, value in fields.items())
    )


def document_key() -> Column:
    return row_key(col("doc_id"), sanitize_text())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document `key` and full sanitized `text`."""
    return docs.select(document_key().alias("key"), sanitize_text().alias("text"))


def fetch_rows_by_key(
    keys_df: DataFrame, source_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join the materialized `keys_df` to one large `source_df` row per key, shuffling few unmatched rows.

    The source is prefiltered with a broadcast bitmap of the key hashes. The bitmap's size is bounded, so its false
    positive rate grows with the number of keys: 1 in 70 for a million keys, and 1 in 7 for ten million.
    """
    key_hash = xxhash64(*join_keys)
    bit_cols = {
        "bitmap_row": shiftrightunsigned(key_hash, 64 - _BITMAP_ROW_BITS),
        "bit": pmod(key_hash, 64).cast("int"),
    }
    bitmap = (
        keys_df.withColumns(bit_cols)
        .groupBy("bitmap_row")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )
    prefiltered = (
        source_df.withColumns(bit_cols)
        .join(broadcast(bitmap), "bitmap_row")
        .filter(getbit("bits", "bit") == 1)
    )
    return keys_df.hint("merge").join(
        prefiltered.select(source_df.columns).dropDuplicates(join_keys), join_keys
    )


def uniform(*values: Column) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column, whatever that column's case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate

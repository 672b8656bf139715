"""Schema-driven column operations."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, explode, isnotnull
from pyspark.sql.types import DataType, NumericType

from ringplan.functions.numbers import zero_if_null
from ringplan.operators.partitioning import estimate_in_memory_partitions


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark resolves it literally, even if it contains dots, as report headers do."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name."""
    return col(quoted(name))


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ValueError listing any required columns missing from `source`."""
    present = set(available)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"Columns missing from {source}: {', '.join(missing)}.")


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns of `data_type` or its subtypes, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def map_columns(
    df: DataFrame,
    data_type: type[DataType],
    transform: Callable[[Column], Column],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Apply `transform` to every column of `data_type` not listed in `exclude`."""
    return df.withColumns(
        {
            name: transform(named(name))
            for name in columns_of_type(df, data_type, exclude)
        }
    )


def fill_numeric_zero(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column not listed in `exclude`."""
    return df.fillna(
        0, subset=[quoted(name) for name in columns_of_type(df, NumericType, exclude)]
    )


def sum_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all non-key numeric columns. Nulls are ignored, and an all-null group sums to 0."""
    measures = columns_of_type(df, NumericType, exclude=keys)
    return df.groupBy(*keys).agg(
        *(zero_if_null(F.sum(quoted(name))).alias(name) for name in measures)
    )


def filter_parsed(df: DataFrame, name: str) -> DataFrame:
    """Keep the rows where a newly parsed column is not null.

    Predicate pushdown would move a plain filter below the parsing and parse every row twice. The generator blocks this.
    """
    return df.withColumn(name, explode(array(name))).filter(isnotnull(name))


def move_to_front(df: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    remaining_columns = [name for name in df.columns if name not in leading_columns]
    return df.select(*map(quoted, [*leading_columns, *remaining_columns]))


def rename_all(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Rename all columns in one step, which allows swapping names."""
    return df.toDF(*map(rename, df.columns))


def with_unique_column_names(df: DataFrame) -> DataFrame:
    """Append underscores to empty or duplicate (case-insensitive) column names, which stored tables don't allow."""
    seen = {""}

    def make_unique(name: str) -> str:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        return name

    return rename_all(df, make_unique)


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns whose names contain a match for the regular expression."""
    return df.drop(*(name for name in df.columns if re.search(pattern, name)))


def sort_nulls_last(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by the keys, with nulls last, as spreadsheet users expect."""
    sort_order = [asc_nulls_last(key) for key in keys]
    n_partitions = estimate_in_memory_partitions(df)
    return (
        df.repartitionByRange(n_partitions, *sort_order) if n_partitions else df
    ).orderBy(*sort_order)

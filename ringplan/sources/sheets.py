"""Readers for exported snapshots of the manually maintained sheets: column mapping, queue list and roster."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringplan.operators.columns import require_columns

# CSV dialect of spreadsheet exports: quotes are doubled, backslashes are literal and whitespace is preserved.
SHEET_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load a CSV snapshot with an explicit schema. The read fails if a value doesn't match its column type."""
    expected_columns = StructType.fromDDL(schema).names
    # Spark reads fields equal to nullValue as null. With a sentinel that never occurs in the data, only unquoted empty
    # fields become null, and quoted empty fields remain empty strings.
    options = {**SHEET_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}
    actual_columns = spark.read.csv(path, **options).columns
    if actual_columns != expected_columns:
        raise ValueError(
            f"The header of {path} is {actual_columns}, but the schema declares {expected_columns}."
        )
    return spark.read.csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST", **options
    )


def read_sheet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load a sheet from CSV if the path ends in .csv, from the catalog if it is table:NAME, or else from Parquet."""
    if path.rstrip("/").endswith(".csv"):
        return read_snapshot(spark, path, schema)
    expected_schema = StructType.fromDDL(schema)
    table_name = path.removeprefix("table:")
    sheet = spark.read.parquet(path) if table_name == path else spark.table(table_name)
    require_columns(sheet.columns, expected_schema.names, path)
    return sheet.select(
        *(sheet[field.name].cast(field.dataType) for field in expected_schema)
    )

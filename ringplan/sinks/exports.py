"""Full-table exports and monthly forecast versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringplan.filesystem import Location
from ringplan.functions.dates import SNAPSHOT_DAY, version_name
from ringplan.operators.columns import move_to_front
from ringplan.sources.sheets import SHEET_DIALECT, read_snapshot

_WRITE_OPTIONS = {"parquet": {}, "csv": SHEET_DIALECT}

# Name prefixes of the data files, checksums and markers that Spark writes to an output directory.
_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def export_table(table: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the table as Parquet or CSV, overwriting any previous export. Raise if `path` contains unrelated files."""
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(f"file_format must be parquet or csv, not {file_format!r}.")
    for name in Location(table.sparkSession, path).names():
        if not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier export."
            )
    table.write.save(
        path, format=file_format, mode="overwrite", **_WRITE_OPTIONS[file_format]
    )


def store_table(table: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Export the table and read it back from storage."""
    export_table(table, path, file_format)
    if file_format == "csv":
        return read_snapshot(
            table.sparkSession, path, table.schema.toNullable().toDDL()
        )
    return table.sparkSession.read.schema(table.schema).parquet(path)


def publish_version(
    table: DataFrame, base_dir: str, channel: str, as_of: date
) -> DataFrame:
    """Publish the table as the channel's version for the month of `as_of`, and read it back from storage.

    The month's previous version stays readable until the new one is complete. Other versions are unaffected.
    """
    if not channel.replace("-", "_").isidentifier():
        raise ValueError(
            f"A channel names a folder and must be a plain word, not {channel!r}."
        )
    spark = table.sparkSession
    snapshot_date = as_of.replace(day=SNAPSHOT_DAY)
    version_dir = (
        Location(spark, base_dir)
        / f"channel={channel}"
        / f"snapshot_date={snapshot_date}"
    )
    data_df = table.drop("channel", "snapshot_date")
    partition_cols = {"channel": lit(channel), "snapshot_date": lit(snapshot_date)}

    existing_files = set(version_dir.names())
    writer = data_df.withColumns(partition_cols).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(base_dir, mode="overwrite", partitionBy=list(partition_cols))
    if set(version_dir.names()) == existing_files:
        # Dynamic overwrite only replaces partitions that receive rows, so write an empty version explicitly.
        export_table(data_df.limit(0), version_dir.path)
    return (
        spark.read.schema(data_df.schema)
        .parquet(version_dir.path)
        .withColumns(partition_cols)
        .select(table.columns)
    )


def read_versions(spark: SparkSession, base_dir: str, schema: str) -> DataFrame:
    """Read all published versions, returning channel, snapshot_date and version_name, then the `schema` columns."""
    full_schema = f"channel string, snapshot_date date, {schema}"
    is_published = Location(spark, base_dir).exists()
    df = (
        spark.read.schema(full_schema).parquet(base_dir)
        if is_published
        else spark.createDataFrame([], full_schema)
    )
    versions_df = df.withColumn(
        "version_name", version_name(col("channel"), col("snapshot_date"))
    )
    return move_to_front(versions_df, ["channel", "snapshot_date", "version_name"])

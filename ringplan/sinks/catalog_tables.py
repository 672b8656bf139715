"""Bucketed catalog tables that avoid a shuffle for joins and aggregations on their bucket keys.

Bucketing metadata exists only in the catalog, which is session-scoped without a metastore. Each complete set of tables
therefore gets a small layout manifest next to the data, so later sessions can register them in their own catalog.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringplan.filesystem import Location
from ringplan.operators.partitioning import heavy_task_count

# Not a valid table name, so it cannot collide with a table directory.
_LAYOUTS_DIR = "table-layouts"


def _check_replaceable(spark: SparkSession, name: str) -> None:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name, re.ASCII):
        raise ValueError(
            f"A table's name must be a plain word, perhaps after that of a database, not {name!r}."
        )
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is a view, or a table whose files the catalog would delete. It is left as it is."
        )


def save_bucketed(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    keys: Sequence[str],
    base_dir: str,
    n_buckets: int | None = None,
) -> None:
    """Save the named tables with identical bucketing on `keys` and one sorted file per bucket.

    Each run writes a new version under `base_dir` and swaps the catalog entries only after all tables are written. A
    failed write leaves the previous tables in use, and in-flight reads can finish. Old files are never deleted.
    """
    for name in tables:
        _check_replaceable(spark, name)
    n_buckets = n_buckets or max(map(heavy_task_count, tables.values()))
    version = uuid.uuid4().hex
    try:
        for name, df in tables.items():
            # Repartitioning and bucketing use the same hash function, so each task writes exactly one bucket.
            writer = (
                df.repartition(n_buckets, *keys)
                .write.bucketBy(n_buckets, *keys)
                .sortBy(*keys)
            )
            table_path = (Location(spark, base_dir) / name / version).qualified()
            writer.saveAsTable(f"{name}_{version}", format="parquet", path=table_path)
        layouts_dir = Location(spark, base_dir) / _LAYOUTS_DIR
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        layout = {
            "version": version,
            "keys": list(keys),
            "n_buckets": n_buckets,
            "schemas": schemas,
        }
        (
            layouts_dir / str(max(_list_run_numbers(layouts_dir), default=0) + 1)
        ).write_text(json.dumps(layout))
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"ALTER TABLE {name}_{version} RENAME TO {name}")
    finally:
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS {name}_{version}")


def register_bucketed(
    spark: SparkSession, table_names: Sequence[str], base_dir: str
) -> None:
    """Register bucketed tables in this session's catalog from the latest run that saved all of them.

    This is a metadata-only operation. Incomplete runs are skipped, so the tables always come from the same version.
    """
    for name in table_names:
        _check_replaceable(spark, name)
    layout = _read_latest_layout(Location(spark, base_dir) / _LAYOUTS_DIR, table_names)
    keys_sql = ", ".join(f"`{key.replace('`', '``')}`" for key in layout["keys"])
    for name in table_names:
        schema_ddl = StructType.fromJson(layout["schemas"][name]).toNullable().toDDL()
        escaped_path = re.sub(
            r"['\\]",
            r"\\\g<0>",
            (Location(spark, base_dir) / name / layout["version"]).qualified(),
        )
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) "
            f"INTO {layout['n_buckets']:d} BUCKETS LOCATION '{escaped_path}'"
        )


def _list_run_numbers(layouts_dir: Location) -> list[int]:
    return sorted(int(name) for name in layouts_dir.names() if name.isdecimal())


def _read_latest_layout(layouts_dir: Location, table_names: Sequence[str]) -> dict:
    for run_number in reversed(_list_run_numbers(layouts_dir)):
        with suppress(json.JSONDecodeError):
            layout = json.loads((layouts_dir / str(run_number)).read_text())
            if set(table_names) <= set(layout["schemas"]):
                return layout
    raise FileNotFoundError(
        f"{layouts_dir.path} has no record of a run that saved {' and '.join(table_names)}."
    )

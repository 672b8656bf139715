"""Scratch storage that is shared by all executors and survives executor loss."""

import gc
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from ringplan.filesystem import Location

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class _ScratchFolderRegistry:
    """Tracks the folders created by `materialize`, per DataFrame and for the current `scratch_scope`."""

    def __init__(self) -> None:
        self.by_table: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
        self.in_scope: ContextVar[list[Location]] = ContextVar("scratch_scope")

    def __reduce__(self) -> tuple:
        # Closures are pickled with everything they reference. Tasks own no folders, so they get an empty registry.
        return _ScratchFolderRegistry, ()


_SCRATCH_REGISTRY = _ScratchFolderRegistry()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringplan-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, namespaced by application ID."""
    return f"{get_shared_folder(spark)}/ringplan-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    table: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `table` to Parquet in the shared folder and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and gives downstream steps column pruning and accurate size statistics.
    """
    spark = table.sparkSession
    folder = Location(spark, new_scratch_path(spark, purpose))
    _SCRATCH_REGISTRY.in_scope.get([]).append(folder)
    table.write.partitionBy(list(partition_by)).parquet(folder.path)
    materialized_df = spark.read.schema(table.schema).parquet(folder.path)
    _SCRATCH_REGISTRY.by_table[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files behind tables returned by `materialize`, which must no longer be in use. Ignore other tables."""
    for table in tables:
        if folder := _SCRATCH_REGISTRY.by_table.pop(table, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything `materialize` wrote within the block. Results must be written inside the block."""
    folders: list[Location] = []
    token = _SCRATCH_REGISTRY.in_scope.set(folders)
    try:
        yield
    finally:
        _SCRATCH_REGISTRY.in_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def temporary_table(table: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `table` for the duration of the block and delete its files on exit."""
    spark = table.sparkSession
    path = new_scratch_path(spark, purpose)
    try:
        table.write.parquet(path)
        yield spark.read.schema(table.schema).parquet(path)
    finally:
        Location(spark, path).remove()


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint `table` to the shared folder, preserving its partitions and the row order within them."""
    sc = table.sparkSession.sparkContext
    folder = get_shared_folder(table.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return table.checkpoint()


def drop_unused_files(spark: SparkSession) -> None:
    """Trigger Spark's cleanup of unreferenced shuffle files, and of checkpoints if checkpoint cleaning is enabled.

    Spark only cleans up after a driver garbage collection, which may not happen for half an hour in a long job.
    """
    gc.collect()
    spark._jvm.System.gc()


def compute_fingerprint(table: DataFrame) -> str:
    """Return a row count and checksum string that is insensitive to row order and floating-point summation error."""
    columns = (
        table[position].cast("float" if dtype == "double" else dtype)
        for position, (_, dtype) in enumerate(table.dtypes)
    )
    # xxhash64 skips nulls, so hash a null flag for each column too.
    row_hash = xxhash64(*(struct(column.isNull(), column) for column in columns))
    return "{} rows, checksum {}".format(
        *table.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
    )


def compute_source_fingerprint(table: DataFrame) -> str:
    """Like `compute_fingerprint`, but hash file paths, sizes and modification times if `table` is a plain file scan.

    This avoids reading any data columns. Any other table can change without its files changing, so its rows are hashed.
    """
    if table._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        with suppress(AnalysisException):
            metadata = table.metadataColumn("_metadata")
            table = table.select(
                metadata["file_path"],
                metadata["file_size"],
                metadata["file_modification_time"],
            ).distinct()
    return compute_fingerprint(table)

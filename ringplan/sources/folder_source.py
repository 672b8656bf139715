"""The drop_folder Spark data source, which lists a folder's files in batch and streaming queries.

    register_folder_source(spark)
    spark.read.format("drop_folder").load("s3://exports/drop").where("source_file LIKE '%.csv' AND size = 0")

Each top-level file is a row of source_file, size and modified_at (in UTC). Unlike Spark's file sources, this source
includes empty files and names that start with an underscore, and it lists files on executors rather than the driver.

The `listing` option selects the listing mode. Object stores and HDFS return sizes and modification times with each page
of names, so `bulk` mode uses a single task. A mounted folder needs an extra stat call per file, so `shared` mode
distributes the work across the number of tasks set by the `tasks` option.

The `pushdown` option applies filters on the three columns during listing. Spark 4.1 retains pushed filters on the
loaded DataFrame and would reapply them to later queries, so reload the folder for each query when using this option.
"""

import operator
import os
import re
import time
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds

FORMAT = "drop_folder"

_COLUMNS = pa.schema(
    {"source_file": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us")}
)
_EPOCH = datetime(1970, 1, 1)
_FILES_PER_PAGE = 10_000
_DEFAULT_TASKS = 4
_WITH_FOLDER_TIMES = ("local", "hdfs")
# The coarsest mtime resolution among file systems. Within one tick, a folder can change without its mtime changing.
_TICK_NS = 2 * 10**9

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to an Arrow file system and the folder's path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class _FolderBatchReader(ds.DataSourceReader):
    """Batch reader that applies name filters before per-file stat calls and skips listing for exact-name lookups."""

    def __init__(self, options: Mapping[str, str]):
        self.system, self.root = open_folder(options["path"])
        self._mode = options.get(
            "listing",
            "shared" if isinstance(self.system, fs.LocalFileSystem) else "bulk",
        )
        self._n_tasks = int(options.get("tasks", _DEFAULT_TASKS))
        if self._mode not in ("bulk", "shared") or self._n_tasks < 1:
            raise ValueError("listing must be bulk or shared, and tasks at least 1.")
        self._takes_filters = options.get("pushdown", "false").lower() == "true"
        self._names: set[str] | None = None
        self._tests = {column: [] for column in _COLUMNS.names}

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        return [
            condition
            for condition in filters
            if not (self._takes_filters and self._push(condition))
        ]

    def _push(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.EqualTo | ds.In) and condition.attribute == (
            "source_file",
        ):
            names = (
                set(condition.value)
                if isinstance(condition, ds.In)
                else {condition.value}
            )
            self._names = names if self._names is None else names & self._names
            return True
        predicate, expected = (
            (condition.child, False)
            if isinstance(condition, ds.Not)
            else (condition, True)
        )
        if type(predicate) in _COMPARISONS and predicate.value is not None:
            self._tests[predicate.attribute[0]].append(
                (_COMPARISONS[type(predicate)], predicate.value, expected)
            )
            return True
        return isinstance(condition, ds.IsNotNull)

    def _passes(self, column: str, value: object) -> bool:
        return all(
            compare(value, operand) == expected
            for compare, operand, expected in self._tests[column]
        )

    def partitions(self) -> list[ds.InputPartition]:
        is_bulk = self._mode == "bulk" and self._names is None
        return [
            ds.InputPartition(shard_id)
            for shard_id in ([None] if is_bulk else range(self._n_tasks))
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        files = (
            {
                "source_file": entry.base_name,
                "size": entry.size,
                "modified_at": _EPOCH + timedelta(microseconds=entry.mtime_ns // 1000),
            }
            for entry in self._entries(partition.value)
            if entry.is_file
        )
        matching_files = (
            file for file in files if all(map(self._passes, file, file.values()))
        )
        for page in batched(matching_files, _FILES_PER_PAGE):
            yield pa.RecordBatch.from_pylist(page, _COLUMNS)

    def _entries(self, shard_id: int | None) -> Iterator[fs.FileInfo]:
        if shard_id is None:
            yield from self.system.get_file_info(fs.FileSelector(self.root))
            return
        if self._names is None:
            names = (entry.name for entry in os.scandir(self.root))
        else:
            names = (name for name in self._names if name and "/" not in name)
        shard_names = (
            name
            for name in names
            if zlib.crc32(os.fsencode(name)) % self._n_tasks == shard_id
        )
        paths = (
            f"{self.root}/{name}"
            for name in shard_names
            if self._passes("source_file", name)
        )
        for page in batched(paths, _FILES_PER_PAGE):
            yield from self.system.get_file_info(page)


class _FolderStreamReader(ds.DataSourceStreamReader):
    """Stream reader whose offsets track folder changes and whose micro-batches are full listings of the folder.

    A file moved into the folder keeps its old mtime, so mtimes can't identify new files. Every listing therefore
    re-emits all names; use `dropDuplicates` on source_file to keep only new files. A folder with its own mtime is
    relisted only after that changes. Object store folders have no mtime and are listed on every trigger.
    """

    def __init__(self, options: Mapping[str, str]):
        self._listing = _FolderBatchReader(options)

    def initialOffset(self) -> dict:
        return {"changed_by": 0}

    def latestOffset(self) -> dict:
        filesystem = self._listing.system
        now_ns = time.time_ns()
        mtime_ns = (
            filesystem.get_file_info(self._listing.root).mtime_ns
            if filesystem.type_name in _WITH_FOLDER_TIMES
            else None
        )
        return {"changed_by": min(mtime_ns + _TICK_NS, now_ns) if mtime_ns else now_ns}

    def partitions(self, start: dict, end: dict) -> list[ds.InputPartition]:
        return self._listing.partitions()

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        return self._listing.read(partition)


class FolderSource(ds.DataSource):
    """Data source that provides the schema and readers for the drop_folder format."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "source_file string, size bigint, modified_at timestamp_ntz"

    def reader(self, schema: ds.StructType) -> ds.DataSourceReader:
        return _FolderBatchReader(self.options)

    def streamReader(self, schema: ds.StructType) -> ds.DataSourceStreamReader:
        return _FolderStreamReader(self.options)


def register_folder_source(spark: SparkSession) -> None:
    """Register the format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(FORMAT)
    ):
        spark.dataSource.register(FolderSource)

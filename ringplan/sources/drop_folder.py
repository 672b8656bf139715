"""Access to the drop folders where sites deliver their reports.

Spark's file sources skip empty files and names that start with an underscore. Drop folders contain both and neither
can be ignored, so tasks list these folders with `folder_source` and open the files with Arrow.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ringplan.filesystem import Location
from ringplan.sources.folder_source import FORMAT, open_folder, register_folder_source
from ringplan.workspace import materialize

_BYTES_PER_TASK = 128 * 2**20


def _is_data_file(extension: str) -> Column:
    name = col("source_file")
    return name.endswith(f".{extension}") & ~name.startswith(".")


class DropFolder:
    """A folder on a file system accessible to all executors. Instances are serializable for use in tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._uri = Location(spark, path).uri()
        self._system, self._root = open_folder(self._uri)
        register_folder_source(spark)

    def files(
        self, spark: SparkSession, extension: str, where: Column | str = "true"
    ) -> DataFrame:
        """List source_file, size and modified_at for the non-hidden top-level files with exactly this extension.

        `where` filters on those columns. The listing is materialized so that every pass of a job sees the same files.
        """
        if self._system.get_file_info(self._root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"There is no folder {self.path}.")
        listing = spark.read.load(self._uri, FORMAT, pushdown=True)
        return materialize(
            listing.filter(_is_data_file(extension)).filter(where), "listing"
        )

    def arrivals(self, spark: SparkSession, extension: str) -> DataFrame:
        """Stream the `files` listing, deduplicated by file name. Spark's state store tracks the names already seen."""
        listing_stream = spark.readStream.load(self._uri, FORMAT)
        return listing_stream.filter(_is_data_file(extension)).dropDuplicates(
            ["source_file"]
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the folder for binary reading."""
        return self._system.open_input_file(f"{self._root}/{name}")

    def restore(self, archive: DataFrame) -> None:
        """Extract an archive table, with one (file_path, file_bytes) row per file, into the folder."""

        def extract_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file_path, content in zip(batch["file_path"], batch["file_bytes"]):
                    self._put(file_path.as_py(), content.as_buffer())
                yield batch.select(["file_path"])

        self._system.create_dir(self._root)
        extracted_paths = archive.select("file_path", "file_bytes").mapInArrow(
            extract_files, "file_path string"
        )
        extracted_paths.write.format("noop").mode("append").save()

    def _put(self, file_path: str, content: pa.Buffer) -> None:
        if file_path.startswith("/") or ".." in file_path.split("/"):
            raise ValueError(
                f"The archived path {file_path!r} leads out of its folder."
            )
        target_path = f"{self._root}/{file_path}"
        if "/" in file_path:
            self._system.create_dir(posixpath.dirname(target_path))
        # Write to a temporary file and rename it, so retried or concurrent task attempts never expose a partial file.
        temp_path = f"{self._root}/.upload-{uuid.uuid4().hex}"
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._system.move(temp_path, target_path)


def estimate_read_partitions(spark: SparkSession, n_splits: int, n_bytes: int) -> int:
    """Return a partition count that uses every core and keeps tasks short, capped at the number of splits."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _BYTES_PER_TASK)
    )
    return max(1, min(n_splits, target_partitions))

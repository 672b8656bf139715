"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any configured Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path. A catalog would resolve a relative path against its own warehouse."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, using the cluster's default scheme if none is given."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> Iterator[str]:
        """Yield the names of the directory's entries, or nothing if it doesn't exist."""
        if self.exists():
            entries = self._system.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def holds(self, text: str) -> bool:
        """Return whether the file exists and its content equals `text`."""
        return self.exists() and self.read_text() == text

    def remove(self) -> None:
        """Delete the path recursively. Use only on directories the caller has just created."""
        self._system.delete(self._path, True)

"""Read all files in a drop folder into a single DataFrame."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, avg, inline, lit, posexplode

from ringplan.sources import delimited, workbooks
from ringplan.sources.drop_folder import DropFolder

_READERS = {"csv": delimited, "xlsx": workbooks}

# Excel's column limit. More distinct headers than this indicates files with no header row.
_MAX_COLUMNS = 16_384


def _collect_headers(headers: DataFrame) -> list[str]:
    header_rows = (
        headers.select(posexplode("headers").alias("position", "name"))
        .groupBy("name")
        .agg(avg("position").alias("position"))
        .orderBy("position", "name")
        .take(_MAX_COLUMNS + 1)
    )
    if len(header_rows) > _MAX_COLUMNS:
        raise ValueError(
            f"The files have over {_MAX_COLUMNS} different headers; do they all start with one?"
        )
    return [row["name"] for row in header_rows]


class TextFolder:
    """Reader for a folder's CSV files or workbooks that snapshots the file listing and returns values as strings.

    With `iso_dates`, date-formatted workbook cells are returned as ISO 8601 strings instead of serial numbers.

    Attributes:
        files: source_file, size and modified_at of the files that match the `where` filter.
        columns: The union of all file headers, excluding any named source_file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_type: str = "csv",
        where: Column | str = "true",
        iso_dates: bool = False,
    ):
        if file_type not in _READERS:
            raise ValueError(f"file_type must be csv or xlsx, not {file_type!r}.")
        self._reader = _READERS[file_type]
        self._folder = DropFolder(spark, path)
        self._read_rows = partial(
            self._reader.read_rows,
            **({"iso_dates": iso_dates} if file_type == "xlsx" else {}),
        )
        self.files = self._folder.files(spark, file_type, where)
        self._headers = _collect_headers(self.file_headers())
        self.columns = [name for name in self._headers if name != "source_file"]

    def file_headers(self) -> DataFrame:
        """Return source_file and headers for each file."""
        return self._reader.read_headers(self._folder, self.files)

    def rows(self, only: Collection[str] | None = None) -> DataFrame:
        """Return every record with source_file and all `columns`, or just the columns in `only`."""
        selected_columns = [
            name for name in self.columns if only is None or name in only
        ]
        return self._read_rows(self._folder, self.files, selected_columns)

    def cells(self, files: DataFrame | None = None) -> DataFrame:
        """Unpivot `files` (all files by default) to one (source_file, column_name, cell) row per non-null cell."""
        aliases = [f"cell_{position}" for position in range(len(self._headers))]
        rows = self._read_rows(
            self._folder, self.files if files is None else files, self._headers
        )
        column_names = lit(self._headers).cast("array<string>").alias("column_name")
        pairs = arrays_zip(
            column_names, array(*aliases).cast("array<string>").alias("cell")
        )
        return (
            rows.toDF("source_file", *aliases)
            .select("source_file", inline(pairs))
            .filter("cell IS NOT NULL")
        )


def read_folder(
    spark: SparkSession,
    path: str,
    file_type: str = "csv",
    only: Collection[str] | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Union a folder's CSV files or workbooks by column name, tagging each row with its source_file.

    The result has a string column for every header in any file, null for rows from files that lack it. `only` selects
    a subset of those columns and avoids reading the rest. `where` filters on source_file, size or modified_at, and
    excluded files are never opened. Subfolders and hidden files are ignored. Unreadable workbooks produce no rows; use
    `workbooks.read_cells` to identify them.
    """
    return TextFolder(spark, path, file_type, where).rows(only)

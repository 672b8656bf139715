"""Reader that parses the first sheet of each XLSX workbook on the executors.

A workbook is a zip archive and is not splittable, but the format limits a sheet to about a million rows.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from ringplan.functions.dates import DAYS_TO_1904, serial_to_iso_string
from ringplan.functions.text import trimmed_or_null
from ringplan.sources.drop_folder import DropFolder, estimate_read_partitions

# (text, is_number, date_shift); see `read_cells`.
_Cell = tuple[str, bool, int | None]

# IDs of the built-in date formats, including those for East Asian locales.
_DATE_FORMAT_IDS = frozenset(
    map(str, (14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 54, 57, 58))
)
# Matches literals, padding, colours, conditions and locales in a number format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')

# Errors raised when parsing lock files, truncated uploads and other invalid workbooks in memory. I/O errors from
# fetching a file occur earlier and fail the task, so that Spark retries it.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Approximate size ratio of a sheet's uncompressed XML to its zipped workbook.
_UNPACKED_FACTOR = 10
_BATCH_ROWS = 10_000


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that `part` references, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return parts


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a string item, which contains either plain text or rich text runs."""
    return "".join(
        part.findtext(f"{namespace}t", "")
        for part in [item, *item.findall(f"{namespace}r")]
    )


def _find_date_styles(style_sheet: ElementTree.Element) -> Iterator[str]:
    """Yield the indexes of cell styles with a date format, excluding time-only and duration formats."""
    codes = {
        fmt.get("numFmtId"): fmt.get("formatCode", "")
        for fmt in style_sheet.findall("{*}numFmts/{*}numFmt")
    }
    for index, style in enumerate(style_sheet.findall("{*}cellXfs/{*}xf")):
        code = codes.get(
            style.get("numFmtId"),
            "d" if style.get("numFmtId") in _DATE_FORMAT_IDS else "",
        )
        if re.search("d|mmm|yy", _FORMAT_LITERALS.sub("", code), re.IGNORECASE):
            yield str(index)


def _read_date_shifts(
    archive: zipfile.ZipFile, workbook: ElementTree.Element, parts: Mapping[str, str]
) -> dict[str, int]:
    """Map each date style to its date_shift. Missing or corrupt styles don't prevent reading the values."""
    is_1904 = any(
        entry.get("date1904") in ("1", "true")
        for entry in workbook.findall("{*}workbookPr")
    )
    try:
        date_styles = _find_date_styles(
            ElementTree.fromstring(archive.read(parts["styles"]))
        )
    except _DAMAGE:
        return {}
    return dict.fromkeys(date_styles, DAYS_TO_1904 if is_1904 else 0)


def _parse_cell(
    element: ElementTree.Element,
    namespace: str,
    shared_strings: Sequence[str],
    date_shifts: Mapping[str, int],
) -> _Cell | None:
    cell_type = element.get("t", "n")
    value = element.findtext(f"{namespace}v", "")
    if cell_type == "inlineStr":
        value = "".join(
            _parse_string_item(item, namespace)
            for item in element.findall(f"{namespace}is")
        )
    elif cell_type == "s":
        value = (
            shared_strings[int(value)]
            if value.isdigit() and int(value) < len(shared_strings)
            else ""
        )
    elif cell_type == "b" and value:
        value = "TRUE" if value == "1" else "FALSE"
    elif cell_type == "e":
        return "", False, None
    elif cell_type == "n" and value:
        return value, True, date_shifts.get(element.get("s", "0"))
    return (value, False, None) if value else None


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, _Cell]]]:
    """Yield (row number, cells by column number) for each non-empty row of the first sheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_path)
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    namespace = first_sheet.tag.removesuffix("sheet")
    (relationship_id,) = (
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    )
    string_table = (
        ElementTree.fromstring(archive.read(parts["sharedStrings"]))
        if "sharedStrings" in parts
        else []
    )
    shared_strings = [_parse_string_item(item, namespace) for item in string_table]
    date_shifts = _read_date_shifts(archive, workbook, parts)

    row_number = 0
    for _, row in ElementTree.iterparse(archive.open(parts[relationship_id])):
        if row.tag == f"{namespace}row":
            row_number = int(row.get("r", row_number + 1))
            column = 0
            cells = {}
            for element in row.findall(f"{namespace}c"):
                column = _parse_column_number(element.get("r", "")) or column + 1
                if cell := _parse_cell(element, namespace, shared_strings, date_shifts):
                    cells[column] = cell
            row.clear()
            if cells:
                yield row_number, cells


def _read_header(rows: Iterator[tuple[int, dict[int, _Cell]]]) -> dict[str, int]:
    """Consume the first row and map header names to column numbers, keeping the leftmost of any duplicates."""
    _, cells = next(rows, (0, {}))
    header = {}
    for column, (name, *_) in cells.items():
        header.setdefault(name, column)
    return header


def _iter_file_contents(
    folder: DropFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for name in batch["source_file"].to_pylist():
            with folder.open(name) as file:
                yield name, file.read()


def _repartition_files(files: DataFrame) -> DataFrame:
    n_files, n_bytes = files.agg(count("*"), F.sum("size")).first()
    n_partitions = estimate_read_partitions(
        files.sparkSession, n_files, (n_bytes or 0) * _UNPACKED_FACTOR
    )
    return files.select("source_file").repartition(n_partitions)


def read_headers(folder: DropFolder, files: DataFrame) -> DataFrame:
    """Return source_file and headers for each listed file. Invalid workbooks have no headers."""

    def extract_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in _iter_file_contents(folder, batches):
            try:
                headers = list(_read_header(_iter_first_sheet_rows(content)))
            except _DAMAGE:
                headers = []
            yield pa.record_batch(
                {
                    "source_file": [name],
                    "headers": pa.array([headers], pa.list_(pa.string())),
                }
            )

    return _repartition_files(files).mapInArrow(
        extract_headers, "source_file string, headers array<string>"
    )


def read_cells(
    folder: DropFolder, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return source_file, sheet_row, cells and problem for every non-empty row below the header.

    `cells` contains text, is_number and date_shift for each requested column, in order. date_shift is set only for
    date-formatted numbers and is the day offset that converts the serial to the 1900 date system. A file that can't be
    fully parsed produces no data rows, only a single row with a null sheet_row and the error in `problem`.
    """
    cell_type = pa.struct(
        {"text": pa.string(), "is_number": pa.bool_(), "date_shift": pa.int32()}
    )
    schema = pa.schema(
        {
            "source_file": pa.string(),
            "sheet_row": pa.int32(),
            "cells": pa.list_(cell_type),
            "problem": pa.string(),
        }
    )

    def read_workbook(name: str, content: bytes) -> list[pa.RecordBatch]:
        try:
            rows = _iter_first_sheet_rows(content)
            positions = list(map(_read_header(rows).get, columns))
            records = (
                {
                    "source_file": name,
                    "sheet_row": row_number,
                    "cells": list(map(cells.get, positions)),
                }
                for row_number, cells in rows
            )
            return [
                pa.RecordBatch.from_pylist(chunk, schema)
                for chunk in batched(records, _BATCH_ROWS)
            ]
        except _DAMAGE as error:
            return [
                pa.RecordBatch.from_pylist(
                    [{"source_file": name, "problem": repr(error)}], schema
                )
            ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in _iter_file_contents(folder, batches):
            yield from read_workbook(name, content)

    cell_ddl = "struct<text: string, is_number: boolean, date_shift: int>"
    return _repartition_files(files).mapInArrow(
        read_partition,
        f"source_file string, sheet_row int, cells array<{cell_ddl}>, problem string",
    )


def read_rows(
    folder: DropFolder,
    files: DataFrame,
    columns: Sequence[str],
    iso_dates: bool = False,
) -> DataFrame:
    """Return source_file and the requested columns, as trimmed strings, from all readable workbooks.

    Dates are returned as serial numbers. With `iso_dates`, date-formatted cells become ISO 8601 strings where possible.
    """

    def format_cell(cell: Column) -> Column:
        text = trimmed_or_null(cell["text"])
        iso_date = when(
            cell["date_shift"].isNotNull(),
            serial_to_iso_string(cell["text"].try_cast("double") + cell["date_shift"]),
        )
        return coalesce(iso_date, text) if iso_dates else text

    string_columns = (
        format_cell(col("cells")[position]) for position in range(len(columns))
    )
    valid_rows = read_cells(folder, files, columns).filter(col("problem").isNull())
    return valid_rows.select("source_file", *string_columns).toDF(
        "source_file", *columns
    )

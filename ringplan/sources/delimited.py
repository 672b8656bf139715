"""Reader for CSV exports whose header and delimiter vary from file to file.

Spark's CSV source matches columns across files by position and accepts a single delimiter, which would silently swap
metrics. Instead, Arrow parses each file against its own header on the executors, and Spark expressions handle the
remaining transformations.
"""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, last, least, lit, sequence, when

from ringplan.functions.numbers import zero_if_null
from ringplan.functions.text import trimmed_or_null
from ringplan.sources.drop_folder import DropFolder, estimate_read_partitions

# Candidate delimiters, in tie-break order when several occur equally often in the header.
_DELIMITERS = ",;\t|"
_MISSING_MARKERS = ("", "NA")

# Larger files are divided into splits of this size and read in parallel.
PIECE_BYTES = 8 * 2**20


def _parse_records(lines: Iterator[bytes], delimiter: str) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return csv.reader(
        (line.decode(errors="replace") for line in lines), delimiter=delimiter
    )


class _CsvFileReader:
    """Reader for the splits of one open CSV file. A split consists of the lines that start within a byte range."""

    def __init__(self, file: pa.NativeFile):
        self._file = io.BufferedReader(file)
        first_lines = self._piece(0, 1).splitlines(keepends=True) or [b""]
        self._delimiter = max(
            _DELIMITERS, key=lambda candidate: first_lines[0].count(candidate.encode())
        )
        self.header = next(
            _parse_records(chain(first_lines, self._further_lines()), self._delimiter)
        )
        # A quote opens a quoted field only at the start of the field.
        quote_pattern = rf'(?<=[^{self._delimiter}\r\n])"|"(?:[^"]++|"")*+"'
        self._is_closed = re.compile(
            rf'(?:[^"]++|{quote_pattern})*+'.encode()
        ).fullmatch
        self._first_record = re.compile(
            rf'(?:[^"\r\n]++|{quote_pattern})*+'.encode()
        ).match

    def _piece(self, start: int, end: int) -> bytes:
        self._file.seek(max(start - 1, 0))
        if start:
            self._file.readline()
        data = self._file.read(max(end - self._file.tell(), 0))
        if data and not data.endswith(b"\n"):
            data += self._file.readline()
        return data if start else data.removeprefix("\N{BYTE ORDER MARK}".encode())

    def _further_lines(self) -> Iterator[bytes]:
        # Iterating over a binary file splits on LF only, but CR is also a line terminator.
        return (
            line for chunk in self._file for line in chunk.splitlines(keepends=True)
        )

    def ends_in_quotes(self, start: int, end: int) -> tuple[bool, bool]:
        """Return whether a split ends inside a quoted field, for each starting state: (unquoted, quoted)."""
        data = self._piece(start, end)
        return not self._is_closed(data), not self._is_closed(b'"' + data)

    def _whole_records(self, start: int, end: int, in_quotes: bool) -> bytes:
        """Read the complete records that start in a split, even if they end in a later split."""
        data = self._piece(start, end)
        parts = [b'"' + data if data and in_quotes else data]
        if not self._is_closed(parts[0]):
            for line in chain(self._further_lines(), [b'"']):
                parts.append(line)
                if self._is_closed(b'"' + line):
                    break
        records = b"".join(parts)
        return (
            records[self._first_record(records).end() :]
            if in_quotes or start == 0
            else records
        )

    def cells(self, start: int, end: int, in_quotes: bool) -> pa.Table:
        """Parse a split into one column per header. Only rows with the wrong field count fall back to Python's parser."""
        # The leading newline stops the parser from rejecting an empty split or treating the start of a field as a byte
        # order mark.
        csv_bytes = (
            b"\n"
            + self._whole_records(start, end, in_quotes)
            .decode(errors="replace")
            .encode()
        )
        names = [str(position) for position in range(len(self.header) or 1)]
        ragged_rows = []
        table = arrow_csv.read_csv(
            pa.BufferReader(csv_bytes),
            arrow_csv.ReadOptions(
                column_names=names, use_threads=False, block_size=len(csv_bytes) + 1
            ),
            arrow_csv.ParseOptions(
                delimiter=self._delimiter,
                newlines_in_values=True,
                invalid_row_handler=lambda row: ragged_rows.append(row.text.encode())
                or "skip",
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()), check_utf8=False
            ),
        )
        reparsed = [
            dict(zip(names, record))
            for record in _parse_records(iter(ragged_rows), self._delimiter)
        ]
        return (
            pa.concat_tables([table, pa.Table.from_pylist(reparsed, table.schema)])
            if reparsed
            else table
        )


def read_headers(folder: DropFolder, files: DataFrame) -> DataFrame:
    """Return source_file and headers for each listed file, reading only the header. Empty files have no headers."""

    def append_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = []
            for name in batch["source_file"].to_pylist():
                with folder.open(name) as file:
                    headers.append(_CsvFileReader(file).header)
            yield batch.append_column(
                "headers", pa.array(headers, pa.list_(pa.string()))
            )

    file_names = files.select("source_file").repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    return file_names.mapInArrow(
        append_headers, "source_file string, headers array<string>"
    )


def _with_quote_state(folder: DropFolder, splits: DataFrame) -> DataFrame:
    """Add an in_quotes column that flags splits starting inside a multiline quoted field.

    Each split is scanned once for both starting states. A split either preserves the quote state, toggles it, or resets
    it to a fixed value, so the actual starting states follow from a running count of toggles since the last reset.
    """

    def scan_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_states = []
            for split in batch.to_pylist():
                with folder.open(split["source_file"]) as file:
                    end_states.append(
                        _CsvFileReader(file).ends_in_quotes(
                            split["start"], split["end"]
                        )
                    )
            yield batch.append_column(
                "ends_in_quotes", pa.array(end_states, pa.list_(pa.bool_()))
            )

    file_window = Window.partitionBy("source_file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted = col("ends_in_quotes")[0]
    end_if_quoted = col("ends_in_quotes")[1]
    n_toggles = zero_if_null(
        F.sum((end_if_unquoted & ~end_if_quoted).cast("int")).over(preceding_window)
    )
    reset_offset = when(
        end_if_unquoted == end_if_quoted, end_if_unquoted.cast("int") + col("flips")
    )
    in_quotes = (
        zero_if_null(last(reset_offset, ignorenulls=True).over(preceding_window))
        + col("flips")
    ) % 2 == 1
    return (
        splits.mapInArrow(
            scan_quote_states,
            "source_file string, start bigint, end bigint, ends_in_quotes array<boolean>",
        )
        .withColumn("flips", n_toggles)
        .select(*splits.columns, in_quotes.alias("in_quotes"))
    )


def _plan_file_splits(
    folder: DropFolder, files: DataFrame, split_bytes: int
) -> DataFrame:
    size = col("size")
    n_splits, n_bytes, max_size = files.agg(
        F.sum(ceil(size / split_bytes)), F.sum(size), F.max(size)
    ).first()
    n_partitions = estimate_read_partitions(
        files.sparkSession, n_splits or 0, n_bytes or 0
    )

    def split_files(df: DataFrame) -> DataFrame:
        offsets = df.withColumn(
            "start", explode(sequence(lit(0), size - 1, lit(split_bytes)))
        )
        return offsets.select(
            "source_file", "start", least(col("start") + split_bytes, size).alias("end")
        )

    splits = split_files(files.filter(size.between(1, split_bytes))).withColumn(
        "in_quotes", lit(False)
    )
    if (max_size or 0) > split_bytes:
        large_file_splits = split_files(files.filter(size > split_bytes)).repartition(
            n_partitions
        )
        splits = splits.unionByName(_with_quote_state(folder, large_file_splits))
    return splits.repartition(n_partitions)


def read_rows(
    folder: DropFolder,
    files: DataFrame,
    columns: Sequence[str],
    split_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Return source_file and the requested columns, as trimmed strings, for every record in the listed files.

    Empty and 'NA' values become null, as do fields missing from short rows and columns missing from a file.
    """
    # Use positional aliases, since some headers are ambiguous to Spark, such as two that differ only in case.
    aliases = [f"cell_{position}" for position in range(len(columns))]

    def read_split(
        source_file: str, start: int, end: int, in_quotes: bool
    ) -> list[pa.RecordBatch]:
        with folder.open(source_file) as file:
            reader = _CsvFileReader(file)
            table = reader.cells(start, end, in_quotes)
        by_header = dict(reversed(list(zip(reader.header, table.columns))))
        nulls = pa.nulls(len(table), pa.string())
        arrays = [
            pa.repeat(source_file, len(table)),
            *(by_header.get(name, nulls) for name in columns),
        ]
        return pa.table(arrays, ["source_file", *aliases]).to_batches()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from read_split(**split)

    return (
        _plan_file_splits(folder, files, split_bytes)
        .mapInArrow(
            read_partition,
            ", ".join(f"{name} string" for name in ["source_file", *aliases]),
        )
        .select(
            "source_file",
            *(trimmed_or_null(col(alias), _MISSING_MARKERS) for alias in aliases),
        )
        .toDF("source_file", *columns)
    )

"""Read a drop folder into a single typed DataFrame, inferring the schema from all of its cells.

A single pass counts cells by file, column and type. The counts are additive, so splits and files can be merged in any
order, and at each level the inferred type is the first one compatible with all cells. There is no sampling: a single
word in the last row of the last file makes its column a string column instead of being cast to null.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from ringplan.functions.cell_types import CELL_TYPES, infer_cell_type, read_as
from ringplan.sources.folders import TextFolder
from ringplan.workspace import materialize


def _count_matching_cells(cell_type: str) -> Column:
    return sum(col(f"n_{kind}") for kind in CELL_TYPES[cell_type])


def _infer_type_from_counts(min_cells: Column) -> Column:
    """Return the first type compatible with at least `min_cells` of the counted cells, or null if there are none."""
    return coalesce(
        *(
            when(_count_matching_cells(name) >= greatest(min_cells, lit(1)), name)
            for name in CELL_TYPES
        )
    )


class TypedFolder:
    """Reader that infers column types for a folder's CSV files or workbooks and casts the rows to those types.

    Files, headers and nulls are handled as in `read_folder`. Workbooks store dates as numbers: date-formatted cells are
    inferred as dates, or as timestamps if they have a time component, and all other numeric cells as numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_type: str = "csv",
        where: Column | str = "true",
    ):
        self._text = TextFolder(spark, path, file_type, where, iso_dates=True)

    @cached_property
    def _file_counts(self) -> DataFrame:
        # Include headers as null cells so that columns with no values are still listed.
        headers = self._text.file_headers().select(
            "source_file", explode("headers").alias("column_name")
        )
        cell_types = self._text.cells().select(
            "source_file", "column_name", infer_cell_type(col("cell")).alias("kind")
        )
        counts = (
            cell_types.unionByName(headers, allowMissingColumns=True)
            .groupBy("source_file", "column_name")
            .agg(
                *(
                    count_if(col("kind") == kind).alias(f"n_{kind}")
                    for kind in CELL_TYPES
                )
            )
            .withColumn("n_values", _count_matching_cells("string"))
            .withColumn("file_type", _infer_type_from_counts(col("n_values")))
        )
        return materialize(counts, "cell-counts")

    @cached_property
    def column_types(self) -> DataFrame:
        """Three inferred types per column_name, all null for columns with no values. `TextFolder` caps the row count.

        folder_type fits all cells, main_type fits more than half, and usual_type is the most common per-file type.
        """
        n_files_by_type = {
            name: count_if(col("file_type") == name) for name in CELL_TYPES
        }
        max_count = greatest(*n_files_by_type.values(), lit(1))
        totals = self._file_counts.groupBy("column_name").agg(
            *(
                F.sum(f"n_{kind}").alias(f"n_{kind}")
                for kind in (*CELL_TYPES, "values")
            ),
            coalesce(
                *(
                    when(count == max_count, name)
                    for name, count in n_files_by_type.items()
                )
            ).alias("usual_type"),
        )
        return totals.select(
            "column_name",
            _infer_type_from_counts(col("n_values")).alias("folder_type"),
            "usual_type",
            _infer_type_from_counts(expr("n_values div 2 + 1")).alias("main_type"),
        )

    def file_types(self) -> DataFrame:
        """Return the value count and inferred type per file and column, flagging types that differ from usual_type."""
        is_mismatch = coalesce(col("file_type") != col("usual_type"), lit(False)).alias(
            "disagrees"
        )
        return self._with_column_types(self._file_counts).select(
            "source_file",
            "column_name",
            "n_values",
            "file_type",
            "folder_type",
            "usual_type",
            is_mismatch,
        )

    def misfits(self) -> DataFrame:
        """Count, per file, the values that can't be cast to their column's main_type. Rereads only affected files."""
        n_valid = coalesce(
            *(
                when(col("main_type") == name, _count_matching_cells(name))
                for name in CELL_TYPES
            )
        )
        affected_columns = self._with_column_types(self._file_counts).filter(
            n_valid < col("n_values")
        )
        affected_files = materialize(
            self._text.files.join(affected_columns, "source_file", "left_semi"),
            "spoilt-files",
        )
        cells = self._with_column_types(self._text.cells(affected_files))
        cast_checks = (
            when(col("main_type") == name, read_as(col("cell"), name).isNotNull())
            for name in CELL_TYPES
        )
        invalid_cells = cells.filter(~coalesce(*cast_checks))
        return invalid_cells.groupBy(
            "source_file", "column_name", "main_type", "cell"
        ).agg(F.count("*").alias("n_cells"))

    def rows(self, type_overrides: Mapping[str, str] | None = None) -> DataFrame:
        """Return source_file and all columns cast to folder_type (string for empty columns), without losing values.

        `type_overrides` maps headers to explicit types. Values that can't be cast to an overridden type become null.
        """
        if unknown_columns := set(type_overrides or ()) - set(self._text.columns):
            raise ValueError(f"No file has the headers {sorted(unknown_columns)}.")
        inferred = dict(
            self.column_types.select(
                "column_name", coalesce("folder_type", lit("string"))
            ).collect()
        )
        types = [
            "string",
            *map((inferred | dict(type_overrides or {})).get, self._text.columns),
        ]
        raw_df = self._text.rows()
        # Use positional aliases to distinguish headers that differ only in case.
        aliased_df = raw_df.toDF(*map(str, range(len(types))))
        return aliased_df.select(
            *map(read_as, map(col, aliased_df.columns), types)
        ).toDF(*raw_df.columns)

    def _with_column_types(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.column_types), "column_name")

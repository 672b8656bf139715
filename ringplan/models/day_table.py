"""A lookup table that stores day-level features once per day, so each scan transfers only row-level features."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, unix_date

from ringplan.operators.reduction import to_matrix, to_double_array

# Rows without a date are grouped under this epoch day.
_NULL_DAY_SENTINEL = -(2**31)


def _epoch_day(date_column: str | None) -> Column:
    return (
        coalesce(unix_date(date_column), lit(_NULL_DAY_SENTINEL))
        if date_column
        else lit(_NULL_DAY_SENTINEL)
    ).alias("day")


@dataclass(frozen=True)
class DayTable:
    """A sorted per-day lookup table for training data. With one entry per day, it fits in every task's memory.

    Attributes:
        daily: Boolean mask of the `inputs` that depend only on the date. The others are row-level features.
        days, counts: The epoch day and row count of each day.
        values: Day-level feature values, with shape (n_daily_features, n_days).
        mean_label: The mean of `label` over all rows, or 0 if there are none.
    """

    inputs: Sequence[str]
    date_column: str | None
    daily: np.ndarray
    days: np.ndarray
    counts: np.ndarray
    values: np.ndarray
    mean_label: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        date_column: str | None,
        daily_inputs: Collection[str],
    ) -> "DayTable":
        """Build the table in one scan. Without `date_column`, all rows share one day and all features are row-level."""
        daily_columns = [
            name for name in inputs if date_column and name in daily_inputs
        ]
        aggregations = (
            count("*"),
            F.sum(col("label").cast("double")),
            to_double_array(map(first, daily_columns)),
        )
        per_day = (
            df.groupBy(_epoch_day(date_column))
            .agg(*aggregations)
            .toArrow()
            .sort_by("day")
        )
        days, counts, label_sums = (column.to_numpy() for column in per_day.columns[:3])
        values = to_matrix(
            per_day.column(3).combine_chunks(), len(daily_columns)
        ).T.copy()
        daily_mask = np.array([name in daily_columns for name in inputs])
        return cls(
            inputs,
            date_column,
            daily_mask,
            days,
            counts,
            values,
            float(label_sums.sum() / max(counts.sum(), 1)),
        )

    @property
    def n_rows(self) -> int:
        return int(self.counts.sum())

    @property
    def own_inputs(self) -> list[str]:
        return [name for name, is_daily in zip(self.inputs, self.daily) if not is_daily]

    def columns(self) -> list[Column]:
        """Return the day key and row-level columns that a task needs to reconstruct all features."""
        row_features = (
            col(name).cast("double").alias(f"own_{i}")
            for i, name in enumerate(self.own_inputs)
        )
        return [_epoch_day(self.date_column), *row_features]

    def read(self, batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's index into this table and the row-level features (feature, row) of a batch of `columns`."""
        row_features = [
            batch[f"own_{i}"].to_numpy(zero_copy_only=False)
            for i in range(len(self.own_inputs))
        ]
        return self.days.searchsorted(batch["day"].to_numpy()), np.reshape(
            row_features, (len(row_features), len(batch))
        )

    def spread(
        self,
        day_features: np.ndarray,
        day_indices: np.ndarray,
        row_features: np.ndarray,
    ) -> np.ndarray:
        """Combine day-level values or bins with the output of `read` into an (n_features, n_rows) matrix."""
        matrix = np.empty((len(self.inputs), len(day_indices)), row_features.dtype)
        matrix[self.daily], matrix[~self.daily] = (
            day_features.take(day_indices, axis=1),
            row_features,
        )
        return matrix

    def points(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the full (n_features, n_rows) feature matrix for a batch of `columns`."""
        return self.spread(self.values, *self.read(batch))

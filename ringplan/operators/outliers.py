"""Outlier cleaning and seasonal decomposition of each group's weekday series.

A series holds one group's rows for one weekday, so it has one value per week and a period of 7 spans seven weeks.
Spark collects each series into an array, bounded in length by the date range, and tasks smooth the arrays in batches.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline_outer,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ringplan.operators import smoothing
from ringplan.operators.partitioning import heavy_task_count
from ringplan.operators.series import Series, with_weekday

_PASSES = 2
# An outlier's residual lies more than this many interquartile ranges outside the quartiles.
_FENCE = 3
# Minimum seasonal strength at which a series is seasonally adjusted before outlier detection.
_STRONG_SEASON = 0.6
# A level shift is a jump in the running median larger than this multiple of the median absolute first difference.
_SHIFT = 3

# Series are padded to a multiple of this length and smoothed in blocks that fit in the CPU cache.
_WIDTH_STEP = 56
_BLOCK_CELLS = 2**15

# Takes a matrix of series and a mask of non-padding entries; returns one matrix per output column.
_Kernel = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def _noise_estimation_values(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values used to estimate noise, excluding NaNs and runs of zeros (inactive periods)."""
    nonzero = np.pad(np.nan_to_num(values) != 0, ((0, 0), (1, 1)))
    return ~np.isnan(values) & (nonzero[:, :-2] | nonzero[:, 1:-1] | nonzero[:, 2:])


def _trend(
    adjusted: np.ndarray, telling: np.ndarray, suspect: np.ndarray
) -> np.ndarray:
    """Fit a smooth trend that preserves level shifts, such as when a group opens, pauses or closes."""
    median = smoothing.running_median(adjusted)
    diffs, median_diffs = (
        np.diff(matrix, prepend=np.nan) for matrix in (adjusted, median)
    )
    noise_scale = smoothing.quantile(np.where(telling, np.abs(diffs), np.nan), 0.5)
    shifts = np.cumsum(
        np.where(np.abs(median_diffs) > _SHIFT * noise_scale, median_diffs, 0), axis=1
    )
    # The super smoother isn't robust: an unreplaced spike would distort the fit and get its neighbours flagged too.
    return shifts + smoothing.super_smooth(np.where(suspect, median, adjusted) - shifts)


def _clean_outliers(
    values: np.ndarray, present: np.ndarray, period: int
) -> tuple[np.ndarray, ...]:
    noise_mask = _noise_estimation_values(values)
    is_outlier = np.zeros_like(present)
    cleaned = np.where(present, smoothing.interpolate(values), np.nan)
    min_iqr = smoothing.estimate_noise_floor(values)
    for _ in range(_PASSES):
        initial_trend, seasonal, weights = smoothing.decompose(
            cleaned, noise_mask, period
        )
        adjusted = cleaned - seasonal * (
            smoothing.seasonal_strength(cleaned - initial_trend, seasonal)
            >= _STRONG_SEASON
        )
        residual = np.where(
            np.isnan(values),
            np.nan,
            adjusted - _trend(adjusted, noise_mask, present & (weights == 0)),
        )
        # Test every value, but exclude inactive periods from the quartiles because they would collapse the IQR to zero.
        q1, q3 = (
            smoothing.quantile(np.where(noise_mask, residual, np.nan), q)
            for q in (0.25, 0.75)
        )
        margin = _FENCE * np.maximum(q3 - q1, min_iqr)
        is_outlier |= (residual < q1 - margin) | (residual > q3 + margin)

        inliers = np.where(is_outlier, np.nan, values)
        imputed = smoothing.interpolate(inliers - seasonal) + seasonal
        imputed = imputed.clip(
            smoothing.quantile(inliers, 0), smoothing.quantile(inliers, 1)
        )
        cleaned = np.where(present & np.isnan(inliers), imputed, inliers)
    return cleaned, is_outlier, smoothing.centred_mean(cleaned)


def _decompose(
    values: np.ndarray, present: np.ndarray, period: int
) -> tuple[np.ndarray, ...]:
    # Centring makes a constant series exactly zero, so rounding error isn't mistaken for seasonality.
    level = smoothing.quantile(values, 0.5)
    centred = np.where(present, smoothing.interpolate(values - level), np.nan)
    trend, seasonal, _ = smoothing.decompose(
        centred, _noise_estimation_values(values), period
    )
    strength = smoothing.seasonal_strength(centred - trend, seasonal)
    seasonal, strength = (
        np.where(np.isnan(centred), np.nan, output) for output in (seasonal, strength)
    )
    return level + trend, seasonal, values - level - trend - seasonal, strength


def _apply_kernel_to_lists(
    kernel: _Kernel, lengths: np.ndarray, values: np.ndarray, n_outputs: int
) -> np.ndarray:
    """Apply a kernel to the series concatenated in `values`, batching series of similar length."""
    starts = np.cumsum(lengths) - lengths
    results = np.empty((n_outputs, len(values)))
    # Padding depends only on a series' own length, so the rest of the batch can't affect even its rounding.
    widths = _WIDTH_STEP * np.ceil(lengths / _WIDTH_STEP).astype(int)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        for block in np.array_split(
            bucket, min(len(bucket), 1 + len(bucket) * width // _BLOCK_CELLS)
        ):
            present = np.arange(width) < lengths[block, None]
            indices = (starts[block, None] + np.arange(width))[present]
            matrix = np.full(present.shape, np.nan)
            matrix[present] = values[indices]
            results[:, indices] = [
                output[present] for output in kernel(matrix, present)
            ]
    return results


def _apply_per_series(
    panel: DataFrame, series: Series, kernel: _Kernel, output_cols: list[str]
) -> DataFrame:
    """Add weekday_no and the kernel's outputs to every panel row. Outputs are doubles, with NaN converted to null."""

    @arrow_udf(
        ArrayType(StructType([StructField(name, DoubleType()) for name in output_cols]))
    )
    def apply_kernel(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        results = _apply_kernel_to_lists(
            kernel,
            lengths,
            batch.flatten().to_numpy(zero_copy_only=False),
            len(output_cols),
        )
        rows = pa.StructArray.from_arrays(
            [pa.array(column, from_pandas=True) for column in results], output_cols
        )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), rows)

    series_keys = [*series.keys, "weekday_no"]
    passthrough_cols = [
        name for name in panel.columns if name not in (*series_keys, series.date)
    ]
    return (
        with_weekday(panel, series)
        .repartition(heavy_task_count(panel), *series_keys)
        .groupBy(*series_keys)
        .agg(
            sort_array(collect_list(struct(series.date, *passthrough_cols))).alias(
                "_days"
            )
        )
        .withColumn(
            "_results", apply_kernel(col("_days")[series.value].cast("array<double>"))
        )
        .select(*series_keys, inline_outer(arrays_zip("_days", "_results")))
        .select(*series_keys, "_days.*", "_results.*")
    )


def _validate_period(period: int) -> None:
    if period < 2:
        raise ValueError(f"A season must span at least 2 rows, not {period}.")


def clean_and_smooth(panel: DataFrame, series: Series, period: int = 7) -> DataFrame:
    """Add clean_volume, is_outlier and weekday_avg (the models' training target).

    Outliers are detected from the residuals around a smooth trend, after removing any strong seasonality with a cycle
    of `period` rows. Nulls and constant series are never flagged. clean_volume replaces outliers and nulls by
    interpolating the remaining values, and is null only if the entire series is null.

    weekday_avg is the mean of clean_volume over the series' previous, current and next row. It looks one week ahead,
    so a holdout split made afterwards has some data leakage and gives slightly optimistic results.
    """
    _validate_period(period)
    cleaned_df = _apply_per_series(
        panel,
        series,
        partial(_clean_outliers, period=period),
        ["clean_volume", "is_outlier", "weekday_avg"],
    )
    return cleaned_df.withColumn("is_outlier", col("is_outlier") == 1)


def decompose(panel: DataFrame, series: Series, period: int = 7) -> DataFrame:
    """Add the additive trend, seasonal and remainder components, plus each series' seasonal_strength and is_seasonal.

    is_seasonal indicates whether the first pass of `clean_and_smooth` seasonally adjusts the series.
    """
    _validate_period(period)
    output_cols = ["trend", "seasonal", "remainder", "seasonal_strength"]
    components_df = _apply_per_series(
        panel, series, partial(_decompose, period=period), output_cols
    )
    return components_df.withColumn(
        "is_seasonal", col("seasonal_strength") >= _STRONG_SEASON
    )

"""Forecast accuracy metrics and prediction intervals."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lag,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from ringplan.operators.joins import join_lookup
from ringplan.operators.series import Series
from ringplan.workspace import materialize

# Standard normal quantile for a two-sided 95% interval.
_Z_95 = 1.959964


def compute_residuals(df: DataFrame, actual_column: str) -> DataFrame:
    """Add `residual` (actual minus prediction), dropping rows where either value is null."""
    valid_df = df.filter(col(actual_column).isNotNull() & col("prediction").isNotNull())
    return valid_df.withColumn("residual", col(actual_column) - col("prediction"))


def accuracy_metrics(
    df: DataFrame, series: Series, model_keys: Sequence[str]
) -> DataFrame:
    """Compute n_rows, mae, mape, mase, smape, rmse and rsq per model, comparing `prediction` with the series value.

    Terms that would divide by zero are skipped, and a metric with no terms is null. mase (Hyndman and Koehler 2006)
    is scaled by the mean absolute change between a group's consecutive scored days; rsq is the squared correlation.
    """
    model_series = replace(series, keys=(*model_keys, *series.keys))
    return summarize_errors(
        with_absolute_changes(compute_residuals(df, series.value), model_series),
        series,
        model_keys,
    )


def with_absolute_changes(df: DataFrame, series: Series) -> DataFrame:
    """Drop rows with a null value and add `change`, the absolute difference from the series' previous value."""
    actual = col(series.value)
    return df.filter(actual.isNotNull()).withColumn(
        "change", F.abs(actual - lag(actual).over(series.by_date()))
    )


def summarize_errors(
    df: DataFrame, series: Series, model_keys: Sequence[str]
) -> DataFrame:
    """Compute `accuracy_metrics` from `with_absolute_changes` output. Models scoring the same days can share it."""
    actual = col(series.value)
    prediction = col("prediction")
    abs_error = F.abs("residual")
    # In ANSI mode, corr() fails on a constant column instead of returning null.
    rsq = try_divide(
        covar_pop(actual, prediction) ** 2, var_pop(actual) * var_pop(prediction)
    )
    return (
        compute_residuals(df, series.value)
        .groupBy(*model_keys)
        .agg(
            count("*").alias("n_rows"),
            avg(abs_error).alias("mae"),
            (100 * avg(try_divide(abs_error, F.abs(actual)))).alias("mape"),
            try_divide(avg(abs_error), avg("change")).alias("mase"),
            (
                100 * avg(try_divide(2 * abs_error, F.abs(actual) + F.abs(prediction)))
            ).alias("smape"),
            sqrt(avg(abs_error * abs_error)).alias("rmse"),
            when(rsq > 1, 1.0).otherwise(rsq).alias("rsq"),
        )
    )


def with_prediction_bands(
    predictions_df: DataFrame,
    calibration_df: DataFrame,
    series: Series,
    model_keys: Sequence[str],
) -> DataFrame:
    """Add conf_lo and conf_hi, a normal 95% prediction interval sized per model from residuals in `calibration_df`.

    The standard deviation is computed over the residuals and their negations, so a biased model gets a wider interval.
    """
    variance = 2 * F.sum(col("residual") ** 2) / (2 * count("*") - 1)
    widths_df = (
        compute_residuals(calibration_df, series.value)
        .groupBy(*model_keys)
        .agg((_Z_95 * sqrt(variance)).alias("_half"))
    )
    prediction = col("prediction")
    half_width = col("_half")
    return (
        join_lookup(
            predictions_df,
            materialize(widths_df, "band-widths"),
            model_keys,
            spread_by=series.row_key,
        )
        .withColumns(
            {"conf_lo": prediction - half_width, "conf_hi": prediction + half_width}
        )
        .drop("_half")
    )


def union_with_actuals(
    predictions_df: DataFrame,
    panel_df: DataFrame,
    series: Series,
    reference_column: str = "",
) -> DataFrame:
    """Union the non-null actuals with every model's predictions in long format for charting.

    The last column is the day's actual, or the panel's `reference_column` if given. It is joined from the panel if the
    predictions don't already have it.
    """
    value = col(series.value)
    last_column = reference_column or series.value
    actuals_df = panel_df.filter(value.isNotNull()).withColumns(
        {"row_kind": lit("actual"), "model_name": lit("ACTUAL"), "amount": value}
    )
    if last_column not in predictions_df.columns:
        predictions_df = predictions_df.join(panel_df, series.row_key, "left")
    forecast_df = predictions_df.withColumns(
        {"row_kind": lit("prediction"), "amount": col("prediction")}
    )
    columns = ["row_kind", "model_name", *series.row_key, "amount", last_column]
    return actuals_df.select(columns).unionByName(forecast_df.select(columns))

"""Per-group forecasting: a small, independent model fitted to each group with `applyInArrow`."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from ringplan.operators.series import Series

# Groups with fewer non-null training values can't be modelled reliably and fall back to their mean.
MIN_TRAINING_ROWS = 28

_DAYS_PER_YEAR = 365.25
_YEARLY_ORDERS = 4
# Ridge penalty on every coefficient except the level, equivalent to this many typical days of data.
_PRIOR_DAYS = 5.0


def _fit_and_predict(
    day: np.ndarray, target: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Fit weekday factor * (level + trend + yearly seasonality) on the training days and predict all days."""
    weekday = day % 7
    counts = np.bincount(weekday[is_train], minlength=7)
    means = np.bincount(
        weekday[is_train], np.abs(target[is_train]), minlength=7
    ) / np.maximum(counts, 1)
    level = np.abs(target[is_train]).mean()
    weekday_factor = (
        np.where(counts > 0, means / level, 1.0)[weekday]
        if level
        else np.ones(len(day))
    )

    years = (day - day[is_train].mean()) / _DAYS_PER_YEAR
    orders = range(1, _YEARLY_ORDERS + 1) if np.ptp(years[is_train]) >= 1 else ()
    fourier_terms = [
        trig_fn(math.tau * order * years)
        for order in orders
        for trig_fn in (np.sin, np.cos)
    ]
    design = (
        np.column_stack([np.ones(len(day)), years, *fourier_terms])
        * weekday_factor[:, None]
    )
    penalty = np.diag([0.0] + [_PRIOR_DAYS] * (design.shape[1] - 1))
    train_design = design[is_train]
    return design @ np.linalg.solve(
        train_design.T @ train_design + penalty, train_design.T @ target[is_train]
    )


def forecast_each_group(rows: DataFrame, series: Series, target: str) -> DataFrame:
    """Return rows whose split_name is 'test', with n_train and a prediction based only on their group's 'train' rows.

    n_train counts the training rows with a non-null value. Groups with at least `MIN_TRAINING_ROWS` use a model of
    `target`, smaller groups use their mean value, and groups with no training values get a null prediction.
    `rows` must have one row per group and day.
    """
    output_columns = [*series.row_key, series.value]

    def forecast_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("_day")
        day, is_test, values, targets = (
            group[name].to_numpy() for name in ("_day", "_test", "_value", "_target")
        )
        train_values = values[~is_test & ~np.isnan(values)]
        if len(train_values) >= MIN_TRAINING_ROWS:
            prediction = _fit_and_predict(day, targets, ~is_test & ~np.isnan(targets))
        else:
            prediction = np.full(
                len(day), train_values.mean() if len(train_values) else np.nan
            )
        scored = group.select(output_columns).append_column(
            "n_train", pa.array(np.full(len(day), len(train_values)))
        )
        return scored.append_column(
            "prediction", pa.array(prediction, from_pandas=True)
        ).filter(is_test)

    input_df = rows.select(
        *output_columns,
        unix_date(series.date).alias("_day"),
        (col("split_name") == "test").alias("_test"),
        col(series.value).cast("double").alias("_value"),
        col(target).cast("double").alias("_target"),
    )
    schema = f"{rows.select(output_columns).schema.toDDL()}, n_train bigint, prediction double"
    return input_df.groupBy(*series.keys).applyInArrow(forecast_group, schema)

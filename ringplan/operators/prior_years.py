"""Weekday-aligned lags for year-over-year comparisons."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, unix_date, when

from ringplan.functions.dates import coerce_date, weekday_aligned_date
from ringplan.operators.series import Series, fill_from_previous

_YEARS_IN_LEAP_CYCLE = 400


def get_lag_column_names(value_col: str, years_back: int, as_of: date) -> list[str]:
    """Return the column names added by `with_prior_years`. Years count back from `as_of`, not from each row's date."""
    return [
        f"lag_{value_col}_{as_of.year - years}" for years in range(1, years_back + 1)
    ]


def _candidate_lag_days(years: int) -> list[int]:
    """Return the possible lags in days: every length that `years` years can have, rounded down to whole weeks."""
    day_counts = {
        365 * years + calendar.leapdays(start, start + years)
        for start in range(_YEARS_IN_LEAP_CYCLE)
    }
    return sorted({n_days - n_days % 7 for n_days in day_counts})


def _prior_year_value(series: Series, years: int, window: WindowSpec) -> Column:
    day = col(series.date)
    lag_days = datediff(day, weekday_aligned_date(day, years))
    return coalesce(
        *(
            when(
                lag_days == days,
                F.min(series.value).over(window.rangeBetween(-days, -days)),
            )
            for days in _candidate_lag_days(years)
        )
    )


def with_prior_years(
    panel: DataFrame, series: Series, as_of: date, years_back: int = 7
) -> DataFrame:
    """Add lag columns with the group's value on the weekday-aligned date 1 to `years_back` years earlier.

    If that date is missing or its value is null, fall back to the previous row's unfilled lag. Duplicate dates use the
    minimum value. Each year has only a few possible lag lengths, so all lookups use range frames that share one
    shuffle and one sort, avoiding a self-join.
    """
    if years_back < 1:
        raise ValueError(f"years_back must be at least 1, not {years_back}.")
    lag_cols = get_lag_column_names(series.value, years_back, as_of)
    window = Window.partitionBy(*series.keys).orderBy("_day_no")
    return (
        panel.withColumn(
            series.date,
            coerce_date(col(series.date), panel.schema[series.date].dataType),
        )
        .withColumn("_day_no", unix_date(series.date))
        .withColumns(
            {
                name: _prior_year_value(series, years, window)
                for years, name in enumerate(lag_cols, start=1)
            }
        )
        .withColumns({name: fill_from_previous(col(name), window) for name in lag_cols})
        .drop("_day_no")
    )

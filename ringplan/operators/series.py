"""Column layout and window operators for panels of daily time series.

Windows run only on tables with one row per group and day, so each window partition is bounded by the date range
regardless of the group's raw row count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    desc,
    lag,
    last,
    percentile,
    row_number,
    struct,
    try_divide,
    when,
)

from ringplan.functions.dates import SECONDS_PER_DAY
from ringplan.operators.partitioning import repartition_by_source_size

# Pairs of time scale and exclusive upper bound on the median gap in days. Longer gaps map to 'year'.
_TIME_SCALES = (("day", 7), ("week", 28), ("month", 89), ("quarter", 365))


@dataclass(frozen=True)
class Series:
    """The names of a panel's group key, date and value columns."""

    keys: tuple[str, ...]
    date: str
    value: str = "volume"

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.date]

    def by_date(self) -> WindowSpec:
        """Return a window partitioned by group and ordered by date."""
        return Window.partitionBy(*self.keys).orderBy(self.date)


def with_weekday(panel: DataFrame, series: Series) -> DataFrame:
    """Add weekday_no, where 1 is Sunday."""
    return panel.withColumn("weekday_no", dayofweek(series.date))


def with_weekday_average(panel: DataFrame, series: Series) -> DataFrame:
    """Add weekday_avg: a centred three-row moving average over the same weekday, ignoring nulls."""
    window = (
        Window.partitionBy(*series.keys, "weekday_no")
        .orderBy(series.date)
        .rowsBetween(-1, 1)
    )
    return with_weekday(panel, series).withColumn(
        "weekday_avg", avg(series.value).over(window)
    )


def fill_from_previous(value: Column, window: WindowSpec) -> Column:
    """Forward-fill nulls in `value` by at most one row, so the second of two consecutive nulls stays null."""
    return coalesce(value, lag(value).over(window))


def with_date_bounds(df: DataFrame, series: Series) -> DataFrame:
    """Add each group's first_date and last_date to all its rows."""
    window = Window.partitionBy(*series.keys)
    return repartition_by_source_size(df, series.keys).withColumns(
        {
            "first_date": F.min(series.date).over(window),
            "last_date": F.max(series.date).over(window),
        }
    )


def interpolate_missing(panel: DataFrame, series: Series, output_col: str) -> DataFrame:
    """Add `output_col`: the value with nulls linearly interpolated within each group and weekday.

    Interpolation is by row position, not date. Leading and trailing nulls take the nearest non-null value.
    """
    weekday_window = Window.partitionBy(*series.keys, "weekday_no")
    asc_window = weekday_window.orderBy(series.date)
    value = col(series.value)
    position = col("_position")
    observation = when(
        value.isNotNull(), struct(position.alias("position"), value.alias("value"))
    )

    def get_last_observation(window: WindowSpec) -> Column:
        # An expanding frame is evaluated in linear time; an unbounded following frame is quadratic.
        return last(observation, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    before, after = col("_before"), col("_after")
    fraction = try_divide(
        position - before["position"], after["position"] - before["position"]
    )
    interpolated = before["value"] + (after["value"] - before["value"]) * fraction
    return (
        with_weekday(panel, series)
        .withColumn("_position", row_number().over(asc_window))
        .withColumns(
            {
                "_before": get_last_observation(asc_window),
                "_after": get_last_observation(
                    weekday_window.orderBy(desc(series.date))
                ),
            }
        )
        .select(
            *panel.columns,
            coalesce(value, interpolated, before["value"], after["value"]).alias(
                output_col
            ),
        )
    )


def compute_diagnostics(panel: DataFrame, series: Series) -> DataFrame:
    """Compute the count, date range and gap statistics (in seconds) of each group's non-null observations."""
    return compute_day_diagnostics(panel.filter(col(series.value).isNotNull()), series)


def compute_day_diagnostics(
    days_df: DataFrame, series: Series, *extra_aggs: Column
) -> DataFrame:
    """Compute the `compute_diagnostics` statistics and any `extra_aggs`, including rows without a value."""
    day = col(series.date)
    gap = datediff(day, lag(day).over(series.by_date())) * float(SECONDS_PER_DAY)
    first_quartile, median, third_quartile = (
        percentile("gap", [0.25, 0.5, 0.75])[i] for i in range(3)
    )
    scales = [
        when(median < days * SECONDS_PER_DAY, name) for name, days in _TIME_SCALES
    ]
    return (
        days_df.withColumn("gap", gap)
        .groupBy(*series.keys)
        .agg(
            count("*").alias("n_obs"),
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            coalesce(*scales, when(median.isNotNull(), "year")).alias("time_scale"),
            F.min("gap").alias("gap_min"),
            first_quartile.alias("gap_q1"),
            median.alias("gap_median"),
            avg("gap").alias("gap_mean"),
            third_quartile.alias("gap_q3"),
            F.max("gap").alias("gap_max"),
            *extra_aggs,
        )
    )

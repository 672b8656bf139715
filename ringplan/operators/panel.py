"""Build a daily panel, fill its gaps, extend it to the forecast horizon and split it by date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    approx_count_distinct,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofweek,
    equal_null,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from ringplan.functions.dates import date_sequence
from ringplan.functions.numbers import null_if_nan, zero_if_null
from ringplan.operators.columns import move_to_front, named
from ringplan.operators.partitioning import (
    UNFOLDED_ROWS_PER_TASK,
    heavy_task_count,
    estimate_output_partitions,
)
from ringplan.operators.series import Series, compute_day_diagnostics


def daily_panel(df: DataFrame, series: Series, since: date | None = None) -> DataFrame:
    """Sum values by group and day (null if all are null), dropping rows with a null group key or date."""
    valid_df = df
    for name in series.row_key:
        valid_df = valid_df.filter(col(name).isNotNull())
    if since is not None:
        valid_df = valid_df.filter(col(series.date) >= since)
    return valid_df.groupBy(*series.row_key).agg(
        F.sum(null_if_nan(col(series.value))).alias(series.value)
    )


def date_range(df: DataFrame, date_col: str) -> DataFrame:
    """Return a single row with the first_date and last_date of `df`."""
    return df.agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
    )


def first_date(df: DataFrame, date_col: str) -> Column:
    """Return the earliest date as a scalar subquery."""
    return df.agg(F.min(date_col)).scalar()


def last_date(df: DataFrame, date_col: str) -> Column:
    """Return the latest date as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def get_group_last_dates(panel: DataFrame, series: Series) -> DataFrame:
    """Return the last_date of each group."""
    return panel.groupBy(*series.keys).agg(F.max(series.date).alias("last_date"))


def complete_daily_grid(
    daily_df: DataFrame,
    series: Series,
    ordered: bool = False,
    rows_per_task: int = UNFOLDED_ROWS_PER_TASK,
) -> DataFrame:
    """Fill each group's missing days over the global date range. Added rows have `is_added` true and all measures 0.

    `daily_df` must have one row per group and day, with all other columns numeric, and is read twice. Null keys form
    groups, and rows with a null date are kept. Each row is exploded into the days up to its group's next row, avoiding
    a calendar join. If `ordered`, the result is sorted by group and day (nulls last) without shuffling the added rows.
    Partitions are sized by groups times days, since sparse input may expand to many times its size.
    """
    day, window = col(series.date), series.by_date()
    grid_size = approx_count_distinct(xxhash64(*series.keys)) * (
        datediff(F.max(day), F.min(day)) + 1
    )
    *bounds, n_rows = daily_df.agg(
        unix_date(F.min(day)), unix_date(F.max(day)), zero_if_null(grid_size)
    ).first()
    min_date, max_date = (date_from_unix_date(lit(epoch_day)) for epoch_day in bounds)
    start = when(row_number().over(window) == 1, min_date).otherwise(day)
    end = coalesce(date_sub(lead(day).over(window), 1), max_date)
    dates = date_sequence(col("_start"), col("_end"))
    is_added = ~equal_null("_day", day)
    measure_cols = [name for name in daily_df.columns if name not in series.row_key]
    order_by = [asc_nulls_last(name) for name in series.row_key]
    n_partitions = estimate_output_partitions(
        daily_df.sparkSession, n_rows, rows_per_task
    )
    partitioned_df = (
        daily_df.repartitionByRange(n_partitions, *order_by[:-1])
        if ordered
        else daily_df.repartition(n_partitions, *series.keys)
    )
    grid_df = (
        partitioned_df.withColumns({"_start": start, "_end": end})
        .withColumn(
            "_day",
            explode(when(day.isNull(), concat(array(day), dates)).otherwise(dates)),
        )
        .withColumns(
            {name: when(is_added, 0).otherwise(named(name)) for name in measure_cols}
        )
        .withColumns({series.date: col("_day"), "is_added": is_added})
        .drop("_start", "_end", "_day")
    )
    return grid_df.sortWithinPartitions(*order_by) if ordered else grid_df


def get_horizon_days(panel: DataFrame, series: Series, plan_end: date) -> Column:
    """Return the number of days from the panel's overall last date to `plan_end`, floored at 0."""
    return greatest(datediff(lit(plan_end), last_date(panel, series.date)), lit(0))


def get_group_horizons(panel: DataFrame, series: Series, plan_end: date) -> DataFrame:
    """Return each group's last_date, horizon_days and forecast end_date.

    All groups share the same horizon length, so a group that stopped reporting early ends before `plan_end`.
    """
    horizons_df = get_group_last_dates(panel, series).withColumn(
        "horizon_days", get_horizon_days(panel, series, plan_end)
    )
    return horizons_df.withColumn("end_date", date_add("last_date", "horizon_days"))


def build_future_days(panel: DataFrame, series: Series, plan_end: date) -> DataFrame:
    """Return one row for each day in each group's forecast horizon."""
    dates = date_sequence(date_add("last_date", 1), col("end_date"))
    horizons_df = get_group_horizons(panel, series, plan_end).repartition(
        heavy_task_count(panel), *series.keys, "last_date"
    )
    return horizons_df.select(*series.keys, explode(dates).alias(series.date))


def extend_to_horizon(panel: DataFrame, series: Series, plan_end: date) -> DataFrame:
    """Append the rows from `build_future_days` to the panel, with null values and `is_future` true."""
    future_df = build_future_days(panel, series, plan_end).withColumn(
        "is_future", lit(True)
    )
    return panel.withColumn("is_future", lit(False)).unionByName(
        future_df, allowMissingColumns=True
    )


def compute_future_diagnostics(
    panel: DataFrame, series: Series, plan_end: date
) -> DataFrame:
    """Run `compute_day_diagnostics` on each group's forecast dates, also counting days added and short of `plan_end`.

    Forecast dates cover the horizon, plus existing panel dates on weekdays for which the group has only null values.
    """
    non_null_count = count(series.value).over(
        Window.partitionBy(*series.keys, dayofweek(series.date))
    )
    unobserved_df = panel.withColumn("_known", non_null_count).filter("_known = 0")
    unobserved_days_df = unobserved_df.select(
        *series.row_key, lit(False).alias("is_added")
    )
    days_df = unobserved_days_df.unionByName(
        build_future_days(panel, series, plan_end).withColumn("is_added", lit(True))
    )
    diagnostics_df = compute_day_diagnostics(
        days_df, series, count_if("is_added").alias("n_added")
    )
    result_df = diagnostics_df.withColumn(
        "days_short", greatest(datediff(lit(plan_end), "end_date"), lit(0))
    )
    return move_to_front(
        result_df,
        [*series.keys, "n_obs", "n_added", "start_date", "end_date", "days_short"],
    )


def time_split(panel: DataFrame, series: Series, holdout_months: int) -> DataFrame:
    """Add a global cutoff_date and a split_name: 'test' after the cutoff, otherwise 'train'."""
    cutoff = add_months(last_date(panel, series.date), -holdout_months)
    split_name = when(col(series.date) > col("cutoff_date"), "test").otherwise("train")
    return panel.withColumn("cutoff_date", cutoff).withColumn("split_name", split_name)


def split_train_test(
    panel: DataFrame, series: Series, holdout_months: int
) -> tuple[DataFrame, DataFrame]:
    """Split the panel into train and test sets at the same cutoff as `time_split`, without adding columns."""
    cutoff = panel.agg(add_months(F.max(series.date), -holdout_months)).first()[0]
    is_holdout = col(series.date) > lit(cutoff)
    return panel.filter(~is_holdout), panel.filter(is_holdout)

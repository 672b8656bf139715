"""Manual forecast adjustments from planners: uplifts, holiday factors and opening hours."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    dayofweek,
    element_at,
    explode,
    greatest,
    least,
    lit,
    min_by,
    product,
    struct,
    when,
)

from ringplan.functions.dates import date_sequence
from ringplan.functions.numbers import null_if_nan, zero_if_null
from ringplan.operators.columns import named, require_columns
from ringplan.operators.joins import join_lookup
from ringplan.operators.panel import first_date, last_date
from ringplan.operators.series import Series


@dataclass(frozen=True)
class Uplift:
    """A multiplier for dates from `start` to `end` inclusive, optionally limited to one `weekday` (1 is Sunday)."""

    start: date
    end: date
    factor: float
    weekday: int | None = None

    def covers(self, day: Column) -> Column:
        in_range = day.between(self.start, self.end)
        return (
            in_range
            if self.weekday is None
            else in_range & (dayofweek(day) == self.weekday)
        )


UpliftLayers = Sequence[Sequence[Uplift]]


def apply_uplifts(value: Column, day: Column, layers: UpliftLayers) -> Column:
    """Multiply `value` by the factor of the first uplift in each layer that matches the date."""
    for layer in layers:
        value = value * coalesce(
            *(when(uplift.covers(day), uplift.factor) for uplift in layer), lit(1.0)
        )
    return value


def with_rule_factors(
    df: DataFrame, date_column: str, rules_df: DataFrame
) -> DataFrame:
    """Add n_rules and total_factor from a table of uplift rules.

    Within each layer_no, the matching rule with the lowest priority value applies, with ties broken by lowest rule_id.
    Factors are multiplied across layers. The rules are reduced to one row per day within the date range of `df`, so
    the result can be broadcast regardless of the number of rules, which avoids shuffling the large DataFrame.
    """
    day = col(date_column)
    factors_df = (
        rules_df.withColumns(
            {
                "start_date": greatest("start_date", first_date(df, date_column)),
                "end_date": least("end_date", last_date(df, date_column)),
            }
        )
        .withColumn(
            date_column, explode(date_sequence(col("start_date"), col("end_date")))
        )
        .filter(col("weekday_no").isNull() | (col("weekday_no") == dayofweek(day)))
        .groupBy(date_column, "layer_no")
        .agg(min_by("factor", struct("priority", "rule_id")).alias("factor"))
        .groupBy(date_column)
        .agg(
            count("*").cast("int").alias("n_rules"),
            product("factor").alias("total_factor"),
        )
    )
    return df.join(broadcast(factors_df), date_column, "left").select(
        *df.columns,
        zero_if_null("n_rules").alias("n_rules"),
        coalesce("total_factor", lit(1.0)).alias("total_factor"),
    )


def country_holidays(
    holiday_factors_df: DataFrame, continent: str, country: str
) -> DataFrame:
    """Return holiday_date, holiday_name and factor for one country, keeping duplicates."""
    return holiday_factors_df.filter(
        (col("continent") == continent) & (col("country") == country)
    ).select("holiday_date", "holiday_name", null_if_nan(col("factor")).alias("factor"))


def join_by_date(
    panel_df: DataFrame, series: Series, lookup_df: DataFrame
) -> DataFrame:
    """Join a manually maintained lookup table to the panel by date.

    Duplicate dates in the lookup produce multiple rows, so conflicts are visible rather than silently resolved.
    """
    return join_lookup(
        panel_df,
        lookup_df.dropna(subset=series.date),
        [series.date],
        spread_by=series.keys,
    )


def apply_holiday_factors(
    panel_df: DataFrame, series: Series, holidays_df: DataFrame
) -> DataFrame:
    """Add holiday_name, factor and forecast: the series' value, times the factor where there is one."""
    joined_df = join_by_date(
        panel_df, series, holidays_df.withColumnRenamed("holiday_date", series.date)
    )
    return joined_df.withColumn(
        "forecast", col(series.value) * coalesce("factor", lit(1.0))
    )


def country_units(
    daily_units_df: DataFrame, country: str, date_column: str
) -> DataFrame:
    """Select one country's daily business volume from the wide-format table, as `date_column` and units."""
    require_columns(
        set(daily_units_df.columns) - {"unit_date"},
        [country],
        "the countries of the daily units",
    )
    return daily_units_df.select(
        col("unit_date").alias(date_column), null_if_nan(named(country)).alias("units")
    )


def with_opening_hours(
    df: DataFrame, date_column: str, hours: Mapping[int, tuple[time, time]]
) -> DataFrame:
    """Add open_seconds and close_seconds since midnight from `hours` by weekday (1 is Sunday), or null when closed."""

    def seconds_by_weekday(time_index: int) -> Column:
        times = (
            hours[weekday][time_index] if weekday in hours else None
            for weekday in range(1, 8)
        )
        seconds = (t and t.hour * 3600 + t.minute * 60 + t.second for t in times)
        return element_at(
            array(*map(lit, seconds)).cast("array<int>"), dayofweek(date_column)
        )

    return df.withColumns(
        {"open_seconds": seconds_by_weekday(0), "close_seconds": seconds_by_weekday(1)}
    )

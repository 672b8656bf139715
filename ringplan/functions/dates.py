"""Date conversions for strings, timestamps and Excel serial dates, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    date_add,
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    rint,
    sequence,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

SECONDS_PER_DAY = 86_400

# Day of the month used to date a published forecast, regardless of the run date.
SNAPSHOT_DAY = 15

# Epoch for Excel serial dates.
_SERIAL_EPOCH = date(1899, 12, 30)
# Epoch offset in days for workbooks that use the 1904 date system.
DAYS_TO_1904 = (date(1904, 1, 1) - _SERIAL_EPOCH).days

# Spark's cast also accepts '2024', '2024-3-5' or a bare time of day, so validate the format first.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MINUTE_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}[T ]\d\d:\d\d)({_UTC_OFFSET_PATTERN}?)\z"
)


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, or null if invalid. The offset defaults to UTC."""
    utc = lit("Z")
    minute_prefix, offset = (
        regexp_extract(text, _MINUTE_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    normalized = (
        when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, utc))
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00"), utc))
        .when(
            minute_prefix != "",
            concat(
                minute_prefix, lit(":00"), when(offset == "", utc).otherwise(offset)
            ),
        )
    )
    return try_to_timestamp(normalized)


def iso_day(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd string as a date, or null if invalid."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def serial_to_date(serial: Column) -> Column:
    """Convert an Excel serial to a date, dropping the time of day. Return null outside the years 1 to 9999."""
    in_range = (serial >= (date.min - _SERIAL_EPOCH).days) & (
        serial < (date.max - _SERIAL_EPOCH).days + 1
    )
    return when(in_range, date_add(lit(_SERIAL_EPOCH), floor(serial).cast("int")))


def serial_to_iso_string(serial: Column) -> Column:
    """Format an Excel serial as an ISO 8601 string, rounded to the nearest second.

    The time is omitted at midnight. Out-of-range values return null, as in `serial_to_date`.
    """
    seconds = rint(serial * SECONDS_PER_DAY)
    date_str = serial_to_date(seconds / SECONDS_PER_DAY).cast("string")
    seconds_of_day = pmod(seconds, SECONDS_PER_DAY)
    time_parts = (
        part.try_cast("int")
        for part in (
            seconds_of_day / 3600,
            seconds_of_day % 3600 / 60,
            seconds_of_day % 60,
        )
    )
    return concat(
        date_str,
        when(
            seconds_of_day > 0, format_string("T%02d:%02d:%02d", *time_parts)
        ).otherwise(""),
    )


def coerce_date(value: Column, data_type: DataType) -> Column:
    """Convert a column of ISO strings, timestamps, dates or Excel serials to UTC dates."""
    if isinstance(data_type, StringType):
        return utc_date(iso_instant(value))
    if isinstance(data_type, TimestampType):
        return utc_date(value)
    if isinstance(data_type, DateType | TimestampNTZType):
        return value.cast("date")
    if isinstance(data_type, NumericType):
        return serial_to_date(value)
    raise TypeError(
        f"Can't read a date from a column of type {data_type.simpleString()}."
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or an empty array if either is null or `start` > `end`."""
    return when(start <= end, sequence(start, end)).otherwise(
        array().cast("array<date>")
    )


def weekday_aligned_date(day: Column, years_back: int) -> Column:
    """Return the same date `years_back` years earlier, rolled forward to match the weekday of `day`.

    Return null for 29 February if the target year is not a leap year.
    """
    prior_date = add_months(day, -12 * years_back)
    aligned_date = date_add(prior_date, pmod(datediff(day, prior_date), lit(7)))
    return when(dayofmonth(prior_date) == dayofmonth(day), aligned_date)


def snapshot_date(as_of: Column) -> Column:
    """Return the snapshot date of the forecast version published by a run on `as_of`."""
    return date_add(month_start(as_of), SNAPSHOT_DAY - 1)


def version_name(channel: Column, snapshot: Column) -> Column:
    """Build the version name shown to planners, such as voice_forecasts_2025-03-15."""
    return concat(channel, lit("_forecasts_"), snapshot.cast("string"))

"""Calendar, time-of-day and Fourier features. Each function takes a column name."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Matches Spark's dayofweek numbering.
SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)

WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_NAMES = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)

# Days in a week, fortnight, month, quarter and year.
SEASONAL_PERIODS = (7, 14, 30, 90, 365)

# SQL template per feature: {day} is the date, {seconds} is Unix time and {clock} is seconds since midnight.
_SIGNATURE_EXPRESSIONS = {
    "index_num": "{seconds}",
    "year": "year({day})",
    "half": "int((month({day}) + 5) div 6)",
    "quarter": "quarter({day})",
    "month": "month({day})",
    "day": "day({day})",
    "wday": "dayofweek({day})",
    "mday": "day({day})",
    "qday": "datediff({day}, trunc({day}, 'quarter')) + 1",
    "yday": "dayofyear({day})",
    "mweek": "int((day({day}) + dayofweek(trunc({day}, 'month')) - 2) div 7) + 1",
    "week": "int((dayofyear({day}) + 6) div 7)",
    "week2": "int((dayofyear({day}) + 6) div 7) % 2",
    "week3": "int((dayofyear({day}) + 6) div 7) % 3",
    "week4": "int((dayofyear({day}) + 6) div 7) % 4",
    "mday7": "int(day({day}) div 7) + 1",
    "month_lbl": f"elt(month({{day}}), {', '.join(map(repr, MONTH_NAMES))})",
    "wday_lbl": f"elt(dayofweek({{day}}), {', '.join(map(repr, WEEKDAY_NAMES))})",
    "year_iso": "extract(YEAROFWEEK FROM {day})",
    "week_iso": "weekofyear({day})",
    "month_xts": "month({day}) - 1",
    "wday_xts": "dayofweek({day}) - 1",
    "hour": "int({clock} div 3600)",
    "hour12": "int({clock} div 3600) % 12",
    "minute": "int({clock} div 60) % 60",
    "second": "int({clock}) % 60",
    "am_pm": "int({clock} div 43200) + 1",
}


def weekday_name(date_column: str) -> Column:
    """Return the full English weekday name."""
    return expr(_SIGNATURE_EXPRESSIONS["wday_lbl"].format(day=f"`{date_column}`"))


def _build_signature_columns(
    date_expr: str, epoch_seconds: str, seconds_of_day: str
) -> dict[str, Column]:
    return {
        f"date_{name}": expr(
            template.format(day=date_expr, seconds=epoch_seconds, clock=seconds_of_day)
        )
        for name, template in _SIGNATURE_EXPRESSIONS.items()
    }


def timestamp_signature(timestamp_column: str) -> dict[str, Column]:
    """Return the 27 calendar and time-of-day features of a timestamp in UTC, keyed by column name.

    date_week counts seven-day blocks from 1 January, unlike date_week_iso. date_mweek is the week of the month, with
    weeks starting on Sunday. Features ending in _xts are zero-based.
    """
    epoch_seconds = f"unix_seconds(`{timestamp_column}`)"
    return _build_signature_columns(
        f"date_from_unix_date(int(floor({epoch_seconds} / 86400)))",
        epoch_seconds,
        f"pmod({epoch_seconds}, 86400)",
    )


def date_signature(date_column: str) -> dict[str, Column]:
    """Return the `timestamp_signature` features for a date at midnight UTC."""
    return _build_signature_columns(
        f"`{date_column}`", f"unix_date(`{date_column}`) * 86400L", "0"
    )


def fourier_terms(
    date_column: str, periods: Iterable[float] = SEASONAL_PERIODS, orders: int = 2
) -> dict[str, Column]:
    """Return sine and cosine terms over days since the Unix epoch, keyed by column name (e.g. sin7_k1)."""
    # Take the day count modulo the period first so floating-point error can't break exact periodicity.
    return {
        f"{trig_fn}{period}_k{order}": expr(
            f"{trig_fn}(2 * pi() * pmod({order} * unix_date(`{date_column}`), {period}) / {period})"
        )
        for period in periods
        for order in range(1, orders + 1)
        for trig_fn in ("sin", "cos")
    }

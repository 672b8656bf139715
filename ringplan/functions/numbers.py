"""Numeric parsing for manually entered text, and call volume calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expm1,
    greatest,
    isnan,
    lit,
    log1p,
    replace,
    trim,
    when,
)

# Spark's cast also accepts '7f', 'NaN' and hexadecimal, none of which is a valid call count.
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string with optional sign and exponent as a double, or null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def metric_text(cell: Column) -> Column:
    """Strip percent signs and surrounding spaces from a report cell."""
    return trim(replace(cell, lit("%")))


def parse_metric(cell: Column) -> Column:
    """Parse a report cell as a number: '85.5%' becomes 85.5, while '1,204' and '00:01:30' become null."""
    return parse_number(metric_text(cell))


def null_if_nan(value: Column) -> Column:
    """Replace NaN with null so that aggregations ignore it."""
    return when(~isnan(value), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def adjusted_offered_calls(
    incoming: Column, short_abandons: Column, handled: Column
) -> Column:
    """Compute offered calls as incoming minus short abandons, with handled calls as the lower bound."""
    return greatest(incoming - short_abandons, handled)


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values below `threshold` with 0, preserving nulls."""
    return when(value < threshold, 0.0).otherwise(value)


def to_log_scale(volume: Column) -> Column:
    """Return ln(1 + volume), clipping negative volumes to 0."""
    return log1p(zero_below(volume, 0))


def from_log_scale(value: Column) -> Column:
    """Invert the `to_log_scale` transform."""
    return expm1(value)

"""Null-safe string matching, splitting and trimming."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, trim, when


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether `text` contains any of `substrings`, ignoring case. Null input returns false."""
    pattern = "|".join(re.escape(substring) for substring in substrings)
    return (
        coalesce(text.rlike(f"(?iu){pattern}"), lit(False)) if pattern else lit(False)
    )


def list_item(text: Column, index: int, separator: str = ",") -> Column:
    """Return the untrimmed item at the zero-based `index` of a delimited string, or null if out of range."""
    return get(split(text, re.escape(separator)), index)


def trimmed_or_null(text: Column, null_values: Iterable[str] = ("",)) -> Column:
    """Trim surrounding spaces from `text`, returning null if the result is in `null_values`."""
    trimmed = trim(text)
    return when(~trimmed.isin(*null_values), trimmed)

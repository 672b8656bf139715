"""Registry for looking up predefined queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringplan.queries import (
    features,
    folders,
    forecast_steps,
    models,
    queue_steps,
    queues,
    reports,
    review,
    roster,
    series,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    folders,
    queues,
    series,
    features,
    models,
    review,
    reports,
    roster,
    streams,
    queue_steps,
    forecast_steps,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)

"""Type inference and parsing for string cells in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from ringplan.functions.dates import iso_day, iso_instant

# Column types in order of preference, each mapped to the cell types it can represent losslessly.
CELL_TYPES = {
    "boolean": ("boolean",),
    "double": ("double",),
    "date": ("date",),
    "timestamp": ("date", "timestamp"),
    "string": ("boolean", "double", "date", "timestamp", "string"),
}

# Exclude zero-padded identifiers such as queue 007, since a numeric cast would drop the leading zeros.
_NUMBER_PATTERN = r"^[+-]?(?:(?:0|[1-9]\d*+)(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"

_CELL_PARSERS = {
    "boolean": lambda text: when(
        text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean")
    ),
    "double": lambda text: when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")),
    "date": iso_day,
    "timestamp": iso_instant,
    "string": lambda text: text,
}


def read_as(text: Column, cell_type: str) -> Column:
    """Parse a cell as one of `CELL_TYPES`, returning null on failure. Timestamps without an offset are read as UTC."""
    if cell_type not in _CELL_PARSERS:
        raise ValueError(
            f"There is no cell type {cell_type!r}; choose from {', '.join(CELL_TYPES)}."
        )
    return _CELL_PARSERS[cell_type](text)


def infer_cell_type(text: Column) -> Column:
    """Return the name of the first type in `CELL_TYPES` that the cell parses as, or null for null input."""
    return (
        when(text.rlike(_NUMBER_PATTERN), "double")
        .when(text.like("____-__-__") & iso_day(text).isNotNull(), "date")
        .when(text.like("____-__-___%") & iso_instant(text).isNotNull(), "timestamp")
        .when(text.rlike(_BOOLEAN_PATTERN), "boolean")
        .when(text.isNotNull(), "string")
    )

"""What each column is to a model. This travels in the columns' metadata, so later stages need no lists of names."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame

from ringplan.operators.columns import named

PREDICTOR = "predictor"
OUTCOME = "outcome"
ID = "ID"

_METADATA_KEY = "recipe"


@dataclass(frozen=True)
class ColumnUsage:
    """How a recipe uses a column.

    Attributes:
        kind: 'numeric', 'date', 'nominal' or 'indicator'. A column of the last kind stands for a block of indicators,
            one per level, and holds the number of the one that is 1.
        role: Models get the `PREDICTOR` columns and learn the `OUTCOME`. Any other role is only carried along.
        origin: 'original' if the recipe was given the column, 'derived' if one of its steps made it.
        slots: For indicators, the block's first number and the one after its last.
    """

    kind: str
    role: str = PREDICTOR
    origin: str = "derived"
    slots: list[int] | None = None


def get_column_usages(table: DataFrame) -> dict[str, ColumnUsage]:
    """The columns that have a role, in table order."""
    return {
        field.name: ColumnUsage(**entries)
        for field in table.schema
        if (entries := field.metadata.get(_METADATA_KEY))
    }


def predictors(table: DataFrame, *kinds: str) -> list[str]:
    """The names of the predictors of the given kinds."""
    return [
        name
        for name, use in get_column_usages(table).items()
        if use.role == PREDICTOR and use.kind in kinds
    ]


def with_columns_and_usages(
    table: DataFrame, columns: Mapping[str, tuple[Column, ColumnUsage | None]]
) -> DataFrame:
    """Add or replace columns together with their uses. One without a use has no role."""

    def tagged(name: str) -> Column:
        value, use = columns[name]
        entries = (
            {key: entry for key, entry in asdict(use).items() if entry is not None}
            if use
            else None
        )
        # Empty metadata would leave that of the replaced column in place.
        return value.alias(
            name, metadata={_METADATA_KEY: entries} if use else {"unused": True}
        )

    names = dict.fromkeys([*table.columns, *columns])
    return table.select(
        *(tagged(name) if name in columns else named(name) for name in names)
    )

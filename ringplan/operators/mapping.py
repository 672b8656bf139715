"""Rename and select export columns according to a mapping sheet."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringplan.operators.columns import quoted, rename_all, require_columns

# The sheet has one row per export column, so the spreadsheet column limit bounds its row count.
_MAX_ROWS = 16_384


@dataclass(frozen=True)
class ColumnMapping:
    """A mapping from raw headers to new names, plus the new names of the active columns in sheet order."""

    new_names: Mapping[str, str]
    active: Sequence[str]

    @classmethod
    def from_sheet(cls, sheet_df: DataFrame) -> "ColumnMapping":
        """Parse the mapping sheet, raising on duplicate names. Only columns marked exactly 'Yes' are active."""
        columns = ["sheet_row", "original_name", "new_name", "active"]
        require_columns(sheet_df.columns, columns, "the column mapping")
        rows = sheet_df.select(columns).orderBy(columns).take(_MAX_ROWS + 1)
        if len(rows) > _MAX_ROWS:
            raise ValueError(
                f"The column mapping has over {_MAX_ROWS} rows; is it the right sheet?"
            )
        for column in ("original_name", "new_name"):
            duplicates = [
                name
                for name, count in Counter(row[column] for row in rows).items()
                if count > 1
            ]
            if duplicates:
                raise ValueError(
                    f"The column mapping repeats {duplicates} under {column}."
                )
        return cls(
            new_names={row.original_name: row.new_name for row in rows},
            active=[row.new_name for row in rows if row.active == "Yes"],
        )

    def raw_header(self, new_name: str) -> str:
        """Return the raw header that maps to `new_name`, or `new_name` itself if there is none."""
        return next(
            (header for header, name in self.new_names.items() if name == new_name),
            new_name,
        )

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename columns by name, not position. Unmapped columns keep their names."""
        return rename_all(df, lambda name: self.new_names.get(name, name))

    def select_active(
        self, renamed_df: DataFrame, also: Sequence[str] = ()
    ) -> DataFrame:
        """Select the active columns in sheet order, followed by those in `also`. Raise if any is missing."""
        require_columns(
            map(self.raw_header, renamed_df.columns),
            map(self.raw_header, self.active),
            "the exports",
        )
        return renamed_df.select(*map(quoted, dict.fromkeys([*self.active, *also])))

"""Feature transformers that are fitted on training data and can be applied to any group and date."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    stddev_samp,
    unix_date,
)

from ringplan.filesystem import Location
from ringplan.functions.calendar import date_signature
from ringplan.models.group_encoding import GROUP_PREDICTORS, GroupEncoding
from ringplan.operators.columns import drop_matching
from ringplan.operators.series import Series
from ringplan.sinks.exports import export_table
from ringplan.workspace import materialize

# The ISO and zero-based features duplicate others, and the time-of-day features are constant on daily data.
REDUNDANT_FEATURES = r"^date_(.+_iso|.+_xts|hour|hour12|minute|second|am_pm)$"

TIME_PREDICTORS = ("date_index_num", "date_year", "index_x_year")
CYCLE_PREDICTORS = (
    "date_half",
    "date_quarter",
    "date_month",
    "date_day",
    "date_wday",
    "date_mday",
    "date_qday",
    "date_yday",
    "date_mweek",
    "date_week",
    "date_week2",
    "date_week3",
    "date_week4",
    "date_mday7",
)


def with_calendar_features(df: DataFrame, date_column: str) -> DataFrame:
    """Add the calendar features relevant to daily data."""
    return drop_matching(
        df.withColumns(date_signature(date_column)), REDUNDANT_FEATURES
    )


@dataclass(frozen=True)
class Standardizer:
    """A z-score scaler holding each column's training mean and sample standard deviation."""

    moments: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        moments = train_df.agg(
            *(array(avg(name), stddev_samp(name)) for name in columns)
        ).first()
        return cls(dict(zip(columns, moments)))

    def z_score(self, name: str) -> Column:
        """Return the standardized column, or 0 if it had no variance in the training data."""
        mean, stddev = self.moments[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)


@dataclass(frozen=True)
class CalendarRecipe:
    """Calendar features with standardized time and year, their interaction, and standardized extra predictors."""

    date_column: str
    extras: Sequence[str]
    scaling: Standardizer

    _STANDARDIZED = ("date_index_num", "date_year")

    @classmethod
    def fit(
        cls, train_df: DataFrame, date_column: str, extras: Sequence[str] = ()
    ) -> "CalendarRecipe":
        scaler = Standardizer.fit(
            with_calendar_features(train_df, date_column), [*cls._STANDARDIZED, *extras]
        )
        return cls(date_column, tuple(extras), scaler)

    @property
    def extra_predictors(self) -> list[str]:
        return [f"{name}_z" for name in self.extras]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the features. Nulls in extra predictors are imputed with the training mean."""
        return self._with_extras(self._with_days(df))

    def transform_by_day(self, df: DataFrame, dates_df: DataFrame) -> DataFrame:
        """Like `transform`, but join features precomputed for each date in `dates_df`. Use for data read repeatedly."""
        calendar_df = materialize(
            self._with_days(dates_df.select(self.date_column).distinct()), "calendar"
        )
        # A broadcast join preserves partitioning and row order, which MLlib's sampling depends on.
        return self._with_extras(
            df.join(broadcast(calendar_df), self.date_column, "left")
        )

    def _with_days(self, df: DataFrame) -> DataFrame:
        scaled = {name: self.scaling.z_score(name) for name in self._STANDARDIZED}
        interaction = {"index_x_year": scaled["date_index_num"] * scaled["date_year"]}
        return with_calendar_features(df, self.date_column).withColumns(
            scaled | interaction
        )

    def _with_extras(self, df: DataFrame) -> DataFrame:
        extras = (
            coalesce(self.scaling.z_score(name), lit(0.0)) for name in self.extras
        )
        return df.withColumns(dict(zip(self.extra_predictors, extras)))


@dataclass(frozen=True)
class FeatureSet:
    """All fitted feature transformers of a model."""

    calendar: CalendarRecipe
    encoding: GroupEncoding

    @classmethod
    def fit(
        cls, train_df: DataFrame, series: Series, extras: Sequence[str] = ()
    ) -> "FeatureSet":
        return cls(
            CalendarRecipe.fit(train_df, series.date, extras),
            GroupEncoding.fit(train_df, series),
        )

    @property
    def series(self) -> Series:
        return self.encoding.series

    @property
    def predictors(self) -> list[str]:
        """The numeric columns that `transform` adds. The date is part of the row key and is excluded."""
        return [
            *TIME_PREDICTORS,
            *CYCLE_PREDICTORS,
            *GROUP_PREDICTORS,
            *self.calendar.extra_predictors,
        ]

    def elapsed(self, day: Column) -> Column:
        """Scale a date so that the first training day with calls is 0 and the last is 1."""
        first = self.encoding.overall["first_busy"]
        last = self.encoding.overall["last_busy"]
        return (unix_date(day) - first) / max(last - first, 1)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.calendar.transform(self.encoding.transform(df))

    def save(self, folder: Location) -> None:
        export_table(self.encoding.groups, (folder / "groups").path)
        metadata = {
            "series": asdict(self.series),
            "extras": self.calendar.extras,
            "moments": self.calendar.scaling.moments,
            "overall": self.encoding.overall,
        }
        (folder / "features.json").write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> "FeatureSet":
        metadata = json.loads((folder / "features.json").read_text())
        series = Series(
            **metadata["series"] | {"keys": tuple(metadata["series"]["keys"])}
        )
        return cls(
            CalendarRecipe(
                series.date,
                tuple(metadata["extras"]),
                Standardizer(metadata["moments"]),
            ),
            GroupEncoding(
                series,
                spark.read.parquet((folder / "groups").path),
                metadata["overall"],
            ),
        )

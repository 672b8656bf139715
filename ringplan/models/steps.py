"""Feature engineering pipeline stages that track each column's role."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    NumericType,
    StructField,
    StructType,
)

from ringplan.functions.calendar import date_signature
from ringplan.functions.numbers import to_log_scale
from ringplan.models.features import Standardizer
from ringplan.models.roles import (
    OUTCOME,
    ColumnUsage,
    get_column_usages,
    predictors,
    with_columns_and_usages,
)
from ringplan.models.stages import Stage
from ringplan.operators.columns import drop_matching, named
from ringplan.operators.joins import join_lookup
from ringplan.operators.numbering import assign_row_numbers
from ringplan.workspace import materialize

_LOG = logging.getLogger(__name__)

# Warning threshold for the fraction of levels with a hash collision, which is roughly n_levels / hash_width.
_RARE_SHARING = 0.01


def _infer_column_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    return "date" if isinstance(data_type, DateType) else "nominal"


@dataclass(eq=False)
class AssignRoles(Transformer, Stage):
    """Assign or update column roles. The outcome column may be missing, as it is at prediction time."""

    roles: Mapping[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        usages = {
            field.name: ColumnUsage(
                _infer_column_kind(field.dataType), origin="original"
            )
            for field in df.schema
        } | get_column_usages(df)
        roles = {
            name: role
            for name, role in self.roles.items()
            if name in usages or role != OUTCOME
        }
        if missing := roles.keys() - usages.keys():
            raise ValueError(f"The recipe needs the columns {sorted(missing)}.")
        updated_columns = {
            name: (named(name), replace(usages[name], role=role))
            for name, role in roles.items()
        }
        return with_columns_and_usages(df, updated_columns)


@dataclass(eq=False)
class CalendarSignature(Transformer, Stage):
    """Add date and time features of a date column as predictors. Features ending in _lbl are nominal."""

    date_column: str

    def _transform(self, df: DataFrame) -> DataFrame:
        features = date_signature(self.date_column).items()
        columns = {
            name: (expr, ColumnUsage("nominal" if name.endswith("_lbl") else "numeric"))
            for name, expr in features
        }
        return with_columns_and_usages(df, columns)


@dataclass(eq=False)
class DropMatching(Transformer, Stage):
    """Drop columns whose names contain a match for the regular expression."""

    pattern: str

    def _transform(self, df: DataFrame) -> DataFrame:
        return drop_matching(df, self.pattern)


@dataclass(eq=False)
class Standardize(Estimator, Stage):
    """Compute the mean and sample standard deviation of the given columns."""

    columns: Sequence[str]

    def _fit(self, train_df: DataFrame) -> "StandardizeModel":
        return StandardizeModel(Standardizer.fit(train_df, self.columns).moments)


@dataclass(eq=False)
class StandardizeModel(Model, Stage):
    """Replace columns with their z-scores, or with 0 if they were constant in training."""

    moments: Mapping[str, Sequence[float | None]]

    def _transform(self, df: DataFrame) -> DataFrame:
        scaler = Standardizer(self.moments)
        usages = get_column_usages(df)
        return with_columns_and_usages(
            df,
            {name: (scaler.z_score(name), usages.get(name)) for name in self.moments},
        )


@dataclass(eq=False)
class Interact(Transformer, Stage):
    """Add an interaction term, the product of the given columns, as a predictor."""

    columns: Sequence[str]
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        product = reduce(lambda left, right: left * right, map(named, self.columns))
        return with_columns_and_usages(
            df, {self.output: (product, ColumnUsage("numeric"))}
        )


@dataclass(eq=False)
class LogOutcome(Transformer, Stage):
    """Apply `to_log_scale` to the outcome, if present, so additive effects are multiplicative on the original scale."""

    def _transform(self, df: DataFrame) -> DataFrame:
        outcomes = {
            name: usage
            for name, usage in get_column_usages(df).items()
            if usage.role == OUTCOME
        }
        return with_columns_and_usages(
            df,
            {
                name: (to_log_scale(named(name)), usage)
                for name, usage in outcomes.items()
            },
        )


@dataclass(eq=False)
class Indicators(Estimator, Stage):
    """Fit a one-hot encoding of every nominal predictor, without dropping a reference level.

    Columns in `known_levels` come first and use the given levels in order. Other columns use the levels seen in
    training, which stay in a DataFrame, whereas MLlib's StringIndexer would collect them to the driver. These levels
    are indexed in code point order, or hashed into `hash_width` buckets if it is set. Hashing makes the model size
    independent of cardinality and keeps indices stable as levels are added or removed, but allows collisions.
    """

    known_levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    hash_width: int | None = None

    def _fit(self, train_df: DataFrame) -> "IndicatorsModel":
        nominal_columns = predictors(train_df, "nominal")
        blocks = {}
        offset = 0
        known_levels = {
            name: list(levels)
            for name, levels in self.known_levels.items()
            if name in nominal_columns
        }
        lookup_df = train_df.sparkSession.sql(
            "SELECT '' AS variable, '' AS level, 0 AS slot WHERE false"
        )
        for name in dict.fromkeys([*known_levels, *nominal_columns]):
            if name in known_levels:
                width = len(known_levels[name])
            else:
                levels_df, width = self._number(
                    train_df.select(named(name).cast("string").alias("level")), name
                )
                lookup_df = lookup_df.union(
                    levels_df.select(
                        lit(name), "level", (col("slot") + offset).cast("int")
                    )
                )
            blocks[name], offset = [offset, offset + width], offset + width
        return IndicatorsModel(blocks, known_levels, materialize(lookup_df, "levels"))

    def _number(self, values_df: DataFrame, name: str) -> tuple[DataFrame, int]:
        levels_df = values_df.dropna().distinct()
        if self.hash_width is None:
            return assign_row_numbers(levels_df, ["level"], "slot")
        if (n_levels := levels_df.count()) > _RARE_SHARING * self.hash_width:
            _LOG.warning(
                "Many of the %d levels of %s will share an indicator. Raise hash_width.",
                n_levels,
                name,
            )
        return (
            levels_df.withColumn("slot", pmod(xxhash64("level"), lit(self.hash_width))),
            self.hash_width,
        )


@dataclass(eq=False)
class IndicatorsModel(Model, Stage):
    """Encode each nominal predictor as a one-hot index in <name>_slot, and move the predictor role to that column.

    Nulls and levels unseen in training get a null slot, meaning all indicators are 0.
    """

    blocks: Mapping[str, list[int]]
    known_levels: Mapping[str, list[str]]
    learnt_levels: DataFrame

    @property
    def n_slots(self) -> int:
        return max((end for _, end in self.blocks.values()), default=0)

    def levels(self) -> DataFrame:
        """Return the variable, level and slot of every indicator."""
        known_structs = [
            struct(lit(name), lit(level), lit(slot))
            for name, levels in self.known_levels.items()
            for slot, level in enumerate(levels, self.blocks[name][0])
        ]
        known_array = array(*known_structs).cast(ArrayType(self.learnt_levels.schema))
        return self.learnt_levels.union(
            self.learnt_levels.sparkSession.tvf.inline(known_array)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        input_columns, updates = df.columns, {}
        for name, (start, end) in self.blocks.items():
            level = named(name).cast("string")
            slot_name = f"{name}_slot"
            if name in self.known_levels:
                position = array_position(lit(self.known_levels[name]), level)
                df = df.withColumn(
                    slot_name, when(position > 0, start + position - 1).cast("int")
                )
            else:
                lookup_df = (
                    self.learnt_levels.filter(col("variable") == name)
                    .select("level", "slot")
                    .toDF("_level", slot_name)
                )
                df = join_lookup(
                    df.withColumn("_level", level),
                    lookup_df,
                    ["_level"],
                    spread_by=input_columns,
                ).drop("_level")
            updates |= {
                name: (named(name), None),
                slot_name: (
                    named(slot_name),
                    ColumnUsage("indicator", slots=[start, end]),
                ),
            }
        return with_columns_and_usages(df, updates)


@dataclass(eq=False)
class Vectorize(Estimator, Stage):
    """Select the columns of the feature vector based on their roles."""

    def _fit(self, train_df: DataFrame) -> "VectorizeModel":
        if nominal_columns := predictors(train_df, "nominal"):
            raise ValueError(
                f"Turn the nominal predictors {nominal_columns} into indicators first."
            )
        usages = get_column_usages(train_df)
        indicators = predictors(train_df, "indicator")
        n_slots = max((usages[name].slots[1] for name in indicators), default=0)
        sorted_indicators = sorted(indicators, key=lambda name: usages[name].slots)
        return VectorizeModel(
            sorted_indicators, n_slots, predictors(train_df, "numeric", "date")
        )


@dataclass(eq=False)
class VectorizeModel(Model, Stage):
    """Add a sparse `features` vector of indicators, then numeric values. Dates become epoch days and nulls become 0."""

    indicators: Sequence[str]
    n_slots: int
    numbers: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        date_columns = predictors(df, "date")
        numeric_values = (
            unix_date(named(name)) if name in date_columns else named(name)
            for name in self.numbers
        )
        entries = [(named(name), lit(1)) for name in self.indicators]
        entries += [
            (lit(index), value)
            for index, value in enumerate(numeric_values, self.n_slots)
        ]
        size = self.n_slots + len(self.numbers)
        features_df = df.withColumn("features", _sparse_vector(size, entries))
        return features_df.withMetadata("features", {"ml_attr": {"num_attrs": size}})


def _sparse_vector(size: int, entries: Sequence[tuple[Column, Column]]) -> Column:
    """Build a sparse vector from (index, value) pairs in ascending index order, skipping pairs that contain a null.

    MLlib's encoder and assembler would store a name for every index in the schema. Spark can't cast to a vector,
    but it can parse one from JSON, which keeps the work inside the JVM.
    """
    indices = array_compact(
        array(*(when(value.isNotNull(), index) for index, value in entries))
    )
    values = array_compact(
        array(*(when(index.isNotNull(), value) for index, value in entries))
    )
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": indices,
        "values": values.cast("array<double>"),
    }
    vector_json = to_json(
        struct(
            struct(*(expr.alias(name) for name, expr in fields.items())).alias("vector")
        )
    )
    return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]

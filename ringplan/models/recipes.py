"""Prebuilt feature and model pipelines for daily data, plus helpers to inspect fitted pipelines.

A recipe is a plain `pyspark.ml.Pipeline`. Any MLlib regressor can follow `Vectorize` as the final stage, and the fitted
pipeline is saved and loaded as a single `PipelineModel`.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from ringplan.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES
from ringplan.functions.numbers import zero_if_null
from ringplan.models.features import CYCLE_PREDICTORS, REDUNDANT_FEATURES
from ringplan.models.roles import ID, OUTCOME, PREDICTOR, ColumnUsage, get_column_usages
from ringplan.models.stages import Stage
from ringplan.models.steps import (
    AssignRoles,
    CalendarSignature,
    DropMatching,
    Indicators,
    IndicatorsModel,
    Interact,
    LogOutcome,
    Standardize,
    Vectorize,
)
from ringplan.operators.columns import named
from ringplan.operators.series import Series

# Large enough to make hash collisions rare for a few thousand groups. The coefficients take 2 MB.
HASH_WIDTH = 2**18

_CALENDAR_LEVELS = {"date_month_lbl": MONTH_NAMES, "date_wday_lbl": WEEKDAY_NAMES}
_TIME = ("date_index_num", "date_year")


def _calendar_stages(series: Series) -> list[Stage]:
    roles = dict.fromkeys(series.row_key, PREDICTOR) | {series.value: OUTCOME}
    return [
        AssignRoles(roles),
        CalendarSignature(series.date),
        DropMatching(REDUNDANT_FEATURES),
    ]


def calendar_recipe(series: Series, hash_width: int | None = None) -> Pipeline:
    """Build a pipeline for calendar features, standardized time and year, their interaction, and one-hot encoding."""
    time_stages = [Standardize(_TIME), Interact(_TIME, "index_x_year")]
    return Pipeline(
        stages=[
            *_calendar_stages(series),
            *time_stages,
            Indicators(_CALENDAR_LEVELS, hash_width),
        ]
    )


def indicator_recipe(series: Series, hash_width: int | None = None) -> Pipeline:
    """Build a pipeline whose only predictors are the one-hot encoded month, weekday and group."""
    assign_ids = AssignRoles(
        dict.fromkeys([series.date, *_TIME, *CYCLE_PREDICTORS], ID)
    )
    return Pipeline(
        stages=[
            *_calendar_stages(series),
            assign_ids,
            Indicators(_CALENDAR_LEVELS, hash_width),
        ]
    )


def indicator_model(
    series: Series, hash_width: int | None = HASH_WIDTH, penalty: float = 0.001
) -> Pipeline:
    """Build a ridge regression of the log value on the indicators, so month, weekday and group effects multiply."""
    regression = LinearRegression(
        labelCol=series.value, regParam=penalty, solver="l-bfgs", maxIter=10_000
    )
    return Pipeline(
        stages=[
            *indicator_recipe(series, hash_width).getStages(),
            LogOutcome(),
            Vectorize(),
            regression,
        ]
    )


def with_roles(recipe: PipelineModel, roles: Mapping[str, str]) -> PipelineModel:
    """Return a copy of a fitted recipe with the given column roles reassigned."""
    return PipelineModel([*recipe.stages, AssignRoles(roles)])


def with_effects(
    model: PipelineModel, df: DataFrame, effect_columns: Mapping[str, str]
) -> DataFrame:
    """Score `df` with a pipeline ending in a linear model, and add the intercept and per-variable contributions.

    `effect_columns` maps each nominal variable to its output column. Levels unseen in training contribute 0.
    """
    regression = model.stages[-1]
    coefficients = regression.coefficients.toArray()
    nonzero = np.flatnonzero(coefficients)
    # Safe to broadcast: no larger than the model, which every task already holds.
    weights_df = df.sparkSession.createDataFrame(
        pa.table({"slot": nonzero.astype(np.int32), "effect": coefficients[nonzero]})
    )
    scored_df = model.transform(df).withColumn("intercept", lit(regression.intercept))
    for variable, output in effect_columns.items():
        scored_df = scored_df.join(
            broadcast(weights_df.toDF(f"{variable}_slot", output)),
            f"{variable}_slot",
            "left",
        )
    return scored_df.fillna(0.0, list(effect_columns.values()))


def describe_columns(recipe: PipelineModel, train_df: DataFrame) -> DataFrame:
    """Return column_name, kind, role and origin for each recipe output that has a role, with one row per indicator.

    Derived numeric columns and indicators include min_value and max_value over `train_df`. Indicators also get n_ones.
    """
    features_df = recipe.transform(train_df)
    usages = get_column_usages(features_df)
    summary_df = _describe_plain_columns(
        features_df,
        {name: usage for name, usage in usages.items() if usage.kind != "indicator"},
    )
    for stage in recipe.stages:
        if isinstance(stage, IndicatorsModel):
            blocks = {
                name: usages[f"{name}_slot"]
                for name in stage.blocks
                if f"{name}_slot" in usages
            }
            if blocks:
                summary_df = summary_df.unionByName(
                    _describe_indicators(features_df, stage.levels(), blocks)
                )
    return summary_df


def _labels(usage: ColumnUsage) -> list[Column]:
    return [
        lit(getattr(usage, name)).alias(name) for name in ("kind", "role", "origin")
    ]


def _describe_plain_columns(
    features_df: DataFrame, usages: Mapping[str, ColumnUsage]
) -> DataFrame:
    summaries = []
    for name, usage in usages.items():
        value = (
            named(name)
            if (usage.kind, usage.origin) == ("numeric", "derived")
            else lit(None)
        ).cast("double")
        bounds = F.min(value).alias("min_value"), F.max(value).alias("max_value")
        summaries.append(
            struct(lit(name).alias("column_name"), *_labels(usage), *bounds)
        )
    summary_df = features_df.agg(array(*summaries).alias("rows")).select(inline("rows"))
    return summary_df.withColumn("n_ones", lit(None).cast("bigint"))


def _describe_indicators(
    features_df: DataFrame, levels_df: DataFrame, blocks: Mapping[str, ColumnUsage]
) -> DataFrame:
    slots = array(*(named(f"{name}_slot") for name in blocks))
    counts_df = features_df.select(explode(slots).alias("slot")).groupBy("slot").count()
    usage_struct = coalesce(
        *(
            when(col("variable") == name, struct(*_labels(usage)))
            for name, usage in blocks.items()
        )
    )
    n_rows = nullif(features_df.agg(count("*")).scalar(), lit(0))
    n_ones = zero_if_null("count")
    level_counts_df = (
        levels_df.withColumn("use", usage_struct)
        .filter("use IS NOT NULL")
        .join(counts_df, "slot", "left")
    )
    return level_counts_df.select(
        concat_ws("_", "variable", "level").alias("column_name"),
        "use.*",
        floor(n_ones / n_rows).cast("double").alias("min_value"),
        ceil(n_ones / n_rows).cast("double").alias("max_value"),
        n_ones.alias("n_ones"),
    )

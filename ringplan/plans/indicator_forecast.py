"""An interpretable forecast with one factor each for month, weekday and staff group."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ringplan.functions.numbers import from_log_scale
from ringplan.models.recipes import HASH_WIDTH, indicator_model, with_effects
from ringplan.operators.series import Series

EFFECT_COLUMNS = {
    "date_month_lbl": "month_effect",
    "date_wday_lbl": "weekday_effect",
    "staff_group": "group_effect",
}


def save_indicator_model(
    history: DataFrame, target: Series, path: str, hash_width: int | None = HASH_WIDTH
) -> None:
    """Fit the features and model on rows with a non-null target, and save them as one pipeline to a new folder.

    If there are no such rows, the model predicts zero calls.
    """
    train_df = history.filter(col(target.value).isNotNull()).select(
        *target.row_key, target.value
    )
    if train_df.isEmpty():
        # MLlib cannot fit an empty DataFrame. This placeholder row has null categories, so it only sets the intercept to 0.
        train_df = train_df.agg(
            *(F.max(name).alias(name) for name in target.row_key),
            lit(0.0).alias(target.value)
        )
    indicator_model(target, hash_width).fit(train_df).save(path)


def score_indicator_model(path: str, df: DataFrame) -> DataFrame:
    """Add the saved model's intercept and `EFFECT_COLUMNS` (additive on the log scale) and its predicted call volume.

    The model uses only the staff_group and call_date columns of `df`.
    """
    model_input = df.select("staff_group", "call_date", struct("*").alias("_row"))
    scored = with_effects(PipelineModel.load(path), model_input, EFFECT_COLUMNS)
    predicted_calls = from_log_scale(col("prediction")).alias("prediction")
    return scored.select(
        "_row.*", "intercept", *EFFECT_COLUMNS.values(), predicted_calls
    )

"""Shared loaders that prepare warehouse tables as query inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringplan.operators.adjustments import country_holidays
from ringplan.operators.mapping import ColumnMapping
from ringplan.operators.panel import time_split
from ringplan.plans import forecast_review
from ringplan.plans.voice_volumes import VOICE_SERIES, build_voice_panel
from ringplan.settings import DEFAULT_PLAN
from ringplan.sources.drop_folder import DropFolder
from ringplan.sources.tables import read_table
from ringplan.workspace import new_scratch_path


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_voice_panel(read_table(spark, data_dir, "voice_daily"))


def load_split_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the panel with split_name, and its training rows with non-null volume for fitting features."""
    panel = time_split(
        load_panel(spark, data_dir), VOICE_SERIES, DEFAULT_PLAN.holdout_months
    ).drop("cutoff_date")
    return panel, panel.filter(
        (col("split_name") == "train") & col("volume").isNotNull()
    )


def load_column_mapping(spark: SparkSession, data_dir: str) -> ColumnMapping:
    return ColumnMapping.from_sheet(read_table(spark, data_dir, "column_mapping"))


def load_all_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_review.deduplicate_predictions(
        read_table(spark, data_dir, "model_forecasts")
    )


def load_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_review.get_latest_predictions(
        read_table(spark, data_dir, "model_forecasts")
    )


def load_latest_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_review.compute_latest_ensemble(
        read_table(spark, data_dir, "model_forecasts")
    )


def base_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest ensemble forecast as base_forecast, the input to adjustments."""
    return load_latest_ensemble(spark, data_dir).withColumnRenamed(
        "forecast", "base_forecast"
    )


def load_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holidays listed for the default plan's country."""
    factors = read_table(spark, data_dir, "holiday_factors")
    return country_holidays(factors, DEFAULT_PLAN.continent, DEFAULT_PLAN.country)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def restore_drop_folder(
    spark: SparkSession, data_dir: str, archive_table: str
) -> DropFolder:
    """Restore a drop folder from a warehouse table of archived files into the shared scratch space."""
    folder = DropFolder(spark, new_scratch_path(spark, archive_table))
    folder.restore(read_table(spark, data_dir, archive_table))
    return folder

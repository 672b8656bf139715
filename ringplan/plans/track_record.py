"""Store actual volumes and every planning run's forecast in two catalog tables to track historical accuracy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, max_by

from ringplan.plans.forecast_review import (
    deduplicate_predictions,
    compute_ensemble_mean,
)
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.sinks.catalog_tables import register_bucketed, save_bucketed


@dataclass(frozen=True)
class TrackRecordTables:
    """Names of the actuals and forecasts tables. Both are bucketed by group and day to avoid skew from large groups."""

    actuals: str = "daily_actuals"
    forecasts: str = "run_forecasts"

    def store(
        self,
        panel: DataFrame,
        model_forecasts: DataFrame,
        folder: str,
        n_buckets: int | None = None,
    ) -> None:
        """Overwrite both tables. A run's forecast is its ensemble mean, omitting rows with no predictions."""
        ensemble = compute_ensemble_mean(
            deduplicate_predictions(model_forecasts)
        ).filter("n_models > 0")
        tables = {self.actuals: panel, self.forecasts: ensemble}
        save_bucketed(
            panel.sparkSession, tables, VOICE_SERIES.row_key, folder, n_buckets
        )

    def attach(self, spark: SparkSession, folder: str) -> None:
        """Register the tables last written to `folder`, by any session, in this session's catalog."""
        register_bucketed(spark, [self.actuals, self.forecasts], folder)

    def read(self, spark: SparkSession, min_lead_days: int = 1) -> DataFrame:
        """Left join each day's actuals to the latest forecast made at least `min_lead_days` earlier.

        n_runs counts all eligible forecasts, and residual is volume minus forecast. Bucketing avoids any shuffle.
        """
        lead_days = datediff(VOICE_SERIES.date, "run_date")
        eligible_forecasts = spark.table(self.forecasts).filter(
            lead_days >= min_lead_days
        )
        latest_forecasts = eligible_forecasts.groupBy(*VOICE_SERIES.row_key).agg(
            count("*").alias("n_runs"),
            F.max("run_date").alias("run_date"),
            max_by("forecast", "run_date").alias("forecast"),
        )
        joined = spark.table(self.actuals).join(
            latest_forecasts.hint("merge"), VOICE_SERIES.row_key, "left"
        )
        return joined.select(
            *VOICE_SERIES.row_key,
            "volume",
            coalesce("n_runs", lit(0)).alias("n_runs"),
            "run_date",
            lead_days.alias("lead_days"),
            "forecast",
            (col("volume") - col("forecast")).alias("residual"),
        )

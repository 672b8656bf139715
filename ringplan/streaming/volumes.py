"""Tables maintained incrementally from the volume stream. A day's entries are summed regardless of arrival time."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from ringplan.functions.dates import month_start
from ringplan.operators.series import with_weekday, with_weekday_average
from ringplan.plans.voice_volumes import VOICE_SERIES, build_voice_panel
from ringplan.settings import DEFAULT_PLAN, PlanSettings
from ringplan.sinks.merge_table import MergeTable, month_partition, upsert_by_key
from ringplan.sources.tables import VOICE_DAILY_SCHEMA
from ringplan.streaming.runner import LiveTable
from ringplan.workspace import materialize, temporary_table


class LiveWeekdayAverage(LiveTable):
    """Daily volume per staff group, with a centred three-row moving average over the same weekday.

    A new entry changes the averages of both adjacent rows, and recomputing them needs one more row on each side. These
    rows can be any number of weeks away, so an index with one row per series lists the month partitions that hold its
    data. This lets a batch read only the nearest partitions.
    """

    source_schema = VOICE_DAILY_SCHEMA
    _SERIES = ("staff_group", "weekday_no")
    _SCHEMA = "staff_group string, call_date date, volume double, weekday_avg double"
    _INDEX_SCHEMA = "staff_group string, weekday_no int, months array<string>"

    def __init__(
        self, spark: SparkSession, path: str, plan: PlanSettings = DEFAULT_PLAN
    ):
        self.table = MergeTable(
            spark, path, self._SCHEMA, month_partition(VOICE_SERIES.date)
        )
        self._index = MergeTable(
            spark,
            (self.table.folder / "index").path,
            self._INDEX_SCHEMA,
            col("weekday_no"),
        )
        self._plan = plan

    def merge(self, batch_id: str, batch_df: DataFrame) -> None:
        with temporary_table(
            with_weekday(build_voice_panel(batch_df, self._plan), VOICE_SERIES),
            "entered-days",
        ) as new_df:
            existing_df = with_weekday(
                self.table.read(self._nearby_months(batch_id, new_df)), VOICE_SERIES
            )
            daily_df = (
                existing_df.join(new_df, list(self._SERIES), "left_semi")
                .unionByName(
                    new_df.withColumn("is_entered", lit(True)), allowMissingColumns=True
                )
                .groupBy(*VOICE_SERIES.row_key)
                .agg(
                    F.sum("volume").alias("volume"),
                    bool_or("is_entered").alias("is_entered"),
                )
            )
            centred_window = (
                Window.partitionBy(*self._SERIES)
                .orderBy(VOICE_SERIES.date)
                .rowsBetween(-1, 1)
            )
            averaged_df = with_weekday_average(daily_df, VOICE_SERIES).withColumn(
                "is_revised", bool_or("is_entered").over(centred_window)
            )
            updates_df = averaged_df.filter("is_revised").select(
                *VOICE_SERIES.row_key, "volume", "weekday_avg"
            )
            self.table.merge(batch_id, updates_df, upsert_by_key(VOICE_SERIES.row_key))

    def _nearby_months(self, batch_id: str, new_df: DataFrame) -> list[str]:
        """Update the index and return each batch month plus its series' two nearest indexed months on either side."""

        def merge_months(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            months = sort_array(array_distinct(flatten(collect_list("months"))))
            return (
                existing_df.unionByName(updates_df)
                .groupBy(*self._SERIES)
                .agg(months.alias("months"))
            )

        batch_months_df = new_df.groupBy(*self._SERIES).agg(
            collect_set(month_partition(VOICE_SERIES.date)).alias("months")
        )
        self._index.merge(batch_id, batch_months_df, merge_months)
        indexed_df = batch_months_df.select(
            *self._SERIES, explode("months").alias("month")
        ).join(self._index.read(), list(self._SERIES))
        nearby_months = F.filter(
            "months",
            lambda _, i: F.abs(i + 1 - array_position("months", col("month"))) <= 2,
        )
        return [
            month
            for (month,) in indexed_df.select(explode(nearby_months))
            .distinct()
            .collect()
        ]


class LiveForecastError(LiveTable):
    """Monthly volume, forecast and daily mean absolute error per staff group, over days with a volume and a forecast.

    Each monthly row retains its daily values (at most 31), because a later entry for a day changes that day's error.
    """

    source_schema = VOICE_DAILY_SCHEMA
    _KEY = ("staff_group", "month_start")
    _SCHEMA = (
        "staff_group string, month_start date, n_days bigint, volume double, forecast double, mae double, "
        "days array<struct<call_date: date, volume: double, forecast: double>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        forecast: DataFrame,
        plan: PlanSettings = DEFAULT_PLAN,
    ):
        self.table = MergeTable(
            spark, path, self._SCHEMA, month_partition("month_start")
        )
        self._forecast, self._plan = forecast, plan

    @cached_property
    def _stored_forecast(self) -> DataFrame:
        """The forecast, materialized once for all batches and partitioned by month."""
        return materialize(
            self._forecast.withColumn("month", month_start(VOICE_SERIES.date)),
            "followed-forecast",
            ["month"],
        )

    def merge(self, batch_id: str, batch_df: DataFrame) -> None:
        months = [
            month
            for (month,) in batch_df.select(month_start(VOICE_SERIES.date))
            .distinct()
            .collect()
        ]
        new_df = (
            self._stored_forecast.filter(col("month").isin(months))
            .join(build_voice_panel(batch_df, self._plan), VOICE_SERIES.row_key)
            .dropna(subset=["volume", "forecast"])
            .select(
                *VOICE_SERIES.row_key,
                "volume",
                "forecast",
                month_start(VOICE_SERIES.date).alias("month_start")
            )
        )
        self.table.merge(batch_id, new_df, self._add_days)

    def read(self) -> DataFrame:
        return self.table.read().drop("days")

    def _add_days(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.select(*self._KEY, inline("days"))
            .unionByName(new_df)
            .groupBy(*self._KEY, VOICE_SERIES.date)
            .agg(F.sum("volume").alias("volume"), F.max("forecast").alias("forecast"))
            .groupBy(*self._KEY)
            .agg(
                count("*").alias("n_days"),
                F.sum("volume").alias("volume"),
                F.sum("forecast").alias("forecast"),
                avg(F.abs(col("volume") - col("forecast"))).alias("mae"),
                collect_list(struct(VOICE_SERIES.date, "volume", "forecast")).alias(
                    "days"
                ),
            )
        )

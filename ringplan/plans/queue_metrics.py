"""The queue job: transform raw queue exports into a gap-filled table of calls per reporting hierarchy and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import NumericType, StringType

from ringplan.functions.dates import coerce_date
from ringplan.functions.numbers import adjusted_offered_calls, parse_metric
from ringplan.operators.columns import (
    columns_of_type,
    fill_numeric_zero,
    map_columns,
    move_to_front,
    named,
    require_columns,
    sum_numeric,
)
from ringplan.operators.joins import null_safe_join
from ringplan.operators.mapping import ColumnMapping
from ringplan.operators.panel import complete_daily_grid
from ringplan.operators.partitioning import (
    HELD_ROWS_PER_TASK,
    repartition_by_source_size,
)
from ringplan.operators.prior_years import with_prior_years
from ringplan.operators.series import Series
from ringplan.settings import DEFAULT_PLAN, PlanSettings
from ringplan.sinks.exports import store_table
from ringplan.sources.folders import read_folder
from ringplan.workspace import materialize

CHANNEL = "Voice"
DAY = "interaction_date"
OFFERED = "calls_offered_adjusted"
HIERARCHY = ("continent", "country", "brand", "category")
HIERARCHY_SERIES = Series(HIERARCHY, DAY, OFFERED)
REPORT_COLUMNS = (DAY, *HIERARCHY, "channel", OFFERED)

_INTERVAL_START = "startinterval"
_CALL_COUNT_COLUMNS = ("calls_incoming", "calls_abandoned_30s", "calls_handled_inbound")

# Maps the phone systems' standard headers, so jobs that only need offered calls can run without a mapping sheet.
STANDARD_MAPPING = ColumnMapping(
    new_names={
        "queue_name": "queue",
        "start_interval": _INTERVAL_START,
        "contacts_incoming": "calls_incoming",
        "contacts_abandoned_30s": "calls_abandoned_30s",
        "contacts_handled": "calls_handled_inbound",
    },
    active=("queue", DAY, *_CALL_COUNT_COLUMNS),
)


def get_active_headers(mapping: ColumnMapping) -> list[str]:
    """Return the raw headers of the active columns, excluding columns derived by the job."""
    return [
        header
        for header in map(mapping.raw_header, mapping.active)
        if header not in (DAY, "source_file")
    ]


def get_required_headers(mapping: ColumnMapping) -> list[str]:
    """Return the raw headers that `conform_exports` reads."""
    return list(
        dict.fromkeys(
            [mapping.raw_header(_INTERVAL_START), *get_active_headers(mapping)]
        )
    )


def rename_and_add_date(exports: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Rename columns using the mapping and add interaction_date, the UTC date of the interval start."""
    require_columns(exports.columns, get_required_headers(mapping), "the exports")
    renamed = mapping.rename(exports)
    return renamed.withColumn(
        DAY, coerce_date(col(_INTERVAL_START), renamed.schema[_INTERVAL_START].dataType)
    )


def select_mapped_columns(
    exports: DataFrame, mapping: ColumnMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the renamed active columns, with queue and interaction_date first, followed by the `keep` columns."""
    require_columns(
        mapping.active, STANDARD_MAPPING.active, "the active rows of the column mapping"
    )
    passthrough_columns = {
        name: named(mapping.new_names[name])
        for name in keep
        if name in mapping.new_names
    }
    selected = mapping.select_active(
        rename_and_add_date(exports, mapping).withColumns(passthrough_columns),
        also=keep,
    )
    return cast_queue_to_string(move_to_front(selected, ["queue", DAY]))


def cast_queue_to_string(df: DataFrame) -> DataFrame:
    """Cast the queue join key to string, since a sheet with all-digit queue names may have been read as numeric."""
    return df.withColumn("queue", col("queue").cast("string"))


def conform_exports(
    exports: DataFrame,
    mapping: ColumnMapping = STANDARD_MAPPING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse every active column except queue and date as a metric, replacing blank or malformed values with 0.

    Offered calls are adjusted per row, because flooring at handled calls gives different results after aggregation.
    `keep` lists raw columns to pass through unchanged.
    """
    non_metric_columns = ["queue", *keep]
    parsed = map_columns(
        select_mapped_columns(exports, mapping, keep),
        StringType,
        parse_metric,
        exclude=non_metric_columns,
    )
    offered = adjusted_offered_calls(*map(col, _CALL_COUNT_COLUMNS))
    return fill_numeric_zero(parsed, exclude=non_metric_columns).withColumns(
        {OFFERED: offered, "channel": lit(CHANNEL)}
    )


def get_voice_listings(queue_list: DataFrame) -> DataFrame:
    """Return one row per voice queue and hierarchy, with its number of queue list entries as n_listings."""
    voice_queues = cast_queue_to_string(queue_list).filter(col("channel") == CHANNEL)
    return voice_queues.groupBy("queue", *HIERARCHY).agg(count("*").alias("n_listings"))


def aggregate_by_queue_hierarchy(
    df: DataFrame, queue_list: DataFrame, period: str = DAY
) -> DataFrame:
    """Sum the numeric columns and count rows (n_rows) per queue, hierarchy and `period`.

    Rows count once per listing of their queue; rows of unlisted queues count once, under an all-null hierarchy.
    Aggregating before the join avoids skew: a queue reported by every site is reduced to one row per period.
    """
    # Map-side aggregation reduces longer periods enough. Daily data barely shrinks and would exhaust a scan task's memory.
    partitioned = (
        repartition_by_source_size(df, ["queue", DAY]) if period == DAY else df
    )
    totals = sum_numeric(partitioned.withColumn("n_rows", lit(1)), ["queue", period])
    listing_weight = coalesce("n_listings", lit(1))
    weighted_columns = (
        (named(name) * listing_weight).alias(name)
        for name in columns_of_type(totals, NumericType)
    )
    joined = null_safe_join(totals, get_voice_listings(queue_list), ["queue"])
    return joined.select("queue", *HIERARCHY, period, *weighted_columns)


def aggregate_by_hierarchy(
    df: DataFrame, queue_list: DataFrame, levels: Sequence[str] = HIERARCHY
) -> DataFrame:
    """Sum conformed rows by the given hierarchy `levels` and day, including unmapped rows. Date gaps are not filled."""
    keys = [*levels, DAY]
    return sum_numeric(
        repartition_by_source_size(aggregate_by_queue_hierarchy(df, queue_list), keys),
        keys,
    )


def filter_mapped_rows(totals: DataFrame) -> DataFrame:
    """Keep rows that the queue list maps to a continent. Only these appear in reports."""
    return totals.filter(col("continent").isNotNull())


def fill_date_gaps(totals: DataFrame) -> DataFrame:
    """Zero-fill missing days in stored hierarchy totals over the full date range, ordered by hierarchy and day.

    Unmapped rows are dropped last, so their dates still extend the range.
    """
    grid = filter_mapped_rows(
        complete_daily_grid(totals, HIERARCHY_SERIES, ordered=True)
    ).drop("is_added")
    return move_to_front(grid, [DAY, *HIERARCHY, OFFERED]).withColumn(
        "channel", lit(CHANNEL)
    )


def build_daily_metrics(df: DataFrame, queue_list: DataFrame) -> DataFrame:
    """Build the gap-filled daily table of all metrics from conformed rows. Percentages are summed like counts."""
    return fill_date_gaps(
        materialize(aggregate_by_hierarchy(df, queue_list).drop("n_rows"), "totals")
    )


def build_year_over_year_report(
    exports: DataFrame,
    mapping: ColumnMapping,
    queue_list: DataFrame,
    plan: PlanSettings = DEFAULT_PLAN,
) -> DataFrame:
    """Return gap-filled daily offered calls (as volume) per country and brand, with prior-year volumes."""
    brand_series = Series(("continent", "country", "brand"), DAY)
    conformed = conform_exports(exports, mapping).select(
        "queue", DAY, col(OFFERED).alias("volume")
    )
    totals = materialize(
        aggregate_by_hierarchy(conformed, queue_list, brand_series.keys).drop("n_rows"),
        "totals",
    )
    grid = complete_daily_grid(totals, brand_series, rows_per_task=HELD_ROWS_PER_TASK)
    mapped_grid = filter_mapped_rows(grid).filter(col(DAY).isNotNull()).drop("is_added")
    return with_prior_years(mapped_grid, brand_series, plan.as_of, plan.years_back)


def run_folder_job(
    spark: SparkSession,
    folder: str,
    mapping_sheet: DataFrame,
    queue_list: DataFrame,
    output_path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the offered calls table from a folder of CSV exports, overwriting `output_path`."""
    mapping = ColumnMapping.from_sheet(mapping_sheet)
    exports = read_folder(spark, folder, "csv", only=get_required_headers(mapping))
    conformed = conform_exports(exports, mapping).select("queue", DAY, OFFERED)
    return store_table(
        build_daily_metrics(conformed, queue_list).select(*REPORT_COLUMNS),
        output_path,
        file_format,
    )


def run_history_job(
    exports: DataFrame,
    mapping_sheet: DataFrame,
    queue_list: DataFrame,
    output_path: str,
) -> DataFrame:
    """Build the sorted table of all active metrics from landed export rows, overwriting `output_path`."""
    conformed = conform_exports(exports, ColumnMapping.from_sheet(mapping_sheet))
    return store_table(build_daily_metrics(conformed, queue_list), output_path)

"""Data quality checks for data the queue job silently drops, double-counts or zero-fills, plus queue profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    size,
    sort_array,
    when,
    xxhash64,
)

from ringplan.functions.dates import month_start
from ringplan.functions.numbers import parse_number, metric_text, zero_if_null
from ringplan.operators.columns import named, sum_numeric, filter_parsed
from ringplan.operators.joins import null_safe_join
from ringplan.operators.mapping import ColumnMapping
from ringplan.plans.queue_metrics import (
    CHANNEL,
    DAY,
    OFFERED,
    get_active_headers,
    conform_exports,
    aggregate_by_queue_hierarchy,
    filter_mapped_rows,
    get_voice_listings,
)
from ringplan.sinks.exports import export_table
from ringplan.sources import delimited
from ringplan.sources.drop_folder import DropFolder
from ringplan.workspace import materialize

_LOAD_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give a standard error under 1% in at most 16 KB.
_DISTINCT_PRECISION = 14


def audit_headers(spark: SparkSession, path: str, mapping: ColumnMapping) -> DataFrame:
    """Report column and row counts, missing active headers and unmapped headers for each CSV file in a drop folder."""
    folder = DropFolder(spark, path)
    files = folder.files(spark, "csv")
    row_counts = delimited.read_rows(folder, files, []).groupBy("source_file").count()
    headers = col("headers")
    active_headers = lit(get_active_headers(mapping)).cast("array<string>")
    mapped_headers = lit(list(mapping.new_names)).cast("array<string>")

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    return (
        delimited.read_headers(folder, files)
        .join(row_counts, "source_file", "left")
        .select(
            "source_file",
            size(headers).alias("n_columns"),
            zero_if_null("count").alias("n_rows"),
            format_difference(active_headers, headers).alias("missing_active"),
            format_difference(headers, mapped_headers).alias("unmapped_headers"),
        )
    )


def audit_metric_cells(
    exports: DataFrame, mapping: ColumnMapping, quarantine_path: str
) -> DataFrame:
    """Count blank, parsed, malformed and negative cells per site and metric, and quarantine the malformed ones."""
    headers = {
        name: mapping.raw_header(name) for name in mapping.active if name != "queue"
    }
    metrics = [
        named(raw).cast("string").alias(name)
        for name, raw in headers.items()
        if raw in exports.columns
    ]
    keys = ["site_id", "metric"]
    detail_columns = ["source_file", "line_no", "raw_text"]
    is_blank = col("text") == ""
    is_malformed = ~is_blank & col("number").isNull()
    # Only malformed cells are grouped by the detail columns, so one scan produces both the counts and the quarantine rows.
    cell_counts = (
        exports.unpivot(
            ["site_id", "source_file", "line_no"], metrics, "metric", "raw_text"
        )
        .withColumn("text", coalesce(metric_text(col("raw_text")), lit("")))
        .withColumn("number", parse_number(col("text")))
        .groupBy(
            *keys,
            *(when(is_malformed, col(name)).alias(name) for name in detail_columns),
        )
        .agg(
            count("*").alias("n_cells"),
            count_if(is_blank).alias("n_blank"),
            count("number").alias("n_parsed"),
            count_if(is_malformed).alias("n_junk"),
            count_if(col("number") < 0).alias("n_negative"),
        )
    )
    cell_counts = materialize(cell_counts, "cell-tallies")
    malformed_cells = cell_counts.filter(col("n_junk") > 0).select(
        *keys, *detail_columns, col("n_junk").alias("n_copies")
    )
    export_table(malformed_cells, quarantine_path)
    return sum_numeric(cell_counts.drop(*detail_columns), keys)


def _aggregate_by_queue(df: DataFrame) -> DataFrame:
    return df.groupBy("queue").agg(
        count("*").alias("n_rows"),
        F.sum(OFFERED).alias("calls"),
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
    )


def find_unmapped_queues(exports: DataFrame, queue_list: DataFrame) -> DataFrame:
    """Find queues that no voice listing maps to a continent, with the reason and the calls excluded from reports."""
    is_voice = col("channel").eqNullSafe(CHANNEL)
    listing_flags = queue_list.groupBy(col("queue").cast("string").alias("queue")).agg(
        bool_or(is_voice).alias("has_voice"),
        bool_or(is_voice & col("continent").isNotNull()).alias("is_placed"),
    )
    reason = (
        when(col("has_voice").isNull(), "unlisted")
        .when(~col("has_voice"), "other_channel")
        .when(~col("is_placed"), "no_continent")
    )
    return (
        null_safe_join(
            _aggregate_by_queue(conform_exports(exports)), listing_flags, ["queue"]
        )
        .filter(reason.isNotNull())
        .select(
            col("queue").alias("queue_name"),
            reason.alias("reason"),
            "n_rows",
            col("calls").alias("lost_calls"),
            "first_date",
            "last_date",
        )
    )


def find_listing_conflicts(exports: DataFrame, queue_list: DataFrame) -> DataFrame:
    """Find queues with multiple voice listings, with the number of calls that reports overcount as a result."""
    conflicts = (
        get_voice_listings(queue_list)
        .groupBy("queue")
        .agg(F.sum("n_listings").alias("n_listings"), count("*").alias("n_hierarchies"))
        .filter(col("n_listings") > 1)
    )
    return null_safe_join(
        conflicts, _aggregate_by_queue(conform_exports(exports)), ["queue"]
    ).select(
        *conflicts.columns,
        zero_if_null("n_rows").alias("n_export_rows"),
        (zero_if_null("calls") * (col("n_listings") - 1)).alias("surplus_calls"),
    )


def estimate_load_quantiles(exports: DataFrame) -> DataFrame:
    """Estimate each queue's quantiles of offered calls per row, using mergeable sketches to avoid shuffling raw rows."""
    quantiles = percentile_approx(
        OFFERED, list(_LOAD_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        conform_exports(exports)
        .groupBy(col("queue").alias("queue_name"))
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(_LOAD_QUANTILES)),
        )
    )


def active_queues(exports: DataFrame, queue_list: DataFrame) -> DataFrame:
    """Return the exact export row count and approximate distinct queue count per country and month."""
    queue_months = filter_parsed(conform_exports(exports), DAY).select(
        "queue", month_start(DAY).alias("month_start")
    )
    # Hash the names because the HLL sketch ignores empty strings, which are valid queue names.
    queue_hash = when(col("queue").isNotNull(), xxhash64("queue"))
    return (
        filter_mapped_rows(
            aggregate_by_queue_hierarchy(queue_months, queue_list, period="month_start")
        )
        .groupBy("continent", "country", "month_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_sketch_agg(queue_hash, _DISTINCT_PRECISION)).alias(
                "active_queues"
            ),
        )
    )

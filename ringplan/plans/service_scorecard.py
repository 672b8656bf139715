"""Monthly service rates at every level of the reporting hierarchy, weighted by call volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, grouping_id, try_divide, when
from pyspark.sql.types import StringType

from ringplan.functions.dates import month_start
from ringplan.functions.numbers import (
    adjusted_offered_calls,
    parse_metric,
    zero_if_null,
)
from ringplan.operators.columns import map_columns, filter_parsed
from ringplan.operators.mapping import ColumnMapping
from ringplan.plans.queue_metrics import (
    DAY,
    HIERARCHY,
    OFFERED,
    select_mapped_columns,
    aggregate_by_queue_hierarchy,
    filter_mapped_rows,
)


def build_service_scorecard(
    exports: DataFrame, mapping: ColumnMapping, queue_list: DataFrame
) -> DataFrame:
    """Roll up monthly offered calls, abandon rate, service level and handle time for level_no 0 (all) to 4 (category).

    Each rate uses only rows with a non-null numerator and a positive denominator, so malformed values don't
    bias it towards 0. Rows are aggregated once per queue and month, and all five levels are derived from those totals.
    """
    incoming = col("calls_incoming")
    handled = col("calls_handled_inbound")
    rates = {
        "abandon_pct": (100 * col("calls_abandoned"), incoming),
        "service_level_pct": (col("service_level") * incoming, incoming),
        "avg_handle_seconds": (col("handle_time"), handled),
    }
    rate_terms = (
        when(numerator.isNotNull() & (denominator > 0), term).alias(f"{rate}_{suffix}")
        for rate, (numerator, denominator) in rates.items()
        for suffix, term in (("top", numerator), ("bottom", denominator))
    )
    offered = adjusted_offered_calls(
        *map(zero_if_null, (incoming, "calls_abandoned_30s", handled))
    ).alias(OFFERED)
    parsed = filter_parsed(
        map_columns(
            select_mapped_columns(exports, mapping),
            StringType,
            parse_metric,
            exclude=["queue"],
        ),
        DAY,
    )
    metric_inputs = parsed.select(
        "queue", month_start(DAY).alias("month_start"), offered, *rate_terms
    )
    grouping_sets = [
        [*HIERARCHY[:depth], "month_start"] for depth in range(len(HIERARCHY) + 1)
    ]
    return (
        filter_mapped_rows(
            aggregate_by_queue_hierarchy(
                metric_inputs, queue_list, period="month_start"
            )
        )
        .groupingSets(grouping_sets, *HIERARCHY, "month_start")
        .agg(
            (len(HIERARCHY) - bit_count(grouping_id())).alias("level_no"),
            *(F.sum(name).alias(name) for name in ("n_rows", OFFERED)),
            *(
                try_divide(F.sum(f"{rate}_top"), F.sum(f"{rate}_bottom")).alias(rate)
                for rate in rates
            ),
        )
        .select("level_no", *HIERARCHY, "month_start", "n_rows", OFFERED, *rates)
    )

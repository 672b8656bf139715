import pytest

from ringplan.operators import partitioning
from ringplan.operators.columns import sort_nulls_last
from ringplan.operators.series import with_date_bounds
from ringplan.plans.queue_metrics import (
    DAY,
    HIERARCHY_SERIES,
    OFFERED,
    conform_exports,
    aggregate_by_hierarchy,
    filter_mapped_rows,
)
from tests.support import (
    assert_rows_equal,
    days,
    make_export_row,
    make_exports_df,
    queue_list,
    collect_rows,
)

N_TASKS = 97


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Return a Parquet-backed exports DataFrame and the bytes per task that split it into N_TASKS tasks."""
    folder = tmp_path_factory.mktemp("exports") / "rows"
    starts = [*map(str, days("2024-01-01", "2024-12-31")), "junk"]
    rows = (
        make_export_row(queue, start)
        for queue in ("q1", "q2", "unlisted", None)
        for start in starts
    )
    make_exports_df(rows).write.parquet(str(folder))
    total_bytes = sum(file.stat().st_size for file in folder.glob("*.parquet"))
    return conform_exports(spark.read.parquet(str(folder))).select(
        "queue", DAY, OFFERED
    ), total_bytes / (N_TASKS - 0.5)


@pytest.fixture(scope="module")
def listings():
    return queue_list(
        [
            ("q1", "Voice", "Europe", "Alpha", "Support"),
            ("q2", "Voice", "Europe", "Alpha", None),
        ]
    )


def run_with_many_tasks(monkeypatch, source, transform):
    """Apply the transform with a small task size, asserting unchanged rows and at least N_TASKS partitions."""
    source_df, bytes_per_task = source
    expected = collect_rows(transform(source_df))
    monkeypatch.setattr(partitioning, "_SOURCE_BYTES_PER_TASK", bytes_per_task)
    result_df = transform(source_df)
    assert_rows_equal(result_df, expected)
    assert result_df.rdd.getNumPartitions() >= N_TASKS
    return result_df


def test_aggregation_and_date_bounds_partitions_scale_with_source_size(
    monkeypatch, source, listings
):
    run_with_many_tasks(
        monkeypatch,
        source,
        lambda df: with_date_bounds(
            aggregate_by_hierarchy(df, listings), HIERARCHY_SERIES
        ),
    )


def test_mapped_totals_partitions_scale_with_source_size(monkeypatch, source, listings):
    run_with_many_tasks(
        monkeypatch,
        source,
        lambda df: filter_mapped_rows(aggregate_by_hierarchy(df, listings)),
    )


def test_brand_totals_partitions_scale_with_source_size(monkeypatch, source, listings):
    run_with_many_tasks(
        monkeypatch,
        source,
        lambda df: aggregate_by_hierarchy(
            df, listings, ["continent", "country", "brand"]
        ),
    )


def test_partition_estimate_allows_at_most_500k_rows_per_task(spark):
    assert (
        partitioning.estimate_output_partitions(
            spark, 500_000_000, partitioning.HELD_ROWS_PER_TASK
        )
        >= 1000
    )


def test_sort_partitions_scale_with_source_size_and_preserve_order(
    monkeypatch, source, listings
):
    def aggregate_and_sort(df):
        return sort_nulls_last(
            aggregate_by_hierarchy(df, listings), HIERARCHY_SERIES.row_key
        )

    expected = collect_rows(aggregate_and_sort(source[0]))
    assert (
        collect_rows(run_with_many_tasks(monkeypatch, source, aggregate_and_sort))
        == expected
    )

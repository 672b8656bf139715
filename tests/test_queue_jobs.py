from datetime import datetime
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from ringplan.operators.mapping import ColumnMapping
from ringplan.plans import queue_audits
from ringplan.plans.queue_metrics import (
    DAY,
    OFFERED,
    conform_exports,
    run_folder_job,
    run_history_job,
)
from ringplan.plans.queue_refresh import CurrentExports, DailyOfferedCalls
from tests.support import (
    MAPPING_ROWS,
    assert_rows_equal,
    days,
    make_export_row,
    make_exports_df,
    make_df,
    make_mapping_df,
    queue_list,
    collect_rows,
)

JANUARY = days("2025-01-01", "2025-01-04")
QUEUE_LIST_ROWS = [
    ("q1", "Voice", "Europe", "Alpha", "Support"),
    ("q2", "Voice", "Europe", "Alpha", "Support"),
    ("q3", "Voice", "Europe", "Beta", None),
    ("q9", "Chat", "Europe", "Gamma", "Support"),
]
ROWS = [
    make_export_row("q1", "2025-01-01", "100", "90", "4", service_level_pct="85.5%"),
    make_export_row("q2", "2025-01-01", "50", "49", "5", service_level_pct="90%"),
    make_export_row("q3", "2025-01-02", "7", "7", "0", service_level_pct="100%"),
    make_export_row("q1", "2025-01-03", "20", "18", None, service_level_pct="n/a"),
    make_export_row("q9", "2025-01-04", "3", "3", "0"),
]
# q9 is filtered out but still extends the date range. Adjusting after aggregation would give 141 instead of 145.
OFFERED_CALLS = [
    (brand, call_date, float(calls))
    for brand, daily_calls in {"Alpha": [145, 0, 20, 0], "Beta": [0, 7, 0, 0]}.items()
    for call_date, calls in zip(JANUARY, daily_calls)
]


def select_offered_calls(df):
    return df.select("brand", DAY, OFFERED)


def test_folder_job_builds_gap_filled_table_from_mixed_csv_formats(spark, tmp_path):
    (tmp_path / "site a.csv").write_text(
        "queue_name,start_interval,contacts_incoming,contacts_handled,contacts_abandoned_30s,service_level_pct\n"
        "q1,2025-01-01,100,90,4,85.5%\nq2,2025-01-01,50,49,5,90%\n"
    )
    (tmp_path / "_site b.csv").write_text(
        "contacts_handled;contacts_incoming;start_interval;queue_name\n"
        "7;7;2025-01-02;q3\n18;20;2025-01-03;q1\n3;3;2025-01-04;q9\n"
    )
    lookup_dfs = make_mapping_df(), queue_list(QUEUE_LIST_ROWS)
    for file_format in ("csv", "parquet"):
        daily_df = run_folder_job(
            spark, str(tmp_path), *lookup_dfs, str(tmp_path / "out"), file_format
        )
        assert daily_df.columns == [
            DAY,
            "continent",
            "country",
            "brand",
            "category",
            "channel",
            OFFERED,
        ]
        assert_rows_equal(select_offered_calls(daily_df), OFFERED_CALLS)


def test_folder_job_reports_active_columns_missing_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "queue_name,start_interval,contacts_incoming,contacts_handled\n"
    )
    with pytest.raises(ValueError, match="service_level_pct, contacts_abandoned_30s"):
        run_folder_job(
            spark,
            str(tmp_path),
            make_mapping_df(),
            queue_list([]),
            str(tmp_path / "out"),
        )


def test_history_job_writes_sorted_output_with_all_metrics(tmp_path):
    daily_df = run_history_job(
        make_exports_df(ROWS),
        make_mapping_df(),
        queue_list(QUEUE_LIST_ROWS),
        str(tmp_path),
    )
    part_tables = [
        pq.read_table(path, columns=["brand", DAY, OFFERED])
        for path in sorted(tmp_path.glob("part-*"))
    ]
    assert [
        row for table in part_tables for row in collect_rows(table)
    ] == OFFERED_CALLS
    assert daily_df.filter(daily_df[OFFERED] == 145).first().service_level == 175.5


def test_queue_join_is_null_safe_and_fans_out_on_duplicate_keys(tmp_path):
    queue_list_rows = [(None, "Voice", "Europe", "Alpha", None)] * 2 + [
        (None, "Voice", None, "Beta", None)
    ]
    rows = [
        make_export_row(None, "2025-01-01", "5"),
        make_export_row(None, "pending", "2"),
        make_export_row("", "2025-01-01", "9"),
    ]
    daily_df = run_history_job(
        make_exports_df(rows),
        make_mapping_df(),
        queue_list(queue_list_rows),
        str(tmp_path),
    )
    assert_rows_equal(
        select_offered_calls(daily_df),
        [("Alpha", JANUARY[0], 10.0), ("Alpha", None, 4.0)],
    )


def test_column_mapping_determines_metric_columns():
    mapping = ColumnMapping.from_sheet(
        make_mapping_df([*MAPPING_ROWS, ("handle_seconds", "Avg. talk (s)", "Yes")])
    )
    conformed_df = conform_exports(
        make_exports_df([make_export_row("007", "2025-01-01", handle_seconds=" 61 ")]),
        mapping,
    )
    assert conformed_df.columns[:3] == ["queue", DAY, "service_level"]
    assert_rows_equal(conformed_df.select("queue", "`Avg. talk (s)`"), [("007", 61.0)])
    with pytest.raises(ValueError, match="handle_seconds"):
        conform_exports(make_exports_df([]).drop("handle_seconds"), mapping)


def test_rejects_mapping_without_required_call_count_column():
    mapping = ColumnMapping.from_sheet(
        make_mapping_df(row for row in MAPPING_ROWS if row[0] != "contacts_handled")
    )
    with pytest.raises(ValueError, match="calls_handled_inbound"):
        conform_exports(make_exports_df([]), mapping)


def test_conform_exports_accepts_typed_columns():
    typed_df = make_df(
        "queue_name int, start_interval timestamp_ntz, contacts_incoming double, contacts_handled int, "
        "contacts_abandoned_30s double",
        [(4002, datetime(2025, 1, 1, 23), 5, None, float("nan"))],
    )
    assert_rows_equal(
        conform_exports(typed_df).select("queue", DAY, OFFERED),
        [("4002", JANUARY[0], 5.0)],
    )


def test_invalid_metric_values_are_counted_and_quarantined(spark, tmp_path):
    rows = [
        make_export_row("q", "2025-01-01", raw_value)
        for raw_value in ["7f", " % ", None, "-3", "5"]
    ]
    audit_df = queue_audits.audit_metric_cells(
        make_exports_df(rows),
        ColumnMapping.from_sheet(make_mapping_df()),
        str(tmp_path),
    )
    assert_rows_equal(
        audit_df.filter("metric = 'calls_incoming'"),
        [(1, "calls_incoming", 5, 2, 2, 1, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [(1, "calls_incoming", "a.csv", 2, "7f", 1)]
    )


@pytest.mark.parametrize("order", list(permutations(["first", "corrected"])))
def test_merge_keeps_latest_delivery_regardless_of_batch_order(spark, tmp_path, order):
    redelivery_metadata = {"delivered_at": datetime(2025, 3, 1), "source_file": "B.csv"}
    batches = {
        "first": [
            make_export_row(None, "2025-01-01", "1"),
            make_export_row("q", "2025-01-01", "2"),
            make_export_row("q", "pending"),
        ],
        "corrected": [
            make_export_row(None, "2025-01-01", "3", **redelivery_metadata),
            make_export_row(None, "2025-01-01", "4", **redelivery_metadata),
        ],
    }
    current_exports = CurrentExports(spark, str(tmp_path))
    for batch_id in order:
        current_exports.merge(batch_id, make_exports_df(batches[batch_id]))
    current_exports.merge("loaded-again", make_exports_df(batches["first"][:2]))
    latest_df = current_exports.read().select("queue_name", "source_file", OFFERED)
    assert_rows_equal(latest_df, [(None, "B.csv", 4.0), ("q", "a.csv", 2.0)])
    assert_rows_equal(
        spark.read.parquet(current_exports.quarantine).select(
            "batch", "start_interval"
        ),
        [("first", "pending")],
    )


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    batches = {
        "only-unplaced": ROWS[4:],
        "middle": ROWS[1:2],
        "rest": [ROWS[0], *ROWS[2:4]],
    }
    for batch_id in [*batches, "middle"]:
        daily_calls = DailyOfferedCalls(spark, str(tmp_path))
        daily_calls.refresh(
            batch_id, make_exports_df(batches[batch_id]), queue_list(QUEUE_LIST_ROWS)
        )
    assert_rows_equal(select_offered_calls(daily_calls.publish()), OFFERED_CALLS)
    assert daily_calls.table.applied_batches() == sorted(batches)

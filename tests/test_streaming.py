import os
import threading
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ringplan.operators.mapping import ColumnMapping
from ringplan.plans.queue_metrics import OFFERED
from ringplan.queries import inputs, streams
from ringplan.sinks import seen_rows
from ringplan.sources.tables import read_table, stream_parquet
from ringplan.streaming import export_ingest
from ringplan.streaming.export_ingest import ExportIngest
from ringplan.streaming.queues import (
    QueueActivitySessions,
    DeliveryMonitor,
    LiveQueueTotals,
)
from ringplan.streaming.volumes import LiveForecastError, LiveWeekdayAverage
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    assert_tables_equal,
    data_dir,
    day,
    make_export_row,
    make_exports_df,
    make_mapping_df,
    run_sql,
    stop,
    make_volumes_df,
    make_weekly_rows,
)

# For each live table: (factory using the sample warehouse, source table, SQL for the expected final result).
LIVE_TABLES = {
    "queue totals": (
        lambda spark, path, sample_dir: LiveQueueTotals(
            spark, path, read_table(spark, sample_dir, "queue_list")
        ),
        "queue_export",
        streams.STREAM_QUEUE_DAILY_SQL,
    ),
    "deliveries": (
        lambda spark, path, _: DeliveryMonitor(spark, path),
        "queue_export",
        streams.STREAM_DELIVERY_MONITOR_SQL,
    ),
    "spells": (
        lambda spark, path, _: QueueActivitySessions(spark, path),
        "queue_export",
        streams.STREAM_QUEUE_ACTIVE_SPELLS_SQL,
    ),
    "average": (
        lambda spark, path, _: LiveWeekdayAverage(spark, path),
        "voice_daily",
        streams.STREAM_WEEKDAY_AVERAGE_SQL,
    ),
    "forecast error": (
        lambda spark, path, sample_dir: LiveForecastError(
            spark, path, inputs.load_latest_ensemble(spark, sample_dir)
        ),
        "voice_daily",
        streams.STREAM_FORECAST_ERROR_SQL,
    ),
}


def write_batch(folder, rows):
    folder.mkdir(exist_ok=True)
    pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")


def crash_after(func):
    def wrapper(*args):
        func(*args)
        raise SimulatedCrash

    return wrapper


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, name
):
    open_table, source_table, expected_sql = LIVE_TABLES[name]
    sample_dir = data_dir("sf0.001")
    path = str(tmp_path / "table")
    rows = run_sql(
        sample_dir, f"FROM {source_table} ORDER BY hash(row_number() OVER ())"
    )
    batch_size = rows.num_rows // 3

    def run_stream(table):
        return table.catch_up(
            stream_parquet(
                spark, str(tmp_path / "in"), table.source_schema, max_files_per_batch=1
            )
        )

    write_batch(tmp_path / "in", rows[:batch_size])
    run_stream(open_table(spark, path, sample_dir))
    write_batch(tmp_path / "in", rows[batch_size : 2 * batch_size])
    write_batch(tmp_path / "in", rows[2 * batch_size :])
    # Crash after merging the second batch but before the checkpoint commit, so it is replayed on restart.
    crashing_table = open_table(spark, path, sample_dir)
    crashing_table.merge = crash_after(crashing_table.merge)
    with pytest.raises(StreamingQueryException):
        run_stream(crashing_table)
    assert_tables_equal(
        run_stream(open_table(spark, path, sample_dir)),
        run_sql(sample_dir, expected_sql),
    )


def catch_up(table, folder, df):
    write_batch(folder, df.toArrow())
    return table.catch_up(
        stream_parquet(df.sparkSession, str(folder), table.source_schema)
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    sessions = QueueActivitySessions(spark, str(tmp_path / "table"))

    def ingest_rows(*starts):
        exports_df = make_exports_df(make_export_row("q", start) for start in starts)
        return catch_up(sessions, tmp_path / "in", exports_df).select(
            "first_date", "last_date", "n_rows"
        )

    assert ingest_rows("2025-01-01", "2025-01-15", "2025-01-23", "pending").count() == 3
    assert_rows_equal(
        ingest_rows("2025-01-08", "2025-01-08"),
        [
            (day("2025-01-01"), day("2025-01-15"), 4),
            (day("2025-01-23"), day("2025-01-23"), 1),
        ],
    )


def test_late_row_updates_adjacent_averages_in_other_months(spark, tmp_path):
    average = LiveWeekdayAverage(spark, str(tmp_path / "table"))
    catch_up(
        average,
        tmp_path / "in",
        make_volumes_df(
            make_weekly_rows("a", [10]) + make_weekly_rows("a", [30], "2024-01-01")
        ),
    )
    updated_df = catch_up(
        average,
        tmp_path / "in",
        make_volumes_df(make_weekly_rows("a", [80], "2023-01-02")),
    )
    assert_rows_equal(
        updated_df.select("volume", "weekday_avg"),
        [(10.0, 45.0), (80.0, 40.0), (30.0, 55.0)],
    )


def test_rows_marked_seen_before_crash_are_counted_once(spark, tmp_path):
    row = make_export_row("q", "2025-01-07", delivered_at=datetime(2025, 1, 10, 0, 30))
    path = str(tmp_path / "table")
    folder = tmp_path / "in"
    catch_up(DeliveryMonitor(spark, path), folder, make_exports_df([row]))
    crashing_monitor = DeliveryMonitor(spark, path)
    crashing_monitor.table.merge = stop
    with pytest.raises(StreamingQueryException):
        catch_up(
            crashing_monitor,
            folder,
            make_exports_df([row, make_export_row("q", "pending")]),
        )
    counts_df = catch_up(DeliveryMonitor(spark, path), folder, make_exports_df([row]))
    assert_rows_equal(counts_df, [(1, day("2025-01-10"), 2, 1, 1, 3)])


def corrupt_partitions(folder, months):
    """Overwrite the given month partitions with invalid Parquet so that reading or rewriting them fails."""
    files = [file for month in months for file in folder.glob(f"*={month}*/*.parquet")]
    assert len(files) >= len(months)
    for file in files:
        file.write_bytes(b"not parquet")


def test_session_merge_prunes_old_partitions(spark, tmp_path):
    sessions = QueueActivitySessions(spark, str(tmp_path))
    sessions.merge(
        "old",
        make_exports_df(
            make_export_row("q", start)
            for start in ["2024-01-01", "2024-06-01", "2025-01-30"]
        ),
    )
    corrupt_partitions(tmp_path / "rows", ["2024-01", "2024-06"])
    sessions.merge("new", make_exports_df([make_export_row("q", "2025-02-02")]))
    current_df = sessions.table.read(["2025-01", "2025-02"]).filter("n_rows > 0")
    assert_rows_equal(current_df, [(1, "q", day("2025-01-30"), day("2025-02-02"), 2)])


def test_weekday_average_merge_prunes_unaffected_partitions(spark, tmp_path):
    average = LiveWeekdayAverage(spark, str(tmp_path))
    average.merge(
        "old", make_volumes_df(make_weekly_rows("a", [10] * 26, "2024-01-01"))
    )
    corrupt_partitions(tmp_path / "rows", ["2024-01", "2024-02", "2024-03", "2024-04"])
    average.merge(
        "new",
        make_volumes_df(
            make_weekly_rows("a", [40], "2024-07-01")
            + make_weekly_rows("b", [1], "2024-07-01")
        ),
    )
    updated_df = average.table.read(["2024-05", "2024-06", "2024-07"]).filter(
        "weekday_avg != 10"
    )
    assert_rows_equal(
        updated_df.select("volume", "weekday_avg"),
        [(10.0, 20.0), (40.0, 25.0), (1.0, 1.0)],
    )


def test_forecast_is_computed_once_across_batches(spark, tmp_path):
    make_volumes_df(make_weekly_rows("a", [10, 10])).write.parquet(
        str(tmp_path / "run=1")
    )
    forecast_df = spark.read.parquet(str(tmp_path / "run=1")).withColumnRenamed(
        "volume", "forecast"
    )
    errors = LiveForecastError(spark, str(tmp_path / "table"), forecast_df)
    errors.merge("first", make_volumes_df(make_weekly_rows("a", [12])))
    corrupt_partitions(tmp_path, ["1"])
    errors.merge("second", make_volumes_df(make_weekly_rows("a", [None, 14])))
    assert_rows_equal(errors.read().select("n_days", "mae"), [(2, 3.0)])


def test_compaction_preserves_deduplication_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen_rows, "_COMPACT_EVERY", 1)
    monitor = DeliveryMonitor(spark, str(tmp_path))
    for n_rows, n_files in [(1, 1), (2, 2), (3, 1), (4, 2)]:
        monitor.merge(
            f"batch-{n_rows}",
            make_exports_df([make_export_row("q", "2025-01-09")] * n_rows),
        )
        assert len(list((tmp_path / "lines" / "rows").rglob("*.parquet"))) == n_files
    assert_rows_equal(monitor.read().select("n_rows"), [(4,)])


def upload_export_file(folder, name, calls):
    (folder / ".upload").write_text(
        f"queue_name,start_interval,contacts_incoming\nq,2025-01-01,{calls}\n"
    )
    (folder / ".upload").rename(folder / name)


def open_ingest(spark, folder):
    return ExportIngest(
        spark,
        str(folder),
        ColumnMapping.from_sheet(make_mapping_df()),
        str(folder / "table"),
    )


def test_each_file_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    assert open_ingest(spark, tmp_path).catch_up().isEmpty()
    upload_export_file(tmp_path, "a.csv", 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            export_ingest, "export_table", crash_after(export_ingest.export_table)
        )
        open_ingest(spark, tmp_path).catch_up()
    upload_export_file(tmp_path, "_b.csv", 2)
    for _ in range(2):
        ingested_df = open_ingest(spark, tmp_path).catch_up()
        assert_rows_equal(
            ingested_df.select("source_file", OFFERED),
            [("a.csv", 1.0), ("_b.csv", 2.0)],
        )


def test_ingests_new_file_with_old_mtime_and_ignores_modified_file(spark, tmp_path):
    upload_export_file(tmp_path, "a.csv", 1)
    open_ingest(spark, tmp_path).catch_up()
    upload_export_file(tmp_path, "a.csv", 5)
    upload_export_file(tmp_path, "archived.csv", 2)
    os.utime(tmp_path / "archived.csv", (0, 0))
    ingested_df = open_ingest(spark, tmp_path).catch_up()
    assert_rows_equal(
        ingested_df.select("source_file", OFFERED),
        [("a.csv", 1.0), ("archived.csv", 2.0)],
    )


def test_watch_ingests_files_added_after_start(spark, tmp_path):
    ingest = open_ingest(spark, tmp_path)
    watcher = threading.Thread(target=ingest.watch, args=[0.5], daemon=True)
    watcher.start()

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "table" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert watcher.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    try:
        wait_for_batch(0)
        upload_export_file(tmp_path, "late.csv", 3)
        batch_id = 0
        while ingest.read().isEmpty():
            batch_id += 1
            wait_for_batch(batch_id)
    finally:
        for stream in spark.streams.active:
            stream.stop()
        watcher.join(60)
    assert_rows_equal(ingest.read().select("source_file", OFFERED), [("late.csv", 3.0)])

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ringplan import cli
from ringplan.plans.track_record import TrackRecordTables
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    physical_plan,
    collect_rows,
    make_seasonal_rows,
    make_volumes_df,
)

FIRST, SECOND, MONDAY, TUESDAY = map(
    day, ("2025-01-01", "2025-01-06", "2025-01-06", "2025-01-07")
)
ACTUALS = [
    ("a", MONDAY, 10),
    ("a", TUESDAY, 20),
    ("b", MONDAY, None),
    ("b", TUESDAY, 5),
]
PREDICTIONS = [
    *[("a", MONDAY, FIRST, "x", 4)] * 2,
    ("a", MONDAY, FIRST, "y", -2),
    ("a", MONDAY, SECOND, "x", 99),
    ("a", TUESDAY, FIRST, "x", 7),
    ("a", TUESDAY, SECOND, "x", 18),
    ("b", MONDAY, FIRST, "x", 3),
    ("b", TUESDAY, SECOND, "x", None),
    ("other", MONDAY, FIRST, "x", 1),
]
EXPECTED = [
    ("a", MONDAY, 10.0, 1, FIRST, 5, 1.0, 9.0),
    ("a", TUESDAY, 20.0, 2, SECOND, 1, 18.0, 2.0),
    ("b", MONDAY, None, 1, FIRST, 5, 3.0, None),
    ("b", TUESDAY, 5.0, 0, None, None, None, None),
]


def make_predictions_df(rows=PREDICTIONS):
    return make_df(
        "staff_group string, call_date date, run_date date, model_name string, prediction double",
        rows,
    )


def make_track_record():
    return TrackRecordTables(
        f"actuals_{uuid.uuid4().hex}", f"default.forecasts_{uuid.uuid4().hex}"
    )


@pytest.fixture(scope="module")
def record(tmp_path_factory):
    tables = make_track_record()
    tables.store(
        make_volumes_df(ACTUALS),
        make_predictions_df(),
        str(tmp_path_factory.mktemp("tables")),
    )
    return tables


def test_selects_latest_forecast_before_each_date(spark, record):
    assert_rows_equal(record.read(spark), EXPECTED)


def test_min_lead_days_excludes_runs_with_shorter_lead(spark, record):
    long_lead_df = record.read(spark, min_lead_days=6).filter("n_runs > 0")
    assert_rows_equal(long_lead_df, [("a", TUESDAY, 20.0, 1, FIRST, 6, 7.0, 13.0)])


def test_bucketed_aggregation_and_join_avoid_shuffle(spark, record):
    plan = physical_plan(record.read(spark))
    assert (
        "SortMergeJoin" in plan
        and plan.count("Bucketed: true") == 2
        and "Exchange" not in plan
    )


def test_skewed_group_is_distributed_evenly_with_one_sorted_file_per_bucket(tmp_path):
    tables = make_track_record()
    tables.store(
        make_volumes_df(make_seasonal_rows({"hot": 100})),
        make_predictions_df([]),
        str(tmp_path),
        n_buckets=4,
    )
    rows_per_file = [
        collect_rows(pq.read_table(file))
        for file in (tmp_path / tables.actuals).rglob("*.parquet")
    ]
    assert len(rows_per_file) == 4 and all(
        rows == sorted(rows) and 220 < len(rows) < 350 for rows in rows_per_file
    )


def test_store_replaces_both_tables_on_success_and_neither_on_failure(spark, tmp_path):
    tables = make_track_record()
    tables.store(make_volumes_df(ACTUALS[:1]), make_predictions_df([]), str(tmp_path))
    snapshot_df = tables.read(spark)
    tables.store(make_volumes_df(ACTUALS), make_predictions_df(), str(tmp_path))
    failing_df = make_predictions_df().withColumn(
        "prediction", raise_error("model_name").cast("double")
    )
    with pytest.raises(PySparkException):
        tables.store(make_volumes_df([]), failing_df, str(tmp_path))
    assert_rows_equal(tables.read(spark), EXPECTED)
    assert_rows_equal(snapshot_df.select("n_runs"), [(0,)])
    assert spark.sql(f"SHOW TABLES LIKE '{tables.actuals}*'").count() == 1


def test_store_rejects_unrelated_existing_tables_and_invalid_names(spark, tmp_path):
    tables = make_track_record()
    make_volumes_df(ACTUALS).write.saveAsTable(tables.actuals)
    for invalid_tables, error_pattern in [
        (tables, "left as it is"),
        (TrackRecordTables("a; DROP TABLE b"), "plain word"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            invalid_tables.store(
                make_volumes_df([]), make_predictions_df([]), str(tmp_path)
            )
    assert spark.table(tables.actuals).count() == len(ACTUALS)


def reset_catalog(spark, tables):
    """Drop both tables from the catalog to simulate a new session without a metastore."""
    for name in (tables.actuals, tables.forecasts):
        spark.sql(f"DROP TABLE {name}")


def test_attach_restores_latest_complete_tables_with_bucketing(spark, tmp_path):
    tables = make_track_record()
    folder = tmp_path / "planner's 100% tables"
    tables.store(
        make_volumes_df(ACTUALS[:1]), make_predictions_df([]), str(folder), n_buckets=2
    )
    tables.store(
        make_volumes_df(ACTUALS), make_predictions_df(), str(folder), n_buckets=3
    )
    # Simulate a run that was killed while writing its table metadata.
    (folder / "table-layouts" / "10").write_text('{"version": "')
    reset_catalog(spark, tables)
    tables.attach(spark, str(folder))
    plan = physical_plan(tables.read(spark))
    assert plan.count("3 out of 3") == 2 and "Exchange" not in plan
    assert_rows_equal(tables.read(spark), EXPECTED)
    with pytest.raises(FileNotFoundError, match="no record"):
        make_track_record().attach(spark, str(folder))


def test_look_back_reads_relative_path_without_catalog_entries(spark, tmp_path):
    tables = TrackRecordTables()
    folder = os.path.relpath(tmp_path / "tables")
    output_path = str(tmp_path / "report")
    tables.store(make_volumes_df(ACTUALS), make_predictions_df(), folder, n_buckets=2)
    assert (tmp_path / "tables" / tables.actuals).is_dir()
    reset_catalog(spark, tables)
    cli.look_back(spark, folder, output_path)
    assert_rows_equal(spark.read.parquet(output_path), EXPECTED)

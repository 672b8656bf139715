"""Check that each query with reference SQL matches its result and has a scalable physical plan."""

import re

import pyarrow.parquet as pq
import pytest

from ringplan.queries.catalog import QUERIES, get_reference_sql
from tests.support import (
    assert_tables_equal,
    data_dir,
    physical_plan,
    run_for_selected_params,
    run_sql,
    settings,
)

# Synthetic rows appended to the sample tables: duplicates, nulls, NaN, a hot key and boundary values.
EDGE_CASE_SQL = {
    "queue_export": """
        FROM (FROM queue_export ORDER BY ALL LIMIT 20)
        UNION ALL (SELECT * REPLACE (NULL AS queue_name, 'null ' || source_file AS source_file)
            FROM queue_export WHERE line_no = 2)
        UNION ALL (SELECT * REPLACE ('Undated' AS queue_name, NULL AS start_interval, 'x' || source_file AS source_file)
            FROM queue_export WHERE line_no = 3)
        UNION ALL SELECT * REPLACE ('Shared Overflow' AS queue_name, 'hot ' || source_file AS source_file,
            TIMESTAMP '2025-01-01 00:00:00' AS delivered_at) FROM queue_export""",
    "queue_list": """VALUES
        (NULL, 'Voice', 'Europe', NULL, NULL, NULL, NULL), (NULL, 'Voice', 'Europe', NULL, NULL, NULL, NULL),
        ('Undated', 'Voice', 'Asia', 'Japan', '', 'Care', NULL), ('Undated', NULL, NULL, NULL, NULL, NULL, NULL)""",
    "voice_daily": """
        FROM (VALUES
            ('Retention', DATE '2024-12-20', 'NaN'::DOUBLE), ('Only NaN', DATE '2025-02-14', 'NaN'::DOUBLE),
            ('', DATE '2024-02-29', -2.5), ('', DATE '2020-02-29', 1), ('Retention', NULL, 7), (NULL, NULL, NULL))
        UNION ALL SELECT 'Closed', call_date, 0 FROM voice_daily WHERE call_date >= '2023-12-01'""",
    "model_forecasts": """
        FROM model_forecasts WHERE day(call_date) = 1
        UNION ALL SELECT DISTINCT 'Closed', call_date, run_date, 'ensemble', 0 FROM model_forecasts
        UNION ALL SELECT DISTINCT 'Unseen', call_date, run_date, model_name, if(day(call_date) = 2, 'NaN'::DOUBLE, 5)
            FROM model_forecasts""",
    "roster": """VALUES
        (9223372036854775807, '', NULL, 'Retention', 'Active', 'Voice,', DATE '2025-03-01', NULL, ' "\\N", '),
        (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)""",
    "holiday_factors": """VALUES
        ('North America', 'United States', DATE '2025-01-01', NULL, 'NaN'::DOUBLE),
        ('North America', 'United States', NULL, 'Undated', 2)""",
    "daily_units": "SELECT * REPLACE ('NaN'::DOUBLE AS united_states) FROM daily_units WHERE day(unit_date) = 9",
    "uplift_rules": "VALUES (0, 9, 1, DATE '1900-01-01', DATE '9999-12-31', 1, 0)",
    "export_files": "VALUES ('_empty.csv', 1, TIMESTAMP '2025-01-01', ''::BLOB)",
    "column_mapping": "VALUES ('Avg. hold (s)', 'hold', 'No', 99)",
}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    """Write the smallest sample dataset plus the edge-case rows, as a directory of two Parquet files per table."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    sample_dir = data_dir("sf0.001")
    for name, edge_case_sql in EDGE_CASE_SQL.items():
        sample_table = run_sql(sample_dir, f"FROM {name}")
        edge_case_table = (
            run_sql(sample_dir, edge_case_sql)
            .rename_columns(sample_table.column_names)
            .cast(sample_table.schema)
        )
        (warehouse_dir / f"{name}.parquet").mkdir()
        pq.write_table(
            sample_table, warehouse_dir / f"{name}.parquet" / "usual.parquet"
        )
        pq.write_table(
            edge_case_table, warehouse_dir / f"{name}.parquet" / "odd.parquet"
        )
    return str(warehouse_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, warehouse):
    def get_plan_and_result(name):
        result_df = QUERIES[name](spark, warehouse)
        return physical_plan(result_df), result_df.toArrow()

    return run_for_selected_params(request, "name", get_plan_and_result)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(outcomes, warehouse, name):
    plan, result = outcomes[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
    expected = run_sql(warehouse, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(result, expected)


@pytest.mark.parametrize(
    ("name", "n_shuffles", "pushed_filter", "unread_column"),
    [
        ("roster_headcount", 1, "EqualTo(employment_status,Active)", "notes"),
        ("conform_queue_export", 0, "", "remarks"),
        ("group_date_bounds", 4, "EqualTo(channel,Voice)", "contacts_incoming"),
        ("weekday_moving_average", 2, "GreaterThanOrEqual(call_date,2022-01-01)", None),
        ("interpolate_missing", 2, "IsNotNull(staff_group)", None),
        ("yoy_weekday_lag", 2, "IsNotNull(call_date)", None),
        ("apply_holiday_factors", 2, "EqualTo(run_date,ScalarSubquery", None),
    ],
)
def test_plan_prunes_columns_pushes_down_filters_and_minimizes_shuffles(
    spark, warehouse, name, n_shuffles, pushed_filter, unread_column
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(QUERIES[name](spark, warehouse))
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert pushed_filter in plan
    assert unread_column is None or unread_column not in plan

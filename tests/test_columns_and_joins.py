import pytest
from pyspark.sql.functions import upper
from pyspark.sql.types import StringType

from ringplan.operators import columns
from ringplan.operators.joins import join_lookup, fits_broadcast
from ringplan.operators.mapping import ColumnMapping
from ringplan.operators.numbering import assign_row_numbers
from tests.support import (
    MAPPING_ROWS,
    assert_rows_equal,
    make_df,
    make_mapping_df,
    physical_plan,
    collect_rows,
    settings,
)


def test_map_columns_selects_by_type_and_handles_special_characters_in_names():
    df = make_df("key string, `Avg. hold (s)` string, n int", [("a", "b", 1)])
    assert_rows_equal(
        columns.map_columns(df, StringType, upper, exclude=["key"]), [("a", "B", 1)]
    )


def test_fills_null_and_nan_with_zero_in_numeric_columns_only():
    df = make_df(
        "key string, `a.b` double, n int, id int", [(None, float("nan"), None, None)]
    )
    assert_rows_equal(
        columns.fill_numeric_zero(df, exclude=["id"]), [(None, 0.0, 0, None)]
    )


def test_sum_numeric_returns_zero_for_all_null_values_and_keeps_null_keys():
    df = make_df(
        "key int, label string, calls double",
        [(1, "x", None), (None, "y", 2), (None, "z", 3)],
    )
    assert_rows_equal(columns.sum_numeric(df, ["key"]), [(1, 0.0), (None, 5.0)])


def test_sorting_puts_nulls_last():
    df = make_df("a string, b int", [(None, 1), ("x", None), ("x", 2), ("B", 9)])
    assert collect_rows(columns.sort_nulls_last(df, ["a", "b"])) == [
        ("B", 9),
        ("x", 2),
        ("x", None),
        (None, 1),
    ]


def test_mapping_renames_by_name_and_supports_swaps():
    mapping = ColumnMapping({"a": "b", "b": "a"}, active=["a"])
    renamed_df = mapping.rename(make_df("c int, b int, a int", [(3, 2, 1)]))
    assert renamed_df.columns == ["c", "a", "b"]
    assert_rows_equal(mapping.select_active(renamed_df), [(2,)])


def test_active_columns_require_exact_yes_and_preserve_sheet_order():
    assert ColumnMapping.from_sheet(make_mapping_df()).active == [
        new_name for _, new_name, flag in MAPPING_ROWS if flag == "Yes"
    ]


@pytest.mark.parametrize(
    "row", [("queue_name", "other", "No"), ("other", "queue", "No")]
)
def test_mapping_rejects_duplicate_column_names(row):
    with pytest.raises(ValueError, match="repeats.*queue"):
        ColumnMapping.from_sheet(make_mapping_df([*MAPPING_ROWS, row]))


def test_broadcast_size_is_measured_in_bytes():
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(make_df("key string", [("short",)]))
        assert not fits_broadcast(make_df("key string", [("long" * 300,)]))


@pytest.mark.parametrize(("threshold", "is_broadcast"), [("10m", True), ("-1", False)])
def test_broadcast_and_salted_lookup_joins_return_same_rows(threshold, is_broadcast):
    fact_rows = [("hot", i) for i in range(100)] + [(None, 0), ("unknown", 0)]
    lookup_df = make_df(
        "key string, label string",
        [("hot", "x"), ("hot", "y"), (None, "z"), ("unused", "w")],
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_lookup(
            make_df("key string, n int", fact_rows), lookup_df, ["key"], spread_by=["n"]
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
        assert ("_salt" in physical_plan(joined_df)) != is_broadcast
        hot_key_rows = [("hot", i, label) for i in range(100) for label in "xy"]
        assert_rows_equal(
            joined_df, [*hot_key_rows, (None, 0, "z"), ("unknown", 0, None)]
        )


def test_row_numbers_follow_code_point_order_across_range_partitions():
    names = [f"group {i}" for i in range(500)] + [
        "",
        "Zoe",
        "Édith",
        "Ａ",
        "\U00020000",
    ]
    df = make_df("name string", [(name,) for name in names])
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, row_count = assign_row_numbers(df, ["name"], "number")
    assert row_count == len(names)
    assert_rows_equal(numbered_df, [(name, i) for i, name in enumerate(sorted(names))])

import re
from datetime import timedelta

import pytest

from ringplan.operators import panel, series
from ringplan.plans.voice_volumes import VOICE_SERIES
from tests.support import (
    assert_rows_equal,
    day,
    days,
    physical_plan,
    collect_rows,
    make_volumes_df,
    make_weekly_rows,
)

FIRST, SECOND, THIRD = days("2025-01-01", "2025-01-03")


def test_daily_panel_sums_by_day_and_ignores_missing_values():
    included_rows = [
        ("a", SECOND, 1),
        ("a", SECOND, 2),
        ("a", SECOND, float("nan")),
        ("a ", SECOND, None),
    ]
    excluded_rows = [("a", FIRST, 9), (None, SECOND, 9), ("a", None, 9)]
    panel_df = panel.daily_panel(
        make_volumes_df(included_rows + excluded_rows), VOICE_SERIES, since=SECOND
    )
    assert_rows_equal(panel_df, [("a", SECOND, 3.0), ("a ", SECOND, None)])


def test_grid_fills_full_date_range_per_group_and_keeps_null_dates():
    daily_df = make_volumes_df(
        [
            (None, THIRD, 3),
            ("undated", None, 4),
            ("b", FIRST, 1),
            ("b", None, 2),
            ("a", SECOND, 5),
        ]
    )
    assert collect_rows(
        panel.complete_daily_grid(daily_df, VOICE_SERIES, ordered=True)
    ) == [
        ("a", FIRST, 0, True),
        ("a", SECOND, 5, False),
        ("a", THIRD, 0, True),
        ("b", FIRST, 1, False),
        ("b", SECOND, 0, True),
        ("b", THIRD, 0, True),
        ("b", None, 2, False),
        ("undated", FIRST, 0, True),
        ("undated", SECOND, 0, True),
        ("undated", THIRD, 0, True),
        ("undated", None, 4, False),
        (None, FIRST, 0, True),
        (None, SECOND, 0, True),
        (None, THIRD, 3, False),
    ]


def test_grid_adds_no_rows_when_all_dates_are_null():
    assert_rows_equal(
        panel.complete_daily_grid(make_volumes_df([("a", None, 1)]), VOICE_SERIES),
        [("a", None, 1.0, False)],
    )


def test_grid_partition_count_scales_with_output_rows():
    sparse_df = make_volumes_df(
        [(f"group {i}", FIRST - timedelta(100 * i), 1) for i in range(2000)]
    )
    plan = physical_plan(panel.complete_daily_grid(sparse_df, VOICE_SERIES))
    (n_partitions,) = re.findall(
        r"Exchange hashpartitioning\(staff_group#\d+, (\d+)\)", plan
    )
    assert 170 < int(n_partitions) < 230 and "Subquery" not in plan


def test_extends_each_group_from_its_own_last_date():
    history_rows = [("a", day("2025-12-29"), None), ("b", day("2025-12-27"), 1.0)]
    future_keys = [
        ("a", "2025-12-30"),
        ("a", "2025-12-31"),
        ("b", "2025-12-28"),
        ("b", "2025-12-29"),
    ]
    assert_rows_equal(
        panel.extend_to_horizon(
            make_volumes_df(history_rows), VOICE_SERIES, day("2025-12-31")
        ),
        [(*row, False) for row in history_rows]
        + [(group, day(date_str), None, True) for group, date_str in future_keys],
    )


@pytest.mark.parametrize("plan_end", [FIRST, SECOND])
def test_no_future_days_when_history_reaches_plan_end(plan_end):
    assert panel.build_future_days(
        make_volumes_df([("a", SECOND, 1)]), VOICE_SERIES, plan_end
    ).isEmpty()


def test_time_split_uses_global_cutoff_clamped_to_month_end():
    rows = [
        ("a", day("2025-02-28"), 1.0),
        ("a", day("2025-03-01"), 1.0),
        ("b", day("2025-04-30"), None),
    ]
    split_df = panel.time_split(make_volumes_df(rows), VOICE_SERIES, 2)
    assert_rows_equal(
        split_df,
        [
            (*row, day("2025-02-28"), split)
            for row, split in zip(rows, ["train", "test", "test"])
        ],
    )
    train_df, test_df = panel.split_train_test(make_volumes_df(rows), VOICE_SERIES, 2)
    assert_rows_equal(train_df, rows[:1])
    assert_rows_equal(test_df, rows[1:])


def collect_column_by_date(df, group, column):
    return [
        value
        for (value,) in collect_rows(
            df.filter(df.staff_group == group).orderBy("call_date").select(column)
        )
    ]


def test_weekday_average_is_centered_and_partitioned_by_group_and_weekday():
    rows = (
        make_weekly_rows("a", [10, 20, 60, 40])
        + make_weekly_rows("a", [999], "2022-03-01")
        + make_weekly_rows("b", [None, None, 6, None])
    )
    averaged_df = series.with_weekday_average(make_volumes_df(rows), VOICE_SERIES)
    assert collect_column_by_date(averaged_df, "a", "weekday_avg") == [
        15,
        30,
        40,
        50,
        999,
    ]
    assert collect_column_by_date(averaged_df, "b", "weekday_avg") == [None, 6, 6, 6]


def test_interpolation_uses_row_position_and_fills_edges_with_nearest_value():
    rows = (
        make_weekly_rows("a", [None, 10, None])
        + make_weekly_rows("a", [None, 40, None], "2023-01-02")
        + make_weekly_rows("b", [None, None])
    )
    filled_df = series.interpolate_missing(
        make_volumes_df(rows), VOICE_SERIES, "filled"
    )
    assert collect_column_by_date(filled_df, "a", "filled") == pytest.approx(
        [10, 10, 20, 30, 40, 40]
    )
    assert collect_column_by_date(filled_df, "b", "filled") == [None, None]


def test_time_scale_is_inferred_from_median_gap():
    scale_by_gap = {
        6: "day",
        7: "week",
        27: "week",
        28: "month",
        88: "month",
        89: "quarter",
        364: "quarter",
        365: "year",
    }
    rows = [
        (str(gap), FIRST + timedelta(gap * step), 1)
        for gap in scale_by_gap
        for step in range(3)
    ]
    diagnostics_df = series.compute_diagnostics(
        make_volumes_df([*rows, ("once", FIRST, 1), ("never", FIRST, None)]),
        VOICE_SERIES,
    )
    assert_rows_equal(
        diagnostics_df.select("staff_group", "time_scale", "gap_median"),
        [
            *((str(gap), scale, gap * 86400.0) for gap, scale in scale_by_gap.items()),
            ("once", None, None),
        ],
    )

import math

import pytest

from ringplan.models.features import CalendarRecipe, GroupEncoding
from ringplan.models.recipes import indicator_recipe
from ringplan.plans.voice_volumes import VOICE_SERIES
from tests.support import (
    assert_rows_equal,
    day,
    days,
    make_df,
    make_seasonal_rows,
    make_volumes_df,
)


def test_calendar_recipe_applies_training_statistics_to_new_dates():
    schema = "call_date date, staff_hours double"
    train_df = make_df(schema, zip(days("2024-01-01", "2024-01-03"), [10, 20, 30]))
    recipe = CalendarRecipe.fit(train_df, "call_date", ["staff_hours"])
    features_df = recipe.transform(
        make_df(schema, [(day("2024-01-12"), 40), (day("2025-01-02"), None)])
    )
    assert_rows_equal(
        features_df.select(
            "date_index_num", "date_year", "index_x_year", "staff_hours_z"
        ),
        [(10.0, 0.0, 0.0, 2.0), (366.0, 0.0, 0.0, 0.0)],
    )
    assert "staff_hours" in features_df.columns
    assert not {"date_hour", "date_week_iso", "date_wday_xts", "date_am_pm"} & set(
        features_df.columns
    )


def test_unseen_groups_have_no_indicator():
    sunday = day("2025-12-28")
    recipe = indicator_recipe(VOICE_SERIES).fit(
        make_volumes_df([("b", sunday, 1), ("B", sunday, 1), ("b", sunday, 2)])
    )
    encoded_df = recipe.transform(
        make_volumes_df([("b", sunday, 1), ("new", sunday, 1), (None, None, 1)])
    )
    assert_rows_equal(
        encoded_df.select(
            "staff_group",
            "date_month_lbl_slot",
            "date_wday_lbl_slot",
            "staff_group_slot",
        ),
        [("b", 11, 12, 20), ("new", 11, 12, None), (None, None, None, None)],
    )
    assert recipe.stages[-1].n_slots == 21


def test_group_encoding_recovers_patterns_and_distinguishes_seasonal_from_closed_groups():
    steady = make_seasonal_rows({"steady": 100}, last="2024-12-31")
    late = [
        ("opened late", call_date, calls * (call_date >= day("2024-10-01")))
        for _, call_date, calls in steady
    ]
    closed = [
        ("closed", call_date, calls * (call_date < day("2023-10-01")))
        for _, call_date, calls in steady
    ]
    winter = [
        ("winter", call_date, calls * (call_date.month in (1, 2, 3)))
        for _, call_date, calls in steady
    ]
    encoding = GroupEncoding.fit(
        make_volumes_df(
            [*steady, *late, *closed, *winter, (None, day("2024-01-01"), 0)]
        ),
        VOICE_SERIES,
    )

    april_monday = day("2025-04-07")
    future_df = make_volumes_df(
        (group, april_monday, None)
        for group in ["steady", "opened late", "closed", "winter", "unseen", None]
    )
    by_group = {row.staff_group: row for row in encoding.transform(future_df).collect()}
    assert by_group["steady"].group_weekday == pytest.approx(1.3 / (6.6 / 7), rel=0.02)
    assert by_group["steady"].group_month == pytest.approx(1.19, rel=0.02)
    assert by_group["steady"].group_drift == pytest.approx(1.22 / 1.11, rel=0.02)
    assert by_group["opened late"].group_scale == pytest.approx(100, rel=0.1)
    assert by_group["opened late"].group_weekday == pytest.approx(
        by_group["steady"].group_weekday, rel=0.1
    )
    assert by_group["opened late"].group_activity == 1
    assert by_group["closed"].group_activity == by_group[None].group_activity == 0
    assert (by_group["winter"].group_month, by_group["winter"].group_activity) == (
        0,
        pytest.approx(1, rel=0.02),
    )
    assert all(row.group_scale > 0 for row in by_group.values())
    assert by_group["unseen"].group_scale > 0 and by_group["unseen"].group_weekday > 1.2
    assert all(math.isfinite(row.group_profile) for row in by_group.values())

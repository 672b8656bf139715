import random
from datetime import timedelta

import pytest

from ringplan.operators.prior_years import with_prior_years
from ringplan.operators.series import Series
from ringplan.plans.voice_volumes import VOICE_SERIES
from tests.support import (
    assert_rows_equal,
    day,
    days,
    make_df,
    physical_plan,
    collect_rows,
    make_volumes_df,
)

AS_OF = day("2025-06-01")


def test_prior_year_lags_align_by_weekday():
    dates = set(days("2022-01-01", "2025-12-31")) - {
        day("2024-03-11"),
        day("2024-03-12"),
    }
    lagged_df = with_prior_years(
        make_volumes_df(
            ("a", call_date, float(f"{call_date:%Y%m%d}")) for call_date in dates
        ),
        VOICE_SERIES,
        AS_OF,
        2,
    )
    assert lagged_df.columns[3:] == ["lag_volume_2024", "lag_volume_2023"]
    lags_by_date = {str(row[1]): row[3:] for row in collect_rows(lagged_df)}
    assert lags_by_date["2022-06-01"] == (None, None)
    assert lags_by_date["2025-01-01"] == (20240103, 20230104)
    assert (
        lags_by_date["2024-02-28"] == lags_by_date["2024-02-29"] == (20230301, 20220302)
    )
    assert lags_by_date["2025-03-10"] == (20240310, 20230313)
    assert lags_by_date["2025-03-11"] == (None, 20230314)


def compute_reference_lags(values_by_date: dict, years_back: int):
    def get_lag_value(call_date, years):
        try:
            anniversary = call_date.replace(year=call_date.year - years)
        except ValueError:
            return None
        return values_by_date.get(
            anniversary + timedelta((call_date.weekday() - anniversary.weekday()) % 7)
        )

    previous_lags = [None] * years_back
    for call_date in sorted(values_by_date):
        current_lags = [
            get_lag_value(call_date, years) for years in range(1, years_back + 1)
        ]
        yield call_date, values_by_date[call_date], *(
            fallback if value is None else value
            for value, fallback in zip(current_lags, previous_lags)
        )
        previous_lags = current_lags


def test_lags_match_reference_across_gaps_nulls_and_century_boundary():
    rng = random.Random(3)
    date_ranges = {
        "a": ("2010-01-01", "2025-03-01"),
        None: ("2093-01-01", "2106-01-01"),
    }
    values_by_group = {
        group: {
            call_date: rng.choice([None, 0.0, rng.random()])
            for call_date in days(*date_range)
            if rng.random() < 0.8
        }
        for group, date_range in date_ranges.items()
    }
    df = make_volumes_df(
        (group, *entry)
        for group, values in values_by_group.items()
        for entry in values.items()
    )
    expected = [
        (group, *row)
        for group, values in values_by_group.items()
        for row in compute_reference_lags(values, 12)
    ]
    assert_rows_equal(with_prior_years(df, VOICE_SERIES, AS_OF, 12), expected)


def test_duplicate_dates_do_not_fan_out_and_string_dates_are_parsed():
    rows = [("a", "2024-01-03", 7), ("a", "2024-01-03", 5), ("a", "2025-01-01", 1)]
    df = make_df("brand string, day string, calls int", rows)
    lagged_df = with_prior_years(
        df, Series(("brand",), "day", "calls"), day("2030-01-01"), 1
    )
    assert_rows_equal(
        lagged_df.select("calls", "lag_calls_2029"), [(7, None), (5, None), (1, 5)]
    )


def test_all_lags_share_one_shuffle_and_one_sort():
    plan = physical_plan(
        with_prior_years(make_volumes_df([("a", AS_OF, 1)]), VOICE_SERIES, AS_OF, 7)
    )
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_rejects_lookback_below_one_year():
    with pytest.raises(ValueError, match="at least 1"):
        with_prior_years(make_volumes_df([]), VOICE_SERIES, AS_OF, 0)

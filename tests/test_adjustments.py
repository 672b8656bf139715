from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from ringplan.operators import adjustments
from ringplan.operators.adjustments import Uplift
from ringplan.operators.series import Series
from ringplan.plans.forecast_report import adjust_forecast
from ringplan.settings import DEFAULT_PLAN, OPENING_HOURS
from tests.support import assert_rows_equal, day, days, make_df

SATURDAY, SUNDAY, MONDAY = days("2025-03-01", "2025-03-03")


def make_three_day_df():
    return make_df(
        "call_date date, base double", [(SATURDAY, 10), (SUNDAY, 10), (MONDAY, 10)]
    )


def test_default_rules_zero_small_forecasts_before_compounding_uplifts():
    cases = [
        ("2025-02-17", 100, 100.0),
        ("2025-02-18", 100, 115.0),
        ("2025-04-06", 100, 120.75),
        ("2025-04-07", 4.9, 0.0),
        ("2025-04-08", 5, 6.0375),
        ("2025-04-09", None, None),
        ("2025-05-19", 100, 115.0),
        ("2025-05-26", 100, 100.0),
        ("2025-11-30", 100, 105.0),
        ("2025-12-01", 100, 100.0),
    ]
    df = make_df(
        "call_date date, base double",
        [(day(date_str), base) for date_str, base, _ in cases],
    )
    assert_rows_equal(
        df.select("call_date", adjust_forecast(col("base"))),
        [(day(date_str), expected) for date_str, _, expected in cases],
    )


def test_only_first_matching_uplift_in_layer_is_applied():
    layer = [Uplift(SUNDAY, MONDAY, 2, weekday=2), Uplift(SUNDAY, MONDAY, 3)]
    plan = replace(DEFAULT_PLAN, uplifts=[layer, []])
    result_df = make_three_day_df().select(
        "call_date", adjust_forecast(col("base"), plan)
    )
    assert_rows_equal(result_df, [(SATURDAY, 10.0), (SUNDAY, 30.0), (MONDAY, 20.0)])


def test_rules_are_ranked_by_priority_then_id_and_allow_open_ended_ranges():
    rules_df = make_df(
        "rule_id bigint, layer_no int, priority int, start_date date, end_date date, weekday_no int, factor double",
        [
            (1, 1, 2, SUNDAY, day("9999-12-31"), None, 2),
            (3, 1, 1, SUNDAY, MONDAY, 2, 5),
            (2, 1, 1, MONDAY, MONDAY, None, 3),
            (4, 2, 1, day("0001-01-01"), MONDAY, 2, 0.5),
            (5, 3, 1, MONDAY, SATURDAY, None, 7),
        ],
    )
    assert_rows_equal(
        adjustments.with_rule_factors(
            make_three_day_df().drop("base"), "call_date", rules_df
        ),
        [(SATURDAY, 0, 1.0), (SUNDAY, 1, 2.0), (MONDAY, 2, 1.5)],
    )


def test_holiday_factors_allow_zeros_nulls_and_duplicate_dates():
    all_holidays_df = make_df(
        "continent string, country string, holiday_date date, holiday_name string, factor double",
        [
            ("Europe", "Portugal", SUNDAY, "Fair", 0),
            ("Europe", "Portugal", SUNDAY, "Feast", None),
            ("Europe", "Portugal", None, "Undated", 2),
            ("Europe", "PORTUGAL", MONDAY, "Slip", 2),
        ],
    )
    holidays_df = adjustments.country_holidays(all_holidays_df, "Europe", "Portugal")
    forecast_df = make_three_day_df().withColumn("brand", lit("Alpha"))
    scaled_df = adjustments.apply_holiday_factors(
        forecast_df, Series(("brand",), "call_date", "base"), holidays_df
    )
    assert_rows_equal(
        scaled_df.select("call_date", "holiday_name", "forecast"),
        [
            (SATURDAY, None, 10.0),
            (SUNDAY, "Fair", 0.0),
            (SUNDAY, "Feast", 10.0),
            (MONDAY, None, 10.0),
        ],
    )


def test_opening_hours_depend_on_day_of_week():
    assert_rows_equal(
        adjustments.with_opening_hours(
            make_three_day_df().drop("base"), "call_date", OPENING_HOURS
        ),
        [(SATURDAY, 25200, 64800), (SUNDAY, None, None), (MONDAY, 25200, 72000)],
    )


@pytest.mark.parametrize("country", ["atlantis", "unit_date"])
def test_country_units_rejects_unknown_country(country):
    with pytest.raises(ValueError, match=country):
        adjustments.country_units(
            make_df("unit_date date, canada double", []), country, "call_date"
        )

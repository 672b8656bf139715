import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType, StringType

from ringplan.functions import calendar, dates, numbers, text
from tests.support import assert_rows_equal, day, days, make_df, collect_rows


def assert_function_outputs(data_type, function, cases):
    input_df = make_df(f"x {data_type}", [(value,) for value in cases])
    assert_rows_equal(input_df.select("x", function(col("x"))), cases.items())


def test_parse_metric_strips_percent_signs_and_accepts_only_decimals():
    valid = {"85.5%": 85.5, " 7 ": 7.0, "%9": 9.0, "5 %": 5.0}
    valid |= {"+4": 4.0, "-3": -3.0, ".5": 0.5, "6.": 6.0, "1.2e1": 12.0}
    invalid = [None, "", "%", "-", ".", "1,204", "00:01:30"]
    invalid += ["7f", "7d", "NaN", "Infinity", "0x1p3", "1e", "7\n", "\t7", "٣"]
    assert_function_outputs(
        "string", numbers.parse_metric, valid | dict.fromkeys(invalid)
    )


def test_offered_calls_never_fall_below_handled_calls():
    counts_df = make_df(
        "incoming double, quick double, handled double", [(100, 4, 90), (50, 5, 49)]
    )
    assert_rows_equal(
        counts_df.select(numbers.adjusted_offered_calls(*map(col, counts_df.columns))),
        [(96.0,), (49.0,)],
    )


def test_zero_below_preserves_threshold_value_and_null():
    assert_function_outputs(
        "double",
        lambda x: numbers.zero_below(x, 5),
        {4.9: 0.0, -1.0: 0.0, 5.0: 5.0, None: None},
    )


def test_log_scale_round_trip_clamps_negative_volumes():
    assert_function_outputs(
        "double",
        lambda x: numbers.from_log_scale(numbers.to_log_scale(x)),
        {9.0: 9.0, -6.0: 0.0, None: None},
    )


def test_contains_any_matches_substrings_and_returns_false_for_null():
    cases = {
        "MVP Agent": True,
        "inside SALES": True,
        "Agent": False,
        "a.b": True,
        "axb": False,
        None: False,
    }
    assert_function_outputs(
        "string", lambda x: text.contains_any(x, ["vp", "sales", "a.b"]), cases
    )
    assert_function_outputs(
        "string", lambda x: text.contains_any(x, []), {"Agent": False}
    )


def test_list_item_preserves_whitespace_and_returns_null_out_of_bounds():
    assert_function_outputs(
        "string",
        lambda x: text.list_item(x, 1),
        {"Voice, Chat, Email": " Chat", "Voice,": "", "Voice": None},
    )


def test_coerce_date_parses_iso_strings_to_utc_dates():
    valid = {
        "2024-03-05T00:00:00-06:00": "2024-03-05",
        "2024-03-05T00:00:00+05:30": "2024-03-04",
        "2024-03-05T00:00:00+0530": "2024-03-04",
        "2024-03-05T23:30-01": "2024-03-06",
        "2024-03-05T23:59": "2024-03-05",
        "2024-03-04T18:30:00.000Z": "2024-03-04",
        "2024-03-05 23:00:00": "2024-03-05",
        "2024-02-29": "2024-02-29",
        "1969-12-31T23:59:59.5Z": "1969-12-31",
    }
    invalid = [
        None,
        "",
        "pending",
        "31/01/2024",
        "2024-02-30T00:00:00Z",
        "2023-02-29",
        "2024",
        "2024-3-5",
        "12:00:00",
    ]
    invalid += ["2024-03-05T25:00:00", "2024-03-05 tbc", "2024-03-05T00:00:00 PST"]
    cases = {raw: day(expected) for raw, expected in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_function_outputs(
        "string", lambda x: dates.coerce_date(x, StringType()), cases
    )


def test_coerce_date_truncates_excel_serials_to_dates():
    cases = {
        45658.0: day("2025-01-01"),
        45658.99: day("2025-01-01"),
        1e300: None,
        -1e300: None,
        None: None,
    }
    assert_function_outputs(
        "double", lambda x: dates.coerce_date(x, DoubleType()), cases
    )


def test_coerce_date_converts_timestamps_to_utc_dates():
    ts = datetime(2025, 1, 1, 0, 30)
    timestamps_df = make_df(
        "instant timestamp, clock timestamp_ntz", [(ts.replace(tzinfo=UTC), ts)]
    )
    date_cols = (
        dates.coerce_date(col(field.name), field.dataType)
        for field in timestamps_df.schema
    )
    assert_rows_equal(timestamps_df.select(*date_cols), [(ts.date(), ts.date())])


def test_coerce_date_rejects_unsupported_types():
    with pytest.raises(TypeError, match="boolean"):
        dates.coerce_date(lit(True), BooleanType())


def test_date_sequence_is_empty_for_reversed_range_or_null_end():
    cases = {
        day("2025-01-02"): days("2025-01-01", "2025-01-02"),
        day("2024-12-31"): [],
        None: [],
    }
    assert_function_outputs(
        "date", lambda x: dates.date_sequence(lit(day("2025-01-01")), x), cases
    )


def test_date_sequence_has_no_gaps_across_dst_transitions():
    end_date = day("2019-03-01")
    assert_function_outputs(
        "date",
        lambda x: dates.date_sequence(x, lit(end_date)),
        {day("2018-10-01"): days("2018-10-01", str(end_date))},
    )


def compute_reference_time_signature(ts: datetime) -> dict:
    weekday = ts.isoweekday() % 7 + 1
    day_of_year = ts.timetuple().tm_yday
    quarter = (ts.month + 2) // 3
    week = (day_of_year - 1) // 7 + 1
    sundays_passed = sum(
        ts.replace(day=day_of_month).isoweekday() == 7
        for day_of_month in range(2, ts.day + 1)
    )
    return {
        "index_num": int(ts.timestamp()),
        "year": ts.year,
        "half": 1 if ts.month <= 6 else 2,
        "quarter": quarter,
        "month": ts.month,
        "day": ts.day,
        "wday": weekday,
        "mday": ts.day,
        "qday": (ts.date() - date(ts.year, 3 * quarter - 2, 1)).days + 1,
        "yday": day_of_year,
        "mweek": sundays_passed + 1,
        "week": week,
        "week2": week % 2,
        "week3": week % 3,
        "week4": week % 4,
        "mday7": ts.day // 7 + 1,
        "month_lbl": ts.strftime("%B"),
        "wday_lbl": ts.strftime("%A"),
        "year_iso": ts.isocalendar().year,
        "week_iso": ts.isocalendar().week,
        "month_xts": ts.month - 1,
        "wday_xts": weekday - 1,
        "hour": ts.hour,
        "hour12": ts.hour % 12,
        "minute": ts.minute,
        "second": ts.second,
        "am_pm": 1 if ts.hour < 12 else 2,
    }


def test_timestamp_signature_matches_standard_library():
    timestamps = [
        datetime(1968, 1, 1, tzinfo=UTC) + step * timedelta(days=11, seconds=4_271)
        for step in range(2000)
    ]
    features_df = make_df("t timestamp", [(ts,) for ts in timestamps]).withColumns(
        calendar.timestamp_signature("t")
    )
    assert features_df.columns[1:] == [
        f"date_{name}" for name in compute_reference_time_signature(timestamps[0])
    ]
    assert_rows_equal(
        features_df.drop("t"),
        (compute_reference_time_signature(ts).values() for ts in timestamps),
    )


def test_fourier_terms_are_exactly_periodic():
    dates_df = make_df(
        "d date", [(input_date,) for input_date in days("2025-01-01", "2025-01-28")]
    )
    fourier_df = dates_df.withColumns(calendar.fourier_terms("d", [7], orders=1))
    assert len({row[1:] for row in collect_rows(fourier_df)}) == 7
    for input_date, sine, cosine in collect_rows(fourier_df):
        angle = math.tau * (input_date - date(1970, 1, 1)).days / 7
        assert (sine, cosine) == pytest.approx(
            (math.sin(angle), math.cos(angle)), abs=1e-9
        )

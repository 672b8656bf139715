import pytest

from ringplan.plans.roster import compute_headcount
from tests.support import assert_rows_equal, day, make_df

AS_OF = day("2025-03-01")
EARLIER = day("2024-01-01")
SCHEMA = "employment_status string, channel string, start_date date, job_role string"


def test_headcount_includes_only_active_frontline_staff_who_have_started():
    included_rows = [
        ("Active", "Voice", EARLIER, "Agent"),
        ("Active", "Voice, Chat, Email", AS_OF, "Agent"),
        ("Active", "Back Office, Voice", EARLIER, "Agent"),
        ("Active", "Chat", EARLIER, None),
        ("Active", ",Chat", EARLIER, "Agent"),
    ]
    excluded_rows = [
        ("Active", "Back Office", EARLIER, "Agent"),
        ("Active", None, EARLIER, "Agent"),
        ("Active", "Voice", day("2025-03-02"), "Agent"),
        ("Active", "Voice", None, "Agent"),
        ("Active", "Voice", EARLIER, "MVP Agent"),
        ("Active", "Voice", EARLIER, "inside SALES"),
        ("active", "Voice", EARLIER, "Agent"),
        (None, "Voice", EARLIER, "Agent"),
    ]
    assert_rows_equal(
        compute_headcount(make_df(SCHEMA, included_rows + excluded_rows), AS_OF),
        [
            ("Voice", "Agent", 2),
            ("Back Office", "Agent", 1),
            ("Chat", None, 1),
            ("", "Agent", 1),
        ],
    )


def test_headcount_reports_missing_column():
    with pytest.raises(ValueError, match="roster: start_date"):
        compute_headcount(make_df(SCHEMA, []).drop("start_date"), AS_OF)

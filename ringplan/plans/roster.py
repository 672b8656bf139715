"""The roster job: identify front-line staff and count them by channel."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from ringplan.functions.dates import coerce_date, month_start
from ringplan.functions.numbers import zero_if_null
from ringplan.functions.text import list_item, contains_any
from ringplan.operators.columns import require_columns

# Job titles containing any of these substrings, even inside a word, don't count as front-line.
EXCLUDED_ROLES = ("vp", "manager", "director", "sales")


def filter_active_service_staff(roster: DataFrame) -> DataFrame:
    """Keep active staff whose channel list isn't exactly 'Back Office'. Rows with a null status or channel are dropped."""
    return roster.filter(
        (col("employment_status") == "Active") & (col("channel") != "Back Office")
    )


def drop_excluded_roles(roster: DataFrame) -> DataFrame:
    """Drop management and sales staff. Rows with a null role are kept."""
    return roster.filter(~contains_any(col("job_role"), EXCLUDED_ROLES))


def with_channels(roster: DataFrame) -> DataFrame:
    """Add main_channel and second_channel, the untrimmed first two items of the channel list."""
    channels = col("channel")
    return roster.withColumns(
        {
            "main_channel": list_item(channels, 0),
            "second_channel": list_item(channels, 1),
        }
    )


def get_front_line_staff(roster: DataFrame, as_of: date) -> DataFrame:
    """Return active service staff in front-line roles who started on or before `as_of`, with their channels."""
    require_columns(
        roster.columns,
        ["employment_status", "channel", "start_date", "job_role"],
        "the roster",
    )
    started_staff = roster.filter(
        coerce_date(col("start_date"), roster.schema["start_date"].dataType) <= as_of
    )
    return with_channels(
        drop_excluded_roles(filter_active_service_staff(started_staff))
    )


def count_by_role(staff: DataFrame) -> DataFrame:
    """Count rows per main channel and role. Keys are case- and whitespace-sensitive, and null roles form a group."""
    return staff.groupBy(col("main_channel").alias("channel"), "job_role").agg(
        count("*").alias("total")
    )


def compute_headcount(roster: DataFrame, as_of: date) -> DataFrame:
    """Count front-line staff per main channel and role."""
    return count_by_role(get_front_line_staff(roster, as_of))


def compute_channel_mix(roster: DataFrame, as_of: date) -> DataFrame:
    """Count front-line staff per site, main channel and second channel to show cross-channel coverage."""
    staff = get_front_line_staff(roster, as_of)
    return staff.groupBy("site_id", "main_channel", "second_channel").agg(
        count("*").alias("total")
    )


def compute_calls_per_agent(
    forecast: DataFrame, roster: DataFrame, as_of: date
) -> DataFrame:
    """Divide each group's monthly forecast from `as_of` onward by its voice headcount on that date."""
    voice_staff = get_front_line_staff(roster, as_of).filter(
        col("main_channel") == "Voice"
    )
    return (
        forecast.filter(col("call_date") >= as_of)
        .groupBy("staff_group", month_start("call_date").alias("month_start"))
        .agg(zero_if_null(F.sum("forecast")).alias("forecast"))
        .join(
            voice_staff.groupBy("staff_group").agg(count("*").alias("agents")),
            "staff_group",
            "left",
        )
        .withColumns(
            {
                "agents": zero_if_null("agents"),
                "calls_per_agent": try_divide("forecast", "agents"),
            }
        )
    )

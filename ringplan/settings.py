"""Planning cycle configuration: dates, regions and business rules."""

from dataclasses import dataclass
from datetime import date, time

from ringplan.functions.calendar import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
)
from ringplan.operators.adjustments import Uplift, UpliftLayers

# The planners' seasonal multipliers for 2025: a busy-season layer, compounded by a spring-peak layer.
STANDING_UPLIFTS = (
    (
        Uplift(date(2025, 2, 18), date(2025, 5, 25), 1.15),
        Uplift(date(2025, 5, 27), date(2025, 11, 30), 1.05),
    ),
    (Uplift(date(2025, 4, 6), date(2025, 5, 18), 1.05),),
)

# Optional multipliers for the end of 2025: a December layer, compounded by a Monday layer.
YEAR_END_UPLIFTS = (
    (Uplift(date(2025, 12, 8), date(2025, 12, 31), 1.35),),
    (Uplift(date(2025, 11, 15), date(2025, 12, 31), 1.20, weekday=MONDAY),),
)

# Opening and closing times by weekday. The phone lines are closed on Sundays.
OPENING_HOURS = {
    MONDAY: (time(7), time(20)),
    TUESDAY: (time(7), time(20)),
    WEDNESDAY: (time(7), time(20)),
    THURSDAY: (time(7), time(20)),
    FRIDAY: (time(7), time(20)),
    SATURDAY: (time(7), time(18)),
}


@dataclass(frozen=True)
class PlanSettings:
    """Parameters for a planning run. Jobs never read the system clock, so runs are reproducible.

    Attributes:
        as_of: Logical run date, used to name the prior-year columns and the published version.
        history_start: Volumes before this date are ignored.
        plan_start: First forecast date shown in the report.
        plan_end: Last date to forecast.
        holdout_months: Number of most recent months held out for model evaluation.
        years_back: Number of prior years shown in the report.
        min_forecast: Forecasts below this threshold are set to 0 before uplifts are applied.
        uplifts: Layers of seasonal multipliers.
        continent, country, channel: Region and channel of the staff groups, copied into the report.
    """

    as_of: date = date(2025, 3, 1)
    history_start: date = date(2022, 1, 1)
    plan_start: date = date(2025, 1, 1)
    plan_end: date = date(2025, 12, 31)
    holdout_months: int = 2
    years_back: int = 2
    min_forecast: float = 5.0
    uplifts: UpliftLayers = STANDING_UPLIFTS
    continent: str = "North America"
    country: str = "United States"
    channel: str = "voice"


DEFAULT_PLAN = PlanSettings()

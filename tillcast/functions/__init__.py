"""Column expressions used across the jobs; all run inside the JVM."""

from tillcast.functions.calendar import (
    day_of_week,
    days_till_black_friday,
    days_till_christmas,
    days_till_independence_day,
    days_till_summer,
    days_till_thanksgiving,
    days_till_winter,
    month_of_year,
    utc_date,
    week_end,
    week_of_month,
)
from tillcast.functions.text import normalize_code
from tillcast.functions.units import to_units

__all__ = [
    "day_of_week",
    "days_till_black_friday",
    "days_till_christmas",
    "days_till_independence_day",
    "days_till_summer",
    "days_till_thanksgiving",
    "days_till_winter",
    "month_of_year",
    "normalize_code",
    "to_units",
    "utc_date",
    "week_end",
    "week_of_month",
]

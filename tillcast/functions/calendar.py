"""Calendar covariates of a date column.

Countdowns are 0 on the day and count to the next occurrence on or after the
date, taking next year's occurrence once this year's has passed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_of_week(d: Column | str) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_c(d)).cast("int")


def week_of_month(d: Column | str) -> Column:
    """Days 1-7 give 1, 8-14 give 2, up to 5."""
    return (F.floor((F.dayofmonth(_c(d)) - 1) / 7) + 1).cast("int")


def month_of_year(d: Column | str) -> Column:
    """1 for January to 12 for December."""
    return F.month(_c(d)).cast("int")


def week_end(d: Column | str) -> Column:
    """The Sunday on or after the date: the label of its Monday-to-Sunday week."""
    col = _c(d)
    return F.date_add(col, (6 - F.weekday(col)).cast("int"))


def _countdown(d: Column | str, anchor: Callable[[Column], Column]) -> Column:
    col = _c(d)
    year = F.year(col)
    this_year = anchor(year)
    next_year = anchor(year + 1)
    return F.when(this_year >= col, F.datediff(this_year, col)).otherwise(
        F.datediff(next_year, col)
    ).cast("int")


def _fixed(month: int, day: int) -> Callable[[Column], Column]:
    return lambda y: F.make_date(y, F.lit(month), F.lit(day))


def thanksgiving(year: Column) -> Column:
    """Fourth Thursday of November: the first Thursday after 21 November."""
    return F.next_day(F.make_date(year, F.lit(11), F.lit(21)), "Thu")


def black_friday(year: Column) -> Column:
    """The day after Thanksgiving."""
    return F.date_add(thanksgiving(year), 1)


def days_till_thanksgiving(d: Column | str) -> Column:
    return _countdown(d, thanksgiving)


def days_till_black_friday(d: Column | str) -> Column:
    return _countdown(d, black_friday)


def days_till_christmas(d: Column | str) -> Column:
    return _countdown(d, _fixed(12, 25))


def days_till_independence_day(d: Column | str) -> Column:
    return _countdown(d, _fixed(7, 4))


def days_till_summer(d: Column | str) -> Column:
    """Days to the next 21 June."""
    return _countdown(d, _fixed(6, 21))


def days_till_winter(d: Column | str) -> Column:
    """Days to the next 21 December."""
    return _countdown(d, _fixed(12, 21))


# The nine calendar covariates in feature-table column order, by name.
CALENDAR_COLUMNS: dict[str, Callable[[Column | str], Column]] = {
    "day_of_week": day_of_week,
    "week_of_month": week_of_month,
    "month_of_year": month_of_year,
    "days_till_black_friday": days_till_black_friday,
    "days_till_christmas": days_till_christmas,
    "days_till_summer": days_till_summer,
    "days_till_winter": days_till_winter,
    "days_till_thanksgiving": days_till_thanksgiving,
    "days_till_independence_day": days_till_independence_day,
}

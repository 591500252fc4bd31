"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math

from tillcast.functions import calendar as cal
from tillcast.functions.aggregates import exact_sum
from tillcast.functions.text import normalize_code
from tillcast.functions.units import to_units


def test_normalize_code(spark):
    rows = [("  st-00101 ",), ("ST‐00101",), ("st—00101\t",), (None,), ("",), ("   ",), ("Gr-ch4z9rw",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(normalize_code("s")).collect()]
    assert got == ["ST-00101", "ST-00101", "ST-00101", None, "", "", "GR-CH4Z9RW"]


CALENDAR = [
    # date, dow, wom, month, thanksgiving, black friday, christmas, 4 July, summer, winter
    (dt.date(2024, 2, 29), 3, 5, 2, 273, 274, 300, 126, 113, 296),
    (dt.date(2024, 7, 4), 3, 1, 7, 147, 148, 174, 0, 352, 170),
    (dt.date(2024, 11, 28), 3, 4, 11, 0, 1, 27, 218, 205, 23),
    (dt.date(2024, 11, 29), 4, 5, 11, 363, 0, 26, 217, 204, 22),
    (dt.date(2024, 12, 26), 3, 4, 12, 336, 337, 364, 190, 177, 360),
    (dt.date(2024, 12, 25), 2, 4, 12, 337, 338, 0, 191, 178, 361),
]


def test_calendar_covariates(spark):
    df = spark.createDataFrame([(r[0],) for r in CALENDAR], "d date")
    got = df.select(
        "d", cal.day_of_week("d"), cal.week_of_month("d"), cal.month_of_year("d"),
        cal.days_till_thanksgiving("d"), cal.days_till_black_friday("d"), cal.days_till_christmas("d"),
        cal.days_till_independence_day("d"), cal.days_till_summer("d"), cal.days_till_winter("d"),
    ).orderBy("d").collect()
    assert [tuple(r) for r in got] == sorted(CALENDAR)


def test_week_end_is_the_sunday_on_or_after(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    got = [r[0] for r in df.select(cal.week_end("d")).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(cal.utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_to_units_rounds_half_to_even_and_clips(spark):
    raw = [-3.2, -0.5, 0.5, 1.5, 2.5, 3.5, 7.49, float("nan"), float("inf"), float("-inf"), None, 1e30]
    df = spark.createDataFrame([(x,) for x in raw], "raw double")
    got = [r[0] for r in df.select(to_units("raw")).collect()]
    assert got == [0, 0, 0, 2, 2, 4, 7, None, None, None, None, None]


def test_exact_sum_is_order_independent(spark):
    values = [0.452, 3.0, -1.0, 0.1, 0.2, 0.3, None, 2.017]
    one = spark.createDataFrame([(v,) for v in values], "q double").coalesce(1)
    many = spark.createDataFrame([(v,) for v in reversed(values)], "q double").repartition(5)
    a = one.agg(exact_sum("q")).first()[0]
    b = many.agg(exact_sum("q")).first()[0]
    assert a == b
    assert math.isclose(a, sum(v for v in values if v is not None), rel_tol=1e-12)
    assert spark.createDataFrame([(None,)], "q double").agg(exact_sum("q")).first()[0] is None


def test_countdowns_roll_over_on_their_own_dates(spark):
    # Thanksgiving 2023 is 23 November and Black Friday 24 November; in 2024 they are 28 and 29 November.
    df = spark.createDataFrame([(dt.date(2023, 11, 24),), (dt.date(2023, 11, 25),)], "d date")
    got = df.select(cal.days_till_black_friday("d"), cal.days_till_thanksgiving("d")).collect()
    assert tuple(got[0]) == (0, (dt.date(2024, 11, 28) - dt.date(2023, 11, 24)).days)
    assert tuple(got[1]) == ((dt.date(2024, 11, 29) - dt.date(2023, 11, 25)).days,
                             (dt.date(2024, 11, 28) - dt.date(2023, 11, 25)).days)

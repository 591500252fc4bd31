"""Covariates: calendar columns, the calendar table, rolling prices and lags by date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.config import SERIES_KEYS
from tillcast.functions.calendar import CALENDAR_COLUMNS
from tillcast.operators.rollup import holiday_dates

KEYS = list(SERIES_KEYS)
DATE = "creation_date"
ROLLING_WINDOWS = (3, 7, 30)


def add_calendar(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Add the nine calendar covariates of ``date_col``."""
    return df.withColumns({f"{prefix}{name}": fn(date_col) for name, fn in CALENDAR_COLUMNS.items()})


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, col: str = "date") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, one row each, built in parallel."""
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(col))


def calendar_table(spine: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar covariates and the holiday flag for each ``date`` of ``spine``."""
    hol = holiday_dates(holidays).withColumn("_hit", F.lit(1))
    out = add_calendar(spine, "date").join(hol, "date", "left")
    return out.select(
        "date",
        "day_of_week",
        "week_of_month",
        "month_of_year",
        F.coalesce("_hit", F.lit(0)).cast("int").alias("is_holiday"),
        "days_till_thanksgiving",
        "days_till_black_friday",
        "days_till_christmas",
        "days_till_independence_day",
        "days_till_summer",
        "days_till_winter",
    )


def rolling_means(df: DataFrame, keys: list[str], date_col: str, value: str, windows=ROLLING_WINDOWS,
                  prefix: str | None = None) -> DataFrame:
    """Trailing mean of ``value`` over the current and up to k-1 preceding rows.

    Nulls are skipped; a frame of only nulls gives null. Partial frames at the
    start of a series are allowed. All frames share one sort per series.
    """
    prefix = prefix or f"{value}_rolling_"
    order = Window.partitionBy(*keys).orderBy(date_col)
    return df.withColumns(
        {f"{prefix}{k}": F.avg(value).over(order.rowsBetween(1 - k, 0)) for k in windows}
    )


def day_number(date_col: str) -> F.Column:
    return F.unix_date(F.col(date_col))


def lags_by_date(df: DataFrame, value: str, lags, step_days: int = 1, date_col: str = DATE,
                 fill: float | None = None) -> DataFrame:
    """``{value}_lag_k``: the value of the same series dated ``k`` steps earlier.

    Lags are by date, not by row position: a missing date gives null (or
    ``fill``). Each lag is a one-day range frame over the series sorted by day
    number, so all lags come from one sort.
    """
    order = Window.partitionBy(*KEYS).orderBy(day_number(date_col))
    cols = {}
    for k in lags:
        offset = k * step_days
        lagged = F.first(value).over(order.rangeBetween(-offset, -offset))
        cols[f"{value}_lag_{k}"] = F.coalesce(lagged, F.lit(fill)) if fill is not None else lagged
    return df.withColumns(cols)

"""Jobs over the till feed: clean lines, roll-ups, covariates and feed reports.

Every job takes a SparkSession and the folder that holds the input tables
(``pos_lines.parquet``, ``holiday_calendar.parquet``, ``sku_catalog.parquet``)
and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import run_dir
from tillcast.functions import calendar as cal
from tillcast.functions.text import normalize_code
from tillcast.operators import dictionary, features, lines, rollup
from tillcast.operators.series import fill_grid
from tillcast.sources.tables import read_table


def _pos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_lines")


def clean_pos_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated line table and its quarantine; return the written table.

    Lines without a SKU or a quantity stay in the cleaned table (nothing is
    dropped) and are also written to ``<out>/quarantine`` with a reason.
    """
    out = out_dir or run_dir(spark, "clean_pos_lines")
    clean = lines.clean_lines(_pos(spark, data_dir))
    clean.write.parquet(f"{out}/lines")
    written = spark.read.parquet(f"{out}/lines")
    lines.quarantined_lines(written).write.parquet(f"{out}/quarantine")
    return written


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net units and lines per store, SKU and UTC sale date."""
    return rollup.daily_sales(lines.sale_lines(_pos(spark, data_dir)))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net units, lines and selling days per store, SKU and Sunday-labelled week."""
    return rollup.weekly_sales(lines.sale_lines(_pos(spark, data_dir)))


def base_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shelf price per store, SKU and selling day, carried over unpriced days."""
    return rollup.base_price(lines.sale_lines(_pos(spark, data_dir)))


def is_promotion(spark: SparkSession, data_dir: str, threshold: float = rollup.PROMOTION_THRESHOLD) -> DataFrame:
    """Promotion flag and promotional line count per store, SKU and day."""
    return rollup.is_promotion(lines.sale_lines(_pos(spark, data_dir)), threshold)


def is_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag of every selling date (grain D) and selling week (grain W)."""
    dates = lines.selling_dates(_pos(spark, data_dir))
    return rollup.holiday_flags(dates, read_table(spark, data_dir, "holiday_calendar"))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: lines, lines over 48 hours late, worst delay in hours and re-deliveries."""
    return rollup.late_arrivals(lines.clean_lines(_pos(spark, data_dir)))


def top_skus_by_units(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten SKUs with most net units and their share of all units."""
    return rollup.top_skus(lines.sale_lines(_pos(spark, data_dir)), k)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold SKUs missing from the catalogue, with volume and first and last sale."""
    totals = rollup.sku_totals(lines.sale_lines(_pos(spark, data_dir)))
    catalog = read_table(spark, data_dir, "sku_catalog").select(normalize_code("sku").alias("sku"))
    return totals.join(catalog, "sku", "left_anti").select("sku", "lines", "units", "first_sold", "last_sold")


def sku_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes for the SKUs actually sold, in ascending code-point order."""
    return dictionary.sku_dictionary(_pos(spark, data_dir))


def daily_panel_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular daily panel of net units, zero-filled between each series' first and last day."""
    daily = rollup.daily_sales(lines.sale_lines(_pos(spark, data_dir)))
    return lines_panel(daily)


def lines_panel(daily: DataFrame) -> DataFrame:
    """Zero-fill a daily sales table between each series' first and last sale date."""
    return fill_grid(
        daily,
        keys=["site_id", "sku"],
        date_col="sale_date",
        step_days=1,
        value_cols=["units"],
        zero_cols=["units"],
        flag_col="observed",
        flag_observed=True,
    )


def base_price_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean base price over the last 3, 7 and 30 selling days per store and SKU."""
    prices = rollup.day_prices(lines.sale_lines(_pos(spark, data_dir))).withColumnRenamed("day_price", "base_price")
    out = features.rolling_means(prices, ["site_id", "sku"], "sale_date", "base_price")
    return out.select(
        "site_id", "sku", "sale_date", "base_price",
        "base_price_rolling_3", "base_price_rolling_7", "base_price_rolling_30",
    )


def _calendar_column(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    dates = lines.selling_dates(_pos(spark, data_dir))
    return dates.select("date", cal.CALENDAR_COLUMNS[name]("date").alias(name))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday 0 to Sunday 6 for every selling date."""
    return _calendar_column(spark, data_dir, "day_of_week")


def week_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week of the month, 1 to 5, for every selling date."""
    return _calendar_column(spark, data_dir, "week_of_month")


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month for every selling date."""
    return _calendar_column(spark, data_dir, "month_of_year")


def days_till_thanksgiving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the next fourth Thursday of November, for every selling date."""
    return _calendar_column(spark, data_dir, "days_till_thanksgiving")


def days_till_black_friday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the next day after Thanksgiving, for every selling date."""
    return _calendar_column(spark, data_dir, "days_till_black_friday")


def days_till_christmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the next 25 December, for every selling date."""
    return _calendar_column(spark, data_dir, "days_till_christmas")


def days_till_independence_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the next 4 July, for every selling date."""
    return _calendar_column(spark, data_dir, "days_till_independence_day")


def days_till_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the next 21 June and the next 21 December, for every selling date."""
    dates = lines.selling_dates(_pos(spark, data_dir))
    return dates.select(
        "date", cal.days_till_summer("date").alias("days_till_summer"),
        cal.days_till_winter("date").alias("days_till_winter"),
    )


CALENDAR_START = dt.date(2021, 12, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def calendar_features(spark: SparkSession, data_dir: str, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar covariates and holiday flag for every date of a range covering history and horizons."""
    spine = features.date_spine(spark, start, end)
    return features.calendar_table(spine, read_table(spark, data_dir, "holiday_calendar"))


def approx_distinct_skus_per_site(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct SKUs (HyperLogLog++) and exact distinct lines per store.

    The two are aggregated apart and joined: beside an exact distinct count,
    Spark would keep one sketch for every line.
    """
    rows = lines.normalize_lines(_pos(spark, data_dir)).where(F.col("sku").isNotNull())
    skus = rows.groupBy("site_id").agg(F.approx_count_distinct("sku", rsd).alias("skus"))
    counts = rows.groupBy(F.col("site_id").alias("_site")).agg(F.count_distinct("line_id").alias("lines"))
    return skus.join(counts, F.col("site_id").eqNullSafe(F.col("_site"))).select("site_id", "skus", "lines")


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names. Tests compare each job with the statement named after it.

_NORM = (
    "upper(trim(translate({c}, '‐‑‒–—―−﹘﹣－', '----------'), "
    "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
)

_FIRST_DELIVERY = f"""
WITH normalized AS (
  SELECT line_id, {_NORM.format(c='site_id')} AS site_id, {_NORM.format(c='sku')} AS sku,
         sold_at, quantity, unit_price, discount, ingested_at
  FROM pos_lines
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) AS delivery,
         count(*) OVER (PARTITION BY line_id) AS deliveries,
         min(ingested_at) OVER (PARTITION BY line_id) AS first_ingested_at
  FROM normalized
), clean AS (
  SELECT line_id, site_id, sku, sold_at, CAST(timezone('UTC', sold_at) AS DATE) AS sale_date,
         quantity, unit_price, discount, first_ingested_at, deliveries
  FROM ranked WHERE delivery = 1
), sale AS (
  SELECT * FROM clean WHERE sku IS NOT NULL AND quantity IS NOT NULL
)"""

CLEAN_POS_LINES_SQL = _FIRST_DELIVERY + """
SELECT line_id, site_id, sku, sold_at, sale_date, quantity, unit_price, discount,
       first_ingested_at, CAST(deliveries AS BIGINT) AS deliveries
FROM clean"""

DAILY_SALES_SQL = _FIRST_DELIVERY + """
SELECT site_id, sku, sale_date, (sum(CAST(round(quantity * 1000000.0) AS BIGINT)) / 1000000.0) AS units, CAST(count(*) AS BIGINT) AS lines
FROM sale GROUP BY site_id, sku, sale_date"""

WEEKLY_SALES_SQL = _FIRST_DELIVERY + """
SELECT site_id, sku, CAST(sale_date + (6 - (isodow(sale_date) - 1)) * INTERVAL 1 DAY AS DATE) AS week_end,
       (sum(CAST(round(quantity * 1000000.0) AS BIGINT)) / 1000000.0) AS units, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT sale_date) AS INTEGER) AS days
FROM sale GROUP BY ALL"""

BASE_PRICE_SQL = _FIRST_DELIVERY + """
, days AS (
  SELECT site_id, sku, sale_date, ((sum(CAST(round(unit_price * 1000000.0) AS BIGINT)) / 1000000.0) / count(unit_price)) AS day_price FROM sale GROUP BY ALL
)
SELECT site_id, sku, sale_date,
       last_value(day_price IGNORE NULLS) OVER (
         PARTITION BY site_id, sku ORDER BY sale_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS base_price,
       CAST(CASE WHEN day_price IS NULL AND base_price IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS carried
FROM days"""

IS_PROMOTION_SQL = _FIRST_DELIVERY + """
SELECT site_id, sku, sale_date,
       CAST(CASE WHEN count(*) FILTER (WHERE discount >= 0.08) > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_promotion,
       CAST(count(*) FILTER (WHERE discount >= 0.08) AS BIGINT) AS promo_lines
FROM sale GROUP BY ALL"""

IS_HOLIDAY_SQL = """
WITH dates AS (
  SELECT DISTINCT CAST(timezone('UTC', sold_at) AS DATE) AS d FROM pos_lines
), hol AS (
  SELECT DISTINCT holiday_date AS h FROM holiday_calendar WHERE holiday_date IS NOT NULL
), weeks AS (
  SELECT DISTINCT CAST(d + (7 - isodow(d)) * INTERVAL 1 DAY AS DATE) AS w FROM dates
)
SELECT 'D' AS grain, d AS period, CAST(CASE WHEN d IN (SELECT h FROM hol) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
FROM dates
UNION ALL
SELECT 'W', w, CAST(CASE WHEN EXISTS (SELECT 1 FROM hol WHERE h BETWEEN w - INTERVAL 6 DAY AND w) THEN 1 ELSE 0 END AS INTEGER)
FROM weeks"""

LATE_ARRIVALS_REPORT_SQL = _FIRST_DELIVERY + """
SELECT site_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE epoch_us(first_ingested_at) - epoch_us(sold_at) > 48 * 3600000000) AS BIGINT) AS late_lines,
       max((epoch_us(first_ingested_at) - epoch_us(sold_at)) / 3.6e9) AS max_delay_hours,
       CAST(count(*) FILTER (WHERE deliveries > 1) AS BIGINT) AS redelivered
FROM clean GROUP BY site_id"""

TOP_SKUS_BY_UNITS_SQL = _FIRST_DELIVERY + """
, totals AS (SELECT sku, (sum(CAST(round(quantity * 1000000.0) AS BIGINT)) / 1000000.0) AS units FROM sale GROUP BY sku)
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku) AS INTEGER) AS rank, sku, units,
       units / (SELECT (sum(CAST(round(quantity * 1000000.0) AS BIGINT)) / 1000000.0) FROM sale) AS share
FROM totals ORDER BY units DESC, sku LIMIT 10"""

CATALOG_COVERAGE_SQL = _FIRST_DELIVERY + f"""
SELECT sku, CAST(count(*) AS BIGINT) AS lines, (sum(CAST(round(quantity * 1000000.0) AS BIGINT)) / 1000000.0) AS units,
       min(sold_at) AS first_sold, max(sold_at) AS last_sold
FROM sale
WHERE sku NOT IN (SELECT {_NORM.format(c='sku')} FROM sku_catalog WHERE sku IS NOT NULL)
GROUP BY sku"""

SKU_DICTIONARY_SQL = f"""
WITH skus AS (SELECT DISTINCT {_NORM.format(c='sku')} AS sku FROM pos_lines WHERE sku IS NOT NULL)
SELECT sku, CAST(row_number() OVER (ORDER BY sku) - 1 AS BIGINT) AS code FROM skus"""

DAILY_PANEL_ZERO_FILL_SQL = _FIRST_DELIVERY + """
, daily AS (SELECT site_id, sku, sale_date, (sum(CAST(round(quantity * 1000000.0) AS BIGINT)) / 1000000.0) AS units FROM sale GROUP BY ALL),
spans AS (SELECT site_id, sku, min(sale_date) AS f, max(sale_date) AS l FROM daily GROUP BY ALL),
spine AS (
  SELECT site_id, sku, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM spans
)
SELECT s.site_id, s.sku, s.sale_date, coalesce(d.units, 0.0) AS units,
       CAST(CASE WHEN d.units IS NULL THEN 0 ELSE 1 END AS INTEGER) AS observed
FROM spine s LEFT JOIN daily d USING (site_id, sku, sale_date)"""

BASE_PRICE_ROLLING_SQL = _FIRST_DELIVERY + """
, days AS (SELECT site_id, sku, sale_date, ((sum(CAST(round(unit_price * 1000000.0) AS BIGINT)) / 1000000.0) / count(unit_price)) AS base_price FROM sale GROUP BY ALL)
SELECT site_id, sku, sale_date, base_price,
  avg(base_price) OVER (PARTITION BY site_id, sku ORDER BY sale_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS base_price_rolling_3,
  avg(base_price) OVER (PARTITION BY site_id, sku ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS base_price_rolling_7,
  avg(base_price) OVER (PARTITION BY site_id, sku ORDER BY sale_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS base_price_rolling_30
FROM days"""

_SELLING_DATES = """
WITH dates AS (SELECT DISTINCT CAST(timezone('UTC', sold_at) AS DATE) AS date FROM pos_lines)"""


def _countdown_sql(anchor: str, d: str) -> str:
    """DuckDB countdown from date ``d`` to ``anchor`` (an expression of year ``y``)."""
    this_year = anchor.format(y=f"year({d})")
    next_year = anchor.format(y=f"year({d}) + 1")
    return (
        f"CAST(CASE WHEN {this_year} >= {d} THEN date_diff('day', {d}, {this_year}) "
        f"ELSE date_diff('day', {d}, {next_year}) END AS INTEGER)"
    )


_THANKSGIVING = "(make_date({y}, 11, 22) + CAST((4 - isodow(make_date({y}, 11, 22)) + 7) % 7 AS INTEGER))"
_BLACK_FRIDAY = "(make_date({y}, 11, 23) + CAST((4 - isodow(make_date({y}, 11, 22)) + 7) % 7 AS INTEGER))"


def calendar_sql(d: str = "date") -> dict[str, str]:
    """DuckDB expressions of the nine calendar covariates of date column ``d``."""
    return {
        "day_of_week": f"CAST(isodow({d}) - 1 AS INTEGER)",
        "week_of_month": f"CAST((day({d}) - 1) // 7 + 1 AS INTEGER)",
        "month_of_year": f"CAST(month({d}) AS INTEGER)",
        "days_till_black_friday": _countdown_sql(_BLACK_FRIDAY, d),
        "days_till_christmas": _countdown_sql("make_date({y}, 12, 25)", d),
        "days_till_summer": _countdown_sql("make_date({y}, 6, 21)", d),
        "days_till_winter": _countdown_sql("make_date({y}, 12, 21)", d),
        "days_till_thanksgiving": _countdown_sql(_THANKSGIVING, d),
        "days_till_independence_day": _countdown_sql("make_date({y}, 7, 4)", d),
    }


CALENDAR_SQL_EXPRESSIONS = calendar_sql("date")

DAY_OF_WEEK_SQL = _SELLING_DATES + f"\nSELECT date, {CALENDAR_SQL_EXPRESSIONS['day_of_week']} AS day_of_week FROM dates"
WEEK_OF_MONTH_SQL = _SELLING_DATES + f"\nSELECT date, {CALENDAR_SQL_EXPRESSIONS['week_of_month']} AS week_of_month FROM dates"
MONTH_OF_YEAR_SQL = _SELLING_DATES + f"\nSELECT date, {CALENDAR_SQL_EXPRESSIONS['month_of_year']} AS month_of_year FROM dates"
DAYS_TILL_THANKSGIVING_SQL = _SELLING_DATES + (
    f"\nSELECT date, {CALENDAR_SQL_EXPRESSIONS['days_till_thanksgiving']} AS days_till_thanksgiving FROM dates"
)
DAYS_TILL_BLACK_FRIDAY_SQL = _SELLING_DATES + (
    f"\nSELECT date, {CALENDAR_SQL_EXPRESSIONS['days_till_black_friday']} AS days_till_black_friday FROM dates"
)
DAYS_TILL_CHRISTMAS_SQL = _SELLING_DATES + (
    f"\nSELECT date, {CALENDAR_SQL_EXPRESSIONS['days_till_christmas']} AS days_till_christmas FROM dates"
)
DAYS_TILL_INDEPENDENCE_DAY_SQL = _SELLING_DATES + (
    f"\nSELECT date, {CALENDAR_SQL_EXPRESSIONS['days_till_independence_day']} AS days_till_independence_day FROM dates"
)
DAYS_TILL_SEASON_SQL = _SELLING_DATES + (
    f"\nSELECT date, {CALENDAR_SQL_EXPRESSIONS['days_till_summer']} AS days_till_summer, "
    f"{CALENDAR_SQL_EXPRESSIONS['days_till_winter']} AS days_till_winter FROM dates"
)

CALENDAR_FEATURES_SQL = f"""
WITH spine AS (
  SELECT CAST(unnest(generate_series(DATE '2021-12-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
), hol AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL)
SELECT date,
  {CALENDAR_SQL_EXPRESSIONS['day_of_week']} AS day_of_week,
  {CALENDAR_SQL_EXPRESSIONS['week_of_month']} AS week_of_month,
  {CALENDAR_SQL_EXPRESSIONS['month_of_year']} AS month_of_year,
  CAST(CASE WHEN date IN (SELECT holiday_date FROM hol) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
  {CALENDAR_SQL_EXPRESSIONS['days_till_thanksgiving']} AS days_till_thanksgiving,
  {CALENDAR_SQL_EXPRESSIONS['days_till_black_friday']} AS days_till_black_friday,
  {CALENDAR_SQL_EXPRESSIONS['days_till_christmas']} AS days_till_christmas,
  {CALENDAR_SQL_EXPRESSIONS['days_till_independence_day']} AS days_till_independence_day,
  {CALENDAR_SQL_EXPRESSIONS['days_till_summer']} AS days_till_summer,
  {CALENDAR_SQL_EXPRESSIONS['days_till_winter']} AS days_till_winter
FROM spine"""

UPSERT_DAILY_SALES_SQL = DAILY_SALES_SQL

"""Price and lag features per store, SKU and selling day, kept up to date after late till lines.

A late line changes the units or price of one day. From there it reaches the
rolling prices of the following rows and the lags of some later dates, and no
other row. So a load recomputes only those: the touched days from the lines of
their months, then the features from the first touched day of each series on,
with the few rows before it that they look back to. Rows that come out of it are
merged into the months that they belong to.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.config import work_dir
from tillcast.functions.aggregates import exact_avg, exact_sum
from tillcast.functions.calendar import utc_date
from tillcast.operators.features import ROLLING_WINDOWS, day_number, rolling_means
from tillcast.operators.lines import is_sale_line, normalize_lines
from tillcast.operators.rollup import DAY_KEYS
from tillcast.operators.upsert import TillLineTable, _MonthlyTable

LAGS = (1, 2, 3, 4, 5, 6, 7, 14, 28)  # days
VALUES = ["units", "base_price", *[f"base_price_rolling_{k}" for k in ROLLING_WINDOWS], *[f"units_lag_{k}" for k in LAGS]]
TOLERANCE = 1e-9  # a smaller move of a value is rounding
SERIES = ["site_id", "sku"]
LOOK_BACK = max(ROLLING_WINDOWS) - 1  # rows


class _FeatureRows(_MonthlyTable):
    """Feature rows by month; a load has one row for each of its keys, which replaces the one before."""

    date_col = table_date = "sale_date"
    row_schema = table_schema = T.StructType([
        T.StructField("site_id", T.StringType()), T.StructField("sku", T.StringType()), T.StructField("sale_date", T.DateType()),
        *[T.StructField(v, T.DoubleType()) for v in VALUES], T.StructField("change", T.StringType()), T.StructField("refresh", T.LongType())])

    def _stage(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.row_schema.fieldNames())

    def _merge(self, load: DataFrame, before: DataFrame | None = None) -> DataFrame:
        return load if before is None else before.join(load.select(*DAY_KEYS), DAY_KEYS, "left_anti").unionByName(load)


def _day(column: str, lag: int) -> F.Column:
    """The value of the same series ``lag`` days earlier."""
    return F.first(column).over(Window.partitionBy(*SERIES).orderBy(day_number("sale_date")).rangeBetween(-lag, -lag))


def _day_values(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*DAY_KEYS).agg(exact_sum("quantity").alias("units"), exact_avg("unit_price").alias("base_price"))


def _featured(rows: DataFrame) -> DataFrame:
    """Rolling prices and lags for each row."""
    return rolling_means(rows, SERIES, "sale_date", "base_price").withColumns({f"units_lag_{k}": _day("units", k) for k in LAGS})


def _reached(rows: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose features a touched day can change, with all features."""
    near = F.max("touched").over(Window.partitionBy(*SERIES).orderBy("sale_date").rowsBetween(-LOOK_BACK, 0))
    reached = F.greatest(near, *[F.coalesce(_day("touched", k), F.lit(False)) for k in LAGS])
    return _featured(rows).withColumn("reached", reached).where("reached").drop("reached", "touched")


class DailyFeatureTable:
    """The feature table under ``root``, fed by loads of till lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.lines = TillLineTable(spark, f"{root}/lines")
        self.features = _FeatureRows(spark, f"{root}/features")

    def apply(self, load_id: str, pos_lines: DataFrame) -> DataFrame:
        """Merge a load of till lines; returns the whole table with its ``change``.

        ``change`` is ``new`` for rows that the load added, ``changed`` where it
        moved a value and ``same`` for all others.
        """
        self.lines.apply(load_id, pos_lines)
        refresh = time.time_ns()
        if self.features.months():
            rows = self._changes(pos_lines)
        else:
            lines = self.lines.lines().withColumn("sale_date", utc_date("sold_at")).where(is_sale_line())
            rows = _featured(_day_values(lines.dropna(subset=DAY_KEYS))).withColumn("change", F.lit("new"))
        self.features.apply(load_id, rows.withColumn("refresh", F.lit(refresh)))
        current = F.when(F.col("refresh") == refresh, F.col("change")).otherwise(F.lit("same"))
        return self.features.read().select(*DAY_KEYS, *VALUES, current.alias("change"))

    def _changes(self, pos_lines: DataFrame) -> DataFrame:
        """The feature rows that a load of till lines reaches, with their ``change``."""
        days = normalize_lines(pos_lines).where(is_sale_line()).select("site_id", "sku", utc_date("sold_at").alias("sale_date"))
        # Read several times below; a load can be costly to make again.
        work_dir(pos_lines.sparkSession)
        touched = days.distinct().checkpoint()
        months = [r.month for r in touched.select(F.trunc("sale_date", "month").cast("string").alias("month")).distinct().collect()]
        lines = self.lines.lines(months).withColumn("sale_date", utc_date("sold_at")).where(is_sale_line())
        fresh = _day_values(lines.join(touched, DAY_KEYS, "left_semi"))

        stored = self.features.read()
        first = touched.groupBy(*SERIES).agg(F.min("sale_date").alias("first"))
        series = stored.select(*DAY_KEYS, "units", "base_price").join(first, SERIES)
        # What the features of the first touched day look back to: some days and some rows.
        back = F.row_number().over(Window.partitionBy(*SERIES, F.col("sale_date") < F.col("first")).orderBy(F.desc("sale_date")))
        needed = series.withColumn("back", back).where(
            (F.col("sale_date") >= F.date_sub("first", max(LAGS))) | (F.col("back") <= LOOK_BACK))
        kept = needed.join(touched, DAY_KEYS, "left_anti").select(*DAY_KEYS, "units", "base_price", F.lit(False).alias("touched"))
        now = _reached(kept.unionByName(fresh.withColumn("touched", F.lit(True))))

        start = touched.agg(F.min("sale_date")).first()[0]
        before = stored.where(F.col("sale_date") >= F.lit(start)).select(*DAY_KEYS, F.struct(*VALUES).alias("old"))
        moved = [F.coalesce(F.abs(F.col(v) - F.col(f"old.{v}")) > TOLERANCE, F.col(v).isNull() != F.col(f"old.{v}").isNull()) for v in VALUES]
        change = F.when(F.col("old").isNull(), "new").when(F.greatest(*moved), "changed").otherwise("same")
        return now.join(before, DAY_KEYS, "left").withColumn("change", change)

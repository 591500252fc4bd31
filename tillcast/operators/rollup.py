"""Rolling cleaned till lines up to store, SKU and period.

All roll-ups are ``groupBy`` aggregations, so Spark combines map-side before
the shuffle; a SKU that carries a large share of all lines is spread over its
stores and days and never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import exact_avg, exact_sum, from_micros, micro_sum
from tillcast.functions.calendar import week_end

DAY_KEYS = ["site_id", "sku", "sale_date"]
PROMOTION_THRESHOLD = 0.08


def daily_sales(lines: DataFrame) -> DataFrame:
    """Net units and line count per store, SKU and sale date."""
    return lines.groupBy(*DAY_KEYS).agg(
        exact_sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def weekly_sales(lines: DataFrame) -> DataFrame:
    """Net units, lines and selling days per store, SKU and Sunday-labelled week.

    Lines are first combined per day (in exact millionths), then per week.
    """
    daily = lines.groupBy(*DAY_KEYS).agg(
        micro_sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_lines")
    )
    return (
        daily.withColumn("week_end", week_end("sale_date"))
        .groupBy("site_id", "sku", "week_end")
        .agg(
            from_micros(F.sum("_units")).alias("units"),
            F.sum("_lines").alias("lines"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
    )


def day_prices(lines: DataFrame) -> DataFrame:
    """Plain mean shelf price of the day's lines, null when no line has a price."""
    return lines.groupBy(*DAY_KEYS).agg(exact_avg("unit_price").alias("day_price"))


def base_price(lines: DataFrame) -> DataFrame:
    """Base price per store, SKU and selling day, carried forward over unpriced days."""
    w = (
        Window.partitionBy("site_id", "sku")
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried_price = F.last("day_price", ignorenulls=True).over(w)
    return (
        day_prices(lines)
        .withColumn("base_price", carried_price)
        .withColumn(
            "carried",
            (F.col("day_price").isNull() & F.col("base_price").isNotNull()).cast("int"),
        )
        .select(*DAY_KEYS, "base_price", "carried")
    )


def is_promotion(lines: DataFrame, threshold: float = PROMOTION_THRESHOLD) -> DataFrame:
    """1 when some line of the day has a discount at or above ``threshold``."""
    promo = F.when(F.col("discount") >= F.lit(threshold), 1).otherwise(0)
    return (
        lines.groupBy(*DAY_KEYS)
        .agg(F.sum(promo).cast("long").alias("promo_lines"))
        .withColumn("is_promotion", (F.col("promo_lines") > 0).cast("int"))
        .select(*DAY_KEYS, "is_promotion", "promo_lines")
    )


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct dates that hold any holiday-calendar row, whatever its name."""
    return holidays.where(F.col("holiday_date").isNotNull()).select(
        F.col("holiday_date").alias("date")
    ).distinct()


def holiday_flags(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mark each date (grain D) and each week holding such a date (grain W).

    ``dates`` has a ``date`` column. The holiday side is bounded by the
    calendar's span, so Spark broadcasts it under its size threshold.
    """
    hol = holiday_dates(holidays)
    daily = (
        dates.join(hol.withColumn("hit", F.lit(1)), "date", "left")
        .select(
            F.lit("D").alias("grain"),
            F.col("date").alias("period"),
            F.coalesce("hit", F.lit(0)).cast("int").alias("is_holiday"),
        )
    )
    holiday_weeks = hol.select(week_end("date").alias("period")).distinct().withColumn("hit", F.lit(1))
    weekly = (
        dates.select(week_end("date").alias("period"))
        .distinct()
        .join(holiday_weeks, "period", "left")
        .select(
            F.lit("W").alias("grain"),
            "period",
            F.coalesce("hit", F.lit(0)).cast("int").alias("is_holiday"),
        )
    )
    return daily.unionByName(weekly)


def late_arrivals(clean: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per store: lines, lines later than ``late_hours``, worst delay, re-deliveries."""
    delay_hours = (F.unix_micros("first_ingested_at") - F.unix_micros("sold_at")) / F.lit(3.6e9)
    return (
        clean.withColumn("delay_hours", delay_hours)
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(F.col("delay_hours") > late_hours, 1).otherwise(0)).cast("long").alias("late_lines"),
            F.max("delay_hours").alias("max_delay_hours"),
            F.sum(F.when(F.col("deliveries") > 1, 1).otherwise(0)).cast("long").alias("redelivered"),
        )
    )


def sku_totals(lines: DataFrame) -> DataFrame:
    """Units, lines and first and last sale time per normalised SKU."""
    return lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("quantity").alias("units"),
        F.min("sold_at").alias("first_sold"),
        F.max("sold_at").alias("last_sold"),
    )


def top_skus(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with most net units, ties to the smaller code, with their share."""
    totals = lines.groupBy("sku").agg(micro_sum("quantity").alias("_micros")).withColumn(
        "units", from_micros("_micros")
    )
    # The grand total comes from the per-SKU totals (one row per SKU), not from
    # a second pass over the lines; integer millionths keep it exact.
    all_units = from_micros(totals.agg(F.sum("_micros")).scalar())
    order = [F.desc("units"), F.asc("sku")]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sku",
        "units",
        (F.col("units") / all_units).alias("share"),
    )

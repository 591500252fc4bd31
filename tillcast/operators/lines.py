"""Cleaning the till feed: one row per till line with normalised codes.

The feed repeats some lines, either as identical copies or as re-deliveries
with a later ``ingested_at``. A line keeps the values of its earliest
delivery. De-duplication is one ``groupBy(line_id)`` whose ``min_by``
keeps the earliest delivery. Being an aggregate, it combines copies inside
each map task before the shuffle, so even a line delivered millions of times
(a feed replaying itself) reaches the shuffle as one row per task instead of
landing whole in one reducer. A window ranking deliveries would be about a
quarter faster on clean feeds but has no such map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.aggregates import micros
from tillcast.functions.calendar import utc_date
from tillcast.functions.text import normalize_code

LINE_VALUES = ["site_id", "sku", "sold_at", "quantity", "unit_price", "discount"]


def normalize_lines(pos_lines: DataFrame) -> DataFrame:
    """Every feed row with normalised ``site_id`` and ``sku`` (null SKUs stay null)."""
    return pos_lines.withColumn("site_id", normalize_code("site_id")).withColumn(
        "sku", normalize_code("sku")
    )


def clean_lines(pos_lines: DataFrame, *parted_by: str) -> DataFrame:
    """One row per ``line_id`` with the values of its earliest delivery.

    Columns: line_id, site_id, sku, sold_at, sale_date, quantity, unit_price,
    discount, first_ingested_at, deliveries. Nothing is dropped here. Columns
    that the rows are already partitioned by, and which are equal in all
    deliveries of a line, can be named to save a shuffle.
    """
    rows = normalize_lines(pos_lines)
    first = rows.groupBy(*parted_by, "line_id").agg(
        F.min_by(F.struct(*LINE_VALUES), F.col("ingested_at")).alias("v"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return first.select(
        "line_id",
        F.col("v.site_id").alias("site_id"),
        F.col("v.sku").alias("sku"),
        F.col("v.sold_at").alias("sold_at"),
        utc_date(F.col("v.sold_at")).alias("sale_date"),
        F.col("v.quantity").alias("quantity"),
        F.col("v.unit_price").alias("unit_price"),
        F.col("v.discount").alias("discount"),
        "first_ingested_at",
        "deliveries",
    )


def is_sale_line() -> F.Column:
    """A line counts towards sales when it has a SKU and a usable quantity: finite and below a billion."""
    return F.col("sku").isNotNull() & micros("quantity").isNotNull()


def sale_lines(pos_lines: DataFrame) -> DataFrame:
    """De-duplicated lines that carry a SKU and a quantity: the input of every roll-up."""
    return clean_lines(pos_lines).where(is_sale_line())


def quarantined_lines(clean: DataFrame) -> DataFrame:
    """Cleaned lines that cannot be counted, with the reason."""
    reason = F.when(F.col("sku").isNull(), F.lit("missing_sku")).when(
        F.col("quantity").isNull(), F.lit("missing_quantity")
    ).when(~is_sale_line(), F.lit("unusable_quantity"))
    return clean.withColumn("reason", reason).where(F.col("reason").isNotNull())


def selling_dates(pos_lines: DataFrame) -> DataFrame:
    """Distinct UTC sale dates over every feed row, as column ``date``."""
    return pos_lines.select(utc_date("sold_at").alias("date")).distinct()

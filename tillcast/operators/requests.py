"""Checking forecast requests and finding the series they ask for.

A batch of requests is validated as a DataFrame: every request gets a status
instead of failing the batch. Lookups are equi-joins against the catalogue
and the distinct series keys; both are dimension-sized, so Spark broadcasts
them under its size threshold and falls back to a shuffle join above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.config import GRAINS, SERIES_KEYS
from tillcast.functions.text import normalize_code

CODE = "product_item_sku_id_encoded"
KEYS = list(SERIES_KEYS)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; a resubmitted request repeats the whole row."""
    return requests.dropDuplicates(["request_id"])


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with normalised ``sku``, ``frequency`` and ``site_id`` (null stays null)."""
    return requests.select(
        "request_id",
        "requested_at",
        normalize_code("sku_id_str").alias("sku"),
        normalize_code("prediction_frequency").alias("frequency"),
        normalize_code("site_id").alias("site_id"),
    )


def catalog_lookup(catalog: DataFrame) -> DataFrame:
    """Normalised catalogue SKU to code."""
    return catalog.select(normalize_code("sku").alias("sku"), F.col(CODE)).where(
        F.col("sku").isNotNull()
    ).dropDuplicates(["sku"])


def with_codes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalogue code of each request's normalised SKU (null when unknown)."""
    return requests.join(catalog_lookup(catalog), "sku", "left")


def grain_settings(spark: SparkSession) -> DataFrame:
    """The fixed grain table: code, step length, horizon and serving feature table."""
    schema = T.StructType(
        [
            T.StructField("grain", T.StringType()),
            T.StructField("step_days", T.IntegerType()),
            T.StructField("horizon", T.IntegerType()),
            T.StructField("source", T.StringType()),
        ]
    )
    rows = [(g.code, g.step_days, g.horizon, g.source) for g in GRAINS.values()]
    return spark.createDataFrame(rows, schema)


def series_keys(clean_by_grain: dict[str, DataFrame]) -> DataFrame:
    """Distinct (grain, site_id, code) of the clean tables, with their row counts."""
    parts = [
        df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("series_rows")).withColumn("grain", F.lit(code))
        for code, df in clean_by_grain.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def validate(requests: DataFrame, catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """Status per request: missing_field, unknown_sku, invalid_frequency, no_data or ok.

    ``requests`` are normalised and distinct; ``keys`` comes from
    :func:`series_keys`. Adds ``product_item_sku_id_encoded``, ``series_rows``
    and ``status``.
    """
    coded = with_codes(requests, catalog)
    looked = coded.join(
        keys.withColumnRenamed("grain", "frequency"), ["site_id", CODE, "frequency"], "left"
    )
    status = (
        F.when(_blank("sku") | _blank("frequency") | _blank("site_id"), F.lit("missing_field"))
        .when(F.col(CODE).isNull(), F.lit("unknown_sku"))
        .when(~F.col("frequency").isin(*GRAINS), F.lit("invalid_frequency"))
        .when(F.col("series_rows").isNull(), F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )
    return looked.withColumn("status", status).withColumn(
        "series_rows", F.coalesce("series_rows", F.lit(0)).cast("long")
    )

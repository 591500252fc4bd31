"""Explicit schemas of the input tables and readers for them.

Every table lives as ``<data_dir>/<name>.parquet``. Reading with a declared
schema keeps types stable across exports and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The sales target and the 15 covariates of a feature document, in column order.
COVARIATES = [
    "base_price",
    "is_holiday",
    "day_of_week",
    "week_of_month",
    "month_of_year",
    "days_till_black_friday",
    "days_till_christmas",
    "days_till_summer",
    "days_till_winter",
    "is_promotion",
    "days_till_thanksgiving",
    "days_till_independence_day",
    "base_price_rolling_3",
    "base_price_rolling_7",
    "base_price_rolling_30",
]
FEATURE_VALUES = ["sales", *COVARIATES]
DOUBLE_COVARIATES = {"base_price", "base_price_rolling_3", "base_price_rolling_7", "base_price_rolling_30"}


def _covariate_fields() -> list[T.StructField]:
    return [
        T.StructField(c, T.DoubleType() if c in DOUBLE_COVARIATES else T.IntegerType())
        for c in COVARIATES
    ]


POS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FEATURE_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("product_item_sku_id_encoded", T.LongType()),
        T.StructField("creation_date", T.DateType()),
        T.StructField("sales", T.DoubleType()),
        *_covariate_fields(),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SKU_CATALOG = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("product_item_sku_id_encoded", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

HOLIDAY_CALENDAR = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("name", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sku_id_str", T.StringType()),
        T.StructField("prediction_frequency", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

FORECAST_ANSWERS = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

PRICE_PLANS = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("product_item_sku_id_encoded", T.LongType()),
        T.StructField("plan_date", T.DateType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("is_promotion", T.IntegerType()),
        T.StructField("revised_at", T.TimestampType()),
    ]
)

# The clean feature table: key, target and covariates, without document metadata.
FEATURE_TABLE = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("product_item_sku_id_encoded", T.LongType()),
        T.StructField("creation_date", T.DateType()),
        T.StructField("sales", T.DoubleType()),
        *_covariate_fields(),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "pos_lines": POS_LINES,
    "daily_feature_docs": FEATURE_DOCS,
    "weekly_feature_docs": FEATURE_DOCS,
    "sku_catalog": SKU_CATALOG,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "forecast_requests": FORECAST_REQUESTS,
    "forecast_answers": FORECAST_ANSWERS,
    "price_plans": PRICE_PLANS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

"""Exchanging a feature table as CSV files with a header line.

Dates are written as ``yyyy-MM-dd`` text, nulls as ``\\N`` and empty text as
empty quotes, so the files read back to the same values with the declared
schema, and also with inferred types once the columns are cast back to the
table schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "\\N"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files under ``path``, a folder that must not exist yet."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with an explicit schema."""
    return spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files inferring the types; cast to ``schema`` when given.

    Inference reads the files twice, so prefer :func:`read_csv` for large data.
    """
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

"""Reading exports of the daily and weekly feature-document collections.

A collection is exported either as Parquet or as JSON Lines, one document per
line. The document store's own export tool writes the type of a value beside
it (``{"$numberLong": "12"}``, ``{"$date": "2024-05-01T00:00:00Z"}``), while
other tools write plain values. Both forms are read, also mixed, whatever the
order of fields; an absent field becomes a null.

A line that is no whole JSON document, or that holds a value not of its
column's type, is unreadable. It is kept with its text and never fails a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.calendar import utc_date
from tillcast.sources.tables import FEATURE_DOCS

UNREADABLE = "unreadable"
BROKEN = "_broken"

# A typed value as JSON text: one or two wrappers whose only field starts with "$", around a text or number.
TYPED = r'^\{"\$\w+":(?:\{"\$\w+":)?"?([^"{}]*)"?\}+$'


def _value(text: Column, kind: T.DataType) -> Column:
    """The value of a column from its JSON text, typed or plain; null when it isn't of that type."""
    plain = F.when(text.startswith("{"), F.regexp_extract(text, TYPED, 1)).otherwise(text)
    if isinstance(kind, T.IntegralType):
        return F.regexp_replace(plain, r"\.0+$", "").try_cast(kind)
    if isinstance(kind, (T.DateType, T.TimestampType)):
        # Whole numbers are milliseconds since 1970; a date alone has no time zone to convert.
        time = F.when(plain.rlike(r"^-?\d+$"), F.timestamp_millis(plain.try_cast("long"))).otherwise(plain.try_cast("timestamp"))
        if isinstance(kind, T.TimestampType):
            return time
        return F.when(plain.rlike(r"^\d{4}-\d\d-\d\d$"), plain.try_cast("date")).otherwise(utc_date(time))
    return plain.try_cast(kind)


def parse_documents(lines: DataFrame, line: str = "value") -> DataFrame:
    """Documents from lines of JSON, in the declared schema, plus ``unreadable``: the text of a line that can't be read.

    Blank lines are no documents. An unreadable line has nulls in all other columns.
    """
    texts = T.StructType([*[T.StructField(f.name, T.StringType()) for f in FEATURE_DOCS], T.StructField(BROKEN, T.StringType())])
    document = F.from_json(line, texts, {"columnNameOfCorruptRecord": BROKEN})
    read = lines.where(F.trim(line) != "").select(F.col(line).alias("_line"), document.alias("_doc"))
    values = {f.name: _value(F.col(f"_doc.{f.name}"), f.dataType) for f in FEATURE_DOCS}
    wrong = [F.col(f"_doc.{name}").isNotNull() & F.col(name).isNull() for name in values]
    broken = F.col("_doc").isNull() | F.col(f"_doc.{BROKEN}").isNotNull() | F.greatest(*wrong)
    parsed = read.withColumns(values).withColumn(UNREADABLE, F.when(broken, F.col("_line")))
    return parsed.select(*[F.when(F.col(UNREADABLE).isNull(), F.col(name)).alias(name) for name in values], UNREADABLE)


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a feature-document export in the declared schema, without the unreadable lines of a JSON one."""
    if fmt == "parquet":
        return spark.read.schema(FEATURE_DOCS).parquet(path)
    if fmt == "json":
        return parse_documents(spark.read.text(path)).where(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
    raise ValueError(f"unsupported document export format: {fmt!r}")

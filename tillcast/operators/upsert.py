"""Keyed tables kept current from successive loads, without a table format.

A table is stored by calendar month, and every load writes a new version of the
months that it touches, under ``versions/<version>``:

* ``rows`` holds the merged rows of each touched month: what it held before and
  the load, one row for each identity (a till line, a document key);
* ``table`` holds the month as it is read, where that is more than some columns
  of ``rows``;
* ``received`` holds the load as it arrived, but for a table's first one, which is
  merged on the way in, and for loads that are kept elsewhere.

A commit record, written last, names the version that is current for every
month. A load therefore rebuilds only the months that it touches, a read opens
only current files however many loads there were, and a load that was killed
half-way leaves the table as it was. Because merging is by identity, a load
that is repeated changes nothing. Nothing is ever overwritten or removed, so a
reader of an older version is not disturbed. Loads of one table are applied one
after another, not at the same time.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.calendar import utc_date
from tillcast.operators import documents as docs_ops
from tillcast.operators import rollup
from tillcast.operators.lines import clean_lines, is_sale_line, normalize_lines
from tillcast.operators.models import _fs
from tillcast.sources.tables import FEATURE_DOCS, FEATURE_TABLE, FEATURE_VALUES, POS_LINES

MONTH = "month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows without a date
LOAD = "load"
ATTEMPT = "attempt"
LINES_PER_PART = 500_000  # till lines that one task merges, which it can sort in memory
LEAST_PARTS = 8


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err)


def new_attempt() -> str:
    """A folder name for one attempt at a load; later attempts sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class _MonthlyTable:
    """Versioned months with a commit record; subclasses say how rows are merged and read."""

    date_col: str
    row_schema: T.StructType
    table_schema: T.StructType
    part = "rows"  # what is read; "table" where _table makes other rows
    gathered = False  # whether _merge leaves each month's rows in few tasks

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stage(self, rows: DataFrame) -> DataFrame:
        """A load's rows in ``row_schema``."""
        raise NotImplementedError

    def _merge(self, load: DataFrame, before: DataFrame | None = None) -> DataFrame:
        """One row for each identity of a load and of the merged rows before it, in ``row_schema``."""
        raise NotImplementedError

    def _table(self, rows: DataFrame) -> DataFrame:
        """Merged rows as they are read, in ``table_schema``."""
        return rows.select(self.table_schema.fieldNames())

    def _date(self) -> F.Column:
        return F.col(self.date_col)

    def _folders(self, path: str) -> list[str]:
        fs, jpath = _fs(self.spark, path)
        return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()) if fs.exists(jpath) else []

    def months(self) -> dict[str, str]:
        """The current version of each month's folder; empty before any load."""
        for name in reversed(self._folders(f"{self.root}/commits")):
            fs, done = _fs(self.spark, f"{self.root}/commits/{name}/_SUCCESS")
            if fs.exists(done):
                return json.loads(self.spark.read.text(f"{self.root}/commits/{name}").first()["value"])[MONTH]
        return {}

    def _write(self, rows: DataFrame, path: str, date: F.Column, gathered: bool = False) -> None:
        rows = rows.withColumn(MONTH, F.trunc(date, "month"))
        # Whole months to a task, large ones split, so that few files are written. Stored rows lie like that already.
        (rows if gathered else rows.hint("rebalance", MONTH)).write.partitionBy(MONTH).parquet(path)

    def _read(self, part: str, months: dict[str, str], schema: T.StructType) -> DataFrame:
        paths = [f"{self.root}/versions/{version}/{part}/{month}" for month, version in sorted(months.items())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _commit(self, version: str, months: dict[str, str], load_id: str) -> None:
        record = json.dumps({LOAD: load_id, MONTH: months})
        self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(f"{self.root}/commits/{version}")

    def _store(self, version: str, rows: DataFrame, table: DataFrame | None = None) -> dict[str, str]:
        """Write merged rows and the table that they make; returns the months written.

        Where the table is given, both are read from stored months.
        """
        base = f"{self.root}/versions/{version}"
        stored = table is not None
        self._write(rows, f"{base}/rows", self._date(), stored or self.gathered)
        written = {month: version for month in self._folders(f"{base}/rows")}
        if self.part == "table":
            table = self._table(self._read("rows", written, self.row_schema)) if table is None else table
            self._write(table, f"{base}/table", F.col(self.table_date), stored)
        return written

    def apply(self, load_id: str, rows: DataFrame, kept: bool = False) -> None:
        """Merge one load into the months that it touches.

        Rows that are ``kept`` in files elsewhere, as those of a feed are, are read from there and not stored as received.
        """
        version, current = new_attempt(), self.months()
        load = self._stage(rows)
        if not current:
            self._commit(version, self._store(version, self._merge(load)), load_id)
            return
        if not kept:
            received = f"{self.root}/versions/{version}/received"
            load.write.parquet(received)
            load = self.spark.read.schema(self.row_schema).parquet(received)
        dates = load.select(F.trunc(self._date(), "month").cast("string").alias(MONTH)).distinct().collect()
        touched = {f"{MONTH}={r[MONTH] or NO_MONTH}" for r in dates}
        if touched:
            before = self._read("rows", {m: v for m, v in current.items() if m in touched}, self.row_schema)
            written = self._store(version, self._merge(load, before))
            current = {**{m: v for m, v in current.items() if m not in touched}, **written}
        self._commit(version, current, load_id)

    def compact(self) -> None:
        """Write all months into one new version with few files; the table stays equal."""
        version, current = new_attempt(), self.months()
        if current:
            self._store(version, self._read("rows", current, self.row_schema), self.read())
        self._commit(version, {m: version for m in current}, "compaction")

    def read(self) -> DataFrame:
        """The current table."""
        months = self.months()
        # A month whose rows all drop out of the table has no folder there.
        held = {v: set(self._folders(f"{self.root}/versions/{v}/{self.part}")) for v in set(months.values())}
        return self._read(self.part, {m: v for m, v in months.items() if m in held[v]}, self.table_schema)


def _both(load: DataFrame, before: DataFrame | None) -> DataFrame:
    return load if before is None else before.unionByName(load)


def _deliveries(rows: DataFrame) -> tuple[int, bool]:
    """How many rows there are, and whether a line has deliveries in several months.

    Only ids and months are shuffled for it, as numbers, which are grouped without sorting.
    """
    month = F.coalesce(F.unix_date(MONTH), F.lit(-1))  # no month begins on the day before 1970
    lines = rows.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"), F.min(month).alias("first"), F.max(month).alias("last"))
    count, moved = lines.agg(F.sum("n"), F.max(F.col("first") != F.col("last"))).first()
    return count or 0, bool(moved)


class TillLineTable(_MonthlyTable):
    """Till lines by month of sale, kept current from till loads.

    A line delivered in several loads is there once, with the values of its
    earliest delivery. It keeps its time of sale in every delivery.
    """

    row_schema = table_schema = POS_LINES
    gathered = True

    def _date(self) -> F.Column:
        return utc_date("sold_at")

    def _stage(self, rows: DataFrame) -> DataFrame:
        return normalize_lines(rows).select(POS_LINES.fieldNames())

    def lines(self, months: list[str] | None = None) -> DataFrame:
        """The merged till lines sold in these months, each given by its first day, or in all."""
        current = self.months()
        wanted = current if months is None else [f"{MONTH}={day}" for day in months]
        return self._read("rows", {m: current[m] for m in wanted if m in current}, POS_LINES)

    def _merge(self, load: DataFrame, before: DataFrame | None = None) -> DataFrame:
        rows = _both(load, before).withColumn(MONTH, F.trunc(self._date(), "month"))
        count, moved = _deliveries(rows)
        if moved:
            merged = clean_lines(rows).withColumn(MONTH, F.trunc("sale_date", "month")).hint("rebalance", MONTH)
        else:
            # Gathering months also brings the deliveries of a line together, so whole lines are shuffled once.
            parts = max(LEAST_PARTS, -(-count // LINES_PER_PART))
            merged = clean_lines(rows.repartitionByRange(parts, MONTH, "line_id"), MONTH)
        return merged.withColumnRenamed("first_ingested_at", "ingested_at").select(POS_LINES.fieldNames())


class DailySalesTable(TillLineTable):
    """Net units and line counts per store, SKU and sale date, kept current from till loads.

    Every line counts once; those without a SKU or a usable quantity are not counted.
    """

    part = "table"
    table_date = "sale_date"
    table_schema = T.StructType([
        T.StructField("site_id", T.StringType()), T.StructField("sku", T.StringType()), T.StructField("sale_date", T.DateType()),
        T.StructField("units", T.DoubleType()), T.StructField("lines", T.LongType())])

    def _table(self, rows: DataFrame) -> DataFrame:
        return rollup.daily_sales(rows.withColumn("sale_date", utc_date("sold_at")).where(is_sale_line()))


class FeatureDocumentTable(_MonthlyTable):
    """The clean daily feature table kept current from batches of exported documents.

    For each (site_id, code, creation_date) the document with the latest
    ``updated_at`` wins, ties to the larger ``_id``, whichever load carried it.
    Unkeyable documents are written to ``quarantine/load=<id>`` with a reason.
    """

    date_col = table_date = "creation_date"
    row_schema = FEATURE_DOCS
    table_schema = FEATURE_TABLE

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame, sunday_only: bool = False):
        super().__init__(spark, root)
        self.catalog = catalog
        self.sunday_only = sunday_only

    def apply(self, load_id: str, rows: DataFrame) -> None:
        flagged = docs_ops.with_reason(rows, self.catalog, self.sunday_only)
        flagged.where(F.col("reason").isNotNull()).write.parquet(
            f"{self.root}/quarantine/{LOAD}={load_id}/{ATTEMPT}={new_attempt()}"
        )
        super().apply(load_id, flagged.where(F.col("reason").isNull()).drop("reason"))

    def _stage(self, rows: DataFrame) -> DataFrame:
        return rows.select(FEATURE_DOCS.fieldNames())

    def _merge(self, load: DataFrame, before: DataFrame | None = None) -> DataFrame:
        rows = docs_ops.latest_per_key(_both(load, before), values=("_id", "updated_at", *FEATURE_VALUES))
        return rows.select(FEATURE_DOCS.fieldNames())

    def quarantine(self) -> DataFrame:
        """Quarantined documents of every load, from the load's latest attempt; empty before any load."""
        try:
            rows = self.spark.read.parquet(f"{self.root}/quarantine")
        except AnalysisException as err:
            if not _missing(err):
                raise
            none = self.spark.createDataFrame([], FEATURE_DOCS)
            flagged = docs_ops.with_reason(none, self.catalog, self.sunday_only)
            return flagged.withColumn(LOAD, F.lit(None).cast("string"))
        # One row per load: the latest attempt, joined back without moving a load's rows to one task.
        latest = rows.groupBy(LOAD).agg(F.max(ATTEMPT).alias(ATTEMPT))
        return rows.join(latest, [LOAD, ATTEMPT], "left_semi").drop(ATTEMPT)

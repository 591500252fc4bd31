"""Jobs over the exported feature documents: ingest, audit, split and profile series.

Each job takes a SparkSession and the folder holding ``daily_feature_docs``,
``weekly_feature_docs`` and ``sku_catalog`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DAILY, WEEKLY, Grain, run_dir
from tillcast.functions.aggregates import exact_avg
from tillcast.functions.calendar import CALENDAR_COLUMNS, week_end
from tillcast.operators import documents as docs_ops
from tillcast.operators import series as series_ops
from tillcast.plans.sales import calendar_sql
from tillcast.sources.documents import UNREADABLE, parse_documents, read_documents
from tillcast.sources.tables import FEATURE_TABLE, FEATURE_VALUES, read_table

CODE = docs_ops.CODE
KEYS = ["site_id", CODE]


def documents(spark: SparkSession, data_dir: str, grain: Grain, fmt: str = "parquet") -> DataFrame:
    """The raw document export of a grain, read with the declared document schema."""
    ext = "parquet" if fmt == "parquet" else "json"
    return read_documents(spark, f"{data_dir.rstrip('/')}/{grain.source}.{ext}", fmt)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sku_catalog")


ALL_VALUES = tuple(FEATURE_VALUES)
SALES = ("sales",)


def clean_table(spark: SparkSession, data_dir: str, grain: Grain, values=ALL_VALUES) -> DataFrame:
    """The clean feature table of a grain (weekly rows must fall on Sundays), with ``values``."""
    return docs_ops.clean_documents(
        documents(spark, data_dir, grain), catalog(spark, data_dir), sunday_only=grain.step_days == 7,
        values=values,
    )


def split_table(spark: SparkSession, data_dir: str, grain: Grain, values=ALL_VALUES) -> DataFrame:
    """Clean rows with n, position and part."""
    return series_ops.with_holdout(clean_table(spark, data_dir, grain, values))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the work folder, as fits and forecasts read it many times."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ingest(spark: SparkSession, data_dir: str, grain: Grain, out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, f"ingest_{grain.source}")
    docs = documents(spark, data_dir, grain)
    cat = catalog(spark, data_dir)
    sunday_only = grain.step_days == 7
    docs_ops.quarantined_documents(docs, cat, sunday_only).write.parquet(f"{out}/quarantine")
    clean = docs_ops.clean_documents(docs, cat, sunday_only)
    # Whole stores to a task, large ones split, so that few files are written.
    clean.hint("rebalance", "site_id").write.partitionBy("site_id").parquet(f"{out}/table")
    # A folder name cannot hold an empty store code; no other code reads back as null, as null ones are quarantined.
    table = spark.read.schema(FEATURE_TABLE).parquet(f"{out}/table").select(FEATURE_TABLE.fieldNames())
    return table.withColumn("site_id", F.coalesce("site_id", F.lit("")))


def ingest_daily_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean daily feature table partitioned by store, quarantining unkeyable documents."""
    return _ingest(spark, data_dir, DAILY, out_dir)


def ingest_weekly_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean weekly feature table; documents off the Sunday grid are quarantined."""
    return _ingest(spark, data_dir, WEEKLY, out_dir)


def load_exports(spark: SparkSession, files: dict[str, str], codes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The clean tables of both grains from JSON Lines exports, in one table with ``grain`` (D or W).

    ``files`` gives each grain's export file or folder and ``codes`` the SKU
    catalogue. The files are parsed once, into ``documents`` under ``out_dir``.
    Beside it, ``unreadable`` keeps the text of lines that are no document and
    ``quarantine`` the documents without a usable key, with the reason.
    """
    out = out_dir or run_dir(spark, "load_exports")
    tables = []
    for grain in (DAILY, WEEKLY):
        sunday_only, folder = grain.step_days == 7, f"grain={grain.code}"
        parse_documents(spark.read.text(files[grain.code])).write.parquet(f"{out}/documents/{folder}")
        parsed = spark.read.parquet(f"{out}/documents/{folder}")
        parsed.where(F.col(UNREADABLE).isNotNull()).select(UNREADABLE).write.parquet(f"{out}/unreadable/{folder}")
        docs = parsed.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
        docs_ops.quarantined_documents(docs, codes, sunday_only).write.parquet(f"{out}/quarantine/{folder}")
        clean = docs_ops.clean_documents(docs, codes, sunday_only)
        tables.append(clean.select(F.lit(grain.code).alias("grain"), *FEATURE_TABLE.fieldNames()))
    return tables[0].unionByName(tables[1])


def weekly_from_daily(clean_daily: DataFrame) -> DataFrame:
    """Sunday-dated weeks: summed sales, mean price, promotion and holiday flags, days."""
    return (
        clean_daily.withColumn("week_end", week_end("creation_date"))
        .groupBy(*KEYS, "week_end")
        .agg(
            F.sum("sales").alias("sales"),
            exact_avg("base_price").alias("base_price"),
            F.max("is_promotion").alias("is_promotion"),
            F.max("is_holiday").alias("is_holiday"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
    )


def weekly_from_daily_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly series derived from the clean daily documents."""
    values = ("sales", "base_price", "is_promotion", "is_holiday")
    return weekly_from_daily(clean_table(spark, data_dir, DAILY, values))


def reconcile_weekly_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean weekly row beside the total of the clean daily rows of its week."""
    weekly = clean_table(spark, data_dir, WEEKLY, SALES).select(
        *KEYS, F.col("creation_date").alias("week_end"), F.col("sales").alias("weekly_sales")
    )
    daily = (
        clean_table(spark, data_dir, DAILY, SALES)
        .withColumn("week_end", week_end("creation_date"))
        .groupBy(*KEYS, "week_end")
        .agg(F.count(F.lit(1)).alias("daily_rows"), F.sum("sales").alias("daily_sum"))
    )
    joined = weekly.join(daily, [*KEYS, "week_end"], "left")
    return joined.select(
        *KEYS,
        "week_end",
        "weekly_sales",
        F.coalesce("daily_rows", F.lit(0)).cast("long").alias("daily_rows"),
        "daily_sum",
        (F.col("weekly_sales") - F.col("daily_sum")).alias("diff"),
    )


def covariate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily rows whose stored calendar columns are null or disagree with their definition."""
    clean = clean_table(spark, data_dir, DAILY, tuple(CALENDAR_COLUMNS))
    checks = [
        F.when(
            F.col(name).isNull() | (F.col(name) != fn("creation_date")), F.lit(name)
        )
        for name, fn in CALENDAR_COLUMNS.items()
    ]
    bad = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return clean.select(*KEYS, "creation_date", bad.alias("bad")).where(F.size("bad") > 0)


def site_filter(spark: SparkSession, data_dir: str, site: str = "ST-00101") -> DataFrame:
    """One store's clean daily rows: the slice a single-site forecast works on."""
    clean = clean_table(spark, data_dir, DAILY, SALES)
    return clean.where(F.col("site_id") == F.lit(site)).select(*KEYS, "creation_date", "sales")


def group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean daily series as one date-ordered list of points."""
    return series_ops.group_points(clean_table(spark, data_dir, DAILY, SALES))


def grid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated dates, off-grid dates and gaps of every raw series, with a verdict."""
    cat = catalog(spark, data_dir)
    parts = []
    for grain in (DAILY, WEEKLY):
        keyable = docs_ops.keyable_documents(documents(spark, data_dir, grain), cat, sunday_only=False)
        parts.append(series_ops.grid_audit(keyable, grain.code, grain.step_days))
    return parts[0].unionByName(parts[1])


def _grid_fill(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    clean = clean_table(spark, data_dir, grain, ("sales", "base_price", "is_promotion"))
    return series_ops.fill_grid(
        clean,
        keys=KEYS,
        date_col="creation_date",
        step_days=grain.step_days,
        value_cols=["sales", "base_price", "is_promotion"],
        zero_cols=["sales", "is_promotion"],
        carry_cols=["base_price"],
        flag_col="filled",
    )


def grid_fill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean daily series made regular, missing days filled with zero sales."""
    return _grid_fill(spark, data_dir, DAILY)


def grid_fill_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean weekly series made regular over Sundays, missing weeks filled with zero sales."""
    return _grid_fill(spark, data_dir, WEEKLY)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row of both grains marked as training or held-out (the last tenth)."""
    parts = [
        split_table(spark, data_dir, g, ()).select(
            F.lit(g.code).alias("grain"), *KEYS, "creation_date", "position", "n", "part"
        )
        for g in (DAILY, WEEKLY)
    ]
    return parts[0].unionByName(parts[1])


def history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 training rows of every series at both grains; back 1 is the latest."""
    parts = [
        series_ops.history_tail(split_table(spark, data_dir, g, SALES)).select(
            F.lit(g.code).alias("grain"), *KEYS, "creation_date", "sales", "back"
        )
        for g in (DAILY, WEEKLY)
    ]
    return parts[0].unionByName(parts[1])


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, rows, missing days, null sales and total units of every clean daily series."""
    return series_ops.summary(clean_table(spark, data_dir, DAILY, SALES))


def readiness(split: DataFrame, grain: Grain) -> DataFrame:
    """Training rows, uncovered horizon dates and a status per series of one grain."""
    staged = series_ops.with_origin(split)
    horizon_end = F.date_add("origin", grain.horizon * grain.step_days)
    in_horizon = (F.col("creation_date") > F.col("origin")) & (F.col("creation_date") <= horizon_end)
    per_series = staged.groupBy(*KEYS).agg(
        F.first("train_rows").alias("train_rows"),
        F.sum(in_horizon.cast("int")).alias("_covered"),
    )
    missing = (F.lit(grain.horizon) - F.col("_covered")).cast("int")
    status = (
        F.when(F.col("train_rows") < grain.min_train_rows, F.lit("insufficient_history"))
        .when(F.col("missing_dates") > 0, F.lit("insufficient_covariates"))
        .otherwise(F.lit("ok"))
    )
    return (
        per_series.withColumn("missing_dates", missing)
        .withColumn("status", status)
        .select(F.lit(grain.code).alias("grain"), *KEYS, "train_rows", "missing_dates", "status")
    )


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every clean series has enough history and stored covariates for its horizon."""
    parts = [readiness(split_table(spark, data_dir, g, ()), g) for g in (DAILY, WEEKLY)]
    return parts[0].unionByName(parts[1])


def approx_daily_sales_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily units per clean series."""
    clean = clean_table(spark, data_dir, DAILY, SALES)
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return (
        clean.groupBy(*KEYS)
        .agg(F.count("sales").alias("m"), q.alias("_q"))
        .where(F.col("m") > 0)
        .select(*KEYS, "m", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names. Tests compare each job with the statement named after it.

_NORM_SITE = (
    "upper(trim(translate(site_id, '‐‑‒–—―−﹘﹣－', '----------'), "
    "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
)
_VALUES = (
    "sales, base_price, is_holiday, day_of_week, week_of_month, month_of_year, days_till_black_friday, "
    "days_till_christmas, days_till_summer, days_till_winter, is_promotion, days_till_thanksgiving, "
    "days_till_independence_day, base_price_rolling_3, base_price_rolling_7, base_price_rolling_30"
)


def _clean_cte(table: str, name: str, sunday_only: bool) -> str:
    sunday = " AND isodow(creation_date) = 7" if sunday_only else ""
    return f"""{name}_keyable AS (
  SELECT _id, {_NORM_SITE} AS site_id, product_item_sku_id_encoded, creation_date, {_VALUES}, updated_at
  FROM {table}
  WHERE {_NORM_SITE} IS NOT NULL AND creation_date IS NOT NULL
    AND product_item_sku_id_encoded IN (SELECT product_item_sku_id_encoded FROM sku_catalog){sunday}
), {name} AS (
  SELECT site_id, product_item_sku_id_encoded, creation_date, {_VALUES} FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, product_item_sku_id_encoded, creation_date
                                 ORDER BY updated_at DESC, _id DESC) AS _rn
    FROM {name}_keyable) WHERE _rn = 1
)"""


CLEAN_DAILY_CTE = _clean_cte("daily_feature_docs", "clean_d", False)
CLEAN_WEEKLY_CTE = _clean_cte("weekly_feature_docs", "clean_w", True)
_SPLIT_CTE = """split_{g} AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY site_id, product_item_sku_id_encoded ORDER BY creation_date) AS INTEGER) AS position,
         CAST(count(*) OVER (PARTITION BY site_id, product_item_sku_id_encoded) AS INTEGER) AS n
  FROM clean_{g}
), parts_{g} AS (
  SELECT *, CASE WHEN position > n - n // 10 THEN 'holdout' ELSE 'train' END AS part FROM split_{g}
)"""
BOTH_SPLIT_CTE = (
    "WITH " + CLEAN_DAILY_CTE + ",\n" + CLEAN_WEEKLY_CTE + ",\n"
    + _SPLIT_CTE.format(g="d") + ",\n" + _SPLIT_CTE.format(g="w")
)
DAILY_SPLIT_CTE = "WITH " + CLEAN_DAILY_CTE + ",\n" + _SPLIT_CTE.format(g="d")

INGEST_DAILY_DOCUMENTS_SQL = "WITH " + CLEAN_DAILY_CTE + "\nSELECT * FROM clean_d"
INGEST_WEEKLY_DOCUMENTS_SQL = "WITH " + CLEAN_WEEKLY_CTE + "\nSELECT * FROM clean_w"

WEEKLY_FROM_DAILY_DOCUMENTS_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, product_item_sku_id_encoded,
       CAST(creation_date + (7 - isodow(creation_date)) * INTERVAL 1 DAY AS DATE) AS week_end,
       sum(sales) AS sales, ((sum(CAST(round(base_price * 1000000.0) AS BIGINT)) / 1000000.0) / count(base_price)) AS base_price,
       max(is_promotion) AS is_promotion, max(is_holiday) AS is_holiday, CAST(count(*) AS INTEGER) AS days
FROM clean_d GROUP BY ALL"""

RECONCILE_WEEKLY_DOCS_SQL = "WITH " + CLEAN_DAILY_CTE + ",\n" + CLEAN_WEEKLY_CTE + """
SELECT w.site_id, w.product_item_sku_id_encoded, w.creation_date AS week_end, w.sales AS weekly_sales,
       CAST(count(d.creation_date) AS BIGINT) AS daily_rows,
       CASE WHEN count(d.creation_date) = 0 THEN NULL ELSE sum(d.sales) END AS daily_sum,
       w.sales - (CASE WHEN count(d.creation_date) = 0 THEN NULL ELSE sum(d.sales) END) AS diff
FROM clean_w w LEFT JOIN clean_d d
  ON d.site_id = w.site_id AND d.product_item_sku_id_encoded = w.product_item_sku_id_encoded
 AND d.creation_date BETWEEN w.creation_date - INTERVAL 6 DAY AND w.creation_date
GROUP BY w.site_id, w.product_item_sku_id_encoded, w.creation_date, w.sales"""


def _consistency_sql() -> str:
    checks = ", ".join(
        f"CASE WHEN {name} IS NULL OR {name} <> {expr} THEN '{name}' END"
        for name, expr in calendar_sql("creation_date").items()
    )
    return "WITH " + CLEAN_DAILY_CTE + f"""
, checked AS (
  SELECT site_id, product_item_sku_id_encoded, creation_date,
         list_filter([{checks}], lambda x: x IS NOT NULL) AS bad
  FROM clean_d
)
SELECT * FROM checked WHERE len(bad) > 0"""


COVARIATE_CONSISTENCY_SQL = _consistency_sql()

SITE_FILTER_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, product_item_sku_id_encoded, creation_date, sales FROM clean_d WHERE site_id = 'ST-00101'"""

GROUP_SERIES_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, product_item_sku_id_encoded,
       list({'creation_date': creation_date, 'sales': sales} ORDER BY creation_date) AS points
FROM clean_d GROUP BY ALL"""


def _audit_sql(table: str, grain: str, step: int) -> str:
    on_grid = "TRUE" if step == 1 else "isodow(creation_date) = 7"
    return f"""
SELECT '{grain}' AS grain, site_id, product_item_sku_id_encoded,
       CAST(sum(c) AS BIGINT) AS docs,
       CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS duplicate_dates,
       CAST(coalesce(sum(c) FILTER (WHERE NOT g), 0) AS BIGINT) AS off_grid,
       CAST(coalesce(date_diff('day', min(creation_date) FILTER (WHERE g), max(creation_date) FILTER (WHERE g)) // {step} + 1
            - count(*) FILTER (WHERE g), 0) AS BIGINT) AS gaps
FROM (
  SELECT site_id, product_item_sku_id_encoded, creation_date, count(*) AS c, {on_grid} AS g
  FROM (SELECT {_NORM_SITE} AS site_id, product_item_sku_id_encoded, creation_date FROM {table}) t
  WHERE site_id IS NOT NULL AND creation_date IS NOT NULL
    AND product_item_sku_id_encoded IN (SELECT product_item_sku_id_encoded FROM sku_catalog)
  GROUP BY ALL
) GROUP BY ALL"""


GRID_AUDIT_SQL = f"""
WITH a AS ({_audit_sql('daily_feature_docs', 'D', 1)}
UNION ALL {_audit_sql('weekly_feature_docs', 'W', 7)})
SELECT *, CASE WHEN duplicate_dates > 0 THEN 'duplicate_date' WHEN off_grid > 0 THEN 'off_grid'
               WHEN gaps > 0 THEN 'gap' ELSE 'ok' END AS status
FROM a"""


def _fill_sql(clean_cte: str, name: str, step: int) -> str:
    return "WITH " + clean_cte + f"""
, spans AS (SELECT site_id, product_item_sku_id_encoded, min(creation_date) f, max(creation_date) l FROM {name} GROUP BY ALL),
spine AS (
  SELECT site_id, product_item_sku_id_encoded,
         CAST(unnest(generate_series(f, l, INTERVAL {step} DAY)) AS DATE) AS creation_date FROM spans
), joined AS (
  SELECT s.site_id, s.product_item_sku_id_encoded, s.creation_date, c.sales, c.base_price, c.is_promotion,
         c.creation_date IS NULL AS is_filled
  FROM spine s LEFT JOIN {name} c USING (site_id, product_item_sku_id_encoded, creation_date)
)
SELECT site_id, product_item_sku_id_encoded, creation_date,
       CASE WHEN is_filled THEN 0.0 ELSE sales END AS sales,
       CASE WHEN is_filled THEN last_value(base_price IGNORE NULLS) OVER (
              PARTITION BY site_id, product_item_sku_id_encoded ORDER BY creation_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE base_price END AS base_price,
       CASE WHEN is_filled THEN 0 ELSE is_promotion END AS is_promotion,
       CAST(is_filled AS INTEGER) AS filled
FROM joined"""


GRID_FILL_DAILY_SQL = _fill_sql(CLEAN_DAILY_CTE, "clean_d", 1)
GRID_FILL_WEEKLY_SQL = _fill_sql(CLEAN_WEEKLY_CTE, "clean_w", 7)

HOLDOUT_SPLIT_SQL = BOTH_SPLIT_CTE + """
SELECT 'D' AS grain, site_id, product_item_sku_id_encoded, creation_date, position, n,
       CASE WHEN position > n - n // 10 THEN 'holdout' ELSE 'train' END AS part FROM split_d
UNION ALL
SELECT 'W', site_id, product_item_sku_id_encoded, creation_date, position, n,
       CASE WHEN position > n - n // 10 THEN 'holdout' ELSE 'train' END FROM split_w"""

HISTORY_TAIL_SQL = BOTH_SPLIT_CTE + """
, tails AS (
  SELECT 'D' AS grain, site_id, product_item_sku_id_encoded, creation_date, sales,
         CAST(n - n // 10 - position + 1 AS INTEGER) AS back FROM split_d WHERE position <= n - n // 10
  UNION ALL
  SELECT 'W', site_id, product_item_sku_id_encoded, creation_date, sales,
         CAST(n - n // 10 - position + 1 AS INTEGER) FROM split_w WHERE position <= n - n // 10
)
SELECT * FROM tails WHERE back <= 30"""

SERIES_SUMMARY_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, product_item_sku_id_encoded, min(creation_date) AS first_date, max(creation_date) AS last_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(date_diff('day', min(creation_date), max(creation_date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(count(*) FILTER (WHERE sales IS NULL) AS BIGINT) AS null_sales,
       coalesce(sum(sales), 0.0) AS total_sales
FROM clean_d GROUP BY ALL"""


def _readiness_sql(g: str, grain: str, step: int, horizon: int, min_rows: int) -> str:
    return f"""
SELECT '{grain}' AS grain, site_id, product_item_sku_id_encoded, train_rows,
       CAST({horizon} - covered AS INTEGER) AS missing_dates,
       CASE WHEN train_rows < {min_rows} THEN 'insufficient_history'
            WHEN {horizon} - covered > 0 THEN 'insufficient_covariates' ELSE 'ok' END AS status
FROM (
  SELECT site_id, product_item_sku_id_encoded, CAST(any_value(n - n // 10) AS BIGINT) AS train_rows,
         count(*) FILTER (WHERE creation_date > origin AND creation_date <= origin + INTERVAL {horizon * step} DAY) AS covered
  FROM (SELECT *, max(creation_date) FILTER (WHERE part = 'train')
                  OVER (PARTITION BY site_id, product_item_sku_id_encoded) AS origin FROM parts_{g})
  GROUP BY ALL
)"""


SCAN_CSV_ROUNDTRIP_SQL = INGEST_DAILY_DOCUMENTS_SQL

SERIES_READINESS_SQL = BOTH_SPLIT_CTE + "\n" + _readiness_sql("d", "D", 1, 30, 29) + "\nUNION ALL" + _readiness_sql(
    "w", "W", 7, 7, 5
)


def scan_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       verify: bool = True) -> DataFrame:
    """Write the clean daily table as headed CSV, read it back typed, and check both reads.

    Returns the read with the explicit schema. With ``verify`` this read and
    the inferred one (cast to the table schema) must hold exactly the rows of
    the clean table.
    """
    from tillcast.sources import csv as csv_io

    path = out_dir or run_dir(spark, "scan_csv_roundtrip")
    clean = clean_table(spark, data_dir, DAILY)
    csv_io.write_csv(clean, path)
    typed = csv_io.read_csv(spark, path, FEATURE_TABLE)
    if verify:
        inferred = csv_io.read_csv_inferred(spark, path, FEATURE_TABLE)
        for read in (typed, inferred):
            if not clean.exceptAll(read).isEmpty() or not read.exceptAll(clean).isEmpty():
                raise ValueError("the CSV files do not hold the rows of the clean table")
    return typed


DAILY_TARGET_LAGS = (1, 2, 3, 4, 5, 6, 7, 14, 28)


def lag_features(spark: SparkSession, data_dir: str, lags=DAILY_TARGET_LAGS) -> DataFrame:
    """Each clean daily row beside its own series' sales 1-7, 14 and 28 days earlier, by date."""
    from tillcast.operators.features import lags_by_date

    split = split_table(spark, data_dir, DAILY, SALES)
    out = lags_by_date(split, "sales", lags, 1)
    return out.select(*KEYS, "creation_date", "sales", "part", *[f"sales_lag_{k}" for k in lags])


LAG_FEATURES_SQL = DAILY_SPLIT_CTE + """
SELECT t.site_id, t.product_item_sku_id_encoded, t.creation_date, t.sales,
       CASE WHEN t.position > t.n - t.n // 10 THEN 'holdout' ELSE 'train' END AS part,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 1 DAY) AS sales_lag_1,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 2 DAY) AS sales_lag_2,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 3 DAY) AS sales_lag_3,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 4 DAY) AS sales_lag_4,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 5 DAY) AS sales_lag_5,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 6 DAY) AS sales_lag_6,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 7 DAY) AS sales_lag_7,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 14 DAY) AS sales_lag_14,
       (SELECT e.sales FROM clean_d e WHERE e.site_id = t.site_id AND e.product_item_sku_id_encoded = t.product_item_sku_id_encoded AND e.creation_date = t.creation_date - INTERVAL 28 DAY) AS sales_lag_28
FROM split_d t"""

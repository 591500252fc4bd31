"""Jobs that answer batches of forecast requests.

A request names an SKU, a grain (``D`` or ``W``) and a store. Every request
is checked and gets a status; rejected requests are written to a side table
so one bad request never fails a batch. Valid requests are answered per
series, not per request: each requested series is forecast once and the
answer is joined back to every request that asked for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DAILY, GRAINS, HISTORY_ROWS, WEEKLY, run_dir
from tillcast.operators import forecast as fc
from tillcast.operators import requests as req
from tillcast.operators import series as series_ops
from tillcast.plans.documents import CLEAN_DAILY_CTE, CLEAN_WEEKLY_CTE, KEYS, catalog, clean_table
from tillcast.plans.forecasting import models_for, nest_timeline, split_lists, write_json_lines
from tillcast.sources.tables import read_table

CODE = req.CODE


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, normalised requests."""
    return req.normalized_requests(req.distinct_requests(read_table(spark, data_dir, "forecast_requests")))


def _clean_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {g.code: clean_table(spark, data_dir, g, ()) for g in (DAILY, WEEKLY)}


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request with its code, series row count and status."""
    keys = req.series_keys(_clean_tables(spark, data_dir))
    return req.validate(requests_table(spark, data_dir), catalog(spark, data_dir), keys)


def validate_forecast_requests(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Status of every request; rejected requests are also written to a side table."""
    checked = checked_requests(spark, data_dir).select("request_id", "sku", "frequency", "site_id", "status")
    path = rejects_dir or run_dir(spark, "rejected_requests")
    checked.where(F.col("status") != "ok").write.parquet(path)
    return checked


def forecast_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microseconds from each request's submission to its first answer, null while there is none."""
    asked = read_table(spark, data_dir, "forecast_requests").groupBy("request_id").agg(F.min("requested_at").alias("requested_at"))
    first = read_table(spark, data_dir, "forecast_answers").groupBy("request_id").agg(F.min("written_at").alias("answered_at"))
    return asked.join(first, "request_id", "left").withColumn(
        "latency_us", F.unix_micros("answered_at") - F.unix_micros("requested_at"))


def sku_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue code of each request's SKU; null when unknown or missing."""
    coded = req.with_codes(requests_table(spark, data_dir), catalog(spark, data_dir))
    return coded.select("request_id", "sku", CODE)


def grain_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step length, horizon and serving table of each request with a D or W grain."""
    settings = req.grain_settings(spark)
    reqs = requests_table(spark, data_dir).withColumnRenamed("frequency", "grain")
    # The grain table has one row per supported grain: a bounded broadcast.
    return reqs.join(F.broadcast(settings), "grain").select("request_id", "grain", "step_days", "horizon", "source")


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series each well-formed request asks for, found by key; absent ones get no_data."""
    checked = checked_requests(spark, data_dir).where(F.col("status").isin("ok", "no_data"))
    return checked.select(
        "request_id", "site_id", CODE, F.col("frequency").alias("grain"), "series_rows", "status"
    )


def series_answers(spark: SparkSession, data_dir: str, valid: DataFrame, horizons: dict[str, int],
                   store_dir: str | None = None) -> DataFrame:
    """History and model forecast of every series named by ``valid`` requests.

    Columns: grain, site_id, code, date (yyyy-MM-dd), sales, flag (1 history,
    0 forecast). Only requested series are split, featurised and scored.
    """
    store = models_for(spark, data_dir, store_dir)
    parts = []
    for g in (DAILY, WEEKLY):
        wanted = valid.where(F.col("frequency") == g.code).select(*KEYS).distinct()
        clean = clean_table(spark, data_dir, g).join(wanted, KEYS, "left_semi")
        split = series_ops.with_holdout(clean)
        model, spec = store.load(g.code)
        horizon = horizons[g.code]
        state = fc.series_state(split, g, max(spec.target_lags), horizon, tail_rows=HISTORY_ROWS)
        scored = fc.recursive_forecast(model, state, g, spec, horizon)
        forecast = scored.select(
            *KEYS,
            F.date_format("forecast_date", "yyyy-MM-dd").alias("date"),
            F.col("units").cast("double").alias("sales"),
            F.lit(0).alias("flag"),
        )
        points = scored.where(F.col("step") == 1).select(*KEYS, F.explode("tail").alias("p"))
        history = points.select(
            *KEYS, F.date_format("p.creation_date", "yyyy-MM-dd").alias("date"), F.col("p.sales").alias("sales"),
            F.lit(1).alias("flag"),
        )
        parts.append(history.unionByName(forecast).withColumn("grain", F.lit(g.code)))
    return parts[0].unionByName(parts[1])


def stored_answers(spark: SparkSession, data_dir: str, store_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every series' answer in one row, written as a table: grain, store, SKU code and ``data`` (history, then forecast)."""
    keys = req.series_keys(_clean_tables(spark, data_dir)).withColumnRenamed("grain", "frequency")
    answers = series_answers(spark, data_dir, keys, {g.code: g.horizon for g in GRAINS.values()}, store_dir)
    path = out_dir or run_dir(spark, "stored_answers")
    nest_timeline(answers, ["grain", *KEYS]).write.parquet(path)
    return spark.read.parquet(path)


def _answered(spark: SparkSession, data_dir: str, horizons: dict[str, int], store_dir: str | None,
              rejects_dir: str | None, job: str) -> tuple[DataFrame, DataFrame]:
    # Written once: the rejects, both grains and the final join all read it.
    written = run_dir(spark, f"{job}_requests")
    checked_requests(spark, data_dir).write.parquet(written)
    checked = spark.read.parquet(written)
    path = rejects_dir or run_dir(spark, f"{job}_rejects")
    checked.where(F.col("status") != "ok").select(
        "request_id", "sku", "frequency", "site_id", "status"
    ).write.parquet(path)
    valid = checked.where(F.col("status") == "ok")
    answers = series_answers(spark, data_dir, valid, horizons, store_dir)
    return valid, answers


def forecast_timeline(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                      rejects_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every valid request answered with recent training history then the model forecast, flagged.

    The flat timeline is written as a table; :func:`nested_timeline` gives
    one nested document per request on demand.
    """
    horizons = {g.code: g.horizon for g in GRAINS.values()}
    valid, answers = _answered(spark, data_dir, horizons, store_dir, rejects_dir, "forecast_timeline")
    joined = valid.select("request_id", "site_id", CODE, "sku", F.col("frequency").alias("grain")).join(
        answers, ["grain", *KEYS]
    )
    timeline = joined.select(
        "request_id", "site_id", "sku", F.col("grain").alias("prediction_frequency"), "date", "sales",
        F.col("flag").cast("int").alias("flag"),
    )
    path = out_dir or run_dir(spark, "forecast_timeline")
    timeline.write.parquet(path)
    return spark.read.schema(timeline.schema).parquet(path)


def nested_timeline(timeline: DataFrame) -> DataFrame:
    """One document per request: ``data`` = [{date, sales, flag}], history first."""
    return nest_timeline(timeline, ["request_id"])


def forecast_lists_json(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        rejects_dir: str | None = None, out_dir: str | None = None,
                        weekly_horizon: int = 4) -> DataFrame:
    """Per valid request, the forecast list and the last-30 history list, one JSON document each."""
    horizons = {DAILY.code: DAILY.horizon, WEEKLY.code: weekly_horizon}
    valid, answers = _answered(spark, data_dir, horizons, store_dir, rejects_dir, "forecast_lists_json")
    lists = split_lists(answers, ["grain", *KEYS])
    out = valid.select("request_id", *KEYS, F.col("frequency").alias("grain")).join(lists, ["grain", *KEYS])
    docs = out.select("request_id", "pred_data", "last_30_data")
    path = out_dir or run_dir(spark, "forecast_lists_json")
    write_json_lines(docs, path)
    return spark.read.schema(docs.schema).json(path)


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names. Tests compare each job with the statement named after it.

_N = (
    "upper(trim(translate({c}, '‐‑‒–—―−﹘﹣－', '----------'), "
    "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"
)
_REQUESTS_CTE = f"""req AS (
  SELECT DISTINCT request_id, {_N.format(c='sku_id_str')} AS sku, {_N.format(c='prediction_frequency')} AS frequency,
         {_N.format(c='site_id')} AS site_id
  FROM forecast_requests
), cat AS (
  SELECT {_N.format(c='sku')} AS sku, min(product_item_sku_id_encoded) AS product_item_sku_id_encoded
  FROM sku_catalog WHERE sku IS NOT NULL GROUP BY 1
)"""
_CHECKED = "WITH " + CLEAN_DAILY_CTE + ",\n" + CLEAN_WEEKLY_CTE + ",\n" + _REQUESTS_CTE + """,
series AS (
  SELECT 'D' AS grain, site_id, product_item_sku_id_encoded, count(*) AS series_rows FROM clean_d GROUP BY ALL
  UNION ALL
  SELECT 'W', site_id, product_item_sku_id_encoded, count(*) FROM clean_w GROUP BY ALL
), checked AS (
  SELECT r.request_id, r.sku, r.frequency, r.site_id, c.product_item_sku_id_encoded, s.series_rows,
         CASE WHEN coalesce(r.sku, '') = '' OR coalesce(r.frequency, '') = '' OR coalesce(r.site_id, '') = '' THEN 'missing_field'
              WHEN c.product_item_sku_id_encoded IS NULL THEN 'unknown_sku'
              WHEN r.frequency NOT IN ('D', 'W') THEN 'invalid_frequency'
              WHEN s.series_rows IS NULL THEN 'no_data'
              ELSE 'ok' END AS status
  FROM req r LEFT JOIN cat c ON c.sku = r.sku
  LEFT JOIN series s ON s.grain = r.frequency AND s.site_id = r.site_id
                    AND s.product_item_sku_id_encoded = c.product_item_sku_id_encoded
)"""

FORECAST_REQUEST_LATENCY_SQL = """
SELECT request_id, min(requested_at) AS requested_at, min(written_at) AS answered_at,
       epoch_us(min(written_at)) - epoch_us(min(requested_at)) AS latency_us
FROM forecast_requests LEFT JOIN forecast_answers USING (request_id)
GROUP BY request_id"""

VALIDATE_FORECAST_REQUESTS_SQL = _CHECKED + "\nSELECT request_id, sku, frequency, site_id, status FROM checked"

STREAM_FORECAST_REQUESTS_SQL = _CHECKED + "\nSELECT request_id, status FROM checked"

SKU_LOOKUP_SQL = "WITH " + _REQUESTS_CTE + """
SELECT r.request_id, r.sku, c.product_item_sku_id_encoded FROM req r LEFT JOIN cat c ON c.sku = r.sku"""

GRAIN_DISPATCH_SQL = "WITH " + _REQUESTS_CTE + """
SELECT request_id, frequency AS grain,
       CAST(CASE frequency WHEN 'D' THEN 1 ELSE 7 END AS INTEGER) AS step_days,
       CAST(CASE frequency WHEN 'D' THEN 30 ELSE 7 END AS INTEGER) AS horizon,
       CASE frequency WHEN 'D' THEN 'daily_feature_docs' ELSE 'weekly_feature_docs' END AS source
FROM req WHERE frequency IN ('D', 'W')"""

SELECT_SERIES_SQL = _CHECKED + """
SELECT request_id, site_id, product_item_sku_id_encoded, frequency AS grain,
       CAST(coalesce(series_rows, 0) AS BIGINT) AS series_rows, status
FROM checked WHERE status IN ('ok', 'no_data')"""

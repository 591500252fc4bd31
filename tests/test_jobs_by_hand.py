"""Jobs without reference SQL, on small hand-made inputs and by their own rules."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from tillcast.config import DAILY, WEEKLY, TreeParams
from tillcast.operators import models
from tillcast.operators import requests as req
from tillcast.plans import documents, forecasting, requests, sales
from tillcast.sources.documents import read_documents
from tillcast.sources.tables import FEATURE_DOCS, FORECAST_REQUESTS, POS_LINES, SKU_CATALOG
from tillcast.streaming.requests import run_request_status_stream

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, sf0001):
    """Models fitted once on the smallest tables."""
    folder = str(tmp_path_factory.mktemp("models"))
    forecasting.train_models(spark, sf0001, folder)
    return folder


def test_training_report_and_reload_match_their_sql(spark, sf0001, store):
    assert_matches_sql(forecasting.train_forecast_models(spark, sf0001, store), forecasting.TRAIN_FORECAST_MODELS_SQL, sf0001)
    assert_matches_sql(forecasting.model_save_reload(spark, sf0001), forecasting.MODEL_SAVE_RELOAD_SQL, sf0001)


def test_scoring_cleans_the_documents_of_a_grain_once(spark, sf0001, tmp_path, monkeypatch):
    split, made = forecasting.split_table, []
    monkeypatch.setattr(forecasting, "split_table", lambda *args: made.append(args[2].code) or split(*args))
    assert forecasting.score_saved_models(spark, sf0001, str(tmp_path / "models")).count()
    assert made == ["D", "W"]


def test_fit_does_not_follow_the_number_of_cores():
    assert [models.fit_parts(n, TreeParams()) for n in (0, 10, 800_000, 800_001, 10**9)] == [8, 8, 8, 9, 10_000]
    assert "defaultParallelism" not in inspect.getsource(models.fit_model)


def _document(site, day, sales, code=0, number=0):
    values = [1] * 15
    covariates = [float(v) if f.dataType.typeName() == "double" else v for v, f in zip(values, FEATURE_DOCS.fields[5:20])]
    return (f"{number:024x}", site, code, day, sales, *covariates, dt.datetime(2024, 6, 1, tzinfo=UTC))


def _tables(spark, folder, docs, weekly=None):
    catalog = spark.createDataFrame([("AB-1", 0, None, None, None), ("AB-2", 1, None, None, None)], SKU_CATALOG)
    catalog.write.parquet(f"{folder}/sku_catalog.parquet")
    spark.createDataFrame(docs, FEATURE_DOCS).write.parquet(f"{folder}/daily_feature_docs.parquet")
    spark.createDataFrame(weekly or [], FEATURE_DOCS).write.parquet(f"{folder}/weekly_feature_docs.parquet")
    return str(folder)


def test_short_series_are_scored(spark, tmp_path, store):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    folder = _tables(spark, tmp_path, [_document("ST-1", d, float(i), number=i) for i, d in enumerate(days)])
    steps = forecasting.score_saved_models(spark, folder, store).where("grain = 'D'").orderBy("step").collect()
    assert [r.step for r in steps] == list(range(1, 31))
    assert steps[0].forecast_date == dt.date(2024, 1, 10)  # one of ten days is held out


def test_blank_store_codes_survive(spark, tmp_path):
    rows = [_document("   ", dt.date(2024, 1, 7), 3.0, number=1), _document("ST-1", dt.date(2024, 1, 7), 4.0, number=2),
            _document(None, dt.date(2024, 1, 7), 5.0, number=3)]
    folder = _tables(spark, tmp_path, rows, rows)
    for job in (documents.ingest_daily_documents, documents.ingest_weekly_documents, documents.scan_csv_roundtrip):
        assert sorted(r.site_id for r in job(spark, folder).collect()) == ["", "ST-1"]


def test_json_lines_documents(spark, tmp_path):
    docs = spark.createDataFrame([_document("ST-1", dt.date(2024, 1, 7), 3.0)], FEATURE_DOCS)
    docs.write.json(str(tmp_path / "docs"))
    assert read_documents(spark, str(tmp_path / "docs"), "json").collect() == docs.collect()


def test_late_and_repeated_requests_get_one_status(spark, tmp_path):
    day = dt.datetime(2025, 2, 1, tzinfo=UTC)
    catalog = spark.createDataFrame([("AB-1", 0, None, None, None)], SKU_CATALOG)
    keys = req.series_keys({"D": spark.createDataFrame([("ST-1", 0)], "site_id string, product_item_sku_id_encoded long")})

    def send(*rows):
        spark.createDataFrame([(i, "AB-1", "D", "ST-1", day - dt.timedelta(days=late)) for i, late in rows],
                              FORECAST_REQUESTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))

    def run():
        found = run_request_status_stream(spark, str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), catalog, keys)
        return sorted((r.request_id, r.status) for r in found.collect())

    send((1, 0), (2, 0))
    send((2, 0), (3, 15))  # a repeat, and a first request dated long before the others
    assert run() == [(i, "ok") for i in (1, 2, 3)]
    send((1, 0), (4, 40))
    assert run() == [(i, "ok") for i in (1, 2, 3, 4)]


def test_approximate_counts_and_quantiles(spark, sf001):
    found = {r.site_id: r for r in sales.approx_distinct_skus_per_site(spark, sf001).collect()}
    lines = sales._pos(spark, sf001).select(
        F.upper(F.trim(F.translate("site_id", "‐‑‒–—―−﹘﹣－", "-" * 10))).alias("site"),
        F.upper(F.trim(F.translate("sku", "‐‑‒–—―−﹘﹣－", "-" * 10))).alias("sku"), "line_id").where("sku is not null")
    for r in lines.groupBy("site").agg(F.count_distinct("sku").alias("skus"), F.count_distinct("line_id").alias("lines")).collect():
        assert found[r.site].lines == r.lines and abs(found[r.site].skus - r.skus) <= 0.05 * r.skus + 1


def _lines(spark, folder, more=()):
    at = [dt.datetime(2024, 7, day, 12, tzinfo=UTC) for day in (1, 1, 4, 8)]
    rows = [(1, "ST-1", "AB-1", at[0], 2.0, 4.0, 0.0, at[0]), (2, "st-1 ", "ab-1", at[1], 1.0, 6.0, 0.2, at[1]),
            (3, "ST-1", "AB-1", at[2], 5.0, 7.0, 0.0, at[2]), (4, "ST-1", "AB-1", at[3], -1.0, 7.0, 0.0, at[3]), *more]
    _tables(spark, folder, [])
    spark.createDataFrame(rows, POS_LINES).write.parquet(f"{folder}/pos_lines.parquet")
    spark.createDataFrame([(dt.date(2024, 7, 4), "Independence Day")], "holiday_date date, name string").write.parquet(
        f"{folder}/holiday_calendar.parquet")
    return str(folder)


def test_backtest_and_store_accuracy(spark, sf0001, store, monkeypatch):
    rows = forecasting.holdout_backtest(spark, sf0001, store).collect()
    naive = {(r.grain, r.site_id, r.product_item_sku_id_encoded) for r in forecasting.naive_baseline_error(spark, sf0001).collect()}
    assert rows and {(r.grain, r.site_id, r.product_item_sku_id_encoded) for r in rows} <= naive
    assert all(0 < r.scored <= (30 if r.grain == "D" else 7) and r.model_mae >= 0 for r in rows)
    series = spark.createDataFrame([("D", "S", 1, 10, 2.0, 4.0), ("D", "S", 2, 30, 6.0, None)],
                                   "grain string, site_id string, code long, scored long, model_mae double, naive_mae double")
    monkeypatch.setattr(forecasting, "holdout_backtest", lambda *a: series)
    pooled = forecasting.store_forecast_accuracy(spark, sf0001).first()
    assert (pooled.scored, pooled.model_mae, pooled.naive_mae) == (40, 5.0, 4.0)


@pytest.mark.parametrize("grain,job", [(DAILY, forecasting.forecast_daily), (WEEKLY, forecasting.forecast_weekly)])
def test_forecast_dates_and_counts(spark, sf0001, store, grain, job):
    split = documents.split_table(spark, sf0001, grain, ())
    ends = {(r.site_id, r.product_item_sku_id_encoded): r.last for r in split.where("part = 'train'").groupBy(
        "site_id", "product_item_sku_id_encoded").agg(F.max("creation_date").alias("last")).collect()}
    rows = job(spark, sf0001, store_dir=store).collect()
    assert rows and all(r.units is None or r.units >= 0 for r in rows)
    starts = {}
    for r in rows:
        starts.setdefault((r.site_id, r.product_item_sku_id_encoded), set()).add(r.forecast_date - dt.timedelta(days=r.step * grain.step_days))
    assert all(dates == {ends[key]} for key, dates in starts.items()) and len(rows) == grain.horizon * len(starts)


def test_requests_get_history_and_horizon(spark, sf0001, store):
    rows = requests.forecast_timeline(spark, sf0001, store).groupBy("request_id", "prediction_frequency").agg(
        F.sum("flag").alias("past"), F.count_if(F.col("flag") == 0).alias("ahead"),
        F.max(F.when(F.col("flag") == 1, F.col("date"))).alias("last"), F.min(F.when(F.col("flag") == 0, F.col("date"))).alias("first")).collect()
    assert rows
    for r in rows:
        grain = DAILY if r.prediction_frequency == "D" else WEEKLY
        assert 0 < r.past <= 30 and r.ahead == grain.horizon
        assert dt.date.fromisoformat(r.first) - dt.date.fromisoformat(r.last) == dt.timedelta(days=grain.step_days)

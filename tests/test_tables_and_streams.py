"""Dense codes, keyed upserts, streams and request checks on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random
import string

import pytest
from pyspark.sql import functions as F
from tillcast.operators import requests as req
from tillcast.operators.lines import clean_lines, quarantined_lines, sale_lines
from tillcast.operators.rollup import daily_sales
from tillcast.operators.refresh import DailyFeatureTable
from tillcast.operators.upsert import DailySalesTable, FeatureDocumentTable
from tillcast.sources.tables import FEATURE_DOCS, FORECAST_REQUESTS, POS_LINES, SKU_CATALOG
from tillcast.streaming.answers import run_answer_stream
from tillcast.streaming.daily_sales import run_daily_sales_stream
from tillcast.streaming.requests import run_request_status_stream

UTC = dt.timezone.utc


def _line(line_id, site, sku, day, qty, ingested_day, price=2.0):
    sold = dt.datetime(2024, 1, day, 10, tzinfo=UTC)
    return (line_id, site, sku, sold, qty, price, 0.0, dt.datetime(2024, 1, ingested_day, 12, tzinfo=UTC))


def _feed(spark):
    # Made-up till lines: a re-delivered line, a case variant of a store, a null SKU and a late line.
    rows = [
        _line(1, "ST-1", "AA-1", 1, 2.0, 1),
        _line(2, "st-1 ", "AA-1", 1, 1.5, 1),
        _line(3, "ST-1", None, 1, 1.0, 1),
        _line(4, "ST-1", "AA-1", 2, -1.0, 2),
        _line(1, "ST-1", "AA-1", 1, 2.0, 5),
        _line(5, "ST-1", "AA-1", 1, 4.0, 20),
    ]
    return spark.createDataFrame(rows, POS_LINES)


def test_upsert_is_idempotent_and_equals_one_build(spark, tmp_path):
    feed = _feed(spark)
    early = feed.where(F.col("ingested_at") < F.lit(dt.datetime(2024, 1, 3, tzinfo=UTC)))
    late = feed.where(F.col("ingested_at") >= F.lit(dt.datetime(2024, 1, 3, tzinfo=UTC)))
    table = DailySalesTable(spark, str(tmp_path / "daily"))
    assert table.read().count() == 0
    table.apply("a", early)
    table.apply("b", late)
    once = table.read().collect()
    table.apply("b", late)
    again = table.read()
    want = daily_sales(sale_lines(feed))
    assert sorted(once) == sorted(again.collect())
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    row = again.where("sale_date = '2024-01-01'").first()
    assert (row["units"], row["lines"]) == (7.5, 3)


def test_a_load_rebuilds_only_its_months(spark, tmp_path):
    def lines(*rows):
        # Made-up till lines: (line, month, quantity, day of arrival).
        at = [(i, "ST-1", "AA-1", dt.datetime(2024, m, 3, tzinfo=UTC), q, 1.0, 0.0, dt.datetime(2024, 6, day, tzinfo=UTC)) for i, m, q, day in rows]
        return spark.createDataFrame(at, POS_LINES)

    table = DailySalesTable(spark, str(tmp_path / "daily"))
    table.apply("1", lines((1, 1, 2.0, 1), (2, 2, 3.0, 1), (3, 3, 4.0, 1)))
    first = table.months()
    table.apply("2", lines((4, 2, 5.0, 2), (2, 2, 9.0, 3)))  # one new line, one delivered again with another quantity
    second = table.months()
    assert [m for m in first if first[m] != second[m]] == ["month=2024-02-01"]
    units = {"2024-01-03": 2.0, "2024-02-03": 8.0, "2024-03-03": 4.0}
    assert {str(r.sale_date): r.units for r in table.read().collect()} == units
    # Reading opens the current version of each month and nothing that was received before it.
    files = table.read().inputFiles()
    assert all("/table/" in f and any(f"{v}/table/{m}" in f for m, v in second.items()) for f in files)

    table.compact()
    assert len(set(table.months().values())) == 1
    assert {str(r.sale_date): r.units for r in table.read().collect()} == units
    table.apply("3", lines((5, 1, -1.0, 4)))
    assert {str(r.sale_date): r.units for r in table.read().collect()} == {**units, "2024-01-03": 1.0}
    table.apply("4", lines())
    assert table.read().count() == 3


def test_a_compaction_does_not_gather_stored_months_again(spark, tmp_path, monkeypatch):
    table = DailySalesTable(spark, str(tmp_path / "daily"))
    table.apply("a", _feed(spark))
    before, hints = sorted(table.read().collect()), []
    frame = type(table.read())
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, *name: hints.append(name) or hint(df, *name))
    table.compact()
    assert sorted(table.read().collect()) == before and not hints


def test_merging_gathers_months_and_lines_at_once(spark, tmp_path, monkeypatch):
    table, hints = DailySalesTable(spark, str(tmp_path / "daily")), []
    frame = type(table.read())
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, *name: hints.append(name) or hint(df, *name))
    table.apply("a", _feed(spark))
    assert hints == [("rebalance", "month")]  # the daily table; its lines need no second shuffle
    assert sorted(table.read().collect()) == sorted(daily_sales(sale_lines(_feed(spark))).collect())


def test_a_line_whose_deliveries_name_two_months_counts_once(spark, tmp_path):
    # Made-up till lines: line 1 comes again a day later, sold in another month.
    rows = [(i, "ST-1", "AA-1", dt.datetime(2024, m, 3, tzinfo=UTC), q, 1.0, 0.0, dt.datetime(2024, 6, day, tzinfo=UTC))
            for i, m, q, day in ((1, 1, 2.0, 1), (1, 2, 7.0, 2), (2, 2, 3.0, 1))]
    table = DailySalesTable(spark, str(tmp_path / "daily"))
    table.apply("a", spark.createDataFrame(rows, POS_LINES))
    assert {str(r.sale_date): r.units for r in table.read().collect()} == {"2024-01-03": 2.0, "2024-02-03": 3.0}


def test_a_first_load_is_stored_once(spark, tmp_path):
    """Nothing is kept of it but the merged lines and the table, and a feature table has no daily sales beside its lines."""
    DailySalesTable(spark, str(tmp_path / "daily")).apply("a", _feed(spark))
    assert {p.name for p in (tmp_path / "daily/versions").glob("*/*")} == {"rows", "table"}
    table = DailyFeatureTable(spark, str(tmp_path / "features"))
    assert {r.change for r in table.apply("a", _feed(spark)).collect()} == {"new"}
    assert {p.name for p in (tmp_path / "features").glob("*/versions/*/*")} == {"rows"}


def test_a_load_without_commit_record_is_not_seen(spark, tmp_path, monkeypatch):
    table = DailySalesTable(spark, str(tmp_path / "daily"))
    feed = _feed(spark)
    table.apply("a", feed.where("line_id = 4"))

    def killed(*_):
        raise RuntimeError("killed")

    with monkeypatch.context() as m:
        m.setattr(DailySalesTable, "_commit", killed)
        with pytest.raises(RuntimeError, match="killed"):
            table.apply("b", feed)
    assert table.read().count() == 1
    table.apply("b", feed)
    assert sorted(table.read().collect()) == sorted(daily_sales(sale_lines(feed)).collect())


def test_unusable_quantities_are_quarantined(spark):
    feed = _feed(spark).withColumn("quantity", F.expr("CASE line_id WHEN 2 THEN double('NaN') WHEN 4 THEN double('-inf') WHEN 5 THEN 1e300 ELSE quantity END"))
    assert [(r.units, r.lines) for r in daily_sales(sale_lines(feed)).collect()] == [(2.0, 1)]
    reasons = {r.line_id: r.reason for r in quarantined_lines(clean_lines(feed)).collect()}
    assert reasons == {2: "unusable_quantity", 3: "missing_sku", 4: "unusable_quantity", 5: "unusable_quantity"}


def _doc(doc_id, site, code, day, sales, updated_day):
    covariates = [0.0 if f.dataType.typeName() == "double" else 0 for f in FEATURE_DOCS.fields[5:-1]]
    return (doc_id, site, code, dt.date(2024, 1, day), sales, *covariates,
            dt.datetime(2024, 1, updated_day, 9, tzinfo=UTC))


def test_feature_document_table_keeps_latest_and_one_quarantine_per_load(spark, tmp_path):
    # Made-up documents: a correction of one key, a store code in another case and one without a store.
    catalog = spark.createDataFrame([("AA-1", 0, "c", 1.0, None)], SKU_CATALOG)
    first = spark.createDataFrame(
        [_doc("a", "st-1", 0, 1, 3.0, 2), _doc("b", "ST-1", 0, 2, 4.0, 3), _doc("c", None, 0, 2, 9.0, 3)],
        FEATURE_DOCS,
    )
    second = spark.createDataFrame([_doc("d", "ST-1", 0, 1, 5.0, 10), _doc("e", " ", 0, 3, 1.0, 10)], FEATURE_DOCS)
    table = FeatureDocumentTable(spark, str(tmp_path / "docs"), catalog)
    assert table.read().count() == 0 and table.quarantine().count() == 0
    table.apply("1", first)
    table.apply("2", second)
    table.apply("2", second)
    got = {(r["site_id"], str(r["creation_date"])): r["sales"] for r in table.read().collect()}
    assert got == {("ST-1", "2024-01-01"): 5.0, ("ST-1", "2024-01-02"): 4.0, ("", "2024-01-03"): 1.0}
    quarantined = table.quarantine().collect()
    assert [(r["_id"], r["reason"]) for r in quarantined] == [("c", "missing_site")]


def test_daily_sales_stream_survives_a_restart(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    rows = _feed(spark).orderBy("ingested_at").collect()
    schema = POS_LINES
    for i, chunk in enumerate([rows[:3], rows[3:5]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(feed_dir)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = run_daily_sales_stream(spark, feed_dir, table, ckpt)
    assert first.count() == 2
    spark.createDataFrame(rows[5:], schema).coalesce(1).write.mode("append").parquet(feed_dir)
    final = run_daily_sales_stream(spark, feed_dir, table, ckpt)
    want = daily_sales(sale_lines(_feed(spark)))
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    # The feed keeps its files, so the table holds no copy of them.
    assert {p.name for p in (tmp_path / "table/versions").glob("*/*")} == {"rows", "table"}


def _requests(spark):
    t = dt.datetime(2025, 1, 2, 9, tzinfo=UTC)
    rows = [
        (1, "aa-1 ", "d", "st-1", t),
        (2, "ZZ-9", "D", "ST-1", t),
        (3, "AA-1", "M", "ST-1", t),
        (4, "AA-1", "W", "ST-1", t),
        (5, None, "D", "ST-1", t),
        (6, "AA-1", "daily", "ST-1", t),
        (7, "AA-1", " ", "ST-1", t),
        (1, "aa-1 ", "d", "st-1", t),
    ]
    return spark.createDataFrame(rows, FORECAST_REQUESTS)


def _catalog(spark):
    return spark.createDataFrame([("AA-1", 0, None, None, None), ("BB-2", 1, None, None, None)], SKU_CATALOG)


def _keys(spark):
    return spark.createDataFrame([("ST-1", 0, 10, "D")], "site_id string, product_item_sku_id_encoded long, "
                                                          "series_rows long, grain string")


EXPECTED = {1: "ok", 2: "unknown_sku", 3: "invalid_frequency", 4: "no_data", 5: "missing_field",
            6: "invalid_frequency", 7: "missing_field"}


def test_request_statuses(spark):
    checked = req.validate(req.normalized_requests(req.distinct_requests(_requests(spark))), _catalog(spark),
                           _keys(spark))
    assert {r["request_id"]: r["status"] for r in checked.collect()} == EXPECTED


def test_request_stream_counts_each_request_once(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    _requests(spark).coalesce(1).write.parquet(feed_dir)
    out = run_request_status_stream(spark, feed_dir, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                    _catalog(spark), _keys(spark))
    rows = out.collect()
    assert len(rows) == len(EXPECTED)
    assert {r["request_id"]: r["status"] for r in rows} == EXPECTED
    assert os.path.isdir(str(tmp_path / "out" / "_spark_metadata"))


def test_answer_stream_answers_each_request_once(spark, tmp_path):
    feed_dir, out, ckpt = (str(tmp_path / x) for x in ("feed", "out", "ckpt"))
    stored = spark.createDataFrame([("D", "ST-1", 0, [("2024-01-01", 3.0, 1), ("2024-01-02", None, 0)])],
                                   "grain string, site_id string, product_item_sku_id_encoded long, data array<struct<date: string, sales: double, flag: int>>")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    _requests(spark).where("request_id < 5").coalesce(1).write.parquet(feed_dir)
    assert run_answer_stream(spark, feed_dir, out, ckpt, _catalog(spark), stored).count() == 4
    _requests(spark).coalesce(1).write.mode("append").parquet(feed_dir)  # all again, with new ones
    rows = {r.request_id: r for r in run_answer_stream(spark, feed_dir, out, ckpt, _catalog(spark), stored).collect()}
    assert spark.read.parquet(out).count() == len(rows) == 7
    assert [k for k, r in rows.items() if r.answered] == [1]
    assert [tuple(p) for p in rows[1].data] == [("2024-01-01", 3.0, 1), ("2024-01-02", None, 0)]
    assert all(r.data is None for k, r in rows.items() if k != 1)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_refreshed_features_equal_a_full_rebuild(spark, tmp_path):
    # Made-up till lines of two products over 60 days, a few of them late, re-delivered or without a price.
    rng = random.Random(9)
    start = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
    rows = [(i, "ST-1", rng.choice(["AA-1", "BB-2"]), start + dt.timedelta(rng.randint(0, 59)), float(rng.randint(-1, 5)),
             rng.choice([None, 1.0, 2.5]), 0.0, dt.datetime(2024, 4, 1, tzinfo=UTC)) for i in range(90)]
    feed = spark.createDataFrame(rows, POS_LINES)
    late = feed.where("line_id IN (5, 50)")
    table = DailyFeatureTable(spark, str(tmp_path / "stepwise"))
    table.apply("1", feed.where("line_id NOT IN (5, 50)"))
    refreshed = table.apply("2", late.unionByName(feed.where("line_id = 7"))).persist()
    whole = DailyFeatureTable(spark, str(tmp_path / "whole")).apply("1", feed)
    assert sorted(map(str, refreshed.drop("change").collect())) == sorted(map(str, whole.drop("change").collect()))
    changes = {r.change for r in refreshed.collect()}
    assert "same" in changes and changes & {"new", "changed"}
    # A row before the first late sale of its product is never touched.
    first = late.groupBy("sku").agg(F.min(F.to_date("sold_at")).alias("first"))
    assert refreshed.join(first, "sku").where("sale_date < first AND change != 'same'").isEmpty()
    # The same load again moves nothing.
    assert table.apply("2", late).where("change != 'same'").isEmpty()

"""Document exports with typed and plain values, and lines that can't be read. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from tillcast.plans.documents import load_exports
from tillcast.sources.documents import UNREADABLE, parse_documents, read_documents
from tillcast.sources.tables import SKU_CATALOG

TYPED = ('{"sales":{"$numberDouble":"3.5"},"_id":{"$oid":"aa"},"site_id":" st-1","product_item_sku_id_encoded":{"$numberLong":"7"},'
         '"creation_date":{"$date":"2024-05-05T00:00:00Z"},"is_holiday":{"$numberInt":"1"},"updated_at":{"$date":"2024-05-06T07:08:09.123456Z"}}')
MILLIS = TYPED.replace('"2024-05-05T00:00:00Z"', '{"$numberLong":"1714867200000"}').replace('"aa"', '"ab"')
PLAIN = ('{"_id":"ac","site_id":"ST-1","product_item_sku_id_encoded":7,"creation_date":"2024-05-05","sales":3.5,"is_holiday":1.0,'
         '"updated_at":"2024-05-06T07:08:09.123456Z","more":{"a":[1]}}')
BROKEN = [TYPED[:-1], "nothing", "[1]", TYPED.replace("3.5", "many"), PLAIN.replace('"2024-05-05"', '"soon"'), "null"]


def test_typed_and_plain_values_read_alike(spark):
    rows = parse_documents(spark.createDataFrame([(x,) for x in (TYPED, MILLIS, PLAIN, "", "  ")], "value string")).collect()
    assert [r._id for r in rows] == ["aa", "ab", "ac"] and all(r[UNREADABLE] is None for r in rows)
    for r in rows:
        assert (r.product_item_sku_id_encoded, r.creation_date, r.sales, r.is_holiday, r.base_price) == (7, dt.date(2024, 5, 5), 3.5, 1, None)
        assert r.updated_at.astimezone(dt.timezone.utc).isoformat() == "2024-05-06T07:08:09.123456+00:00"


def test_unreadable_lines_are_kept_with_their_text(spark):
    rows = parse_documents(spark.createDataFrame([(x,) for x in (*BROKEN, TYPED)], "value string")).collect()
    assert [r[UNREADABLE] for r in rows] == [*BROKEN, None]
    assert all(r._id is None for r in rows[:-1])


def test_load_writes_both_quarantines(spark, tmp_path):
    monday = TYPED.replace("2024-05-05T", "2024-05-06T")
    for name, lines in {"daily": [TYPED, monday, BROKEN[0], PLAIN.replace(":7,", ":8,")], "weekly": [TYPED, monday]}.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    codes = spark.createDataFrame([("AA-1", 7, None, None, None)], SKU_CATALOG)
    out = str(tmp_path / "out")
    table = load_exports(spark, {"D": str(tmp_path / "daily"), "W": str(tmp_path / "weekly")}, codes, out)
    assert sorted((r.grain, r.site_id, str(r.creation_date)) for r in table.collect()) == [
        ("D", "ST-1", "2024-05-05"), ("D", "ST-1", "2024-05-06"), ("W", "ST-1", "2024-05-05")]
    assert [r[UNREADABLE] for r in spark.read.parquet(os.path.join(out, "unreadable")).collect()] == [BROKEN[0]]
    assert sorted((r.grain, r.reason) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()) == [("D", "unknown_code"), ("W", "off_grid")]
    assert read_documents(spark, str(tmp_path / "daily"), "json").count() == 3

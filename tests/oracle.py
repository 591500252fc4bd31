"""Comparing a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "pos_lines",
    "daily_feature_docs",
    "weekly_feature_docs",
    "sku_catalog",
    "holiday_calendar",
    "forecast_requests",
    "forecast_answers",
    "price_plans",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, row)) for row in cur.fetchall()]


def canon(v):
    """A comparable, hashable form: floats to 6 places, times in UTC, rows as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v.asDict(recursive=False).values())
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    rows = [tuple(canon(r[c]) for c in cols) for r in sdf.collect()]
    return cols, sorted(rows, key=repr)


def assert_matches_sql(sdf, sql: str, data_dir: str) -> None:
    cols, got = spark_rows(sdf)
    want_cols, want_dicts = duckdb_rows(sql, data_dir)
    assert want_cols == cols, (want_cols, cols)
    want = sorted((tuple(canon(d[c]) for c in cols) for d in want_dicts), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, (len(bad), bad[:3])

"""Every job with reference SQL returns exactly the rows of that SQL, on two table sets.

``sf0.01`` is a regular load; ``odd`` is a small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import assert_matches_sql
from tillcast.plans import documents, forecasting, requests, sales

SALES = [
    "day_of_week", "week_of_month", "month_of_year", "days_till_thanksgiving", "days_till_black_friday",
    "days_till_christmas", "days_till_independence_day", "days_till_season", "calendar_features",
    "base_price_rolling", "clean_pos_lines", "daily_sales", "weekly_sales", "base_price", "is_promotion",
    "is_holiday", "late_arrivals_report", "top_skus_by_units", "catalog_coverage", "sku_dictionary",
    "daily_panel_zero_fill",
]
DOCUMENTS = [
    "ingest_daily_documents", "ingest_weekly_documents", "weekly_from_daily_documents", "reconcile_weekly_docs",
    "covariate_consistency", "site_filter", "group_series", "grid_audit", "grid_fill_daily", "grid_fill_weekly",
    "holdout_split", "history_tail", "series_summary", "series_readiness", "lag_features", "scan_csv_roundtrip",
]
FORECASTING = [
    "forecast_spine", "align_future_covariates", "align_past_covariates", "naive_forecast_timeline",
    "timeline_json", "split_lists_json", "naive_baseline_error", "recursive_forecast_fixed_model",
]
REQUESTS = ["validate_forecast_requests", "sku_lookup", "grain_dispatch", "select_series", "forecast_request_latency"]

CASES = (
    [(sales, n) for n in SALES]
    + [(documents, n) for n in DOCUMENTS]
    + [(forecasting, n) for n in FORECASTING]
    + [(requests, n) for n in REQUESTS]
)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, data_root, tables, module, name):
    data_dir = f"{data_root}/{tables}"
    job = getattr(module, name)
    assert_matches_sql(job(spark, data_dir), getattr(module, f"{name.upper()}_SQL"), data_dir)

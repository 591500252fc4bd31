"""Series operators and forecast loops on small series built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillcast.config import DAILY, WEEKLY, FeatureSpec, TreeParams
from tillcast.operators import forecast as fc
from tillcast.operators import series as series_ops
from tillcast.operators.features import lags_by_date, rolling_means
from tillcast.operators.models import ModelStore, fit_model
from tillcast.sources.tables import COVARIATES, FEATURE_TABLE

START = dt.date(2023, 1, 1)  # a Sunday


def ramp(spark, rows: int, step_days: int, site="S1", code=7, sales=None):
    """One series with sales 0, 1, 2, ... (or ``sales``) and constant covariates."""
    values = sales if sales is not None else list(range(rows))
    data = []
    for i, v in enumerate(values):
        d = START + dt.timedelta(days=i * step_days)
        data.append((site, code, d, float(v) if v is not None else None,
                     *[1.0 if f.dataType.typeName() == "double" else 1 for f in FEATURE_TABLE.fields[4:]]))
    return spark.createDataFrame(data, FEATURE_TABLE)


def test_daily_ramp_split_tail_and_spine(spark):
    split = series_ops.with_holdout(ramp(spark, 300, 1))
    assert split.where("part = 'holdout'").count() == 30
    tail = series_ops.history_tail(split).orderBy("creation_date").collect()
    assert [r["sales"] for r in tail] == [float(x) for x in range(240, 270)]
    assert tail[0]["creation_date"] == dt.date(2023, 8, 29) and tail[-1]["creation_date"] == dt.date(2023, 9, 27)
    state = fc.series_state(split, DAILY, 1, 30)
    steps = fc.forecast_dates(state, DAILY, 30).orderBy("step").collect()
    assert steps[0]["forecast_date"] == dt.date(2023, 9, 28) and steps[-1]["forecast_date"] == dt.date(2023, 10, 27)


@pytest.mark.parametrize("horizon,last", [(7, dt.date(2024, 4, 28)), (4, dt.date(2024, 4, 7))])
def test_weekly_ramp_spine(spark, horizon, last):
    split = series_ops.with_holdout(ramp(spark, 70, 7))
    tail = series_ops.history_tail(split).orderBy("creation_date").collect()
    assert [r["sales"] for r in tail] == [float(x) for x in range(33, 63)]
    state = fc.series_state(split, WEEKLY, 1, horizon)
    steps = fc.forecast_dates(state, WEEKLY, horizon).orderBy("step").collect()
    assert steps[0]["forecast_date"] == dt.date(2024, 3, 17) and steps[-1]["forecast_date"] == last
    assert all(r["forecast_date"].weekday() == 6 for r in steps)


def test_short_series_has_no_holdout_and_tail_is_whole(spark):
    split = series_ops.with_holdout(ramp(spark, 9, 1))
    assert split.where("part = 'holdout'").count() == 0
    assert series_ops.history_tail(split).count() == 9


def test_rolling_means_and_date_lags(spark):
    df = spark.createDataFrame(
        [("S", 1, dt.date(2024, 1, d), float(p)) for d, p in [(1, 10), (2, 20), (3, 30), (5, 40)]],
        "site_id string, product_item_sku_id_encoded long, creation_date date, v double",
    )
    roll = rolling_means(df, ["site_id", "product_item_sku_id_encoded"], "creation_date", "v", windows=(3,))
    assert [r["v_rolling_3"] for r in roll.orderBy("creation_date").collect()] == [10, 15, 20, 30]
    lagged = lags_by_date(df, "v", [1, 2], 1).orderBy("creation_date").collect()
    # 5 January has no row on 4 January, so its lag 1 is null rather than the older 30.
    assert [r["v_lag_1"] for r in lagged] == [None, 10, 20, None]
    assert [r["v_lag_2"] for r in lagged] == [None, None, 10, 30]


def test_fill_grid_carries_price_and_zero_fills(spark):
    df = spark.createDataFrame(
        [("S", 1, dt.date(2024, 1, 1), 3.0, 2.5, 1), ("S", 1, dt.date(2024, 1, 4), None, None, 0)],
        "site_id string, product_item_sku_id_encoded long, creation_date date, sales double, base_price double, "
        "is_promotion int",
    )
    out = series_ops.fill_grid(df, ["site_id", "product_item_sku_id_encoded"], "creation_date", 1,
                               ["sales", "base_price", "is_promotion"], ["sales", "is_promotion"], ["base_price"])
    rows = [(r["creation_date"].day, r["sales"], r["base_price"], r["is_promotion"], r["filled"])
            for r in out.orderBy("creation_date").collect()]
    assert rows == [(1, 3.0, 2.5, 1, 0), (2, 0.0, 2.5, 0, 1), (3, 0.0, 2.5, 0, 1), (4, None, None, 0, 0)]


def _state(spark, history):
    split = series_ops.with_holdout(ramp(spark, len(history), 1, sales=history))
    split = split.withColumn("part", F.lit("train"))
    return fc.series_state(split, DAILY, 14, 3)


def test_fixed_rule_feeds_unrounded_predictions(spark):
    state = _state(spark, [1, 3])
    out = fc.fixed_linear_forecast(state, DAILY, 3, {1: 0.5, 2: 0.5}).orderBy("step").collect()
    assert [r["raw"] for r in out] == [2.0, 2.5, 2.25]
    assert [r["units"] for r in out] == [2, 2, 2]


class _LastPlusQuarter:
    """A stand-in model: the previous value plus 0.25, read from the first feature slot."""

    def transform(self, df):
        from pyspark.ml.functions import vector_to_array

        return df.withColumn("prediction", vector_to_array("features")[0] + 0.25)


def test_recursive_loop_rounds_only_at_the_end(spark):
    spec = FeatureSpec(target_lags=(1, 2))
    split = series_ops.with_holdout(ramp(spark, 1, 1, sales=[5])).withColumn("part", F.lit("train"))
    state = fc.series_state(split, DAILY, 2, 3)
    out = fc.recursive_forecast(_LastPlusQuarter(), state, DAILY, spec, 3).orderBy("step").collect()
    assert [r["raw"] for r in out] == [5.25, 5.5, 5.75]
    assert [r["units"] for r in out] == [5, 6, 6]


def _planted(spark, days=800, seed=3):
    """Daily sales 20 + 10 on weekends + 15 on promotion days, promotions at random."""
    rnd = random.Random(seed)
    rows = []
    for i in range(days):
        d = START + dt.timedelta(days=i)
        promo = 1 if rnd.random() < 0.2 else 0
        weekend = 1 if d.weekday() >= 5 else 0
        cov = {c: 1.0 for c in COVARIATES}
        cov.update(is_promotion=promo, day_of_week=d.weekday(), is_holiday=0, week_of_month=1, month_of_year=d.month)
        vals = [int(cov[c]) if f.dataType.typeName() == "integer" else float(cov[c])
                for c, f in zip(COVARIATES, FEATURE_TABLE.fields[4:])]
        rows.append(("S1", 1, d, float(20 + 10 * weekend + 15 * promo), *vals))
    return spark.createDataFrame(rows, FEATURE_TABLE)


def test_a_fit_moves_stored_rows_once_and_without_their_inputs(spark, tmp_path, monkeypatch):
    spec, seen = FeatureSpec(target_lags=(1, 2, 7)), []
    series_ops.with_holdout(_planted(spark)).write.parquet(f"{tmp_path}/split")
    split = spark.read.parquet(f"{tmp_path}/split")
    plain = fit_model(fc.training_rows(split, DAILY, spec), spec, TreeParams(max_iter=3))

    def fit(rows, *args, **more):
        seen.append(rows)
        return fit_model(rows, *args, **more)

    monkeypatch.setattr(fc, "fit_model", fit)
    model = fc.fit_split(split, DAILY, spec, TreeParams(max_iter=3), stored=True)
    assert model.stages[0].toDebugString.split("\n")[1:] == plain.stages[0].toDebugString.split("\n")[1:]
    assert "features" not in seen[0].columns and seen[0].rdd.getNumPartitions() == 8


def test_trees_beat_last_value_on_a_planted_signal(spark, tmp_path):
    spec = FeatureSpec(target_lags=(1, 2, 3, 4, 5, 6, 7, 14, 28))
    split = series_ops.with_holdout(_planted(spark))
    model = fit_model(fc.training_rows(split, DAILY, spec), spec, TreeParams(max_iter=20, max_depth=4))
    state = fc.series_state(split, DAILY, 28, 30)
    forecast = fc.recursive_forecast(model, state, DAILY, spec, 30)
    actual = split.where("part = 'holdout'").select("creation_date", F.col("sales").alias("actual"))
    scored = forecast.join(actual, forecast.forecast_date == actual.creation_date)
    row = scored.agg(
        F.avg(F.abs(F.col("units") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("last_sales") - F.col("actual"))).alias("naive"),
    ).first()
    assert scored.count() == 30
    assert row["model"] < row["naive"]

    store = ModelStore(spark, str(tmp_path / "models"))
    codes = spark.createDataFrame([("AB-1", 0), ("AB-2", 1)], "sku string, code long")
    store.save("D", model, spec, TreeParams(), codes)
    assert sorted(store.dictionary("D").collect()) == sorted(codes.collect())
    reloaded, spec2 = store.load("D")
    assert spec2 == spec
    again = fc.recursive_forecast(reloaded, state, DAILY, spec2, 30).select("step", F.col("raw").alias("b"))
    diff = forecast.select("step", F.col("raw").alias("a")).join(again, "step").where("a <> b").count()
    assert diff == 0

    # A later save adds a version and is the one loaded; a version folder
    # without a complete spec (as left by a stopped save) is passed over.
    shorter = FeatureSpec(target_lags=(1, 2))
    store.save("D", model, shorter, TreeParams(), codes)
    (tmp_path / "models" / "D" / ("9" * 20 + "-unfinished") / "model").mkdir(parents=True)
    assert len(store.versions("D")) == 2
    assert store.load("D")[1] == shorter

    # Changing held-out sales never changes the forecast.
    changed = split.withColumn("sales", F.when(F.col("part") == "holdout", F.lit(999.0)).otherwise(F.col("sales")))
    other = fc.recursive_forecast(model, fc.series_state(changed, DAILY, 28, 30), DAILY, spec, 30)
    assert other.select("step", "raw").exceptAll(forecast.select("step", "raw")).count() == 0

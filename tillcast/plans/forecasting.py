"""Forecasting jobs: spines, covariate alignment, baselines, model fit, storage and scoring.

Every job takes a SparkSession and the folder holding the feature-document
exports and ``sku_catalog``; model jobs also take the folder of the model
store (by default one under the session's shared work folder, keyed by the
input folder and the model settings).
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import (
    DAILY,
    FEATURES,
    HISTORY_ROWS,
    WEEKLY,
    FeatureSpec,
    Grain,
    TreeParams,
    run_dir,
    work_dir,
)
from tillcast.functions.text import normalize_code
from tillcast.functions.units import to_units
from tillcast.operators import forecast as fc
from tillcast.operators import series as series_ops
from tillcast.operators.models import ModelStore
from tillcast.plans.documents import (
    ALL_VALUES, BOTH_SPLIT_CTE, CODE, DAILY_SPLIT_CTE, KEYS, SALES, catalog, split_table, written)
from tillcast.sources.tables import COVARIATES

FIXED_RULE = {1: 0.5, 7: 0.25, 14: 0.25}  # raw(d) = 0.5 y(d-1) + 0.25 y(d-7) + 0.25 y(d-14)


def state_table(spark: SparkSession, data_dir: str, grain: Grain, horizon: int | None = None,
                history_steps: int = 1, covariates: bool = True) -> DataFrame:
    """Per-series forecast state of a grain (see :mod:`tillcast.operators.forecast`)."""
    values = ALL_VALUES if covariates else SALES
    cov = tuple(COVARIATES) if covariates else ()
    return fc.series_state(split_table(spark, data_dir, grain, values), grain, history_steps,
                           horizon or grain.horizon, cov)


def forecast_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast step of every series at both grains, from one step after the training end."""
    parts = []
    for g in (DAILY, WEEKLY):
        steps = fc.forecast_dates(state_table(spark, data_dir, g, covariates=False), g, g.horizon)
        parts.append(
            steps.select(
                F.lit(g.code).alias("grain"), *KEYS, F.col("step").cast("int").alias("step"), "forecast_date",
                (F.col("forecast_date") <= F.col("last_date")).alias("in_holdout"),
            )
        )
    return parts[0].unionByName(parts[1])


def _aligned(spark: SparkSession, data_dir: str, lag: int) -> DataFrame:
    g = DAILY
    steps = fc.forecast_dates(state_table(spark, data_dir, g), g, g.horizon)
    entry = F.try_element_at(F.col("covariates"), (F.col("step") - lag).cast("int"))
    cols = [*KEYS, F.col("step").cast("int").alias("step"), "forecast_date"]
    if lag:
        cols.append(F.date_sub("forecast_date", lag).alias("source_date"))
    cols.append(entry.isNotNull().cast("int").alias("found"))
    cols += [entry[c].alias(c) for c in COVARIATES]
    return steps.select(*cols)


def align_future_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored known-ahead covariates of each daily forecast date; found 0 when absent."""
    return _aligned(spark, data_dir, 0)


def align_past_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The covariates of the day before each daily forecast date; found 0 when absent."""
    return _aligned(spark, data_dir, 1)


def raw_to_units(df: DataFrame, raw: str = "raw") -> DataFrame:
    """Add ``units``: ``raw`` rounded half to even, floored at 0, null when not finite."""
    return df.withColumn("units", to_units(F.col(raw)))


# ---------------------------------------------------------------------------
# Repeat-last-value baseline, timelines and response shapes.


def _history_rows(split: DataFrame) -> DataFrame:
    tail = series_ops.history_tail(split, HISTORY_ROWS)
    return tail.select(
        *KEYS,
        F.date_format("creation_date", "yyyy-MM-dd").alias("date"),
        F.col("sales").cast("double").alias("sales"),
        F.lit(1).alias("flag"),
    )


def naive_timeline(split: DataFrame, grain: Grain, horizon: int | None = None) -> DataFrame:
    """History (flag 1) then the repeated last training value (flag 0) per series."""
    horizon = horizon or grain.horizon
    state = fc.series_state(split, grain, 1, horizon, covariates=())
    steps = fc.forecast_dates(fc.naive_values(state), grain, horizon)
    forecast = steps.select(
        *KEYS,
        F.date_format("forecast_date", "yyyy-MM-dd").alias("date"),
        F.col("units").cast("double").alias("sales"),
        F.lit(0).alias("flag"),
    )
    out = _history_rows(split).unionByName(forecast)
    return out.select(F.lit(grain.code).alias("grain"), *KEYS, "date", "sales", F.col("flag").cast("int"))


def naive_forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline timeline of every series at both grains: history then repeat-last-value."""
    parts = [naive_timeline(split_table(spark, data_dir, g, SALES), g) for g in (DAILY, WEEKLY)]
    return parts[0].unionByName(parts[1])


def nest_timeline(timeline: DataFrame, keys: list[str]) -> DataFrame:
    """One document per key: ``data`` = [{date, sales, flag}], history first, each part by date."""
    entry = F.struct(
        (F.lit(1) - F.col("flag")).alias("_part"), "date", F.col("sales").alias("sales"), "flag"
    )
    nested = timeline.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_data"))
    data = F.transform(
        "_data", lambda x: F.struct(x["date"].alias("date"), x["sales"].alias("sales"), x["flag"].alias("flag"))
    )
    return nested.select(*keys, data.alias("data"))


def split_lists(timeline: DataFrame, keys: list[str]) -> DataFrame:
    """Two lists per key: ``pred_data`` (forecast) and ``last_30_data`` (history), by date."""
    pred = F.when(F.col("flag") == 0, F.struct("date", F.col("sales").cast("long").alias("sales")))
    hist = F.when(F.col("flag") == 1, F.struct("date", F.col("sales").alias("sales")))
    return timeline.groupBy(*keys).agg(
        F.sort_array(F.collect_list(pred)).alias("pred_data"),
        F.sort_array(F.collect_list(hist)).alias("last_30_data"),
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON document per row, keeping null fields as JSON nulls."""
    df.write.option("ignoreNullFields", "false").json(path)


def timeline_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each series' baseline timeline nested into one response document, written as JSON lines."""
    keys = ["grain", *KEYS]
    nested = nest_timeline(naive_forecast_timeline(spark, data_dir), keys)
    out = out_dir or run_dir(spark, "timeline_json")
    write_json_lines(nested, out)
    return spark.read.schema(nested.schema).json(out)


def split_lists_json(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     weekly_horizon: int = 4) -> DataFrame:
    """Forecast list and last-30 history list per series, weekly horizon 4, written as JSON lines."""
    timeline = naive_timeline(split_table(spark, data_dir, DAILY, SALES), DAILY).unionByName(
        naive_timeline(split_table(spark, data_dir, WEEKLY, SALES), WEEKLY, weekly_horizon)
    )
    keys = ["grain", *KEYS]
    lists = split_lists(timeline, keys)
    out = out_dir or run_dir(spark, "split_lists_json")
    write_json_lines(lists, out)
    return spark.read.schema(lists.schema).json(out)


def naive_errors(split: DataFrame, grain: Grain) -> DataFrame:
    """Repeat-last-value error on the held-out rows of each series: scored, MAE, WAPE."""
    last = fc.series_state(split, grain, 1, 0, covariates=()).select(*KEYS, "last_sales")
    hold = split.where(F.col("part") == "holdout").join(last, KEYS)
    scored = F.col("sales").isNotNull() & F.col("last_sales").isNotNull()
    err = F.when(scored, F.abs(F.col("sales") - F.col("last_sales")))
    per = hold.groupBy(*KEYS).agg(
        F.sum(scored.cast("long")).alias("scored"),
        F.avg(err).alias("mae"),
        F.sum(err).alias("_abs"),
        F.sum(F.when(scored, F.col("sales"))).alias("_actual"),
    )
    wape = F.when(F.col("_actual") != 0, F.col("_abs") / F.col("_actual"))
    return per.select(F.lit(grain.code).alias("grain"), *KEYS, "scored", "mae", wape.alias("wape"))


def naive_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat-last-value error on every series' held-out rows, at both grains."""
    parts = [naive_errors(split_table(spark, data_dir, g, SALES), g) for g in (DAILY, WEEKLY)]
    return parts[0].unionByName(parts[1])


def recursive_forecast_fixed_model(spark: SparkSession, data_dir: str, rule: dict[int, float] | None = None,
                                   horizon: int = 30) -> DataFrame:
    """30-day recursive forecast with a fixed linear rule on lagged daily sales."""
    rule = rule or FIXED_RULE
    state = state_table(spark, data_dir, DAILY, horizon=0, history_steps=max(rule), covariates=False)
    out = fc.fixed_linear_forecast(state, DAILY, horizon, rule)
    return out.select(*KEYS, F.col("step").cast("int").alias("step"), "forecast_date", "raw", "units")


# ---------------------------------------------------------------------------
# Learned models.


MODEL_FORMAT = 4  # bump when the stored model layout or its inputs change


def _table_signature(spark: SparkSession, data_dir: str, names) -> list:
    """Size and modification time of input tables, so changed inputs get a new store."""
    from tillcast.operators.models import _fs
    from tillcast.sources.tables import table_path

    sig = []
    for name in names:
        fs, path = _fs(spark, table_path(data_dir, name))
        if fs.exists(path):
            sig.append([name, fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime()])
    return sig


def default_store(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> str:
    """The model-store folder for an input folder and model settings, under the work folder."""
    key = json.dumps(
        {"format": MODEL_FORMAT, "data": data_dir.rstrip("/"), "params": asdict(params),
         "features": {g: asdict(s) for g, s in FEATURES.items()},
         "inputs": _table_signature(spark, data_dir, ["daily_feature_docs", "weekly_feature_docs", "sku_catalog"])},
        sort_keys=True,
    )
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/tillcast/models/{digest}"


def eligible(state: DataFrame, grain: Grain) -> DataFrame:
    return state.where(F.col("train_rows") >= grain.min_train_rows)


def sku_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SKU dictionary that the feature tables, and so the models, are coded with."""
    return catalog(spark, data_dir).select(normalize_code("sku").alias("sku"), CODE).distinct()


def stored_split(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """The split table of a grain in files of its own, so that documents are cleaned once however often it is read."""
    return written(split_table(spark, data_dir, grain), f"split_{grain.code}")


def fit_grain(spark: SparkSession, data_dir: str, grain: Grain, params: TreeParams = TreeParams(), split: DataFrame | None = None):
    """A grain's model with its inputs; ``split`` is its stored split table, if there is one already."""
    spec = FEATURES[grain.code]
    return fc.fit_split(split or stored_split(spark, data_dir, grain), grain, spec, params, stored=True), spec


def train_models(spark: SparkSession, data_dir: str, store_dir: str, grains=(DAILY, WEEKLY),
                 params: TreeParams = TreeParams(), splits: dict[str, DataFrame] | None = None) -> ModelStore:
    """Fit one model per grain on training rows only and store it with its feature list."""
    store = ModelStore(spark, store_dir)
    for g in grains:
        model, spec = fit_grain(spark, data_dir, g, params, (splits or {}).get(g.code))
        store.save(g.code, model, spec, params, sku_codes(spark, data_dir))
    return store


def models_for(spark: SparkSession, data_dir: str, store_dir: str | None = None, grains=(DAILY, WEEKLY),
               params: TreeParams = TreeParams(), splits: dict[str, DataFrame] | None = None) -> ModelStore:
    """The model store of ``data_dir``, fitting and saving any grain that is not stored yet.

    ``splits`` are stored split tables by grain, where there are some.
    """
    store = ModelStore(spark, store_dir or default_store(spark, data_dir, params))
    missing = [g for g in grains if not store.has(g.code)]
    if missing:
        train_models(spark, data_dir, store.root, missing, params, splits)
    return store


def train_forecast_models(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                          params: TreeParams = TreeParams()) -> DataFrame:
    """Fit and store the daily and weekly models; report series and training rows per grain."""
    store = ModelStore(spark, store_dir or default_store(spark, data_dir, params))
    train_models(spark, data_dir, store.root, (DAILY, WEEKLY), params)
    parts = []
    for g in (DAILY, WEEKLY):
        state = state_table(spark, data_dir, g, horizon=0, covariates=False)
        parts.append(
            state.agg(
                F.count(F.lit(1)).alias("series"), F.sum("train_rows").cast("long").alias("training_rows")
            ).select(F.lit(g.code).alias("grain"), "series", "training_rows")
        )
    return parts[0].unionByName(parts[1])


def model_forecast(spark: SparkSession, data_dir: str, grain: Grain, model, spec: FeatureSpec,
                   horizon: int | None = None, short_series: bool = False, split: DataFrame | None = None) -> DataFrame:
    """Recursive model forecast of every series with enough training history.

    With ``short_series`` the others are forecast too, absent lags read as no sales.
    ``split`` is the grain's stored split table, if there is one.
    """
    horizon = horizon or grain.horizon
    state = fc.series_state(split or split_table(spark, data_dir, grain), grain, max(spec.target_lags), horizon)
    state = state if short_series else eligible(state, grain)
    return fc.recursive_forecast(model, state, grain, spec, horizon)


def forecast_issues(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Series that cannot be forecast cleanly: insufficient history or covariates."""
    from tillcast.plans.documents import readiness

    return readiness(split_table(spark, data_dir, grain, ()), grain).where(F.col("status") != "ok")


def _forecast_grain(spark: SparkSession, data_dir: str, grain: Grain, horizon: int | None,
                    store_dir: str | None, report_dir: str | None) -> DataFrame:
    store = models_for(spark, data_dir, store_dir, (grain,))
    model, spec = store.load(grain.code)
    report = report_dir or run_dir(spark, f"forecast_{grain.code}_issues")
    forecast_issues(spark, data_dir, grain).write.parquet(report)
    out = model_forecast(spark, data_dir, grain, model, spec, horizon)
    return out.select(*KEYS, F.col("step").cast("int").alias("step"), "forecast_date", "units")


def forecast_daily(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                   report_dir: str | None = None) -> DataFrame:
    """30-day forecast of every clean daily series with the stored daily model, in units."""
    return _forecast_grain(spark, data_dir, DAILY, None, store_dir, report_dir)


def forecast_weekly(spark: SparkSession, data_dir: str, horizon: int = 7, store_dir: str | None = None,
                    report_dir: str | None = None) -> DataFrame:
    """Weekly forecast (7 weeks by default) of every clean weekly series with the stored model."""
    return _forecast_grain(spark, data_dir, WEEKLY, horizon, store_dir, report_dir)


def score_saved_models(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Reload each stored model once and forecast every series at both grains.

    Short series are forecast too. The forecasts are written partitioned by
    grain.
    """
    splits = {g.code: stored_split(spark, data_dir, g) for g in (DAILY, WEEKLY)}
    store = models_for(spark, data_dir, store_dir, splits=splits)
    parts = []
    for g in (DAILY, WEEKLY):
        model, spec = store.load(g.code)
        out = model_forecast(spark, data_dir, g, model, spec, short_series=True, split=splits[g.code])
        parts.append(
            out.select(*KEYS, F.lit(g.code).alias("grain"), F.col("step").cast("int").alias("step"),
                       "forecast_date", "units")
        )
    scored = parts[0].unionByName(parts[1])
    path = out_dir or run_dir(spark, "score_saved_models")
    scored.write.partitionBy("grain").parquet(path)
    return spark.read.schema(scored.schema).parquet(path).select(*scored.columns)


def model_save_reload(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                      params: TreeParams = TreeParams()) -> DataFrame:
    """Fit, save and reload each grain's model; count forecasts that differ between the two."""
    from pyspark.ml import PipelineModel

    store_root = store_dir or run_dir(spark, "model_save_reload")
    parts = []
    for g in (DAILY, WEEKLY):
        model, spec = fit_grain(spark, data_dir, g, params)
        ModelStore(spark, store_root).save(g.code, model, spec, params, sku_codes(spark, data_dir))
        reloaded, spec2 = ModelStore(spark, store_root).load(g.code)
        assert isinstance(reloaded, PipelineModel)
        a = model_forecast(spark, data_dir, g, model, spec).select(*KEYS, "step", F.col("raw").alias("a"))
        b = model_forecast(spark, data_dir, g, reloaded, spec2).select(*KEYS, "step", F.col("raw").alias("b"))
        cmp = a.join(b, [*KEYS, "step"], "full_outer")
        differs = ~F.col("a").eqNullSafe(F.col("b"))
        parts.append(
            cmp.agg(
                F.count(F.lit(1)).alias("rows_scored"), F.sum(differs.cast("long")).alias("mismatches")
            ).select(F.lit(g.code).alias("grain"), "rows_scored", F.coalesce("mismatches", F.lit(0)).alias("mismatches"))
        )
    return parts[0].unionByName(parts[1])


def backtest(spark: SparkSession, data_dir: str, grain: Grain, model, spec: FeatureSpec) -> DataFrame:
    """Model and repeat-last-value MAE on the held-out rows each forecast step lands on."""
    split = split_table(spark, data_dir, grain, SALES)
    forecast = model_forecast(spark, data_dir, grain, model, spec).select(
        *KEYS, F.col("forecast_date").alias("creation_date"), "units", "last_sales"
    )
    actual = split.where((F.col("part") == "holdout") & F.col("sales").isNotNull()).select(
        *KEYS, "creation_date", "sales"
    )
    joined = forecast.join(actual, [*KEYS, "creation_date"])
    per = joined.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.abs(F.col("units") - F.col("sales"))).alias("model_mae"),
        F.avg(F.abs(F.col("last_sales") - F.col("sales"))).alias("naive_mae"),
    )
    return per.select(F.lit(grain.code).alias("grain"), *KEYS, "scored", "model_mae", "naive_mae")


def holdout_backtest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Score the stored models' forecasts against held-out actuals, beside the naive baseline."""
    store = models_for(spark, data_dir, store_dir)
    parts = []
    for g in (DAILY, WEEKLY):
        model, spec = store.load(g.code)
        parts.append(backtest(spark, data_dir, g, model, spec))
    return parts[0].unionByName(parts[1])


def presplit_inputs(train: DataFrame, full: DataFrame, horizon: int = 30, step_days: int = 1) -> DataFrame:
    """Pair a supplied training table with the full feature table.

    The training table's last date per series is the forecast origin; the
    full table must hold a row for each of the ``horizon`` dates after it.
    """
    origins = train.groupBy(*KEYS).agg(
        F.max("creation_date").alias("origin"), F.count(F.lit(1)).alias("train_rows")
    )
    ahead = full.select(*KEYS, "creation_date").join(origins, KEYS).where(
        (F.col("creation_date") > F.col("origin"))
        & (F.col("creation_date") <= F.date_add("origin", horizon * step_days))
    )
    counts = ahead.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("covariate_days"))
    return (
        origins.join(counts, KEYS, "left")
        .withColumn("covariate_days", F.coalesce("covariate_days", F.lit(0)).cast("long"))
        .withColumn("covered", F.col("covariate_days") == horizon)
        .select(*KEYS, "origin", "train_rows", "covariate_days", "covered")
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names. Tests compare each job with the statement named after it.

_ORIGINS = """
, orig_{g} AS (
  SELECT site_id, product_item_sku_id_encoded,
         max(creation_date) FILTER (WHERE part = 'train') AS origin,
         max(creation_date) AS last_date,
         any_value(n - n // 10) AS train_rows,
         max(sales) FILTER (WHERE position = n - n // 10) AS last_sales
  FROM parts_{g} GROUP BY ALL
)"""
_UNITS = "CAST(CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN NULL WHEN round_even({x}, 0) < 0 THEN 0 ELSE round_even({x}, 0) END AS BIGINT)"
_COV_COLS = ", ".join(f"c.{c}" for c in COVARIATES)

FORECAST_SPINE_SQL = BOTH_SPLIT_CTE + _ORIGINS.format(g="d") + _ORIGINS.format(g="w") + """
SELECT 'D' AS grain, site_id, product_item_sku_id_encoded, CAST(s AS INTEGER) AS step,
       CAST(origin + CAST(s AS INTEGER) AS DATE) AS forecast_date,
       CAST(origin + CAST(s AS INTEGER) AS DATE) <= last_date AS in_holdout
FROM orig_d, generate_series(1, 30) t(s)
UNION ALL
SELECT 'W', site_id, product_item_sku_id_encoded, CAST(s AS INTEGER),
       CAST(origin + CAST(7 * s AS INTEGER) AS DATE), CAST(origin + CAST(7 * s AS INTEGER) AS DATE) <= last_date
FROM orig_w, generate_series(1, 7) t(s)"""


def _align_sql(lag: int) -> str:
    source = "CAST(s.forecast_date - INTERVAL 1 DAY AS DATE)" if lag else "s.forecast_date"
    source_col = f"{source} AS source_date, " if lag else ""
    return DAILY_SPLIT_CTE + """""" + _ORIGINS.format(g="d") + f"""
, steps AS (
  SELECT site_id, product_item_sku_id_encoded, CAST(x AS INTEGER) AS step, CAST(origin + CAST(x AS INTEGER) AS DATE) AS forecast_date
  FROM orig_d, generate_series(1, 30) t(x)
)
SELECT s.site_id, s.product_item_sku_id_encoded, s.step, s.forecast_date, {source_col}
       CAST(CASE WHEN c.creation_date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS found, {_COV_COLS}
FROM steps s LEFT JOIN clean_d c
  ON c.site_id = s.site_id AND c.product_item_sku_id_encoded = s.product_item_sku_id_encoded
 AND c.creation_date = {source}"""


ALIGN_FUTURE_COVARIATES_SQL = _align_sql(0)
ALIGN_PAST_COVARIATES_SQL = _align_sql(1)


def _naive_timeline_sql(g: str, grain: str, step: int, horizon: int) -> str:
    units = _UNITS.format(x="last_sales")
    return f"""
SELECT '{grain}' AS grain, site_id, product_item_sku_id_encoded, strftime(creation_date, '%Y-%m-%d') AS date,
       sales, 1 AS flag
FROM parts_{g} WHERE part = 'train' AND n - n // 10 - position < 30
UNION ALL
SELECT '{grain}', site_id, product_item_sku_id_encoded,
       strftime(CAST(origin + CAST({step} * s AS INTEGER) AS DATE), '%Y-%m-%d'),
       CAST({units} AS DOUBLE), 0
FROM orig_{g}, generate_series(1, {horizon}) t(s)"""


_TIMELINE_CTE = BOTH_SPLIT_CTE + _ORIGINS.format(g="d") + _ORIGINS.format(g="w")
NAIVE_FORECAST_TIMELINE_SQL = _TIMELINE_CTE + _naive_timeline_sql("d", "D", 1, 30) + "\nUNION ALL" + _naive_timeline_sql(
    "w", "W", 7, 7
)

TIMELINE_JSON_SQL = _TIMELINE_CTE + ", timeline AS (" + _naive_timeline_sql("d", "D", 1, 30) + "\nUNION ALL" + (
    _naive_timeline_sql("w", "W", 7, 7)
) + """)
SELECT grain, site_id, product_item_sku_id_encoded,
       list({'date': date, 'sales': sales, 'flag': CAST(flag AS INTEGER)} ORDER BY flag DESC, date) AS data
FROM timeline GROUP BY ALL"""

SPLIT_LISTS_JSON_SQL = _TIMELINE_CTE + ", timeline AS (" + _naive_timeline_sql("d", "D", 1, 30) + "\nUNION ALL" + (
    _naive_timeline_sql("w", "W", 7, 4)
) + """)
SELECT grain, site_id, product_item_sku_id_encoded,
       list({'date': date, 'sales': CAST(sales AS BIGINT)} ORDER BY date) FILTER (WHERE flag = 0) AS pred_data,
       list({'date': date, 'sales': sales} ORDER BY date) FILTER (WHERE flag = 1) AS last_30_data
FROM timeline GROUP BY ALL"""


def _naive_error_sql(g: str, grain: str) -> str:
    return f"""
SELECT '{grain}' AS grain, p.site_id, p.product_item_sku_id_encoded,
       CAST(count(*) FILTER (WHERE p.sales IS NOT NULL AND o.last_sales IS NOT NULL) AS BIGINT) AS scored,
       avg(abs(p.sales - o.last_sales)) AS mae,
       CASE WHEN sum(p.sales) FILTER (WHERE o.last_sales IS NOT NULL) <> 0
            THEN sum(abs(p.sales - o.last_sales)) / sum(p.sales) FILTER (WHERE o.last_sales IS NOT NULL) END AS wape
FROM parts_{g} p JOIN orig_{g} o USING (site_id, product_item_sku_id_encoded)
WHERE p.part = 'holdout'
GROUP BY ALL"""


NAIVE_BASELINE_ERROR_SQL = _TIMELINE_CTE + _naive_error_sql("d", "D") + "\nUNION ALL" + _naive_error_sql("w", "W")

RECURSIVE_FORECAST_FIXED_MODEL_SQL = "WITH RECURSIVE " + DAILY_SPLIT_CTE[len("WITH "):] + """""" + (
    _ORIGINS.format(g="d")
) + """
, start AS (
  SELECT o.site_id, o.product_item_sku_id_encoded, o.origin,
         list(coalesce(c.sales, 0.0) ORDER BY k) AS ys
  FROM orig_d o CROSS JOIN generate_series(-13, 0) t(k)
  LEFT JOIN parts_d c ON c.site_id = o.site_id AND c.product_item_sku_id_encoded = o.product_item_sku_id_encoded
   AND c.part = 'train' AND c.creation_date = CAST(o.origin + CAST(k AS INTEGER) AS DATE)
  GROUP BY o.site_id, o.product_item_sku_id_encoded, o.origin
), rec AS (
  SELECT site_id, product_item_sku_id_encoded, origin, 0 AS step, ys FROM start
  UNION ALL
  SELECT site_id, product_item_sku_id_encoded, origin, step + 1,
         list_append(ys, 0.5 * ys[-1] + 0.25 * ys[-7] + 0.25 * ys[-14])
  FROM rec WHERE step < 30
)
SELECT site_id, product_item_sku_id_encoded, CAST(step AS INTEGER) AS step,
       CAST(origin + CAST(step AS INTEGER) AS DATE) AS forecast_date, ys[-1] AS raw,
       """ + _UNITS.format(x="ys[-1]") + """ AS units
FROM rec WHERE step >= 1"""

TRAIN_FORECAST_MODELS_SQL = BOTH_SPLIT_CTE + _ORIGINS.format(g="d") + _ORIGINS.format(g="w") + """
SELECT 'D' AS grain, CAST(count(*) AS BIGINT) AS series, CAST(sum(train_rows) AS BIGINT) AS training_rows FROM orig_d
UNION ALL
SELECT 'W', CAST(count(*) AS BIGINT), CAST(sum(train_rows) AS BIGINT) FROM orig_w"""

MODEL_SAVE_RELOAD_SQL = BOTH_SPLIT_CTE + _ORIGINS.format(g="d") + _ORIGINS.format(g="w") + """
SELECT 'D' AS grain, CAST(30 * count(*) AS BIGINT) AS rows_scored, CAST(0 AS BIGINT) AS mismatches
FROM orig_d WHERE train_rows >= 29
UNION ALL
SELECT 'W', CAST(7 * count(*) AS BIGINT), CAST(0 AS BIGINT) FROM orig_w WHERE train_rows >= 5"""


def store_forecast_accuracy(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Held-out accuracy of the stored models per store and grain, beside the naive baseline.

    Errors are pooled over every scored forecast step of the store's series,
    so series with more held-out days weigh more; a series without an error of
    one kind does not count for it. ``model_gain`` is the share
    of the naive error the model removes (negative when the model is worse).
    """
    per_series = holdout_backtest(spark, data_dir, store_dir)
    pooled = per_series.groupBy("grain", "site_id").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("scored").alias("scored"),
        *[(F.sum(F.col(c) * F.col("scored")) / F.sum(F.when(F.col(c).isNotNull(), F.col("scored")))).alias(c)
          for c in ("model_mae", "naive_mae")],
    )
    gain = F.when(F.col("naive_mae") > 0, 1 - F.col("model_mae") / F.col("naive_mae"))
    return pooled.withColumn("model_gain", gain)

"""Multi-step forecasting over every series at once.

The work is organised around one *state row* per series, built by a single
``groupBy`` on the series key after the holdout split (which already
partitioned the rows by that key, so no extra shuffle happens):

* ``origin``: the last training date; forecasts start one step after it;
* ``history``: map from step offset (0 = origin, -1 = one step earlier, ...)
  to training sales, bounded by the longest lag;
* ``covariates``: map from step offset (0..horizon) to the stored covariates.

Both maps hold a bounded number of entries whatever the data volume. A
forecast is then a loop over *steps*, never over series: each step assembles
features with column expressions, scores every series with the model and
appends the unrounded prediction to the series' target array. Holdout sales
never enter the state, so they cannot leak into a forecast.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import SERIES_KEYS, FeatureSpec, Grain, TreeParams, work_dir
from tillcast.functions.units import to_units
from tillcast.operators.features import lags_by_date
from tillcast.operators.models import filled, fit_model, fit_parts, input_vector
from tillcast.operators.series import with_origin
from tillcast.sources.tables import COVARIATES

KEYS = list(SERIES_KEYS)
DATE = "creation_date"


def series_state(split: DataFrame, grain: Grain, history_steps: int, horizon: int,
                 covariates=tuple(COVARIATES), tail_rows: int = 0) -> DataFrame:
    """One row per series: origin, last date, training rows, last training sales and the maps.

    With no ``covariates`` the covariate map is left out, so only keys, dates
    and sales need to be read. With ``tail_rows`` the state also carries
    ``tail``, the latest training rows as a date-ordered list of
    {creation_date, sales}, so history and forecast come from one pass.
    ``split`` may already have ``origin``, ``last_date`` and ``train_rows``.
    """
    staged = split if "origin" in split.columns else with_origin(split)
    offset = F.floor(F.datediff(DATE, "origin") / grain.step_days).cast("int")
    train = F.col("part") == "train"
    hist = F.when(train & (offset > -history_steps) & (offset <= 0), F.struct(offset.alias("k"), F.col("sales").alias("v")))
    aggs = [
        F.max("origin").alias("origin"),
        F.max("last_date").alias("last_date"),
        F.max("train_rows").alias("train_rows"),
        F.max_by(F.when(train, F.col("sales")), F.when(train, F.col(DATE))).alias("last_sales"),
        F.map_from_entries(F.collect_list(hist)).alias("history"),
    ]
    if covariates:
        cov = F.when((offset >= 0) & (offset <= horizon), F.struct(offset.alias("k"), F.struct(*covariates).alias("v")))
        aggs.append(F.map_from_entries(F.collect_list(cov)).alias("covariates"))
    if tail_rows:
        recent = train & (F.col("position") > F.col("train_rows") - tail_rows)
        aggs.append(F.sort_array(F.collect_list(F.when(recent, F.struct(DATE, "sales")))).alias("tail"))
    return staged.groupBy(*KEYS).agg(*aggs)


def target_array(history: Column, steps: int) -> Column:
    """Training sales for offsets -(steps-1)..0, oldest first; 0 where absent or null."""
    return F.transform(
        F.sequence(F.lit(1 - steps), F.lit(0)),
        lambda o: F.coalesce(F.try_element_at(history, o), F.lit(0.0)),
    )


def forecast_dates(state: DataFrame, grain: Grain, horizon: int) -> DataFrame:
    """Explode the state into one row per step with ``forecast_date``."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return state.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "forecast_date", F.date_add("origin", (F.col("step") * grain.step_days).cast("int"))
    )


def naive_values(state: DataFrame) -> DataFrame:
    """Repeat-last-value forecast: the latest training sales, in units."""
    return state.withColumn("units", to_units(F.col("last_sales")))


def fixed_linear_forecast(state: DataFrame, grain: Grain, horizon: int,
                          weights: dict[int, float]) -> DataFrame:
    """Recursive forecast with a fixed linear rule raw(t) = sum_k w_k * y(t - k).

    The whole recursion runs inside one ``aggregate`` expression per series:
    the array of targets grows by one unrounded prediction per step.
    """
    lags = sorted(weights)
    depth = max(lags)
    start = target_array(F.col("history"), depth)

    def step(acc: Column, _h: Column) -> Column:
        raw = None
        for k in lags:
            term = F.lit(weights[k]) * F.element_at(acc, -k)
            raw = term if raw is None else raw + term
        return F.concat(acc, F.array(raw))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step)
    raws = F.slice(path, depth + 1, horizon)
    out = forecast_dates(state.withColumn("_raws", raws), grain, horizon)
    return out.withColumn("raw", F.element_at("_raws", F.col("step"))).withColumn(
        "units", to_units(F.col("raw"))
    ).drop("_raws")


# ---------------------------------------------------------------------------
# Learned models: supervised rows and the recursive scoring loop.


def sales_levels(train: DataFrame, key: str) -> DataFrame:
    """Mean sales of a store or product so far, for each of its dates: ``before`` it and up to and including it (``upto``).

    Sales are first summed per date, so a window never holds more rows than
    there are days, whatever share of the series a key has.
    """
    days = train.groupBy(key, DATE).agg(F.sum("sales").alias("_sum"), F.count("sales").alias("_n"))
    so_far = Window.partitionBy(key).orderBy(DATE)

    def mean(frame) -> Column:
        return F.try_divide(F.sum("_sum").over(frame), F.sum("_n").over(frame))

    return days.select(key, DATE, mean(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                       mean(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"))


def with_levels(rows: DataFrame, train: DataFrame, spec: FeatureSpec, date: str, which: str) -> DataFrame:
    """Add ``level_<key>`` for the spec's keys as of each row's ``date``."""
    for key in spec.level_cols:
        level = sales_levels(train, key).select(key, F.col(DATE).alias(date), F.col(which).alias(f"level_{key}"))
        rows = rows.join(level, [key, date], "left")
    return rows


def training_inputs(train: DataFrame, grain: Grain, spec: FeatureSpec) -> DataFrame:
    """Supervised rows from training data only, one per training row with a known target.

    Target lags are by date (0 where absent), past covariates come from the
    step ``past_lag`` earlier, future covariates from the row's own date,
    levels from dates before it.
    Rows whose longest lag would reach before the series start are skipped.
    There is a column for each of ``spec.feature_names()``. ``train`` may have
    its levels already.
    """
    levelled = all(f"level_{c}" in train.columns for c in spec.level_cols)
    rows = lags_by_date(train if levelled else with_levels(train, train, spec, DATE, "before"), "sales", spec.target_lags, grain.step_days, fill=0.0)
    offset_days = spec.past_lag * grain.step_days
    rows = rows.withColumn(
        "_earlier",
        F.first(F.struct(*spec.past_cols)).over(_by_day().rangeBetween(-offset_days, -offset_days)),
    ).withColumn("_first", F.min(DATE).over(_series()))
    values = [F.col(f"sales_lag_{k}") for k in spec.target_lags]
    values += [F.col(f"_earlier.{c}").alias(f"past_{c}") for c in spec.past_cols]
    values += [F.col(c).alias(f"future_{c}") for c in spec.future_cols]
    values += [F.col(f"level_{c}") for c in spec.level_cols]
    min_days = spec.max_lag * grain.step_days
    return rows.where(F.col("sales").isNotNull() & (F.datediff(DATE, "_first") >= min_days)).select(
        *KEYS, DATE, F.col("sales").alias("label"), *values
    )


def training_rows(split: DataFrame, grain: Grain, spec: FeatureSpec) -> DataFrame:
    """The supervised rows of ``split`` with their inputs as the vector ``features``."""
    rows = training_inputs(split.where(F.col("part") == "train"), grain, spec)
    return rows.select(*KEYS, DATE, "label", input_vector(spec).alias("features"))


def fit_split(split: DataFrame, grain: Grain, spec: FeatureSpec, params: TreeParams = TreeParams(), stored: bool = False):
    """A model fitted on the training rows of ``split``.

    Rows read from ``stored`` files are partitioned for the fit before their
    inputs are made, so they move once and without the inputs. Others may have
    been partitioned by series already, and Spark would then leave them in
    parts that it can merge. Levels are joined by store and product, so they
    come first; they change no count of rows.
    """
    train = split.where(F.col("part") == "train")
    if stored:
        rows = training_inputs(train, grain, replace(spec, level_cols=())).count()
        dealt = with_levels(train, train, spec, DATE, "before").repartition(fit_parts(rows, params), *KEYS)
        return fit_model(training_inputs(dealt, grain, spec), spec, params, dealt=True)
    return fit_model(training_inputs(train, grain, spec), spec, params)


def _series() -> Window:
    return Window.partitionBy(*KEYS)


def _by_day() -> Window:
    return _series().orderBy(F.unix_date(F.col(DATE)))


def covariate_inputs(spec: FeatureSpec, horizon: int) -> Column:
    """Per step 1..horizon, the covariate part of the model input, from the state's map."""

    def at(offset: Column, cols) -> Column:
        entry = F.try_element_at(F.col("covariates"), offset)
        return F.array(*[filled(entry[c]) for c in cols])

    return F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda h: F.concat(at(h - spec.past_lag, spec.past_cols), at(h, spec.future_cols)),
    )


def recursive_forecast(model, state: DataFrame, grain: Grain, spec: FeatureSpec, horizon: int,
                       checkpoint_every: int = 10) -> DataFrame:
    """Score ``horizon`` steps for every series, feeding unrounded predictions back.

    ``model`` reads a ``features`` vector laid out as ``spec.feature_names()``
    and writes ``prediction``. The covariate part of every step's input is
    built once; each step only adds the target lags from the growing array.
    With ``spec.level_cols``, ``state`` has their levels (see :func:`with_levels`).
    Every ``checkpoint_every`` steps, and after the last step, the state is
    written to the reliable checkpoint folder, which cuts the lineage, keeps
    generated code small and lets callers read the result more than once.
    """
    work_dir(state.sparkSession)
    depth = max(spec.target_lags)
    cur = state.withColumn("_ys", target_array(F.col("history"), depth)).withColumn(
        "_cov", covariate_inputs(spec, horizon)
    )
    levels = [F.array(*[filled(F.col(f"level_{c}")) for c in spec.level_cols])] if spec.level_cols else []
    for h in range(1, horizon + 1):
        lags = F.array(*[F.element_at("_ys", -k) for k in spec.target_lags])
        vec = array_to_vector(F.concat(lags, F.element_at("_cov", h), *levels))
        scored = model.transform(cur.withColumn("features", vec))
        cur = scored.withColumn("_ys", F.concat("_ys", F.array(F.col("prediction")))).drop(
            "features", "prediction"
        )
        if (checkpoint_every and h % checkpoint_every == 0) or h == horizon:
            cur = (cur.drop("_cov") if h == horizon else cur).checkpoint(eager=True)
    out = forecast_dates(cur, grain, horizon)
    raw = F.element_at("_ys", F.col("step") + depth)
    return out.withColumn("raw", raw).withColumn("units", to_units(F.col("raw"))).drop("_ys")


# ---------------------------------------------------------------------------
# Direct forecasts: no forecast feeds another.


def block_spec(spec: FeatureSpec, last: int) -> FeatureSpec:
    """Inputs that are known ``last`` steps ahead: as many target lags as ``spec`` has, from ``last`` on."""
    return replace(spec, target_lags=tuple(range(last, last + len(spec.target_lags))))


def direct_forecast(models: dict[int, object], state: DataFrame, grain: Grain, spec: FeatureSpec) -> DataFrame:
    """Score blocks of steps at once, each with a model of its own.

    ``models`` has the model for each block's last step; it was fitted on the
    inputs of :func:`block_spec`. All steps of a block are rows of one scoring
    pass, so a forecast takes as many passes as there are blocks.
    """
    steps = forecast_dates(state, grain, max(models))
    steps = steps.withColumn("_cov", F.element_at(covariate_inputs(spec, max(models)), F.col("step"))).drop("covariates")
    parts, first = [], 1
    for last in sorted(models):
        lags = [F.coalesce(F.try_element_at("history", F.col("step") - k), F.lit(0.0)) for k in block_spec(spec, last).target_lags]
        block = steps.where(F.col("step").between(first, last)).withColumn("features", array_to_vector(F.concat(F.array(*lags), "_cov")))
        parts.append(models[last].transform(block).withColumnRenamed("prediction", "raw").drop("features", "_cov"))
        first = last + 1
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("units", to_units(F.col("raw")))

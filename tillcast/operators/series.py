"""Per-series operators on a clean feature table: split, tail, audit, fill and profile.

``w`` below is ``Window.partitionBy(site_id, code)``; a series has at most one
row per date, so every window partition is bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import HISTORY_ROWS, SERIES_KEYS

KEYS = list(SERIES_KEYS)
DATE = "creation_date"


def series_window() -> Window:
    return Window.partitionBy(*KEYS)


def holdout_count(n: F.Column) -> F.Column:
    """floor(n / 10): the held-out rows of a series of ``n`` rows."""
    return F.floor(n / 10).cast("int")


def with_holdout(clean: DataFrame) -> DataFrame:
    """Add ``n``, 1-based ``position`` by date and ``part`` ('train' or 'holdout')."""
    ordered = series_window().orderBy(DATE)
    out = clean.withColumn("position", F.row_number().over(ordered).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(series_window()).cast("int")
    )
    return out.withColumn(
        "part",
        F.when(F.col("position") > F.col("n") - holdout_count(F.col("n")), F.lit("holdout")).otherwise(
            F.lit("train")
        ),
    )


def with_origin(split: DataFrame) -> DataFrame:
    """Add ``origin`` (last training date), ``last_date`` and ``train_rows`` to split rows."""
    w = series_window()
    train_rows = F.col("n") - holdout_count(F.col("n"))
    return (
        split.withColumn("train_rows", train_rows.cast("long"))
        .withColumn("origin", F.max(F.when(F.col("part") == "train", F.col(DATE))).over(w))
        .withColumn("last_date", F.max(DATE).over(w))
    )


def history_tail(split: DataFrame, rows: int = HISTORY_ROWS) -> DataFrame:
    """The latest ``rows`` training rows of each series; ``back`` 1 is the latest."""
    train = split.where(F.col("part") == "train")
    back = F.row_number().over(series_window().orderBy(F.desc(DATE)))
    return train.withColumn("back", back.cast("int")).where(F.col("back") <= rows)


def summary(clean: DataFrame) -> DataFrame:
    """Span, rows, missing days, null sales and total units per series."""
    return (
        clean.groupBy(*KEYS)
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("sales").isNull().cast("long")).alias("null_sales"),
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("rows")).cast("long"),
        )
        .select(*KEYS, "first_date", "last_date", "rows", "missing_days", "null_sales", "total_sales")
    )


def group_points(clean: DataFrame) -> DataFrame:
    """Each series as one date-ordered list of {creation_date, sales}."""
    return clean.groupBy(*KEYS).agg(
        F.sort_array(F.collect_list(F.struct(DATE, "sales"))).alias("points")
    )


def grid_audit(keyable: DataFrame, grain: str, step_days: int) -> DataFrame:
    """Repeated dates, off-grid dates and gaps of raw (not de-duplicated) series.

    ``keyable`` holds documents with site, date and a known code but may hold
    repeats and, for the weekly grain, dates off the Sunday grid.
    """
    on_grid = F.lit(True) if step_days == 1 else (F.weekday(DATE) == 6)
    per_date = keyable.groupBy(*KEYS, DATE).agg(F.count(F.lit(1)).alias("docs_on_date")).withColumn(
        "on_grid", on_grid
    )
    audited = per_date.groupBy(*KEYS).agg(
        F.sum("docs_on_date").alias("docs"),
        F.sum((F.col("docs_on_date") > 1).cast("long")).alias("duplicate_dates"),
        F.sum(F.when(~F.col("on_grid"), F.col("docs_on_date")).otherwise(0)).cast("long").alias("off_grid"),
        F.min(F.when(F.col("on_grid"), F.col(DATE))).alias("_first"),
        F.max(F.when(F.col("on_grid"), F.col(DATE))).alias("_last"),
        F.sum(F.col("on_grid").cast("long")).alias("_grid_dates"),
    )
    span = F.floor(F.datediff("_last", "_first") / step_days) + 1
    gaps = F.coalesce(span - F.col("_grid_dates"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("duplicate_dates") > 0, F.lit("duplicate_date"))
        .when(F.col("off_grid") > 0, F.lit("off_grid"))
        .when(F.col("gaps") > 0, F.lit("gap"))
        .otherwise(F.lit("ok"))
    )
    return (
        audited.withColumn("gaps", gaps)
        .withColumn("status", status)
        .select(F.lit(grain).alias("grain"), *KEYS, "docs", "duplicate_dates", "off_grid", "gaps", "status")
    )


def fill_grid(
    df: DataFrame,
    keys: list[str],
    date_col: str,
    step_days: int,
    value_cols: list[str],
    zero_cols: list[str],
    carry_cols: list[str] | None = None,
    flag_col: str = "filled",
    flag_observed: bool = False,
) -> DataFrame:
    """Make each series regular between its first and last date.

    Each observed row is expanded over the dates up to (not including) the
    next observed row of its series, so the fill is one window pass and an
    ``explode``, with no join against a calendar spine. Filled dates get 0 in
    ``zero_cols``, the latest non-null earlier value in ``carry_cols`` and null
    in the other ``value_cols``. ``flag_col`` is 1 on filled rows, or 1 on
    observed rows when ``flag_observed`` is set.
    """
    carry_cols = carry_cols or []
    order = Window.partitionBy(*keys).orderBy(date_col)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumn("_next", F.lead(date_col).over(order))
    for c in carry_cols:
        staged = staged.withColumn(f"_carry_{c}", F.last(c, ignorenulls=True).over(upto))
    stop = F.coalesce(F.date_sub("_next", step_days), F.col(date_col))
    staged = staged.withColumn(
        "_dates", F.sequence(F.col(date_col), stop, F.expr(f"INTERVAL {step_days} DAYS"))
    )
    exploded = staged.select("*", F.posexplode("_dates").alias("_pos", "_date"))
    observed = F.col("_pos") == 0
    out_cols = [*[F.col(k) for k in keys], F.col("_date").alias(date_col)]
    for c in value_cols:
        if c in zero_cols:
            filled_value = F.lit(0).cast(df.schema[c].dataType)
        elif c in carry_cols:
            filled_value = F.col(f"_carry_{c}")
        else:
            filled_value = F.lit(None).cast(df.schema[c].dataType)
        out_cols.append(F.when(observed, F.col(c)).otherwise(filled_value).alias(c))
    flag = observed if flag_observed else ~observed
    out_cols.append(flag.cast("int").alias(flag_col))
    return exploded.select(*out_cols)

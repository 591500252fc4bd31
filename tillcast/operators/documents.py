"""Turning exported feature documents into clean, keyed feature tables.

A document is keyable when it has a store, a date and an SKU code found in the
catalogue (weekly documents must also fall on a Sunday). Of the keyable
documents sharing a store, code and date, the latest ``updated_at`` wins, ties
to the larger ``_id``.

The winner is chosen with ``max_by`` inside a ``groupBy`` on the document
key, which combines repeated documents inside each map task before the
shuffle: a document re-inserted any number of times reaches the shuffle as
one row per task. The later per-series windows (split, tail, lags, forecast
state) then share one exchange on the series key over the de-duplicated
rows. A series holds at most one row per calendar day, so no window grows
with data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import SERIES_KEYS
from tillcast.functions.text import normalize_code
from tillcast.sources.tables import FEATURE_VALUES

CODE = "product_item_sku_id_encoded"
DOC_KEYS = [*SERIES_KEYS, "creation_date"]


def catalog_codes(catalog: DataFrame) -> DataFrame:
    """Distinct SKU codes of the catalogue."""
    return catalog.select(CODE).where(F.col(CODE).isNotNull()).distinct()


def with_reason(docs: DataFrame, catalog: DataFrame, sunday_only: bool) -> DataFrame:
    """Documents with normalised ``site_id`` and a ``reason`` (null when keyable)."""
    known = catalog_codes(catalog).withColumn("_known", F.lit(True))
    normalized = docs.withColumn("site_id", normalize_code("site_id"))
    flagged = normalized.join(known, CODE, "left")
    reason = (
        F.when(F.col("site_id").isNull(), F.lit("missing_site"))
        .when(F.col("creation_date").isNull(), F.lit("missing_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_code"))
    )
    if sunday_only:
        reason = reason.when(F.weekday("creation_date") != 6, F.lit("off_grid"))
    return flagged.withColumn("reason", reason).drop("_known")


def keyable_documents(docs: DataFrame, catalog: DataFrame, sunday_only: bool = False) -> DataFrame:
    """Documents that can be keyed, still with repeats, ``_id`` and ``updated_at``."""
    return with_reason(docs, catalog, sunday_only).where(F.col("reason").isNull()).drop("reason")


def quarantined_documents(docs: DataFrame, catalog: DataFrame, sunday_only: bool = False) -> DataFrame:
    """Documents that cannot be keyed, with the reason."""
    return with_reason(docs, catalog, sunday_only).where(F.col("reason").isNotNull())


def latest_per_key(keyable: DataFrame, partition_by_series: bool = False,
                   values=tuple(FEATURE_VALUES)) -> DataFrame:
    """One row per (site_id, code, creation_date): the latest document's ``values``.

    Only the named value columns are carried through the shuffle, so the scan
    reads just those columns (a struct inside an aggregate is not pruned).
    ``partition_by_series`` shuffles on the series key first, saving the
    later window exchange, but gives up the map-side combine of copies; use
    it only where repeats are known to be rare.
    """
    if partition_by_series:
        keyable = keyable.repartition(*SERIES_KEYS)
    order = F.struct("updated_at", "_id")
    if values:
        winner = keyable.groupBy(*DOC_KEYS).agg(F.max_by(F.struct(*values), order).alias("v"))
        return winner.select(*DOC_KEYS, *[F.col(f"v.{c}").alias(c) for c in values])
    return keyable.groupBy(*DOC_KEYS).agg(F.count(F.lit(1)).alias("_docs")).drop("_docs")


def clean_documents(docs: DataFrame, catalog: DataFrame, sunday_only: bool = False,
                    values=tuple(FEATURE_VALUES)) -> DataFrame:
    """The clean feature table: key plus ``values`` (by default ``sales`` and the 15 covariates)."""
    return latest_per_key(keyable_documents(docs, catalog, sunday_only), values=values)

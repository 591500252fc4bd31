"""Shared settings: grains, feature specifications and the job work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillcast.sources.tables import COVARIATES

SERIES_KEYS = ("site_id", "product_item_sku_id_encoded")


@dataclass(frozen=True)
class Grain:
    """One forecasting grain: its code, step length, horizon and feature table."""

    code: str
    step_days: int
    horizon: int
    source: str
    min_train_rows: int


DAILY = Grain("D", 1, 30, "daily_feature_docs", 29)
WEEKLY = Grain("W", 7, 7, "weekly_feature_docs", 5)
GRAINS = {"D": DAILY, "W": WEEKLY}

HISTORY_ROWS = 30  # training rows shown beside a forecast


@dataclass(frozen=True)
class FeatureSpec:
    """Inputs of a forecasting model.

    target_lags: lags of the target, in steps of the grain.
    past_cols / past_lag: covariates taken from an earlier step only.
    future_cols: known-ahead covariates taken on the forecast date itself.
    level_cols: keys whose mean sales so far are inputs, which tells the model
    which store or product it looks at.
    """

    target_lags: tuple[int, ...]
    past_cols: tuple[str, ...] = tuple(COVARIATES)
    past_lag: int = 1
    future_cols: tuple[str, ...] = tuple(COVARIATES)
    level_cols: tuple[str, ...] = ()

    @property
    def max_lag(self) -> int:
        return max(max(self.target_lags), self.past_lag)

    def feature_names(self) -> list[str]:
        names = [f"sales_lag_{k}" for k in self.target_lags]
        names += [f"past_{c}" for c in self.past_cols]
        names += [f"future_{c}" for c in self.future_cols]
        names += [f"level_{c}" for c in self.level_cols]
        return names


DAILY_FEATURES = FeatureSpec(target_lags=(1, 2, 3, 4, 5, 6, 7, 14, 28))
WEEKLY_FEATURES = FeatureSpec(target_lags=(1, 2, 3, 4))
FEATURES = {"D": DAILY_FEATURES, "W": WEEKLY_FEATURES}


@dataclass(frozen=True)
class TreeParams:
    """Gradient-boosted tree settings, fixed for a repeatable fit.

    12 trees of depth 5 at step 0.3 fit as well as 20 trees at step 0.2 on
    held-out daily sales while taking about a third of the time.

    The rows are fitted in parts of ``rows_per_part``, at least ``least_parts``.
    Their number follows the table and not the cluster, because another number
    gives slightly other trees.
    """

    max_iter: int = 12
    max_depth: int = 5
    step_size: float = 0.3
    subsampling_rate: float = 1.0
    max_bins: int = 64
    seed: int = 7
    rows_per_part: int = 100_000
    least_parts: int = 8
    extra: dict = field(default_factory=dict)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and stored models.

    It is ``spark.checkpoint.dir`` of the session. Where that is unset and the
    session runs in local mode (tests, a laptop), a fresh local folder is made
    and set as the checkpoint folder; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if base:
        if current is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    if current is not None:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillcast jobs")
    base = tempfile.mkdtemp(prefix="tillcast-work-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared work folder."""
    return f"{work_dir(spark)}/tillcast/{job}-{uuid.uuid4().hex[:12]}"

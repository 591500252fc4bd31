"""Fitting, storing and reloading the per-grain gradient-boosted tree models.

One model per grain is fitted across all series on training rows only. It is
stored as a Spark ML ``PipelineModel`` next to a JSON feature specification
that names every slot of the model's input vector, so a scoring job rebuilds
exactly the inputs the model was fitted on.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import SERIES_KEYS, FeatureSpec, TreeParams

KEYS = list(SERIES_KEYS)
MISSING = -1.0  # stands in for an absent covariate in model inputs


def filled(c: Column) -> Column:
    """An input as a double, ``MISSING`` where it is null."""
    return F.coalesce(c.cast("double"), F.lit(MISSING))


def input_vector(spec: FeatureSpec) -> Column:
    """The model's input from one column for each of ``spec.feature_names()``."""
    return array_to_vector(F.array(*[filled(F.col(name)) for name in spec.feature_names()]))


def fit_parts(rows: int, params: TreeParams) -> int:
    """How many parts so many rows are fitted in, on any cluster."""
    return max(params.least_parts, -(-rows // params.rows_per_part))


def fit_model(rows: DataFrame, spec: FeatureSpec, params: TreeParams = TreeParams(), dealt: bool = False) -> PipelineModel:
    """Fit a GBT on supervised rows: ``label`` and either a ``features`` vector or a column for each input of ``spec``.

    The rows are hash-partitioned into a number of parts that follows theirs
    and sorted inside them, so the same input and settings give the same model
    on any cluster. Rows that are ``dealt`` into such parts aren't moved again.
    """
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        subsamplingRate=params.subsampling_rate,
        maxBins=params.max_bins,
        seed=params.seed,
        **params.extra,
    )
    rows = rows if dealt else rows.repartition(fit_parts(rows.count(), params), *KEYS)
    ordered = rows.sortWithinPartitions(*KEYS, "creation_date")
    # Tree fitting passes over the rows several times (metadata, split candidates,
    # binning); keep them instead of recomputing the inputs. Plain columns are
    # compressed and take far less room than vectors, which are cheap to make.
    ordered = ordered.drop(*KEYS, "creation_date").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = ordered if "features" in ordered.columns else ordered.select("label", input_vector(spec).alias("features"))
        return Pipeline(stages=[gbt]).fit(vectors)
    finally:
        ordered.unpersist()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class ModelStore:
    """A folder of per-grain models, one version per save.

    Each save writes ``model``, ``dictionary`` (the SKU codes that the model was
    fitted with) and ``spec`` to a new folder ``<root>/<grain>/<version>``, so
    saving never replaces an earlier model; loading takes the latest version
    whose spec, written last, is complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, grain: str) -> str:
        return f"{self.root}/{grain}"

    def versions(self, grain: str) -> list[str]:
        """Complete versions of a grain's model, oldest first."""
        fs, jpath = _fs(self.spark, self._dir(grain))
        if not fs.exists(jpath):
            return []
        names = sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())
        return [n for n in names if path_exists(self.spark, f"{self._dir(grain)}/{n}/spec/_SUCCESS")]

    def has(self, grain: str) -> bool:
        return bool(self.versions(grain))

    def save(self, grain: str, model: PipelineModel, spec: FeatureSpec, params: TreeParams,
             dictionary: DataFrame) -> str:
        """Store a new version with its SKU dictionary; returns its folder name."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        base = f"{self._dir(grain)}/{version}"
        model.write().save(f"{base}/model")
        dictionary.write.parquet(f"{base}/dictionary")
        doc = {"grain": grain, "features": spec.feature_names(), "spec": asdict(spec), "params": asdict(params)}
        self.spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.text(f"{base}/spec")
        return version

    def _latest(self, grain: str) -> str:
        versions = self.versions(grain)
        if not versions:
            raise FileNotFoundError(f"no stored model for grain {grain} under {self.root}")
        return f"{self._dir(grain)}/{versions[-1]}"

    def dictionary(self, grain: str) -> DataFrame:
        """The SKU dictionary of a grain's latest model."""
        return self.spark.read.parquet(f"{self._latest(grain)}/dictionary")

    def load(self, grain: str) -> tuple[PipelineModel, FeatureSpec]:
        base = self._latest(grain)
        text = self.spark.read.text(f"{base}/spec").first()["value"]
        doc = json.loads(text)
        s = doc["spec"]
        spec = FeatureSpec(
            target_lags=tuple(s["target_lags"]),
            past_cols=tuple(s["past_cols"]),
            past_lag=int(s["past_lag"]),
            future_cols=tuple(s["future_cols"]),
            level_cols=tuple(s["level_cols"]),
        )
        if spec.feature_names() != doc["features"]:
            raise ValueError(f"stored feature list of grain {grain} does not match its spec")
        return PipelineModel.load(f"{base}/model"), spec

"""Answering forecast requests as they arrive.

Every series' answer, its recent history and forecast, is stored before the
stream starts, so a request costs a lookup and no model. The first row of each
``request_id`` is answered and later ones are dropped, however late they come;
the ids seen are the stream's only state. Answers are appended to a file sink,
whose commit log has each one once, also after a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import SERIES_KEYS
from tillcast.operators import requests as req
from tillcast.sources.tables import FORECAST_REQUESTS
from tillcast.streaming.state import state_on_disk

ANSWERS = "request_id bigint, answered boolean, data array<struct<date: string, sales: double, flag: int>>"


def answer_query(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, catalog: DataFrame,
                 stored: DataFrame, files_per_batch: int = 1):
    """Start the stream; returns the ``StreamingQuery``.

    ``stored`` has ``data`` for each ``grain``, store and SKU code. A request for
    an unknown SKU, grain or series gets ``answered`` false and no data.
    """
    feed = spark.readStream.schema(FORECAST_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)
    fresh = req.with_codes(req.normalized_requests(feed.dropDuplicates(["request_id"])), catalog)
    found = fresh.join(stored.withColumnRenamed("grain", "frequency"), ["frequency", *SERIES_KEYS], "left")
    with state_on_disk(spark):
        return (
            found.select("request_id", F.col("data").isNotNull().alias("answered"), "data")
            .writeStream.format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )


def run_answer_stream(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, catalog: DataFrame,
                      stored: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Answer everything now in the feed folder, then return the log of all answers."""
    answer_query(spark, feed_dir, out_dir, checkpoint_dir, catalog, stored, files_per_batch).awaitTermination()
    return spark.read.schema(ANSWERS).parquet(out_dir)

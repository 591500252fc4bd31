"""Statuses of forecast requests as they arrive, read as a stream.

The first row of each ``request_id`` is answered and later ones are dropped,
however late either arrives: there is no watermark, as that would discard late
requests. The ids seen so far are the stream's only state, one small key each,
spread over the cluster in a RocksDB store on disk. Each new request is checked
against the static catalogue and series keys (stream-static joins) and its
status is appended to a file sink, whose commit log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import requests as req
from tillcast.sources.tables import FORECAST_REQUESTS
from tillcast.streaming.state import state_on_disk

STATUS_SCHEMA = "request_id bigint, status string"


def request_status_query(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                         catalog: DataFrame, series_keys: DataFrame, files_per_batch: int = 1):
    """Start the stream; returns the ``StreamingQuery``."""
    feed = (
        spark.readStream.schema(FORECAST_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )
    fresh = feed.dropDuplicates(["request_id"])
    checked = req.validate(req.normalized_requests(fresh), catalog, series_keys)
    with state_on_disk(spark):
        return (
            checked.select("request_id", "status")
            .writeStream.format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )


def run_request_status_stream(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                              catalog: DataFrame, series_keys: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Process everything now in the feed folder, then return one status per request."""
    query = request_status_query(spark, feed_dir, out_dir, checkpoint_dir, catalog, series_keys, files_per_batch)
    query.awaitTermination()
    return spark.read.schema(STATUS_SCHEMA).parquet(out_dir).select("request_id", F.col("status"))

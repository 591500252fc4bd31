"""Daily units per store and SKU, maintained from the till feed read as a stream.

Feed files are read in arrival order. Every micro-batch is applied to a
:class:`~tillcast.operators.upsert.DailySalesTable` under its batch id: the
months it touches are rebuilt with it, and reading the table opens only those.
Late lines therefore still count, a line delivered again in a later batch
counts once, and a micro-batch retried after a failure or a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.upsert import DailySalesTable
from tillcast.sources.tables import POS_LINES


def daily_sales_query(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``."""
    table = DailySalesTable(spark, table_dir)
    feed = (
        spark.readStream.schema(POS_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply(f"{batch_id:09d}", batch, kept=True)

    writer = feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_sales_stream(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Process everything now in the feed folder, then return the current table."""
    query = daily_sales_query(spark, feed_dir, table_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    return DailySalesTable(spark, table_dir).read()

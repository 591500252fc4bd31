"""The clean daily feature table, kept current from the document export read as a stream.

Documents arrive in ``updated_at`` order, but a correction may land in any
batch: each micro-batch is applied to a
:class:`~tillcast.operators.upsert.FeatureDocumentTable`, which merges it
into the months that it touches, so the latest
document of each key wins whatever batch carried it. Unkeyable documents are
quarantined per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.upsert import FeatureDocumentTable
from tillcast.sources.tables import FEATURE_DOCS


def feature_document_query(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint_dir: str,
                           catalog: DataFrame, files_per_batch: int = 1, sunday_only: bool = False):
    """Start the stream; returns the ``StreamingQuery``."""
    table = FeatureDocumentTable(spark, table_dir, catalog, sunday_only)
    feed = (
        spark.readStream.schema(FEATURE_DOCS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.apply(f"{batch_id:09d}", batch)
        finally:
            batch.unpersist()

    return (
        feed.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_feature_document_stream(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint_dir: str,
                                catalog: DataFrame, files_per_batch: int = 1,
                                sunday_only: bool = False) -> DataFrame:
    """Process everything now in the feed folder, then return the clean table."""
    query = feature_document_query(spark, feed_dir, table_dir, checkpoint_dir, catalog, files_per_batch,
                                   sunday_only)
    query.awaitTermination()
    return FeatureDocumentTable(spark, table_dir, catalog, sunday_only).read()

"""Prepare a document corpus for training: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, folder): the documents that the stage before
kept and the folder of the other tables. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import run_dir
from tillcast.llm import boilerplate, decontamination, near_duplicates, quality, sentence_pieces
from tillcast.llm.batches import read_table
from tillcast.llm.queries import good_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are more likely badly written or toxic than not."""
    scored = quality.score_quality(docs, good_documents(read_table(spark, folder, "labels")))
    return scored.where(F.col("quality_score") >= 0.5).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that a source repeats, and documents that had nothing else."""
    cleaned = boilerplate.drop_lines(docs, dropped="_dropped").where((F.col("_dropped") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = near_duplicates.group(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents into piece ids, with the text that these decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode(docs.select("doc_id", "text"), model, decoded="text").select("doc_id", "piece_ids", "text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("piece encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before wrote."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

"""Each text operator applied to the whole of its table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import run_dir
from tillcast.llm import (
    boilerplate, decontamination, language, language_model, near_duplicates, packing, pages, quality, sentence_pieces, token_files,
    vector_index)
from tillcast.llm.batches import read_table


def _fold(folds: int, held_out: int):
    """Whether a document belongs to the held-out fold; one without an id doesn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of them."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", _fold(4, 2).alias("held_out"), "text", "lang")
    model = language.fit(docs.where(~F.col("held_out")))
    return language.predict(docs.drop("lang"), model).drop("text")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document as token ids into sequence files and describe each one as read back from them.

    ``tokenizers`` is the folder of tokenizer files, by default that in the
    environment variable TOKENIZER_DIR.
    """
    files = run_dir(spark, "token-files")
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    token_files.write(read_table(spark, folder, "documents"), files, f"{tokenizers}/byte_bpe_50k.json")
    return token_files.read(spark, files).withColumnRenamed("key", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    raw = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return pages.extract(raw).drop("html")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many it lost."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_lines(docs, dropped="dropped_lines")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.group(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item, of any length, found in a document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"), min_words=1)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.first_word", "leak.edits")


def good_documents(labels: DataFrame) -> DataFrame:
    """Labels of documents fit for training: well written and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is fit for training, and whether it is more likely than not."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    scored = quality.score_quality(docs, good_documents(read_table(spark, folder, "labels")))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("accepted"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", _fold(5, 1).alias("held_out"), "text")
    model = language_model.fit(docs.where(~F.col("held_out")))
    return language_model.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_index.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with the text that these decode to."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentence_pieces.encode(docs, model, decoded="text").select("doc_id", "piece_ids", "text")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    packed = packing.pack(docs, run_dir(spark, "packed"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

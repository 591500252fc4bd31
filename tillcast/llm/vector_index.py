"""Nearest vectors by multi-index hashing over learned binary codes.

A rotation learned from a bounded sample (iterative quantisation) turns every
vector into ``BITS`` sign bits. The code is cut into bytes, and each byte is
indexed: a code within Hamming distance r of a query has at least one byte
within r // 8 of the query's, so looking up the near values of each byte finds
every code within the radius. Those are ranked by their exact inner product.

The radius is the smallest at which the sample's own searches reach the wanted
recall. Neighbours in the whole table are at least as near as in the sample.
A query that finds too few vectors is searched again without a radius.

Vectors that are null, zero, of another length than most, or that hold a null
or non-finite component take no part. Rows with the same id count as one, with
the smallest of their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import work_dir

BITS = 64
BLOCK = 12_000
_BYTES = BITS // 8
_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass(frozen=True)
class Codes:
    """How vectors become codes, and the search radius. ``longest`` is the largest norm of any vector."""

    projection: np.ndarray
    center: np.ndarray
    longest: float
    radius: int

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of bytes."""
        return np.packbits((_lifted(vectors, self.longest, queries) - self.center) @ self.projection > 0, axis=1)


def _lifted(vectors: np.ndarray, longest: float, queries: bool) -> np.ndarray:
    """Vectors of unit length whose angles order as the inner products do."""
    norms = np.linalg.norm(vectors, axis=1)
    if queries:
        return np.column_stack([vectors / norms[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors / longest, np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))])


def fit(sample: np.ndarray, longest: float, k: int = 20, recall: float = 0.97, turns: int = 30) -> Codes:
    """Learn the rotation and the radius from sample vectors."""
    random = np.random.default_rng(11)
    lifted = _lifted(sample, longest, False)
    center = lifted.mean(axis=0)
    centred = lifted - center
    if centred.shape[1] > BITS:
        frame = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :BITS]
    else:
        frame = random.standard_normal((centred.shape[1], BITS))
    reduced = centred @ frame
    rotation = np.linalg.qr(random.standard_normal((BITS, BITS)))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation > 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    codes = Codes(frame @ rotation, center, longest, BITS)
    chosen = random.permutation(len(sample))[:300]
    near = np.argsort(-(sample[chosen] @ sample.T), axis=1)[:, 1:k + 1]
    found = np.bitwise_count(codes.encode(sample[chosen], True)[:, None, :] ^ codes.encode(sample)[near]).sum(axis=2)
    radius = int(np.quantile(found, recall, method="higher")) if found.size else BITS
    return Codes(codes.projection, center, longest, radius)


def search(codes: Codes, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           k: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a block for each query: query ids, vector ids and inner products."""
    own = codes.encode(vectors)
    places = [np.packbits((_DISTANCE <= radius // _BYTES)[:, own[:, j]], axis=1) for j in range(_BYTES)]
    out = []
    for at in range(0, len(queries), 256):
        some, names = queries[at:at + 256], query_ids[at:at + 256]
        wanted = codes.encode(some, True)
        near = places[0][wanted[:, 0]]
        for j in range(1, _BYTES):
            near = near | places[j][wanted[:, j]]
        q, v = np.nonzero(np.unpackbits(near, axis=1, count=len(ids)))
        keep = (np.bitwise_count(wanted.view(np.uint64)[q, 0] ^ own.view(np.uint64)[v, 0]) <= radius) & (names[q] != ids[v])
        q, v = q[keep], v[keep]
        score = np.concatenate([np.zeros(0)] + [
            np.einsum("ij,ij->i", some[q[i:i + 50_000]], vectors[v[i:i + 50_000]]) for i in range(0, len(q), 50_000)])
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.searchsorted(q, np.arange(len(some)))
        best = np.arange(len(q)) - first[q] < k
        out.append((names[q[best]], ids[v[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _packed(rows: DataFrame, groups: int, name: str) -> DataFrame:
    """Rows of (id, vector) gathered into groups of about ``BLOCK`` vectors: the group's number, ids and vectors."""
    return (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias(f"{name}_group"))
            .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
            .select(f"{name}_group", F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors")))


def nearest(table: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 20,
            sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the vector's ``key`` and ``score``;
    ties go to the smaller id. The codes are learned from about ``sample_rows``
    rows; every row is indexed.
    """
    spark = table.sparkSession
    work_dir(spark)
    whole = F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = (table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
            .where(whole & F.col("id").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    if size is None:
        return empty
    rows = rows.where(F.size("vector") == size["size"]).checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(int(min(1.0, sample_rows / count) * (1 << 30)))
    sample = np.array([r["vector"] for r in rows.where(draw).select("vector").collect()]).reshape(-1, size["size"])
    if not asking or not len(sample):
        return empty
    codes = spark.sparkContext.broadcast(fit(sample, longest, k))

    groups = -(-count // BLOCK)
    blocks = _packed(rows, groups, "own")

    def scan(queries: DataFrame, asking: int, radius: int) -> DataFrame:
        """Search every group of vectors for every group of queries."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    ids, vectors, asked, wanted = (batch.column(c)[row].values.to_numpy() for c in (
                        "own_ids", "own_vectors", "asking_ids", "asking_vectors"))
                    found = search(codes.value, ids, vectors.reshape(len(ids), -1), asked, wanted.reshape(len(asked), -1), k, radius)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

        asked = _packed(queries, -(-asking // BLOCK), "asking").withColumn(
            "own_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        return blocks.join(asked, "own_group").mapInArrow(run, "query_id long, id long, score double")

    queries = rows.where("asks")
    found = scan(queries, asking, codes.value.radius).checkpoint()
    few = (queries.join(found.groupBy(F.col("query_id").alias("id")).count(), "id", "left")
           .where(F.coalesce("count", F.lit(0)) < min(k, count - 1)).select("id", "vector").checkpoint())
    if missing := few.count():
        again = scan(few, missing, BITS)
        found = found.join(few, found["query_id"] == few["id"], "left_anti").union(again)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))

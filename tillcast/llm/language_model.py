"""A hashed maximum-entropy language model over whole documents.

Tokens are the lower-cased words of a text and one end token. The chance of a
known word is the product of three: the chance of its class, of its ending
within the class, and of the word among the words with that ending. The first
two are softmaxes over hashed features of the words before it (each of the last
two, skipping the other, and both together); the third is the word's share of
the corpus. Words never seen in training share the chance of an unseen word as
Good and Turing estimate it, so the chances of all outcomes add up to one.

Every task learns from its own part of the corpus by gradient steps, starting
from the weights so far; the parts are then averaged, each row of weights by
how often its feature occurred. Each document teaches in one of ``ROUNDS``
rounds.

Word counts cover the whole corpus and stay distributed. The most frequent
words go to every task; rarer ones are looked up by a join. A null text is an
empty one: a single end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import run_dir
from tillcast.llm import words as w
from tillcast.llm.batches import pieces

CLASSES = 32
ENDINGS = 32  # in each class
ROUNDS = 2
FREQUENT_WORDS = 1 << 18
END = np.uint64(1)
_CLASS_ROWS = 1 << 13
_ENDING_ROWS = 1 << 15
_ROWS = _CLASS_ROWS + _ENDING_ROWS
_PART = 1 << 10
_STEP = 1 << 13


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, the ending number of each token, and where each text begins."""
    found = w.words(texts)
    data, _ = w.text_bytes(texts)
    last = np.zeros(len(found.hashes), np.uint64)
    for k in range(1, 4):
        at = found.ends - k
        byte = data[np.maximum(at, 0)].astype(np.uint64)
        byte = np.where((byte >= 65) & (byte <= 90), byte + np.uint64(32), byte)
        last = last * np.uint64(256) + np.where(at >= found.starts, byte, np.uint64(0))
    endings = 1 + (w.mix(last) % np.uint64(CLASSES * ENDINGS - 1)).astype(np.int64)
    where = found.bounds[1:]
    return np.insert(found.hashes, where, END), np.insert(endings, where, 0), found.bounds + np.arange(len(found.bounds))


def _features(endings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash for each token and feature of what stands before it."""
    one, two = np.append(0, endings[:-1]), np.append([0, 0], endings[:-2])[:len(endings)]
    begins = bounds[:-1]
    one[begins] = two[begins] = 0
    two[np.minimum(begins + 1, len(two) - 1)] = 0
    both = w.mix((one * 1024 + two).astype(np.uint64))
    return np.stack([w.mix(one.astype(np.uint64) + np.uint64(1 << 20)), w.mix(two.astype(np.uint64) + np.uint64(1 << 21)),
                     both], axis=1)


def _rows(features: np.ndarray, classes: np.ndarray | None) -> np.ndarray:
    """The rows of weights for the features: to choose a class, or an ending within the given one."""
    if classes is None:
        return (features & np.uint64(_CLASS_ROWS - 1)).astype(np.int64)
    mixed = (features ^ (classes[:, None].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD1342543DE82EF95)
    return _CLASS_ROWS + (mixed >> np.uint64(64 - 15)).astype(np.int64)


def _softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = weights[rows[:, 0]]
    for k in range(1, rows.shape[1]):
        total += weights[rows[:, k]]
    total -= total.max(axis=1, keepdims=True)
    np.exp(total, out=total)
    return total / total.sum(axis=1, keepdims=True)


def _learn(weights: np.ndarray, squares: np.ndarray, seen: np.ndarray, rows: np.ndarray, wanted: np.ndarray, rate: float) -> None:
    """One gradient step on some tokens."""
    error = _softmax(weights, rows)
    error[np.arange(len(wanted)), wanted] -= 1
    flat = rows.ravel()
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    ordered = flat[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    touched = ordered[first]
    slope = np.add.reduceat(np.ascontiguousarray(error.T)[:, order // rows.shape[1]], first, axis=1).T
    squares[touched] += (slope ** 2).mean(axis=1)
    seen[touched] += np.diff(np.append(first, len(flat)))
    weights[touched] -= rate * slope / np.sqrt(squares[touched])[:, None]


def _train(docs: DataFrame, weights: np.ndarray, rate: float) -> np.ndarray:
    """Weights after one pass over ``docs``."""
    start = docs.sparkSession.sparkContext.broadcast(weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = start.value.copy(), np.full(_ROWS, 1e-4, np.float32), np.zeros(_ROWS, np.float32)
        for batch in batches:
            for part in pieces(batch, 0):
                _, endings, bounds = tokens(part.column(0))
                features = _features(endings, bounds)
                for at in range(0, len(endings), _STEP):
                    some, ending = features[at:at + _STEP], endings[at:at + _STEP]
                    _learn(own, squares, seen, _rows(some, None), ending // ENDINGS, rate)
                    _learn(own, squares, seen, _rows(some, ending // ENDINGS), ending % ENDINGS, rate)
        if seen.any():
            total = np.column_stack([own * seen[:, None], seen]).astype(np.float32)
            for k in range(0, _ROWS, _PART):
                yield pa.RecordBatch.from_arrays([pa.array([k // _PART]), pa.array([total[k:k + _PART].tobytes()])], ["part", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, total in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = np.frombuffer(total.as_py(), np.float32)
                sums[part] = sums[part] + total if part in sums else total.astype(np.float64)
        for part, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total.astype(np.float32).tobytes()])], ["part", "total"])

    kind = "part long, total binary"
    out = weights.copy()
    parts = docs.mapInArrow(learn, kind).repartition(_ROWS // _PART, "part").mapInArrow(add, kind).collect()
    for part, total in parts:
        total = np.frombuffer(total, np.float32).reshape(_PART, CLASSES + 1)
        met = total[:, -1] > 0
        out[part * _PART:][:_PART][met] = total[met, :-1] / total[met, -1:]
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in this part of the corpus."""
    found, size = [], 0

    def merged() -> pa.RecordBatch:
        hashes, endings, counts = (np.concatenate(x) for x in zip(*found))
        different, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(inverse, counts, len(different)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(different.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(total)], ["word", "ending", "n"])

    for batch in batches:
        for part in pieces(batch, 0):
            hashes, endings, _ = tokens(part.column(0))
            different, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            found.append((different, endings[first], counts))
            size += len(different)
            if size > 3_000_000:
                yield merged()
                found, size = [], 0
    if found:
        yield merged()


@dataclass(frozen=True)
class LanguageModel:
    """Weights, the log share of each ending, the frequent words with their counts, and corpus totals.

    ``vocabulary`` is the table of all words: ``word``, ``ending`` and ``n``.
    """

    weights: np.ndarray
    endings: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int
    unseen: float
    vocabulary: DataFrame


def fit(docs: DataFrame, text: str = "text", rate: float = 0.5) -> LanguageModel:
    """Count the words of ``docs`` and train the model on them."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    texts = docs.select(F.col(text).alias("text"))
    (texts.mapInArrow(_count, "word long, ending int, n long").groupBy("word")
     .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(f"{folder}/vocabulary"))
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    total, different, once = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()

    # The words that occur at least 2^k times, for the smallest k that leaves few enough of them.
    sizes = dict(vocabulary.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    k = next(k for k in range(65) if sum(n for size, n in sizes.items() if size >= k) <= FREQUENT_WORDS)
    frequent = vocabulary.where(F.col("n") >= 2 ** k).select("word", "n").toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    shares = np.ones(CLASSES * ENDINGS)
    for ending, n in vocabulary.groupBy("ending").agg(F.sum("n")).collect():
        shares[ending] = n

    weights = np.zeros((_ROWS, CLASSES), np.float32)
    for turn in range(ROUNDS):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        weights = _train(part, weights, rate / (turn + 1))
    unseen = min(max(once, 1) / max(total, 2), 0.5)
    return LanguageModel(weights, np.log10(shares), words[order], frequent["n"].to_numpy()[order], total, different, unseen, vocabulary)


def log_chances(endings: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log10 chance of each token's class and ending."""
    features, out = _features(endings, bounds), []
    for at in range(0, len(endings), _STEP):
        some, ending = features[at:at + _STEP], endings[at:at + _STEP]
        place = np.arange(len(ending))
        chance = _softmax(weights, _rows(some, None))[place, ending // ENDINGS].astype(np.float64)
        chance *= _softmax(weights, _rows(some, ending // ENDINGS))[place, ending % ENDINGS]
        out.append(np.log10(np.maximum(chance, 1e-30)))
    return np.concatenate(out) if out else np.zeros(0)


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` less ``text``, with figures for each text.

    ``n_tokens`` and ``n_known`` (seen in training), ``base_score`` (log10
    chance by word counts alone, half a count added to each and to one unseen
    word) and ``score`` (log10 chance by the model).
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model-scores")
    shared = spark.sparkContext.broadcast((model.weights, model.endings, model.frequent, model.counts))
    kept = [f for f in docs.schema if f.name not in (text, "n_tokens", "n_known", "base_score", "score")]
    names = [f.name for f in kept]
    smooth = float(np.log10(model.tokens + 0.5 * (model.words + 1)))
    seen = float(np.log10(1 - model.unseen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, shares, frequent, counts = shared.value
        for batch in batches:
            for part in pieces(batch, text):
                hashes, endings, bounds = tokens(part.column(text))
                chances = log_chances(endings, bounds, weights) - shares[endings] + seen
                at = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
                common = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
                n = counts[at[common]]
                sums = np.zeros((3, len(hashes) + 1))
                sums[0, 1:][common] = 1
                sums[1, 1:][common] = np.log10(n + 0.5) - smooth
                sums[2, 1:][common] = chances[common] + np.log10(n)
                known, base, scores = np.diff(np.cumsum(sums, axis=1)[:, bounds], axis=1)
                rare = np.flatnonzero(~common)
                cuts = np.searchsorted(rare, bounds).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x))
                         for x in (hashes[rare].view(np.int64), chances[rare].astype(np.float32))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [pa.array(np.diff(bounds)), pa.array(known.round().astype(np.int64)),
                                                       pa.array(base), pa.array(scores), *lists],
                    [*names, "n_tokens", "n_known", "base_score", "score", "_rare", "_chances"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    (docs.mapInArrow(run, f"{fields + ', ' if kept else ''}n_tokens long, n_known long, base_score double, score double, "
                          "_rare array<long>, _chances array<float>")
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")

    found = (rows.select("_row", F.explode(F.arrays_zip("_rare", "_chances")).alias("x"))
             .select("_row", F.col("x._rare").alias("word"), F.col("x._chances").alias("chance"))
             .join(model.vocabulary.select("word", "n"), "word", "left")
             .groupBy("_row").agg(
                 F.count("n").alias("_known"),
                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - smooth).alias("_base"),
                 F.sum(F.when(F.col("n").isNull(), float(np.log10(model.unseen))).otherwise(F.col("chance") + F.log10("n"))).alias("_score")))
    return rows.drop("_rare", "_chances").join(found, "_row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
        "base_score": F.col("base_score") + F.coalesce("_base", F.lit(0.0)),
        "score": F.col("score") + F.coalesce("_score", F.lit(0.0)),
    }).drop("_row", "_known", "_base", "_score")

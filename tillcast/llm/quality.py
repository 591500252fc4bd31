"""Quality classifier by co-training a text view and a metadata view.

One classifier sees only which words a text has; the other sees only metadata:
source, language, length and layout (line lengths, shares of capitals, digits,
symbols and repeated words). Over a few rounds each labels the unlabelled
documents it is sure of for the other to learn from. Both are then calibrated
and combined on labelled rows that neither has learned from.

Each view turns a document into a set of numbered traits, and its classifier is
a logistic regression over them: a document's score is the sum of the weights
of its traits. Null and empty texts have metadata traits only. Without labelled
rows of both kinds nothing can be learned and every document scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as w
from tillcast.llm.batches import add_columns, pieces

WORD_TRAITS = 1 << 18
PAGE_TRAITS = 1 << 14
_KINDS = np.zeros((3, 256), bool)  # capitals, digits, symbols
_KINDS[0, 65:91] = _KINDS[1, 48:58] = True
_KINDS[2, [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"-?()"]] = True


@dataclass(frozen=True)
class Traits:
    """The traits of some documents laid end to end, and where each document's begin."""

    numbers: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(rows: list[np.ndarray]) -> Traits:
        sizes = [len(r) for r in rows]
        return Traits(np.concatenate(rows) if rows else np.zeros(0, np.int64), np.concatenate([[0], np.cumsum(sizes, dtype=int)]))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.append(0.0, np.cumsum(weights[self.numbers], dtype=np.float64))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def traits(texts: pa.Array, metadata: list[list]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Word traits and page traits of each document; ``metadata`` holds the values of each metadata column."""
    found = w.words(texts)
    data, offsets = w.text_bytes(texts)
    size = np.maximum(1, np.diff(offsets))
    counts = []
    for kind in [*_KINDS, np.arange(256) == 10]:
        total = np.append(0, np.cumsum(kind[data], dtype=np.int64))
        counts.append(total[offsets[1:]] - total[offsets[:-1]])
    word_traits, page_traits = [], []
    for i in range(len(texts)):
        own = found.of(i)
        different = np.unique(own)
        word_traits.append(np.unique(different >> np.uint64(64 - 18)).astype(np.int64))
        shares = [int(20 * c[i] / size[i]) for c in counts[:3]]
        lengths = [int(2 * np.log2(1 + len(own))), int(2 * np.log2(size[i] / (1 + counts[3][i]))),
                   int(2 * size[i] / max(1, len(own))), int(20 * len(different) / max(1, len(own)))]
        values = [*shares, *lengths, *(column[i] for column in metadata)]
        keys = pa.array([f"{k}={v}" for k, v in enumerate(values)])
        page_traits.append((w.words(keys).hashes[:len(values)] >> np.uint64(64 - 14)).astype(np.int64))
    return word_traits, page_traits


def regress(rows: Traits, good: np.ndarray, size: int, turns: int = 60, step: float = 0.3, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant. Both labels weigh the same in total."""
    weights, squares = np.zeros(size + 1), np.full(size + 1, 1e-8)
    balance = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(good)
    owners = np.repeat(np.arange(len(good)), np.diff(rows.bounds))
    for _ in range(turns):
        error = balance * (_chance(rows.sums(weights) + weights[-1]) - good)
        slope = np.bincount(rows.numbers, error[owners], size + 1) + decay * len(good) * weights
        slope[-1] = error.sum()
        squares += slope ** 2
        weights -= step * slope / np.sqrt(squares)
    return weights


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def co_train(views: list[list[np.ndarray]], sizes: list[int], labels: np.ndarray, rounds: int = 3, sure: float = 0.95,
             share: float = 0.1) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights for each view, and those that combine their scores.

    ``labels`` is 1, 0 or -1 for unknown. In each round a view passes on at
    most ``share`` of the unlabelled documents, the ones it is surest of.
    """
    known = np.flatnonzero(labels >= 0)
    held = known[::5]
    taught = [{int(i): bool(labels[i]) for i in np.setdiff1d(known, held)} for _ in views]
    unknown = np.flatnonzero(labels < 0)
    weights: list[np.ndarray] = []
    for turn in range(rounds + 1):
        weights = [regress(Traits.of([rows[i] for i in lesson]), np.array(list(lesson.values()), bool), size)
                   for rows, lesson, size in zip(views, taught, sizes)]
        if turn == rounds or not len(unknown):
            break
        for k, rows in enumerate(views):
            chance = _chance(Traits.of([rows[i] for i in unknown]).sums(weights[k]) + weights[k][-1])
            confidence = np.maximum(chance, 1 - chance)
            for i in np.argsort(-confidence, kind="stable")[:int(share * len(unknown))]:
                if confidence[i] >= sure:
                    taught[1 - k].setdefault(int(unknown[i]), bool(chance[i] > 0.5))
    scores = np.column_stack([Traits.of([rows[i] for i in held]).sums(x) + x[-1] for rows, x in zip(views, weights)] + [np.ones(len(held))])
    return weights, _calibrate(scores, labels[held] == 1)


def _calibrate(scores: np.ndarray, good: np.ndarray, turns: int = 30) -> np.ndarray:
    """Logistic regression of the labels on the views' scores, by Newton's method with a small penalty."""
    out = np.zeros(scores.shape[1])
    for _ in range(turns):
        chance = _chance(scores @ out)
        bend = scores.T @ (scores * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(len(out))
        out = out - np.linalg.solve(bend, scores.T @ (chance - good) + 0.1 * out)
    return out


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "good",
                  metadata: tuple[str, ...] = ("source", "lang"), sample_rows: int = 6000) -> DataFrame:
    """``docs`` with ``quality_score``, the chance from 0 to 1 that a document is good.

    ``labels`` has ``key`` and the boolean ``good``; documents with labels of
    both kinds or null ones count as unlabelled. The classifiers learn from
    about ``sample_rows`` labelled and as many unlabelled documents, a fixed
    pseudo-random choice; only these reach the session.
    """
    spark = docs.sparkSession
    labels = (labels.select(F.col(key).alias("id"), F.col(good).cast("int").alias("good")).dropna()
              .groupBy("id").agg(F.min("good").alias("good"), F.max("good").alias("most")).where("good = most").drop("most"))
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    ids = docs.select(F.col(key).alias("id"))
    chosen = labels.where(draw < sample_rows / max(1, labels.count()))
    pool = ids.where(draw < sample_rows / max(1, ids.count())).distinct().join(labels, "id", "left_anti")
    chosen = chosen.union(pool.select("id", F.lit(-1).alias("good")))
    columns = [text, *metadata]

    def both(batch: pa.RecordBatch) -> tuple[list, list]:
        words, page = [], []
        for part in pieces(batch, text):
            a, b = traits(part.column(text), [part.column(c).to_pylist() for c in metadata])
            words, page = words + a, page + b
        return words, page

    rows = docs.select(F.col(key).alias("id"), *columns).join(F.broadcast(chosen), "id").select("good", *columns)
    sample = add_columns(rows, "words array<int>, page array<int>", both, text).select("good", "words", "page").toArrow()
    known = np.array(sample["good"].to_pylist(), int)
    if not {0, 1} <= set(known.tolist()):
        return docs.withColumn("quality_score", F.lit(0.5))
    views = [[np.asarray(x.values.to_numpy(), np.int64) for x in sample[c]] for c in ("words", "page")]
    weights, mixed = co_train(views, [WORD_TRAITS, PAGE_TRAITS], known)
    model = spark.sparkContext.broadcast(([x.astype(np.float32) for x in weights], mixed))

    def compute(batch: pa.RecordBatch) -> list:
        weights, mixed = model.value
        scores = [Traits.of(rows).sums(x) + x[-1] for rows, x in zip(both(batch), weights)]
        return [_chance(np.column_stack([*scores, np.ones(len(batch))]) @ mixed)]

    return add_columns(docs, "quality_score double", compute, text)

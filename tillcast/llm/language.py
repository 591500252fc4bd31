"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts one- to three-character runs per language, each hashed to one
of ``BUCKETS`` cells. The table of log-probabilities (cells x languages) goes
to every task, which scores whole batches of texts with a few array lookups
per character.

Rows with a null language or text teach nothing. A text that is null or has no
letter is ``und`` with score 0; so is every text when no row could be learned
from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import add_columns

BUCKETS = 1 << 16
UNKNOWN = "und"
_PIECE = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their log priors, and log-probabilities by n-gram cell and language."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def _cells(codes: np.ndarray) -> list[np.ndarray]:
    """Cells of the one-, two- and three-character runs that end at each place from the third on."""
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    one = c * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    two = one ^ (b * np.uint32(0x85EBCA77) + np.uint32(0x165667B1))
    three = two ^ (a * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F))
    return [((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16) for x in (one, two, three)]


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts as code points in pieces of bounded size: text numbers, codes, and first and last place of each.

    Every part is preceded by the two characters before it (spaces at the
    start of a text), so that a long text cut into parts loses no run.
    """
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        text = "  " + (text or "").lower()
        for at in range(2, len(text), _PIECE):
            part = text[at - 2:at + _PIECE]
            owners.append(i)
            parts.append(part)
            size += len(part)
            if size >= _PIECE:
                yield _piece(owners, parts)
                owners, parts, size = [], [], 0
    if parts:
        yield _piece(owners, parts)


def _piece(owners: list[int], parts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(p) for p in parts]) - 2
    starts = np.concatenate([[0], ends[:-1] + 2])
    return owners, codes, np.stack([starts, ends], axis=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for owners, codes, spans in _pieces(batch.column(1).to_pylist()):
            cells = _cells(codes)
            for i, (a, b) in zip(owners, spans):
                total = counts.setdefault(languages[i], np.zeros(BUCKETS, np.int64))
                for x in cells:
                    if b - a > BUCKETS:
                        total += np.bincount(x[a:b], minlength=BUCKETS)
                    else:
                        np.add.at(total, x[a:b], 1)
    for language, total in counts.items():
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(cells)), pa.array(cells.astype(np.int32)), pa.array(total[cells])],
            ["language", "cell", "n"])


def fit(docs: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 5000,
        max_languages: int = 500, smoothing: float = 0.5) -> LanguageModel:
    """Learn from about ``rows_per_language`` rows of each of the ``max_languages`` most common languages.

    The rows are a fixed pseudo-random choice by their content. What reaches
    the session is at most ``BUCKETS`` counts a language.
    """
    rows = docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    sizes = {r["language"]: r["count"] for r in
             rows.groupBy("language").count().orderBy(F.desc("count"), "language").limit(max_languages).collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = (rows.where(draw < F.try_element_at(shares, F.col("language")))
              .mapInArrow(_count, "language string, cell int, n long")
              .groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sizes)
    table = np.full((BUCKETS, len(names)), smoothing)
    table[counts["cell"], np.searchsorted(names, counts["language"].astype(str))] += counts["n"]
    priors = np.array([sizes[k] for k in names], float)
    return LanguageModel(names, np.log(priors / priors.sum()), np.log(table / table.sum(axis=0)).astype(np.float32))


def score_texts(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Log joint probability of each text and language."""
    total = np.tile(model.priors, (len(texts), 1))
    for owners, codes, spans in _pieces(texts):
        one, two, three = _cells(codes)
        for k in range(len(model.languages)):
            weights = model.weights[:, k]
            logs = np.append(weights[one] + weights[two] + weights[three], np.float32(0)).astype(np.float64)
            np.add.at(total[:, k], owners, np.add.reduceat(logs, spans.ravel())[::2])
    return total


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the model's probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.priors, np.asfortranarray(model.weights)))

    def compute(batch: pa.RecordBatch) -> list:
        fitted = LanguageModel(*shared.value)
        texts = batch.column(text).to_pylist()
        known = np.array([bool(fitted.languages) and any(map(str.isalpha, t or "")) for t in texts], bool)
        if not known.any():
            return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
        logs = score_texts(texts, fitted)
        best = logs.argmax(axis=1)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return [[fitted.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], np.where(known, 1 / odds, 0.0)]

    return add_columns(docs, "lang_pred string, score double", compute)

"""Whitening of vectors: centred, decorrelated, and with unit variance along every component.

The principal components come from an incremental eigendecomposition. Each
partition keeps the eigenvalues and eigenvectors of its vectors' scatter
matrix and updates them one centred row at a time: adding a row's outer product
moves every eigenvalue to a root of a secular equation, and entries that it
doesn't touch are deflated, that is, left as they are. A block of vectors is
first turned into a triangular factor with the same scatter, so it costs as many
updates as a vector has entries. Two spectra are combined by the same updates:
one for every scaled eigenvector of the smaller one, one for the distance of
the means. A last pass over all vectors measures their covariance in the basis
found and solves that small problem exactly (Rayleigh-Ritz), which removes the
rounding of the updates.

Rows whose vector is null, holds null or non-finite entries, or has another
length than most take no part: they are not in the statistics and get null.
Repeated rows count each time. Components without variance are left out, so a
table of equal vectors, or an empty one, has none. Components of equal variance
are any basis of the space that they span.

Memory in a task is one batch of vectors and a few square matrices of their
length; the driver receives one such matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.batches import add_columns

EPS = np.finfo(float).eps
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned: exact ``sums`` of ``count`` vectors, component variances (falling) and
    the components as columns. ``total`` is the variance over all entries."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the variance."""
        return self.values / self.total

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.count, self.sums) @ self.components / np.sqrt(self.values)


def centred(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean. Its whole part goes first, which keeps every digit of large whole numbers."""
    whole = sums // count
    return (vectors - whole).astype(float) - (sums - whole * count) / count


def _roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the rising poles.

    Returned as the nearest pole's index and the distance from it, as the
    eigenvectors need differences from the poles to full precision.
    """
    size = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    gaps = poles[None, :] - poles[:, None]
    middle = (upper - poles) / 2
    with np.errstate(all="ignore"):
        right = 1 + (weights / (gaps - middle[:, None])).sum(1) < 0
        right[-1] = False
        near = np.arange(size) + right
        gaps = gaps[near]
        low, high = np.where(right, -middle, 0.0), np.where(right, 0.0, np.where(np.arange(size) == size - 1, upper - poles, middle))
        last = upper - poles[near]  # the upper end of each interval, from the nearest pole
        first = poles - poles[near]
        at = (low + high) / 2
        below = np.tri(size, dtype=float)
        for _ in range(80):
            delta = gaps - at[:, None]
            terms = weights / delta
            value = 1 + terms.sum(1)
            low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
            found = np.abs(value) <= 4 * EPS * size * (1 + np.abs(terms).sum(1))
            if found.all():
                break
            # Interpolate by one pole at each end of the interval, matching value and slopes.
            slopes = terms / delta
            left = (slopes * below).sum(1)
            other = slopes.sum(1) - left
            a, b = first - at, last - at
            c = value - a * left - b * other
            p = (a + b) * value - a * b * (left + other)
            q = a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            moved = at + step
            inside = (moved > low) & (moved < high)  # false for nan
            following = np.where(found, at, np.where(inside, moved, (low + high) / 2))
            if np.array_equal(following, at):
                break
            at = following
    return near, at


def add_outer_product(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues (rising) and eigenvectors of a symmetric matrix after ``row``'s outer product is added."""
    part = row @ vectors
    size = part @ part
    scale = max(values[-1], size)
    if size == 0:
        return values, vectors
    small = 8 * EPS * scale
    values, vectors = values.copy(), vectors.copy()
    # Of equal eigenvalues one takes the whole of the row's part, by a rotation in their common space.
    for i in np.flatnonzero(np.diff(values) <= small):
        length = math.hypot(part[i], part[i + 1])
        if length and part[i]:
            cos, sin = part[i + 1] / length, part[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
            part[i], part[i + 1] = 0.0, length
    moving = np.abs(part) * math.sqrt(size) > small
    poles, weights = values[moving], part[moving] ** 2
    if not len(poles):
        return values, vectors
    near, distance = _roots(poles, weights)
    # Differences of poles (rows) and roots (columns).
    delta = (poles[:, None] - poles[near][None, :]) - distance[None, :]
    # The row whose update has exactly these roots: eigenvectors from it are orthogonal to full precision.
    ratios = -delta
    between = poles[None, :] - poles[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(ratios / between, axis=1)))
    turned = np.copysign(exact, part[moving])[:, None] / delta
    turned /= np.linalg.norm(turned, axis=0)
    values[moving] = poles[near] + distance
    vectors[:, moving] = vectors[:, moving] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, sums and the eigendecomposition of the scatter matrix of some vectors."""

    def __init__(self, count: int, sums: np.ndarray, values: np.ndarray | None = None, vectors: np.ndarray | None = None):
        self.count, self.sums = count, sums
        self.values = np.zeros(len(sums)) if values is None else values
        self.vectors = np.eye(len(sums)) if vectors is None else vectors

    def _update(self, rows: np.ndarray) -> None:
        for row in rows:
            self.values, self.vectors = add_outer_product(self.values, self.vectors, row)

    def _move(self, count: int, sums: np.ndarray) -> None:
        """Count in the distance between the means of two sets of vectors."""
        if self.count and count:
            weight = math.sqrt(self.count * count / (self.count + count))
            self._update(weight * (self.sums / self.count - sums / count)[None, :])
        self.count, self.sums = self.count + count, self.sums + sums

    def add(self, block: np.ndarray) -> None:
        sums = block.sum(0)
        self._update(np.linalg.qr(centred(block, len(block), sums), mode="r"))
        self._move(len(block), sums)

    def merge(self, other: Spectrum) -> None:
        self._update((np.sqrt(np.maximum(other.values, 0)) * other.vectors).T)
        self._move(other.count, other.sums)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _kind(df: DataFrame, vector: str) -> str:
    whole = isinstance(df.schema[vector].dataType.elementType, T.IntegralType)
    return "bigint" if whole else "double"


def _reduced(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
             merge: Callable[[Iterator[pa.RecordBatch]], Iterator[list]], schema: str):
    """One row made by ``run`` from each partition, merged into one over three levels; None without rows."""

    def batches(work):
        def made(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in work(source):
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names)
        return made

    names = T.StructType.fromDDL(schema).names
    out = df.mapInArrow(batches(run), schema)
    for parts in (64, 8, 1):
        out = out.repartition(parts).mapInArrow(batches(merge), schema)
    return out.first()


def usable(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector can take part."""
    x = F.col(vector)
    fine = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e.cast("double")) & (F.abs(e.cast("double")) < float("inf")))
    rows = df.where(x.isNotNull() & (F.size(x) > 0) & fine)
    most = rows.groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(x) == most.n) if most else rows


def _spectrum(rows: DataFrame, vector: str) -> Spectrum | None:
    kind = _kind(rows, vector)
    dtype = np.int64 if kind == "bigint" else float

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        found = None
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = _matrix(batch.column(0)[at:at + BLOCK]).astype(dtype)
                found = found or Spectrum(0, np.zeros(block.shape[1], dtype))
                found.add(block)
        if found:
            yield [found.count, found.sums, found.values, found.vectors.ravel()]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        found = None
        for batch in batches:
            for count, sums, values, vectors in zip(*batch.columns):
                sums, values = (x.values.to_numpy() for x in (sums, values))
                other = Spectrum(count.as_py(), sums, values, vectors.values.to_numpy().reshape(len(sums), -1))
                if found:
                    found.merge(other)
                else:
                    found = other
        if found:
            yield [found.count, found.sums, found.values, found.vectors.ravel()]

    row = _reduced(rows.select(vector), decompose, merge,
                   f"count bigint, sums array<{kind}>, values array<double>, vectors array<double>")
    if row is None:
        return None
    size = len(row.sums)
    return Spectrum(row["count"], np.array(row.sums, dtype), np.array(row["values"]), np.array(row.vectors).reshape(size, size))


def products(df: DataFrame, vector: str, prepare: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> np.ndarray | None:
    """The sum of the outer products of all vectors, each first changed by ``prepare``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = 0.0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = prepare(_matrix(batch.column(0)[at:at + BLOCK]))
                total = total + block.T @ block
        if not isinstance(total, float):
            yield [total.ravel()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = 0.0
        for batch in batches:
            if len(batch):
                total = total + _matrix(batch.column(0)).sum(0)
        if not isinstance(total, float):
            yield [total]

    row = _reduced(df.select(vector), measure, add, "total array<double>")
    if row is None:
        return None
    size = math.isqrt(len(row.total))
    return np.array(row.total).reshape(size, size)


def fit(df: DataFrame, vector: str = "embedding") -> Whitening:
    """Learn the mean and the principal components of all usable vectors."""
    rows = usable(df, vector)
    found = _spectrum(rows, vector)
    if found is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    count, sums, basis = found.count, found.sums, found.vectors
    small = products(rows, vector, lambda x: centred(x, count, sums) @ basis) / count
    values, turn = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(values) * EPS * max(values.max(), 0)]
    return Whitening(count, sums, values[order], basis @ turn[:, order], float(np.trace(small)))


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding", column: str = "whitened",
           components: int | None = None) -> DataFrame:
    """``df`` with the whitened vector: its first ``components`` entries, by default all."""
    size, most = len(model.sums), components
    kept = Whitening(model.count, model.sums, model.values[:most], model.components[:, :most], model.total)

    def run(batch: pa.RecordBatch) -> list:
        vectors = batch.column(vector)
        entries = vectors.flatten()
        lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, int)
        flat = entries.to_numpy(zero_copy_only=False)
        fits = vectors.is_valid().to_numpy(zero_copy_only=False) & (lengths == size) & (size > 0)
        # Null vectors may still hold entries below them; flatten() leaves those out.
        lengths = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), lengths, 0)
        chosen = flat[np.repeat(fits, lengths)].reshape(-1, max(size, 1))
        missing = entries.is_null().to_numpy(zero_copy_only=False)[np.repeat(fits, lengths)].reshape(chosen.shape)
        fine = ~missing.any(1) & np.isfinite(chosen.astype(float)).all(1)
        out = np.empty(len(vectors), object)
        done = kept.apply(chosen[fine].astype(model.sums.dtype)) if fine.any() else np.zeros((0, 0))
        for i, row in zip(np.flatnonzero(fits)[fine], done):
            out[i] = row
        return [pa.array(out, pa.list_(pa.float64()))]

    return add_columns(df, f"{column} array<double>", run)

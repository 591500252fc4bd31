"""Whitening against a plain eigendecomposition, and vectors that can't take part."""

from __future__ import annotations

import numpy as np
import pytest

from tillcast.llm import whitening


def _plain(vectors):
    """Variances and whitened vectors by numpy alone."""
    centred = vectors - vectors.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(vectors))
    return values[::-1], centred @ basis[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300))


@pytest.mark.parametrize("kind", ["floats", "whole numbers", "zeros and ones", "one direction at a time"])
def test_added_outer_products_keep_the_decomposition(kind):
    rng = np.random.default_rng(1)
    size = 12
    rows = {"floats": rng.normal(size=(40, size)) * 10.0 ** rng.integers(-3, 3, (40, 1)),
            "whole numbers": rng.integers(-9, 9, (40, size)).astype(float),
            "zeros and ones": rng.integers(0, 2, (40, size)).astype(float),
            "one direction at a time": np.tile(2 * np.eye(size), (3, 1))}[kind]
    values, vectors, matrix = np.zeros(size), np.eye(size), np.zeros((size, size))
    for row in rows:
        values, vectors = whitening.add_outer_product(values, vectors, row)
        matrix += np.outer(row, row)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, matrix, atol=1e-12 * values.max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix), atol=1e-12 * values.max())


def test_merged_spectra_are_those_of_all_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(0, 50, (300, 6)) + 1_000_000
    whole, parts = whitening.Spectrum(0, np.zeros(6, np.int64)), []
    whole.add(vectors)
    for part in np.split(vectors, [10, 11, 200]):
        parts.append(whitening.Spectrum(0, np.zeros(6, np.int64)))
        parts[-1].add(part)
    for other in parts[1:]:
        parts[0].merge(other)
    assert parts[0].count == 300 and (parts[0].sums == vectors.sum(0)).all()
    assert np.allclose(parts[0].values, whole.values, rtol=1e-9)


@pytest.mark.parametrize("offset,kind", [(0.0, "double"), (1_000_000.0, "double"), (1_000_000, "long")])
def test_whitened_table_matches_numpy(spark, offset, kind):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) * 50) + offset
    rows = [(i, [int(x) if kind == "long" else float(x) for x in v]) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, f"id long, embedding array<{kind}>").repartition(5)
    model = whitening.fit(df)
    values, expected = _plain(vectors)
    assert model.count == 400 and np.allclose(model.values, values, rtol=1e-9)
    assert model.explained.sum() == pytest.approx(1)
    found = np.array([r.whitened for r in whitening.whiten(df, model, components=3).orderBy("id").collect()])
    assert np.allclose(np.abs(found), np.abs(expected[:, :3]), atol=1e-7)


def test_unusable_vectors_and_empty_tables(spark):
    nan = float("nan")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [1.0]), (5, []), (6, [3.0, 2.0]), (6, [3.0, 2.0]),
            (7, [float("inf"), 0.0])]
    # A column that has the name of the new one is replaced.
    df = spark.createDataFrame([(*r, "mine") for r in rows], "id long, embedding array<double>, whitened string")
    model = whitening.fit(df)
    assert model.count == 3 and len(model.values) == 1  # the second entry never changes
    out = whitening.whiten(df, model).collect()
    assert sorted(r.id for r in out if r.whitened is not None) == [0, 6, 6]
    for nothing in (df.where("false"), df.where("id = 1")):
        empty = whitening.fit(nothing)
        assert empty.count == 0 and len(empty.values) == 0
        assert all(r.whitened is None for r in whitening.whiten(df, empty).collect())
    same = whitening.fit(df.where("id = 6"))
    assert same.count == 2 and len(same.values) == 0

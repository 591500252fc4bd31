"""Packed sequences: every piece once, no gaps, few sequences, and ids that join to the documents'."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillcast.llm import packing


def _checked(counts):
    """The number of sequences of a plan whose pieces fill them from 0 on without gaps."""
    sequences, runs = packing.plan(counts)
    lengths = np.repeat(np.arange(len(counts)), counts)
    numbers = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = packing.locate(runs, lengths, numbers)
    order = np.lexsort((offset, sequence))
    sequence, offset, ends = sequence[order], offset[order], (offset + lengths)[order]
    first = np.append(True, sequence[1:] != sequence[:-1])
    assert (offset[first] == 0).all() and (offset[~first] == ends[:-1][~first[1:]]).all() and ends.max() < len(counts)
    assert first.sum() == sequences
    return sequences


def test_plans_are_close_to_the_least_possible():
    rng = np.random.default_rng(4)
    for lengths in (rng.integers(1, 257, 5000), rng.lognormal(3, 1, 5000), rng.integers(80, 100, 5000), [256] * 3, [1], [129, 128, 127]):
        counts = np.bincount(np.clip(lengths, 1, 256).astype(int), minlength=257)
        least = -(-int(counts @ np.arange(257)) // 256)
        assert least <= _checked(counts) <= 1.02 * least + 1 or max(lengths) < 100 and _checked(counts) <= 1.2 * least


def test_configurations_beat_best_fit_alone_on_few_sizes():
    # Best fit by falling length puts two of 108 together; with three of 70, 74 and 108 in a sequence less is lost.
    counts = np.zeros(257, np.int64)
    counts[[70, 74, 108]] = 300
    alone = packing._Plan(256)
    for length in (108, 74, 70):
        alone.best_fit(length, 300)
    assert _checked(counts) <= 305 <= alone.sequences


def test_packed_documents_join_to_their_ids(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [None, "", "one two", "one two", "long text " * 300, "a\tb  c\n\n", "<|endoftext|> x", "ünï 中文"] + [f"word {i}" * (i % 9) for i in range(60)]
    rows = [(i // 2, t, "mine") for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    packed = packing.pack(docs, str(tmp_path / "packed"), file, capacity=64)
    plain = Tokenizer.from_file(file)
    expected = sorted((i, [*plain.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, _ in rows)

    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 64
    pieces = packed.collect()
    assert sum(map(len, sequences.values())) == sum(r.length for r in pieces) == sum(len(x) for _, x in expected)
    placed = sorted((r.doc_id, r.piece, r.start, sequences[r.sequence_id][r.offset:r.offset + r.length].tolist()) for r in pieces)
    assert sorted((k, ids) for k, piece, _, ids in placed if piece == 0) == sorted((k, ids[:len(ids) % 64 or 64]) for k, ids in expected)
    long = [p for p in placed if p[0] == 2]
    assert all(len(ids) == 64 for _, piece, _, ids in long if piece)

    empty = packing.pack(docs.where("false"), str(tmp_path / "empty"), file)
    assert empty.isEmpty() and packing.sequences(empty).isEmpty()

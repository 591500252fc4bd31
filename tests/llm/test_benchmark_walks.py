"""The search for benchmark items, against edit distances to every text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tillcast.llm import decontamination, words as w


def _edited(item, places, rng):
    """A copy with one edit at each place."""
    out = list(item)
    for place in sorted(places, reverse=True):
        kind = rng.choice(["insert", "delete", "replace"])
        out[place:place + (kind != "insert")] = [] if kind == "delete" else [f"new{rng.randrange(10 ** 6)}"]
    return out


@pytest.mark.parametrize("spread", [True, False])
@pytest.mark.parametrize("share", [0.1, 0.2])
def test_recall_with_edits_anywhere(share, spread):
    rng = random.Random(5)
    names = [f"w{i}" for i in range(3000)]
    items = [rng.choices(names, k=rng.randint(10, 60)) for _ in range(400)]
    texts = []
    for item in items:
        edits = int(share * len(item))
        # Edits at equal distances leave the shortest unchanged parts.
        places = [(k + 1) * len(item) // (edits + 1) for k in range(edits)] if spread else rng.sample(range(len(item)), edits)
        texts.append(rng.choices(names, k=30) + _edited(item, places, rng) + rng.choices(names, k=30))
    texts = pa.array([" ".join(t) for t in texts])
    known, found = w.words(pa.array([" ".join(x) for x in items])), w.words(texts)
    hashes = [known.of(i) for i in range(len(items))]
    leaks = decontamination.find(texts, hashes, decontamination.index_items(hashes, share), share)
    held = 0
    for i, one in enumerate(leaks):
        assert all(edits == decontamination.edit_distance(hashes[j], found.of(i)) for j, (_, edits) in one.items())
        held += i in one
    assert held >= 0.99 * len(items)


def test_number_of_rounds_follows_the_recall():
    few, many = (decontamination.plan_walks(20, 2, recall)[1] for recall in (0.9, 0.999))
    assert 1 <= few < many
    assert decontamination.plan_walks(10, 5, 0.99)[0] == 1


def test_repeated_items_and_no_items():
    texts = pa.array(["a b c d e f g h i j k l", None, ""])
    item = w.words(texts).of(0)
    index = decontamination.index_items([item, item, item[:4]], 0.1)
    assert decontamination.find(texts, [item, item, item[:4]], index, 0.1) == [{0: (0, 0), 1: (0, 0), 2: (0, 0)}, {}, {}]
    assert decontamination.find(texts, [], decontamination.index_items([], 0.1), 0.1) == [{}, {}, {}]
    assert decontamination.find(pa.array([], pa.string()), [item], decontamination.index_items([item], 0.1), 0.1) == []
    assert np.array_equal(item, w.words(pa.array(["A B C D E F G H I J K L"])).of(0))

"""Find benchmark items in documents, also when some of their words were changed.

Items and texts are compared as sequences of lower-cased words. From every word
of both, a random walk reads on (the CGK embedding): at each step it notes the
word it stands on, and that word and the step decide whether it moves to the
next. Walks that begin in an unchanged part of an item note the same words in
the item and in the text, and walks that were parted by an edit can meet again,
so few edits become few differing notes. A hash of some of the notes, drawn
anew in each round, brings item and text together, and the item is then compared
with the surroundings by exact edit distance.

The number of steps follows from the words that surely stand unchanged side by
side in an item with as many edits as allowed, and the number of rounds from the
``recall`` wanted for the worst such placing of the edits. Items too short for an
edit are found word by word, without a miss. An item that repeats under several
ids is found under each of them. Null and empty texts have no leaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as w
from tillcast.llm.batches import add_columns, pieces

MOST_STEPS = 10
ITEMS_PER_PASS = 20_000


@dataclass
class Lookup:
    """Sorted hashes, with the item and the place in it that each comes from.

    ``seen`` says which leading bits the hashes have.
    """

    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    seen: np.ndarray

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where ``hashes`` has one of the keys, with the item and the place in it."""
        at = np.flatnonzero(self.seen[_cells(hashes, len(self.seen))])
        low, high = (np.searchsorted(self.keys, hashes[at], side) for side in ("left", "right"))
        count = high - low
        found = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return np.repeat(at, count), self.items[found], self.places[found]


@dataclass
class Index:
    """What items are looked up by: whole short items by their length, and walks by round and number of steps."""

    whole: dict[int, Lookup]
    walks: dict[int, dict[int, Lookup]]


def _cells(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes >> np.uint64(65 - size.bit_length())


def _lookup(keys: np.ndarray, items: np.ndarray, places: np.ndarray) -> Lookup:
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(1 << min(22, max(12, (16 * len(keys)).bit_length())), bool)
    seen[_cells(keys, len(seen))] = True
    return Lookup(keys[order], items[order].astype(np.int32), places[order].astype(np.int32), seen)


def most_edits(item: np.ndarray, edit_share: float) -> int:
    return int(edit_share * len(item))


def plan_walks(n_words: int, edits: int, recall: float) -> tuple[int, int]:
    """Steps of a walk and number of rounds that find an item with so many edits.

    Wherever the edits are, some ``unchanged`` words stand side by side. A walk
    from the first of them that stays among them is the same in item and text.
    """
    unchanged = max(1, -(-(n_words - edits) // (edits + 1)))
    steps = max(1, min(MOST_STEPS, 2 * (unchanged - 1)))
    stays = sum(math.comb(steps - 1, moves) for moves in range(min(unchanged, steps))) / 2 ** (steps - 1)
    return steps, 1 if stays == 1 else math.ceil(math.log(1 - recall) / math.log(1 - stays))


def walk(words: np.ndarray, number: int, wanted: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of steps, by size, a hash of some notes of the walk from every word, and where it ends."""
    rng = np.random.default_rng(number)
    turns = rng.integers(0, 1 << 63, max(wanted), np.uint64) * np.uint64(2) + np.uint64(1)
    noted = {steps: set(rng.permutation(steps)[:steps - steps // 4].tolist()) for steps in range(1, max(wanted) + 1)}
    hashes = {steps: np.zeros(len(words), np.uint64) for steps in wanted}
    at = np.arange(len(words))
    for step in range(max(wanted)):
        here = words[np.minimum(at, len(words) - 1)]
        for steps in wanted:
            if step in noted[steps]:
                hashes[steps] = hashes[steps] * np.uint64(0xD1342543DE82EF95) + here
        if step + 1 in hashes:
            yield step + 1, w.mix(hashes[step + 1]), at
        at = at + (here * turns[step] >> np.uint64(63)).astype(np.int64)


def index_items(items: list[np.ndarray], edit_share: float, recall: float = 0.99) -> Index:
    """The hashes to look for."""
    whole: dict[int, list[int]] = {}
    walked: dict[tuple[int, int], list[int]] = {}
    for i, item in enumerate(items):
        edits = most_edits(item, edit_share)
        if edits:
            walked.setdefault(plan_walks(len(item), edits, recall), []).append(i)
        else:
            whole.setdefault(len(item), []).append(i)
    out = Index({}, {})
    for length, chosen in sorted(whole.items()):
        keys = np.concatenate([w.joined(items[i], length) for i in chosen])
        out.whole[length] = _lookup(keys, np.array(chosen), np.zeros(len(chosen), np.int32))
    for number in range(max((rounds for _, rounds in walked), default=0)):
        out.walks[number] = {}
        for steps in sorted({steps for steps, rounds in walked if rounds > number}):
            chosen = [i for (s, rounds), some in walked.items() if s == steps and rounds > number for i in some]
            sizes = np.array([len(items[i]) for i in chosen])
            ends = np.repeat(np.cumsum(sizes), sizes)
            words = np.concatenate([items[i] for i in chosen])
            keys, last = next((keys, last) for s, keys, last in walk(words, number, [steps]) if s == steps)
            places = np.arange(len(words)) - ends + np.repeat(sizes, sizes)
            inside = last < ends
            out.walks[number][steps] = _lookup(keys[inside], np.repeat(chosen, sizes)[inside], places[inside])
    return out


def _hits(words: np.ndarray, index: Index) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words at which something of an item was found, with the item and the place in it."""
    for length, lookup in index.whole.items():
        yield lookup.hits(w.joined(words, length))
    for number, lookups in index.walks.items():
        for steps, hashes, _ in walk(words, number, list(lookups)):
            yield lookups[steps].hits(hashes)


def edits_by_start(item: np.ndarray, text: np.ndarray) -> list[int]:
    """For each word of ``text``, the fewest word edits that turn ``item`` into a part that starts there.

    One column of the table of distances is held as the bits of two integers
    (Myers' algorithm), from the last word to the first.
    """
    masks: dict[int, int] = {}
    for k, word in enumerate(item[::-1].tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) >> 1
    more, less, edits, out = full, 0, len(item), []
    for word in text[::-1].tolist():
        equal = masks.get(word, 0)
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | (full & ~(across | more)), more & across
        edits += bool(up & top) - bool(down & top)
        up, down, equal = up << 1 & full, down << 1 & full, equal | less
        more, less = down | (full & ~(equal | up)), up & equal
        out.append(edits)
    return out[::-1]


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits that turn ``item`` into some part of ``text``."""
    return min(edits_by_start(item, text), default=len(item))


def _closest(item: np.ndarray, most: int, text: np.ndarray, starts: np.ndarray) -> tuple[int, int] | None:
    """Where in ``text`` the item has the fewest edits, and how many, if at most ``most``.

    ``starts`` are the ascending places where it would start by the runs found.
    """
    for start in starts:
        if start >= 0 and np.array_equal(text[start:start + len(item)], item):
            return int(start), 0
    best = None
    if most:
        # Surroundings that overlap are searched as one.
        for near in np.split(starts, np.flatnonzero(np.diff(starts) > len(item) + 2 * most) + 1):
            first = max(0, int(near[0]) - most)
            part = text[first:int(near[-1]) + len(item) + most]
            edits = edits_by_start(item, part)
            least = min(edits)
            if least <= most and (best is None or least < best[1]):
                best = first + edits.index(least), least
    return best


def _has_most_words(words: np.ndarray, items: list[np.ndarray], item: np.ndarray, start: np.ndarray, edit_share: float) -> np.ndarray:
    """Whether the surroundings of each start hold as many of the item's words as its edits must leave."""
    keep = np.zeros(len(item), bool)
    order = np.argsort(item, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
        wanted = items[item[some[0]]]
        most = most_edits(wanted, edit_share)
        reach = np.arange(-most, len(wanted) + most)
        for part in np.split(some, range(4096, len(some), 4096)):
            near = words[np.clip(start[part, None] + reach, 0, len(words) - 1)]
            keep[part] = np.isin(near, wanted).sum(axis=1) >= len(wanted) - most
    return keep


def find(texts: pa.Array, items: list[np.ndarray], index: Index, edit_share: float) -> list[dict[int, tuple[int, int]]]:
    """For each text, the items in it with the word that they start at and their edits."""
    found = w.words(texts)
    out: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
    hits = []
    for at, item, place in _hits(found.hashes, index) if len(found.hashes) else ():
        doc = np.searchsorted(found.bounds, at, "right") - 1
        hits.append(np.stack([doc, item, at - place - found.bounds[doc]]))
    if not hits:
        return out
    hits = np.concatenate(hits, axis=1)
    if hits.size:
        hits = hits[:, _has_most_words(found.hashes, items, hits[1], hits[2] + found.bounds[hits[0]], edit_share)]
    doc, item, start = np.unique(hits, axis=1)
    cuts = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(item) != 0))) if len(doc) else []
    for a, b in zip(cuts, [*cuts[1:], len(doc)]):
        d, i = int(doc[a]), int(item[a])
        best = _closest(items[i], most_edits(items[i], edit_share), found.of(d), start[a:b])
        if best:
            out[d][i] = best
    return out


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
               edit_share: float = 0.1, min_words: int = 3, recall: float = 0.99) -> DataFrame:
    """``docs`` with ``leaks``: the items found in each text, the number of the word where each starts and its edits.

    An item is found where at most ``edit_share`` of its words were inserted,
    deleted or replaced, with at least the chance ``recall``. Those of fewer than ``min_words`` words are taken for
    common phrases and not searched. Items are sent to the tasks
    ``ITEMS_PER_PASS`` at a time.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).dropna()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    kind = items.schema["item"].dataType.simpleString()
    out, columns = docs, []
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        known = w.words(pa.array([r["text"] for r in rows], pa.string()))
        chosen = [i for i in range(len(rows)) if len(known.of(i)) >= max(1, min_words)]
        words = [known.of(i) for i in chosen]
        shared = spark.sparkContext.broadcast(([rows[i]["item"] for i in chosen], words, index_items(words, edit_share, recall)))
        columns.append("leaks" if passes == 1 else f"_leaks_{k}")

        def compute(batch: pa.RecordBatch, shared=shared) -> list:
            keys, words, index = shared.value
            return [[[{"item": keys[i], "first_word": at, "edits": edits} for i, (at, edits) in sorted(one.items())]
                     for part in pieces(batch, text) for one in find(part.column(text), words, index, edit_share)]]

        out = add_columns(out, f"{columns[-1]} array<struct<item:{kind},first_word:long,edits:int>>", compute)
    return out if passes == 1 else out.withColumn("leaks", F.concat(*columns)).drop(*columns)

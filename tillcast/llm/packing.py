"""Packing documents into as few training sequences of a fixed length as possible.

Every document becomes its token ids and an end id. Longer ones than a sequence
are cut into whole sequences; what is left over comes first and is packed like
a short document.

How the sequences are filled depends only on how many pieces there are of each
length, so the plan is made on that small table, whatever the number of
documents:

* Large pieces are sorted by length and dealt into groups of equal number, and
  each counts as long as the longest of its group. For so few sizes a linear
  program over the ways to fill a sequence finds how often to use each.
* The real pieces take the places of their group, longest first.
* What is over, and all small pieces, go by falling length to the sequence with
  the tightest room (best fit), many equal ones at once.

The plan is a list of runs: the pieces number a to b of one length lie at one
offset of the sequences c to d. Spark numbers the pieces of each length, from the
counts of each partition, and looks the numbers up in the runs, so no piece is
moved.

A null text is an empty one and still has its end id. Rows with equal keys or
texts are packed each for itself. An empty table gives an empty one. Memory in
a task is bounded by one text; the plan has at most a few rows for each
possible length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.batches import pieces as slices
from tillcast.llm.token_files import encoder

SEQUENCE = 2048
#: From what share of a sequence on a piece is large, and the number of groups. All are tried; that with the fewest
#: sequences is used. Few large pieces leave more choice to best fit, many help where lengths are much alike.
SETTINGS = ((1 / 8, 64), (1 / 4, 64), (0.45, 128), (1 / 2, 16))
_RANKS = 50  # bits of a number within a length


def _best_filling(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size to put into a sequence so that they are worth most."""
    best = np.zeros(capacity + 1)
    taken = []
    for size, value in zip(sizes.tolist(), worth.tolist()):
        counts = np.zeros(capacity + 1, np.int16)
        for number in range(1, capacity // size + 1) if value > 0 else ():
            more = best[:-size] + value
            better = (more > best[size:] + 1e-12) & (counts[:-size] == number - 1)
            best[size:][better] = more[better]
            counts[size:][better] = number
        taken.append(counts)
    filling, room = np.zeros(len(sizes), np.int64), capacity
    for i in range(len(sizes) - 1, -1, -1):
        filling[i] = taken[i][room]
        room -= int(filling[i]) * int(sizes[i])
    return filling


def fillings(sizes: np.ndarray, numbers: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Ways to fill a sequence, as columns, and how often to use each for the fewest sequences.

    A linear program over all ways, which are found when they are needed: each
    turn brings in the one that the present prices of the sizes make most worth it.
    """
    ways = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        used = np.linalg.solve(ways, numbers)
        way = _best_filling(sizes, np.linalg.solve(ways.T, np.ones(len(sizes))), capacity)
        if way @ np.linalg.solve(ways.T, np.ones(len(sizes))) <= 1 + 1e-9:
            break
        change = np.linalg.solve(ways, way)
        with np.errstate(all="ignore"):
            until = np.where(change > 1e-9, np.maximum(used, 0) / change, np.inf)
        ways[:, int(np.argmin(until))] = way
    return ways.astype(np.int64), np.linalg.solve(ways, numbers)


class _Plan:
    """Runs of equal sequences that are being filled, and the runs of pieces put into them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placed = defaultdict(int)  # pieces of each length so far
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.rooms: list[int] = []  # rising, each once
        self.open: dict[int, list[tuple[int, int]]] = {}

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, each: int, first: int, count: int, room: int) -> int:
        """Put ``each`` pieces of a length into every one of ``count`` sequences; returns the room left."""
        self.runs.append((length, self.placed[length], each, first, self.capacity - room))
        self.placed[length] += each * count
        return room - each * length

    def offer(self, room: int, first: int, count: int) -> None:
        """Leave sequences open for best fit."""
        if room and count:
            if room not in self.open:
                insort(self.rooms, room)
            self.open.setdefault(room, []).append((first, count))

    def best_fit(self, length: int, number: int) -> None:
        while number:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                count = -(-number // (self.capacity // length))
                self.offer(self.capacity, self.new(count), count)
                continue
            room = self.rooms[at]
            first, count = self.open[room].pop()
            if not self.open[room]:
                del self.open[room], self.rooms[at]
            each = min(room // length, number)
            filled = min(count, number // each)
            self.offer(room, first + filled, count - filled)
            self.offer(self.put(length, each, first, filled, room), first, filled)
            number -= each * filled


def _grouped(counts: np.ndarray, smallest: int, groups: int) -> list[list[list[int]]]:
    """Large pieces by falling length in groups of equal number, each a list of [length, number]."""
    total = int(counts[smallest:].sum())
    out: list[list[list[int]]] = []
    seen = 0
    for length in range(len(counts) - 1, smallest - 1, -1):
        left = int(counts[length])
        while left:
            group = seen * groups // total
            end = -(-(group + 1) * total // groups)
            part = min(left, end - seen)
            if len(out) <= group and (not out or seen * groups // total != (seen - 1) * groups // total):
                out.append([])
            out[-1].append([length, part])
            seen, left = seen + part, left - part
    merged: list[list[list[int]]] = []
    for group in out:
        if merged and merged[-1][0][0] == group[0][0]:
            merged[-1].extend(group)
        else:
            merged.append(group)
    return merged


def _planned(counts: np.ndarray, large: float, groups: int) -> _Plan:
    capacity = len(counts) - 1
    plan, smallest = _Plan(capacity), int(capacity * large) + 1
    left = counts.astype(np.int64).copy()
    if left[smallest:].any():
        members = _grouped(counts, smallest, groups)
        sizes = np.array([g[0][0] for g in members])
        ways, used = fillings(sizes, np.array([sum(n for _, n in g) for g in members], float), capacity)
        for way, count in zip(ways.T, np.floor(used + 1e-6).astype(np.int64).tolist()):
            available = [sum(n for _, n in members[i]) // way[i] for i in np.flatnonzero(way)]
            count = min([count, *available])
            if count <= 0:
                continue
            parts = [(plan.new(count), count, capacity)]
            for i in np.repeat(np.arange(len(way)), way).tolist():
                filled = []
                for first, number, room in parts:
                    while number:
                        head = members[i][0]
                        part = min(number, head[1])
                        filled.append((first, part, plan.put(head[0], 1, first, part, room)))
                        left[head[0]] -= part
                        head[1] -= part
                        if not head[1]:
                            members[i].pop(0)
                        first, number = first + part, number - part
                parts = filled
            for first, number, room in parts:
                plan.offer(room, first, number)
    for length in np.flatnonzero(left)[::-1].tolist():
        plan.best_fit(length, int(left[length]))
    return plan


def plan(counts: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of sequences and the runs for ``counts[n]`` pieces of length n, up to that of a sequence.

    A run has a length, the number of its first piece, the pieces in each
    sequence, the first sequence and the offset there. Runs are sorted by length
    and first piece.
    """
    best = min((_planned(counts, *setting) for setting in SETTINGS), key=lambda p: p.sequences)
    runs = np.array(sorted(best.runs), np.int64).reshape(-1, 5)
    return best.sequences, runs


def locate(runs: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of the pieces with these lengths and numbers within their length."""
    at = np.searchsorted((runs[:, 0] << _RANKS) + runs[:, 1], (lengths << _RANKS) + numbers, "right") - 1
    _, first, each, sequence, offset = runs[at].T
    turn, place = np.divmod(numbers - first, each)
    return sequence + turn, offset + place * lengths


def _cut(docs: DataFrame, tokenizer_file: str, key: str, text: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces with their ids, the number of their partition and their number within it and their length."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "piece", "start", "length", "ids", "part", "number"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer.value).encode
        seen = [0] * (capacity + 1)
        for batch in (some for whole in batches for some in slices(whole, 1)):
            rows, of = [], []
            for i, ids in enumerate(encode(batch.column(1).fill_null(""))):
                ids = np.append(ids, np.array(end_id, ids.dtype)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((piece, a, b - a, ids[a:b].tobytes(), part, seen[b - a]))
                    seen[b - a] += 1
                    of.append(i)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64()))] + [pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, piece int, start long, length long, ids binary, part int, number long")


def pack(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
         capacity: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` and give every piece its place in a sequence.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``. The encoded pieces are written under
    ``folder``, which must be new and shared.
    """
    spark = docs.sparkSession
    _cut(docs, tokenizer_file, key, text, capacity, end_id).write.parquet(f"{folder}/pieces")
    cut = spark.read.parquet(f"{folder}/pieces")
    # Written, so that Spark knows its size when it picks the join: a row for each partition and length.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut.groupBy("part", "length").agg(F.count(F.lit(1)).alias("count")).withColumn(
        "before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).write.parquet(f"{folder}/counts")
    parts = spark.read.parquet(f"{folder}/counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    runs = spark.sparkContext.broadcast(plan(counts)[1])

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        found = locate(runs.value, lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    placed = cut.join(parts.drop("count"), ["part", "length"]).withColumn("at", place("length", F.col("before") + F.col("number")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids", "at.sequence_id", "at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, all pieces joined in their order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))

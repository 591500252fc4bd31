"""Near-duplicate groups by HyperMinHash, with every link confirmed on the full shingle sets.

Documents with equal sets of five-word shingles form one class, so copies are
counted, not compared. Each class is sketched by ``REGISTERS`` registers: its
shingle hashes are spread over as many buckets, and the smallest hash of a
bucket is stored as its number of leading zeros and its next ``MANTISSA`` bits.
Bands of registers bring similar classes together. In each band bucket, all
classes are paired with the smallest and the largest class only, so a bucket
with n classes gives at most 2n pairs. An estimate of the Jaccard similarity
from the registers, corrected for chance collisions, spares most false pairs
the exact comparison. Where a bucket of more than three classes is not all in
one group yet, those outside its largest group are then compared with all
classes of other groups in it, in blocks: register by register at first, and the
likely pairs by their full sets. A pair is compared only in the first bucket
that it shares. No pair leaves its block but the links that join two groups, so
a block gives fewer rows than it has classes, however alike these are.

A document without words has an empty set and is linked with nothing; one with
fewer than five words is a single shingle. Rows that repeat a document id stay
or go together. Sets are told apart by 64-bit fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import run_dir, work_dir
from tillcast.llm import words as w
from tillcast.llm.batches import pieces

REGISTERS = 128
ROWS_PER_BAND = 4
BANDS = REGISTERS // ROWS_PER_BAND
MANTISSA = 10
BLOCK = 2048  # classes of a crowded bucket on each side of a comparison
BLOCK_SHINGLES = 1 << 20  # and their shingles, on average
_BUCKET_BITS = REGISTERS.bit_length() - 1
#: For each bucket, the order in which an empty one looks for another to borrow from.
_BORROW = np.argsort(w.mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set: leading zeros and mantissa of the smallest hash of each bucket.

    An empty bucket takes the value of another, the same one in similar sets.
    """
    at = np.searchsorted(shingles, _EDGES)
    full = np.append(at[1:], len(shingles)) > at
    least = shingles[np.minimum(at, len(shingles) - 1)] << np.uint64(_BUCKET_BITS)
    # As a double, a number is its exponent, which counts the leading zeros, followed by its mantissa.
    bits = (least >> np.uint64(11)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    values = (bits & np.uint64(0xFFFF)).astype("<u2")
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _BORROW[empty]
        values[empty] = values[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return values


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, 1):
            sets = w.shingle_sets(w.words(part.column(1)))
            yield pa.RecordBatch.from_arrays([
                part.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_class(s) for s in sets], pa.int64()),
                pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["id", "n_shingles", "class", "registers"])


def _class(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _bands(classes: DataFrame) -> DataFrame:
    """One row for each class and band of its registers; ``band`` modulo ``BANDS`` is the band's place."""
    width = 2 * ROWS_PER_BAND

    def name(i: Column) -> Column:
        content = F.xxhash64(F.substring("registers", i * width + 1, F.lit(width)))
        return content - F.pmod(content, F.lit(BANDS)) + i

    return classes.select("class", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), name)).alias("band"))


def _pairs(members: DataFrame, partners: str = "partners") -> DataFrame:
    """Distinct pairs (a, b), a < b, of the classes and their partners."""
    return (members.select("class", F.explode(partners).alias("other")).where(F.col("class") != F.col("other"))
            .select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct())


def _with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of classes with the group that each is in so far."""
    return (rows.join(labels.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("label", F.coalesce("label", "class")))


def _estimates(equal: np.ndarray) -> np.ndarray:
    """Similarities by the share of equal registers."""
    chance = 2.0 ** -MANTISSA / 3  # that the registers of two different hashes are equal
    return (equal - chance) / (1 - chance)


def _least_estimate(least: np.ndarray, percent: int) -> np.ndarray:
    """What the estimate of a wanted pair hardly falls below, by the shingles of its smaller set."""
    similarity = percent / 100
    return similarity - 4 * np.sqrt(similarity * (1 - similarity) / np.minimum(REGISTERS, least))


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose estimated similarity is not clearly below the wanted one, with the ``estimate``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2").reshape(-1, REGISTERS)
                    for k in ("registers_a", "registers_b"))
            estimate = _estimates((a == b).mean(axis=1))
            keep = estimate >= _least_estimate(batch.column("least").to_numpy(), percent)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(estimate)], ["a", "b", "estimate"]).filter(pa.array(keep))

    for k in "ab":
        pairs = pairs.join(classes.select(F.col("class").alias(k), F.col("registers").alias(f"registers_{k}"),
                                          F.col("n_shingles").alias(f"n_{k}")), k)
    least, most = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return (pairs.where(least * 100 >= most * percent).select("a", "b", "registers_a", "registers_b", least.alias("least"))
            .mapInArrow(run, "a long, b long, estimate double"))


def _blocks(members: DataFrame) -> DataFrame:
    """The classes of buckets with more than one group, dealt so that those to compare meet in one block.

    Those ``outside`` a bucket's largest group are the rows of a block; all classes of the bucket are its columns.
    """
    groups = (members.groupBy("band", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).groupBy("band")
              .agg(F.max_by("label", "n").alias("largest"), F.max_by("size", "n").alias("inside"), F.max("n").alias("most"),
                   F.sum("n").alias("all"), F.sum("size").alias("size")).where(F.col("all") > F.col("most")))

    def parts(n: Column, size: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK), F.ceil(size / BLOCK_SHINGLES))

    open_ = members.join(groups.select(
        "band", "largest", parts(F.col("all"), F.col("size")).alias("wide"),
        parts(F.col("all") - F.col("most"), F.col("size") - F.col("inside")).alias("high")), "band")

    def dealt(rows: DataFrame, outside: bool) -> DataFrame:
        own, other = ("high", "wide") if outside else ("wide", "high")
        return rows.select("class", "label", "largest", "band", F.lit(outside).alias("outside"),
                           F.pmod(F.xxhash64("class"), F.col(own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    return dealt(open_.where("label != largest"), True).unionByName(dealt(open_, False))


def _likely_in(block: pa.Table, sketch: np.ndarray, size: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Likely pairs of a block's rows and columns that are in different groups and share no earlier bucket."""
    name, label, largest = (block.column(k).to_numpy() for k in ("class", "label", "largest"))
    outside, place = block.column("outside").to_numpy(), block.column("band")[0].as_py() % BANDS
    rows, columns = np.flatnonzero(outside), np.flatnonzero(~outside)
    across = np.ascontiguousarray(sketch[columns].T)
    for at in range(0, len(rows), 256):
        some = rows[at:at + 256, None]
        equal = np.zeros((len(some), len(columns)), np.uint8)
        # Two classes outside the largest group meet twice, each as a row once.
        keep = (label[some] != label[columns]) & ((label[columns] == largest[columns]) | (name[some] < name[columns]))
        for band in range(BANDS):
            shared = np.full(equal.shape, band < place)
            for k in range(band * ROWS_PER_BAND, (band + 1) * ROWS_PER_BAND):
                same = sketch[some, k] == across[k]
                equal += same
                shared &= same
            keep &= ~shared
        least, most = np.minimum(size[some], size[columns]), np.maximum(size[some], size[columns])
        keep &= (least * 100 >= most * percent) & (_estimates(equal / REGISTERS) >= _least_estimate(least, percent))
        i, j = np.nonzero(keep)
        yield some[i, 0], columns[j]


def _links_in(block: pa.Table, percent: int) -> pa.Table:
    """Links between the groups of a block, confirmed on the full sets; as many as it takes to join these groups."""
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in block.column("shingles")]
    size = np.array([len(x) for x in sets])
    different, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbers, np.cumsum(size)[:-1])
    own = np.zeros(len(different), bool)
    sketch = np.stack([registers(different[x]) for x in sets])
    name, group, found = block.column("class").to_numpy(), block.column("label").to_numpy().copy(), []
    for rows, columns in _likely_in(block, sketch, size, percent):
        bounds = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows))
        for a, b in zip(bounds[:-1], bounds[1:]):
            row, others = rows[a], columns[a:b]
            others = others[group[others] != group[row]]
            if not len(others):
                continue
            own[sets[row]] = True
            shared = np.add.reduceat(own[np.concatenate([sets[k] for k in others])], np.cumsum(size[others]) - size[others], dtype=np.int64)
            own[sets[row]] = False
            others = others[100 * shared >= percent * (size[row] + size[others] - shared)]
            joined, first = np.unique(group[others], return_index=True)
            found += [(name[row], name[k]) for k in others[first]]
            group[np.isin(group, joined)] = group[row]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _across(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups that share a bucket, enough to join all that are linked there.

    ``members`` has the ``class``, ``band`` and ``label`` of all classes in crowded buckets.
    """
    blocks = _blocks(members.join(classes.select("class", "n_shingles"), "class"))
    columns = blocks.columns

    def with_partner(block: pa.Table) -> pa.Table:
        sketch = np.frombuffer(b"".join(block.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
        chosen = np.zeros(len(block), bool)
        for pair in _likely_in(block, sketch, block.column("n_shingles").to_numpy(), percent):
            for side in pair:
                chosen[side] = True
        return block.select(columns).filter(pa.array(chosen))

    # Full sets go only to the blocks where a class has a likely partner.
    return (blocks.join(classes.select("class", "n_shingles", "registers"), "class")
            .groupBy("band", "high", "wide").applyInArrow(with_partner, blocks.schema)
            .join(sets, "class").groupBy("band", "high", "wide")
            .applyInArrow(lambda block: _links_in(block, percent), "a long, b long").distinct())


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.select("a", "b")
            .join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(run, "a long, b long"))


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b) edges: each ``node`` with ``label``, its component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows.
    """
    work_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state


def group(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept`` (it has that id).

    ``percent`` is the least Jaccard similarity of a link. Documents are linked
    directly or through others.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_sketch, f"id {kind}, n_shingles long, class long, registers binary").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    known = sketches.where("class is not null")
    firsts = known.groupBy("class").agg(F.min("id").alias("first"))
    classes = known.dropDuplicates(["class"]).select("class", "n_shingles", "registers")
    bands = _bands(classes)
    ends = (bands.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
            .where(F.col("n") > 1))
    bands.join(ends, "band").select("class", "band", "n", F.array("low", "high").alias("partners")).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    crowded = buckets.where(F.col("n") > 3).select("class", "band")
    _likely(_pairs(buckets), classes, percent).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).union(crowded.select("class")).distinct()
    chosen = firsts.join(wanted, "class").select("first").distinct()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 0):
                sets = [s for s in w.shingle_sets(w.words(part.column(0))) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_class(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["class", "shingles"])

    (rows.join(chosen, F.col("id").eqNullSafe(F.col("first")), "left_semi").select("text")
     .mapInArrow(shingles, "class long, shingles binary").dropDuplicates(["class"]).write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    # First each class's likeliest pair; then the pairs that still lie between two groups.
    labels = connected(_links(pairs.groupBy("b").agg(F.max_by("a", "estimate").alias("a")), sets, percent))
    apart = _with_labels(pairs.withColumnRenamed("a", "class"), labels).select(
        F.col("class").alias("a"), F.col("b").alias("class"), F.col("label").alias("label_a"))
    apart = _with_labels(apart, labels).where("label != label_a").select("a", F.col("class").alias("b"))
    # Last, all that share a crowded bucket and still no group.
    for new in (lambda: _links(apart, sets, percent), lambda: _across(_with_labels(crowded, labels), classes, sets, percent)):
        links = new().checkpoint()
        if not links.isEmpty():
            labels = connected(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(links))

    nodes = firsts.join(labels, firsts["class"] == labels["node"], "left").select(
        "class", "first", F.coalesce("label", "class").alias("label"))
    lowest = nodes.groupBy("label").agg(F.min("first").alias("component_id"))
    found = nodes.join(lowest, "label").select("class", "component_id")
    return (sketches.join(found, "class", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))

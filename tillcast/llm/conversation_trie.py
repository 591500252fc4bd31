"""The prefix trie of conversations: what many of them share from their first turn on.

Every distinct sequence of first turns is a node, and a conversation is a member
of the nodes of all its prefixes. A node is known by a hash of its turns, each
together with its place, so nodes are found by grouping alone.

Totals over whole subtrees come from a centroid decomposition of the parent
edges. Each component is split at its centroid, the lowest node with at least
half of the component's weight below it. The component's total below the centroid
is added to the nodes on the path from there to the component's top, and the parts
go on separately, each with at most half the weight. So the number of turns of
the loop follows the logarithm of the number of conversation turns, however deep
or broad the trie is. A node's weight is its number of members, because that
gives the weight of all subtrees without adding up over the trie.

A conversation may be any length and hold any share of all turns: turns are
numbered over sorted partitions, and only what a conversation had before a
partition is carried into it. Joins with popular nodes are split by Spark's
skew handling.

Turns are taken by number, null first; those with the same number by role, then in
an order that depends on their text alone. Null roles and texts are empty ones.
Repeated rows are turns of their own. Conversations without turns are
members of the root only. An empty table has no nodes.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import work_dir

HALVES = ("a", "b")  # of a node's hash
BATCH = 10_000  # ids joined at once


def placed(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` sorted over partitions, with ``part``, their ``place`` within the key (from 1) and its ``total`` rows."""
    work_dir(rows.sparkSession)
    ordered = rows.repartitionByRange(key, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    here = Window.partitionBy("part", key)
    every = Window.partitionBy(key)
    counts = ordered.groupBy("part", key).agg(F.count(F.lit(1)).alias("here")).select(
        "part", key, "here", F.sum("here").over(every).alias("all"),
        (F.sum("here").over(every.orderBy("part")) - F.col("here")).alias("before"))
    # Only a partition's first and last key can go on in another one.
    split = F.broadcast(counts.where(F.col("all") > F.col("here")).drop("here"))
    return ordered.withColumns({
        "place": F.row_number().over(here.orderBy(*[F.asc_nulls_first(c) for c in order])),
        "total": F.count(F.lit(1)).over(here),
    }).join(split, ["part", key], "left").withColumns({
        "place": F.col("place") + F.coalesce("before", F.lit(0)), "total": F.coalesce("all", "total"),
    }).drop("before", "all")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 1 on, with its node and the node's parent.

    A node's hash is the exclusive or of its turns', each hashed with its place.
    """
    turns = placed(turns, "conv", ["turn", "role", *HALVES])
    turns = turns.select("part", "conv", F.col("place").alias("depth"), "total", "bytes",
                         *[F.xxhash64("place", "role", h).alias(h) for h in HALVES])
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = turns.groupBy("part", "conv").agg(*[F.bit_xor(h).alias(h) for h in HALVES])
    # At most the first conversation of a partition began in an earlier one.
    carried = whole.select("part", "conv", *[F.bit_xor(h).over(earlier).alias(f"{h}_before") for h in HALVES]).where("a_before is not null")
    here = Window.partitionBy("part", "conv").orderBy("depth")
    nodes = turns.join(F.broadcast(carried), ["part", "conv"], "left").withColumns({
        f"{h}_node": F.bit_xor(h).over(here).bitwiseXOR(F.coalesce(f"{h}_before", F.lit(0))) for h in HALVES})
    return nodes.select(
        "conv", "depth", "total", "bytes", F.struct(*[F.col(f"{h}_node").alias(h) for h in HALVES]).alias("node"),
        F.struct(*[F.col(f"{h}_node").bitwiseXOR(F.col(h)).alias(h) for h in HALVES]).alias("parent"))


def subtree_totals(nodes: DataFrame, prefixes: DataFrame, measures: list[str]) -> DataFrame:
    """``node`` and the sum of each measure over all nodes of its subtree, itself included.

    ``nodes`` (one trie with its root) have ``node``, ``depth``, ``conv`` (one of its members) and ``weight`` (the members of all nodes of
    its subtree, counted anew at each). ``prefixes`` have the ``node`` and ``parent`` of each such member at each depth.
    """
    sums = [f"{m}_sum" for m in measures]
    none = F.lit(0).cast("long")
    left = nodes.select("node", "depth", "conv", "weight", *measures, *[none.alias(s) for s in sums], F.struct(*[none.alias(h) for h in HALVES]).alias("top"),
                        none.alias("top_depth"), F.lit(nodes.where("depth = 0").first().weight).alias("all"))
    done = []
    while True:
        # The centroid of each component: of the nodes with half of its weight, the lightest.
        centroids = left.where(2 * F.col("weight") >= F.col("all")).groupBy("top").agg(
            F.min_by(F.struct("node", "depth", "conv", "weight"), "weight").alias("centroid"))
        # What its members have just below the centroid's depth tells whether a node lies under it, and in which part.
        below = prefixes.select("conv", (F.col("depth") - 1).alias("cut"), F.col("node").alias("part"), F.col("parent").alias("above"))
        marked = left.join(centroids, "top").withColumn("cut", F.when(F.col("depth") > F.col("centroid.depth"), F.col("centroid.depth")))
        marked = marked.join(below, ["conv", "cut"], "left").withColumns({
            "chosen": F.col("node") == F.col("centroid.node"),
            "under": F.coalesce(F.col("above") == F.col("centroid.node"), F.lit(False)),
        }).drop("cut", "above").checkpoint()
        totals = marked.where("chosen or under").groupBy("top", "top_depth", "centroid").agg(*[F.sum(m).alias(f"{m}_more") for m in measures])
        # The path from the centroid up to the top of its component.
        more = [f"{m}_more" for m in measures]
        path = totals.select("centroid.conv", F.col("centroid.weight").alias("less"), *more, F.explode(
            F.sequence("top_depth", F.col("centroid.depth"))).alias("depth"))
        path = path.join(prefixes.select("conv", "depth", "node"), ["conv", "depth"]).drop("conv", "depth")
        parts = marked.where(F.col("under") & (F.col("node") == F.col("part"))).select("part", F.col("weight").alias("part_all"))
        step = marked.join(path, "node", "left").join(parts, "part", "left").withColumns({
            **{s: F.col(s) + F.coalesce(m, F.lit(0)) for s, m in zip(sums, more)},
            "weight": F.col("weight") - F.coalesce("less", F.lit(0)),
            "top": F.when(F.col("under"), F.col("part")).otherwise(F.col("top")),
            "top_depth": F.when(F.col("under"), F.col("centroid.depth") + 1).otherwise(F.col("top_depth")),
            "all": F.when(F.col("under"), F.col("part_all")).otherwise(F.col("all") - F.col("centroid.weight")),
        }).drop("centroid", "part", "part_all", "under", "less", *more).checkpoint()
        done.append(step.where("chosen").select("node", *[F.col(s).alias(m) for s, m in zip(sums, measures)]))
        left = step.where("not chosen").drop("chosen")
        if left.isEmpty():
            return functools.reduce(DataFrame.unionByName, done)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, id) rows as one row for each node and batch: the first id and all of them, comma-joined."""
    for batch in batches:
        for at in range(0, len(batch), BATCH):
            a, b, ids = (x.to_pylist() for x in batch.slice(at, BATCH).columns)
            starts = [i for i in range(len(ids)) if not i or (a[i], b[i]) != (a[i - 1], b[i - 1])]
            text = [",".join(map(str, ids[i:j])) for i, j in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for i in starts], pa.int64()) for x in (a, b, ids)] + [pa.array(text)],
                                             ["a", "b", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's joined ids, which come in order; only the present node's state is kept."""
    node, state = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                state.update(b"," + ids.encode())
            else:
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
        yield _hash_rows(out)
    if node:
        yield _hash_rows([(*node, state.hexdigest())])


def _hash_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip("abh", row)) for row in rows], pa.schema([("a", pa.int64()), ("b", pa.int64()), ("h", pa.string())]))


def id_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids (``conv``) of each ``node``. Ids are joined in parallel, also those of one node."""
    rows = ends.select("node.a", "node.b", "conv").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
    joined = rows.mapInArrow(_joined_ids, "a long, b long, first long, ids string")
    hashed = joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_hashed, "a long, b long, h string")
    return hashed.select(F.struct(*HALVES).alias("node"), F.col("h").alias("ends_sha256"))


def build(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
          role: str = "role", text: str = "text") -> DataFrame:
    """One row for each node of the trie.

    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (UTF-8 bytes of turns in the subtree that need
    not be stored again for further members) and ``ends_sha256`` (of the ids of the members that end here).
    ``conversations`` names those that exist, also without turns; by default all with turns.
    """
    said, who = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(order).alias("turn"), who.alias("role"), F.octet_length(said).cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(h), said).alias(h) for h in HALVES])
    prefixes = _prefixes(rows).checkpoint()
    last = prefixes.where("depth = total").select("conv", "node", "total")
    known = prefixes.select("conv") if conversations is None else conversations.select(F.col(key).cast("long").alias("conv"))
    root = F.struct(*[F.lit(0).cast("long").alias(h) for h in HALVES])
    ends = known.where("conv is not null").distinct().join(last, "conv", "left").select(
        "conv", F.coalesce("node", root).alias("node"), F.coalesce("total", F.lit(0)).alias("total")).checkpoint()

    every = prefixes.unionByName(ends.select("conv", F.lit(0).cast("long").alias("depth"), "total", F.lit(0).cast("long").alias("bytes"),
                                             root.alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent")))
    nodes = every.groupBy("node").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("depth").alias("depth"), F.min("bytes").alias("bytes"),
        F.min("parent").alias("parent"), F.sum(F.col("total") - F.col("depth") + 1).alias("weight"))
    children = every.select("node", "parent").distinct().groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}).checkpoint()
    if nodes.isEmpty():
        totals = nodes.select("node", "n_leaves", "saved_tokens")
    else:
        members = nodes.select("conv").distinct()
        paths = every.join(members, "conv", "left_semi").select("conv", "depth", "node", "parent").checkpoint()
        totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    out = nodes.drop("n_leaves", "saved_tokens").join(above, "parent", "left").join(totals, "node").join(id_hashes(ends), "node", "left")
    return out.select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))

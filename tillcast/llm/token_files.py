"""Token ids in Arrow stream files: equal-length sequences and masks with zero-copy random access.

Documents are encoded in ascending order of their id, each followed by an end
id, and laid end to end. Every range of documents becomes one file of Arrow
record batches with two fixed-size-list columns: ``tokens`` (sequences of
``length`` ids) and ``mask`` (true for ids, false for the padding after the
last document of the file). All batches but the last hold the same number of
sequences, so the place of an id is a division away, and a memory-mapped file
is read without copying.

An index table beside the files says where each document lies. A task writes
under a name of its own and only the files of tasks that Spark accepted are in
the index, so retried and doubled tasks do no harm. A null text is encoded as
an empty one; rows with the same id follow one another.
"""

from __future__ import annotations

import functools
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm.batches import pieces

SEQUENCE = 2048
BATCH_SEQUENCES = 64
_REMEMBERED = 400_000
#: White space other than single spaces and line ends between visible characters; also an empty text.
_ODD_SPACE = r"^$|^\s|\s$|\s\s|[\t\r\f\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class Encoder:
    """A byte-level tokenizer that remembers the ids of words.

    Such a tokenizer cuts a text before every single space or line end that
    stands between two visible characters, so the ids of the words, joined,
    are those of the text. A text with other white space, or with the name of a
    special token, is encoded as one.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that start with a space or a line end
        self.begins[[i for piece, i in vocabulary.items() if piece[0] in "\u0120\u010a"]] = True
        self.line_end = len(self._encode(["\n"])[0])
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_ODD_SPACE, *special])
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, all encoded in a few calls."""
        for at in range(0, len(words), 2000):
            part = [x if x[0] == "\n" else " " + x for x in words[at:at + 2000]]
            ids = self._encode(["".join(part)])[0]
            cuts = np.append(np.flatnonzero(self.begins[ids]), len(ids)) * ids.itemsize
            if len(cuts) == len(part) + 1:
                joined, cuts = ids.tobytes(), cuts.tolist()
                yield from (joined[a:b] for a, b in zip(cuts, cuts[1:]))
            else:
                yield from (x.tobytes() for x in self._encode(part))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        # A word at the start of a line keeps the line end before it; so does the first, for now.
        lines = pc.binary_join_element_wise("\n", pc.replace_substring(texts.filter(pa.array(~whole)), "\n", " \n"), "")
        cut = pc.split_pattern(lines, " ")
        words = cut.flatten().dictionary_encode()
        names, known = words.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
        unknown = [x for x in names if x not in known]
        known.update(zip(unknown, self._encode_words(unknown)))
        found = [known[x] for x in names]
        ids = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        # Every word's ids, one after the other, picked from those of the distinct words.
        at = words.indices.to_numpy()
        counts, firsts = sizes[at], (np.cumsum(sizes) - sizes)[at]
        ends = np.cumsum(counts)
        ids = ids[np.arange(counts.sum()) + np.repeat(firsts - (ends - counts), counts)]
        borders = np.append(0, ends)[cut.offsets.to_numpy() - cut.offsets[0].as_py()].tolist()
        rest = (ids[a + self.line_end:b] for a, b in zip(borders, borders[1:]))
        out = [self._encode([texts[i].as_py()])[0] if odd else next(rest) for i, odd in enumerate(whole)]
        if len(known) > _REMEMBERED:  # the words met first are the frequent ones
            self.known = dict(itertools.islice(known.items(), _REMEMBERED // 3))
        return out


@functools.lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that they share what it remembers."""
    return Encoder(tokenizer)


def _filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path) if ":/" in path else (pa.fs.LocalFileSystem(), path)


class _Writer:
    """Lays ids end to end into the sequences of one file."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        system, self.path = _filesystem(path)
        item = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(self.path)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.length, self.waiting, self.size = length, [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        full = self.length * BATCH_SEQUENCES
        if self.size >= full:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % full
            for at in range(0, whole, full):
                self._write(ids[at:at + full])
            self.waiting, self.size = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        mask = np.arange(len(ids) + padding) < len(ids)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                   for x in (np.append(ids, np.zeros(padding, ids.dtype)), mask)]
        self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.waiting))
        self.stream.close()
        self.sink.close()


def write(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
          length: int = SEQUENCE, end_id: int = 0) -> None:
    """Encode ``docs`` into files and an index table under ``folder``, which must be new and shared."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    name = uuid.uuid4().hex
    system, path = _filesystem(f"{folder}/tokens")
    system.create_dir(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard, at, writer, coder = task.partitionId(), 0, None, encoder(tokenizer.value)
        file = f"{shard:06d}-{task.taskAttemptId()}-{name}.arrow"
        for batch in batches:
            keys, sizes = batch.column(0), []
            for part in pieces(batch, 1):
                for ids in coder.encode(part.column(1).fill_null("")):
                    writer = writer or _Writer(f"{folder}/tokens/{file}", coder.dtype, length)
                    writer.add(np.append(ids, np.array(end_id, ids.dtype)))
                    sizes.append(len(ids) + 1)
            first = at + np.cumsum([0, *sizes], dtype=np.int64)
            at = int(first[-1])
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([shard] * len(keys), pa.int32()), pa.array([file] * len(keys)), pa.array(first[:-1]),
                 pa.array(sizes, pa.int64())], ["key", "shard", "file", "first", "n_tokens"])
        if writer:
            writer.close()

    kind = docs.schema[key].dataType.simpleString()
    (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(run, f"key {kind}, shard int, file string, first long, n_tokens long")
     .write.parquet(f"{folder}/index"))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        system, path = _filesystem(path)
        source = pa.memory_map(path) if isinstance(system, pa.fs.LocalFileSystem) else system.open_input_file(path)
        self.batches = list(pa.ipc.open_stream(source))
        self.length = self.batches[0].schema.field("tokens").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence ``i``."""
        row = self.batches[i // BATCH_SEQUENCES][i % BATCH_SEQUENCES:][:1]
        return (row.column("tokens").flatten().to_numpy(),
                row.column("mask").flatten().to_numpy(zero_copy_only=False))

    def ids(self, first: int, count: int) -> Iterator[np.ndarray]:
        """``count`` ids from place ``first`` on, as views of the file, one for each batch that they touch."""
        size = self.length * BATCH_SEQUENCES
        while count > 0:
            found = self.batches[first // size].column("tokens").values.to_numpy()
            part = found[first % size:first % size + count]
            yield part
            first, count = first + len(part), count - len(part)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document in the files: ``key``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of its ids, end id included, as little-endian
    unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for wanted, first, count in zip(*(batch.column(k).to_pylist() for k in ("file", "first", "n_tokens"))):
                if wanted != name:
                    name, file = wanted, TokenFile(f"{folder}/tokens/{wanted}")
                crc = 0
                for part in file.ids(first, count):
                    crc = zlib.crc32(part.astype("<u4"), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in ("key", "shard", "first", "n_tokens")] + [pa.array(sums, pa.int64())],
                ["key", "shard", "first", "n_tokens", "ids_crc32"])

    kind = index.schema["key"].dataType.simpleString()
    return (index.mapInArrow(run, f"key {kind}, shard int, first long, n_tokens long, ids_crc32 long")
            .join(offsets, "shard")
            .select("key", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))

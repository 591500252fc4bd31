"""Encode texts into SentencePiece ids, with the best segmentation, and decode them.

A text, with a mark for each space and one before it, is cut into runs wherever
no piece of the table holds the two characters beside the cut. As no piece
crosses a cut, the best segmentation of a text is that of its runs. Each task
works on slices of its texts: the distinct runs of a slice are segmented
together, by walking all of them along a tree of the pieces and keeping the best
path to each character (Viterbi). So nothing is shuffled or stored, and memory
doesn't grow with the corpus or its vocabulary. Characters without a piece
become their UTF-8 bytes. Only a run of over ``LONGEST_RUN`` characters is also
cut there, which bounds the work on one run.

A file of merge ranks has no probabilities; its pieces then get those that
Zipf's law gives their ranks. So ids follow the best total probability, not the
merge order, and may differ from a merging encoder's. Decoding restores the
text exactly, but for the mark U+2581, which stands for a space. A null text is
encoded as an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tillcast.llm import words as w
from tillcast.llm.batches import add_columns

SPACE = "▁"
LONGEST_RUN = 1024
UNKNOWN = -40.0
RUNS_AT_ONCE = 50_000
#: Odd factors that tell the places of a run's characters apart in its hash.
_PLACES = w.mix(np.arange(1, LONGEST_RUN + 1, dtype=np.uint64)) | np.uint64(1)


def piece_table(spark: SparkSession, model_file: str) -> tuple[DataFrame, list[bytes], int]:
    """The pieces with ids and log-probabilities, the bytes of every id, and the id of byte 0."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    raw = [i for i in ids if model.is_byte(i)]
    texts = [model.id_to_piece(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    plain = np.setdiff1d(ids, special + raw)
    if (scores[plain] == np.round(scores[plain])).all():
        scores[plain] = -np.log(2 + np.argsort(np.argsort(-scores[plain], kind="stable"), kind="stable"))
    rows = [(texts[i], int(i), float(scores[i])) for i in plain]
    content = [b"" if i in set(special) else t.encode() for i, t in zip(ids, texts)]
    for i in raw:
        content[i] = bytes([int(texts[i][3:5], 16)])
    return spark.createDataFrame(rows, "piece string, id int, score double"), content, raw[0]


class Cutter:
    """Cuts texts into runs that no piece crosses."""

    def __init__(self, content: list[bytes]):
        texts = [t for t in (c.decode("utf-8", "ignore") for c in content) if len(t) > 1]
        pairs = sorted({t[i:i + 2] for t in texts for i in range(len(t) - 1)})
        letters = sorted(set("".join(pairs)))
        self.kinds = np.zeros(ord(letters[-1]) + 2 if letters else 1, np.uint16)
        self.kinds[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for a, b in pairs:
            self.joined[self.kinds[ord(a)], self.kinds[ord(b)]] = True

    def cut(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The characters of all texts, where each run starts (and the last ends), the runs' hashes, and each text's first run."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        bounds = np.append(0, np.cumsum([len(t) for t in marked], dtype=np.int64))
        if not len(letters):
            return letters, np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        kinds = self.kinds[np.minimum(letters, len(self.kinds) - 1)]
        apart = np.ones(len(letters) + 1, bool)
        apart[1:-1] = ~self.joined[kinds[:-1], kinds[1:]]
        apart[bounds] = True
        starts = np.flatnonzero(apart)
        for k in np.flatnonzero(np.diff(starts) > LONGEST_RUN):
            apart[starts[k]:starts[k + 1]:LONGEST_RUN] = True
        starts = np.flatnonzero(apart)
        sizes = np.diff(starts)
        places = np.arange(len(letters)) - np.repeat(starts[:-1], sizes)
        hashes = w.mix(np.add.reduceat(w.mix(letters.astype(np.uint64)) * _PLACES[places], starts[:-1]))
        return letters, starts, hashes.view(np.int64), np.searchsorted(starts, bounds)


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all members of slices, one slice after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Lattice:
    """Finds the best pieces of many runs at once."""

    def __init__(self, table: list[tuple[str, int, float]], first_byte: int):
        self.first_byte = first_byte
        letters = sorted({c for piece, *_ in table for c in piece})
        self.kinds = np.zeros(ord(letters[-1]) + 2 if letters else 1, np.int64)
        self.kinds[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        # A tree of all beginnings of pieces: a step is a node and the kind of the next letter.
        nodes, steps, ends = {"": 0}, [], [(-1, 0.0)]
        for piece, number, score in table:
            for k in range(1, len(piece) + 1):
                if piece[:k] not in nodes:
                    steps.append(nodes[piece[:k - 1]] * len(self.kinds) + int(self.kinds[ord(piece[k - 1])]))
                    nodes[piece[:k]] = len(nodes)
                    ends.append((-1, 0.0))
            ends[nodes[piece]] = (number, score)
        order = np.argsort(np.array(steps, np.int64))
        self.steps, self.nodes = np.array(steps, np.int64)[order], order + 1
        self.ids, self.scores = np.array([i for i, _ in ends], np.int32), np.array([x for _, x in ends])

    def _edges(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last character, id and score of all pieces in the runs, by first character's place and size.

        ``left`` counts the characters from each one to the end of its run. A
        single character without a piece gets its own code, negative and less one.
        """
        kinds = self.kinds[np.minimum(letters, len(self.kinds) - 1)]
        at, node, size, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0, []
        while len(at):
            wanted = node * len(self.kinds) + kinds[at + size]
            step = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[step] == wanted
            node = np.where(known, self.nodes[step], 0)
            ids, scores = self.ids[node], self.scores[node]
            if size == 0:
                scores = np.where(ids < 0, UNKNOWN, scores)
                ids = np.where(ids < 0, -1 - letters.astype(np.int32), ids)
                found.append((at, at, ids, scores))
            else:
                whole = ids >= 0
                found.append((at[whole], at[whole] + size, ids[whole], scores[whole]))
            size += 1
            on = known & (left[at] > size)
            at, node = at[on], node[on]
        return tuple(np.concatenate(x) for x in zip(*found))

    def segment(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs, which lie one after another in ``letters``, and how many each has."""
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(letters)) - np.repeat(starts, sizes)
        first, last, ids, scores = self._edges(letters, np.repeat(sizes, sizes) - place)
        order = np.argsort(place[first].astype(np.uint16), kind="stable")
        first, last, ids, scores = first[order], last[order], ids[order], scores[order]
        # The best path to each character: edges from the same place of their runs never end at the same character.
        best, edge = np.full(len(letters), -np.inf), np.zeros(len(letters), np.int64)
        bounds = np.append(0, np.cumsum(np.bincount(place[first])))
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            score = scores[a:b] + (best[first[a:b] - 1] if k else 0.0)
            better = np.flatnonzero(score > best[last[a:b]])
            best[last[a:b][better]], edge[last[a:b][better]] = score[better], better + a
        # Back from the last character of each run.
        on_path, at = np.zeros(len(letters), bool), starts + sizes - 1
        while len(at):
            on_path[at] = True
            begin = first[edge[at]]
            at = begin[place[begin] > 0] - 1
        found = ids[edge[on_path]]
        return self._spelled(found, np.add.reduceat(on_path, starts, dtype=np.int64))

    def _spelled(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids with the UTF-8 bytes of characters that have no piece."""
        missing = np.flatnonzero(ids < 0)
        if not len(missing):
            return ids, counts
        spelled = [chr(-1 - i).encode() for i in ids[missing].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[missing] = [len(x) for x in spelled]
        out = np.repeat(ids, sizes)
        out[np.repeat(ids < 0, sizes)] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32) + self.first_byte
        return out, np.add.reduceat(sizes, np.cumsum(counts) - counts)


class Decoder:
    """The bytes of all pieces, with spaces for their marks."""

    def __init__(self, content: list[bytes]):
        plain = [c.replace(SPACE.encode(), b" ") for c in content]
        self.letters = np.frombuffer(b"".join(plain), np.uint8)
        self.sizes = np.array([len(c) for c in plain], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, rows: pa.ListArray) -> list[str]:
        out = []
        for row in rows:
            ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
            found = self.letters[_gather(self.starts[ids], self.sizes[ids])]
            out.append(found.tobytes().decode("utf-8", "replace")[1:])
        return out


class Encoder:
    """Encodes texts, segmenting each distinct run of a batch once."""

    def __init__(self, table: list[tuple[str, int, float]], content: list[bytes], first_byte: int, at_once: int = RUNS_AT_ONCE):
        self.cutter, self.lattice, self.at_once = Cutter(content), Lattice(table, first_byte), max(at_once, 1)

    def encode(self, texts: list[str | None]) -> pa.Array:
        letters, starts, hashes, firsts = self.cutter.cut(texts)
        _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for k in range(0, len(at), self.at_once):
            runs = at[k:k + self.at_once]
            sizes = starts[runs + 1] - starts[runs]
            found.append(self.lattice.segment(letters[_gather(starts[runs], sizes)], sizes))
        ids, counts = (np.concatenate(x) for x in zip(*found))
        begins = np.cumsum(counts) - counts
        bounds = np.append(0, np.cumsum(counts[which]))[firsts].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids[_gather(begins[which], counts[which])]))


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids",
           decoded: str | None = None, runs_per_task: int = RUNS_AT_ONCE) -> DataFrame:
    """``docs`` with the piece ids of each text and, in a column named ``decoded``, the text that these stand for.

    A task segments up to ``runs_per_task`` distinct runs at once; fewer take less memory and more time.
    """
    table, content, first_byte = piece_table(docs.sparkSession, model_file)
    encoder = Encoder([tuple(row) for row in table.collect()], content, first_byte, runs_per_task)
    decoder = Decoder(content)

    def compute(batch: pa.RecordBatch) -> list:
        found = encoder.encode(batch.column(text).to_pylist())
        return [found, decoder.decode(found)] if decoded else [found]

    return add_columns(docs, f"{ids} array<int>" + (f", {decoded} string" if decoded else ""), compute, text)


def decode(docs: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that each row's piece ids stand for; null ids stand for an empty one."""
    decoder = Decoder(piece_table(docs.sparkSession, model_file)[1])
    return add_columns(docs, f"{text} string", lambda batch: [decoder.decode(batch.column(ids))])

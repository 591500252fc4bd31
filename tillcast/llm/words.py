"""Words and word shingles of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Texts are never turned into Python strings: a batch is hashed as one byte
array, in pieces of bounded size, so a text of any length fits in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_SPACES = (9, 10, 11, 12, 13, 32)
_POWERS = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    values[list(_SPACES)] = 0
    return values


def _powers() -> np.ndarray:
    out = np.full(_POWERS, 0x9E3779B97F4A7C15 | 1, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_VALUE = _byte_values()
_POWER = _powers()
_INK = np.ones(256, dtype=bool)
_INK[list(_SPACES)] = False


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: hash, first byte and end of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """Cuts of the byte array into pieces that end at white space or at the end of a text."""
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data):
            step = data[end:end + PIECE_BYTES]
            space = np.flatnonzero(~_INK[step])
            ahead = end + (int(space[0]) if len(space) else len(step))
            text_end = int(offsets[np.searchsorted(offsets, end)])
            end = min(ahead, text_end)
            if len(space) or end == text_end:
                break
        yield at, end
        at = end


def words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Hash every word of every text."""
    data, offsets = text_bytes(texts)
    hashes, starts, ends = [], [], []
    for a, b in _pieces(data, offsets):
        piece = data[a:b]
        ink = _INK[piece]
        first = ink.copy()
        first[1:] &= ~ink[:-1]
        heads = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a
        first[heads] = ink[heads]
        last = ink.copy()
        last[:-1] &= ~ink[1:] | first[1:]
        at = np.flatnonzero(first)
        if not len(at):
            continue
        place = np.arange(at[0], len(piece)) - np.repeat(at, np.diff(np.append(at, len(piece))))
        values = _VALUE[piece[at[0]:]] * _POWER[place & (_POWERS - 1)]
        hashes.append(mix(np.add.reduceat(values, at - at[0])))
        starts.append(at + a)
        ends.append(np.flatnonzero(last) + a + 1)
    at = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    found = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return Words(found, at, np.concatenate(ends) if ends else at, np.searchsorted(at, offsets))


def joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n consecutive word hashes."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD1342543DE82EF95) + hashes[k:k + count]
    return mix(out)


def shingle_sets(found: Words, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct n-word shingles of each text; a shorter text is one shingle, an empty one has none."""
    runs = joined(found.hashes, n)
    out = []
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        size = b - a
        if size >= n:
            out.append(np.unique(runs[a:b - n + 1]))
        else:
            out.append(joined(found.hashes[a:b], size) if size else np.zeros(0, np.uint64))
    return out

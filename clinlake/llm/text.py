"""Reading, slicing and hashing whole texts inside tasks.

A word is a run of characters other than the six ASCII white-space characters.
``WordBatch`` finds and hashes the words of many texts at once with numpy, so
no Python object is made per word.  Batches are cut into slices of bounded
size first; only a single text longer than a slice makes a larger one.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2_000_000

# Tab, line feed, vertical tab, form feed, carriage return and space are class 0, the rest class 1.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0

# ASCII letters and digits and all bytes beyond ASCII are class 1, the rest class 0.
ALPHANUMERIC = np.zeros(256, np.uint8)
ALPHANUMERIC[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1

ASCII_ALPHANUMERIC = (ALPHANUMERIC > 0) & (np.arange(256) < 128)

# Visible ASCII characters other than letters and digits.
SIGNS = (WORDS > 0) & (ALPHANUMERIC == 0) & (np.arange(256) > 32)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        take = min(done, n - done)
        out[done:done + take] = out[:take] * np.uint64(pow(base, done, 1 << 64))
        done += take
    return out


class _Powers:
    """Powers of one odd base and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, _powers(base, 1), _powers(base, 1)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            up, down = _powers(self.base, size), _powers(_inverse(self.base), size)
            if size > 4 * SLICE_BYTES:  # one very long text: do not keep its tables
                return up[:n], down[:n]
            self.up, self.down = up, down
        return self.up[:n], self.down[:n]


_PLACE_KEYS = mix(np.arange(1, (1 << 12) + 1, dtype=np.uint64) * _MIX + _BASE)


def place_keys(n: int) -> np.ndarray:
    """``n`` unrelated numbers, one for each place in a word."""
    return _PLACE_KEYS[:n] if n <= len(_PLACE_KEYS) else mix(np.arange(1, n + 1, dtype=np.uint64) * _MIX + _BASE)


BYTE_POWERS, WORD_POWERS = _Powers(int(_BASE)), _Powers(0xC2B2AE3D27D4EB4F)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Order-sensitive 64-bit hash of ``values[start:end]`` for each span.

    Spans may overlap.  Two long spans of a regular pattern, from about a thousand values on, can share a hash.
    """
    up, down = powers.get(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values, and where each value begins and the last one ends."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data, base, size = values.buffers()[2], int(offsets[0]), int(offsets[-1] - offsets[0])
    return np.frombuffer(data, np.uint8, size, base) if size else np.zeros(0, np.uint8), offsets - base


class WordBatch:
    """Words of consecutive texts: their byte spans, hashes and owners.

    ``first[i]:first[i + 1]`` are the words of text ``i``; null texts have none.
    ``classes`` gives each byte a class: a word is a run of one class other than 0.
    """

    def __init__(self, texts: pa.Array, classes: np.ndarray = WORDS):
        self.n = len(texts)
        self.bytes, self.offsets = flat_bytes(texts)
        size = len(self.bytes)
        kind = classes[self.bytes]
        new = np.ones(size + 1, bool)
        new[1:-1] = kind[1:] != kind[:-1]
        new[self.offsets] = True  # two texts can touch without white space between them
        starts, ends = new[:-1] & (kind > 0), new[1:] & (kind > 0)
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word."""
        return span_hashes(_BYTE[self.bytes], self.start, self.end, BYTE_POWERS)

    def distinct_hashes(self) -> np.ndarray:
        """64-bit hash of each word that no pattern of letters makes collide, however long the word is."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        size = self.end - self.start
        first = np.cumsum(size) - size
        place = np.arange(first[-1] + size[-1])
        letters = self.bytes[place + np.repeat(self.start - first, size)]
        values = _BYTE[letters] * place_keys(int(size.max()))[place - np.repeat(first, size)]
        return mix(np.add.reduceat(values, first) + size.astype(np.uint64))

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(self.n), self.counts)


def same_bytes(a: np.ndarray, a_starts: np.ndarray, b: np.ndarray, b_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether ``a`` and ``b`` hold the same bytes from each pair of starts on."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(upto[-1])
    differ = a[place + np.repeat(a_starts - upto[:-1], sizes)] != b[place + np.repeat(b_starts - upto[:-1], sizes)]
    at = np.flatnonzero(differ)
    return np.searchsorted(at, upto[1:]) == np.searchsorted(at, upto[:-1])


class ChunkMemory:
    """Encodes texts chunk by chunk and remembers what each distinct chunk gave.

    A chunk is a word with the white space before it, or what follows the last word.  With ``split_signs`` a
    chunk also ends wherever a sign follows an ASCII letter or digit, so that a word is the same chunk whatever
    punctuation comes after it.

    ``learn`` encodes new chunks: it returns their ids in one array, and where each chunk's ids begin and how many
    there are.  The memory is a table with one place for each value of a hash's lowest bits; a newer chunk
    replaces an older one at its place.  The hash only says where to look: ids are used again for the same bytes alone.
    """

    PLACES = 1 << 22
    MOST_IDS = 1 << 24
    MOST_BYTES = 1 << 26

    def __init__(self, learn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]], split_signs: bool = False):
        self.learn, self.split_signs = learn, split_signs
        self._forget()

    def _forget(self) -> None:
        self.length = np.full(self.PLACES, -1, np.int32)
        self.at, self.begin, self.size = np.zeros((3, self.PLACES), np.int32)
        self.ids, self.chunks = np.zeros(0, np.uint32), np.zeros(0, np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of each text's ids; null texts have none."""
        batch = WordBatch(texts)
        ends, first = batch.end, batch.first
        if self.split_signs:
            cut = np.zeros(len(batch.bytes) + 1, bool)
            cut[1:-1] = SIGNS[batch.bytes[1:]] & ASCII_ALPHANUMERIC[batch.bytes[:-1]]
            cut[batch.offsets] = False
            cut[ends] = True
            ends = np.flatnonzero(cut)
            first = np.searchsorted(ends, batch.offsets, "right")
        ends = np.insert(ends, first[1:], batch.offsets[1:])
        starts = np.concatenate([[0], ends[:-1]])
        hashes, length = span_hashes(_BYTE[batch.bytes], starts, ends, BYTE_POWERS), ends - starts
        if len(self.ids) > self.MOST_IDS or len(self.chunks) > self.MOST_BYTES:
            self._forget()
        place = (hashes & np.uint64(self.PLACES - 1)).astype(np.int64)
        begin, size = self.begin[place].astype(np.int64), self.size[place].astype(np.int64)
        known = self.length[place] == length
        alike = np.flatnonzero(known)
        known[alike] = same_bytes(batch.bytes, starts[alike], self.chunks, self.at[place[alike]].astype(np.int64), length[alike])
        new = np.flatnonzero(~known)
        if len(new):
            distinct, index, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            data, index = batch.bytes.tobytes(), new[index]
            chosen = index[which]
            same = length[new] == length[chosen]
            same[same] = same_bytes(batch.bytes, starts[new[same]], batch.bytes, starts[chosen[same]], length[new[same]])
            # Different chunks with one hash: the first is remembered, the others are encoded each time.
            others = new[~same]
            order = np.concatenate([index, others])
            chunks = [data[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
            ids, at, n = self.learn(chunks)
            at = at + len(self.ids)
            begin[new], size[new] = at[which], n[which]
            begin[others], size[others] = at[len(index):], n[len(index):]
            self.ids = np.concatenate([self.ids, ids])
            place = (distinct & np.uint64(self.PLACES - 1)).astype(np.int64)
            text_at = len(self.chunks) + np.cumsum(length[index]) - length[index]
            self.length[place], self.at[place] = length[index], text_at
            self.begin[place], self.size[place] = at[:len(index)], n[:len(index)]
            self.chunks = np.concatenate([self.chunks, np.frombuffer(b"".join(chunks[:len(index)]), np.uint8)])
        upto = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])], upto[first + np.arange(batch.n + 1)]


def gram_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions at which ``n`` consecutive words of one text start."""
    counts = np.maximum(np.diff(first) - (n - 1), 0)
    shift = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(counts.sum()) + shift


def gram_hashes(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each start."""
    return span_hashes(words, starts, starts + n, WORD_POWERS)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds at most ``limit`` bytes (one row at least)."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    upto, start = np.cumsum(lengths), 0
    while start < len(lengths):
        before = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def per_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str) -> Callable:
    """``work`` on every slice of every batch, as a function for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield work(part)

    return run


class Shared:
    """A model on its way to all tasks; its classes travel with it, so executors need no copy of this library."""

    def __init__(self, spark: SparkSession, value: object):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> object:
        return pickle.loads(self.packed.value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``<folder>/<name>.parquet`` of a corpus."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

"""Token ids in files that give any token without decoding its neighbours.

Ids are stored as directly addressable codes.  Level 0 holds the lowest eight
bits of every id and a bitmap that marks the ids with more bits; level 1 holds
the next eight bits of those, and so on.  A directory counts the marks before
every 512th place, so the place of an id's next chunk is a look-up and the
count of a few bits.

A stored table has one row per segment (``part``, ``ids``, ``ends``,
``before``, ``codes``): consecutive texts in ascending order of their id.  It
is a Parquet table, so any store that Spark reads and writes will do.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.bpe import WHITE_SPACE
from clinlake.llm.text import ChunkMemory, slices

BLOCK = 512  # places of a directory entry
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        marks = np.concatenate([marks, np.zeros(-len(marks) % (BLOCK // 8), np.uint8)])
        counts = _ONES[marks].reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
        directory = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4")
        levels.append((len(rest), directory.tobytes(), marks.tobytes(), (rest & 255).astype(np.uint8).tobytes()))
        rest = rest[more] >> 8
    head = struct.pack("<B", len(levels)) + b"".join(struct.pack("<I", n) for n, *_ in levels)
    return head + b"".join(part for _, *parts in levels for part in parts)


class Codes:
    """Reads ids out of the bytes that ``pack`` made."""

    def __init__(self, data: bytes):
        sizes = struct.unpack_from(f"<{data[0]}I", data, 1)
        at, self.levels = 1 + 4 * len(sizes), []
        for n in sizes:
            blocks = -(-n // BLOCK)
            directory = np.frombuffer(data, "<u4", blocks, at)
            marks = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 4 * blocks)
            at += 4 * blocks + len(marks)
            self.levels.append((directory, marks, np.frombuffer(data, np.uint8, n, at)))
            at += n

    def __len__(self) -> int:
        return len(self.levels[0][2]) if self.levels else 0

    @staticmethod
    def _marked_before(directory: np.ndarray, marks: np.ndarray, place: int) -> int:
        block, octet = place // BLOCK, place // 8
        if block == len(directory):  # the end of a full last block
            return int(directory[-1]) + int(_ONES[marks[-BLOCK // 8:]].sum())
        inside = int(_ONES[marks[block * BLOCK // 8:octet]].sum())
        last = int(marks[octet]) & ((1 << place % 8) - 1) if place % 8 else 0
        return int(directory[block]) + inside + last.bit_count()

    def range(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; only their own chunks are read."""
        out = np.zeros(max(end - start, 0), np.uint32)
        where = np.arange(len(out))
        for level, (directory, marks, chunks) in enumerate(self.levels):
            if not len(where):
                break
            out[where] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(marks[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start]
            start, end = (self._marked_before(directory, marks, x) for x in (start, end))
            where = where[bits.view(bool)]
        return out

    def __getitem__(self, place: int) -> int:
        return int(self.range(place, place + 1)[0])


class ChunkedTokenizer:
    """A byte-level tokenizer that encodes each distinct chunk of text once.

    Its split pattern never joins characters across the end of a word, nor a letter or digit with a sign after
    it, so what lies between can be encoded apart, each word with the white space before it, and remembered.
    """

    # Words end at ASCII white space here; texts with any other are encoded whole.
    OTHER_SPACE = "[" + WHITE_SPACE.replace("\t-\r ", "") + "]"

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each of Spark's tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([self.OTHER_SPACE, *special])
        # Every symbol of a token stands for one byte.
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)
        self.memory = ChunkMemory(self._learn, split_signs=True)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words after white space in one text, where the lengths of its tokens tell each one's end; others apart."""
        spaced = np.array([c[:1].isspace() and not c.isspace() for c in chunks], bool)
        lines = [c for c, own in zip(chunks, spaced.tolist(), strict=True) if own]
        others = [c.decode() for c, own in zip(chunks, spaced.tolist(), strict=True) if not own]
        ids = self._encode(b"".join(lines).decode())
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))) + 1
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        size = np.zeros(len(chunks), np.int64)
        size[spaced], size[~spaced] = np.diff(ends, prepend=0), [len(x) for x in found]
        begin = np.zeros(len(chunks), np.int64)
        begin[spaced] = ends - size[spaced]
        begin[~spaced] = len(ids) + np.cumsum(size[~spaced]) - size[~spaced]
        return np.concatenate([ids, *[np.array(x, np.uint32) for x in found]]), begin, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of each text's ids; null texts have none."""
        whole = pc.fill_null(pc.match_substring_regex(texts, self.whole), False)
        if not pc.any(whole).as_py():
            return self.memory.encode(texts)
        ids, bounds = self.memory.encode(pc.if_else(whole, "", texts))
        parts = np.split(ids, bounds[1:-1])
        for i in np.flatnonzero(whole):
            parts[i] = self._encode(texts[int(i)].as_py())
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_TOKENIZERS: dict[int, ChunkedTokenizer] = {}


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every row's text, append ``end_id`` and store the ids under ``folder``, a new one, by ascending id.

    Null texts are stored as the end id alone; null ids come first.  ``vocabulary`` is the JSON text of
    the tokenizer's file.
    """
    rows = docs.select(id_column, text_column).toDF("id", "text")
    shared, key, id_type = docs.sparkSession.sparkContext.broadcast(vocabulary), hash(vocabulary), rows.schema["id"].dataType

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _TOKENIZERS:
            _TOKENIZERS[key] = ChunkedTokenizer(shared.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for own in slices(batch, "text"):
                tokens, bounds = _TOKENIZERS[key].encode(own.column("text"))
                tokens = np.insert(tokens, bounds[1:], end_id)
                ends, ids = bounds[1:] + np.arange(1, len(bounds)), own.column("id")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([ends], pa.list_(pa.int64())), pa.array([before], pa.int64()),
                     pa.array([pack(tokens)], pa.binary())],
                    ["part", "ids", "ends", "before", "codes"])
                before += int(ends[-1])

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("before", T.LongType()),
        T.StructField("codes", T.BinaryType())])
    ordered = rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    ordered.mapInArrow(store, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``token_crc32`` of every stored text.

    The checksum covers the text's ids, end id included, as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(folder)
    # One row for each partition that was written, so its size follows the settings, not the data.
    parts = stored.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    id_field = T.StructField("id", stored.schema["ids"].dataType.elementType)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, ends = Codes(batch.column("codes")[i].as_py()), np.asarray(batch.column("ends")[i].values)
                begins = np.concatenate([[0], ends[:-1]])
                ids = memoryview(codes.range(0, len(codes)).astype("<u4").tobytes())
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                first = batch.column("start")[i].as_py() + batch.column("before")[i].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(first + begins), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "token_crc32"])

    schema = T.StructType([id_field, *[T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "token_crc32")]])
    return stored.join(F.broadcast(starts), "part").mapInArrow(read, schema)

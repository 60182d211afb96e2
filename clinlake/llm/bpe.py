"""Byte-pair encoding with word ends, by forced boundaries.

A merge joins neighbouring bytes only if some token of the vocabulary holds
them side by side.  Wherever two neighbouring bytes of a word never occur so,
the word can be cut for certain: its fragments are encoded independently and
their ids concatenated.  Words recur, so what they give is remembered.

Vocabularies are ``tokenizers`` JSON files of BPE models with an end-of-word
suffix, lower-casing and byte-level symbols.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clinlake.llm.text import ChunkMemory, flat_bytes, per_slice

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[^{WHITE_SPACE}]+")
REMEMBERED = 600_000
LONG = 64  # symbols from which on merges are kept in a heap


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ForcedBoundaryBpe:
    """Encodes and decodes texts as the vocabulary's own library does without special tokens added."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON text of the file."""
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # A pair of ids is one number; merges are ranked in the order of the file.
        self.merges = {self.ids[a] << 32 | self.ids[b]: (rank, self.ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in (self.ids | self.special).items():
            self.tokens[i] = token
        self.joined = {body[i:i + 2] for t in self.ids for body in [t.removesuffix(self.end)] for i in range(len(body) - 1)}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.known: dict[str, bytes] = {}
        self.memory = ChunkMemory(self._learn)
        # Every token's text and a space, one after another.
        texts = [f"{token} ".encode() for token in self.tokens]
        self.text_size = np.array([len(t) for t in texts])
        self.text_begin, self.texts = np.cumsum(self.text_size) - self.text_size, np.frombuffer(b"".join(texts), np.uint8)

    def encode_fragment(self, fragment: str, ends_word: bool) -> list[int]:
        """Ids of a run of byte symbols: the merge of lowest rank is applied until none is left."""
        symbols = [*fragment[:-1], fragment[-1] + self.end] if ends_word else fragment
        ids = [self.ids[s] for s in symbols if s in self.ids]
        if len(ids) > LONG:
            return self._merge_long(ids)
        find, none = self.merges.get, (len(self.merges), 0)
        merges = [find(a << 32 | b, none) for a, b in zip(ids, ids[1:], strict=False)]
        while merges and (best := min(merges)) is not none:
            at = merges.index(best)
            ids[at:at + 2] = [best[1]]
            del merges[at]
            if at:
                merges[at - 1] = find(ids[at - 1] << 32 | ids[at], none)
            if at < len(merges):
                merges[at] = find(ids[at] << 32 | ids[at + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for a long run: a heap of them over a linked list, so that none needs a look at all others."""
        merges, last = self.merges, len(ids)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        heap = [(merge[0], at) for at in range(last - 1) if (merge := merges.get(ids[at] << 32 | ids[at + 1]))]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            right = after[at]
            # Either side may have been merged since.
            if ids[at] < 0 or right == last or (merge := merges.get(ids[at] << 32 | ids[right])) is None or merge[0] != rank:
                continue
            ids[at], ids[right], after[at] = merge[1], -1, after[right]
            if after[at] < last:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < last and (merge := merges.get(ids[left] << 32 | ids[after[left]])):
                    heappush(heap, (merge[0], left))
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> array:
        """Ids of one word: cut where no token can join two bytes, encode the fragments, concatenate."""
        symbols = word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode()])
        last, out, start = len(symbols), array("I"), 0
        for end in [i for i in range(1, last) if symbols[i - 1:i + 1] not in self.joined] + [last]:
            out.extend(self.encode_fragment(symbols[start:end], end == last))
            start = end
        return out

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.split_special and "<" in text and len(parts := self.split_special.split(text)) > 1:
            return b"".join(np.array([self.special[p]], "<u4").tobytes() if i % 2 else self.encode_plain(p)
                            for i, p in enumerate(parts))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """As ``encode``, for text in which no special token is written out."""
        if not text.isascii():
            # Characters are lower-cased one by one, so a sigma that ends a word is no exception.
            text = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        if len(self.known) > REMEMBERED:
            self.known = {}
        return b"".join([self.encode_known(word) for chunk in CHUNK.findall(text.lower()) for word in self.words.findall(chunk)])

    def _learn(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [self.encode(chunk.decode()) for chunk in chunks]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), "<u4"), np.cumsum(size) - size, size

    def encode_known(self, word: str) -> bytes:
        """As ``encode_word``, but every word is encoded once."""
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self.encode_word(word).tobytes()
        return ids

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text its tokens, word ends and special tokens included, joined by spaces.

        Text ``i`` has the ids from ``bounds[i]`` to ``bounds[i + 1]``; the UTF-8 texts and their bounds are returned alike.
        """
        size = self.text_size[ids]
        size[bounds[1:][np.diff(bounds) > 0] - 1] -= 1  # no space after a text's last token
        upto = np.concatenate([[0], np.cumsum(size)])
        return self.texts[np.repeat(self.text_begin[ids] - upto[:-1], size) + np.arange(upto[-1])], upto[bounds]


def _column(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column whose values are the bytes of ``data`` between ``bounds``."""
    wide = pa.large_string() if kind == pa.string() else pa.large_binary()
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(wide, len(bounds) - 1, buffers).cast(kind)


class _Shared:
    """A vocabulary's text on its way to the workers, which build the tokenizer once each."""

    built: dict[int, ForcedBoundaryBpe] = {}

    def __init__(self, docs: DataFrame, vocabulary: str):
        self.text = docs.sparkSession.sparkContext.broadcast(vocabulary)
        self.key = hash(vocabulary)

    def get(self) -> ForcedBoundaryBpe:
        if self.key not in _Shared.built:
            _Shared.built = {self.key: ForcedBoundaryBpe(self.text.value)}
        return _Shared.built[self.key]


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and ``token_ids`` of every row: little-endian unsigned 32-bit integers, none for null and empty texts.

    ``vocabulary`` is the JSON text of the tokenizer's file.
    """
    ids = docs.select(id_column, text_column).toDF("id", "text")
    shared = _Shared(docs, vocabulary)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = shared.get().memory.encode(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("id"), _column(ids.astype("<u4"), 4 * bounds, pa.binary())], ["id", "token_ids"])

    schema = T.StructType([ids.schema["id"], T.StructField("token_ids", T.BinaryType())])
    return ids.mapInArrow(per_slice(encode, "text"), schema).withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, vocabulary: str, tokens_column: str = "token_ids",
                  output: str = "decoded") -> DataFrame:
    """All rows and columns, and the decoded text in ``output``; null ids decode to an empty text."""
    shared = _Shared(encoded, vocabulary)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = flat_bytes(batch.column(tokens_column))
        text, bounds = shared.get().decode(np.frombuffer(ids.tobytes(), "<u4"), bounds // 4)
        return pa.RecordBatch.from_arrays([*batch.columns, _column(text, bounds, pa.string())], [*batch.schema.names, output])

    schema = T.StructType([*encoded.schema.fields, T.StructField(output, T.StringType())])
    return encoded.mapInArrow(per_slice(decode, tokens_column), schema)

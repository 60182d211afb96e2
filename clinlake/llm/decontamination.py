"""Find benchmark items inside training documents.

Documents are cut into overlapping passages, long enough that any copy of an item lies
whole within one.  Every passage is a BM25 query against an inverted index of the items.  As in block-max WAND, items
are grouped in blocks that know the greatest impact of each term within them: a
block whose impacts for a passage cannot add up to the threshold is skipped, and only
the rest is scored.  Impacts are shares of an item's score against its own text, so one
threshold serves items of every length.

What is retrieved is then verified: the passage must hold enough of the item's five-word runs, or all
but one word of it, as a single altered word breaks most runs of a short text.  If the benchmark
has questions and answers apart, this holds for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from clinlake.llm.text import ALPHANUMERIC, Shared, WordBatch, gram_hashes, gram_starts, per_slice

BLOCK = 8  # items that share their greatest impacts
RUN = 5  # words
MOST_POSTINGS = 1 << 21  # added up at a time


class Item(NamedTuple):
    """One benchmark item; one given as a single text has it as its question and an empty answer."""

    id: object
    question: str
    answer: str


class Part(NamedTuple):
    """The words of a text, and the distinct hashes of its runs of ``length`` words: five, or all if it is shorter."""

    words: np.ndarray
    length: int
    runs: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Part:
        n = min(RUN, len(words))
        return cls(words, n, np.unique(gram_hashes(words, np.arange(len(words) - n + 1), n)) if n else words)

    def is_in(self, passage: np.ndarray, overlap: float) -> bool:
        """Whether the passage holds a share ``overlap`` of the runs, or all words but one; always if there are none."""
        if not self.length:
            return True
        held = gram_hashes(passage, np.arange(max(len(passage) - self.length + 1, 0)), self.length)
        share = float(np.isin(self.runs, held).mean())
        # In longer texts one word breaks too few runs to matter; of fewer than five words too little would be left.
        short = RUN <= len(self.words) and RUN > (1 - overlap) * len(self.runs)
        return share >= overlap or (short and self._but_one_word(passage))

    def _but_one_word(self, passage: np.ndarray) -> bool:
        """Whether the text is in the passage with one word replaced, added or left out."""
        n = len(self.words)
        edge = np.zeros(n, np.uint64)
        same = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, passage, edge]), n) == self.words
        head = np.logical_and.accumulate(same, axis=1).sum(axis=1)
        tail = np.logical_and.accumulate(same[:, ::-1], axis=1).sum(axis=1)
        return bool((head + tail >= n - 1).any() or (head[:-1] + tail[1:] >= n).any() or (head[1:] + tail[:-1] >= n - 1).any())


def words_of(texts: pa.Array) -> WordBatch:
    """Lower-cased runs of letters and digits, so that punctuation around a copy does not hide it."""
    return WordBatch(pc.utf8_lower(texts), ALPHANUMERIC)


def _words(texts: list[str]) -> list[np.ndarray]:
    batch = words_of(pa.array(texts, pa.string()))
    words = batch.hashes()
    return [words[a:b] for a, b in zip(batch.first, batch.first[1:], strict=False)]


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + size`` of each pair, one after another."""
    upto = np.cumsum(sizes)
    return np.repeat(starts - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)


class ItemIndex:
    """Inverted index of a bounded number of items.

    Each term has a list of the items that hold it with its impact on them, and a shorter one of their blocks with
    the greatest impact in each.  The lists take 20 bytes at most for each different word of an item.
    """

    def __init__(self, items: list[Item], k1: float = 1.2, b: float = 0.75):
        questions, answers = _words([i.question for i in items]), _words([i.answer for i in items])
        texts = [np.concatenate(x) for x in zip(questions, answers, strict=True)]
        lengths = np.array([len(t) for t in texts])
        self.ids = [i.id for i in items]
        self.longest = int(lengths.max())
        counts = [np.unique(t, return_counts=True) for t in texts]
        self.terms, where = np.unique(np.concatenate([t for t, _ in counts]), return_inverse=True)
        item = np.repeat(np.arange(len(items)), [len(t) for t, _ in counts])
        n = np.concatenate([c for _, c in counts])
        found = np.bincount(where)
        rarity = np.log(1 + (len(items) - found + 0.5) / (found + 0.5))
        impact = rarity[where] * n * (k1 + 1) / (n + k1 * (1 - b + b * lengths[item] / lengths.mean()))
        share = (impact / np.bincount(item, impact)[item]).astype(np.float32)
        order = np.argsort(where, kind="stable")
        self.items, self.shares = item[order].astype(np.int32), share[order]
        self.starts = np.searchsorted(where[order], np.arange(len(self.terms) + 1))
        self.n_blocks = -(-len(items) // BLOCK)
        lists, first = np.unique(where[order] * self.n_blocks + self.items // BLOCK, return_index=True)
        self.blocks = (lists % self.n_blocks).astype(np.int32)
        self.greatest = np.maximum.reduceat(self.shares, first)
        self.block_starts = np.searchsorted(lists, np.arange(len(self.terms) + 1) * self.n_blocks)
        self.questions, self.answers = [Part.of(q) for q in questions], [Part.of(a) for a in answers]

    def search(self, texts: pa.Array, threshold: float, overlap: float) -> list[tuple[int, int]]:
        """(text, item) of every verified match."""
        batch = words_of(texts)
        words = batch.hashes()
        # Passages are two neighbouring steps, each as long as the longest item.
        steps = -(-batch.counts // self.longest)
        text = np.repeat(np.arange(batch.n), steps)
        before = np.cumsum(steps) - steps
        start = batch.first[text] + (np.arange(len(text)) - before[text]) * self.longest
        # The distinct indexed terms of each step.
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words)
        step = np.searchsorted(start, known, "right") - 1
        step, terms = np.divmod(np.unique(step * len(self.terms) + at[known]), len(self.terms))
        if not len(terms):
            return []
        most = self._bounds(step, terms, len(start))
        last = np.append(text[1:] != text[:-1], True)
        most[:-1] += np.where(last[:-1, None], 0, most[1:])
        alive = most >= threshold - 1e-6  # sums of the same numbers can differ in their last digits
        bounds, found = np.searchsorted(step, np.arange(len(start) + 2)), set()
        for p in np.flatnonzero(alive.any(axis=1)):
            ends = p + 1 if last[p] else p + 2
            scores = self._scores(np.unique(terms[bounds[p]:bounds[ends]]), alive[p])
            end = start[ends] if ends < len(start) and text[ends] == text[p] else batch.first[text[p] + 1]
            for item in np.flatnonzero(scores >= threshold):
                if (text[p], item) not in found and self._verified(words[start[p]:end], item, overlap):
                    found.add((int(text[p]), int(item)))
        return sorted(found)

    def _bounds(self, step: np.ndarray, terms: np.ndarray, steps: int) -> np.ndarray:
        """What the terms of each step can add to the score of an item, for each block; ``step`` is sorted."""
        most = np.zeros(steps * self.n_blocks)
        sizes = self.block_starts[terms + 1] - self.block_starts[terms]
        upto = np.cumsum(sizes)
        cuts = np.unique(np.append(np.searchsorted(upto, np.arange(0, upto[-1], MOST_POSTINGS)), len(terms)))
        for a, b in zip(cuts, cuts[1:], strict=False):
            at = _places(self.block_starts[terms[a:b]], sizes[a:b])
            low = step[a] * self.n_blocks
            sums = np.bincount(np.repeat(step[a:b] * self.n_blocks - low, sizes[a:b]) + self.blocks[at], self.greatest[at])
            most[low:low + len(sums)] += sums
        return most.reshape(steps, self.n_blocks)

    def _scores(self, terms: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """The score of each item of the blocks ``alive`` by these terms; 0 for all others."""
        at = _places(self.starts[terms], self.starts[terms + 1] - self.starts[terms])
        at = at[alive[self.items[at] // BLOCK]]
        return np.bincount(self.items[at], self.shares[at], len(self.ids))

    def _verified(self, passage: np.ndarray, item: int, overlap: float) -> bool:
        return all(parts[item].is_in(passage, overlap) for parts in (self.questions, self.answers))


class Matcher(NamedTuple):
    """Broadcast indexes and the limits for a match."""

    indexes: Shared
    threshold: float
    overlap: float

    def search(self, texts: pa.Array) -> list[tuple[int, object]]:
        """(text, item id) of every match, each once."""
        found = {(text, index.ids[item]) for index in self.indexes.value
                 for text, item in index.search(texts, self.threshold, self.overlap)}
        return sorted(found, key=repr)


def matchers(items: DataFrame, text_column: str = "text", item_column: str = "item_id", threshold: float = 0.7,
             overlap: float = 0.8, index_items: int = 512, pass_bytes: int = 8_000_000) -> Iterator[Matcher]:
    """Indexes of a benchmark, about ``pass_bytes`` of its texts at a time: a larger one takes more passes over the documents.

    What a pass sends to the tasks is therefore bounded, whatever the number of items or their length.

    ``items`` has an id and either ``question`` and ``answer``, or one text.  Items without a word are left out.
    ``threshold`` is the share of an item's own score that a passage must reach, ``overlap`` the share of the word runs of the text, or of question and answer each, that it must hold.
    """
    own = ["question", "answer"] if {"question", "answer"} <= set(items.columns) else [text_column]
    parts = items.select(F.col(item_column).alias("item"), *own)
    size = parts.agg(F.sum(sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in own))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    for number in range(passes):
        rows = parts.where(F.pmod(F.xxhash64("item", *own), F.lit(passes)) == number).collect()
        found = {Item(r[0], r[1] or "", r[2] or "" if len(own) == 2 else "") for r in rows}
        usable = sorted((i for i in found if any(map(len, _words([i.question, i.answer])))), key=repr)
        indexes = [ItemIndex(usable[i:i + index_items]) for i in range(0, len(usable), index_items)]
        yield Matcher(Shared(items.sparkSession, indexes), threshold, overlap)


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", **options: float) -> DataFrame:
    """One row (document id, item id) for every item found in a document; ``options`` are those of ``matchers``.

    Null and empty documents match nothing.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    item = items.select(F.col(item_column).alias("item")).schema["item"]
    schema, item_type = T.StructType([rows.schema["id"], item]), to_arrow_type(item.dataType)

    def found(matcher: Matcher) -> DataFrame:
        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            pairs = matcher.search(batch.column("text"))
            return pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array([t for t, _ in pairs], pa.int64())), pa.array([i for _, i in pairs], item_type)],
                ["id", "item"])

        return rows.mapInArrow(per_slice(search, "text"), schema)

    every = [found(m) for m in matchers(items, text_column, item_column, **options)]
    return reduce(DataFrame.unionByName, every).withColumnsRenamed({"id": id_column, "item": item_column})


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id",
                      **options: float) -> DataFrame:
    """The rows, with all their columns, in which no item is found."""
    for matcher in matchers(items, text_column, item_column, **options):
        def clean(batch: pa.RecordBatch, matcher: Matcher = matcher) -> pa.RecordBatch:
            found = {text for text, _ in matcher.search(batch.column(text_column))}
            return batch.filter(pa.array([i not in found for i in range(batch.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(per_slice(clean, text_column), docs.schema)
    return docs

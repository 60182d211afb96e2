"""Remove passages that occur more than once in a corpus: seed and extend.

A window is ``size`` consecutive words.  Two equal windows hold the same
winnowed anchor (the least of the hashes of their short word runs, the last one on a
tie), so anchors that occur once settle most of the text.  Around the others
the match is extended both ways:

1. The windows that share an anchor are consecutive.  Their whole stretch of
   words is hashed.  If all occurrences of an anchor have the same stretch,
   all their windows are repeats.
2. Where stretches differ, the windows themselves are compared, which finds
   how far to either side each match goes.

Hashes are compared together with their anchor's, so 128 bits decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.text import WORD_POWERS, WordBatch, gram_hashes, gram_starts, mix, per_slice, span_hashes
from clinlake.session import checkpointed

SIZE = 35
SEED_WORDS = 8
_PLACE = np.uint64((1 << 30) - 1)  # a text has fewer than 2**30 words
KEY = ["k1", "k2"]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Windows:
    """Start, anchor and owner of every window of a slice of texts."""

    def __init__(self, texts: pa.Array, size: int, seed: int):
        self.size, self.batch = size, WordBatch(texts)
        self.words = self.batch.distinct_hashes()
        self.starts = gram_starts(self.batch.first, size)
        self.owner = np.repeat(np.arange(self.batch.n), np.maximum(self.batch.counts - (size - 1), 0))
        if not len(self.starts):
            self.anchors, self.runs = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            return
        places = np.arange(len(self.words) - seed + 1)
        seeds = gram_hashes(self.words, places, seed)
        ranked = (seeds & ~_PLACE) | (_PLACE - places.astype(np.uint64))
        chosen = (_PLACE - (_sliding_least(ranked, size - seed + 1)[self.starts] & _PLACE)).astype(np.int64)
        self.anchors = seeds[chosen]
        new = np.ones(len(chosen), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (self.owner[1:] != self.owner[:-1])
        self.runs = np.flatnonzero(new)  # first window of each stretch

    def stretches(self) -> np.ndarray:
        """Hash of the words that the windows of each stretch cover."""
        last = np.append(self.runs[1:], len(self.starts)) - 1
        return span_hashes(self.words, self.starts[self.runs], self.starts[last] + self.size, WORD_POWERS)

    def local(self) -> np.ndarray:
        """Number of each window within its text."""
        return self.starts - self.batch.first[self.owner]

    def among(self, listed: pa.ListArray) -> np.ndarray:
        """Whether each window's anchor is in its text's list."""
        flat = np.asarray(pc.list_flatten(listed)).astype(np.int64).view(np.uint64)
        rows = np.asarray(pc.list_parent_indices(listed)).astype(np.uint64)
        return np.isin(self.anchors ^ mix(self.owner.astype(np.uint64)), flat ^ mix(rows))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _covered(windows: Windows, repeated: np.ndarray) -> np.ndarray:
    """Words inside any of the repeated windows."""
    change = np.zeros(len(windows.words) + 1, np.int64)
    np.add.at(change, windows.starts[repeated], 1)
    np.subtract.at(change, windows.starts[repeated] + windows.size, 1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SIZE,
                   seed: int = SEED_WORDS) -> DataFrame:
    """Every row's id, ``kept_text`` (the words left, joined by single spaces), ``n_words`` and ``n_removed``.

    A word goes if a window of ``size`` words that covers it also starts anywhere else, in the same text or
    another; equal rows count as two.  Null texts have no words; texts shorter than a window lose nothing.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    keyed = rows.select(F.xxhash64("text", "id").alias("k1"), F.hash("id", "text").alias("k2"), "id", "text")
    schema_id = rows.schema["id"]

    def stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Windows(batch.column("text"), size, seed)
        own = pa.array(found.owner[found.runs])
        return pa.RecordBatch.from_arrays(
            [batch.column("k1").take(own), batch.column("k2").take(own), _signed(found.anchors[found.runs]),
             _signed(found.stretches())], [*KEY, "anchor", "stretch"])

    seeds = keyed.select(*KEY, "text").mapInArrow(
        per_slice(stretches, "text"), "k1 long, k2 int, anchor long, stretch long")
    # Stored, so that Spark can split the other side of the join where one passage fills the corpus.
    repeated = checkpointed(seeds.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("stretch") == F.max("stretch")).alias("settled")).where("n > 1"))
    anchors = seeds.join(repeated, "anchor").groupBy(*KEY).agg(
        F.collect_set(F.when(F.col("settled"), F.col("anchor"))).alias("settled"),
        F.collect_set(F.when(~F.col("settled"), F.col("anchor"))).alias("open"))
    seeded = keyed.join(anchors.hint("shuffle_hash"), KEY, "left")

    def extend(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Windows(batch.column("text"), size, seed)
        at = np.flatnonzero(found.among(batch.column("open")))
        own = pa.array(found.owner[at])
        return pa.RecordBatch.from_arrays(
            [batch.column("k1").take(own), batch.column("k2").take(own), pa.array(found.local()[at], pa.int32()),
             _signed(found.anchors[at]), _signed(gram_hashes(found.words, found.starts[at], size))],
            [*KEY, "start", "anchor", "window"])

    windows = seeded.mapInArrow(per_slice(extend, "text"), "k1 long, k2 int, start int, anchor long, window long")
    again = windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    starts = windows.join(again, ["anchor", "window"]).groupBy(*KEY).agg(F.collect_set("start").alias("starts"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        found = Windows(texts, size, seed)
        listed = batch.column("starts")
        flat = np.asarray(pc.list_flatten(listed)).astype(np.int64)
        rows = np.asarray(pc.list_parent_indices(listed)).astype(np.int64)
        place = found.starts
        repeated = found.among(batch.column("settled")) | np.isin(place, found.batch.first[rows] + flat)
        gone = _covered(found, repeated)
        first, kept = found.batch.first, []
        for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            words, own = (text or b"").split(), gone[first[i]:first[i + 1]]
            kept.append(b" ".join([words[j] for j in np.flatnonzero(~own)] if own.any() else words))
        upto = np.concatenate([[0], np.cumsum(gone)])
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(found.batch.counts),
             pa.array(upto[first[1:]] - upto[first[:-1]])], ["id", "kept_text", "n_words", "n_removed"])

    schema = T.StructType([schema_id, T.StructField("kept_text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return seeded.join(starts.hint("shuffle_hash"), KEY, "left").mapInArrow(
        per_slice(cut, "text"), schema).withColumnRenamed("id", id_column)

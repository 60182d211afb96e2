"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of every labelled text in one pass; the fitted table of
log-probabilities (languages x buckets) is broadcast, and a slice of texts is
scored by summing the table's columns at the texts' n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.text import Shared, WordBatch, per_slice, slices

GRAMS = (2, 3)  # bytes
BITS = 16  # buckets per length, as a power of two
SIZE = len(GRAMS) << BITS
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


def _buckets(texts: pa.Array) -> tuple[WordBatch, list[np.ndarray]]:
    """The lower-cased texts and, for each length, the bucket of the n-gram that starts at each byte.

    Every text ends with a space; where the n-gram would reach into the next text the bucket is ``SIZE``.
    """
    batch = WordBatch(pc.binary_join_element_wise(pc.fill_null(pc.utf8_lower(texts), ""), "", " "))
    wide, out = batch.bytes.astype(np.uint32), []
    for k, n in enumerate(GRAMS):
        code = np.zeros(max(len(wide) - n + 1, 0), np.uint32)
        for i in range(n):
            code = (code << np.uint32(8)) | wide[i:i + len(code)]
        buckets = np.full(len(wide), SIZE, np.uint32)
        buckets[:len(code)] = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)) + np.uint32(k << BITS)
        for i in range(1, n):
            buckets[np.maximum(batch.offsets[1:] - i, batch.offsets[:-1])] = SIZE
        out.append(buckets)
    return batch, out


class LanguageModel:
    """``table[bucket, language]`` holds log-probabilities, 0 in row ``SIZE``; ``prior`` those of the languages."""

    def __init__(self, languages: list[str], table: np.ndarray, prior: np.ndarray):
        self.languages, self.table, self.prior = languages, table, prior

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Posterior probability of each language for each text."""
        batch, found = _buckets(texts)
        total = np.tile(self.prior, (batch.n, 1))
        for buckets in found:
            total += np.add.reduceat(self.table[buckets], batch.offsets[:-1], axis=0, dtype=np.float64)
        total -= total.max(axis=1, keepdims=True)
        shares = np.exp(total)
        return shares / shares.sum(axis=1, keepdims=True)


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
          smoothing: float = 0.5) -> LanguageModel | None:
    """Fit on every row with a text and a language; None if there is none.

    Tasks count densely per language and pass on the buckets they saw.  What reaches the driver is
    one count per language and bucket, however many texts there are.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        "text is not null and lang is not null")

    def emit(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, row in counts.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(row[seen], pa.int64())],
                ["lang", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for whole in batches:
            for lang in pc.unique(whole.column("lang")).to_pylist():
                own = whole.filter(pc.equal(whole.column("lang"), lang))
                row = counts.setdefault(lang, np.zeros(SIZE + 1, np.int64))
                row[-1] += own.num_rows  # the last entry counts texts
                for part in slices(own, "text"):
                    for buckets in _buckets(part.column("text"))[1]:
                        row[:-1] += np.bincount(buckets, minlength=SIZE + 1)[:-1]
                if len(counts) > 64:
                    yield from emit(counts)
                    counts = {}
        yield from emit(counts)

    rows = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    column = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    counts = np.zeros((SIZE + 1, len(languages)))
    counts[rows["bucket"].to_numpy(), column] = rows["n"].to_numpy()
    table = np.zeros((SIZE + 1, len(languages)), np.float32)
    for k in range(len(GRAMS)):
        own = slice(k << BITS, (k + 1) << BITS)
        smoothed = counts[own] + smoothing
        table[own] = np.log(smoothed / smoothed.sum(axis=0))
    return LanguageModel(languages, table, np.log(counts[-1] / counts[-1].sum()))


def identify(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Id, most likely ``language`` and its posterior ``score`` of every row.

    Texts that are null or have no letter, and all texts without a model, get ``und`` and score 0.
    Equal scores go to the first language in order of name.
    """
    ids = docs.select(id_column, text_column).toDF("id", "text")
    shared = Shared(docs.sparkSession, model)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, texts = shared.value, batch.column("text")
        known = np.array([model is not None and bool(t and LETTER.search(t)) for t in texts.to_pylist()], bool)
        names, best = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
        if known.any():
            scores = model.scores(texts.filter(pa.array(known)))
            names[known], best[known] = np.array(model.languages, object)[scores.argmax(axis=1)], scores.max(axis=1)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(names, pa.string()), pa.array(best)], ["id", "language", "score"])

    schema = T.StructType([ids.schema["id"], T.StructField("language", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return ids.mapInArrow(per_slice(predict, "text"), schema).withColumnRenamed("id", id_column)

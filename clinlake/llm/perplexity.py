"""Quality rules: simple counts of each text, and the perplexity of its words.

How likely a word is after the two before it comes from the word n-grams of other texts
(``word_model``).  New words are judged by their spelling: an interpolated modified Kneser-Ney
model of character trigrams (bytes, white space as one blank).  There are at most 256**3 of
those, so the spelling model is small however large the corpus is: sorted arrays of packed
n-grams with their probabilities, which tasks search.  A text is rejected if its perplexity
leaves the band of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.text import WORDS, Shared, WordBatch, gram_hashes, gram_starts, mix, per_slice, slices
from clinlake.llm.word_model import log_perplexities, text_keys
from clinlake.session import checkpointed

BLANK = 32
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
# Bytes that start a character inside a word.
_LETTER = np.array([WORDS[b] and b & 0xC0 != 0x80 for b in range(256)]).astype(np.int64)


def _trigrams(batch: WordBatch) -> np.ndarray:
    """The trigram that ends at each byte, packed into 24 bits; a text starts after two blanks."""
    data = np.where(WORDS[batch.bytes] == 0, BLANK, batch.bytes).astype(np.uint32)
    before = np.full((2, len(data)), BLANK, np.uint32)
    for i in (1, 2):
        before[i - 1, i:] = data[:-i]
        for j in range(i):  # bytes before the text are blanks
            at = batch.offsets[:-1] + j
            before[i - 1, at[at < batch.offsets[1:]]] = BLANK
    return (before[1] << np.uint32(16)) | (before[0] << np.uint32(8)) | data


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and more."""
    n = [max(int((counts == i).sum()), 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0] + [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def _level(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted share of each n-gram among those of its context; the contexts and what is left to shorter ones."""
    off = _discounts(counts)[np.minimum(counts, 3)]
    contexts, where = np.unique(codes >> 8, return_inverse=True)
    total = np.bincount(where, counts)
    return (counts - off) / total[where], contexts, np.bincount(where, off) / total


class SpellingModel:
    """Sorted packed n-grams of each length with log-probabilities, and the log-weights of shorter contexts."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        """``codes``: distinct trigrams; ``counts``: how often each occurs."""
        order = np.argsort(codes)
        grams, seen = [codes[order].astype(np.int64)], [counts[order].astype(np.int64)]
        for bits in (16, 8):  # shorter n-grams count the different bytes before them
            short, n = np.unique(grams[-1] & ((1 << bits) - 1), return_counts=True)
            grams.append(short)
            seen.append(n)
        single, _, left = _level(grams[2], seen[2])
        lower = np.full(256, (left[0] if len(left) else 1.0) / 256)
        lower[grams[2]] += single
        self.single = np.log(lower)
        double, self.contexts1, left1 = _level(grams[1], seen[1])
        double += left1[np.searchsorted(self.contexts1, grams[1] >> 8)] * lower[grams[1] & 255]
        triple, self.contexts2, left2 = _level(grams[0], seen[0])
        triple += left2[np.searchsorted(self.contexts2, grams[0] >> 8)] * double[np.searchsorted(grams[1], grams[0] & 0xFFFF)]
        self.grams = [g.astype(np.uint32) for g in grams[:2]]
        self.logs = [np.log(triple), np.log(double)]
        self.left1, self.left2 = np.log(left1), np.log(left2)

    @staticmethod
    def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return at, table[at] == wanted

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of the last byte of each trigram after the first two."""
        at, known = self._find(self.grams[0], codes)
        if known.all():
            return self.logs[0][at]
        out = np.zeros(len(codes))
        out[known] = self.logs[0][at[known]]
        rest = np.flatnonzero(~known)
        wanted = codes[rest].astype(np.int64)
        at, seen = self._find(self.contexts2, wanted >> 8)
        out[rest[seen]] += self.left2[at[seen]]
        at, known = self._find(self.grams[1], wanted & 0xFFFF)
        out[rest[known]] += self.logs[1][at[known]]
        rest, wanted = rest[~known], wanted[~known]
        at, seen = self._find(self.contexts1, (wanted >> 8) & 255)
        out[rest[seen]] += self.left1[at[seen]]
        out[rest] += self.single[wanted & 255]
        return out


def train(docs: DataFrame, text_column: str = "text") -> SpellingModel:
    """Fit on every text; what reaches the driver is one count per different trigram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, pending = np.zeros(0, np.uint32), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            both = [(codes, counts), *pending]
            joint, where = np.unique(np.concatenate([c for c, _ in both]), return_inverse=True)
            return joint, np.bincount(where, np.concatenate([n for _, n in both]), len(joint)).astype(np.int64)

        for batch in batches:
            for part in slices(batch, "text"):
                pending.append(np.unique(_trigrams(WordBatch(part.column("text"))), return_counts=True))
                if len(pending) == 32:
                    codes, counts = merged()
                    pending = []
        codes, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int32)), pa.array(counts)], ["code", "n"])

    rows = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "code int, n long").groupBy("code").agg(
        F.sum("n").alias("n")).toPandas()
    return SpellingModel(rows["code"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))


def _spelled(batch: WordBatch, model: SpellingModel) -> pa.RecordBatch:
    """The different words, by their hash, with the log-probability of their letters and of their end."""
    words, at = np.unique(batch.hashes(), return_index=True)
    start, end = batch.start[at], batch.end[at]
    codes = _trigrams(batch)
    # Whatever stands before a word must not matter: no text has byte 0 there, so its first letter follows a blank only.
    codes[start] = (np.uint32(BLANK) << np.uint32(8)) | batch.bytes[start]
    upto = np.concatenate([[0.0], np.cumsum(model.log_probabilities(codes))])
    ends = ((codes[end - 1] & np.uint32(0xFFFF)) << np.uint32(8)) | np.uint32(BLANK)
    logs = upto[end] - upto[start] + model.log_probabilities(ends)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(logs)], ["word", "spelled"])


def _repeated_words(batch: WordBatch) -> np.ndarray:
    """Words of each text that lie in a three-word run found at least twice in it."""
    starts = gram_starts(batch.first, 3)
    owner = np.repeat(np.arange(batch.n), np.maximum(batch.counts - 2, 0))
    runs = gram_hashes(batch.hashes(), starts, 3) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    inside = np.zeros(len(batch.start) + 1, np.int64)
    for i in range(3):
        inside[starts[twice] + i] = 1
    upto = np.concatenate([[0], np.cumsum(inside[:-1])])
    return upto[batch.first[1:]] - upto[batch.first[:-1]]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    upto = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return upto[offsets[1:]] - upto[offsets[:-1]]


def _repeated_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, model: SpellingModel, id_column: str = "doc_id", text_column: str = "text",
            language_column: str = "lang") -> DataFrame:
    """Id, language, the counts and ``log_perplexity`` (per word; 0 for texts without letters and digits) of every row.

    ``model`` gives the likelihood of words that the other texts lack.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in three-word runs found at least twice).
    """
    rows = docs.select(id_column, language_column, text_column).toDF("id", "language", "text")
    shared = Shared(docs.sparkSession, model)

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text")
        batch = WordBatch(texts)
        counts = [batch.counts, _sums(_LETTER[batch.bytes], batch.offsets), _sums(_SYMBOL[batch.bytes], batch.offsets),
                  [_repeated_lines(text) for text in texts.cast(pa.binary()).to_pylist()], _repeated_words(batch),
                  text_keys(batch)]
        return pa.RecordBatch.from_arrays([part.column("id"), part.column("language"), *[pa.array(c, pa.int64()) for c in counts]],
                                          ["id", "language", *COUNTS, "text_key"])

    def spell(part: pa.RecordBatch) -> pa.RecordBatch:
        return _spelled(WordBatch(part.column("text")), shared.value)

    schema = T.StructType([rows.schema["id"], rows.schema["language"],
                           *[T.StructField(c, T.LongType()) for c in (*COUNTS, "text_key")]])
    spelling = rows.select("text").mapInArrow(per_slice(spell, "text"), "word long, spelled double").groupBy("word").agg(
        F.round(F.max("spelled"), 6).alias("spelled"))
    judged = log_perplexities(rows, spelling)
    counted = rows.mapInArrow(per_slice(count, "text"), schema).join(judged, "text_key", "left")
    return counted.select(F.col("id").alias(id_column), "language", *COUNTS,
                          F.coalesce("log_perplexity", F.lit(0.0)).alias("log_perplexity"))


def apply_rules(measured: DataFrame, min_words: int = 50, max_repeated: int = 50, spread: float = 6.0,
                least_margin: float = 0.3) -> DataFrame:
    """``measured`` with ``base_failed``, the language's ``band`` of log-perplexity and ``kept``.

    The base rules reject texts of fewer than ``min_words`` words or with over ``max_repeated`` percent repeated words.
    A band reaches ``spread`` times the distance from the median to each quartile, ``least_margin`` at least, over
    the texts of a language that pass the base rules.  Texts far below are mostly near-copies of others, which are no
    junk, so the lower limit leaves out one text in a thousand at most.  Rows without a language share one band.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = checkpointed(measured.withColumn("base_failed", failed))
    quartiles = rows.where("not base_failed and log_perplexity > 0").groupBy("language").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75, 0.001]).alias("q"))
    margin = [F.greatest(spread * (F.col("q")[i + 1] - F.col("q")[i]), F.lit(least_margin)) for i in (0, 1)]
    bands = quartiles.select(F.col("language").alias("_language"), F.struct(
        F.least(F.col("q")[1] - margin[0], F.col("q")[3]).alias("low"), (F.col("q")[1] + margin[1]).alias("high")).alias("band"))
    joined = rows.join(bands, rows["language"].eqNullSafe(bands["_language"]), "left").drop("_language")
    inside = (F.col("log_perplexity") > 0) & F.col("log_perplexity").between(F.col("band.low"), F.col("band.high"))
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))

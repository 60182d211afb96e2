"""How likely the words of texts are in their order, by the word n-grams of all other texts.

An interpolated modified Kneser-Ney model of word trigrams.  The texts are dealt into two halves by
their content, and each half is judged by the n-grams of the other: a text never vouches for itself, nor
does an exact copy of it.  Words that the other half lacks are as likely as their spelling.

The number of n-grams grows with the texts, so the model is never in one place: counts, contexts and
probabilities are tables, joined by their n-gram.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import _BYTE, ALPHANUMERIC, BYTE_POWERS, WordBatch, gram_hashes, mix, per_slice, span_hashes
from clinlake.session import checkpointed

HALVES = (0, 1)
WORDS_OF_GRAM = ("w1", "w2", "w3")


def text_keys(batch: WordBatch) -> np.ndarray:
    """A hash of each whole text."""
    return span_hashes(_BYTE[batch.bytes], batch.offsets[:-1], batch.offsets[1:], BYTE_POWERS).view(np.int64)


def _trigrams(texts: pa.Array) -> pa.RecordBatch:
    """The different trigrams of each text and how often it has them; a text starts after two words 0.

    Words of signs only are passed over: separators would make any list of words easy to foresee.
    """
    batch = WordBatch(texts)
    letters = np.concatenate([[0], np.cumsum(ALPHANUMERIC[batch.bytes], dtype=np.int64)])
    spoken = letters[batch.end] > letters[batch.start]
    owner, last = batch.owner()[spoken], batch.hashes()[spoken]
    nth = np.arange(len(last)) - np.searchsorted(owner, owner)
    before = [np.where(nth >= i, np.roll(last, i), np.uint64(0)) for i in (2, 1)]
    runs = gram_hashes(np.stack([*before, last], axis=1).ravel(), np.arange(len(last)) * 3, 3)
    _, at, n = np.unique(runs ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    columns = [text_keys(batch)[owner[at]], *[w[at].view(np.int64) for w in (*before, last)], n.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", *WORDS_OF_GRAM, "n"])


def _gram(words: list[str]) -> Column:
    """One 64-bit key for an n-gram, from the keys of what is left without its last and without its first word."""
    return F.col(words[0]) if len(words) == 1 else F.xxhash64(_gram(words[:-1]), _gram(words[1:]))


def _smoothed(counts: DataFrame, words: list[str], lower: DataFrame) -> DataFrame:
    """Log-probabilities ``p0`` and ``p1`` of the last word of each ``gram`` by the counts ``n0`` and ``n1`` of the halves.

    ``lower`` has those of the n-grams without their first word.  Each half judges only what the other one has, so
    most n-grams need one of the two; the other is null, and rows stay short on their way to the joins.
    """
    seen = counts.agg(*[F.count_if(F.col(f"n{h}") == i) for h in HALVES for i in range(1, 5)]).first()

    def discount(half: int) -> Column:
        n = [max(x, 1) for x in seen[4 * half:4 * half + 4]]
        y = n[0] / (n[0] + 2 * n[1])
        off = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), 0.95 * i) for i in (1, 2, 3)]
        count = F.col(f"n{half}")
        return F.when(count == 0, 0.0).when(count == 1, off[0]).when(count == 2, off[1]).otherwise(off[2])

    def shares(half: int) -> list[Column]:
        """The discounted share of the n-gram in its context, null if it has none, and what is left to shorter ones."""
        n, total, off, judged = (F.col(name) for name in (f"n{half}", f"total{half}", f"off{half}", f"n{1 - half}"))
        return [F.when((judged > 0) & (n > 0), (n - discount(half)) / total).alias(f"share{half}"),
                F.when(judged > 0, F.when(total > 0, off / total).otherwise(1.0)).alias(f"left{half}")]

    def log_probability(half: int) -> Column:
        share, left, q = (F.col(f"{name}{half}") for name in ("share", "left", "p"))
        return F.when(share.isNotNull(), F.log(share + left * F.exp(q))).otherwise(F.log(left) + q).alias(f"p{half}")

    sums = [total for h in HALVES for total in (F.sum(f"n{h}").alias(f"total{h}"), F.sum(discount(h)).alias(f"off{h}"))]
    if len(words) == 1:
        rows, gram, suffix = counts.crossJoin(counts.agg(*sums)), F.col(words[0]), F.col(words[0])
    else:
        short = counts.select(_gram(words[:-1]).alias("context"), _gram(words[1:]).alias("suffix"), "n0", "n1")
        rows, gram, suffix = short.join(short.groupBy("context").agg(*sums), "context"), F.xxhash64("context", "suffix"), F.col("suffix")
    rows = rows.select(gram.alias("gram"), suffix.alias("suffix"), *[share for h in HALVES for share in shares(h)])
    return rows.join(lower.withColumnRenamed("gram", "suffix"), "suffix").select("gram", *map(log_probability, HALVES))


def log_perplexities(texts: DataFrame, spelling: DataFrame) -> DataFrame:
    """``text_key`` and ``log_perplexity`` (per word) of each different text that has a word with a letter or digit.

    ``texts`` has the column ``text``; ``spelling`` has every ``word`` (its hash) once, with the log-probability
    ``spelled`` of its letters.
    """
    grams = texts.select("text").mapInArrow(
        per_slice(lambda part: _trigrams(part.column("text")), "text"), "text_key long, w1 long, w2 long, w3 long, n int")
    half = F.pmod("text_key", F.lit(2))
    counts = [checkpointed(grams.groupBy(*WORDS_OF_GRAM).agg(
        *[F.sum(F.when(half == h, F.col("n")).otherwise(0)).alias(f"n{h}") for h in HALVES]))]
    for i in (1, 2):  # shorter n-grams count the different words before them
        counts.append(checkpointed(counts[-1].groupBy(*WORDS_OF_GRAM[i:]).agg(
            *[F.count_if(F.col(f"n{h}") > 0).alias(f"n{h}") for h in HALVES])))
    lowest = spelling.select(F.col("word").alias("gram"), *[F.col("spelled").alias(f"p{h}") for h in HALVES])
    model = reduce(lambda lower, i: _smoothed(counts[i], list(WORDS_OF_GRAM[i:]), lower), (2, 1, 0), lowest)
    judged = grams.select("text_key", _gram(list(WORDS_OF_GRAM)).alias("gram"), "n").join(model, "gram")
    other = F.when(half == 0, F.col("p1")).otherwise(F.col("p0"))
    # Sums of the same numbers can differ in their last digits.
    return judged.groupBy("text_key").agg(F.round(-F.sum(F.col("n") * other) / F.sum("n"), 9).alias("log_perplexity"))

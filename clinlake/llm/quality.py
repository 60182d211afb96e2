"""Text quality by logistic regression on hashed word n-grams.

Training follows the regularised leader: each text moves the weights of its
own n-grams only, with a step that shrinks as an n-gram is seen more often, and
the L1 penalty keeps rare ones at zero.  A score is the sparse dot product of the
weights and the shares of a text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.text import ALPHANUMERIC, WORDS, Shared, WordBatch, gram_hashes, gram_starts, per_slice, slices

BITS = 18
SCALE = 10.0  # a text's shares sum to this for each n-gram length

# Runs of signs are words of their own (class 2).
TOKENS = np.where(ALPHANUMERIC == 1, 1, 2 * WORDS).astype(np.uint8)
AGAIN = 0  # the bucket of a word that follows itself, whatever it is, directly or after one other


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For single words and for pairs: the bucket of each, and where each text's begin and end."""
    batch = WordBatch(texts, TOKENS)
    words = batch.hashes()
    for n in (1, 2):
        counts = np.maximum(batch.counts - (n - 1), 0)
        ends = np.cumsum(counts)
        starts = gram_starts(batch.first, n)
        buckets = (gram_hashes(words, starts, n) >> np.uint64(64 - BITS)).astype(np.int64)
        if n == 2:
            later = np.minimum(starts + 2, np.repeat(batch.first[1:], counts) - 1)
            buckets[(words[starts] == words[starts + 1]) | (words[starts] == words[later])] = AGAIN
        yield buckets, ends - counts, ends


class QualityModel:
    """``weights`` has one value for each bucket and the intercept last."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        z = np.full(len(texts), self.weights[-1], np.float64)
        for buckets, starts, ends in _features(texts):
            upto = np.concatenate([[0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            z += SCALE * (upto[ends] - upto[starts]) / np.maximum(ends - starts, 1)
        return 1 / (1 + np.exp(-z))


class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader updates of a logistic regression."""

    def __init__(self, rate: float = 0.3, l1: float = 0.05, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        beyond = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -beyond / (self.l2 + (1 + np.sqrt(n)) / self.rate)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        """One text: its distinct buckets, their values and its label (0 or 1)."""
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        grown = self.n[at] + slope ** 2
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * weights
        self.n[at] = grown


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", max_rows: int = 20_000, shards: int = 4, epochs: int = 3) -> QualityModel:
    """Fit on up to ``max_rows`` labelled rows, picked by the hash of their id; more rows are left unused.

    ``labels`` has one row per id; rows with a null id or label are left out, null texts count as empty.
    Each of ``shards`` groups of them fits a model, and the weights are averaged.  Without labels every score is 0.5.
    """
    picked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).where(
        "id is not null and label is not null").orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(picked), "id")
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).repartition(shards, "shard")
    ordered = dealt.sortWithinPartitions("shard", "id", "text").select("shard", "text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list[tuple[np.ndarray, np.ndarray, float]]] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                found = list(_features(part.column("text")))
                labelled = zip(part.column("shard").to_pylist(), part.column("label").to_pylist(), strict=True)
                for i, (shard, label) in enumerate(labelled):
                    at, values = [np.array([1 << BITS])], [np.ones(1)]
                    for buckets, starts, ends in found:
                        own, counts = np.unique(buckets[starts[i]:ends[i]], return_counts=True)
                        at.append(own)
                        values.append(SCALE * counts / max(ends[i] - starts[i], 1))
                    joint, where = np.unique(np.concatenate(at), return_inverse=True)
                    example = joint.astype(np.int32), np.bincount(where, np.concatenate(values)).astype(np.float32), label
                    kept.setdefault(shard, []).append(example)
        for examples in kept.values():
            leader = FollowTheLeader()
            for _ in range(epochs):
                for example in examples:
                    leader.learn(*example)
            weights = leader.weights().astype("<f4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], ["weights"])

    fitted = [np.frombuffer(r[0], "<f4") for r in ordered.mapInArrow(fit, "weights binary").collect()]
    return QualityModel(np.mean(fitted, axis=0) if fitted else np.zeros((1 << BITS) + 1))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher is better) of every row; null and empty texts get the intercept's."""
    ids = docs.select(id_column, text_column).toDF("id", "text")
    shared = Shared(docs.sparkSession, model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(shared.value.scores(batch.column("text")))], ["id", "score"])

    schema = T.StructType([ids.schema["id"], T.StructField("score", T.DoubleType())])
    return ids.mapInArrow(per_slice(score, "text"), schema).withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``threshold``."""
    shared = Shared(docs.sparkSession, model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pc.greater_equal(pa.array(shared.value.scores(batch.column(text_column))), threshold))

    return docs.mapInArrow(per_slice(keep, text_column), docs.schema)

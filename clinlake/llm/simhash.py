"""Near-duplicate documents by SimHash: fingerprints at most three bits apart.

Fingerprints are linked by balls of half the radius that meet in the middle:

- Up to two bits apart: every fingerprint emits itself and its 64 one-bit
  variants.  Two fingerprints share a variant exactly if they differ in at
  most two bits, so all that meet on a variant (65 at most) are linked to the
  smallest without further checks.
- Three bits apart: one half of the 64 bits then holds at most one of the
  differences, and the numbers of set bits are odd for one fingerprint and
  even for the other.  The even one emits the one-bit variants of each half,
  the odd one the halves themselves.  Pairs that collide and are not connected
  yet are verified.

Only distinct fingerprints take part, so exact copies cost nothing more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.components import connected_components
from clinlake.llm.text import per_slice
from clinlake.session import checkpointed

SHINGLE = 3
SEED = 42


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """SimHash of the ``size``-word shingles; 0 without words, one shingle for shorter texts."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(size)], strict=False) if len(words) >= size else [words]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 size: int = SHINGLE) -> DataFrame:
    """Id and ``fingerprint`` (a signed 64-bit integer) of every row."""
    ids = docs.select(id_column, text_column).toDF("id", "text")

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(text, size) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    schema = T.StructType([ids.schema["id"], T.StructField("fingerprint", T.LongType())])
    return ids.mapInArrow(per_slice(compute, "text"), schema).withColumnRenamed("id", id_column)


def _one_bit(value: F.Column, bits: int) -> F.Column:
    """``value`` and its variants with one of the lowest ``bits`` bits flipped."""
    flips = [0] + [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(bits)]
    return F.explode(F.array(*[value.bitwiseXOR(F.lit(x).cast("long")) for x in flips]))


def _within_two(prints: DataFrame) -> DataFrame:
    """Edges that connect all fingerprints at most two bits apart."""
    met = prints.select("fingerprint", _one_bit(F.col("fingerprint"), 64).alias("variant"))
    smallest = F.min("fingerprint").over(Window.partitionBy("variant"))
    return met.select(F.col("fingerprint").alias("a"), smallest.alias("b")).where("a != b").distinct()


def _three_apart(prints: DataFrame) -> DataFrame:
    """Pairs exactly three bits apart whose ``component`` differs."""
    halves = prints.select("fingerprint", "component", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("bits")),
        F.struct(F.lit(1).alias("half"), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).alias("bits")),
    )).alias("h")).select("fingerprint", "component", "h.half", "h.bits")
    odd = F.bit_count("fingerprint") % 2 == 1
    met = halves.where(odd).unionByName(
        halves.where(~odd).select("fingerprint", "component", "half", _one_bit(F.col("bits"), 32).alias("bits")))
    key = ["half", "bits"]
    mixed = met.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = checkpointed(met.join(mixed.select(key), key))
    # One large component may share a half with a few others: pairs within it are never formed.
    largest = rest.groupBy(*key, "component").count().groupBy(key).agg(F.max_by("component", "count").alias("largest"))
    others = rest.join(largest, key).where("component != largest").select(
        *key, F.col("fingerprint").alias("a"), F.col("component").alias("own"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) == 3
    return others.join(rest, key).where((F.col("own") != F.col("component")) & apart).select(
        "a", F.col("fingerprint").alias("b")).distinct()


def _components(found: DataFrame) -> DataFrame:
    """``component`` (a fingerprint) and ``component_id`` of each different fingerprint of ``found`` (id, fingerprint)."""
    # Few bytes, but each row becomes 65: keep as many tasks as the session gives a shuffle.
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = checkpointed(found.groupBy("fingerprint").agg(F.min("id").alias("first")).repartition(tasks, "fingerprint"))

    def labelled(links: DataFrame) -> DataFrame:
        nodes = prints.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        return nodes.withColumn("component", F.coalesce("component", "fingerprint"))

    close = connected_components(_within_two(prints))
    star = close.select(F.col("node").alias("a"), F.col("component").alias("b"))
    pairs = _three_apart(labelled(close).repartition(tasks, "fingerprint"))
    nodes = labelled(connected_components(star.unionByName(pairs)))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    return nodes.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = SHINGLE) -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most three bits; ``component_id`` is the
    smallest id that links lead to, the row's own included.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Null ids get a component but never name one,
    unless it has no other id.
    """
    found = checkpointed(fingerprints(docs, id_column, text_column, size).toDF("id", "fingerprint"))
    named = _components(found).select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         size: int = SHINGLE) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: the one with the smallest id.

    Null ids come last.  Groups are told apart by their texts only, so ids may be missing or repeated.  The rows
    that stay are chosen by checksums; texts are moved once, to meet those.
    """
    taken = {c.lower() for c in docs.columns}
    key, row = (next(name + "_" * i for i in range(1, len(taken) + 2) if name + "_" * i not in taken) for name in ("key", "row"))
    name = F.col(id_column).cast("string")
    # The length of the id, or -1 without one, tells where the text begins.
    checksum = F.sha2(F.concat_ws(":", F.coalesce(F.octet_length(name), F.lit(-1)), name, text_column), 256)
    order = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), checksum.alias("key"))
    found = fingerprints(docs.select(order.alias("id"), F.col(text_column).alias("text")), "id", "text", size)
    winners = _components(found).select(F.col("component_id.key").alias(key)).distinct()
    kept = docs.withColumn(key, checksum).join(winners, key).groupBy(key).agg(F.first(F.struct(*docs.columns)).alias(row))
    return kept.select(f"{row}.*")

"""Near-duplicates and repeated passages equal brute force over all pairs and windows."""

import random
from collections import Counter

import xxhash
from samples import SCHEMA, documents, sentence
from pyspark.sql import functions as F

from clinlake.llm.components import connected_components
from clinlake.llm.repeats import remove_repeats
from clinlake.llm.simhash import drop_near_duplicates, near_duplicates


def _groups(values: dict, linked) -> dict:
    """Smallest key reachable from each key."""
    out = {}
    for key in sorted(values):
        if key in out:
            continue
        out[key], todo = key, [key]
        while todo:
            at = todo.pop()
            for other in values:
                if other not in out and linked(values[at], values[other]):
                    out[other] = key
                    todo.append(other)
    return out


def _fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rows = documents()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: _fingerprint(text) for i, text, _ in rows if i is not None}
    want = _groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len(got) == len(rows)
    assert {(r[0], r[1] % 2**64, r[2]) for r in got if r[0] is not None} == {(i, prints[i], want[i]) for i in prints}


def test_links_of_one_two_and_three_bits(spark):
    """Fingerprints made up at chosen distances, each reached through the stages that link them."""
    from clinlake.llm import simhash

    rnd, rows = random.Random(5), {}
    for base in (rnd.getrandbits(64) for _ in range(40)):
        for _ in range(6):
            value = base
            for bit in rnd.sample(range(64), rnd.randint(0, 4)):
                value ^= 1 << bit
            rows[len(rows)] = value
    signed = [(i, v - 2**64 if v >> 63 else v) for i, v in rows.items()]
    made = spark.createDataFrame(signed, "id long, fingerprint long")
    plain, simhash.fingerprints = simhash.fingerprints, lambda *_: made
    try:
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates(made).collect()}
    finally:
        simhash.fingerprints = plain
    assert got == _groups(rows, lambda a, b: (a ^ b).bit_count() <= 3)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = drop_near_duplicates(docs)
    groups = near_duplicates(docs).select("component_id").distinct()
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(r[0] for r in groups.collect())


def test_different_texts_stay_whatever_their_ids(spark):
    rnd = random.Random(5)
    texts = [sentence(rnd, 60) for _ in range(12)]
    rows = [(None if i < 6 else 7, text, "extra") for i, text in enumerate(texts)] * 2 + [(3, texts[0], "extra")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert [r.doc_id for r in kept if r.text == texts[0]] == [3]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(900, 901), (901, 900), (7, 7)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, 900: 900, 901: 900}


def test_repeats_equal_all_windows(spark):
    rows, size = documents(), 35
    words = [(text or "").encode().split() for _, text, _ in rows]
    windows = Counter(tuple(w[k:k + size]) for w in words for k in range(len(w) - size + 1))
    want = []
    for (i, _, _), own in zip(rows, words, strict=True):
        gone = set()
        for k in range(len(own) - size + 1):
            if windows[tuple(own[k:k + size])] > 1:
                gone.update(range(k, k + size))
        want.append((i, b" ".join(w for k, w in enumerate(own) if k not in gone).decode(), len(own), len(gone)))
    got = [tuple(r) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sum(r[3] for r in want) > 500
    assert Counter(got) == Counter(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).collect() == [] and remove_repeats(none).collect() == []


def test_one_row_of_each_group_stays_whatever_the_columns_are_called(spark):
    names = ["doc_id", "text", "_fingerprint", "Fingerprint_", "component_", "_row", "row_"]
    rows = [(1, "a b c d", *"vwxyz"), (2, "a b c d", *"vwxyz"), (None, "", *"vwxyz"), (3, None, *"vwxyz"), (4, "e f g h i", *"vwxyz")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, names))
    assert kept.columns == names and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]

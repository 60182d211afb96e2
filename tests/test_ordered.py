"""Skew-safe ordered operators agree with plain window functions, whatever the partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clinlake.operators.ordered import running_sum_within, sequence_within, shift_within


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rnd.randint(0, 40)}"  # one key holds two thirds of all rows
        rows.append((key, rnd.randint(0, 500), i, float(rnd.randint(0, 9))))
    rows.append((None, 1, 99999, 1.0))
    return spark.createDataFrame(rows, "k string, t int, id int, v double")


def test_sequence_matches_row_number(spark):
    df = _data(spark).repartition(13)
    order = [F.col("t").asc(), F.col("id").asc()]
    got = {r["id"]: r["seq"] for r in sequence_within(df, ["k"], order).collect()}
    want = {r["id"]: r["rn"] for r in df.select("id", F.row_number().over(
        Window.partitionBy("k").orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_shift_matches_lag_and_lead(spark):
    df = _data(spark).repartition(5)
    order = [F.col("t").asc(), F.col("id").asc()]
    w = Window.partitionBy("k").orderBy(*order)
    want = {r["id"]: (r["p"], r["n"]) for r in df.select("id", F.lag("v").over(w).alias("p"),
                                                          F.lead("v").over(w).alias("n")).collect()}
    prev = {r["id"]: r["_prev_v"] for r in shift_within(df, ["k"], order, ["v"], -1).collect()}
    nxt = {r["id"]: r["_next_v"] for r in shift_within(df, ["k"], order, ["v"], 1, "_next_").collect()}
    assert {i: (prev[i], nxt[i]) for i in prev} == want


def test_running_sum_matches_window(spark):
    df = _data(spark)
    order = [F.col("t").asc(), F.col("id").asc()]
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = {r["id"]: r["s"] for r in df.select("id", F.sum("v").over(w).alias("s")).collect()}
    got = {r["id"]: r["s"] for r in running_sum_within(df, ["k"], order, "v", "s").collect()}
    assert got == want


def test_hot_key_is_split_across_slices(spark):
    df = _data(spark)
    order = [F.col("t").asc(), F.col("id").asc()]
    ranged = df.repartitionByRange(8, F.col("k").asc_nulls_first(), *order)
    slices = ranged.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert slices > 1


def test_copies_are_numbered_and_shifted_like_windows(spark):
    rows = [("a", 1, 1.0)] * 7 + [("a", 2, 2.0), ("a", 0, 0.5), ("b", 1, 1.0), ("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    order = [F.col("t").asc()]
    seqs = sorted((r["k"], r["t"], r["seq"]) for r in sequence_within(df, ["k"], order).collect())
    assert seqs == [("a", 0, 1)] + [("a", 1, i) for i in range(2, 9)] + [("a", 2, 9), ("b", 1, 1), ("b", 1, 2)]
    prev = sorted(((r["k"], r["t"], r["_prev_v"]) for r in shift_within(df, ["k"], order, ["v"]).collect()), key=repr)
    want = [("a", 0, None), ("a", 1, 0.5)] + [("a", 1, 1.0)] * 6 + [("a", 2, 1.0), ("b", 1, None), ("b", 1, 1.0)]
    assert prev == sorted(want, key=repr)


def test_expand_copies_in_chunks(spark):
    from clinlake.operators.ordered import expand_copies

    df = spark.createDataFrame([("x", 25), ("y", 3)], "k string, _copies long")
    got = sorted((r["k"], r["i"]) for r in expand_copies(df, "i", chunk=10).collect())
    assert got == sorted([("x", i) for i in range(1, 26)] + [("y", i) for i in range(1, 4)])


def test_no_row_is_lost_over_many_partitions(spark):
    """Range boundaries are sampled, so slices must be cut once."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(200_000).select((F.col("id") % 501).alias("k"), F.hash("id").alias("t"), "id")
        order = [F.col("t").asc(), F.col("id").asc()]
        seq = sequence_within(df, ["k"], order)
        by_key = seq.groupBy("k").agg(F.count("*").alias("n"), F.countDistinct("seq").alias("d"), F.max("seq").alias("m"))
        assert by_key.where("n = d and n = m").agg(F.sum("n")).first()[0] == 200_000
        prev = shift_within(df, ["k"], order, ["id"])
        assert (prev.count(), prev.where("_prev_id is null").count()) == (200_000, 501)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_cutting_by_the_first_columns_of_an_order_changes_nothing(spark):
    rows = [(k, t, f"{t * 7 % 5}-{i}") for k in ("a", "b") for t in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, text string").repartition(5)
    order = [F.col("t").asc(), F.col("text").asc()]
    got = shift_within(df, ["k"], order, ["text"], cuts=1).collect()
    previous = {row: before[2] if before[0] == row[0] else None for before, row in zip([(None,) * 3, *sorted(rows)], sorted(rows))}
    assert {(r.k, r.t, r.text): r._prev_text for r in got} == previous

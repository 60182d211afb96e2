"""Model preparation and metrics on small tables with known answers."""

import random

from pyspark.sql import functions as F

from clinlake.operators.ml import metrics, prep


def test_exact_median_and_fill_count(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, None), (4.0, 1.0), (None, 3.0)], "a double, b double")
    got = {r["feature"]: (r["median"], r["filled"]) for r in prep.exact_medians(df, ["a", "b"]).collect()}
    assert got == {"a": (2.5, 1), "b": (3.0, 2)}


def test_gender_index_is_binary_order(spark):
    df = spark.createDataFrame([("female",), ("Female",), (None,), ("male",)], "gender string")
    got = {r["gender"]: r["gender_encoded"] for r in prep.gender_index(df).collect()}
    assert got == {"Female": 0, "female": 1, "male": 2, "unknown": 3}


def test_split_is_exact_per_label_and_partition_independent(spark):
    rows = [(f"p{i:04d}", i % 7 == 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "patient_id string, readmitted_30d boolean")
    a = {r["patient_id"]: r["split"] for r in prep.stratified_split(df).collect()}
    b = {r["patient_id"]: r["split"] for r in prep.stratified_split(df.repartition(17)).collect()}
    assert a == b
    pos = [p for p, flag in rows if flag]
    assert sum(a[p] == "test" for p in pos) == round(0.2 * len(pos))
    assert sum(v == "test" for v in a.values()) == round(0.2 * len(pos)) + round(0.2 * (1000 - len(pos)))


def test_auc_matches_pairwise_count(spark):
    rnd = random.Random(1)
    rows = [(f"p{i}", round(rnd.random(), 1), rnd.randint(0, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "patient_id string, readmission_risk_score double, actual_readmitted long")
    df = df.withColumn("predicted_readmitted", (F.col("readmission_risk_score") >= 0.5).cast("long"))
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(metrics.roc_auc(df).first()["auc"] - want) < 1e-12
    cm = {(r[0], r[1]): r[2] for r in metrics.confusion_matrix(df).collect()}
    assert len(cm) == 4 and sum(cm.values()) == 300

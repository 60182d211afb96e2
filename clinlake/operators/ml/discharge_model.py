"""Readmission risk of hospital discharges: learn from past ones, test on later ones, score those just sent home."""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.gold import LAB_FEATURES
from clinlake.operators.ml import metrics, prep
from clinlake.operators.ml.model import BoostParams, boosted_trees
from clinlake.operators.ordered import sequence_within
from clinlake.session import checkpointed

FEATURES = ["age", "los_days", "prior_inpatient", "prior_emergency", "condition_count", "medication_count", "procedure_count",
            *LAB_FEATURES.values()]
STAY = ["patient_id", "encounter_id", "admitted", "discharged"]
TEST_SHARE = 0.2
ROWS_PER_PARTITION = 50_000
RUN_SCHEMA = "train_rows long, test_rows long, current_rows long, test_auc double, params string"


def in_parts(stays: DataFrame) -> DataFrame:
    """``stays`` as ``train``, ``test`` (the last fifth of those with a known outcome) or ``current`` (patient alive, outcome open)."""
    known = stays.where("readmitted_30d is not null")
    n = known.count()
    first_of_test = n - round(TEST_SHARE * n)
    numbered = sequence_within(known, [], [F.col(c).asc() for c in ("discharged", "admitted", "patient_id", "encounter_id")],
                               "_nth", rows_distinct=True)
    dealt = numbered.withColumn("part", F.when(F.col("_nth") > first_of_test, "test").otherwise("train")).drop("_nth")
    current = stays.where("readmitted_30d is null and not coalesce(deceased, false)").withColumn("part", F.lit("current"))
    return checkpointed(dealt.unionByName(current))


def train_and_score(stays: DataFrame, path: str, params: BoostParams) -> tuple[DataFrame, dict]:
    """Scores of the test and current stays, and figures of the run; model and medians are stored under ``path``.

    With one outcome in all training rows every score is 0 or 1 accordingly, without training rows it is null.
    """
    rows = in_parts(checkpointed(stays))
    train = rows.where("part = 'train'")
    sizes = {r["part"]: r["rows"] for r in rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).collect()}
    positive = train.where("readmitted_30d").count()
    negative = sizes.get("train", 0) - positive
    found = prep.exact_medians(train, FEATURES)
    medians = {c: 0.0 for c in FEATURES} | {r["feature"]: r["median"] or 0.0 for r in found.collect()}
    stays.sparkSession.createDataFrame(list(medians.items()), "feature string, median double").write.mode("overwrite").parquet(f"{path}/medians")

    scored = rows.where("part <> 'train'")
    if positive and negative:
        label = F.col("readmitted_30d").cast("double")
        ready = _assembled(train, medians).select(
            *STAY, "features", label.alias("label_d"), F.when(label == 1, negative / positive).otherwise(1.0).alias("weight"))
        # Trees sample rows by their place, so the same rows must always lie in the same places.
        parts = sizes["train"] // ROWS_PER_PARTITION + 1
        boosted_trees(params).fit(checkpointed(ready.repartition(parts, *STAY).sortWithinPartitions(*STAY))).write().overwrite().save(f"{path}/gbt")
        trees = GBTClassificationModel.load(f"{path}/gbt")
        scored = trees.transform(_assembled(scored, medians)).withColumn("risk_score", vector_to_array("probability")[1])
    else:
        only = 1.0 if positive else 0.0 if negative else None
        scored = scored.withColumn("risk_score", F.lit(only).cast("double"))
    scored = checkpointed(scored.select(*STAY, "part", "readmitted_30d", "risk_score"))
    ranked = sequence_within(scored, ["part"], [F.col("risk_score").desc(), *[F.col(c).asc() for c in ("patient_id", "encounter_id", "admitted", "discharged")]],
                             "risk_rank", rows_distinct=True)
    tested = scored.where("part = 'test'").select(F.col("risk_score").alias(metrics.SCORE), F.col("readmitted_30d").cast("int").alias(metrics.ACTUAL))
    run = {"train_rows": sizes.get("train", 0), "test_rows": sizes.get("test", 0), "current_rows": sizes.get("current", 0),
           "test_auc": metrics.roc_auc(tested).first()["auc"], "params": json.dumps(params.as_dict(), sort_keys=True)}
    return ranked.withColumn("risk_rank", F.col("risk_rank").cast("long")), run


def _assembled(rows: DataFrame, medians: dict[str, float]) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(prep.impute(rows, medians, FEATURES))

"""Tables read from per-patient contributions: importance, effects, waterfall, top factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.ml.prep import FEATURES

TOP_FACTORS = 3


def _names():
    return F.array(*[F.lit(f) for f in FEATURES])


def long_contributions(shap: DataFrame) -> DataFrame:
    """(patient_id, position 1..26, feature, contribution)."""
    return shap.select("patient_id", F.posexplode("contributions").alias("_i", "contribution")).select(
        "patient_id", (F.col("_i") + 1).alias("position"), F.get(_names(), F.col("_i")).alias("feature"),
        "contribution",
    )


def feature_importance(shap: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, ranked (ties by feature order)."""
    agg = long_contributions(shap).groupBy("position", "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    order = Window.orderBy(F.desc("mean_abs"), F.asc("position"))
    return agg.select("feature", "mean_abs", F.row_number().over(order).alias("rank"))


def feature_effects(shap: DataFrame, inputs: DataFrame) -> DataFrame:
    """(patient, feature, position, model input value, contribution)."""
    values = inputs.select("patient_id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("_v"))
    joined = shap.join(values, "patient_id")
    return joined.select(
        "patient_id", F.inline(F.arrays_zip(_names().alias("feature"), F.sequence(F.lit(1), F.lit(len(FEATURES)))
                                            .alias("position"), F.col("_v").alias("value"),
                                            F.col("contributions").alias("contribution"))),
    ).select("patient_id", "feature", F.col("position").cast("int"), "value", "contribution")


def waterfall(shap: DataFrame, inputs: DataFrame, patient: DataFrame) -> DataFrame:
    """One patient's contributions by size, with the running margin from the base value."""
    chosen = shap.join(patient.select("patient_id"), "patient_id", "left_semi")
    effects = feature_effects(chosen, inputs).join(chosen.select("patient_id", "base_value"), "patient_id")
    order = [F.desc(F.abs("contribution")), F.asc("position")]
    step = Window.partitionBy("patient_id").orderBy(*order)
    running = step.rowsBetween(Window.unboundedPreceding, 0)
    return effects.select(
        "patient_id", F.row_number().over(step).alias("step"), "feature", "value", "contribution",
        (F.col("base_value") + F.sum("contribution").over(running)).alias("cumulative"),
    )


def top_risk_factors(shap: DataFrame, scores: DataFrame | None = None, n: int = TOP_FACTORS) -> DataFrame:
    """Per patient: risk score and the ``n`` features of largest absolute contribution, joined by ', '.

    Without ``scores`` the score is the sigmoid of the explained log-odds
    margin, which equals the model's probability, so no join is needed.
    """
    ranked = F.array_sort(
        F.arrays_zip(F.transform("contributions", lambda c: -F.abs(c)).alias("k"),
                     F.sequence(F.lit(0), F.lit(len(FEATURES) - 1)).alias("i")),
    )
    names = F.transform(F.slice(ranked, 1, n), lambda e: F.get(_names(), e["i"]))
    if scores is None:
        rows = shap.withColumn("readmission_risk_score", 1.0 / (1.0 + F.exp(-F.col("margin"))))
    else:
        rows = shap.join(scores, "patient_id")
    return rows.select("patient_id", "readmission_risk_score", F.array_join(names, ", ").alias("top_risk_factors"))

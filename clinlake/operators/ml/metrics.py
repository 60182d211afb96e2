"""Classifier metrics computed from a score table (patient, score, predicted, actual)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.ordered import running_sum_within

SCORE, PRED, ACTUAL = "readmission_risk_score", "predicted_readmitted", "actual_readmitted"


def _safe_ratio(n, d):
    return F.coalesce(F.try_divide(n.cast("double"), d), F.lit(0.0))


def roc_auc(scores: DataFrame) -> DataFrame:
    """One row: ROC AUC by the rank-sum rule (ties count one half); NULL without both classes.

    Rows are grouped per distinct score first, then negatives below each score
    are summed over a range-partitioned order, so no task sees every score.
    """
    grouped = scores.groupBy(SCORE).agg(
        F.count(F.when(F.col(ACTUAL) == 1, 1)).alias("pos"), F.count(F.when(F.col(ACTUAL) == 0, 1)).alias("neg")
    )
    cum = running_sum_within(grouped, [], [F.col(SCORE).asc()], "neg", "neg_upto")
    won = cum.select((F.col("pos") * (F.col("neg_upto") - F.col("neg") + 0.5 * F.col("neg"))).alias("w"),
                     "pos", "neg")
    return won.agg(F.try_divide(F.sum("w"), F.sum("pos") * F.sum("neg")).alias("auc"))


def counts(scores: DataFrame) -> DataFrame:
    """One row of tp, fp, fn, tn."""
    a, p = F.col(ACTUAL), F.col(PRED)
    return scores.agg(
        F.count(F.when((a == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((a == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((a == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((a == 0) & (p == 0), 1)).alias("tn"),
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """auc, precision, recall, f1 (positive class) and test_rows."""
    c = counts(scores)
    precision = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    pr = c.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return pr.select(
        roc_auc(scores).scalar().alias("auc"), "precision", "recall", f1.alias("f1"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
    )


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """All four (actual, predicted) cells, zero when empty."""
    spark = scores.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], f"{ACTUAL} bigint, {PRED} bigint")
    cells = scores.groupBy(ACTUAL, PRED).agg(F.count(F.lit(1)).alias("patients"))
    return grid.join(cells, [ACTUAL, PRED], "left").fillna(0, ["patients"])


def classification_report(scores: DataFrame) -> DataFrame:
    """Per-class precision, recall, f1 and support, then accuracy, macro and weighted averages."""
    c = counts(scores)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def cls(label: str, t, f_pos, f_neg, support):
        p, r = _safe_ratio(t, t + f_pos), _safe_ratio(t, t + f_neg)
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        _safe_ratio(2 * p * r, p + r).alias("f1"), support.alias("support"))

    per_class = c.select(F.inline(F.array(cls("0", tn, fn, fp, tn + fp), cls("1", tp, fp, fn, tp + fn))))
    total = tp + fp + fn + tn
    accuracy = c.select(
        F.lit("accuracy").alias("label"), _safe_ratio(tp + tn, total).alias("precision"),
        _safe_ratio(tp + tn, total).alias("recall"), _safe_ratio(tp + tn, total).alias("f1"), total.alias("support"))
    macro = per_class.agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").alias("support"))
    weighted = per_class.agg(
        F.lit("weighted avg").alias("label"),
        *[_safe_ratio(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(m) for m in ("precision", "recall",
                                                                                              "f1")],
        F.sum("support").alias("support"))
    return per_class.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def top_scores(scores: DataFrame, n: int = 10) -> DataFrame:
    order = [F.desc(SCORE), F.asc("patient_id")]
    top = scores.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "patient_id", SCORE)


def performance_by_group(scores: DataFrame, attributes: list[str]) -> DataFrame:
    """How well the predictions hold for each value of each attribute; null counts as ``unknown``.

    Rates are fractions: null where a group has nobody to take them from.
    """
    long = scores.select(SCORE, PRED, ACTUAL, F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.coalesce(a, F.lit("unknown")).alias("value")) for a in attributes])))
    predicted, actual = F.col(PRED).cast("double"), F.col(ACTUAL)
    return long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("patients"), F.avg(SCORE).alias("mean_score"), F.avg(actual).alias("actual_rate"),
        F.avg(predicted).alias("predicted_rate"), F.avg(F.when(actual == 1, predicted)).alias("recall"),
        F.avg(F.when(actual == 0, predicted)).alias("false_positive_rate"))

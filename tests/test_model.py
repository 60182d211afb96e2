"""A small boosted model end to end: stored, reloaded, scored and explained consistently."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clinlake.operators.ml import explain, metrics, model, prep
from clinlake.plans import modeling
from clinlake.plans.layers import Silver, features_of


@pytest.fixture(scope="module")
def trained(spark, sf01, tmp_path_factory):
    feats = features_of(Silver(spark, sf01)).checkpoint()
    path = str(tmp_path_factory.mktemp("model") / "readmission")
    fitted = model.fit(feats, path, model.BoostParams(rounds=12, depth=3))
    return feats, fitted


def test_reload_scores_identically(spark, trained):
    feats, fitted = trained
    split = prep.stratified_split(feats)
    first = {r["patient_id"]: r[metrics.SCORE] for r in model.score(fitted, feats, split).collect()}
    again = {r["patient_id"]: r[metrics.SCORE] for r in model.score(model.load(spark, fitted.path), feats,
                                                                       split).collect()}
    assert first == again and all(0.0 <= v <= 1.0 for v in first.values())
    assert fitted.run["test_rows"] == len(first)


def test_contributions_add_up_to_the_model_probability(spark, trained):
    feats, fitted = trained
    shap = {r["patient_id"]: r for r in model.shap_values(fitted, feats).collect()}
    scores = model.score(fitted, feats, prep.stratified_split(feats)).collect()
    for s in scores:
        row = shap[s["patient_id"]]
        assert abs(row["base_value"] + sum(row["contributions"]) - row["margin"]) < 1e-9
        assert abs(1.0 / (1.0 + math.exp(-row["margin"])) - s[metrics.SCORE]) < 1e-9
        assert len(row["contributions"]) == len(prep.FEATURES)


def test_explanation_tables(spark, trained):
    feats, fitted = trained
    shap = model.shap_values(fitted, feats).checkpoint()
    inputs = fitted.prepare(feats)
    importance = explain.feature_importance(shap).collect()
    assert sorted(r["rank"] for r in importance) == list(range(1, 27))
    ordered = sorted(importance, key=lambda r: r["rank"])
    assert all(a["mean_abs"] >= b["mean_abs"] for a, b in zip(ordered, ordered[1:]))
    top = shap.orderBy("margin", ascending=False).limit(1).select("patient_id")
    steps = explain.waterfall(shap, inputs, top).orderBy("step").collect()
    best = shap.orderBy("margin", ascending=False).first()
    assert len(steps) == 26 and abs(steps[-1]["cumulative"] - best["margin"]) < 1e-9
    scores = shap.selectExpr("patient_id", "1 / (1 + exp(-margin)) AS readmission_risk_score")
    factors = {r["patient_id"]: r["top_risk_factors"] for r in explain.top_risk_factors(shap, scores).collect()}
    for r in shap.collect():
        order = sorted(range(26), key=lambda i: (-abs(r["contributions"][i]), i))[:3]
        assert factors[r["patient_id"]] == ", ".join(prep.FEATURES[i] for i in order)


def test_features_are_computed_once_for_training_and_scoring(spark, sf01, monkeypatch):
    calls = []
    monkeypatch.setattr(modeling, "features", lambda *args: calls.append(args) or spark.range(3).withColumn("parsed", F.rand()))
    monkeypatch.setattr(modeling.model, "load_split", lambda *args: None)
    monkeypatch.setattr(modeling, "fitted_model", lambda *args, feats: SimpleNamespace(path="", trained_on=feats))
    monkeypatch.setattr(modeling.model, "score", lambda model, feats, split: feats if feats is model.trained_on else None)
    scores = modeling.score_readmission(spark, sf01)
    assert len(calls) == 1 and "rand" not in scores._jdf.queryExecution().optimizedPlan().toString()


def test_groups_are_judged_on_the_features_that_trained_the_model(spark, sf01, monkeypatch):
    trained_on = []
    monkeypatch.setattr(modeling, "train_model", lambda *args: trained_on.append(args[-1]) or SimpleNamespace(path=""))
    monkeypatch.setattr(modeling.model, "load_split", lambda *args: None)
    monkeypatch.setattr(modeling.model, "score", lambda model, feats, split: feats.select(
        "patient_id", F.lit(0.5).alias(metrics.SCORE), F.lit(1).alias(metrics.PRED), F.lit(1).alias(metrics.ACTUAL)
    ) if feats is trained_on[0] else None)
    monkeypatch.setattr(modeling, "model_path", lambda *args: f"{sf01}/no-model-here")
    assert modeling.model_performance_by_group(spark, sf01).where("attribute = 'gender'").count() > 0


def test_scores_are_computed_once_for_all_metrics(spark, sf01, monkeypatch):
    rows = spark.createDataFrame([("a", 0.9, 1, 1), ("b", 0.2, 0, 0), ("c", 0.6, 1, 0)],
                                 f"patient_id string, {metrics.SCORE} double, {metrics.PRED} long, {metrics.ACTUAL} long")
    scored = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            scored.add(len(batch))
            yield batch

    monkeypatch.setattr(modeling, "score_readmission", lambda *args: rows.mapInPandas(count, rows.schema))
    result = modeling.evaluate_classifier(spark, sf01).first()
    assert (result.auc, result.recall, result.test_rows, scored.value) == (1.0, 1.0, 3, 3)


def test_only_the_top_patient_is_explained(spark, trained, monkeypatch):
    feats, fitted = trained
    explained, shap = [], model.shap_values
    monkeypatch.setattr(modeling, "model_and_features", lambda *args: (fitted, feats))
    monkeypatch.setattr(modeling.model, "shap_values", lambda fitted, rows: explained.append(rows.count()) or shap(fitted, rows))
    steps = modeling.explain_top_patient(spark, "").collect()
    best = metrics.top_scores(model.score(fitted, feats, model.load_split(spark, fitted.path)), 1).first()
    assert explained == [1] and len(steps) == 26 and {r.patient_id for r in steps} == {best.patient_id}
    last = max(steps, key=lambda r: r.step)
    assert abs(1 / (1 + math.exp(-last.cumulative)) - best[metrics.SCORE]) < 1e-9


def test_training_has_no_more_tasks_than_cores(spark, trained, tmp_path, monkeypatch):
    class Stop(Exception):
        pass

    def fit(rows):
        raise Stop(rows.rdd.getNumPartitions())

    monkeypatch.setattr(model, "boosted_trees", lambda params: SimpleNamespace(fit=fit))
    with pytest.raises(Stop) as stopped:
        model.fit(trained[0].repartition(23), str(tmp_path))
    assert stopped.value.args[0] <= spark.sparkContext.defaultParallelism

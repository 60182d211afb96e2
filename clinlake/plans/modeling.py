"""Named jobs for the 30-day readmission model: prepare, train, score, evaluate, explain.

Training stores the model with its fitted preparation in a folder under the
shared checkpoint folder (``spark.checkpoint.dir``) or ``model_root``; every
other job reloads it, training first only when no stored model matches the
source and parameters.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.gold import age_band
from clinlake.operators.discharges import discharge_features
from clinlake.operators.ml import discharge_model, explain, metrics, model, prep
from clinlake.plans.layers import SUMMARY_SHARED, Silver, features_of
from clinlake.session import checkpoint_dir, checkpointed
from clinlake.sources.tables import append_table, overwrite_table

log = logging.getLogger(__name__)

PARAMS = model.BoostParams()
# Bumped whenever the stored model layout or feature preparation changes, so older folders are not reused.
MODEL_FORMAT = 2


def features(spark: SparkSession, source: str) -> DataFrame:
    return features_of(Silver(spark, source, shared=SUMMARY_SHARED))


def model_path(spark: SparkSession, source: str, params: model.BoostParams = PARAMS,
               model_root: str | None = None) -> str:
    root = model_root or f"{checkpoint_dir(spark)}/models"
    digest = hashlib.sha1(f"{MODEL_FORMAT}|{source}|{sorted(params.as_dict().items())}".encode()).hexdigest()[:16]
    return f"{root}/readmission_{digest}"


def train_model(spark: SparkSession, source: str, params: model.BoostParams = PARAMS,
                model_root: str | None = None, feats: DataFrame | None = None) -> model.FittedModel:
    """Train on the current tables, or on their features ``feats``, replace the stored model and record the run."""
    path = model_path(spark, source, params, model_root)
    fitted = model.fit(features(spark, source) if feats is None else feats, path, params)
    runs = f"{path.rsplit('/', 1)[0]}/runs"
    append_table(spark.createDataFrame([fitted.run]).withColumn("recorded_at", F.current_timestamp()), runs,
                 fmt="json")
    return fitted


def fitted_model(spark: SparkSession, source: str, params: model.BoostParams = PARAMS,
                 model_root: str | None = None, feats: DataFrame | None = None) -> model.FittedModel:
    """The stored model for this source and parameters; trains one only if none is stored."""
    path = model_path(spark, source, params, model_root)
    try:
        return model.load(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    log.info("no model is stored at %s: training one", path)
    return train_model(spark, source, params, model_root, feats)


def model_and_features(spark: SparkSession, source: str, feats: DataFrame | None = None) -> tuple[model.FittedModel, DataFrame]:
    """The fitted model and the features to apply it to.

    Features come from parsing every document, so they are stored first: training and all later steps read them.
    """
    feats = checkpointed(features(spark, source)) if feats is None else feats
    return fitted_model(spark, source, feats=feats), feats


def encode_features(spark: SparkSession, source: str) -> DataFrame:
    return prep.encode_features(features(spark, source))


def impute_median(spark: SparkSession, source: str) -> DataFrame:
    feats = features(spark, source)
    return prep.exact_medians(prep.encode(feats, prep.gender_index(feats)), prep.NUMERIC)


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    split = prep.stratified_split(features(spark, source))
    return split


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    return prep.class_weights(prep.stratified_split(features(spark, source)))


def train_readmission_model(spark: SparkSession, source: str) -> DataFrame:
    run = train_model(spark, source).run
    return spark.createDataFrame(
        [(run["run_name"], run["train_rows"], run["test_rows"], run["test_auc"])],
        "run_name string, train_rows bigint, test_rows bigint, test_auc double",
    )


def score_readmission(spark: SparkSession, source: str, warehouse: str | None = None, feats: DataFrame | None = None) -> DataFrame:
    fitted, feats = model_and_features(spark, source, feats)
    scores = model.score(fitted, feats, model.load_split(spark, fitted.path))
    if warehouse:
        overwrite_table(scores, warehouse, "gold", "readmission_scores")
    return scores


def model_performance_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Whether the model works equally well for patients of every gender, age, origin and country."""
    s = Silver(spark, source, shared=(*SUMMARY_SHARED, "patient"))
    fitted, feats = model_and_features(spark, source, checkpointed(features_of(s)))
    people = feats.select("patient_id", F.lower("gender").alias("gender"), age_band(F.col("age")).alias("age_band"), "country").join(
        s.patient.select("patient_id", "race", "ethnicity"), "patient_id")
    scores = model.score(fitted, feats, model.load_split(spark, fitted.path))
    return metrics.performance_by_group(scores.join(people, "patient_id"), ["gender", "age_band", "race", "ethnicity", "country"])


def score_discharges(spark: SparkSession, source: str, warehouse: str | None = None, params: model.BoostParams = PARAMS) -> DataFrame:
    """Risk of readmission for the newest discharges, by a model trained on earlier ones; stored with its run."""
    s = Silver(spark, source, shared=("patient", "encounter"))
    stays = discharge_features(s.patient, s.encounter, s.condition, s.medication, s.observation, s.procedure).join(
        s.patient.select("patient_id", "deceased"), "patient_id")
    path = model_path(spark, source, params).replace("/readmission_", "/discharges_")
    scores, run = discharge_model.train_and_score(stays, path, params)
    append_table(spark.createDataFrame([run], discharge_model.RUN_SCHEMA).withColumn("recorded_at", F.current_timestamp()),
                 f"{path.rsplit('/', 1)[0]}/discharge_runs", fmt="json")
    stored = overwrite_table(scores, warehouse or path, "gold", "discharge_scores")
    return spark.read.parquet(stored)


def evaluate_classifier(spark: SparkSession, source: str) -> DataFrame:
    return metrics.evaluate(checkpointed(score_readmission(spark, source)))  # read for the counts and for the AUC


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    return metrics.confusion_matrix(score_readmission(spark, source))


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    return metrics.classification_report(score_readmission(spark, source))


def top_risk_patients(spark: SparkSession, source: str) -> DataFrame:
    return metrics.top_scores(score_readmission(spark, source))


def shap_values(spark: SparkSession, source: str, feats: DataFrame | None = None) -> DataFrame:
    return model.shap_values(*model_and_features(spark, source, feats))


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    return explain.feature_importance(shap_values(spark, source))


def feature_effects(spark: SparkSession, source: str) -> DataFrame:
    fitted, feats = model_and_features(spark, source)
    return explain.feature_effects(model.shap_values(fitted, feats), fitted.prepare(feats))


def explain_top_patient(spark: SparkSession, source: str) -> DataFrame:
    fitted, feats = model_and_features(spark, source)
    top = checkpointed(metrics.top_scores(model.score(fitted, feats, model.load_split(spark, fitted.path)), 1))
    own = feats.join(top, "patient_id", "left_semi")  # contributions depend on the patient's own features only
    return explain.waterfall(model.shap_values(fitted, own), fitted.prepare(own), top)


def top_risk_factors(spark: SparkSession, source: str, feats: DataFrame | None = None) -> DataFrame:
    shap = shap_values(spark, source, feats)
    return explain.top_risk_factors(shap)


def explain_risk_factors(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Whole explanation job: contributions for every patient, then the risk-factor and chart tables."""
    fitted, feats = model_and_features(spark, source)
    shap = model.shap_values(fitted, feats)
    factors = explain.top_risk_factors(shap)
    if warehouse:
        shap = shap.checkpoint()
        inputs = fitted.prepare(feats)
        overwrite_table(explain.top_risk_factors(shap), warehouse, "gold", "patient_risk_factors")
        overwrite_table(explain.feature_importance(shap), warehouse, "gold", "feature_importance")
        overwrite_table(explain.feature_effects(shap, inputs), warehouse, "gold", "feature_effects")
        top = metrics.top_scores(model.score(fitted, feats, model.load_split(spark, fitted.path)), 1)
        overwrite_table(explain.waterfall(shap, inputs, top), warehouse, "gold", "top_patient_waterfall")
    return factors

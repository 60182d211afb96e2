"""Readmission model: fit, store with its preparation, reload, score and explain.

A fitted model is stored as one folder holding the MLlib model, the gender
encoding and the feature medians, so scoring and explanation prepare rows
exactly as training did.  Only these small fitted parameters and the trees
travel to the driver; patient rows stay distributed.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators.ml import metrics, prep
from clinlake.operators.ml.treeshap import Tree, ensemble_shap

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostParams:
    """Gradient-boosted trees settings."""

    rounds: int = 300
    depth: int = 5
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42

    def as_dict(self) -> dict:
        return dict(self.__dict__)


@dataclass
class FittedModel:
    path: str
    model: GBTClassificationModel
    genders: DataFrame
    medians: dict[str, float | None]
    run: dict = field(default_factory=dict)

    def prepare(self, features: DataFrame) -> DataFrame:
        """Encoded and imputed model inputs with the fitted preparation."""
        encoded = prep.encode(features, self.genders)
        return prep.impute(encoded, self.medians, prep.NUMERIC).withColumn(
            "gender_encoded", F.col("gender_encoded").cast("double"))


def assemble(df: DataFrame) -> DataFrame:
    cast = df.withColumns({c: F.col(c).cast("double") for c in prep.FEATURES})
    return VectorAssembler(inputCols=prep.FEATURES, outputCol="features", handleInvalid="keep").transform(cast)


def boosted_trees(params: BoostParams) -> GBTClassifier:
    """The untrained classifier; it reads the columns ``features``, ``label_d`` and ``weight``."""
    return GBTClassifier(
        featuresCol="features", labelCol="label_d", weightCol="weight", maxIter=params.rounds,
        maxDepth=params.depth, stepSize=params.learning_rate, subsamplingRate=params.row_sample,
        featureSubsetStrategy=str(params.feature_sample), seed=params.seed, checkpointInterval=10,
    )


def fit(features: DataFrame, path: str, params: BoostParams = BoostParams(), run_name: str | None = None) -> FittedModel:
    """Fit on the train side of the stratified split, evaluate on test, store everything under ``path``."""
    spark = features.sparkSession
    features = features.checkpoint()
    prep.stratified_split(features, seed=params.seed).write.mode("overwrite").parquet(f"{path}/split")
    split = load_split(spark, path)
    genders = prep.gender_index(features)
    genders.write.mode("overwrite").parquet(f"{path}/genders")
    genders = spark.read.parquet(f"{path}/genders")
    encoded = prep.encode(features, genders)
    medians_df = prep.exact_medians(encoded, prep.NUMERIC)
    medians = {r["feature"]: r["median"] for r in medians_df.collect()}
    medians_df.write.mode("overwrite").parquet(f"{path}/medians")
    weights = {r["label"]: r["weight"] for r in prep.class_weights(split).collect()}
    data = prep.impute(encoded, medians, prep.NUMERIC).join(split, "patient_id").withColumn(
        "gender_encoded", F.col("gender_encoded").cast("double"))
    data = data.withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(weights.get(1) or 1.0)).otherwise(F.lit(1.0))
    ).withColumn("label_d", F.col("label").cast("double"))
    # Boosting runs thousands of short stages over these rows: more tasks than cores would only make each one longer.
    assembled = assemble(data).select("patient_id", "label", "label_d", "weight", "split", "features").coalesce(
        spark.sparkContext.defaultParallelism).checkpoint()
    train = assembled.where(F.col("split") == "train")
    sizes = {r["split"]: (r["rows"], r["rate"]) for r in assembled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("rate")).collect()}
    log.info("split sizes and readmission rates: %s", sizes)
    model = boosted_trees(params).fit(train)
    model.write().overwrite().save(f"{path}/gbt")
    fitted = FittedModel(path, GBTClassificationModel.load(f"{path}/gbt"), genders, medians)
    scored = score(fitted, features, split)
    evaluated = metrics.evaluate(scored).first()
    run = {
        "run_name": run_name or f"readmission_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S}",
        "train_rows": int(sizes.get("train", (0, 0))[0]),
        "test_rows": int(sizes.get("test", (0, 0))[0]),
        "test_auc": evaluated["auc"],
        "precision": evaluated["precision"],
        "recall": evaluated["recall"],
        "f1": evaluated["f1"],
        "params": json.dumps(params.as_dict(), sort_keys=True),
    }
    spark.createDataFrame([run]).write.mode("overwrite").json(f"{path}/run")
    fitted.run = run
    return fitted


def load(spark: SparkSession, path: str) -> FittedModel:
    """Reload a stored model with its preparation; raises if the folder is incomplete."""
    run = spark.read.json(f"{path}/run").first().asDict()
    medians = {r["feature"]: r["median"] for r in spark.read.parquet(f"{path}/medians").collect()}
    return FittedModel(path, GBTClassificationModel.load(f"{path}/gbt"), spark.read.parquet(f"{path}/genders"),
                       medians, run)


def load_split(spark: SparkSession, path: str) -> DataFrame:
    """The side of each patient when the model was trained; patients that came later have none."""
    return spark.read.parquet(f"{path}/split")


def score(fitted: FittedModel, features: DataFrame, split: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Test-side patients: probability of readmission, prediction at ``threshold`` and the actual label."""
    test = split.where(F.col("split") == "test").select("patient_id", "label")
    rows = assemble(fitted.prepare(features.join(test, "patient_id", "left_semi")))
    out = fitted.model.transform(rows.select("patient_id", "features"))
    p = vector_to_array("probability")[1]
    return out.select("patient_id", p.alias(metrics.SCORE)).join(test, "patient_id").select(
        "patient_id", metrics.SCORE,
        (F.col(metrics.SCORE) >= threshold).cast("bigint").alias(metrics.PRED),
        F.col("label").cast("bigint").alias(metrics.ACTUAL),
    )


def load_trees(spark: SparkSession, path: str) -> tuple[list[Tree], list[float]]:
    """The fitted trees as flat arrays, from the stored model's node table.

    The node table's size is set by the boosting parameters (rounds x nodes
    per tree), not by the data.
    """
    model = GBTClassificationModel.load(f"{path}/gbt")
    weights = list(model.treeWeights)
    nodes = spark.read.parquet(f"{path}/gbt/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
    ).toPandas()
    trees = []
    for tree_id in range(len(weights)):
        t = nodes[nodes["treeID"] == tree_id].sort_values("id")
        idx = {nid: i for i, nid in enumerate(t["id"])}
        remap = np.vectorize(lambda c: idx.get(c, -1))
        trees.append(Tree(
            left=remap(t["leftChild"].to_numpy()).astype(np.int64),
            right=remap(t["rightChild"].to_numpy()).astype(np.int64),
            feature=t["feature"].fillna(-1).to_numpy().astype(np.int64),
            threshold=t["threshold"].fillna(0.0).to_numpy().astype(np.float64),
            value=t["prediction"].to_numpy().astype(np.float64),
            cover=t["cover"].to_numpy().astype(np.float64),
        ))
    return trees, weights


SHAP_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("contributions", T.ArrayType(T.DoubleType())),
    T.StructField("margin", T.DoubleType()),
])


def shap_values(fitted: FittedModel, features: DataFrame) -> DataFrame:
    """Per patient: TreeSHAP contributions of the 26 features to the log-odds margin.

    MLlib's boosted classifier outputs probability sigmoid(2 * sum(w_t * tree_t)),
    so contributions are computed for the doubled margin, which is the log-odds.
    The trees are broadcast once; each Arrow batch is explained in one
    vectorised pass.
    """
    spark = features.sparkSession
    trees, weights = load_trees(spark, fitted.path)
    # Broadcast plain arrays; the Tree wrapper travels with the task code.
    shared = spark.sparkContext.broadcast(([t.__dict__ for t in trees], weights))
    rows = fitted.prepare(features).select("patient_id", *[F.col(c).cast("double") for c in prep.FEATURES])
    # Explaining is CPU-bound Python: hash-spread the (narrow) rows to one task per core, with an
    # explicit count so adaptive execution does not merge them back into a single task.
    rows = rows.repartition(spark.sparkContext.defaultParallelism, "patient_id")

    def explain(batches):
        arrays, weights_b = shared.value
        trees_b = [Tree(**a) for a in arrays]
        for pdf in batches:
            x = pdf[prep.FEATURES].to_numpy(dtype=np.float64)
            base, phi, margin = ensemble_shap(trees_b, weights_b, x, scale=2.0)
            yield pd.DataFrame({
                "patient_id": pdf["patient_id"],
                "base_value": np.full(len(pdf), base),
                "contributions": list(phi),
                "margin": margin,
            })

    return rows.mapInPandas(explain, SHAP_SCHEMA)

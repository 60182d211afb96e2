"""Patient identity clusters: connected components over shared identifiers.

Records are linked through identifier keys (a medical record number, or a
birth date with a normalised name) rather than through record pairs: each
record gets one edge per key it holds, and labels flow record -> key ->
record until every component carries its smallest record id.  The graph
never materialises the pairs inside a large group, and each round is two
combining aggregations.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from clinlake.session import checkpoint_dir


@pandas_udf(StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Lower-case, trim and NFC-normalise a name (Arrow batches, no per-row JVM hop)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.lower().strip()))


def identity_keys(patients: DataFrame) -> DataFrame:
    """(patient_id, key) edges: one per identifier a record holds."""
    family, given = normalise_name(F.col("family_name")), normalise_name(F.col("given_name"))
    full_birth = F.col("birth_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    mrn_key = F.when(F.coalesce(F.col("mrn"), F.lit("")) != "", F.array(F.col("mrn")))
    name_key = F.when(
        full_birth & (F.coalesce(family, F.lit("")) != "") & (F.coalesce(given, F.lit("")) != ""),
        F.array(F.col("birth_date"), family, given),
    )
    keys = patients.select("patient_id", F.array(mrn_key, name_key).alias("keys"))
    return keys.select("patient_id", F.explode("keys").alias("key")).where(F.col("key").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node id reachable through shared keys.

    Each round checkpoints the labels to the shared checkpoint folder, so the
    lineage stays one round deep and a lost executor recomputes one round.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = edges.checkpoint()
    labels = nodes.select("patient_id", F.col("patient_id").alias("label")).checkpoint()
    while True:
        key_label = edges.join(labels, "patient_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_label, "key").groupBy("patient_id").agg(F.min("key_label").alias("offer"))
        updated = labels.join(offered, "patient_id", "left").select(
            "patient_id", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("_moved"),
        ).checkpoint()
        moved = updated.where("_moved").count()
        labels = updated.drop("_moved")
        if moved == 0:
            return labels


def identity_clusters(patients: DataFrame) -> DataFrame:
    nodes = patients.select("patient_id").distinct()
    labels = connected_components(nodes, identity_keys(patients))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("patient_id", F.col("label").alias("cluster_id"), "cluster_size")

"""Named jobs on whole patient records: discharges, visits, documents and how well they are protected."""

from __future__ import annotations

import logging
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.fhir import json_object_ok
from clinlake.operators import discharges, documents, privacy, silver, silver_other, visits
from clinlake.operators.bronze import dedupe_latest
from clinlake.operators.ml.prep import feature_drift as drift_of
from clinlake.plans.ingest import BATCH_TIME, landed_files
from clinlake.plans.layers import SUMMARY_SHARED, Silver, features_of, raw_table, summary_of
from clinlake.plans.refresh import fresh_warehouse
from clinlake.session import checkpointed
from clinlake.sources import bundles
from clinlake.sources.tables import overwrite_table, read_table, source_path

log = logging.getLogger(__name__)


def discharge_features(spark: SparkSession, source: str) -> DataFrame:
    """Every hospital discharge as it looked on that day, to train a readmission model without knowledge of the future."""
    s = Silver(spark, source, shared=("patient", "encounter"))
    return discharges.discharge_features(s.patient, s.encounter, s.condition, s.medication, s.observation, s.procedure)


def corrected_readmission_report(spark: SparkSession, source: str) -> DataFrame:
    """Readmission rate per active diagnosis, each resource and each patient counted once."""
    raw = raw_table(spark, source).where("resource_type in ('Patient', 'Encounter', 'Condition')")
    latest = checkpointed(dedupe_latest(raw.where(json_object_ok("raw_json"))))
    return discharges.corrected_readmissions(
        silver.flatten_patients(latest), silver.flatten_encounters(latest), silver.flatten_conditions(latest))


def raw_field_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Every field of the raw documents with its type and the batches that hold it."""
    return documents.field_inventory(raw_table(spark, source))


def mask_raw_documents(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Store and return the raw documents without readable personal data."""
    warehouse = warehouse or fresh_warehouse(spark, "masked")
    overwrite_table(documents.mask_documents(raw_table(spark, source)), warehouse, "bronze", "raw_masked")
    return read_table(spark, warehouse, "bronze", "raw_masked")


def patient_record_export(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Each patient's current record as bundles, stored in ``folder`` as a table of bundle files that can be loaded again."""
    folder = folder or fresh_warehouse(spark, "export")
    raw = raw_table(spark, source)
    pages = documents.patient_bundles(raw, silver.patient_rows(raw))
    name = F.concat("patient_id", F.lit("-"), "page", F.lit(".json"))
    files = pages.select(name.alias("file_name"), F.col("bundle").alias("content"), F.current_timestamp().alias("modified_at"),
                         "patient_id", "page", "pages", "resource_count")
    path = source_path(folder, "bundle_files")
    files.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("patient_id", "page", "pages", "resource_count", F.col("content").alias("bundle"))


def visit_record(spark: SparkSession, source: str) -> DataFrame:
    """Each visit with what was diagnosed, prescribed, done and measured; logs how many facts belong to no visit."""
    names = ("encounter", *visits.FACTS)
    s = Silver(spark, source, shared=names)
    tables = {name: getattr(s, name) for name in names}
    log.info("facts without a visit: %s", {r["table_name"]: r["rows"] for r in visits.facts_without_visit(tables).collect()})
    return visits.visit_record(tables)


def silver_observation_components(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Store and return the parts of panel observations, such as the two values of a blood pressure."""
    warehouse = warehouse or fresh_warehouse(spark, "components")
    overwrite_table(silver.flatten_observation_components(raw_table(spark, source)), warehouse, "silver", "observation_component")
    return read_table(spark, warehouse, "silver", "observation_component")


def reidentification_risk(spark: SparkSession, source: str) -> DataFrame:
    """How many patients share each patient's demographics."""
    return privacy.shared_demographics(checkpointed(summary_of(Silver(spark, source, shared=SUMMARY_SHARED))))


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """How far the features of the patients in newly landed files are from those of the patients known before."""
    before = Silver(spark, source, shared=SUMMARY_SHARED)
    landed = checkpointed(bundles.ingest_rows(landed_files(spark, source), BATCH_TIME))
    arrived = silver.patient_rows(landed).select("patient_id").distinct()
    after = Silver(spark, source)
    after.raw = after.raw.unionByName(landed)
    # Only the new patients' facts are needed.
    tables = {name: checkpointed(getattr(after, name).join(arrived, "patient_id", "left_semi")) for name in silver.FLATTENERS}
    return drift_of(features_of(before), features_of(SimpleNamespace(as_of=after.as_of, **tables)))


def silver_other_resources(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Diagnostic reports, allergies, immunizations and care plans, each stored as a typed table, returned together."""
    warehouse = warehouse or fresh_warehouse(spark, "other")
    raw = raw_table(spark, source)
    for name in silver_other.OTHER_RESOURCES:
        overwrite_table(silver_other.flatten_other(raw, name), warehouse, "silver", name)
    return reduce(DataFrame.unionByName, [read_table(spark, warehouse, "silver", name) for name in silver_other.OTHER_RESOURCES])


def load_change_report(spark: SparkSession, source: str) -> DataFrame:
    """What each load brought, the newly landed files included: new, changed and merely repeated resources per type."""
    landed = bundles.ingest_rows(landed_files(spark, source), BATCH_TIME)
    return documents.load_changes(raw_table(spark, source).unionByName(landed))

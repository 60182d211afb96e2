"""Named jobs for masking, pseudonymised export, audit logging and access reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import audit, privacy
from clinlake.operators.quality import FORBIDDEN_GOLD_COLUMNS
from clinlake.plans.layers import AS_OF, SUMMARY_SHARED, Silver, features_of
from clinlake.plans.refresh import fresh_warehouse
from clinlake.session import checkpointed, ensure_utc
from clinlake.sources.tables import append_table, ensure_table, overwrite_table, read_source, read_table

log = logging.getLogger(__name__)

MASKED_PATIENT_COLUMNS = ["patient_id", "family_name", "given_name", "mrn", "birth_date", "gender", "state",
                          "country"]
EXPORT_COLUMNS = ["patient_key", "age", "gender", "readmitted_30d", "total_encounters", "hba1c"]


def masked_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """``<table>_masked`` for every table the policy names, from the typed tables."""
    rules = privacy.policy_from_rows(read_source(spark, source, "masking_policy"))
    s = Silver(spark, source)
    return {f"{name}_masked": privacy.apply_policy(getattr(s, name), rule) for name, rule in rules.items()
            if name in ("patient", "condition", "encounter", "medication", "observation", "procedure")}


def mask_personal_tables(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Masked copies of the patient and medication tables; returns the masked patients."""
    tables = masked_tables(spark, source)
    if warehouse:
        for name, df in tables.items():
            overwrite_table(df, warehouse, "silver", name)
    patients = tables["patient_masked"]
    return patients.select(*[c for c in MASKED_PATIENT_COLUMNS if c in patients.columns])


def masked_feature_export(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Feature rows with the patient id replaced by its SHA-256, for sharing outside the care team."""
    export = privacy.pseudonymise_key(features_of(Silver(spark, source, shared=SUMMARY_SHARED)))
    leaked = [c for c in FORBIDDEN_GOLD_COLUMNS if c in export.columns]
    if leaked:
        raise ValueError(f"refusing to export personal columns: {leaked}")
    if warehouse:
        overwrite_table(export, warehouse, "gold", "patient_features_export")
    return export.select(*EXPORT_COLUMNS)


def k_anonymous_release(spark: SparkSession, source: str, k: int = 5, warehouse: str | None = None) -> DataFrame:
    """Patient features for research, in which at least ``k`` patients share every description; logs how many are withheld."""
    s = Silver(spark, source, shared=(*SUMMARY_SHARED, "patient"))
    born = s.patient.select("patient_id", F.substring("birth_date", 1, 4).alias("year"), "race", "ethnicity")
    people = checkpointed(features_of(s).join(born, "patient_id").withColumn("gender", F.lower("gender")).drop(
        "patient_id", "age", "is_elderly"))
    levels = checkpointed(privacy.k_anonymous_levels(people, k))
    log.info("patients by level of release, None being withheld: %s",
             {r["level"]: r["patients"] for r in levels.groupBy("level").agg(F.sum("patients").alias("patients")).collect()})
    release = privacy.k_anonymous_release(people, levels)
    warehouse = warehouse or fresh_warehouse(spark, "release")
    overwrite_table(release, warehouse, "gold", "k_anonymous_release")
    return read_table(spark, warehouse, "gold", "k_anonymous_release")


def audit_log(spark: SparkSession, source: str) -> DataFrame:
    ensure_utc(spark)
    return audit.audit_events(read_source(spark, source, "access_requests"))


def log_access_events(spark: SparkSession, source: str, audit_path: str | None = None) -> DataFrame:
    """Audit rows for the access requests; with ``audit_path`` they are appended to the audit table.

    The table is created with its NOT NULL columns when absent, and requests
    already logged there (by request id) are not appended twice.
    """
    events = audit_log(spark, source)
    if audit_path:
        existing = ensure_table(spark, audit_path, audit.AUDIT_SCHEMA)
        fresh = events.join(existing.select("request_id"), "request_id", "left_anti")
        append_table(fresh.select(*audit.AUDIT_SCHEMA.fieldNames()), audit_path)
    return events


def recent_sensitive_access(spark: SparkSession, source: str, as_of: dt.date = AS_OF) -> DataFrame:
    return audit.recent_sensitive_access(audit_log(spark, source), as_of)


def access_summary(spark: SparkSession, source: str) -> DataFrame:
    return audit.access_summary(audit_log(spark, source))


def access_by_user_daily(spark: SparkSession, source: str) -> DataFrame:
    return audit.access_by_user_daily(audit_log(spark, source))


def annotate_columns(spark: SparkSession, source: str) -> DataFrame:
    """The patient table with column comments and personal-data tags in its metadata.

    Returns one row per column with its comment and tags, read back from the
    annotated DataFrame's schema (the metadata Parquet stores with the data).
    """
    from clinlake.operators.catalog import PATIENT_COLUMN_COMMENTS, annotate

    rules = privacy.policy_from_rows(read_source(spark, source, "masking_policy"))
    rule = rules.get("patient", privacy.TablePolicy())
    annotated = annotate(Silver(spark, source).patient, PATIENT_COLUMN_COMMENTS, rule.hash + rule.suppress)
    rows = [(f.name, f.metadata.get("comment"), ",".join(f.metadata.get("tags", [])) or None)
            for f in annotated.schema.fields]
    counts = annotated.agg(F.count(F.lit(1)).alias("rows"))
    described = spark.createDataFrame(rows, "column_name string, comment string, tags string")
    return described.withColumn("table_rows", counts.scalar())


# DuckDB statements over the landing tables that state the same results.
AUDIT_EVENTS_SQL = """
SELECT DISTINCT
       request_id,
       timezone('UTC', requested_at) AS event_timestamp,
       user_name AS "user",
       upper(access_type) AS action,
       coalesce(catalog_name, 'clinical_lakehouse') AS catalog,
       schema_name AS "schema",
       table_name AS "table",
       CAST(row_count AS VARCHAR) AS row_count,
       CASE WHEN query_text IS NULL OR query_text = '' THEN NULL ELSE substr(sha256(query_text), 1, 16) END
           AS query_hash,
       coalesce(session_id, 'local') AS session_id,
       notes
FROM access_requests
"""

ACCESS_SUMMARY_SQL = f"""
SELECT "user", action, count(*) AS access_count, max(event_timestamp) AS last_access
FROM ({AUDIT_EVENTS_SQL}) a
WHERE "table" IN ('patient', 'patient_features', 'patient_summary')
GROUP BY "user", action
"""

ACCESS_BY_USER_DAILY_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS day, "user", "schema",
       count(*) AS access_count, CAST(sum(TRY_CAST(row_count AS BIGINT)) AS BIGINT) AS rows_touched
FROM ({AUDIT_EVENTS_SQL}) a
GROUP BY 1, 2, 3
"""

RECENT_SENSITIVE_ACCESS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_timestamp DESC, request_id DESC) AS rank,
       event_timestamp, "user", action, "schema", "table", row_count, notes
FROM ({AUDIT_EVENTS_SQL}) a
WHERE "schema" IN ('bronze', 'silver') AND event_timestamp >= TIMESTAMP '2025-01-02 00:00:00'
ORDER BY event_timestamp DESC, request_id DESC
LIMIT 50
"""

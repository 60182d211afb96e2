"""Named analytics jobs over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import analytics, gold
from clinlake.operators.identity import identity_clusters
from clinlake.plans.layers import DUCK_CODINGS, DUCK_PATIENT, DUCK_USABLE, Silver, duck_pick


def _tables(s: Silver) -> dict[str, DataFrame]:
    return {n: getattr(s, n) for n in ("patient", "condition", "encounter", "medication", "observation",
                                       "procedure")}


def patient_timeline(spark: SparkSession, source: str) -> DataFrame:
    return analytics.patient_timeline(_tables(Silver(spark, source)))


def lab_trends(spark: SparkSession, source: str) -> DataFrame:
    return analytics.lab_trends(Silver(spark, source).observation)


def hourly_vitals(spark: SparkSession, source: str) -> DataFrame:
    return analytics.hourly_vitals(Silver(spark, source).observation)


def abnormal_labs(spark: SparkSession, source: str) -> DataFrame:
    return analytics.abnormal_labs(Silver(spark, source).observation)


def overlapping_stays(spark: SparkSession, source: str) -> DataFrame:
    return analytics.overlapping_stays(Silver(spark, source).encounter)


def ingestion_lag(spark: SparkSession, source: str) -> DataFrame:
    return analytics.ingestion_lag(_tables(Silver(spark, source)))


def comorbidity_pairs(spark: SparkSession, source: str) -> DataFrame:
    return analytics.comorbidity_pairs(Silver(spark, source).condition)


def prevalence_by_demographics(spark: SparkSession, source: str) -> DataFrame:
    s = Silver(spark, source)
    return analytics.prevalence_by_demographics(s.condition, s.patient)


def encounter_volume_rollup(spark: SparkSession, source: str) -> DataFrame:
    return analytics.encounter_volume_rollup(Silver(spark, source).encounter)


def provider_readmission_rates(spark: SparkSession, source: str) -> DataFrame:
    gaps = gold.readmission_gaps(Silver(spark, source).encounter, carry=("service_provider",))
    return analytics.provider_readmission_rates(gaps)


def monthly_readmission_rate(spark: SparkSession, source: str) -> DataFrame:
    return analytics.monthly_readmission_rate(gold.readmission_gaps(Silver(spark, source).encounter))


def readmission_episodes(spark: SparkSession, source: str) -> DataFrame:
    gaps = gold.readmission_gaps(Silver(spark, source).encounter, carry=("batch_id",))
    return analytics.readmission_episodes(gaps)


def facts_after_death(spark: SparkSession, source: str) -> DataFrame:
    return analytics.facts_after_death(_tables(Silver(spark, source)))


def medication_gaps(spark: SparkSession, source: str) -> DataFrame:
    return analytics.medication_gaps(Silver(spark, source).medication)


def medication_reasons(spark: SparkSession, source: str) -> DataFrame:
    return analytics.medication_reasons(Silver(spark, source).medication)


def patient_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    return identity_clusters(Silver(spark, source).patient)


def approx_condition_patients(spark: SparkSession, source: str) -> DataFrame:
    return analytics.approx_condition_patients(Silver(spark, source).condition)


def lab_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return analytics.lab_value_quantiles(Silver(spark, source).observation)


def approx_top_codes(spark: SparkSession, source: str) -> DataFrame:
    return analytics.top_codes(Silver(spark, source).raw)


# DuckDB statement over the landing tables that states the same result.
MEDICATION_REASONS_SQL = f"""
WITH med AS (
  SELECT {DUCK_PATIENT} AS patient_id,
         {duck_pick('$.medicationCodeableConcept.coding', 'rxnorm')}.code AS rxnorm_code,
         from_json(json_extract(raw_json, '$.reasonCode[0].coding'), {DUCK_CODINGS})[1].code AS reason_snomed
  FROM raw_resources WHERE resource_type = 'MedicationRequest' AND {DUCK_USABLE}
)
SELECT rxnorm_code, reason_snomed, count(*) AS prescriptions, count(DISTINCT patient_id) AS patients
FROM med WHERE patient_id <> '' AND rxnorm_code IS NOT NULL
GROUP BY 1, 2
"""

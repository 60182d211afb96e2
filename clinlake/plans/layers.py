"""Named jobs over a landing folder: raw -> typed (silver) -> patient (gold).

Every job takes ``(spark, source)`` where ``source`` is the folder holding the
landing tables (``raw_resources.parquet`` and friends) and returns a
DataFrame.  Passing ``warehouse`` also stores the result under
``<warehouse>/<layer>/<table>`` (overwrite), stamps it, reports its headline
counts, and returns the stored table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import gold, silver
from clinlake.session import checkpointed, ensure_utc
from clinlake.sources.tables import overwrite_table, read_raw, read_table

log = logging.getLogger(__name__)

AS_OF = dt.date(2025, 2, 1)


def raw_table(spark: SparkSession, source: str) -> DataFrame:
    ensure_utc(spark)
    return read_raw(spark, source)


def _store(df: DataFrame, warehouse: str | None, layer: str, name: str, stamp: str) -> DataFrame:
    """Overwrite ``<warehouse>/<layer>/<name>`` with ``df`` plus a load stamp; return the stored rows."""
    if not warehouse:
        return df
    overwrite_table(df.withColumn(stamp, F.current_timestamp()), warehouse, layer, name)
    return read_table(df.sparkSession, warehouse, layer, name).drop(stamp)


# ------------------------------------------------------------------ silver


# Typed tables whose published rows leave out the load columns they carry (ingestion_timestamp,
# batch_id); the stored tables keep them.
WITHOUT_LOAD_COLUMNS = ("medication", "observation", "procedure")


def silver_table(spark: SparkSession, source: str, name: str, warehouse: str | None = None,
                 as_of: dt.date = AS_OF) -> DataFrame:
    raw = raw_table(spark, source)
    df = silver.flatten_medications(raw, as_of) if name == "medication" else silver.FLATTENERS[name](raw)
    stored = _store(df, warehouse, "silver", name, "silver_timestamp")
    if name in WITHOUT_LOAD_COLUMNS:
        return stored.drop(*silver.CARRIED)
    return stored


def silver_patients(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return silver_table(spark, source, "patient", warehouse)


def silver_conditions(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return silver_table(spark, source, "condition", warehouse)


def silver_encounters(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return silver_table(spark, source, "encounter", warehouse)


def silver_medications(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    df = silver_table(spark, source, "medication", warehouse)
    if warehouse:
        log.info("medication totals: %s", gold.medication_totals(df).first().asDict())
    return df


def silver_observations(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    df = silver_table(spark, source, "observation", warehouse)
    if warehouse:
        counts = gold.value_counts(df, "category").orderBy(F.desc("row_count")).collect()
        log.info("observations by category: %s", [tuple(r) for r in counts])
    return df


def silver_procedures(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    df = silver_table(spark, source, "procedure", warehouse)
    if warehouse:
        log.info("procedures by status: %s", [tuple(r) for r in gold.value_counts(df, "status").collect()])
    return df


class Silver:
    """The six typed tables of one landing folder, flattened lazily on first use.

    Tables named in ``shared`` feed more than one branch of a plan; they end in
    a round-robin exchange, which Spark reuses for every branch, so their JSON
    is parsed once and only the narrow typed rows are shuffled.
    """

    def __init__(self, spark: SparkSession, source: str, as_of: dt.date = AS_OF, shared: tuple[str, ...] = ()):
        self.raw = raw_table(spark, source)
        self.as_of = as_of
        self.shared = shared
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in silver.FLATTENERS:
            raise AttributeError(name)
        if name not in self._tables:
            fn = silver.FLATTENERS[name]
            df = fn(self.raw, self.as_of) if name == "medication" else fn(self.raw)
            if name in self.shared:
                df = checkpointed(df)
            self._tables[name] = df
        return self._tables[name]

    @property
    def labs(self) -> DataFrame:
        """The observations with the columns that ``gold.latest_labs`` reads; the other fields stay unparsed."""
        if "observation" in self.shared:
            return self.observation
        return silver.flatten_lab_values(self.raw)


# ------------------------------------------------------------------ gold

# The encounter table feeds both the visit counts and the readmission gaps of the summary.
SUMMARY_SHARED = ("encounter",)


def summary_of(s: Silver) -> DataFrame:
    return gold.patient_summary(s.patient, s.condition, s.encounter, s.as_of)


def features_of(s: Silver) -> DataFrame:
    labs = s.labs if isinstance(s, Silver) else s.observation
    return gold.patient_features(summary_of(s), s.medication, labs, s.procedure)


def patient_summary(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    df = summary_of(Silver(spark, source, shared=SUMMARY_SHARED))
    if warehouse:
        df = _store(df, warehouse, "gold", "patient_summary", "gold_timestamp")
        kpi = df.agg(F.count(F.lit(1)).alias("patients"),
                     F.avg(F.col("readmitted_30d").cast("double")).alias("readmission_rate")).first()
        log.info("patient summary: %s", kpi.asDict())
    return df


def patient_features(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    df = features_of(Silver(spark, source, shared=SUMMARY_SHARED))
    if warehouse:
        df = _store(df, warehouse, "gold", "patient_features", "gold_timestamp")
        log.info("cohort: %s", gold.cohort_kpis(df).first().asDict())
    return df


def readmission_gaps(spark: SparkSession, source: str) -> DataFrame:
    return gold.readmission_gaps(Silver(spark, source).encounter)


def readmitted_patients(spark: SparkSession, source: str) -> DataFrame:
    s = Silver(spark, source)
    return gold.readmitted_patients(s.patient, gold.readmission_gaps(s.encounter))


def latest_labs(spark: SparkSession, source: str) -> DataFrame:
    return gold.latest_labs(Silver(spark, source).labs)


def condition_prevalence(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    s = Silver(spark, source, shared=("condition", *SUMMARY_SHARED))
    df = gold.condition_prevalence(s.condition, summary_of(s))
    return _store(df, warehouse, "gold", "condition_prevalence", "gold_timestamp")


def encounter_volume_monthly(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    df = gold.encounter_volume_monthly(Silver(spark, source).encounter)
    return _store(df, warehouse, "gold", "encounter_volume_monthly", "gold_timestamp")


def readmission_by_condition(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    s = Silver(spark, source, shared=("condition", *SUMMARY_SHARED))
    df = gold.readmission_by_condition(s.condition, summary_of(s))
    return _store(df, warehouse, "gold", "readmission_by_condition", "gold_timestamp")


def cohort_kpis(spark: SparkSession, source: str) -> DataFrame:
    return gold.cohort_kpis(features_of(Silver(spark, source, shared=SUMMARY_SHARED)))


def top_conditions_by_prevalence(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    prev = condition_prevalence(spark, source)
    order = [F.desc("patient_count"), F.asc_nulls_last("snomed_code"), F.asc_nulls_last("snomed_display")]
    return gold.ranked(prev, order, n).select("rank", "snomed_code", "snomed_display", "patient_count",
                                               "prevalence_pct")


def top_readmission_conditions(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    rbc = readmission_by_condition(spark, source)
    order = [F.desc_nulls_last("readmission_rate_pct"), F.desc("patient_count"), F.asc_nulls_last("snomed_code"),
             F.asc_nulls_last("snomed_display")]
    return gold.ranked(rbc, order, n).select("rank", "snomed_code", "snomed_display", "patient_count",
                                              "readmitted_count", "readmission_rate_pct")


def observation_category_counts(spark: SparkSession, source: str) -> DataFrame:
    return gold.value_counts(Silver(spark, source).observation, "category")


def procedure_status_counts(spark: SparkSession, source: str) -> DataFrame:
    return gold.value_counts(Silver(spark, source).procedure, "status")


def medication_totals(spark: SparkSession, source: str) -> DataFrame:
    return gold.medication_totals(Silver(spark, source).medication)


# DuckDB statements over the landing tables that state the same results.
# Building blocks: a coding list as typed structs, the patient reference, a usable document.
DUCK_CODINGS = "'[{\"system\":\"VARCHAR\",\"code\":\"VARCHAR\",\"display\":\"VARCHAR\"}]'"
DUCK_PATIENT = "replace(coalesce(json_extract_string(raw_json, '$.subject.reference'), ''), 'urn:uuid:', '')"
DUCK_USABLE = "json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'"


def duck_pick(path: str, word: str, fallback: bool = False) -> str:
    """DuckDB expression: first coding at ``path`` whose lower-cased system contains ``word``."""
    codings = f"from_json(json_extract(raw_json, '{path}'), {DUCK_CODINGS})"
    hit = f"list_filter({codings}, lambda c: coalesce(contains(lower(c.system), '{word}'), false))[1]"
    return f"coalesce({hit}, {codings}[1])" if fallback else hit


def duck_round(expr: str) -> str:
    """round(x, 2) on the decimal form of a double, as Spark rounds."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), 2) AS DOUBLE)"


MEDICATION_TOTALS_SQL = f"""
WITH med AS (
  SELECT json_extract_string(raw_json, '$.status') AS status,
         TRY_CAST(substr(json_extract_string(raw_json, '$.authoredOn'), 1, 10) AS DATE) AS authored_on
  FROM raw_resources
  WHERE resource_type = 'MedicationRequest' AND {DUCK_USABLE} AND {DUCK_PATIENT} <> ''
)
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'active' AND date_diff('day', authored_on, DATE '2025-02-01') > 90) AS chronic
FROM med
"""

CONDITION_PREVALENCE_SQL = f"""
WITH cond AS (
  SELECT {DUCK_PATIENT} AS patient_id, {duck_pick('$.code.coding', 'snomed')} AS sn
  FROM raw_resources WHERE resource_type = 'Condition' AND {DUCK_USABLE}
), patients AS (
  SELECT count(DISTINCT json_extract_string(raw_json, '$.id')) AS n
  FROM raw_resources WHERE resource_type = 'Patient' AND {DUCK_USABLE}
)
SELECT sn.code AS snomed_code, sn.display AS snomed_display, count(DISTINCT patient_id) AS patient_count,
       CASE WHEN (SELECT n FROM patients) = 0 THEN NULL
            ELSE {duck_round("count(DISTINCT patient_id) / (SELECT n FROM patients) * 100")} END AS prevalence_pct
FROM cond WHERE patient_id <> '' AND sn.display IS NOT NULL
GROUP BY 1, 2
"""

_VALID_OBSERVATIONS = """
FROM raw_resources
WHERE resource_type = '{type}' AND json_valid(raw_json) AND ltrim(raw_json) LIKE '{{%'
  AND replace(coalesce(json_extract_string(raw_json, '$.subject.reference'), ''), 'urn:uuid:', '') <> ''
"""

OBSERVATION_CATEGORY_COUNTS_SQL = (
    "SELECT json_extract_string(raw_json, '$.category[0].coding[0].code') AS category, count(*) AS row_count "
    + _VALID_OBSERVATIONS.format(type="Observation") + " GROUP BY 1"
)

PROCEDURE_STATUS_COUNTS_SQL = (
    "SELECT json_extract_string(raw_json, '$.status') AS status, count(*) AS row_count "
    + _VALID_OBSERVATIONS.format(type="Procedure") + " GROUP BY 1"
)

"""Which patients' records are older than they may be kept, and which raw rows are theirs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.clinical import as_date
from clinlake.functions.fhir import UUID_PREFIX, parse_instant, parse_written_date, single_object, with_wrapped
from clinlake.operators.silver import patient_rows

PATIENT_PREFIX = "Patient/"
RETENTION_YEARS = 5

# Where each resource type says when it happened; the first field that is there counts.
EVENT_TIMES = {
    "Encounter": ["period.start"], "Condition": ["onsetDateTime"], "MedicationRequest": ["authoredOn"],
    "Observation": ["effectiveDateTime"], "Procedure": ["performedPeriod.start", "performedDateTime"],
    "DiagnosticReport": ["effectiveDateTime"], "AllergyIntolerance": ["recordedDate"],
    "Immunization": ["occurrenceDateTime"], "CarePlan": ["period.start"],
}


def _text(*paths: str) -> Column:
    return F.coalesce(*[F.nullif(F.try_variant_get("_w", f"$[0].{path}", "string"), F.lit("")) for path in paths])


def plain_id(reference: Column) -> Column:
    """A patient reference without its prefixes."""
    return F.replace(F.replace(reference, F.lit(UUID_PREFIX), F.lit("")), F.lit(PATIENT_PREFIX), F.lit(""))


def owned_rows(raw: DataFrame) -> DataFrame:
    """``raw`` with each row's patient as ``owner`` and its date as ``event_time``.

    Patient rows belong to the patient they describe; other rows that do not parse belong to nobody (null).
    Rows that have both columns already are returned as they are.
    """
    if {"owner", "event_time"} <= set(raw.columns):
        return raw
    kind = F.col("resource_type")
    named = F.when(single_object("raw_json", F.col("_w")), plain_id(_text("subject.reference", "patient.reference")))
    time = F.coalesce(*[F.when(kind == name, parse_written_date(_text(*paths)).cast("timestamp") if name == "MedicationRequest"
                               else parse_instant(_text(*paths))) for name, paths in EVENT_TIMES.items()])
    return with_wrapped(raw, "raw_json").select(
        *raw.columns, F.when(kind == "Patient", F.col("resource_id")).otherwise(named).alias("owner"), time.alias("event_time"))


def expired_patients(raw: DataFrame, as_of: str | dt.date, years: int = RETENTION_YEARS) -> DataFrame:
    """Patients whose last dated record is more than ``years`` before ``as_of``, with the number of their raw rows.

    Patients without any dated record are not among them.
    """
    records = owned_rows(raw).groupBy(F.col("owner").alias("patient_id")).agg(
        F.max("event_time").alias("last_event"), F.count(F.lit(1)).alias("deleted_rows"))
    known = patient_rows(raw).select("patient_id").distinct()
    return records.join(known, "patient_id", "left_semi").where(
        F.col("last_event") < F.add_months(F.lit(as_date(as_of)), -12 * years).cast("timestamp"))

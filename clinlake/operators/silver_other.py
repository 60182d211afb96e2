"""Typed rows of diagnostic reports, allergies, immunizations and care plans, all with the same columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.fhir import first_coding, first_concept_coding, parse_instant, reference_id
from clinlake.operators.silver import CC, REF, parsed_resources, require_patient

# Resource type name, the fields it is read from, and which of them name patient, status, code and time.
OTHER_RESOURCES = {
    "diagnostic_report": (
        "DiagnosticReport", f"id string, subject {REF}, encounter {REF}, status string, code {CC}, effectiveDateTime string",
        lambda r: (r["subject"], r["status"], first_coding(r["code"]), r["effectiveDateTime"])),
    "allergy": (
        "AllergyIntolerance",
        f"id string, patient {REF}, encounter {REF}, clinicalStatus {CC}, code {CC}, recordedDate string, criticality string",
        lambda r: (r["patient"], first_coding(r["clinicalStatus"])["code"], first_coding(r["code"]), r["recordedDate"])),
    "immunization": (
        "Immunization", f"id string, patient {REF}, encounter {REF}, status string, vaccineCode {CC}, occurrenceDateTime string",
        lambda r: (r["patient"], r["status"], first_coding(r["vaccineCode"]), r["occurrenceDateTime"])),
    "care_plan": (
        "CarePlan", f"id string, subject {REF}, encounter {REF}, status string, category array<{CC}>, period struct<start:string>",
        lambda r: (r["subject"], r["status"], first_concept_coding(r["category"]), r["period"]["start"])),
}


def flatten_other(raw: DataFrame, name: str) -> DataFrame:
    """One typed row per resource of the type called ``name`` in ``OTHER_RESOURCES`` that names its patient; copies stay."""
    resource_type, schema, pick = OTHER_RESOURCES[name]
    r = F.col("r")
    patient, status, coding, time = pick(r)

    def ref(col: Column) -> Column:
        return reference_id(col["reference"])

    criticality = r["criticality"] if name == "allergy" else F.lit(None).cast("string")
    return require_patient(parsed_resources(raw, resource_type, schema, carry=("batch_id",)).select(
        F.lit(resource_type).alias("resource_type"), r["id"].alias("resource_id"), ref(patient).alias("patient_id"),
        ref(r["encounter"]).alias("encounter_id"), status.alias("status"), coding["system"].alias("code_system"),
        coding["code"].alias("code"), coding["display"].alias("display"), parse_instant(time).alias("event_time"),
        criticality.alias("criticality"), "batch_id"))

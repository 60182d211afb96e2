"""Flatten raw FHIR resources into typed (silver) tables.

Each ``flatten_*`` takes the raw resource table and returns one typed row per
usable resource.  Parsing uses a declared schema that names only the fields
the table needs.
Numbers that may arrive as strings are declared as strings and cast leniently.

Each document is parsed once into a variant (which also decides whether it is
a valid JSON object) and cast to the declared schema.  The extraction is
wrapped in ``inline(array(struct(...)))`` so that later filters on parsed
fields cannot be pushed below the projection and repeat the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.clinical import as_date
from clinlake.functions.fhir import (
    first_coding,
    first_concept_coding,
    single_object,
    wrapped_document,
    lenient_double,
    parse_instant,
    parse_written_date,
    pick_coding,
    reference_id,
)

CC = "struct<coding:array<struct<system:string,code:string,display:string>>>"
CODE = "struct<coding:array<struct<code:string>>>"
DISPLAY = "struct<coding:array<struct<display:string>>>"
TEXT = "struct<text:string>"
REF = "struct<reference:string>"

# Declared input schemas: only the fields each typed table reads.
PATIENT_SCHEMA = (
    "id string, birthDate string, gender string, "
    "name array<struct<use:string,family:string,given:array<string>>>, "
    "address array<struct<city:string,state:string,country:string,postalCode:string>>, "
    "identifier array<struct<type:string,value:string>>, "
    "extension array<struct<url:string,valueString:string>>, "
    f"maritalStatus {TEXT}, deceasedBoolean boolean, deceasedDateTime string, "
    f"communication array<struct<language:{TEXT}>>, multipleBirthBoolean boolean"
)
CONDITION_SCHEMA = (
    f"id string, subject {REF}, encounter {REF}, clinicalStatus {CODE}, "
    f"verificationStatus {CODE}, onsetDateTime string, abatementDateTime string, recordedDate string, "
    f"code {CC}, category array<{CC}>"
)
ENCOUNTER_SCHEMA = (
    f"id string, subject {REF}, status string, class struct<code:string>, "
    f"type array<{CC}>, period struct<start:string,end:string>, serviceProvider struct<display:string>, "
    f"reasonCode array<{CC}>, hospitalization struct<dischargeDisposition:{CC}>"
)
MEDICATION_SCHEMA = (
    f"id string, subject {REF}, encounter {REF}, status string, intent string, "
    f"authoredOn string, medicationCodeableConcept {CC}, "
    f"dosageInstruction array<struct<text:string,route:{CC},timing:struct<code:{TEXT}>>>, "
    f"requester {REF}, reasonCode array<{CC}>"
)
OBSERVATION_SCHEMA = (
    f"id string, subject {REF}, encounter {REF}, status string, "
    f"category array<{CODE}>, code {CC}, effectiveDateTime string, "
    f"valueQuantity struct<value:string,unit:string>, valueString string, valueCodeableConcept {DISPLAY}, "
    f"interpretation array<{DISPLAY}>, "
    "referenceRange array<struct<low:map<string,string>,high:map<string,string>>>"
)
PROCEDURE_SCHEMA = (
    f"id string, subject {REF}, encounter {REF}, status string, code {CC}, "
    "performedPeriod struct<start:string,end:string>, performedDateTime string, "
    f"reasonCode array<{CC}>, bodySite array<{CC}>, outcome {CC}"
)

# Resource type name of each typed table.
RESOURCE_TYPES = {
    "patient": "Patient",
    "condition": "Condition",
    "encounter": "Encounter",
    "medication": "MedicationRequest",
    "observation": "Observation",
    "procedure": "Procedure",
}

DEFAULT_AS_OF = dt.date(2025, 2, 1)
CHRONIC_DAYS = 90

CARRIED = ("ingestion_timestamp", "batch_id")


def parsed_resources(raw: DataFrame, resource_type: str, schema: str,
                     carry: tuple[str, ...] = ("raw_json", "resource_id", "ingestion_timestamp",
                                               "source_file", "batch_id")) -> DataFrame:
    """Rows of one type whose document is a valid JSON object, parsed once into ``r``.

    The document is parsed once, into a variant, and materialised as a column;
    validity and the declared schema both come from that variant.  Casting a
    variant to the declared struct is lenient field by field: a value of an
    unexpected type becomes NULL without voiding the rest of the row.
    """
    packed = F.struct(
        F.try_variant_get(F.col("_wrapped"), "$[0]", schema).alias("r"),
        single_object("raw_json", F.col("_wrapped")).alias("json_ok"),
        *[F.col(c) for c in carry],
    )
    needed = sorted({"raw_json", *carry})
    return (
        raw.where(F.col("resource_type") == resource_type)
        .select(*needed, wrapped_document("raw_json").alias("_wrapped"))
        .select(F.inline(F.array(packed)))
        .where("json_ok")
        .drop("json_ok")
    )


def require_patient(df: DataFrame) -> DataFrame:
    """Facts need a patient: drop rows whose patient_id is NULL or ''."""
    return df.where(F.col("patient_id").isNotNull() & (F.col("patient_id") != ""))


def _ref(col: Column) -> Column:
    return reference_id(col["reference"])


def patient_rows(raw: DataFrame) -> DataFrame:
    """Every parsed Patient row flattened, before latest-wins selection.

    A Patient document without ``id`` stops the job: patients are the key of
    every downstream table, so a keyless one is a load error, not a row to drop.
    """
    p = F.col("r")
    official = F.get(F.filter(p["name"], lambda n: n["use"] == "official"), 0)
    first_address = F.get(p["address"], 0)
    mrn = F.get(F.filter(p["identifier"], lambda i: F.coalesce(i["type"].contains("MR"), F.lit(False))), 0)

    def extension(word: str) -> Column:
        hit = F.get(F.filter(p["extension"], lambda e: F.coalesce(e["url"].contains(word), F.lit(False))), 0)
        return hit["valueString"]

    patient_id = F.when(
        p["id"].isNull(), F.raise_error(F.lit("Patient resource without id in the raw table"))
    ).otherwise(p["id"])
    return parsed_resources(raw, "Patient", PATIENT_SCHEMA).select(
        patient_id.alias("patient_id"),
        p["birthDate"].alias("birth_date"),
        p["gender"].alias("gender"),
        F.coalesce(official["family"], F.lit("")).alias("family_name"),
        F.coalesce(F.array_join(official["given"], " "), F.lit("")).alias("given_name"),
        p["maritalStatus"]["text"].alias("marital_status"),
        extension("race").alias("race"),
        extension("ethnicity").alias("ethnicity"),
        first_address["city"].alias("city"),
        first_address["state"].alias("state"),
        first_address["country"].alias("country"),
        first_address["postalCode"].alias("postal_code"),
        mrn["value"].alias("mrn"),
        F.coalesce(p["deceasedBoolean"], p["deceasedDateTime"].isNotNull()).alias("deceased"),
        p["deceasedDateTime"].alias("deceased_date"),
        F.get(p["communication"], 0)["language"]["text"].alias("language"),
        p["multipleBirthBoolean"].alias("multiple_birth"),
        "source_file",
        "ingestion_timestamp",
        "batch_id",
        "raw_json",
    )


PATIENT_COLUMNS = [
    "patient_id", "birth_date", "gender", "family_name", "given_name", "marital_status", "race",
    "ethnicity", "city", "state", "country", "postal_code", "mrn", "deceased", "deceased_date",
    "language", "multiple_birth", "source_file", "ingestion_timestamp", "batch_id",
]


def latest_version_key() -> Column:
    """Sort key of latest-wins: load instant, then file name, then document text."""
    return F.struct(
        F.try_to_timestamp(F.col("ingestion_timestamp")).alias("loaded_at"),
        F.col("source_file"),
        F.col("raw_json"),
    )


def keep_latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the most recently loaded version.

    Written as ``max_by`` in an aggregation rather than ``row_number`` in a
    window, so a patient re-sent in many batches is reduced map-side before
    the shuffle instead of landing whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, latest_version_key()).alias("_v"))
        .select(*keys, "_v.*")
    )


def flatten_patients(raw: DataFrame) -> DataFrame:
    """One typed row per patient id, the most recently loaded version winning."""
    return keep_latest(patient_rows(raw), ["patient_id"]).select(*PATIENT_COLUMNS)


def flatten_conditions(raw: DataFrame) -> DataFrame:
    c = F.col("r")
    snomed = pick_coding(c["code"]["coding"], "snomed")
    icd = pick_coding(c["code"]["coding"], "icd")
    return require_patient(
        parsed_resources(raw, "Condition", CONDITION_SCHEMA, carry=CARRIED).select(
            c["id"].alias("condition_id"),
            _ref(c["subject"]).alias("patient_id"),
            _ref(c["encounter"]).alias("encounter_id"),
            first_coding(c["clinicalStatus"])["code"].alias("clinical_status"),
            first_coding(c["verificationStatus"])["code"].alias("verification_status"),
            c["onsetDateTime"].alias("onset_date"),
            c["abatementDateTime"].alias("abatement_date"),
            c["recordedDate"].alias("recorded_date"),
            snomed["code"].alias("snomed_code"),
            snomed["display"].alias("snomed_display"),
            icd["code"].alias("icd10_code"),
            icd["display"].alias("icd10_display"),
            first_concept_coding(c["category"])["display"].alias("category"),
            *CARRIED,
        )
    )


def flatten_encounters(raw: DataFrame) -> DataFrame:
    e = F.col("r")
    reason = first_concept_coding(e["reasonCode"])
    return require_patient(
        parsed_resources(raw, "Encounter", ENCOUNTER_SCHEMA, carry=CARRIED).select(
            e["id"].alias("encounter_id"),
            _ref(e["subject"]).alias("patient_id"),
            e["status"].alias("status"),
            e["class"]["code"].alias("class_code"),
            first_concept_coding(e["type"])["display"].alias("type_display"),
            parse_instant(e["period"]["start"]).alias("start_datetime"),
            parse_instant(e["period"]["end"]).alias("end_datetime"),
            e["serviceProvider"]["display"].alias("service_provider"),
            reason["code"].alias("reason_snomed"),
            reason["display"].alias("reason_display"),
            first_coding(e["hospitalization"]["dischargeDisposition"])["display"].alias("discharge_disposition"),
            *CARRIED,
        )
    )


def flag_chronic(status: Column, authored_on: Column, as_of: str | dt.date = DEFAULT_AS_OF,
                 days: int = CHRONIC_DAYS) -> Column:
    """Active and authored more than ``days`` before ``as_of``; NULL if active and undated."""
    return F.when(status == "active", F.datediff(F.lit(as_date(as_of)), authored_on) > days).otherwise(F.lit(False))


def flatten_medications(raw: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    m = F.col("r")
    rx = pick_coding(m["medicationCodeableConcept"]["coding"], "rxnorm")
    dose = F.get(m["dosageInstruction"], 0)
    reason = first_concept_coding(m["reasonCode"])
    flat = require_patient(
        parsed_resources(raw, "MedicationRequest", MEDICATION_SCHEMA, carry=CARRIED).select(
            m["id"].alias("medication_id"),
            _ref(m["subject"]).alias("patient_id"),
            _ref(m["encounter"]).alias("encounter_id"),
            m["status"].alias("status"),
            m["intent"].alias("intent"),
            parse_written_date(m["authoredOn"]).alias("authored_on"),
            rx["code"].alias("rxnorm_code"),
            rx["display"].alias("rxnorm_display"),
            dose["text"].alias("dosage_text"),
            first_coding(dose["route"])["display"].alias("route"),
            dose["timing"]["code"]["text"].alias("frequency"),
            _ref(m["requester"]).alias("prescriber_id"),
            reason["code"].alias("reason_snomed"),
            reason["display"].alias("reason_display"),
            *CARRIED,
        )
    )
    return flat.withColumn("is_chronic", flag_chronic(F.col("status"), F.col("authored_on"), as_of)).select(
        *[c for c in flat.columns if c not in CARRIED], "is_chronic", *CARRIED
    )


def _range_bounds(range0: Column) -> tuple[Column, Column]:
    """Reference range bounds; one present but unusable bound voids both."""
    low_map, high_map = range0["low"], range0["high"]
    low = F.when(F.size(low_map) > 0, lenient_double(low_map["value"]))
    high = F.when(F.size(high_map) > 0, lenient_double(high_map["value"]))
    broken = (F.coalesce(F.size(low_map), F.lit(0)) > 0) & low.isNull() | (
        (F.coalesce(F.size(high_map), F.lit(0)) > 0) & high.isNull()
    )
    return F.when(~broken, low), F.when(~broken, high)


def _code_and_value(o: Column) -> tuple[list[Column], list[Column]]:
    """What was measured and the result, of an observation or of one part of a panel."""
    loinc = pick_coding(o["code"]["coding"], "loinc", fallback_first=True)
    return [loinc["code"].alias("loinc_code"), loinc["display"].alias("loinc_display")], [
        lenient_double(o["valueQuantity"]["value"]).alias("value_quantity"),
        o["valueQuantity"]["unit"].alias("value_unit"),
        o["valueString"].alias("value_string"),
        first_coding(o["valueCodeableConcept"])["display"].alias("value_code"),
    ]


def flatten_observations(raw: DataFrame) -> DataFrame:
    o = F.col("r")
    code, value = _code_and_value(o)
    low, high = _range_bounds(F.get(o["referenceRange"], 0))
    return require_patient(
        parsed_resources(raw, "Observation", OBSERVATION_SCHEMA, carry=CARRIED).select(
            o["id"].alias("observation_id"),
            _ref(o["subject"]).alias("patient_id"),
            _ref(o["encounter"]).alias("encounter_id"),
            o["status"].alias("status"),
            first_concept_coding(o["category"])["code"].alias("category"),
            *code,
            parse_instant(o["effectiveDateTime"]).alias("effective_datetime"),
            *value,
            first_concept_coding(o["interpretation"])["display"].alias("interpretation"),
            low.alias("reference_range_low"),
            high.alias("reference_range_high"),
            *CARRIED,
        )
    )


LAB_SCHEMA = (
    f"id string, subject {REF}, code struct<coding:array<struct<system:string,code:string>>>, effectiveDateTime string, "
    "valueQuantity struct<value:string>"
)


def flatten_lab_values(raw: DataFrame) -> DataFrame:
    """The rows of ``flatten_observations`` with only what was measured, when, and its number.

    Casting a whole observation to its typed row takes longer than parsing the document, so jobs that need no more
    than the numbers should start here.
    """
    o = F.col("r")
    return require_patient(
        parsed_resources(raw, "Observation", LAB_SCHEMA, carry=()).select(
            o["id"].alias("observation_id"),
            _ref(o["subject"]).alias("patient_id"),
            pick_coding(o["code"]["coding"], "loinc", fallback_first=True)["code"].alias("loinc_code"),
            parse_instant(o["effectiveDateTime"]).alias("effective_datetime"),
            lenient_double(o["valueQuantity"]["value"]).alias("value_quantity"),
        )
    )


COMPONENT_SCHEMA = (
    f"id string, subject {REF}, encounter {REF}, effectiveDateTime string, "
    f"component array<struct<code:{CC},valueQuantity:struct<value:string,unit:string>,valueString:string,"
    f"valueCodeableConcept:{CC}>>"
)


def flatten_observation_components(raw: DataFrame) -> DataFrame:
    """One typed row per part of each panel observation, numbered from 1; parts without a code or value stay."""
    o = F.col("r")
    parts = require_patient(
        parsed_resources(raw, "Observation", COMPONENT_SCHEMA, carry=()).select(
            o["id"].alias("observation_id"),
            _ref(o["subject"]).alias("patient_id"),
            _ref(o["encounter"]).alias("encounter_id"),
            parse_instant(o["effectiveDateTime"]).alias("effective_datetime"),
            o["component"].alias("component"),
        )
    ).select("*", F.posexplode("component").alias("_at", "_part"))
    code, value = _code_and_value(F.col("_part"))
    return parts.select("observation_id", (F.col("_at") + 1).alias("component_no"), "patient_id", "encounter_id",
                        "effective_datetime", *code, *value)


def flatten_procedures(raw: DataFrame) -> DataFrame:
    p = F.col("r")
    snomed = pick_coding(p["code"]["coding"], "snomed", fallback_first=True)
    reason = first_concept_coding(p["reasonCode"])
    start = F.coalesce(F.nullif(p["performedPeriod"]["start"], F.lit("")), p["performedDateTime"])
    return require_patient(
        parsed_resources(raw, "Procedure", PROCEDURE_SCHEMA, carry=CARRIED).select(
            p["id"].alias("procedure_id"),
            _ref(p["subject"]).alias("patient_id"),
            _ref(p["encounter"]).alias("encounter_id"),
            p["status"].alias("status"),
            snomed["code"].alias("snomed_code"),
            snomed["display"].alias("snomed_display"),
            parse_instant(start).alias("performed_start"),
            parse_instant(p["performedPeriod"]["end"]).alias("performed_end"),
            reason["code"].alias("reason_snomed"),
            reason["display"].alias("reason_display"),
            first_concept_coding(p["bodySite"])["display"].alias("body_site"),
            first_coding(p["outcome"])["display"].alias("outcome"),
            *CARRIED,
        )
    )


FLATTENERS = {
    "patient": flatten_patients,
    "condition": flatten_conditions,
    "encounter": flatten_encounters,
    "medication": flatten_medications,
    "observation": flatten_observations,
    "procedure": flatten_procedures,
}


def with_silver_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("silver_timestamp", F.current_timestamp())

"""Hand-built resources for the awkward cases of the field rules.

All resources, names and identifiers below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from clinlake.functions.clinical import age_years
from clinlake.operators import gold, silver
from clinlake.sources.tables import RAW_SCHEMA

T0 = "2024-01-01T00:00:00+00:00"


def raw(spark, docs, batch="20240101_000000", ts=T0, source="f.json"):
    rows = []
    for d in docs:
        text = d if isinstance(d, str) else json.dumps(d)
        rtype = d.get("resourceType", "Observation") if isinstance(d, dict) else "Observation"
        rid = d.get("id", "") if isinstance(d, dict) else ""
        rows.append((text, rid, ts, source, batch, rtype))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def subj(pid):
    return {"reference": f"urn:uuid:{pid}"}


def test_values_ranges_and_invalid_json(spark):
    docs = [
        {"resourceType": "Observation", "id": "o1", "subject": subj("p"), "valueQuantity": {"value": 7.2},
         "referenceRange": [{"low": {"value": 1}, "high": {"value": "x"}}]},
        {"resourceType": "Observation", "id": "o2", "subject": subj("p"), "valueQuantity": {"value": "7.2"},
         "referenceRange": [{"low": {"value": 1}}]},
        {"resourceType": "Observation", "id": "o3", "subject": subj("p"), "valueQuantity": {"value": "high"},
         "code": {"coding": [{"system": "urn:local", "code": "L1"}]}},
        '{"resourceType": "Observation", "id": "o4", "subject": {"reference": "urn:uuid:p"}',
        {"resourceType": "Observation", "id": "o5"},
    ]
    got = {r["observation_id"]: r for r in silver.flatten_observations(raw(spark, docs)).collect()}
    assert set(got) == {"o1", "o2", "o3"}
    assert (got["o1"]["value_quantity"], got["o1"]["reference_range_low"], got["o1"]["reference_range_high"]) == (
        7.2, None, None)
    assert (got["o2"]["value_quantity"], got["o2"]["reference_range_low"], got["o2"]["reference_range_high"]) == (
        7.2, 1.0, None)
    assert got["o3"]["value_quantity"] is None and got["o3"]["loinc_code"] == "L1"


def test_codes_class_and_references(spark):
    docs = [
        {"resourceType": "Condition", "id": "c1", "subject": subj("p"), "code": {"coding": []}},
        {"resourceType": "Condition", "id": "c2", "subject": {"reference": "Patient/1"},
         "code": {"coding": [{"system": "urn:local", "code": "X"}]}},
        {"resourceType": "Condition", "id": "c3"},
        {"resourceType": "Encounter", "id": "e1", "subject": subj("p"), "class": "IMP",
         "period": {"start": "2020-03-01T23:30:00-05:00"}},
    ]
    conds = {r["condition_id"]: r for r in silver.flatten_conditions(raw(spark, docs)).collect()}
    assert set(conds) == {"c1", "c2"}
    assert conds["c1"]["snomed_code"] is None and conds["c2"]["snomed_code"] is None
    assert conds["c2"]["patient_id"] == "Patient/1"
    enc = silver.flatten_encounters(raw(spark, docs)).first()
    assert enc["class_code"] is None
    assert enc["start_datetime"] == dt.datetime(2020, 3, 2, 4, 30)


def test_patient_names_death_and_latest_version(spark):
    old = {"resourceType": "Patient", "id": "p1", "name": [{"use": "maiden", "family": "A"}]}
    new = {"resourceType": "Patient", "id": "p1", "name": [{"use": "official", "family": "Zoë", "given": ["A", "B"]}],
           "deceasedDateTime": "2020-01-01"}
    other = {"resourceType": "Patient", "id": "p2", "name": [{"use": "maiden", "family": "M"}]}
    frame = raw(spark, [old, other], ts="2024-01-01T00:00:00+00:00").unionByName(
        raw(spark, [new], batch="20240201_000000", ts="2024-02-01T00:00:00+00:00"))
    got = {r["patient_id"]: r for r in silver.flatten_patients(frame).collect()}
    assert (got["p1"]["family_name"], got["p1"]["given_name"], got["p1"]["deceased"]) == ("Zoë", "A B", True)
    assert (got["p2"]["family_name"], got["p2"]["given_name"], got["p2"]["deceased"]) == ("", "", False)


def test_age_boundaries(spark):
    df = spark.createDataFrame([("1980",), ("1959-02-01",), ("1959-02-02",)], "b string")
    got = [r[0] for r in df.select(age_years(F.col("b"), dt.date(2024, 2, 1))).collect()]
    assert got == [None, 65, 64]


def test_chronic_flag(spark):
    docs = [
        {"resourceType": "MedicationRequest", "id": "m90", "subject": subj("p"), "status": "active",
         "authoredOn": "2023-11-03"},
        {"resourceType": "MedicationRequest", "id": "m91", "subject": subj("p"), "status": "active",
         "authoredOn": "2023-11-02T10:00:00-05:00"},
        {"resourceType": "MedicationRequest", "id": "mnull", "subject": subj("p"), "status": "active"},
        {"resourceType": "MedicationRequest", "id": "mstop", "subject": subj("p"), "status": "stopped",
         "authoredOn": "2000-01-01"},
    ]
    got = {r["medication_id"]: r["is_chronic"]
           for r in silver.flatten_medications(raw(spark, docs), dt.date(2024, 2, 1)).collect()}
    assert got == {"m90": False, "m91": True, "mnull": None, "mstop": False}


def test_readmission_gap_rules(spark):
    def stay(i, start, end, cls="IMP"):
        return {"resourceType": "Encounter", "id": i, "subject": subj("p"), "class": {"code": cls},
                "period": {"start": start, "end": end}}

    docs = [
        stay("a", "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"),
        stay("x", "2024-01-10T00:00:00Z", "2024-01-10T05:00:00Z", "EMER"),
        stay("b", "2024-02-01T00:00:00Z", "2024-02-05T00:00:00Z"),
        stay("c", "2024-03-07T00:00:00Z", "2024-03-20T00:00:00Z"),
        stay("d", "2024-03-18T00:00:00Z", "2024-03-19T00:00:00Z"),
    ]
    gaps = {r["encounter_id"]: (r["days_to_readmit"], r["readmit_30d"])
            for r in gold.readmission_gaps(silver.flatten_encounters(raw(spark, docs))).collect()}
    assert gaps == {"a": (30, True), "b": (31, False), "c": (-2, True), "d": (None, False)}


def test_patient_without_facts_gets_zero_counts(spark):
    docs = [{"resourceType": "Patient", "id": "lonely", "birthDate": "1990-05-05"}]
    frame = raw(spark, docs)
    summary = gold.patient_summary(silver.flatten_patients(frame), silver.flatten_conditions(frame),
                                   silver.flatten_encounters(frame), dt.date(2024, 2, 1)).first()
    assert summary["total_condition_count"] == 0 and summary["readmitted_30d"] is False
    assert summary["condition_list"] is None and summary["avg_los_days"] is None

"""Typed tables against a row-by-row json.loads re-derivation, on the regular and the odd tables."""

import math

import pytest

import brute
from clinlake.operators import silver
from clinlake.plans import layers
from clinlake.sources.tables import RAW_SCHEMA, read_raw


def _raw_rows(spark, folder):
    return [r.asDict() for r in read_raw(spark, folder).collect()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _bag(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_conditions_match_rules(spark, request, folder):
    src = request.getfixturevalue(folder)
    cols = ["condition_id", "patient_id", "encounter_id", "clinical_status", "verification_status", "onset_date",
            "snomed_code", "snomed_display", "icd10_code", "category"]
    got = [r.asDict() for r in layers.silver_conditions(spark, src).collect()]
    assert _bag(got, cols) == _bag(brute.conditions(_raw_rows(spark, src)), cols)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_encounters_match_rules(spark, request, folder):
    src = request.getfixturevalue(folder)
    cols = ["encounter_id", "patient_id", "class_code", "start_datetime", "end_datetime", "service_provider"]
    got = [r.asDict() for r in layers.silver_encounters(spark, src).collect()]
    assert _bag(got, cols) == _bag(brute.encounters(_raw_rows(spark, src)), cols)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_observations_match_rules(spark, request, folder):
    src = request.getfixturevalue(folder)
    cols = ["observation_id", "patient_id", "category", "loinc_code", "effective_datetime", "value_quantity",
            "reference_range_low", "reference_range_high"]
    got = [r.asDict() for r in layers.silver_observations(spark, src).collect()]
    assert _bag(got, cols) == _bag(brute.observations(_raw_rows(spark, src)), cols)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_patients_latest_version_wins(spark, request, folder):
    src = request.getfixturevalue(folder)
    cols = ["patient_id", "birth_date", "gender", "family_name", "given_name", "race", "city", "country", "mrn",
            "deceased"]
    got = [r.asDict() for r in layers.silver_patients(spark, src).collect()]
    assert len({r["patient_id"] for r in got}) == len(got)
    assert _bag(got, cols) == _bag(brute.patients(_raw_rows(spark, src)), cols)


def test_lab_values_are_columns_of_the_observations(spark):
    """Made-up documents, some of them deliberately broken or with fields of an unexpected type."""
    who, loinc = '"subject": {"reference": "urn:uuid:p1"}', '{"system": "http://loinc.org", "code": "4548-4", "display": "A1c"}'
    documents = [
        f'{{"id": "a", {who}, "code": {{"coding": [{loinc}]}}, "effectiveDateTime": "2024-01-02T03:04:05+02:00", "valueQuantity": {{"value": 7.5}}}}',
        f'{{"id": "b", {who}, "code": {{"coding": [{{"system": "local", "code": "x"}}, {loinc}]}}, "valueQuantity": {{"value": "8.25", "unit": 1}}}}',
        f'{{"id": "c", {who}, "code": {{"coding": [{{"code": 12, "display": {{}}}}]}}, "effectiveDateTime": "2024", "valueQuantity": "high"}}',
        f'{{"id": "d", {who}, "code": "4548-4", "referenceRange": 3, "valueString": "none"}}',
        f'{{"id": "e", {who}, "id": "twice"}}', f'{{"id": "f", {who}', '{"id": "g", "subject": {}}', "[]", None,
    ]
    raw = spark.createDataFrame([(text, str(i), "t", "f", "b", "Observation") for i, text in enumerate(documents)], RAW_SCHEMA)
    labs, whole = silver.flatten_lab_values(raw), silver.flatten_observations(raw)
    got = _bag(labs.collect(), labs.columns)
    assert len(got) == 4 and got == _bag(whole.collect(), labs.columns)

"""Patient-level tables against row-by-row re-derivations."""

import datetime as dt
from collections import defaultdict

import pytest

import brute
from clinlake.plans import layers
from clinlake.sources.tables import read_raw

AS_OF = dt.date(2025, 2, 1)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def case(spark, request):
    src = request.getfixturevalue(request.param)
    raw = [r.asDict() for r in read_raw(spark, src).collect()]
    return src, raw


def test_readmission_gaps(spark, case):
    src, raw = case
    want = brute.readmission_gaps(brute.encounters(raw))
    got = layers.readmission_gaps(spark, src).collect()
    key = lambda r: (r["patient_id"], r["encounter_id"] or "", str(r["next_admit"]), str(r["days_to_readmit"]),
                     r["readmit_30d"])
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_readmitted_patients(spark, case):
    src, raw = case
    known = {p["patient_id"] for p in brute.patients(raw)}
    best = defaultdict(lambda: None)
    for g in brute.readmission_gaps(brute.encounters(raw)):
        if g["readmit_30d"] and g["patient_id"] in known:
            cur = best[g["patient_id"]]
            best[g["patient_id"]] = g["days_to_readmit"] if cur is None else min(cur, g["days_to_readmit"])
    got = {r["patient_id"]: r["min_readmit_days"] for r in layers.readmitted_patients(spark, src).collect()}
    assert got == dict(best)


def test_summary_counts_and_age(spark, case):
    src, raw = case
    patients = brute.patients(raw)
    conds = brute.conditions(raw)
    encs = brute.encounters(raw)
    rows = {r["patient_id"]: r for r in layers.patient_summary(spark, src).collect()}
    assert set(rows) == {p["patient_id"] for p in patients}
    for p in patients:
        row = rows[p["patient_id"]]
        mine = [c for c in conds if c["patient_id"] == p["patient_id"]]
        visits = [e for e in encs if e["patient_id"] == p["patient_id"]]
        assert row["total_condition_count"] == len(mine)
        assert row["active_condition_count"] == sum(c["clinical_status"] == "active" for c in mine)
        assert row["unique_diagnosis_count"] == len({c["snomed_code"] for c in mine if c["snomed_code"]})
        assert row["total_encounters"] == len(visits)
        assert row["inpatient_count"] == sum(e["class_code"] == "IMP" for e in visits)
        assert row["age"] == brute.age(p["birth_date"], AS_OF)
        if not mine:
            assert row["condition_list"] is None
        else:
            assert row["condition_list"] == sorted({c["snomed_display"] for c in mine if c["snomed_display"]})


def test_latest_labs(spark, case):
    src, raw = case
    codes = {"4548-4", "39156-5", "8480-6", "8462-4", "2093-3", "33914-3", "2345-7"}
    best = {}
    for o in brute.observations(raw):
        if o["value_quantity"] is None or o["loinc_code"] not in codes:
            continue
        t = o["effective_datetime"]
        k = (t is not None, t or dt.datetime.min, o["observation_id"] or "", o["value_quantity"])
        key = (o["patient_id"], o["loinc_code"])
        if key not in best or k > best[key][0]:
            best[key] = (k, o["value_quantity"])
    got = {(r["patient_id"], r["loinc_code"]): r["value"] for r in layers.latest_labs(spark, src).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_features_one_row_per_patient(spark, sf01):
    df = layers.patient_features(spark, sf01)
    assert df.count() == df.select("patient_id").distinct().count()
    for name in ("family_name", "given_name", "mrn", "city", "postal_code"):
        assert name not in df.columns

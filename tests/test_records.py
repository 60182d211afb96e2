"""Whole-record jobs against plain-Python versions on the test tables, and on small made-up documents."""

import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict

import pytest

import brute
from clinlake.operators import documents
from clinlake.operators.ordered import as_of_within
from clinlake.plans import governance, layers, modeling, records
from clinlake.sources.tables import RAW_SCHEMA, read_raw

AS_OF = dt.date(2025, 2, 1)
LABS = {"4548-4": "hba1c", "39156-5": "bmi", "8480-6": "systolic_bp", "8462-4": "diastolic_bp", "2093-3": "cholesterol",
        "33914-3": "egfr", "2345-7": "blood_glucose"}


@pytest.fixture(scope="module", params=["sf01", "odd"])
def case(spark, request):
    src = request.getfixturevalue(request.param)
    return src, [r.asDict() for r in read_raw(spark, src).collect()]


def latest_rows(raw):
    """The newest copy of every resource that parses."""
    best = {}
    for r in raw:
        if r["resource_id"] and brute.loads_object(r["raw_json"]) is not None:
            key, rank = (r["resource_type"], r["resource_id"]), (brute.instant(r["ingestion_timestamp"]), r["source_file"], r["raw_json"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
    return [r for _, r in best.values()]


def facts(raw, rtype, fields):
    """Typed rows of a fact type: patient, encounter and what ``fields`` picks from the document."""
    for _, doc in brute.typed_rows(raw, rtype):
        if brute.ref(doc.get("subject")):
            yield {"patient_id": brute.ref(doc.get("subject")), "encounter_id": brute.ref(doc.get("encounter")),
                   "id": doc.get("id")} | fields(doc)


def medication(doc):
    coding = brute.pick(brute.get(doc, "medicationCodeableConcept", "coding"), "rxnorm")
    return {"code": brute.get(coding, "code"), "text": brute.get(coding, "display"),
            "at": brute.instant((doc.get("authoredOn") or "")[:10] or None)}


def procedure(doc):
    coding = brute.pick(brute.get(doc, "code", "coding"), "snomed", fallback=True)
    return {"text": brute.get(coding, "display"),
            "at": brute.instant(brute.get(doc, "performedPeriod", "start") or doc.get("performedDateTime"))}


def test_discharge_features(spark, case):
    src, raw = case
    born = {p["patient_id"]: p["birth_date"] for p in brute.patients(raw)}
    encounters, observations = brute.encounters(raw), brute.observations(raw)
    stays = {(e["patient_id"], e["encounter_id"], e["start_datetime"], e["end_datetime"]) for e in encounters
             if e["class_code"] == "IMP" and e["encounter_id"] is not None and e["start_datetime"] and e["end_datetime"]
             and e["start_datetime"] <= e["end_datetime"] and e["patient_id"] in born}
    conditions = [(c["patient_id"], c["snomed_code"], brute.instant(c["onset_date"])) for c in brute.conditions(raw)]
    medications = [(m["patient_id"], m["code"], m["at"]) for m in facts(raw, "MedicationRequest", medication)]
    procedures = [(p["patient_id"], p["id"], p["at"]) for p in facts(raw, "Procedure", procedure)]
    got = {(r.patient_id, r.encounter_id, r.admitted, r.discharged): r for r in records.discharge_features(spark, src).collect()}
    assert set(got) == stays

    def known(rows, patient, end):
        return len({code for p, code, at in rows if p == patient and code is not None and at is not None and at <= end})

    for stay in stays:
        patient, encounter, start, end = stay
        prior = {c: len({e["encounter_id"] for e in encounters if e["patient_id"] == patient and e["class_code"] == c
                         and e["encounter_id"] not in (None, encounter) and e["start_datetime"] and e["start_datetime"] < start})
                 for c in ("IMP", "EMER")}
        labs = {}
        for o in observations:
            if o["patient_id"] == patient and o["value_quantity"] is not None and o["loinc_code"] in LABS and o["effective_datetime"] \
                    and o["effective_datetime"] <= end:
                rank = (o["effective_datetime"], o["observation_id"] or "", o["value_quantity"])
                labs[LABS[o["loinc_code"]]] = max(labs.get(LABS[o["loinc_code"]], rank), rank)
        back = any(p == patient and e != encounter and s > end and (s.date() - end.date()).days <= 30 for p, e, s, _ in stays)
        row = got[stay]
        assert (row.prior_inpatient, row.prior_emergency) == (prior["IMP"], prior["EMER"])
        assert (row.condition_count, row.medication_count, row.procedure_count) == tuple(
            known(rows, patient, end) for rows in (conditions, medications, procedures))
        assert {name: row[name] for name in LABS.values()} == {name: labs[name][2] if name in labs else None for name in LABS.values()}
        assert row.readmitted_30d == (True if back else None if (AS_OF - end.date()).days <= 30 else False)
        assert row.age == brute.age(born[patient], end.date())
        assert row.los_days == pytest.approx((end - start).total_seconds() // 1 / 86400, abs=1e-4)


def test_corrected_readmission_report(spark, case):
    src, raw = case
    raw = latest_rows(raw)
    known = {p["patient_id"] for p in brute.patients(raw)}
    stays = [e for e in brute.encounters(raw) if e["class_code"] == "IMP"]
    back = {a["patient_id"] for a in stays for b in stays if a is not b and a["patient_id"] == b["patient_id"] and a["end_datetime"]
            and b["start_datetime"] and 1 <= (b["start_datetime"].date() - a["end_datetime"].date()).days <= 30}
    groups = defaultdict(set)
    for c in facts(raw, "Condition", lambda d: {"status": brute.get(d, "clinicalStatus", "coding", 0, "code"),
                                                "code": brute.pick(brute.get(d, "code", "coding"), "snomed")}):
        if c["status"] == "active" and c["patient_id"] in known:
            groups[brute.get(c["code"], "code"), brute.get(c["code"], "display")].add(c["patient_id"])
    want = {k: (len(p), len(p & back), round(len(p & back) / len(p) * 100, 2)) for k, p in groups.items() if len(p) >= 10}
    got = {(r[0], r[1]): tuple(r[2:]) for r in records.corrected_readmission_report(spark, src).collect()}
    assert got == want and want


def test_visit_record(spark, case):
    src, raw = case
    best = {}
    loaded = [r["ingestion_timestamp"] for r, e in brute.typed_rows(raw, "Encounter") if brute.ref(e.get("subject"))]
    low = dt.datetime.min
    for at, e in zip(loaded, brute.encounters(raw), strict=True):
        if e["encounter_id"]:
            shown = (e["class_code"], e["start_datetime"], e["end_datetime"])
            rank = (brute.instant(at), e["end_datetime"] or low, e["start_datetime"] or low, e["class_code"] or "")
            key = (e["patient_id"], e["encounter_id"])
            best[key] = max(best.get(key, (rank, shown)), (rank, shown), key=lambda x: x[0])
    lists = {name: defaultdict(set) for name in ("diagnoses", "medications", "procedures", "observations")}
    snomed = lambda d: {"text": brute.get(brute.pick(brute.get(d, "code", "coding"), "snomed"), "display")}
    for name, rtype, fields in (("diagnoses", "Condition", snomed), ("medications", "MedicationRequest", medication),
                                ("procedures", "Procedure", procedure), ("observations", "Observation", lambda d: {"text": d.get("id")})):
        for f in facts(raw, rtype, fields):
            if f["text"] is not None:
                lists[name][f["patient_id"], f["encounter_id"]].add(f["text"])
    got = {(r[0], r[1]): tuple(r[2:]) for r in records.visit_record(spark, src).collect()}
    assert got == {k: (*shown, *[sorted(lists[n][k]) for n in ("diagnoses", "medications", "procedures")], len(lists["observations"][k]))
                   for k, (_, shown) in best.items()}


def test_observation_components(spark, case):
    src, raw = case
    want = Counter()
    for _, o in brute.typed_rows(raw, "Observation"):
        for number, part in enumerate(o.get("component") or [], 1):
            if brute.ref(o.get("subject")):
                coding = brute.pick(brute.get(part, "code", "coding"), "loinc", fallback=True)
                want[o.get("id"), number, brute.ref(o["subject"]), brute.get(coding, "code"),
                     brute.number(brute.get(part, "valueQuantity", "value")), brute.get(part, "valueQuantity", "unit")] += 1
    got = records.silver_observation_components(spark, src).select(
        "observation_id", "component_no", "patient_id", "loinc_code", "value_quantity", "value_unit").collect()
    assert Counter(map(tuple, got)) == want and want


def test_field_inventory(spark, case):
    src, raw = case
    want = defaultdict(list)

    def walk(value, path, found):
        for at, item in ([(f"{path}.{k}".lstrip("."), v) for k, v in value.items()] if isinstance(value, dict) else
                         [(f"{path}[]", v) for v in value] if isinstance(value, list) else []):
            kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
            found.add((at, kinds.get(type(item), "null")))
            walk(item, at, found)

    for r in raw:
        if (doc := brute.loads_object(r["raw_json"])) is not None:
            found = set()
            walk(doc, "", found)
            for field in found:
                want[r["resource_type"], *field].append(r["batch_id"])
    got = {tuple(r[:3]): tuple(r[3:]) for r in records.raw_field_inventory(spark, src).collect()}
    assert got == {k: (len(b), min(b), max(b)) for k, b in want.items()}


def test_masked_documents(spark, case):
    src, raw = case
    masked = records.mask_raw_documents(spark, src).collect()
    assert len(masked) == sum(brute.loads_object(r["raw_json"]) is not None for r in raw)
    text = "".join(r.masked_json for r in masked)
    assert '"display": "Dr.' not in text and '"telecom"' not in text and '"postalCode"' not in text
    numbers = {i["value"] for r in masked if r.resource_type == "Patient" for i in json.loads(r.masked_json).get("identifier", [])}
    assert {r.mrn for r in governance.mask_personal_tables(spark, src).collect() if r.mrn} <= numbers


def test_masking_changes_nothing_else():
    # Made up for this test; no such people exist.
    doc = {"resourceType": "Patient", "id": "p", "name": [{"use": "official", "text": "Ann Lee", "family": "Lee", "given": ["Ann", ""]}],
           "identifier": [{"type": {"text": "MR"}, "value": "77"}], "telecom": [1], "text": {}, "photo": None, "gender": "female",
           "address": [{"city": "X", "line": ["1"], "country": "CH", "postalCode": "1", "text": "t"}],
           "deep": [{"requester": {"reference": "urn:uuid:d", "display": "Dr. Who"}, "text": "kept", "subject": [{"display": "x", "n": 1.50}]}]}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert documents.mask_document(doc) == {
        "resourceType": "Patient", "id": "p", "name": [{"use": "official", "family": sha("Lee"), "given": [sha("Ann"), sha("")]}],
        "identifier": [{"type": {"text": "MR"}, "value": sha("77")}], "gender": "female", "address": [{"country": "CH"}],
        "deep": [{"requester": {"reference": sha("d")}, "text": "kept", "subject": [{"n": 1.5}]}]}


def test_export_numbers_keys_without_their_documents(spark, monkeypatch):
    """Made-up rows: copies that differ only in their text and owner, and one without a type."""
    numbered = []
    number = documents.sequence_within
    monkeypatch.setattr(documents, "sequence_within", lambda df, *args, **kw: numbered.append(df) or number(df, *args, **kw))

    def row(kind, key, owner, note=0):
        return json.dumps({"note": note, "subject": {"reference": f"urn:uuid:{owner}"}}), key, "2024-01-01T00:00:00Z", "f", "b", kind

    rows = [row("Patient", "p", ""), row("Patient", "q", "")] + [row("Observation", f"o{i}", "p", i) for i in range(4)]
    rows += [row("Observation", "o1", "q", 5), row("Observation", "o2", "nobody", 7), row(None, "o1", "q"), row("Condition", "", "p")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = documents.patient_bundles(raw, spark.createDataFrame([("p",), ("q",), ("p",)], "patient_id string"), page_size=2).collect()
    assert {(r.patient_id, r.page, r.pages): [e["resource"]["note"] for e in json.loads(r.bundle)["entry"]] for r in got} == {
        ("p", 1, 2): [0, 3], ("p", 2, 2): [0], ("q", 1, 2): [0, 5], ("q", 2, 2): [0]}
    assert len(numbered) == 1 and "raw_json" not in numbered[0].columns


def test_reidentification_risk(spark, case):
    src, _ = case
    rows = {r.patient_id: r for r in layers.patient_summary(spark, src).collect()}
    exact = lambda r: (r.birth_date, r.gender, r.country, r.race, r.ethnicity)
    coarse = lambda r: (r.birth_date and r.birth_date[:4], *exact(r)[1:])
    a, b = Counter(map(exact, rows.values())), Counter(map(coarse, rows.values()))
    assert {r[0]: (r[1], r[2]) for r in records.reidentification_risk(spark, src).collect()} == {
        p: (a[exact(r)], b[coarse(r)]) for p, r in rows.items()}


def test_feature_drift_equals_greatest_difference_of_shares(spark, sf01):
    columns = "patient_id string, a double, b int, c double"
    known = [(str(i), float(i % 7), i % 3 or None, None) for i in range(40)]
    new = [(str(i), float(i % 5) + 2, 1, None) for i in range(13)] + [("x", None, None, 1.0)]
    got = {r.feature: r for r in modeling.prep.feature_drift(
        spark.createDataFrame(known, columns), spark.createDataFrame(new, columns), ["a", "b", "c"]).collect()}
    for at, name in enumerate("ab", 1):
        x, y = ([r[at] for r in rows if r[at] is not None] for rows in (known, new))
        want = max(abs(sum(v <= t for v in x) / len(x) - sum(v <= t for v in y) / len(y)) for t in {*x, *y})
        assert got[name].distance == pytest.approx(want, abs=1e-15)
    assert got["c"].distance is None and (got["c"].known_missing, got["c"].new_missing) == (1.0, 13 / 14)
    drift = records.feature_drift(spark, sf01).collect()
    assert len(drift) == 19 and all(0 <= r.distance <= 1 for r in drift if r.distance is not None)


def test_what_was_known_at_a_moment(spark):
    """One key holds most rows, and facts at the very time of a moment count only if they should."""
    facts_of = [("a", t, 1, float(t) if t % 3 else None) for t in range(0, 300, 2)] + [("b", 5, 7, None)]
    moments = [("a", t, before, t) for t in range(-1, 300, 7) for before in (True, False)] + [("b", 4, False, 0), ("b", 5, False, 1), ("c", 1, True, 2)]
    got = as_of_within(spark.createDataFrame(facts_of, "k string, t int, n int, v double"),
                       spark.createDataFrame(moments, "k string, t int, before boolean, m int"), ["k"], "t", ["n"], ["v"]).collect()
    assert len(got) == len(moments)
    for r in got:
        seen = [f for f in facts_of if f[0] == r.k and (f[1] < r.t or f[1] == r.t and not r.before)]
        assert r.n == sum(f[2] for f in seen) and r.v == next((f[3] for f in reversed(seen) if f[3] is not None), None)

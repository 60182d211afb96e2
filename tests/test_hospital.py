"""Stays, loads, releases and discharge scores against plain-Python versions on the test tables and small made-up rows."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

import brute
from clinlake.operators import documents, privacy, silver_other, stays
from clinlake.operators.ml import discharge_model, metrics
from clinlake.operators.ml.model import BoostParams
from clinlake.plans import governance, hospital, layers, records
from clinlake.sources.tables import RAW_SCHEMA, read_raw

AS_OF = dt.datetime(2025, 2, 1)
LOW = dt.datetime.min


@pytest.fixture(scope="module", params=["sf01", "odd"])
def case(spark, request):
    src = request.getfixturevalue(request.param)
    return src, [r.asDict() for r in read_raw(spark, src).collect()]


def usable_stays(raw):
    """The newest row of each inpatient visit with a usable period: patient, provider, reason, start and end."""
    best = {}
    for r, e in brute.typed_rows(raw, "Encounter"):
        patient, visit = brute.ref(e.get("subject")), e.get("id")
        if patient and visit:
            start, end = (brute.instant(brute.get(e, "period", side)) for side in ("start", "end"))
            row = {"class": brute.get(e, "class", "code"), "start": start, "end": end, "patient": patient,
                   "provider": brute.get(e, "serviceProvider", "display"),
                   "reason": tuple(brute.get(e, "reasonCode", 0, "coding", 0, field) for field in ("code", "display"))}
            rank = (brute.instant(r["ingestion_timestamp"]), end or LOW, start or LOW, row["class"] or "")
            for kind, more in (("provider", row["provider"] or ""), ("reason", tuple(x or "" for x in row["reason"]))):
                key = (kind, patient, visit)
                if key not in best or (rank, more) > best[key][0]:
                    best[key] = ((rank, more), row)
    return [(key[0], row) for key, (_, row) in best.items()
            if row["class"] == "IMP" and row["start"] and row["end"] and row["start"] <= row["end"]]


def census(rows):
    """(provider, day) -> admissions, discharges and patients in house, day by day."""
    day, out = dt.timedelta(days=1), {}
    by_provider = defaultdict(list)
    for provider, patient, start, end in rows:
        by_provider[provider].append((patient, start.date(), end.date()))
    for provider, of in by_provider.items():
        came, went, inside = Counter(s for _, s, _ in of), Counter(e for _, _, e in of), defaultdict(set)
        for patient, start, end in of:
            for n in range((end - start).days):
                inside[start + n * day].add(patient)
        first, last = min(came), max(went)
        for n in range((last - first).days + 1):
            at = first + n * day
            out[provider, at] = (came[at], went[at], len(inside[at]))
    return out


def test_hospital_census(spark, case):
    src, raw = case
    want = census([(r["provider"], r["patient"], r["start"], r["end"]) for kind, r in usable_stays(raw) if kind == "provider"])
    assert {(r[0], r[1]): tuple(r[2:]) for r in hospital.hospital_census(spark, src).collect()} == want


def test_census_counts_a_patient_once(spark):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    rows = [("h", "a", at(1, 9), at(5, 9)), ("h", "a", at(2, 9), at(3, 9)), ("h", "a", at(5, 12), at(7)), ("h", "b", at(3), at(3)),
            (None, "a", at(1), at(2)), (None, "c", at(9), at(9, 5)), ("h", "b", at(4, 23), at(5, 1)), ("h", "b", at(4, 23), at(5, 1))]
    table = spark.createDataFrame(rows, "service_provider string, patient_id string, start_datetime timestamp, end_datetime timestamp")
    got = {(r[0], r[1]): tuple(r[2:]) for r in stays.hospital_census(table).collect()}
    assert got == census(rows)
    assert got["h", dt.date(2024, 3, 4)] == (2, 0, 2) and got[None, dt.date(2024, 3, 5)] == (0, 0, 0)
    assert stays.hospital_census(table.limit(0)).count() == 0


def curve(rows, died):
    """(reason..., day) -> at risk, readmitted and share still out; ``rows`` are (patient, reason, start, end)."""
    rows = [r for r in rows if r[3] < AS_OF and r[0] in died]
    followed = defaultdict(list)
    for patient, reason, _, end in rows:
        back = min((s for p, _, s, _ in rows if p == patient and s > end), default=None)
        stop = min(t for t in (back, died[patient], AS_OF) if t is not None)
        followed[reason].append((max((stop.date() - end.date()).days, 0), stop == back))
    out = {}
    for reason, of in followed.items():
        share = 1.0
        for day in sorted({d for d, back in of if back}):
            at_risk, readmitted = sum(d >= day for d, _ in of), sum(d == day and back for d, back in of)
            share *= 1 - readmitted / at_risk
            out[(*reason, day)] = (at_risk, readmitted, pytest.approx(share))
    return out


def test_time_to_readmission(spark, case):
    src, raw = case
    died = {r.patient_id: brute.instant(r.deceased_date) for r in layers.silver_patients(spark, src).collect()}
    want = curve([(r["patient"], r["reason"], r["start"], r["end"]) for kind, r in usable_stays(raw) if kind == "reason"], died)
    got = {tuple(r[:3]): tuple(r[3:]) for r in hospital.time_to_readmission(spark, src).collect()}
    assert got == want and want


def test_follow_up_ends_with_death_and_readmission_wins_ties(spark):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    died = {"a": None, "b": at(4), "c": at(2), "d": at(9)}
    rows = [(p, ("r", None), at(1), at(3, 5)) for p in died] + [(p, (None, None), at(9), at(9)) for p in "abd"] + [("x", ("r", None), at(1), at(2))]
    table = spark.createDataFrame([(p, *r, s, e) for p, r, s, e in rows], "patient_id string, reason_snomed string, reason_display string, "
                                  "start_datetime timestamp, end_datetime timestamp")
    patients = spark.createDataFrame([(p, d and d.isoformat()) for p, d in died.items()], "patient_id string, deceased_date string")
    got = {tuple(r[:3]): tuple(r[3:]) for r in stays.time_to_readmission(patients, table).collect()}
    assert got == curve(rows, died) == {("r", None, 6): (2, 2, 0.0)}


def test_documents_are_compared_by_content():
    same = ['{"a": 10, "b": ["\\u00e9", 0]}', '{"b":["é",-0.0],"a":1.0e1}', '{"a":10.00,"b":["\\u00E9",0e5]}']
    other = ['{"a": "10", "b": ["é", 0]}', '{"a": -10, "b": ["é", 0]}', '{"a": 1, "b": ["é", 0]}', '{"a": 10, "b": [0, "é"]}',
             '{"a": 10, "b": ["é", null]}', '{"a": 10, "b": ["é", false]}']
    assert len({documents.content_hash(t) for t in same}) == 1
    assert len({documents.content_hash(t) for t in same + other}) == 1 + len(other)


def test_k_anonymous_release(spark, sf01):
    summary = {r.patient_id: r for r in layers.patient_summary(spark, sf01).collect()}
    left, want = list(summary.values()), Counter()
    lower = lambda text: text and text.lower()
    decade = lambda p: p.birth_date and p.birth_date[:3] + "0s"
    for level, tell in enumerate((
            lambda p: (p.birth_date and p.birth_date[:4], lower(p.gender), p.country, p.race, p.ethnicity),
            lambda p: (decade(p), lower(p.gender), p.country, p.race, p.ethnicity),
            lambda p: (decade(p), lower(p.gender), p.country, None, None), lambda p: (decade(p), lower(p.gender), None, None, None)), 1):
        sizes = Counter(map(tell, left))
        want.update({(level, *key): n for key, n in sizes.items() if n >= 5})
        left = [p for p in left if sizes[tell(p)] < 5]
    rows = governance.k_anonymous_release(spark, sf01)
    assert Counter(tuple(r[:6]) for r in rows.collect()) == want and want
    assert not {"patient_id", "age", "is_elderly", "birth_date", "year"} & set(rows.columns)


def test_release_counts_nulls_as_equal(spark):
    # Made-up people.
    rows = [(None, "f", None, None, None, 1)] * 3 + [("1950", "m", "CH", "x", "y", 2)] * 2 + [("1951", "m", "CH", "x", "y", 3), ("1960", "m", "CH", "x", "y", 4)]
    people = spark.createDataFrame(rows, "year string, gender string, country string, race string, ethnicity string, n int")
    got = Counter(map(tuple, privacy.k_anonymous_release(people, privacy.k_anonymous_levels(people, 3)).collect()))
    assert got == {(1, None, "f", None, None, None, 1): 3, (2, "1950s", "m", "CH", "x", "y", 2): 2, (2, "1950s", "m", "CH", "x", "y", 3): 1}


def test_other_resources(spark, case):
    src, raw = case
    fields = {"DiagnosticReport": ("subject", ("code",), ("effectiveDateTime",)), "AllergyIntolerance": ("patient", ("code",), ("recordedDate",)),
              "Immunization": ("patient", ("vaccineCode",), ("occurrenceDateTime",)), "CarePlan": ("subject", ("category", 0), ("period", "start"))}
    want = Counter()
    for kind, (patient, code, time) in fields.items():
        for r, doc in brute.typed_rows(raw, kind):
            if brute.ref(doc.get(patient)):
                allergy = kind == "AllergyIntolerance"
                status = brute.get(doc, "clinicalStatus", "coding", 0, "code") if allergy else doc.get("status")
                want[kind, doc.get("id"), brute.ref(doc[patient]), brute.ref(doc.get("encounter")), status,
                     *[brute.get(doc, *code, "coding", 0, f) for f in ("system", "code", "display")],
                     brute.instant(brute.get(doc, *time)), doc.get("criticality") if allergy else None, r["batch_id"]] += 1
    assert Counter(map(tuple, records.silver_other_resources(spark, src).collect())) == want
    assert {k[0] for k in want} == set(fields)


def test_other_resources_of_odd_form(spark):
    docs = [{"id": "1", "patient": {"reference": "urn:uuid:p"}, "code": {"coding": []}, "recordedDate": "x"}, {"id": "2"}, {"id": "3", "patient": "p"}]
    raw = spark.createDataFrame([(json.dumps(d), d["id"], None, None, "b", "AllergyIntolerance") for d in docs] + [
        ("{", "4", None, None, "b", "AllergyIntolerance"), (None, None, None, None, None, None)], RAW_SCHEMA)
    assert [tuple(r) for r in silver_other.flatten_other(raw, "allergy").collect()] == [
        ("AllergyIntolerance", "1", "p", "", *[None] * 6, "b")]


def test_performance_by_group(spark):
    rows = [(0.9, 1, 1, "f"), (0.6, 1, 0, "f"), (0.2, 0, 0, "f"), (0.1, 0, 1, None)]
    scores = spark.createDataFrame(rows, f"{metrics.SCORE} double, {metrics.PRED} long, {metrics.ACTUAL} long, gender string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in metrics.performance_by_group(scores, ["gender"]).collect()}
    assert got == {("gender", "f"): (3, pytest.approx(1.7 / 3), 1 / 3, 2 / 3, 1.0, 0.5), ("gender", "unknown"): (1, 0.1, 1.0, 0.0, 0.0, None)}


def discharges(spark, labels):
    """Made-up stays, one a day; older patients come back."""
    rows = [(f"p{i:03}", "e", AS_OF + dt.timedelta(days=i), AS_OF + dt.timedelta(days=i, hours=5), 80 if back else 40 if i % 9 else None,
             back, i % 2 == 0) for i, back in enumerate(labels)]
    table = spark.createDataFrame(rows, "patient_id string, encounter_id string, admitted timestamp, discharged timestamp, age int, "
                                  "readmitted_30d boolean, deceased boolean")
    return table.selectExpr("*", *[f"cast(null as double) {c}" for c in discharge_model.FEATURES if c != "age"])


def test_discharges_are_tested_on_the_latest(spark, tmp_path):
    labels = [i % 3 == 0 for i in range(62)] + [None] * 6
    params = BoostParams(rounds=3, depth=2)
    scores, run = discharge_model.train_and_score(discharges(spark, labels), str(tmp_path / "a"), params)
    rows = {r.patient_id: r for r in scores.collect()}
    assert {p for p, r in rows.items() if r.part == "test"} == {f"p{i:03}" for i in range(50, 62)}
    assert {p for p, r in rows.items() if r.part == "current"} == {"p063", "p065", "p067"}
    assert (run["train_rows"], run["test_rows"], run["current_rows"], run["test_auc"]) == (50, 12, 3, 1.0)
    for part in ("test", "current"):
        of = sorted((r for r in rows.values() if r.part == part), key=lambda r: (-r.risk_score, r.patient_id))
        assert [r.risk_rank for r in of] == list(range(1, len(of) + 1))
    again, _ = discharge_model.train_and_score(discharges(spark, labels).repartition(5), str(tmp_path / "b"), params)
    assert {r.patient_id: r for r in again.collect()} == rows


@pytest.mark.parametrize("labels, score", [([True] * 5 + [False, None], 1.0), ([False] * 5 + [None] * 3, 0.0), ([None] * 4, None), ([], None)])
def test_discharges_with_one_outcome(spark, tmp_path, labels, score):
    scores, _ = discharge_model.train_and_score(discharges(spark, labels), str(tmp_path), BoostParams(rounds=2, depth=2))
    assert {r.risk_score for r in scores.collect()} <= {score}

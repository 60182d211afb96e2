"""Population reports and feature columns against Python loops over the typed rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from clinlake.operators import gold
from clinlake.plans import analytics as jobs
from clinlake.plans import layers
from clinlake.plans.layers import Silver


@pytest.fixture(scope="module", params=["sf01", "odd"])
def typed(spark, request):
    src = request.getfixturevalue(request.param)
    s = Silver(spark, src)
    rows = {n: [r.asDict() for r in getattr(s, n).collect()]
            for n in ("patient", "condition", "encounter", "medication", "observation", "procedure")}
    return src, rows


def pct(n, d):
    return None if not d else round(n / d * 100, 2)


def test_readmission_by_condition(spark, typed):
    src, t = typed
    readmitted = {r["patient_id"]: r["readmitted_30d"] for r in layers.patient_summary(spark, src).collect()}
    groups = defaultdict(lambda: [set(), 0])
    for c in t["condition"]:
        if c["clinical_status"] == "active" and c["patient_id"] in readmitted:
            g = groups[(c["snomed_code"], c["snomed_display"])]
            g[0].add(c["patient_id"])
            g[1] += bool(readmitted[c["patient_id"]])
    want = {k: (len(p), n, pct(n, len(p))) for k, (p, n) in groups.items() if len(p) >= 10}
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in layers.readmission_by_condition(spark, src).collect()}
    assert got == want


def test_monthly_volume_and_rollup(spark, typed):
    src, t = typed
    months = Counter((e["start_datetime"].strftime("%Y-%m") if e["start_datetime"] else None, e["class_code"])
                     for e in t["encounter"])
    got = {(r[0], r[1]): r[2] for r in layers.encounter_volume_monthly(spark, src).collect()}
    assert got == dict(months)
    dated = [e for e in t["encounter"] if e["start_datetime"] is not None]
    want = Counter()
    for e in dated:
        y, m = e["start_datetime"].year, e["start_datetime"].month
        want[("class", y, m, e["class_code"])] += 1
        want[("month", y, m, None)] += 1
        want[("year", y, None, None)] += 1
        want[("all", None, None, None)] += 1
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in jobs.encounter_volume_rollup(spark, src).collect()}
    assert got == dict(want)


def test_feature_counts(spark, typed):
    src, t = typed
    meds = defaultdict(list)
    for m in t["medication"]:
        meds[m["patient_id"]].append(m)
    procs = defaultdict(list)
    for p in t["procedure"]:
        procs[p["patient_id"]].append(p)
    for r in layers.patient_features(spark, src).collect():
        mine = meds[r["patient_id"]]
        assert r["total_medication_count"] == len({m["medication_id"] for m in mine if m["medication_id"]})
        assert r["chronic_medication_count"] == sum(bool(m["is_chronic"]) for m in mine)
        assert r["unique_medication_count"] == len({m["rxnorm_code"] for m in mine if m["rxnorm_code"]})
        ps = procs[r["patient_id"]]
        words = ("surgery", "surgical", "operation", "excision", "repair", "replacement")
        assert r["surgical_procedure_count"] == sum(
            any(w in (p["snomed_display"] or "").lower() for w in words) for p in ps)
        assert r["has_dialysis"] == any("dialysis" in (p["snomed_display"] or "").lower() for p in ps)
        assert r["is_diabetic"] == (None if r["hba1c"] is None else r["hba1c"] >= 6.5)
        assert r["is_elderly"] == (None if r["age"] is None else r["age"] >= 65)


def test_vitals_abnormal_and_lag(spark, typed):
    src, t = typed
    vit = defaultdict(list)
    for o in t["observation"]:
        if o["category"] == "vital-signs" and o["value_quantity"] is not None and o["effective_datetime"]:
            vit[(o["patient_id"], o["loinc_code"], o["effective_datetime"].replace(minute=0, second=0,
                                                                                  microsecond=0))].append(
                o["value_quantity"])
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in jobs.hourly_vitals(spark, src).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in vit.items()}
    flagged = Counter()
    for o in t["observation"]:
        v, lo, hi = o["value_quantity"], o["reference_range_low"], o["reference_range_high"]
        if v is None:
            continue
        if lo is not None and v < lo:
            flagged["low"] += 1
        elif hi is not None and v > hi:
            flagged["high"] += 1
    got_flags = Counter(r["flag"] for r in jobs.abnormal_labs(spark, src).collect())
    assert got_flags == flagged
    lag = defaultdict(lambda: [0, 0, None])
    for name, col, rtype in (("encounter", "start_datetime", "Encounter"),
                             ("observation", "effective_datetime", "Observation"),
                             ("procedure", "performed_start", "Procedure")):
        for r in t[name]:
            if r[col] is None:
                continue
            loaded = dt.datetime.fromisoformat(r["ingestion_timestamp"]).astimezone(dt.timezone.utc)
            days = (loaded.date() - r[col].date()).days
            g = lag[(rtype, loaded.strftime("%Y-%m"))]
            g[0] += 1
            g[1] += days > 365
            g[2] = days if g[2] is None else max(g[2], days)
    got_lag = {(r[0], r[1]): [r[2], r[3], r[4]] for r in jobs.ingestion_lag(spark, src).collect()}
    assert got_lag == dict(lag)


def test_prevalence_by_demographics(spark, typed):
    src, t = typed
    people = {p["patient_id"]: (p["country"], p["gender"]) for p in t["patient"]}
    want = defaultdict(set)
    for c in t["condition"]:
        if c["snomed_code"] is None or c["patient_id"] not in people:
            continue
        country, gender = people[c["patient_id"]]
        code = c["snomed_code"]
        want[(code, country, gender, False, False)].add(c["patient_id"])
        want[(code, country, None, False, True)].add(c["patient_id"])
        want[(code, None, gender, True, False)].add(c["patient_id"])
        want[(code, None, None, True, True)].add(c["patient_id"])
    got = {tuple(r[:5]): r[5] for r in jobs.prevalence_by_demographics(spark, src).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_provider_and_monthly_rates(spark, typed):
    src, _ = typed
    gaps = [r.asDict() for r in gold.readmission_gaps(Silver(spark, src).encounter,
                                                      carry=("service_provider",)).collect()]
    per = defaultdict(lambda: [0, 0])
    for g in gaps:
        per[g["service_provider"]][0] += 1
        per[g["service_provider"]][1] += g["readmit_30d"]
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.provider_readmission_rates(spark, src).collect()}
    assert got == {k: (s, n, pct(n, s)) for k, (s, n) in per.items()}
    months = defaultdict(lambda: [0, 0])
    for g in gaps:
        if g["end_datetime"] is not None:
            months[g["end_datetime"].strftime("%Y-%m")][0] += 1
            months[g["end_datetime"].strftime("%Y-%m")][1] += g["readmit_30d"]
    got_m = {r[0]: (r[1], r[2], r[3]) for r in jobs.monthly_readmission_rate(spark, src).collect()}
    assert got_m == {k: (s, n, pct(n, s)) for k, (s, n) in months.items()}


def test_approximate_summaries_within_their_bounds(spark, typed):
    src, t = typed
    exact = defaultdict(set)
    for c in t["condition"]:
        if c["snomed_code"] is not None:
            exact[c["snomed_code"]].add(c["patient_id"])
    approx = {r[0]: r[1] for r in jobs.approx_condition_patients(spark, src).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - len(v)) <= max(1, 0.06 * len(v)) for k, v in exact.items())
    values = defaultdict(list)
    for o in t["observation"]:
        if o["value_quantity"] is not None:
            values[o["loinc_code"]].append(o["value_quantity"])
    for r in jobs.lab_value_quantiles(spark, src).collect():
        vals = sorted(values[r["loinc_code"]])
        assert r["values"] == len(vals)
        for q, name in ((0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            lo = sum(v < r[name] for v in vals)
            hi = sum(v <= r[name] for v in vals)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1

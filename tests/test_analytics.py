"""Analytics jobs against straightforward re-computations (Python loops or plain windows)."""

import datetime as dt
import itertools
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from clinlake.operators import analytics, gold
from clinlake.plans import analytics as jobs
from clinlake.plans.layers import Silver
from clinlake.sources.tables import read_raw


@pytest.fixture(scope="module", params=["sf01", "odd"])
def src(request):
    return request.getfixturevalue(request.param)


def test_overlapping_stays(spark, src):
    stays = {(r["patient_id"], r["encounter_id"], r["start_datetime"], r["end_datetime"])
             for r in Silver(spark, src).encounter.where("class_code = 'IMP'").collect()
             if r["start_datetime"] is not None and r["end_datetime"] is not None}
    want = set()
    for a, b in itertools.permutations(stays, 2):
        if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3]:
            hours = (min(a[3], b[3]) - max(a[2], b[2])).total_seconds() / 3600
            want.add((a[0], a[1], b[1], round(hours, 6)))
    got = {(r[0], r[1], r[2], round(r[3], 6)) for r in jobs.overlapping_stays(spark, src).collect()}
    assert got == want


def test_readmission_episodes(spark, src):
    raw = [r.asDict() for r in read_raw(spark, src).collect()]
    per = defaultdict(list)
    for g, e in zip(brute.readmission_gaps(brute.encounters(raw)), [None] * 10**6):
        per[g["patient_id"]].append(g)
    by_id = defaultdict(list)
    for e in brute.encounters(raw):
        if e["class_code"] == "IMP":
            by_id[e["patient_id"]].append(e)
    want = {}
    for pid, rows in by_id.items():
        rows.sort(key=lambda e: (e["start_datetime"] is not None, e["start_datetime"] or dt.datetime.min,
                                 e["encounter_id"] or "", e["batch_id"] or ""))
        gaps = brute.readmission_gaps(rows)
        episode, prev_flag = 0, False
        for stay, gap in zip(rows, gaps):
            if episode == 0 or not prev_flag:
                episode += 1
                want[(pid, episode)] = [0, stay["start_datetime"], None]
            cur = want[(pid, episode)]
            cur[0] += 1
            if stay["end_datetime"] is not None and (cur[2] is None or stay["end_datetime"] > cur[2]):
                cur[2] = stay["end_datetime"]
            prev_flag = gap["readmit_30d"]
    got = {(r["patient_id"], r["episode_no"]): [r["stays"], r["first_start"], r["last_end"]]
           for r in jobs.readmission_episodes(spark, src).collect()}
    assert got == want


def test_patient_timeline_matches_plain_window(spark, src):
    s = Silver(spark, src)
    tables = {n: getattr(s, n) for n in ("encounter", "condition", "medication", "observation", "procedure")}
    events = analytics.timeline_events(tables)
    order = [F.col(c).asc_nulls_last() for c in ("event_time", "event_type", "resource_id", "batch_id")]
    want = events.select("patient_id", "event_time", "event_type", "resource_id",
                         F.row_number().over(Window.partitionBy("patient_id").orderBy(*order)).alias("seq"))
    key = lambda r: (r["patient_id"], r["seq"], r["event_time"], r["event_type"], r["resource_id"])
    got = jobs.patient_timeline(spark, src).collect()
    assert sorted(map(key, got), key=repr) == sorted(map(key, want.collect()), key=repr)


def test_lab_trends_previous_value(spark, src):
    obs = [r for r in Silver(spark, src).observation.collect()
           if r["value_quantity"] is not None and r["effective_datetime"] is not None]
    distinct = {(r["observation_id"], r["patient_id"], r["loinc_code"], r["effective_datetime"], r["value_quantity"])
                for r in obs}
    series = defaultdict(list)
    for o in distinct:
        series[(o[1], o[2])].append(o)
    want = set()
    for rows in series.values():
        rows.sort(key=lambda o: (o[3], o[0] or ""))
        prev = None
        for o in rows:
            want.add((o[0], o[4], prev[4] if prev else None,
                      (o[3].date() - prev[3].date()).days if prev else None))
            prev = o
    got = {(r["observation_id"], r["value"], r["previous_value"], r["days_since"])
           for r in jobs.lab_trends(spark, src).collect()}
    assert got == want


def test_comorbidity_pairs(spark, src):
    held = defaultdict(set)
    for r in Silver(spark, src).condition.collect():
        if r["snomed_code"] is not None:
            held[r["patient_id"]].add(r["snomed_code"])
    per_code = defaultdict(int)
    pairs = defaultdict(int)
    for codes in held.values():
        for c in codes:
            per_code[c] += 1
        for a, b in itertools.combinations(sorted(codes), 2):
            pairs[(a, b)] += 1
    n = len(held)
    want = {(a, b): (k, round(k * n / (per_code[a] * per_code[b]), 9)) for (a, b), k in pairs.items() if k >= 10}
    got = {(r["code_a"], r["code_b"]): (r["patients"], round(r["lift"], 9))
           for r in jobs.comorbidity_pairs(spark, src).collect()}
    assert got == want


def test_identity_clusters_union_find(spark, src):
    patients = Silver(spark, src).patient.collect()
    parent = {p["patient_id"]: p["patient_id"] for p in patients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(v):
        return unicodedata.normalize("NFC", v.lower().strip()) if v is not None else ""

    owners = defaultdict(list)
    for p in patients:
        if p["mrn"]:
            owners[("mrn", p["mrn"])].append(p["patient_id"])
        b = p["birth_date"] or ""
        if len(b) == 10 and b[4] == "-" and norm(p["family_name"]) and norm(p["given_name"]):
            owners[("nb", b, norm(p["family_name"]), norm(p["given_name"]))].append(p["patient_id"])
    for ids in owners.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for pid in parent:
        members[find(pid)].append(pid)
    want = {pid: (min(ids), len(ids)) for ids in members.values() for pid in ids}
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"])
           for r in jobs.patient_identity_clusters(spark, src).collect()}
    assert got == want


def test_facts_after_death(spark, src):
    s = Silver(spark, src)
    deaths = {}
    for p in s.patient.collect():
        at = brute.instant(p["deceased_date"])
        if at is not None:
            deaths[p["patient_id"]] = at
    tables = {n: getattr(s, n) for n in ("encounter", "condition", "medication", "observation", "procedure")}
    events = analytics.timeline_events(tables).collect()
    want = sorted((e["patient_id"], e["event_type"], e["resource_id"], e["event_time"]) for e in events
                  if e["event_time"] is not None and e["patient_id"] in deaths
                  and e["event_time"] > deaths[e["patient_id"]])
    got = sorted((r["patient_id"], r["event_type"], r["resource_id"], r["event_time"])
                 for r in jobs.facts_after_death(spark, src).collect())
    assert got == want


def test_medication_gaps(spark, src):
    meds = [r for r in Silver(spark, src).medication.collect()
            if r["rxnorm_code"] is not None and r["authored_on"] is not None]
    series = defaultdict(list)
    for m in meds:
        series[(m["patient_id"], m["rxnorm_code"])].append(m)
    want = []
    for rows in series.values():
        rows.sort(key=lambda m: (m["authored_on"], m["medication_id"] or ""))
        for a, b in zip(rows, rows[1:]):
            if (b["authored_on"] - a["authored_on"]).days > 90:
                want.append((b["medication_id"], (b["authored_on"] - a["authored_on"]).days))
    got = [(r["medication_id"], r["gap_days"]) for r in jobs.medication_gaps(spark, src).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

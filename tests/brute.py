"""Plain-Python re-derivations of the typed and patient tables, row by row.

Slow and single-machine on purpose: they restate the field rules with
``json.loads`` and loops so the Spark jobs can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

UTC = dt.timezone.utc


def loads_object(text):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=no_dupes)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def ref(obj):
    value = (obj or {}).get("reference") if isinstance(obj, dict) else None
    return (value or "").replace("urn:uuid:", "")


def get(obj, *path):
    for step in path:
        if isinstance(step, int):
            if not isinstance(obj, list) or len(obj) <= step:
                return None
            obj = obj[step]
        else:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(step)
    return obj


def pick(codings, word, fallback=False):
    codings = codings if isinstance(codings, list) else []
    for c in codings:
        if isinstance(c, dict) and word in (c.get("system") or "").lower():
            return c
    return (codings[0] if codings else None) if fallback else None


def instant(text):
    if not isinstance(text, str):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return value


def number(value):
    if value is None or isinstance(value, bool):
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def s(value):
    """Text of a scalar field as Spark's string reader sees it."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, (dict, list)) else str(value)


def typed_rows(raw_rows, rtype):
    for r in raw_rows:
        if r["resource_type"] != rtype:
            continue
        doc = loads_object(r["raw_json"])
        if doc is not None:
            yield r, doc


def conditions(raw_rows):
    out = []
    for r, c in typed_rows(raw_rows, "Condition"):
        pid = ref(c.get("subject"))
        if not pid:
            continue
        sn, icd = pick(get(c, "code", "coding"), "snomed"), pick(get(c, "code", "coding"), "icd")
        out.append(dict(
            condition_id=c.get("id"), patient_id=pid, encounter_id=ref(c.get("encounter")),
            clinical_status=get(c, "clinicalStatus", "coding", 0, "code"),
            verification_status=get(c, "verificationStatus", "coding", 0, "code"),
            onset_date=c.get("onsetDateTime"), snomed_code=get(sn, "code"), snomed_display=get(sn, "display"),
            icd10_code=get(icd, "code"), category=get(c, "category", 0, "coding", 0, "display"),
        ))
    return out


def encounters(raw_rows):
    out = []
    for r, e in typed_rows(raw_rows, "Encounter"):
        pid = ref(e.get("subject"))
        if not pid:
            continue
        cls = e.get("class")
        out.append(dict(
            encounter_id=e.get("id"), patient_id=pid, class_code=s(cls.get("code")) if isinstance(cls, dict) else None,
            start_datetime=instant(get(e, "period", "start")), end_datetime=instant(get(e, "period", "end")),
            service_provider=get(e, "serviceProvider", "display"), batch_id=r["batch_id"],
        ))
    return out


def observations(raw_rows):
    out = []
    for r, o in typed_rows(raw_rows, "Observation"):
        pid = ref(o.get("subject"))
        if not pid:
            continue
        loinc = pick(get(o, "code", "coding"), "loinc", fallback=True)
        rng = get(o, "referenceRange", 0) or {}
        low_obj, high_obj = rng.get("low"), rng.get("high")
        low = number(get(low_obj, "value")) if low_obj else None
        high = number(get(high_obj, "value")) if high_obj else None
        if (low_obj and low is None) or (high_obj and high is None):
            low = high = None
        out.append(dict(
            observation_id=o.get("id"), patient_id=pid, category=get(o, "category", 0, "coding", 0, "code"),
            loinc_code=get(loinc, "code"), effective_datetime=instant(o.get("effectiveDateTime")),
            value_quantity=number(get(o, "valueQuantity", "value")),
            reference_range_low=low, reference_range_high=high,
        ))
    return out


def patients(raw_rows):
    best = {}
    for r, p in typed_rows(raw_rows, "Patient"):
        key = (instant(r["ingestion_timestamp"]), r["source_file"], r["raw_json"])
        pid = p.get("id")
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, r, p)
    out = []
    for pid, (_, r, p) in best.items():
        name = next((n for n in p.get("name") or [] if n.get("use") == "official"), {})
        address = (p.get("address") or [{}])[0]
        mrn = next((i.get("value") for i in p.get("identifier") or []
                    if "MR" in json.dumps(i.get("type")) and i.get("type") is not None), None)
        race = next((e for e in p.get("extension") or [] if "race" in (e.get("url") or "")), None)
        deceased = p.get("deceasedBoolean")
        out.append(dict(
            patient_id=pid, birth_date=p.get("birthDate"), gender=p.get("gender"),
            family_name=name.get("family") or "", given_name=" ".join(name.get("given") or []),
            race=(race or {}).get("valueString"), city=address.get("city"), country=address.get("country"),
            mrn=mrn, deceased=deceased if deceased is not None else p.get("deceasedDateTime") is not None,
        ))
    return out


def readmission_gaps(encounter_rows, days=30):
    stays = defaultdict(list)
    for e in encounter_rows:
        if e["class_code"] == "IMP":
            stays[e["patient_id"]].append(e)
    out = []
    for pid, rows in stays.items():
        rows.sort(key=lambda e: (e["start_datetime"] is not None, e["start_datetime"] or dt.datetime.min,
                                 e["encounter_id"] or "", e["batch_id"] or ""))
        for cur, nxt in zip(rows, rows[1:] + [None]):
            nxt_start = nxt["start_datetime"] if nxt else None
            gap = None
            if nxt_start is not None and cur["end_datetime"] is not None:
                gap = (nxt_start.date() - cur["end_datetime"].date()).days
            out.append(dict(patient_id=pid, encounter_id=cur["encounter_id"], next_admit=nxt_start,
                            days_to_readmit=gap, readmit_30d=gap is not None and gap <= days))
    return out


def age(birth, as_of):
    try:
        born = dt.date.fromisoformat(birth) if isinstance(birth, str) and len(birth) == 10 else None
    except ValueError:
        born = None
    if born is None:
        return None
    years = as_of.year - born.year - ((as_of.month, as_of.day) < (born.month, born.day))
    return years

"""Every raw and patient-level check on a made-up table that passes and one that fails."""

import datetime as dt

from clinlake.operators import analytics

RAW = "resource_type string, resource_id string, batch_id string, raw_json string"
SUMMARY = "patient_id string, readmitted_30d boolean"
FEATURES = ("patient_id string, age int, active_condition_count int, total_encounters int, inpatient_count int, "
            "emergency_count int, total_medication_count int, total_procedure_count int")
SCORES = "readmission_risk_score double"


def test_a_stay_with_a_wrong_end_year_overlaps_what_starts_within_it(spark):
    day = dt.datetime(2020, 1, 1)
    stays = [("p", "long", "IMP", day, dt.datetime(9020, 1, 1)), ("p", "a", "IMP", day, day + dt.timedelta(hours=6)),
             ("p", "b", "IMP", day + dt.timedelta(days=900), day + dt.timedelta(days=901)),
             ("p", "back", "IMP", day + dt.timedelta(days=5), day - dt.timedelta(days=5)),
             ("q", "c", "IMP", day, day + dt.timedelta(days=1))]
    got = analytics.overlapping_stays(spark.createDataFrame(
        stays, "patient_id string, encounter_id string, class_code string, start_datetime timestamp, end_datetime timestamp"))
    assert sorted(map(tuple, got.collect())) == [("p", "a", "long", 6.0), ("p", "b", "long", 24.0)]

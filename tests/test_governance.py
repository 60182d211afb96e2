"""Masking, pseudonymised keys and audit rows.

Names, users and queries below are made up for the tests.
"""

import datetime as dt

from clinlake.operators import audit, privacy

EMPTY_SHA = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_policy_hashes_and_suppresses(spark):
    policy = spark.createDataFrame(
        [("patient", "family_name", "hash"), ("patient", "city", "suppress"), ("patient", "nickname", "hash"),
         ("patient", "family_name", "hash")], "table_name string, column_name string, method string")
    rules = privacy.policy_from_rows(policy)
    df = spark.createDataFrame([("p1", None, "X"), ("p2", "", "Y"), ("p3", "Doe", "Z")],
                               "patient_id string, family_name string, city string")
    masked = privacy.apply_policy(df, rules["patient"])
    assert masked.columns == ["patient_id", "family_name"]
    got = {r["patient_id"]: r["family_name"] for r in masked.collect()}
    assert got["p1"] is None and got["p2"] == EMPTY_SHA and len(got["p3"]) == 64
    assert masked.schema["family_name"].metadata["tags"] == ["pii", "fadp_sensitive"]


def test_audit_rows_and_recent_window(spark):
    at = dt.datetime(2025, 1, 2)
    rows = [
        (1, at, "ana", " read", None, "bronze", "patient", 5, "select 1", None, None),
        (1, at, "ana", " read", None, "bronze", "patient", 5, "select 1", None, None),
        (2, at - dt.timedelta(seconds=1), "bo", "Write", "cat", "silver", "x", None, "", "s1", "é"),
        (3, at, "bo", "read", "cat", "Silver", "x", 1, None, "s1", None),
    ]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, user_name string, "
                                           "access_type string, catalog_name string, schema_name string, "
                                           "table_name string, row_count long, query_text string, "
                                           "session_id string, notes string")
    events = {r["request_id"]: r for r in audit.audit_events(requests).collect()}
    assert len(events) == 3
    assert (events[1]["action"], events[1]["catalog"], events[1]["session_id"], events[1]["row_count"]) == (
        " READ", "clinical_lakehouse", "local", "5")
    assert len(events[1]["query_hash"]) == 16 and events[2]["query_hash"] is None
    recent = audit.recent_sensitive_access(audit.audit_events(requests), dt.date(2025, 2, 1)).collect()
    assert [r["rank"] for r in recent] == [1] and recent[0]["user"] == "ana"


def test_registered_patient_table_has_comments(spark, sf01):
    from clinlake.plans import refresh

    listing = refresh.register_lakehouse_tables(spark, sf01).collect()
    rows = {(r["layer"], r["table_name"]): r["row_count"] for r in listing}
    assert rows.keys() >= {("silver", "patient"), ("gold", "patient_summary")}
    landed = spark.read.parquet(f"{sf01}/raw_resources.parquet").count()
    assert rows["bronze", "raw_resources"] == landed == spark.table("bronze.raw_resources").count()
    comments = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE `silver`.`patient`").collect()}
    assert comments["mrn"] == "Personal: number under which the hospital files the patient"

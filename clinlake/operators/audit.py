"""Audit log of data access: event rows and the reports read from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CATALOG = "clinical_lakehouse"
DEFAULT_SESSION = "local"
QUERY_HASH_CHARS = 16
SENSITIVE_LAYERS = ("bronze", "silver")
PATIENT_TABLES = ("patient", "patient_features", "patient_summary")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType(), nullable=False),
        T.StructField("user", T.StringType(), nullable=False),
        T.StructField("action", T.StringType(), nullable=False),
        T.StructField("catalog", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("row_count", T.StringType()),
        T.StructField("query_hash", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)


def audit_events(requests: DataFrame) -> DataFrame:
    """One audit row per access request; redelivered copies of a request collapse.

    The action is upper-cased (spaces kept), the row count is stored as text,
    and a non-empty query is fingerprinted by the first 16 hex characters of
    its SHA-256.
    """
    q = F.col("query_text")
    return requests.dropDuplicates(["request_id"]).select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("requested_at").cast("timestamp").alias("event_timestamp"),
        F.col("user_name").alias("user"),
        F.upper("access_type").alias("action"),
        F.coalesce("catalog_name", F.lit(DEFAULT_CATALOG)).alias("catalog"),
        F.col("schema_name").alias("schema"),
        F.col("table_name").alias("table"),
        F.col("row_count").cast("string").alias("row_count"),
        F.when(q.isNotNull() & (q != ""), F.substring(F.sha2(q, 256), 1, QUERY_HASH_CHARS)).alias("query_hash"),
        F.coalesce("session_id", F.lit(DEFAULT_SESSION)).alias("session_id"),
        F.col("notes"),
    )


def recent_sensitive_access(audit: DataFrame, as_of: dt.date, days: int = 30, n: int = 50) -> DataFrame:
    """Raw and typed-layer events since midnight ``days`` before ``as_of``, newest first."""
    cutoff = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(), dt.timezone.utc)
    order = [F.desc("event_timestamp"), F.desc("request_id")]
    top = (
        audit.where(F.col("schema").isin(*SENSITIVE_LAYERS) & (F.col("event_timestamp") >= F.lit(cutoff)))
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "event_timestamp", "user", "action", "schema", "table", "row_count", "notes",
    )


def access_summary(audit: DataFrame, tables: tuple[str, ...] = PATIENT_TABLES) -> DataFrame:
    return (
        audit.where(F.col("table").isin(*tables))
        .groupBy("user", "action")
        .agg(F.count(F.lit(1)).alias("access_count"), F.max("event_timestamp").alias("last_access"))
    )


def access_by_user_daily(audit: DataFrame) -> DataFrame:
    return (
        audit.groupBy(F.to_date("event_timestamp").alias("day"), "user", "schema")
        .agg(
            F.count(F.lit(1)).alias("access_count"),
            F.sum(F.col("row_count").try_cast("bigint")).alias("rows_touched"),
        )
    )

"""Operators over the raw (bronze) resource table: profiles, dedupe, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.fhir import json_object_ok, single_object, with_wrapped
from clinlake.operators.silver import latest_version_key

RAW_COLUMNS = ["raw_json", "resource_id", "ingestion_timestamp", "source_file", "batch_id", "resource_type"]

# Resource types whose rows must name a patient (``subject``) to be usable.
FACT_TYPES = ("Condition", "Encounter", "MedicationRequest", "Observation", "Procedure")


def _missing_id() -> Column:
    return F.col("resource_id").isNull() | (F.col("resource_id") == "")


def bronze_profile(raw: DataFrame) -> DataFrame:
    """Rows, rows without id and distinct batches per resource type."""
    return raw.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(_missing_id(), F.lit(1))).alias("missing_id_count"),
        F.count_distinct("batch_id").alias("batch_count"),
    )


def dedupe_latest(raw: DataFrame) -> DataFrame:
    """Most recently loaded copy of every (type, id); rows without id are dropped.

    Latest is the greatest load instant, then file name, then document text.
    The choice is an aggregation (``max_by``), so a resource re-sent in many
    batches is reduced map-side before the shuffle.
    """
    others = [c for c in RAW_COLUMNS if c not in ("resource_type", "resource_id")]
    return (
        raw.where(F.col("resource_id") != "")
        .groupBy("resource_type", "resource_id")
        .agg(F.max_by(F.struct(*others), latest_version_key()).alias("_v"))
        .select(*[F.col(c) if c in ("resource_type", "resource_id") else F.col(f"_v.{c}") for c in RAW_COLUMNS])
    )


def quarantine_reason(wrapped: Column) -> Column:
    """Why a raw row cannot be flattened, or NULL for a usable row.

    ``wrapped`` is the document parsed once as a one-element JSON array
    (``wrapped_document``); its type and subject are read from that parse.
    """
    rtype = F.try_variant_get(wrapped, "$[0].resourceType", "string")
    subject = F.try_variant_get(wrapped, "$[0].subject.reference", "string")
    return (
        F.when(~single_object("raw_json", wrapped), F.lit("invalid_json"))
        .when(F.col("resource_id") == "", F.lit("missing_id"))
        .when(~F.coalesce(rtype == F.col("resource_type"), F.lit(False)), F.lit("type_mismatch"))
        .when(F.col("resource_type").isin(*FACT_TYPES) & (F.coalesce(subject, F.lit("")) == ""),
              F.lit("missing_subject"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with a reason)."""
    tagged = with_wrapped(raw, "raw_json").withColumn("reason", quarantine_reason(F.col("_w"))).drop("_w")
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "resource_type", "resource_id", "batch_id", "source_file", "reason"
    )
    return good, bad


def invalid_json_rows(raw: DataFrame) -> DataFrame:
    """Every raw row whose document is not exactly one JSON object."""
    return raw.where(~json_object_ok("raw_json")).select("resource_type", "resource_id", "batch_id", "source_file")


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """(type, batch, id) loaded more than once within one batch."""
    return (
        raw.groupBy("resource_type", "batch_id", "resource_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )

"""The whole chain in one entry point: landed files -> raw -> typed -> patient and population tables.

Layers communicate only through stored tables, so a run stopped at any
layer is resumed with ``start_layer``: raw appends are restartable, and typed and patient tables are overwritten whole.
The raw layer is the landing raw table plus the rows this pipeline appended;
the landing table is read in place, never copied.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import gold, quality, silver
from clinlake.operators.catalog import LAYERS, PATIENT_COLUMN_COMMENTS, comment_columns, register_tables
from clinlake.plans.layers import AS_OF
from clinlake.session import checkpoint_dir, ensure_utc
from clinlake.sources import bundles
from clinlake.sources.loads import LoadedTable
from clinlake.sources.tables import RAW_SCHEMA, overwrite_table, read_bundle_files, read_raw, read_table, \
    source_path, table_path

log = logging.getLogger(__name__)

ORDER = ("raw", "silver", "gold")
SILVER_TABLES = ("patient", "condition", "encounter", "medication", "observation", "procedure")
GOLD_TABLES = ("patient_summary", "patient_features", "condition_prevalence", "encounter_volume_monthly",
               "readmission_by_condition")
# Checks whose failure means patients cannot be keyed; the run stops before gold.
PATIENT_GATE = {("exists", "Patient"), ("ids_present", "Patient")}


class PipelineStopped(RuntimeError):
    """A gating check failed; the layers before the gate are stored, the rest are not."""


def raw_layer(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    appended = LoadedTable(spark, table_path(warehouse, "bronze", "raw_appended")).read()
    landed = read_raw(spark, source)
    return landed if appended is None else landed.unionByName(appended.select(*RAW_SCHEMA.fieldNames()))


def _log_checks(name: str, checks: DataFrame) -> list:
    rows = checks.collect()
    bad = [r.asDict() for r in rows if r["status"] in ("FAIL", "WARN")]
    log.info("%s checks: %d rows, %d not passing: %s", name, len(rows), len(bad), bad)
    return rows


def refresh(spark: SparkSession, source: str, warehouse: str, start_layer: str = "raw",
            batch_time: dt.datetime = bundles.DEFAULT_BATCH_TIME, as_of: dt.date = AS_OF) -> DataFrame:
    """Run the chain from ``start_layer`` on; returns (table_name, row_count) per stored table."""
    ensure_utc(spark)
    start = ORDER.index(start_layer)
    if start <= 0:
        bundles.append_to_raw(spark, read_bundle_files(spark, source), table_path(warehouse, "bronze", "raw_appended"), batch_time)
    raw = raw_layer(spark, source, warehouse)
    _log_checks("raw columns", quality.required_columns(raw, "raw", quality.RAW_REQUIRED_COLUMNS))
    bronze_rows = _log_checks("raw", quality.bronze_checks(raw))
    if start <= 1:
        typed = {name: (silver.flatten_medications(raw, as_of) if name == "medication" else
                        silver.FLATTENERS[name](raw)) for name in SILVER_TABLES}
        for name, df in typed.items():
            overwrite_table(df.withColumn("silver_timestamp", F.current_timestamp()), warehouse, "silver", name)
    typed = {name: read_table(spark, warehouse, "silver", name).drop("silver_timestamp") for name in SILVER_TABLES}
    _log_checks("typed", quality.silver_checks(typed, as_of))
    gate = [r.asDict() for r in bronze_rows if (r["check_name"], r["resource_type"]) in PATIENT_GATE
            and r["status"] == "FAIL"]
    if gate:
        raise PipelineStopped(f"patient gate failed, gold not built: {gate}")
    summary = gold.patient_summary(typed["patient"], typed["condition"], typed["encounter"], as_of)
    overwrite_table(summary.withColumn("gold_timestamp", F.current_timestamp()), warehouse, "gold",
                    "patient_summary")
    summary = read_table(spark, warehouse, "gold", "patient_summary").drop("gold_timestamp")
    outputs = {
        "patient_features": gold.patient_features(summary, typed["medication"], typed["observation"],
                                                  typed["procedure"]),
        "condition_prevalence": gold.condition_prevalence(typed["condition"], summary),
        "encounter_volume_monthly": gold.encounter_volume_monthly(typed["encounter"]),
        "readmission_by_condition": gold.readmission_by_condition(typed["condition"], summary),
    }
    for name, df in outputs.items():
        overwrite_table(df.withColumn("gold_timestamp", F.current_timestamp()), warehouse, "gold", name)
    features = read_table(spark, warehouse, "gold", "patient_features")
    _log_checks("patient", quality.gold_checks(summary, features, None).where("check_name <> 'score_range'"))
    counts = [raw.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw").alias("table_name"), "row_count")]
    for layer, names in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        for name in names:
            counts.append(read_table(spark, warehouse, layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def fresh_warehouse(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def end_to_end_refresh(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return refresh(spark, source, warehouse or fresh_warehouse(spark, "lakehouse"))


def register_lakehouse_tables(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Build the layers (if needed), register them by name in three schemas, and list them with row counts."""
    warehouse = warehouse or fresh_warehouse(spark, "lakehouse")
    refresh(spark, source, warehouse)
    locations = {
        "bronze": {"raw_resources": source_path(source, "raw_resources"),
                   "raw_appended": table_path(warehouse, "bronze", "raw_appended/rows")},
        "silver": {name: table_path(warehouse, "silver", name) for name in SILVER_TABLES},
        "gold": {name: table_path(warehouse, "gold", name) for name in GOLD_TABLES},
    }
    registered = register_tables(spark, locations, replace=True, schema_root=f"{warehouse}/schemas")
    comment_columns(spark, "`silver`.`patient`", PATIENT_COLUMN_COMMENTS)
    counts = [spark.table(f"`{layer}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer in LAYERS for name in locations[layer]]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return registered.join(out, ["layer", "table_name"])

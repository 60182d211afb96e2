"""Structured Streaming versions of the load, typed and reporting jobs.

Every stream keeps its progress in a checkpoint under the shared checkpoint
folder, so a restarted query resumes where it stopped and processes each
input file once.  Sinks are idempotent per micro-batch: batch ``n`` always
writes ``<table>/_batch=n`` in overwrite mode, so a batch replayed after a
failure replaces its own output instead of adding to it.  Aggregated streams
run in update mode and their tables are read "latest batch per key", which
is how late rows for old keys correct earlier results.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from clinlake.operators import gold, silver
from clinlake.session import checkpoint_dir, ensure_utc
from clinlake.sources import bundles
from clinlake.sources.tables import BUNDLE_FILE_SCHEMA, RAW_SCHEMA

BATCH_COLUMN = "_batch"
LATENESS = "3 days"


# ------------------------------------------------------------------ plumbing


def stream_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream's checkpoint and output under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of landing table ``name`` as a stream.

    The name is given as a pattern, which may match a single file as well as a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base.rstrip('/')}/{{{name}.parquet}}")


def stored_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """What a stream has written under ``path``; None if it wrote no batch, any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def versioned_writer(path: str, partition_by: list[str] | None = None):
    """foreachBatch sink writing batch ``n`` to ``<path>/_batch=n`` (overwrite: replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    stored = stored_batches(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Rows of an update-mode table as of its latest batch per key."""
    stored = stored_batches(spark, path)
    if stored is None:
        return spark.createDataFrame([], schema)
    values = [c for c in stored.columns if c not in keys and c != BATCH_COLUMN]
    return stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")).select(
        *keys, "_v.*")


# ------------------------------------------------------------------ bronze


def ingest_stream(raw_path: str):
    """foreachBatch sink: load the micro-batch's files, stamped with the batch's own load time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        rows = bundles.ingest_rows(batch, now)
        rows.write.mode("overwrite").partitionBy("resource_type").parquet(f"{raw_path}/{BATCH_COLUMN}={batch_id}")

    return write


def stream_bronze_ingest(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Landed files streamed into the raw table, each file exactly once; returns the loaded rows.

    Pass the same ``folder`` again to resume a stopped stream: files already
    recorded in its checkpoint are not loaded again.
    """
    ensure_utc(spark)
    folder = folder or stream_folder(spark, "bronze_ingest")
    files = table_stream(spark, source, "bundle_files", BUNDLE_FILE_SCHEMA)
    run_until_caught_up(files, ingest_stream(f"{folder}/raw"), f"{folder}/checkpoint")
    return read_appended(spark, f"{folder}/raw", RAW_SCHEMA).select(
        "raw_json", "resource_id", "source_file", "resource_type")


def raw_stream(spark: SparkSession, source: str) -> DataFrame:
    ensure_utc(spark)
    return table_stream(spark, source, "raw_resources", RAW_SCHEMA)


# ------------------------------------------------------------------ silver


def stream_silver_observations(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Observations flattened continuously into the typed table (append, exactly once per raw row)."""
    folder = folder or stream_folder(spark, "silver_observations")
    flat = silver.flatten_observations(raw_stream(spark, source))
    run_until_caught_up(flat, versioned_writer(f"{folder}/observation"), f"{folder}/checkpoint")
    schema = T.StructType([f for f in flat.schema.fields])
    return read_appended(spark, f"{folder}/observation", schema).select(
        "observation_id", "patient_id", "loinc_code", "effective_datetime", "value_quantity")


# ------------------------------------------------------------------ aggregates


def stream_encounter_volume(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Monthly encounter counts per class, updated as encounters (including late ones) arrive."""
    folder = folder or stream_folder(spark, "encounter_volume")
    counts = gold.encounter_volume_monthly(silver.flatten_encounters(raw_stream(spark, source)))
    run_until_caught_up(counts, versioned_writer(f"{folder}/volume"), f"{folder}/checkpoint", mode="update")
    return read_latest(spark, f"{folder}/volume", ["year_month", "class_code"], counts.schema)


def stream_latest_labs(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Latest value per patient and feature lab code, upserted as observations arrive.

    The streaming aggregation keeps one running ``max_by`` per key, so a late,
    older result never replaces a newer one.
    """
    folder = folder or stream_folder(spark, "latest_labs")
    labs = gold.latest_labs(silver.flatten_observations(raw_stream(spark, source))).select(
        "patient_id", "loinc_code", "value", "effective_datetime")
    run_until_caught_up(labs, versioned_writer(f"{folder}/latest_labs"), f"{folder}/checkpoint", mode="update")
    return read_latest(spark, f"{folder}/latest_labs", ["patient_id", "loinc_code"], labs.schema)


def stream_access_counts(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Hourly access counts per user and layer; redelivered requests count once.

    Requests may arrive up to three days late: the watermark keeps windows and
    the request-id dedupe state open that long, then drops them.
    """
    ensure_utc(spark)
    folder = folder or stream_folder(spark, "access_counts")
    schema = spark.read.parquet(f"{source.rstrip('/')}/access_requests.parquet").schema
    requests = table_stream(spark, source, "access_requests", schema)
    counted = (
        requests.withWatermark("requested_at", LATENESS)
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy(F.window("requested_at", "1 hour").alias("w"), "user_name", "schema_name")
        .agg(F.count(F.lit(1)).alias("access_count"))
        .select(F.col("w.start").alias("hour"), "user_name", "schema_name", "access_count")
    )
    run_until_caught_up(counted, versioned_writer(f"{folder}/access_counts"), f"{folder}/checkpoint", mode="update")
    return read_latest(spark, f"{folder}/access_counts", ["hour", "user_name", "schema_name"], counted.schema)


# ------------------------------------------------------------------ stateful alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("encounter_id", T.StringType()),
    T.StructField("next_admit", T.TimestampType()),
    T.StructField("days_to_readmit", T.IntegerType()),
    T.StructField("version", T.LongType()),
])
STAY_STATE = T.StructType([T.StructField("stays", T.StringType()), T.StructField("version", T.LongType())])


def _alerts_for(patient_id: str, stays: list[dict], version: int, days: int) -> pd.DataFrame:
    """Recompute one patient's 30-day readmission alerts from all stays seen so far."""
    ordered = sorted(stays, key=lambda s: (s["start"] is not None, s["start"] or 0, s["encounter_id"] or "",
                                           s["batch_id"] or ""))
    rows = []
    for cur, nxt in zip(ordered, ordered[1:]):
        if cur["end"] is None or nxt["start"] is None:
            continue
        gap = (pd.Timestamp(nxt["start"], unit="us").normalize() - pd.Timestamp(cur["end"], unit="us").normalize()).days
        if gap <= days:
            rows.append((patient_id, cur["encounter_id"], pd.Timestamp(nxt["start"], unit="us"), gap, version))
    seen, out = set(), []
    for r in rows:
        if r[:3] not in seen:
            seen.add(r[:3])
            out.append(r)
    if not out:
        out = [(patient_id, None, None, None, version)]
    frame = pd.DataFrame(out, columns=["patient_id", "encounter_id", "next_admit", "days_to_readmit", "version"])
    return frame.astype({"days_to_readmit": "Int32", "version": "int64"})


def readmission_alert_state(days: int = gold.READMIT_DAYS):
    """applyInPandasWithState function: keep a patient's stays, emit the patient's current alert set."""

    def update(key, batches, state):
        (patient_id,) = key
        stays = json.loads(state.get[0]) if state.exists else []
        version = (state.get[1] + 1) if state.exists else 1
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                stays.append({
                    "encounter_id": r.encounter_id,
                    "start": None if pd.isna(r.start_datetime) else int(pd.Timestamp(r.start_datetime).value // 1000),
                    "end": None if pd.isna(r.end_datetime) else int(pd.Timestamp(r.end_datetime).value // 1000),
                    "batch_id": r.batch_id,
                })
        state.update((json.dumps(stays), version))
        yield _alerts_for(patient_id, stays, version, days)

    return update


def stream_readmission_alerts(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """30-day readmission alerts that stay correct when stays arrive late or out of order.

    State per patient holds that patient's inpatient stays; each batch that
    touches a patient re-emits the patient's whole alert set under a new
    version, and readers keep the newest version per patient.
    """
    folder = folder or stream_folder(spark, "readmission_alerts")
    stays = silver.flatten_encounters(raw_stream(spark, source)).where(F.col("class_code") == "IMP").select(
        "patient_id", "encounter_id", "start_datetime", "end_datetime", "batch_id")
    alerts = stays.groupBy("patient_id").applyInPandasWithState(
        readmission_alert_state(), ALERT_SCHEMA, STAY_STATE, "append", GroupStateTimeout.NoTimeout)
    run_until_caught_up(alerts, versioned_writer(f"{folder}/alerts"), f"{folder}/checkpoint")
    stored = read_appended(spark, f"{folder}/alerts", ALERT_SCHEMA)
    newest = stored.groupBy("patient_id").agg(F.max("version").alias("version"))
    return stored.join(newest, ["patient_id", "version"]).where(F.col("encounter_id").isNotNull()).select(
        "patient_id", "encounter_id", "next_admit", "days_to_readmit")

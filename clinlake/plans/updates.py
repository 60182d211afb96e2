"""Keep the stored patient tables up to date load by load, recomputing only patients that a load touches."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import gold, silver
from clinlake.plans.ingest import BATCH_TIME, landed_files
from clinlake.plans.layers import AS_OF, raw_table
from clinlake.plans.refresh import fresh_warehouse
from clinlake.session import checkpointed
from clinlake.sources import bundles
from clinlake.sources.loads import LoadedTable

TYPED = tuple(silver.FLATTENERS)
FIRST_LOAD = "initial"


class PatientTables:
    """Typed tables that keep every loaded row, and the patient summary and features, under one folder."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date = AS_OF):
        self.as_of = as_of
        self.typed = {name: LoadedTable(spark, f"{folder}/silver/{name}") for name in TYPED}
        self.summary = LoadedTable(spark, f"{folder}/gold/patient_summary", "patient_id")
        self.features = LoadedTable(spark, f"{folder}/gold/patient_features", "patient_id")

    def _flatten(self, name: str, raw: DataFrame) -> DataFrame:
        if name == "medication":
            return silver.flatten_medications(raw, self.as_of)
        # All versions of a patient are kept; which one is the latest can change with a load.
        return silver.patient_rows(raw) if name == "patient" else silver.FLATTENERS[name](raw)

    def apply(self, raw: DataFrame, name: str) -> int:
        """Add the raw rows of load ``name`` and bring the patient tables up to date; returns the summary's load number.

        Applying a load again changes nothing, and one that stopped halfway goes on where it stopped.
        """
        numbers = {table: stored.add(name, self._flatten(table, raw)) for table, stored in self.typed.items()}
        tables = {table: stored.read() for table, stored in self.typed.items()}
        if any(number > 1 for number in numbers.values()):
            ids = [self.typed[table].load(number).select("patient_id") for table, number in numbers.items()]
            touched = checkpointed(reduce(DataFrame.unionByName, ids).distinct())
            tables = {table: rows.join(touched, "patient_id", "left_semi") for table, rows in tables.items()}
        patients = silver.keep_latest(tables["patient"], ["patient_id"])
        number = self.summary.add(name, gold.patient_summary(patients, tables["condition"], tables["encounter"], self.as_of))
        self.features.add(name, gold.patient_features(
            self.summary.load(number), tables["medication"], tables["observation"], tables["procedure"]))
        return number

    def changes(self, number: int) -> DataFrame:
        """The patients that load ``number`` inserted or changed, and the names of the columns that differ."""
        after, before = self.summary.load(number), self.summary.read(before=number)
        others = sorted(c for c in after.columns if c != "patient_id")
        was = before.select("patient_id", F.struct(*others).alias("was"))
        both = after.join(was, "patient_id", "left")
        differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("was")[c]), F.lit(c)) for c in others]))
        inserted = F.col("was").isNull()
        changed = F.when(inserted, F.array().cast("array<string>")).otherwise(differs)
        return both.select(
            "patient_id", F.when(inserted, "inserted").otherwise("updated").alias("change"), changed.alias("changed_columns"),
            "total_encounters", "readmitted_30d").where((F.col("change") == "inserted") | (F.size("changed_columns") > 0))


def refresh_changed_patients(spark: SparkSession, source: str, folder: str | None = None,
                             batch_time: dt.datetime = BATCH_TIME) -> DataFrame:
    """Add the landed bundle files to the stored patient tables and list the patients that this changed.

    ``folder`` holds the tables; a new one starts with the landing raw table.
    """
    tables = PatientTables(spark, folder or fresh_warehouse(spark, "patients"))
    if tables.features.number(FIRST_LOAD) is None:
        tables.apply(raw_table(spark, source), FIRST_LOAD)
    _, batch_id = bundles.batch_stamp(batch_time)
    return tables.changes(tables.apply(bundles.ingest_rows(landed_files(spark, source), batch_time), batch_id))

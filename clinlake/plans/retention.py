"""Delete patients whose records are older than the retention period from every stored table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import gold, retention
from clinlake.operators.audit import AUDIT_SCHEMA, DEFAULT_CATALOG
from clinlake.operators.silver_other import OTHER_RESOURCES, flatten_other
from clinlake.plans.layers import AS_OF, raw_table
from clinlake.plans.refresh import fresh_warehouse
from clinlake.plans.updates import FIRST_LOAD, PatientTables
from clinlake.sources.loads import LoadedTable
from clinlake.sources.tables import overwrite_table


class RetainedTables(PatientTables):
    """The patient tables together with the raw rows they come from, from which patients can be deleted."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date = AS_OF):
        super().__init__(spark, folder, as_of)
        self.spark, self.folder = spark, folder
        self.raw = LoadedTable(spark, f"{folder}/bronze/raw")
        self.other = {name: LoadedTable(spark, f"{folder}/silver/{name}") for name in OTHER_RESOURCES}
        self.expired = LoadedTable(spark, f"{folder}/governance/expired_patients")
        self.audit = LoadedTable(spark, f"{folder}/governance/audit_log")

    def apply(self, raw: DataFrame, name: str) -> int:
        # Owners and dates are stored with the rows, so that documents are parsed for them only once.
        stored = self.raw.load(self.raw.add(name, retention.owned_rows(raw)))
        for kind, table in self.other.items():
            table.add(name, flatten_other(stored, kind))
        return super().apply(stored, name)

    def delete(self, patients: DataFrame, name: str) -> None:
        """Delete ``patients`` from all tables, after logging how many rows each one loses.

        The raw rows go last, so a run that stopped finds the same work again; tables that it has replaced are left alone.
        """
        gone = patients.select(F.col("patient_id").alias("_gone"))
        stored = {("silver", table): rows for table, rows in {**self.typed, **self.other}.items()}
        stored |= {("gold", "patient_summary"): self.summary, ("gold", "patient_features"): self.features, ("bronze", "raw"): self.raw}

        def split(table: LoadedTable, how: str) -> DataFrame:
            rows = table.read()
            if table is self.raw:
                return retention.owned_rows(rows).join(gone, F.col("owner") == F.col("_gone"), how).select(*rows.columns)
            return rows.join(gone, retention.plain_id(F.col("patient_id")) == F.col("_gone"), how)

        if self.audit.number(name) is None:
            removed = [split(table, "left_semi").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("schema"), F.lit(table_name).alias("table"), "row_count") for (layer, table_name), table in stored.items()]
            event = {"event_timestamp": F.current_timestamp(), "user": F.current_user(), "action": F.lit("DELETE"),
                     "catalog": F.lit(DEFAULT_CATALOG), "notes": F.lit(name)} | {c: F.col(c) for c in ("schema", "table", "row_count")}
            self.audit.add(name, reduce(DataFrame.unionByName, removed).select(
                *[event.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA]))
        for table in stored.values():
            if table is self.raw:
                self.store_reports()
            if table.number(name) is None:
                table.add(name, split(table, "left_anti"), whole=True)

    def store_reports(self) -> None:
        """Build the population reports from the patients that are stored now."""
        conditions, summary = self.typed["condition"].read(), self.summary.read()
        reports = {
            "population_health": gold.population_health(self.features.read()),
            "condition_prevalence": gold.condition_prevalence(conditions, summary),
            "encounter_volume_monthly": gold.encounter_volume_monthly(self.typed["encounter"].read()),
            "readmission_by_condition": gold.readmission_by_condition(conditions, summary),
        }
        for name, report in reports.items():
            overwrite_table(report, self.folder, "gold", name)


def apply_retention(spark: SparkSession, source: str, folder: str | None = None, as_of: dt.date = AS_OF,
                    years: int = retention.RETENTION_YEARS) -> DataFrame:
    """Delete the patients whose last record is over ``years`` old from the tables in ``folder``, and list them.

    A new folder starts with the landing raw table, which itself is left as it is.  A run that stopped anywhere is finished by the
    next one.  Tables are replaced, not changed: files of replaced loads are not read any more, and are for the storage's own rules
    to remove.
    """
    tables = RetainedTables(spark, folder or fresh_warehouse(spark, "retained"), as_of)
    if tables.features.number(FIRST_LOAD) is None:
        tables.apply(raw_table(spark, source), FIRST_LOAD)
    name = f"no record in {years} years before {as_of}, after load {tables.raw.latest()}"
    expired = tables.expired.load(tables.expired.add(name, retention.expired_patients(tables.raw.read(), as_of, years)))
    if expired.isEmpty():
        tables.store_reports()
    else:
        tables.delete(expired, name)
    return expired

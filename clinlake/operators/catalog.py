"""Table registration in the session catalog and column annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.privacy import PERSONAL_TAGS

# Column comments of the typed patient table.
PATIENT_COLUMN_COMMENTS = {
    "patient_id": "Key of the table: the id of the newest loaded Patient resource",
    "birth_date": "Date of birth as written in the resource; some hold a year only",
    "gender": "Administrative gender as written, in any case; may be missing",
    "family_name": "Personal: surname of the official name; empty without one",
    "given_name": "Personal: all given names of the official name, joined by spaces; empty without one",
    "city": "Personal: town of the first address",
    "postal_code": "Personal: postal code of the first address",
    "mrn": "Personal: number under which the hospital files the patient",
}

LAYERS = ("bronze", "silver", "gold")


def annotate(df: DataFrame, comments: dict[str, str], personal: list[str],
             tags: tuple[str, ...] = PERSONAL_TAGS) -> DataFrame:
    """Attach comments and personal-data tags as column metadata."""
    cols = []
    for name in df.columns:
        meta: dict = {}
        if name in comments:
            meta["comment"] = comments[name]
        if name in personal:
            meta["tags"] = list(tags)
        cols.append(F.col(name).alias(name, metadata=meta) if meta else F.col(name))
    return df.select(*cols)


def register_tables(spark: SparkSession, locations: dict[str, dict[str, str]], fmt: str = "parquet",
                    replace: bool = False, schema_root: str | None = None) -> DataFrame:
    """Create one schema per layer and an external table per stored location.

    ``locations`` maps layer -> table -> path.  Registration is idempotent:
    an existing table keeps its definition unless ``replace`` re-points it
    (dropping an external table's entry never touches its files).  Returns
    the (layer, table, location) rows registered.
    """
    rows = []
    for layer, tables in locations.items():
        where = f" LOCATION '{schema_root.rstrip('/')}/{layer}'" if schema_root else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`{where}")
        for table, path in tables.items():
            if replace:
                spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{table}`")
            spark.sql(f"CREATE TABLE IF NOT EXISTS `{layer}`.`{table}` USING {fmt} LOCATION '{path}'")
            if any(column.isPartition for column in spark.catalog.listColumns(f"`{layer}`.`{table}`")):
                spark.catalog.recoverPartitions(f"`{layer}`.`{table}`")
            rows.append((layer, table, path))
    return spark.createDataFrame(rows, "layer string, table_name string, location string")


def comment_columns(spark: SparkSession, table: str, comments: dict[str, str]) -> None:
    """Store column comments on a registered table."""
    for col, text in comments.items():
        escaped = text.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{col}` COMMENT '{escaped}'")

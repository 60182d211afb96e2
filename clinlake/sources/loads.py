"""Stored tables that change by whole loads, each of which counts entirely or not at all.

A load's rows are written into a folder of their own, then its name is added to the table's list of loads.  Readers open
only listed loads.  So a job that stops anywhere leaves the table as it was, and its next run writes the same load
again; nothing that was stored before is ever moved or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.sources.tables import append_table, ensure_table

LIST_SCHEMA = "load int, name string, whole boolean"


class LoadedTable:
    """The table at ``path``.  With ``key`` a row replaces those of earlier loads that have the same key."""

    def __init__(self, spark: SparkSession, path: str, key: str | None = None):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _listed(self) -> list:
        """One small row for each load."""
        listed = ensure_table(self.spark, f"{self.path}/loads", self.spark.createDataFrame([], LIST_SCHEMA).schema)
        return listed.distinct().orderBy("load").collect()

    def number(self, name: str) -> int | None:
        """The number of the load with this name, None if there is none."""
        return next((row.load for row in self._listed() if row.name == name), None)

    def latest(self) -> int:
        """The number of the newest load, 0 if there is none."""
        return max([row.load for row in self._listed()], default=0)

    def add(self, name: str, rows: DataFrame, whole: bool = False) -> int:
        """Store ``rows`` as the next load, unless the table has one of this name; returns its number.

        A ``whole`` load stands for the whole table: earlier ones are not read any more.
        """
        listed = self._listed()
        known = [row.load for row in listed if row.name == name]
        if known:
            return known[0]
        number = 1 + max([row.load for row in listed], default=0)
        rows.write.mode("overwrite").parquet(f"{self.path}/rows/load={number}")
        append_table(self.spark.createDataFrame([(number, name, whole)], LIST_SCHEMA).coalesce(1), f"{self.path}/loads")
        return number

    def load(self, number: int) -> DataFrame:
        """The rows of one load."""
        return self.spark.read.parquet(f"{self.path}/rows/load={number}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table as it is, or as it was before load ``before``; None if nothing was loaded yet."""
        listed = [row for row in self._listed() if before is None or row.load < before]
        if not listed:
            return None
        first = max([row.load for row in listed if row.whole], default=0)
        paths = [f"{self.path}/rows/load={row.load}" for row in listed if row.load >= first]
        rows = self.spark.read.option("basePath", f"{self.path}/rows").parquet(*paths)
        if self.key is None:
            return rows.drop("load")
        others = [c for c in rows.columns if c not in (self.key, "load")]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), "load").alias("_row"))
        return newest.select(self.key, "_row.*")

    def compact(self, name: str) -> None:
        """Store the table as one load, so that reading it no longer grows with the number of loads."""
        self.add(name, self.read(), whole=True)

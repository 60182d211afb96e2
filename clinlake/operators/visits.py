"""One record per hospital visit, gathered from the typed tables by patient and encounter id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISIT = ["patient_id", "encounter_id"]
FACTS = ("condition", "medication", "procedure", "observation")


def visits(encounters: DataFrame, *more: str) -> DataFrame:
    """The newest row of each visit; those without an encounter id cannot be told apart and are left out.

    ``more`` columns are taken from the same row; of rows that tie, the one with the greatest values.
    """
    rank = F.struct(F.try_to_timestamp("ingestion_timestamp"), "end_datetime", "start_datetime", "class_code", *more)
    newest = F.max_by(F.struct("class_code", "start_datetime", "end_datetime", *more), rank)
    return encounters.where("encounter_id <> ''").groupBy(*VISIT).agg(newest.alias("_v")).select(*VISIT, "_v.*")


def visit_record(tables: dict[str, DataFrame]) -> DataFrame:
    """Each visit with the different diagnoses, medications and procedures, and the number of observations.

    Facts are gathered to one row per visit before the join, so a visit with very many is combined within tasks first.
    """

    def texts(table: str, column: str, name: str) -> DataFrame:
        return tables[table].groupBy(*VISIT).agg(F.array_sort(F.collect_set(column)).alias(name))

    gathered = [
        texts("condition", "snomed_display", "diagnoses"), texts("medication", "rxnorm_display", "medications"),
        texts("procedure", "snomed_display", "procedures"),
        tables["observation"].groupBy(*VISIT).agg(F.count_distinct("observation_id").alias("observations")),
    ]
    joined = reduce(lambda a, b: a.join(b, VISIT, "left"), gathered, visits(tables["encounter"]))
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("diagnoses", "medications", "procedures")]
    return joined.select(*VISIT, "class_code", "start_datetime", "end_datetime", *lists,
                         F.coalesce("observations", F.lit(0)).alias("observations"))


def facts_without_visit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact table, how many rows belong to no visit."""
    known = tables["encounter"].where("encounter_id <> ''").select(*VISIT).distinct()
    counts = [tables[name].join(known, VISIT, "left_anti").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name in FACTS]
    return reduce(DataFrame.unionByName, counts)

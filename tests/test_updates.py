"""Patient tables that are updated load by load equal tables built anew."""

import pytest

from clinlake.operators import silver
from clinlake.plans import layers, updates
from clinlake.sources.loads import LoadedTable


def rows_of(df) -> dict:
    return {r["patient_id"]: {k: v for k, v in r.asDict().items() if k != "patient_id"} for r in df.collect()}


def test_loads_count_entirely_or_not_at_all(spark, tmp_path):
    table = LoadedTable(spark, str(tmp_path), "k")
    assert table.read() is None
    make = lambda rows: spark.createDataFrame(rows, "k int, v string")
    table.add("one", make([(1, "a"), (2, "b")]))
    make([(1, "lost")]).write.parquet(f"{tmp_path}/rows/load=2")  # what a load that stopped has left
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")]
    table.add("two", make([(2, None), (3, "c")]))
    table.add("two", make([(9, "again")]))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, None), (3, "c")]
    table.compact("whole")
    table.add("three", make([(1, "z")]))
    assert sorted(map(tuple, table.read().collect())) == [(1, "z"), (2, None), (3, "c")]
    assert sorted(map(tuple, table.read(before=2).collect())) == [(1, "a"), (2, "b")]


def test_typed_tables_of_an_update_hold_every_version(spark, odd, tmp_path):
    tables = updates.PatientTables(spark, str(tmp_path))
    tables.apply(layers.raw_table(spark, odd), updates.FIRST_LOAD)
    assert tables.typed["patient"].read().count() == silver.patient_rows(layers.raw_table(spark, odd)).count()

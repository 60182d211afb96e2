"""Plan properties: typed and patient jobs stay in the JVM and never window over all rows at once."""

import pytest

from clinlake.plans import layers


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _partitioned(line):
    """A window node prints "[exprs], [partition keys], [order]" or "[exprs], [partition keys]" when
    partitioned, and "[exprs], [order]" when it is not; an order list carries ASC or DESC."""
    if line.count("], [") >= 2:
        return True
    last = line.rsplit("], [", 1)[-1]
    return "ASC" not in last and "DESC" not in last


def test_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert not any(_partitioned(line) for line in _plan(df).splitlines() if "Window [" in line)


def test_typed_scan_reads_only_its_type_and_columns(spark, sf01):
    plan = _plan(layers.silver_conditions(spark, sf01))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(resource_type,Condition)" in scan
    assert "resource_id" not in scan.split("ReadSchema:")[1]


@pytest.mark.parametrize("job", [layers.silver_conditions, layers.silver_patients])
def test_each_document_is_parsed_once(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1 and "from_json" not in plan


@pytest.mark.parametrize("job", [layers.latest_labs, layers.patient_features])
def test_labs_need_no_whole_observation(spark, sf01, job):
    def optimized(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert "referenceRange" in optimized(layers.silver_observations(spark, sf01))
    assert "referenceRange" not in optimized(job(spark, sf01))

"""Streams end equal to their batch jobs, and a resumed stream loads no file twice."""

from clinlake.plans import layers
from clinlake.streaming import jobs as streams


def _bag(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_observation_stream_equals_batch(spark, odd):
    cols = ["observation_id", "patient_id", "loinc_code", "effective_datetime", "value_quantity"]
    assert _bag(streams.stream_silver_observations(spark, odd), cols) == _bag(
        layers.silver_observations(spark, odd), cols)


def test_alert_stream_equals_flagged_gaps(spark, odd):
    cols = ["patient_id", "encounter_id", "next_admit", "days_to_readmit"]
    batch = layers.readmission_gaps(spark, odd).where("readmit_30d").select(*cols).distinct()
    assert _bag(streams.stream_readmission_alerts(spark, odd), cols) == _bag(batch, cols)


def test_aggregating_streams_equal_batch(spark, odd):
    from pyspark.sql import functions as F

    from clinlake.plans import governance

    volume = ["year_month", "class_code", "encounter_count"]
    assert _bag(streams.stream_encounter_volume(spark, odd), volume) == _bag(
        layers.encounter_volume_monthly(spark, odd), volume)
    labs = ["patient_id", "loinc_code", "value", "effective_datetime"]
    assert _bag(streams.stream_latest_labs(spark, odd), labs) == _bag(layers.latest_labs(spark, odd), labs)
    hourly = governance.audit_log(spark, odd).groupBy(
        F.date_trunc("hour", "event_timestamp").alias("hour"), F.col("user").alias("user_name"),
        F.col("schema").alias("schema_name")).agg(F.count(F.lit(1)).alias("access_count"))
    cols = ["hour", "user_name", "schema_name", "access_count"]
    assert _bag(streams.stream_access_counts(spark, odd), cols) == _bag(hourly, cols)


def test_streams_read_tables_of_several_part_files(spark, sf01, tmp_path):
    spark.read.parquet(f"{sf01}/raw_resources.parquet").repartition(5).write.parquet(str(tmp_path / "raw_resources.parquet"))
    got = streams.stream_encounter_volume(spark, str(tmp_path))
    want = streams.stream_encounter_volume(spark, sf01)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

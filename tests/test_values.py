"""Lenient values: what counts as a number, an instant or one JSON document."""

import datetime as dt

from pyspark.sql import functions as F

from clinlake.functions.fhir import json_object_ok, lenient_double, parse_instant


def _each(spark, texts, function):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.select("i", function(F.col("t")).alias("v")).orderBy("i").select("v").collect()]


def test_only_plain_numbers_are_numbers(spark):
    texts = ["7.2", " 7 ", "-.5", "1e3", "7d", "7f", "<5", "high", "", "NaN", None]
    assert _each(spark, texts, lenient_double) == [7.2, 7.0, -0.5, 1000.0] + [None] * 7


def test_an_instant_needs_a_date(spark):
    got = _each(spark, ["2024-03-01T12:30:00+01:00", "2024-03-01", "12:30:00", "T12:30", "soon", None],
                lambda t: F.unix_timestamp(parse_instant(t)))
    day = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    assert got == [day + 41_400, day, None, None, None, None]


def test_nothing_may_follow_a_document(spark):
    texts = ['{"a":1}', ' {"a":[1]} \n', '{"a":1}]', '{"a":1}] junk', '{"a":1},{"b":2}', '{"a":1', "[1]", "", None]
    assert [bool(x) for x in _each(spark, texts, json_object_ok)] == [True, True] + [False] * 7

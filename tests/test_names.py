"""The population overview, and tables found by name."""

from clinlake.operators import gold


def test_population_health_counts_each_patient_once(spark):
    columns = "age int, gender string, " + ", ".join(f"{flag} boolean" for flag in gold.POPULATION_FLAGS.values())
    rows = [(9, "Male", True, None, False, True, None, None), (0, "male", False, True, None, True, None, None), (95, None, *[None] * 6),
            (90, "unknown", *[True] * 6), (None, "female", *[False] * 6), (-1, "FEMALE", *[None] * 6), (89, "female", *[None] * 6)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in gold.population_health(spark.createDataFrame(rows, columns)).collect()}
    assert got == {("0-9", "male"): (2, 2 / 7, 1, 1, 0, 2, 0, 0), ("90+", "unknown"): (2, 2 / 7, 1, 1, 1, 1, 1, 1),
                   ("unknown", "female"): (2, 2 / 7, 0, 0, 0, 0, 0, 0), ("80-89", "female"): (1, 1 / 7, 0, 0, 0, 0, 0, 0)}

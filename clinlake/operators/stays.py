"""Inpatient stays over time: how full each hospital is, and how long patients stay out after a discharge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.clinical import as_date
from clinlake.functions.fhir import parse_instant
from clinlake.operators.gold import DEFAULT_AS_OF
from clinlake.operators.ordered import as_of_within, running_sum_within
from clinlake.operators.visits import visits
from clinlake.session import checkpointed


def inpatient_visits(encounters: DataFrame, *more: str) -> DataFrame:
    """The newest row of each inpatient visit; ``usable`` tells whether it has a period that does not end before it starts."""
    usable = F.coalesce(F.col("start_datetime") <= F.col("end_datetime"), F.lit(False))
    return visits(encounters, *more).where("class_code = 'IMP'").withColumn("usable", usable)


def hospital_census(stays: DataFrame) -> DataFrame:
    """Admissions, discharges and patients in house at midnight, per provider and day from its first to its last stay.

    ``stays`` has ``patient_id``, ``service_provider`` (null is a provider too), ``start_datetime`` and ``end_datetime``.
    A patient with several stays at once counts once: what counts is when the number of the patient's open stays leaves
    zero or comes back to it.  So no stay is spread over its days.
    """
    days = stays.select("service_provider", "patient_id", F.to_date("start_datetime").alias("first"), F.to_date("end_datetime").alias("last"))
    moves = days.select("service_provider", "patient_id", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went"))))
    ).groupBy("service_provider", "patient_id", "day").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    opened = running_sum_within(moves.withColumn("change", F.col("came") - F.col("went")), ["service_provider", "patient_id"],
                                [F.col("day").asc()], "change", "open")
    present = (F.col("open") > 0).cast("int") - (F.col("open") > F.col("change")).cast("int")
    moved = opened.select("service_provider", "day", "came", "went", present.alias("present"))
    calendar = days.groupBy("service_provider").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
        "service_provider", F.explode(F.sequence("first", "last")).alias("day"), *[F.lit(0).alias(c) for c in ("came", "went", "present")])
    upto = Window.partitionBy("service_provider").orderBy("day")  # one row per calendar day
    return moved.unionByName(calendar).groupBy("service_provider", "day").agg(
        F.sum("came").alias("admissions"), F.sum("went").alias("discharges"), F.sum("present").alias("present")
    ).select("service_provider", "day", "admissions", "discharges", F.sum("present").over(upto).alias("in_house"))


def time_to_readmission(patients: DataFrame, stays: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of patients still out of hospital by days since discharge (Kaplan-Meier), per reason of the stay.

    A stay is followed from its end to the next start of a stay, the patient's death or ``as_of``, whichever is first.
    Those whose follow-up ends without a readmission count as at risk for as long as they were followed.
    """
    reason = ["reason_snomed", "reason_display"]
    until = F.lit(as_date(as_of)).cast("timestamp")
    known = patients.select("patient_id", parse_instant(F.col("deceased_date")).alias("died"))
    ended = checkpointed(stays.where(F.col("end_datetime") < until).join(known, "patient_id"))
    # Looking back along reversed time, the latest start before a stay's end is the next one after it.
    back = -F.unix_micros("start_datetime"), -F.unix_micros("end_datetime")
    starts = ended.select("patient_id", back[0].alias("back"), F.col("start_datetime").alias("next")).distinct()
    moments = ended.select("patient_id", back[1].alias("back"), F.lit(True).alias("before"), "end_datetime", "died", *reason)
    followed = as_of_within(starts, moments, ["patient_id"], "back", [], ["next"])
    stop = F.least("next", "died", until)
    per_day = followed.select(
        *reason, F.greatest(F.datediff(stop, "end_datetime"), F.lit(0)).alias("day"),
        F.coalesce(F.col("next") == stop, F.lit(False)).cast("int").alias("back")
    ).groupBy(*reason, "day").agg(F.count(F.lit(1)).alias("stays"), F.sum("back").alias("readmitted"))
    by_day = Window.partitionBy(*reason)  # one row per day since discharge
    risk = per_day.withColumn("at_risk", F.sum("stays").over(by_day.orderBy(F.desc("day")))).where("readmitted > 0")
    left = F.product(1 - F.col("readmitted") / F.col("at_risk")).over(by_day.orderBy("day"))
    return risk.select(*reason, "day", "at_risk", "readmitted", left.alias("still_out"))

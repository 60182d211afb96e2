"""Hospital discharges: what was known at each of them, and whether the patient came back.

Everything is counted in one pass along each patient's time line (``ordered.as_of_within``), so a stay never
meets the patient's facts one by one.  Whether another stay starts within some days is a difference
of two running counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.clinical import as_date, los_hours, percent
from clinlake.functions.fhir import parse_instant
from clinlake.operators.gold import DEFAULT_AS_OF, LAB_FEATURES, MIN_CONDITION_PATIENTS, READMIT_DAYS
from clinlake.operators.ordered import as_of_within

STAY = ["patient_id", "encounter_id", "start_datetime", "end_datetime"]


def _moment(stays: DataFrame, name: str, at: Column, before: bool) -> DataFrame:
    return stays.select(*STAY, F.lit(name).alias("moment"), F.lit(before).alias("before"), at.alias("time"))


def _midnight_after(end: Column, days: int) -> Column:
    """Start of the day ``days`` calendar days after ``end``."""
    return F.date_add(F.to_date(end), days).cast("timestamp")


def _first_seen(df: DataFrame, key: str, time: Column, count: str) -> DataFrame:
    """The time at which each patient's ``key`` is first dated, as a fact that adds 1 to ``count``."""
    return (df.select("patient_id", key, time.alias("time")).where(F.col(key).isNotNull() & F.col("time").isNotNull())
            .groupBy("patient_id", key).agg(F.min("time").alias("time")).select("patient_id", "time", F.lit(1).alias(count)))


def _lab_values(observations: DataFrame) -> DataFrame:
    """The value of each feature lab at each time; of several, the one with the greatest id, then value."""
    rank = F.struct("observation_id", "value_quantity")
    return observations.where(
        F.col("value_quantity").isNotNull() & F.col("effective_datetime").isNotNull() & F.col("loinc_code").isin(list(LAB_FEATURES))
    ).groupBy("patient_id", F.col("effective_datetime").alias("time")).agg(*[
        F.max_by("value_quantity", F.when(F.col("loinc_code") == code, rank)).alias(name) for code, name in LAB_FEATURES.items()])


COUNTS = ["inpatient", "emergency", "conditions", "medications", "procedures", "stays"]


def discharge_features(patients: DataFrame, encounters: DataFrame, conditions: DataFrame, medications: DataFrame,
                       observations: DataFrame, procedures: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                       days: int = READMIT_DAYS) -> DataFrame:
    """One row per inpatient stay of a known patient, described by facts dated up to its end.

    ``readmitted_30d`` looks ahead instead: true if a stay with another encounter id starts after the end, at most
    ``days`` calendar days later; null if those days are not over by ``as_of``.
    """
    known = patients.select("patient_id", "birth_date")
    stays = (encounters.where("class_code = 'IMP' and encounter_id is not null and start_datetime <= end_datetime")
             .select(*STAY).distinct().join(known, "patient_id"))
    of_class = {"inpatient": "IMP", "emergency": "EMER"}
    visits = encounters.where(F.col("class_code").isin(*of_class.values()))
    facts = [_first_seen(visits.where(F.col("class_code") == code), "encounter_id", F.col("start_datetime"), name)
             for name, code in of_class.items()]
    facts += [
        _first_seen(conditions, "snomed_code", parse_instant(F.col("onset_date")), "conditions"),
        _first_seen(medications, "rxnorm_code", F.col("authored_on").cast("timestamp"), "medications"),
        _first_seen(procedures, "procedure_id", F.col("performed_start"), "procedures"),
        stays.select("patient_id", F.col("start_datetime").alias("time"), F.lit(1).alias("stays")),
        _lab_values(observations),
    ]
    labs = list(LAB_FEATURES.values())
    dated = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).groupBy("patient_id", "time").agg(
        *[F.sum(c).alias(c) for c in COUNTS], *[F.max(c).alias(c) for c in labs])
    moments = _moment(stays, "admitted", F.col("start_datetime"), True).unionByName(
        _moment(stays, "discharged", F.col("end_datetime"), False)).unionByName(
        _moment(stays, "followed", _midnight_after(F.col("end_datetime"), days + 1), True))
    seen = as_of_within(dated, moments, ["patient_id"], "time", COUNTS, labs)

    def at(moment: str, column: str) -> Column:
        return F.max(F.when(F.col("moment") == moment, F.col(column)))

    described = seen.groupBy(*STAY).agg(
        *[at("admitted", c).alias(c) for c in of_class], *[at("discharged", c).alias(c) for c in (*COUNTS[2:5], *labs)],
        (at("followed", "stays") - at("discharged", "stays")).alias("later"))
    # What the counts hold of the stay's own encounter id: earlier and later rows of the same id.
    same = stays.groupBy("patient_id", "encounter_id", F.col("start_datetime").alias("time")).agg(F.count(F.lit(1)).alias("stays"))
    own = as_of_within(same, moments.where("moment <> 'admitted'"), ["patient_id", "encounter_id"], "time", ["stays"])
    own = own.groupBy(*STAY).agg((at("followed", "stays") - at("discharged", "stays")).alias("own_later"))
    firsts = visits.groupBy("patient_id", "encounter_id").agg(*[
        F.min(F.when(F.col("class_code") == code, F.col("start_datetime"))).alias(f"first_{name}") for name, code in of_class.items()])
    rows = stays.join(described, STAY).join(own, STAY).join(firsts, ["patient_id", "encounter_id"], "left")

    def prior(name: str) -> Column:
        earlier = F.coalesce(F.col(f"first_{name}") < F.col("start_datetime"), F.lit(False))
        return (F.col(name) - earlier.cast("int")).cast("long").alias(f"prior_{name}")

    end = F.to_date("end_datetime")
    age = F.floor(F.months_between(end, F.try_to_date("birth_date", "yyyy-MM-dd")) / 12).cast("int")
    open_yet = F.datediff(F.lit(as_date(as_of)), end) <= days
    return rows.select(
        "patient_id", "encounter_id", F.col("start_datetime").alias("admitted"), F.col("end_datetime").alias("discharged"),
        age.alias("age"), (los_hours(F.col("start_datetime"), F.col("end_datetime")) / 24).alias("los_days"),
        prior("inpatient"), prior("emergency"),
        *[F.col(f"{name}s").cast("long").alias(f"{name}_count") for name in ("condition", "medication", "procedure")], *labs,
        F.when(F.col("later") > F.col("own_later"), True).when(~open_yet, False).alias("readmitted_30d"))


def corrected_readmissions(patients: DataFrame, encounters: DataFrame, conditions: DataFrame, min_gap_days: int = 1,
                           days: int = READMIT_DAYS, min_patients: int = MIN_CONDITION_PATIENTS) -> DataFrame:
    """Readmission rate of the patients with each active diagnosis; the tables hold the latest copy of each resource.

    A patient counts once, and as readmitted if any stay is followed by another that starts ``min_gap_days`` to ``days``
    calendar days after it ends.  Overlapping stays and transfers on the same day are no readmissions.
    """
    stays = encounters.where("class_code = 'IMP'").select(*STAY)
    starts = stays.where("start_datetime is not null").groupBy("patient_id", F.col("start_datetime").alias("time")).agg(
        F.count(F.lit(1)).alias("stays"))
    ended = stays.where("end_datetime is not null")
    first, last = (_midnight_after(F.col("end_datetime"), n) for n in (min_gap_days, days + 1))
    moments = _moment(ended, "from", first, True).unionByName(_moment(ended, "to", last, True))
    seen = as_of_within(starts, moments, ["patient_id"], "time", ["stays"])
    sign = F.when(F.col("moment") == "to", 1).otherwise(-1)
    itself = F.coalesce((F.col("start_datetime") >= first) & (F.col("start_datetime") < last), F.lit(False)).cast("int")
    # Equal rows meet here, each with its own two moments, so their counts are compared per row.
    followed = seen.groupBy(*STAY).agg(F.sum(sign * F.col("stays")).alias("starts"), (F.count(F.lit(1)) / 2).alias("rows")).where(
        F.col("starts") > F.col("rows") * itself).select("patient_id").distinct()
    active = conditions.where("clinical_status = 'active'").select("patient_id", "snomed_code", "snomed_display").distinct().join(
        patients.select("patient_id"), "patient_id", "left_semi")
    marked = active.join(followed.withColumn("readmitted", F.lit(1)), "patient_id", "left")
    return marked.groupBy("snomed_code", "snomed_display").agg(
        F.count(F.lit(1)).alias("patient_count"), F.count("readmitted").alias("readmitted_count")
    ).where(F.col("patient_count") >= min_patients).withColumn(
        "readmission_rate_pct", percent(F.col("readmitted_count"), F.col("patient_count")))

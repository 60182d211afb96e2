"""Clinical analytics over the typed tables: timelines, lab trends, stays, rollups.

Per-patient ordering goes through ``clinlake.operators.ordered`` so a patient
with a very long record is split across tasks; everything else is a
partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.clinical import percent, year_month
from clinlake.functions.fhir import json_object_ok, parse_instant
from clinlake.operators.ordered import running_sum_within, sequence_within, shift_within
from clinlake.session import checkpointed

MIN_PAIR_PATIENTS = 10
LAG_ALERT_DAYS = 365
STAY_LEVELS = 11  # 4**11 days are longer than any two dates are apart


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# ------------------------------------------------------------------ timelines


def timeline_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Clinical events of all fact tables in one shape (patient, time, type, id, code, label)."""

    def part(name: str, rid: str, time: Column, code: str, label: str) -> DataFrame:
        return tables[name].select(
            "patient_id", time.alias("event_time"), F.lit(name).alias("event_type"),
            F.col(rid).alias("resource_id"), F.col(code).alias("code"), F.col(label).alias("label"), "batch_id",
        )

    return (
        part("encounter", "encounter_id", F.col("start_datetime"), "class_code", "type_display")
        .unionByName(part("condition", "condition_id", parse_instant(F.col("onset_date")), "snomed_code",
                          "snomed_display"))
        .unionByName(part("medication", "medication_id", F.col("authored_on").cast("timestamp"), "rxnorm_code",
                          "rxnorm_display"))
        .unionByName(part("observation", "observation_id", F.col("effective_datetime"), "loinc_code",
                          "loinc_display"))
        .unionByName(part("procedure", "procedure_id", F.col("performed_start"), "snomed_code", "snomed_display"))
    )


def patient_timeline(tables: dict[str, DataFrame]) -> DataFrame:
    """Each patient's events numbered 1.. by time (undated last), type, id and batch."""
    order = [F.col("event_time").asc_nulls_last(), F.col("event_type").asc_nulls_last(),
             F.col("resource_id").asc_nulls_last(), F.col("batch_id").asc_nulls_last()]
    seq = sequence_within(timeline_events(tables), ["patient_id"], order)
    return seq.select("patient_id", "seq", "event_time", "event_type", "resource_id", "code", "label")


def lab_trends(observations: DataFrame) -> DataFrame:
    """Each numeric result beside the patient's previous result of the same code."""
    results = observations.where(F.col("value_quantity").isNotNull() & F.col("effective_datetime").isNotNull()).select(
        "observation_id", "patient_id", "loinc_code", "effective_datetime", F.col("value_quantity").alias("value")
    ).distinct()
    order = [F.col("effective_datetime").asc(), F.col("observation_id").asc_nulls_first()]
    prev = shift_within(results, ["patient_id", "loinc_code"], order, ["value", "effective_datetime"], -1, "_p_",
                        rows_distinct=True)
    return prev.select(
        "patient_id", "loinc_code", "observation_id", "effective_datetime", "value",
        F.col("_p_value").alias("previous_value"),
        F.col("_p_effective_datetime").alias("previous_time"),
        (F.col("value") - F.col("_p_value")).alias("delta"),
        F.datediff(F.to_date("effective_datetime"), F.to_date("_p_effective_datetime")).alias("days_since"),
    )


def hourly_vitals(observations: DataFrame) -> DataFrame:
    vitals = observations.where(
        (F.col("category") == "vital-signs") & F.col("value_quantity").isNotNull()
        & F.col("effective_datetime").isNotNull()
    )
    return vitals.groupBy("patient_id", "loinc_code", F.date_trunc("hour", "effective_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value_quantity").alias("min_value"),
        F.max("value_quantity").alias("max_value"),
        F.avg("value_quantity").alias("avg_value"),
    )


def abnormal_labs(observations: DataFrame) -> DataFrame:
    v, low, high = F.col("value_quantity"), F.col("reference_range_low"), F.col("reference_range_high")
    flag = F.when(low.isNotNull() & (v < low), "low").when(high.isNotNull() & (v > high), "high")
    return observations.where(v.isNotNull()).select(
        "observation_id", "patient_id", "loinc_code", v.alias("value"), "reference_range_low",
        "reference_range_high", flag.alias("flag"),
    ).where(F.col("flag").isNotNull())


# ------------------------------------------------------------------ stays


def overlapping_stays(encounters: DataFrame) -> DataFrame:
    """Pairs of one patient's inpatient stays whose periods overlap.

    The later of two overlapping stays starts within the earlier one.  Time is cut into blocks of 1, 4, 16, ...
    days; a stay is listed under the one or two blocks at least as long as itself that it touches, and looked up
    under the block of each length in which the other stay starts.  So a stay with a wrong end year makes no more
    rows than any other.
    """
    stays = encounters.where(
        (F.col("class_code") == "IMP") & F.col("start_datetime").isNotNull() & F.col("end_datetime").isNotNull()
    ).select("patient_id", "encounter_id", "start_datetime", "end_datetime").distinct()
    first, last = F.unix_date(F.to_date("start_datetime")), F.unix_date(F.to_date("end_datetime"))

    def block(day: Column, level: Column) -> Column:
        return F.floor(day / F.pow(F.lit(4), level))

    # A stay that ends before it starts holds no other stay's start.
    earlier = stays.where(F.col("start_datetime") < F.col("end_datetime")).withColumn(
        "level", F.ceil(F.log(4.0, (last - first + 1).cast("double"))).cast("int")
    ).withColumn("block", F.explode(F.sequence(block(first, F.col("level")), block(last, F.col("level")))))
    later = stays.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(STAY_LEVELS)))).withColumn(
        "block", block(first, F.col("level")))
    a, b = earlier.alias("a"), later.alias("b")
    starts_later = (F.col("a.start_datetime") < F.col("b.start_datetime")) | (
        (F.col("a.start_datetime") == F.col("b.start_datetime")) & (F.col("a.encounter_id") < F.col("b.encounter_id")))
    pairs = a.join(b, (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a.level") == F.col("b.level"))
                   & (F.col("a.block") == F.col("b.block")) & (F.col("a.encounter_id") != F.col("b.encounter_id"))
                   & starts_later & (F.col("b.start_datetime") < F.col("a.end_datetime"))
                   & (F.col("a.start_datetime") < F.col("b.end_datetime")))
    overlap_s = F.unix_timestamp(F.least("a.end_datetime", "b.end_datetime")) - F.unix_timestamp("b.start_datetime")
    return pairs.select(
        F.col("a.patient_id").alias("patient_id"), F.least("a.encounter_id", "b.encounter_id").alias("first_id"),
        F.greatest("a.encounter_id", "b.encounter_id").alias("second_id"), (overlap_s / 3600.0).alias("overlap_hours"),
    )


def readmission_episodes(gaps: DataFrame) -> DataFrame:
    """Chain stays into episodes: a stay continues the episode when the previous stay was readmitted.

    Of repeated stays only the last one has a later admission next, so that keeps them in the order of the gaps.
    """
    order = [F.col("start_datetime").asc_nulls_first(), F.col("encounter_id").asc_nulls_first(),
             F.col("batch_id").asc_nulls_first(), F.col("next_admit").asc_nulls_last()]
    prev = shift_within(gaps, ["patient_id"], order, ["readmit_30d"], -1, "_p_")
    opens = prev.withColumn("_opens", F.when(F.coalesce(F.col("_p_readmit_30d"), F.lit(False)), 0).otherwise(1))
    numbered = running_sum_within(opens, ["patient_id"], order, "_opens", "episode_no")
    first_key = F.struct(F.col("start_datetime").isNotNull(), "start_datetime", "encounter_id", "batch_id")
    return numbered.groupBy("patient_id", F.col("episode_no").cast("int").alias("episode_no")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.min_by("start_datetime", first_key).alias("first_start"),
        F.max("end_datetime").alias("last_end"),
    )


def provider_readmission_rates(gaps: DataFrame) -> DataFrame:
    return gaps.groupBy("service_provider").agg(
        F.count(F.lit(1)).alias("stays"), _count_where(F.col("readmit_30d")).alias("readmissions"),
    ).withColumn("rate_pct", percent(F.col("readmissions"), F.col("stays")))


def monthly_readmission_rate(gaps: DataFrame) -> DataFrame:
    return gaps.where(F.col("end_datetime").isNotNull()).groupBy(year_month(F.col("end_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("discharges"), _count_where(F.col("readmit_30d")).alias("readmissions"),
    ).withColumn("rate_pct", percent(F.col("readmissions"), F.col("discharges")))


def ingestion_lag(tables: dict[str, DataFrame]) -> DataFrame:
    """Days from event to load, per resource type and load month."""
    events = (
        tables["encounter"].select(F.lit("Encounter").alias("resource_type"),
                                   F.col("start_datetime").alias("event_time"), "ingestion_timestamp")
        .unionByName(tables["observation"].select(F.lit("Observation").alias("resource_type"),
                                                  F.col("effective_datetime").alias("event_time"),
                                                  "ingestion_timestamp"))
        .unionByName(tables["procedure"].select(F.lit("Procedure").alias("resource_type"),
                                                F.col("performed_start").alias("event_time"), "ingestion_timestamp"))
    ).where(F.col("event_time").isNotNull())
    loaded = F.try_to_timestamp("ingestion_timestamp")
    lag = F.datediff(F.to_date(loaded), F.to_date("event_time"))
    return events.groupBy("resource_type", year_month(loaded).alias("load_month")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_where(lag > LAG_ALERT_DAYS).alias("events_over_365"),
        F.max(lag).alias("max_lag_days"),
    )


# ------------------------------------------------------------------ diagnoses


def comorbidity_pairs(conditions: DataFrame, min_patients: int = MIN_PAIR_PATIENTS) -> DataFrame:
    """Diagnosis pairs shared by at least ``min_patients`` patients, with lift.

    Each patient's distinct codes are gathered once, combined before the shuffle, and stored.  Pairs are formed
    from that list, which the code vocabulary bounds however many rows the patient has.
    """
    held = checkpointed(conditions.where("patient_id is not null and snomed_code is not null").groupBy("patient_id").agg(
        F.array_sort(F.collect_set("snomed_code")).alias("codes")))
    per_code = held.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("holders"))
    pairs = held.select("codes", F.explode("codes").alias("code_a")).select(
        "code_a", F.explode(F.filter("codes", lambda c: c > F.col("code_a"))).alias("code_b"))
    counted = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("patients")).where(
        F.col("patients") >= min_patients)
    sized = counted.join(per_code.toDF("code_a", "pa"), "code_a").join(per_code.toDF("code_b", "pb"), "code_b")
    n_patients = held.select(F.count(F.lit(1))).scalar()
    return sized.select(
        "code_a", "code_b", "patients",
        (F.col("patients") * n_patients / (F.col("pa") * F.col("pb"))).cast("double").alias("lift"),
    )


def prevalence_by_demographics(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct patients per diagnosis for every grouping of (country, gender)."""
    joined = conditions.where(F.col("snomed_code").isNotNull()).select("patient_id", "snomed_code").join(
        patients.select("patient_id", "country", "gender"), "patient_id"
    )
    return joined.groupingSets(
        [["snomed_code", "country", "gender"], ["snomed_code", "country"], ["snomed_code", "gender"],
         ["snomed_code"]],
        "snomed_code", "country", "gender",
    ).agg(
        F.grouping("country").cast("boolean").alias("country_total"),
        F.grouping("gender").cast("boolean").alias("gender_total"),
        F.count_distinct("patient_id").alias("patients"),
    ).select("snomed_code", "country", "gender", "country_total", "gender_total", "patients")


def encounter_volume_rollup(encounters: DataFrame) -> DataFrame:
    """Encounters by (year, month, class) with month, year and grand totals."""
    dated = encounters.where(F.col("start_datetime").isNotNull()).select(
        F.year("start_datetime").alias("year"), F.month("start_datetime").alias("month"), "class_code"
    )
    rolled = dated.rollup("year", "month", "class_code").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("encounters")
    )
    level = (F.when(F.col("_gid") == 0, "class").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "year").otherwise("all"))
    return rolled.select(level.alias("level"), "year", "month", "class_code", "encounters")


def medication_reasons(medications: DataFrame) -> DataFrame:
    return medications.where(F.col("rxnorm_code").isNotNull()).groupBy("rxnorm_code", "reason_snomed").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.count_distinct("patient_id").alias("patients")
    )


# ------------------------------------------------------------------ approximate summaries


def approx_condition_patients(conditions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct patients per code (mergeable, fixed memory per group)."""
    return conditions.where(F.col("snomed_code").isNotNull()).groupBy("snomed_code").agg(
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients")
    )


def lab_value_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per code: exact count and approximate 5/25/50/75/95th percentiles (rank error 1/accuracy)."""
    q = F.percentile_approx("value_quantity", [0.05, 0.25, 0.5, 0.75, 0.95], accuracy)
    return observations.where(F.col("value_quantity").isNotNull()).groupBy("loinc_code").agg(
        F.count(F.lit(1)).alias("values"), q.alias("_q")
    ).select("loinc_code", "values", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p25", "p50", "p75",
                                                                                       "p95"])])


def top_codes(raw: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent (system, code) of ``code.coding[0]`` across parsed resources.

    Counts are exact (a combining aggregation, one scan); only the ``n``
    largest are returned.
    """
    first = F.get(F.from_json("raw_json", "code struct<coding:array<struct<system:string,code:string>>>")["code"]
                  ["coding"], 0)
    coded = raw.where(json_object_ok("raw_json")).select(first.alias("c")).where(F.col("c").isNotNull())
    counts = coded.groupBy(F.col("c.system").alias("system"), F.col("c.code").alias("code")).agg(
        F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), F.asc_nulls_last("system"), F.asc_nulls_last("code")).limit(n)


# ------------------------------------------------------------------ record consistency

MEDICATION_GAP_DAYS = 90


def facts_after_death(tables: dict[str, DataFrame]) -> DataFrame:
    """Clinical events dated after the patient's recorded death (a data-quality signal).

    Only deceased patients with a readable death time take part; the events
    side is joined on patient id, never broadcast, because the number of
    deceased patients grows with the data.
    """
    deaths = tables["patient"].select(
        "patient_id", parse_instant(F.col("deceased_date")).alias("deceased_at")
    ).where(F.col("deceased_at").isNotNull())
    events = timeline_events(tables).where(F.col("event_time").isNotNull())
    late = events.join(deaths, "patient_id").where(F.col("event_time") > F.col("deceased_at"))
    return late.select(
        "patient_id", "event_type", "resource_id", "event_time", "deceased_at",
        F.datediff(F.to_date("event_time"), F.to_date("deceased_at")).alias("days_after"),
    )


def medication_gaps(medications: DataFrame, days: int = MEDICATION_GAP_DAYS) -> DataFrame:
    """Successive prescriptions of one RxNorm code to one patient more than ``days`` apart."""
    dated = medications.where(F.col("rxnorm_code").isNotNull() & F.col("authored_on").isNotNull()).select(
        "patient_id", "rxnorm_code", "medication_id", "authored_on")
    order = [F.col("authored_on").asc(), F.col("medication_id").asc_nulls_first()]
    prev = shift_within(dated, ["patient_id", "rxnorm_code"], order, ["authored_on"], -1, "_p_")
    gap = F.datediff("authored_on", "_p_authored_on")
    return prev.where(gap > days).select(
        "patient_id", "rxnorm_code", "medication_id", "authored_on",
        F.col("_p_authored_on").alias("previous_authored_on"), gap.alias("gap_days"),
    )

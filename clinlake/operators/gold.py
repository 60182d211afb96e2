"""Patient-level and population (gold) tables built from the typed tables.

Facts are aggregated to one row per patient before any join, so every join
is patient-to-patient on ``patient_id`` and the aggregated sides arrive
already hash-partitioned on that key.  Aggregations run partial-then-final,
which reduces a patient with very many rows map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.clinical import (
    DIALYSIS_WORDS,
    SURGICAL_WORDS,
    age_years,
    los_hours,
    matches_any,
    percent,
    year_month,
)
from clinlake.operators.ordered import shift_within

DEFAULT_AS_OF = dt.date(2025, 2, 1)
READMIT_DAYS = 30
MIN_CONDITION_PATIENTS = 10

# Feature lab codes (LOINC) and the feature column each one fills, in model order.
LAB_FEATURES = {
    "4548-4": "hba1c",
    "39156-5": "bmi",
    "8480-6": "systolic_bp",
    "8462-4": "diastolic_bp",
    "2093-3": "cholesterol",
    "33914-3": "egfr",
    "2345-7": "blood_glucose",
}


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------- readmission


def readmission_gaps(encounters: DataFrame, days: int = READMIT_DAYS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every inpatient stay with the patient's next admission and the gap to it.

    Stays are ordered by start (NULL first), encounter id and batch; the gap
    runs in calendar days from this discharge to the next admission and has
    no lower bound, so overlapping stays count as readmissions.  ``carry``
    names further encounter columns to keep on each stay.
    """
    extra = [c for c in carry if c not in ("patient_id", "encounter_id", "start_datetime", "end_datetime", "batch_id")]
    stays = encounters.where(F.col("class_code") == "IMP").select(
        "patient_id", "encounter_id", "start_datetime", "end_datetime", "batch_id", *extra
    )
    order = [
        F.col("start_datetime").asc_nulls_first(),
        F.col("encounter_id").asc_nulls_first(),
        F.col("batch_id").asc_nulls_first(),
    ]
    nxt = shift_within(stays, ["patient_id"], order, ["start_datetime"], direction=1, prefix="_next_")
    gap = F.datediff(F.to_date("_next_start_datetime"), F.to_date("end_datetime"))
    return nxt.select(
        "patient_id",
        "encounter_id",
        "start_datetime",
        "end_datetime",
        F.col("_next_start_datetime").alias("next_admit"),
        gap.alias("days_to_readmit"),
        F.coalesce(gap <= days, F.lit(False)).alias("readmit_30d"),
        *carry,
    )


def readmission_stats(gaps: DataFrame) -> DataFrame:
    """Per patient: any flagged stay, and the smallest flagged gap."""
    return gaps.groupBy("patient_id").agg(
        F.bool_or("readmit_30d").alias("readmitted_30d"),
        F.min(F.when(F.col("readmit_30d"), F.col("days_to_readmit"))).alias("min_readmit_days"),
    )


def readmitted_patients(patients: DataFrame, gaps: DataFrame) -> DataFrame:
    """Known patients with a 30-day readmission and their shortest flagged gap."""
    flagged = readmission_stats(gaps).where("readmitted_30d")
    return flagged.join(patients.select("patient_id"), "patient_id", "left_semi").select(
        "patient_id", "min_readmit_days"
    )


# ---------------------------------------------------------------- summary


def condition_stats(conditions: DataFrame) -> DataFrame:
    return conditions.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_condition_count"),
        _count_where(F.col("clinical_status") == "active").alias("active_condition_count"),
        F.array_sort(F.collect_set("snomed_display")).alias("condition_list"),
        F.count_distinct("snomed_code").alias("unique_diagnosis_count"),
    )


def encounter_stats(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        _count_where(F.col("class_code") == "IMP").alias("inpatient_count"),
        _count_where(F.col("class_code") == "EMER").alias("emergency_count"),
        _count_where(F.col("class_code") == "AMB").alias("outpatient_count"),
        F.max("start_datetime").alias("last_encounter_date"),
        F.min("start_datetime").alias("first_encounter_date"),
        F.round(F.avg(los_hours(F.col("start_datetime"), F.col("end_datetime"))) / 24, 2).alias("avg_los_days"),
    )


SUMMARY_COLUMNS = [
    "patient_id", "birth_date", "gender", "country", "deceased", "deceased_date", "race", "ethnicity",
    "age", "total_condition_count", "active_condition_count", "condition_list", "unique_diagnosis_count",
    "total_encounters", "inpatient_count", "emergency_count", "outpatient_count", "last_encounter_date",
    "first_encounter_date", "avg_los_days", "readmitted_30d", "min_readmit_days",
]


def patient_summary(patients: DataFrame, conditions: DataFrame, encounters: DataFrame,
                    as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per patient: demographics, age, condition and encounter counts, readmission."""
    base = patients.select(
        "patient_id", "birth_date", "gender", "country", "deceased", "deceased_date", "race", "ethnicity",
        age_years(F.col("birth_date"), as_of).alias("age"),
    )
    joined = (
        base.join(condition_stats(conditions), "patient_id", "left")
        .join(encounter_stats(encounters), "patient_id", "left")
        .join(readmission_stats(readmission_gaps(encounters)), "patient_id", "left")
    )
    zero = {c: 0 for c in ["total_condition_count", "active_condition_count", "unique_diagnosis_count",
                           "total_encounters", "inpatient_count", "emergency_count", "outpatient_count"]}
    return joined.fillna(zero).fillna({"readmitted_30d": False}).select(
        *[F.col(c).cast("int") if c == "min_readmit_days" else F.col(c) for c in SUMMARY_COLUMNS]
    )


# ---------------------------------------------------------------- features


def latest_labs(observations: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Latest numeric value per (patient, feature lab code).

    Latest means the greatest effective time (undated rows last), then the
    greatest observation id, then the greater value.  ``max_by`` keeps it an
    aggregation, reduced map-side for patients with long lab histories.
    """
    codes = codes or LAB_FEATURES
    feature = F.element_at(F.create_map(*[F.lit(x) for kv in codes.items() for x in kv]), F.col("loinc_code"))
    rank = F.struct(
        F.col("effective_datetime").isNotNull(),
        F.col("effective_datetime"),
        F.col("observation_id"),
        F.col("value_quantity"),
    )
    return (
        observations.where(F.col("value_quantity").isNotNull() & F.col("loinc_code").isin(list(codes)))
        .groupBy("patient_id", "loinc_code")
        .agg(F.max_by(F.struct("value_quantity", "effective_datetime"), rank).alias("_latest"))
        .select(
            "patient_id",
            "loinc_code",
            feature.alias("feature"),
            F.col("_latest.value_quantity").alias("value"),
            F.col("_latest.effective_datetime").alias("effective_datetime"),
        )
    )


def lab_columns(labs: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Pivot latest labs to one column per feature (values listed, no discovery pass)."""
    codes = codes or LAB_FEATURES
    return labs.groupBy("patient_id").agg(
        *[F.max(F.when(F.col("loinc_code") == code, F.col("value"))).alias(name) for code, name in codes.items()]
    )


def medication_stats(medications: DataFrame) -> DataFrame:
    return medications.groupBy("patient_id").agg(
        F.count_distinct("medication_id").alias("total_medication_count"),
        _count_where(F.col("status") == "active").alias("active_medication_count"),
        _count_where(F.col("is_chronic")).alias("chronic_medication_count"),
        F.count_distinct("rxnorm_code").alias("unique_medication_count"),
    )


def procedure_stats(procedures: DataFrame) -> DataFrame:
    return procedures.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_procedure_count"),
        _count_where(matches_any(F.col("snomed_display"), SURGICAL_WORDS)).alias("surgical_procedure_count"),
        F.bool_or(matches_any(F.col("snomed_display"), DIALYSIS_WORDS)).alias("has_dialysis"),
    )


def risk_flags(df: DataFrame) -> DataFrame:
    """Clinical threshold flags; a NULL input gives a NULL flag."""
    return df.withColumns(
        {
            "is_diabetic": F.col("hba1c") >= 6.5,
            "is_obese": F.col("bmi") >= 30,
            "is_hypertensive": F.col("systolic_bp") >= 140,
            "has_ckd": F.col("egfr") < 60,
            "is_elderly": F.col("age") >= 65,
        }
    )


FEATURE_COLUMNS = [
    "patient_id", "age", "gender", "country", "active_condition_count", "unique_diagnosis_count",
    "total_encounters", "inpatient_count", "emergency_count", "avg_los_days", "readmitted_30d",
    "total_medication_count", "active_medication_count", "chronic_medication_count", "unique_medication_count",
    *LAB_FEATURES.values(), "total_procedure_count", "surgical_procedure_count", "has_dialysis",
    "is_diabetic", "is_obese", "is_hypertensive", "has_ckd", "is_elderly",
]


def patient_features(summary: DataFrame, medications: DataFrame, observations: DataFrame,
                     procedures: DataFrame) -> DataFrame:
    """Model-ready row per patient: summary counts, medications, latest labs, procedures, flags."""
    base = summary.select(
        "patient_id", "age", "gender", "country", "active_condition_count", "unique_diagnosis_count",
        "total_encounters", "inpatient_count", "emergency_count", "avg_los_days", "readmitted_30d",
    )
    joined = (
        base.join(medication_stats(medications), "patient_id", "left")
        .join(lab_columns(latest_labs(observations)), "patient_id", "left")
        .join(procedure_stats(procedures), "patient_id", "left")
    )
    zero = {c: 0 for c in ["total_medication_count", "active_medication_count", "chronic_medication_count",
                           "unique_medication_count", "total_procedure_count", "surgical_procedure_count"]}
    return risk_flags(joined.fillna(zero).fillna({"has_dialysis": False})).select(*FEATURE_COLUMNS)


# ---------------------------------------------------------------- population


def condition_prevalence(conditions: DataFrame, summary: DataFrame) -> DataFrame:
    """Distinct patients per diagnosis and their share of all summarised patients."""
    total = summary.select(F.count(F.lit(1))).scalar()
    return (
        conditions.where(F.col("snomed_display").isNotNull())
        .groupBy("snomed_code", "snomed_display")
        .agg(F.count_distinct("patient_id").alias("patient_count"))
        .withColumn("prevalence_pct", percent(F.col("patient_count"), total))
    )


def encounter_volume_monthly(encounters: DataFrame) -> DataFrame:
    return (
        encounters.groupBy(year_month(F.col("start_datetime")).alias("year_month"), "class_code")
        .agg(F.count(F.lit(1)).alias("encounter_count"))
    )


def readmission_by_condition(conditions: DataFrame, summary: DataFrame,
                             min_patients: int = MIN_CONDITION_PATIENTS) -> DataFrame:
    """Readmission rate per active diagnosis with enough patients.

    ``readmitted_count`` counts joined condition rows, not patients, so the
    rate can exceed 100 when a patient lists a diagnosis more than once.
    """
    active = conditions.where(F.col("clinical_status") == "active").select(
        "patient_id", "snomed_code", "snomed_display"
    )
    joined = active.join(summary.select("patient_id", "readmitted_30d"), "patient_id", "inner")
    return (
        joined.groupBy("snomed_code", "snomed_display")
        .agg(
            F.count_distinct("patient_id").alias("patient_count"),
            _count_where(F.col("readmitted_30d")).alias("readmitted_count"),
        )
        .where(F.col("patient_count") >= min_patients)
        .withColumn("readmission_rate_pct", percent(F.col("readmitted_count"), F.col("patient_count")))
    )


def cohort_kpis(features: DataFrame) -> DataFrame:
    return features.agg(
        F.count(F.lit(1)).alias("patients"),
        _count_where(F.col("readmitted_30d")).alias("readmitted"),
        _count_where(F.col("is_diabetic")).alias("diabetic"),
        _count_where(F.col("is_obese")).alias("obese"),
        _count_where(F.col("has_dialysis")).alias("dialysis"),
    ).select(
        "patients", "readmitted", percent(F.col("readmitted"), F.col("patients")).alias("readmission_rate_pct"),
        "diabetic", "obese", "dialysis",
    )


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank; a top-k report.

    ``limit`` after ``orderBy`` plans a TakeOrderedAndProject (per-partition
    top-n, then a merge), so ranking the survivors only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def medication_totals(medications: DataFrame) -> DataFrame:
    return medications.agg(
        F.count(F.lit(1)).alias("total"),
        _count_where(F.col("status") == "active").alias("active"),
        _count_where(F.col("is_chronic")).alias("chronic"),
    )


# What the population overview counts, and the feature that says it of a patient.
POPULATION_FLAGS = {"readmitted": "readmitted_30d", "diabetic": "is_diabetic", "obese": "is_obese",
                    "hypertensive": "is_hypertensive", "ckd": "has_ckd", "dialysis": "has_dialysis"}


def age_band(age: Column) -> Column:
    """Ten years as text, such as ``40-49``; ``90+`` from 90 on, ``unknown`` without an age."""
    decade = F.floor(age / 10) * 10
    return F.when(age >= 90, "90+").when(age >= 0, F.concat_ws("-", decade, decade + 9)).otherwise("unknown")


def population_health(features: DataFrame) -> DataFrame:
    """Patients by ten-year age band and gender, their share of all, and how many were readmitted or are at risk."""
    total = features.select(F.count(F.lit(1))).scalar()
    return features.groupBy(age_band(F.col("age")).alias("age_band"), F.coalesce(F.lower("gender"), F.lit("unknown")).alias("gender")).agg(
        F.count(F.lit(1)).alias("patients"), *[_count_where(F.col(flag)).alias(name) for name, flag in POPULATION_FLAGS.items()]
    ).select("age_band", "gender", "patients", (F.col("patients") / total).alias("patient_share"), *POPULATION_FLAGS)

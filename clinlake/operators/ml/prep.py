"""Model input preparation: encoding, exact median imputation, stratified split, class weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.ordered import running_sum_within, sequence_within
from clinlake.session import checkpointed

# The 26 model features, in model order.
FEATURES = [
    "age", "active_condition_count", "unique_diagnosis_count", "total_encounters", "inpatient_count",
    "emergency_count", "avg_los_days", "total_medication_count", "active_medication_count",
    "chronic_medication_count", "hba1c", "bmi", "systolic_bp", "diastolic_bp", "cholesterol", "egfr",
    "blood_glucose", "total_procedure_count", "surgical_procedure_count", "has_dialysis", "is_diabetic",
    "is_obese", "is_hypertensive", "has_ckd", "is_elderly", "gender_encoded",
]
FLAGS = ["has_dialysis", "is_diabetic", "is_obese", "is_hypertensive", "has_ckd", "is_elderly"]
NUMERIC = FEATURES[:19]
LABEL = "readmitted_30d"
UNKNOWN_GENDER = "unknown"
SEED = 42
TEST_FRACTION = 0.2


def gender_index(features: DataFrame) -> DataFrame:
    """(gender, gender_encoded): position of each gender (NULL as 'unknown') in binary string order."""
    genders = features.select(F.coalesce("gender", F.lit(UNKNOWN_GENDER)).alias("gender")).distinct()
    return genders.select("gender", (F.row_number().over(Window.orderBy("gender")) - 1).cast("int")
                          .alias("gender_encoded"))


def encode(features: DataFrame, genders: DataFrame) -> DataFrame:
    """Replace gender by its index and the six flags by 0/1 (NULL as 0)."""
    keyed = features.withColumn("_g", F.coalesce("gender", F.lit(UNKNOWN_GENDER)))
    joined = keyed.join(genders.withColumnRenamed("gender", "_g"), "_g", "left").drop("_g")
    return joined.withColumns({f: F.coalesce(F.col(f), F.lit(False)).cast("int") for f in FLAGS})


def encode_features(features: DataFrame) -> DataFrame:
    return encode(features, gender_index(features)).select("patient_id", "gender_encoded", *FLAGS)


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, median, filled): exact median of non-NULL values, mean of the middle two when even.

    Values are counted per (feature, value) first (combined map-side, so a
    value shared by most rows is one row), then a range-partitioned running
    count finds the one or two middle values.  No task holds a whole column.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                        for c in cols])))
    counts = long.groupBy("feature").agg(F.count("value").alias("n"), F.count(F.lit(1)).alias("rows"))
    per_value = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("k"))
    cum = running_sum_within(per_value, ["feature"], [F.col("value").asc()], "k", "upto")
    low_pos, high_pos = F.floor((F.col("n") + 1) / 2), F.ceil((F.col("n") + 1) / 2)

    def covers(pos: Column) -> Column:
        return (F.col("upto") - F.col("k") < pos) & (pos <= F.col("upto"))

    mids = cum.join(counts, "feature").where(covers(low_pos) | covers(high_pos)).groupBy("feature").agg(
        F.avg(F.when(covers(low_pos), F.col("value"))).alias("_lo"),
        F.avg(F.when(covers(high_pos), F.col("value"))).alias("_hi"),
    ).select("feature", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return counts.join(mids, "feature", "left").select(
        "feature", "median", (F.col("rows") - F.col("n")).alias("filled"), order[F.col("feature")].alias("_pos")
    ).orderBy("_pos").drop("_pos")


def impute(df: DataFrame, medians: dict[str, float | None], cols: list[str]) -> DataFrame:
    """Fill NULLs of ``cols`` with fitted medians.

    The medians are part of the fitted model (one number per feature), so
    they enter the plan as literals.
    """
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double"))
                           for c in cols})


def split_key(seed: int = SEED) -> Column:
    """Deterministic per-patient sort key for sampling, independent of partitioning."""
    return F.xxhash64(F.lit(seed), F.col("patient_id"))


def stratified_split(features: DataFrame, label: str = LABEL, test_fraction: float = TEST_FRACTION,
                     seed: int = SEED) -> DataFrame:
    """(patient_id, label, split): exactly round(test_fraction * n) test patients per label value."""
    labelled = features.select("patient_id", F.coalesce(F.col(label), F.lit(False)).cast("int").alias("label"))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ranked = sequence_within(labelled.withColumn("_k", split_key(seed)), ["label"],
                             [F.col("_k").asc(), F.col("patient_id").asc()], out="_pos", rows_distinct=True)
    return ranked.join(sizes, "label").select(
        "patient_id", "label",
        F.when(F.col("_pos") <= F.round(F.col("n") * test_fraction), "test").otherwise("train").alias("split"),
    )


def class_weights(split: DataFrame) -> DataFrame:
    """Weight 1 for negatives and negatives/positives for positives, over the train side."""
    train = split.where(F.col("split") == "train")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    neg = train.where("label = 0").select(F.count(F.lit(1))).scalar()
    pos = train.where("label = 1").select(F.count(F.lit(1))).scalar()
    return counts.select(
        "label", "rows",
        F.when(F.col("label") == 0, F.lit(1.0)).otherwise(F.try_divide(neg.cast("double"), pos)).alias("weight"),
    )


def feature_drift(known: DataFrame, new: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """How far the values of each feature in ``new`` are from those in ``known``.

    ``distance`` is the greatest difference, over all values, of the shares of non-null values up to it (Kolmogorov-Smirnov).
    Equal values are counted first; a running sum of whole numbers over the different ones then gives it exactly.
    """
    cols = cols or NUMERIC

    def counted(group: DataFrame, name: str, other: str) -> DataFrame:
        long = group.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])))
        return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias(name)).withColumn(other, F.lit(0).cast("long"))

    both = checkpointed(counted(known, "known", "new").unionByName(counted(new, "new", "known")).groupBy("feature", "value").agg(
        F.sum("known").alias("known"), F.sum("new").alias("new")))
    totals = both.groupBy("feature").agg(*[total for g in ("known", "new") for total in (
        F.sum(g).alias(f"{g}_rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(g))), F.lit(0)).alias(f"{g}_values"))])
    exact = "decimal(38,0)"
    step = F.col("known") * F.col("new_values").cast(exact) - F.col("new") * F.col("known_values").cast(exact)
    steps = both.where(F.col("value").isNotNull()).join(totals, "feature").select("feature", "value", step.cast(exact).alias("step"))
    gaps = running_sum_within(steps, ["feature"], [F.col("value").asc()], "step", "gap").groupBy("feature").agg(
        F.max(F.abs("gap")).alias("gap"))
    features = known.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    size = F.col("known_values").cast("double") * F.col("new_values")

    def missing(group: str) -> Column:
        return F.try_divide(F.col(f"{group}_rows") - F.col(f"{group}_values"), F.col(f"{group}_rows")).alias(f"{group}_missing")

    return features.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", missing("known"), missing("new"), F.try_divide(F.col("gap").cast("double"), size).alias("distance"))

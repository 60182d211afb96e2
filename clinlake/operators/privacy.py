"""Masking of personal columns by policy, and column tagging.

Hashes are unsalted SHA-256 of the value's text, so equal values hash alike
and joins on hashed columns still match; that also means a hashed name can be
confirmed by guessing, so masked tables are pseudonymised, not anonymous.
Pass ``salt`` to hash ``salt || value`` instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.clinical import sha256_hex

PERSONAL_TAGS = ("pii", "fadp_sensitive")


@dataclass
class TablePolicy:
    hash: list[str] = field(default_factory=list)
    suppress: list[str] = field(default_factory=list)


def policy_from_rows(policy: DataFrame) -> dict[str, TablePolicy]:
    """Read a (table_name, column_name, method) policy table into per-table rules.

    The policy is configuration of a few rows per table, so it is read to the
    driver and compiled into one ``select`` per table.
    """
    rules: dict[str, TablePolicy] = {}
    for row in policy.dropDuplicates(["table_name", "column_name"]).collect():
        rule = rules.setdefault(row["table_name"], TablePolicy())
        target = rule.hash if row["method"] == "hash" else rule.suppress if row["method"] == "suppress" else None
        if target is not None and row["column_name"] not in target:
            target.append(row["column_name"])
    return rules


def hash_columns(df: DataFrame, cols: list[str], salt: str | None = None) -> DataFrame:
    """Replace present columns by their SHA-256 hex; absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    value = (lambda c: F.concat(F.lit(salt), F.col(c).cast("string"))) if salt else (lambda c: F.col(c))
    return df.withColumns({c: sha256_hex(value(c)) for c in present})


def suppress_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.drop(*[c for c in cols if c in df.columns])


def tag_columns(df: DataFrame, cols: list[str], tags: tuple[str, ...] = PERSONAL_TAGS,
                comment: str | None = None) -> DataFrame:
    """Attach tags (and a comment) to column metadata; Parquet keeps it on write."""
    meta = {"tags": list(tags)}
    if comment:
        meta["comment"] = comment
    return df.select(*[F.col(c).alias(c, metadata=meta) if c in cols else F.col(c) for c in df.columns])


def apply_policy(df: DataFrame, rule: TablePolicy | None, salt: str | None = None) -> DataFrame:
    """Hash and drop columns per the table's rule, then tag what was hashed."""
    if rule is None:
        return df
    masked = suppress_columns(hash_columns(df, rule.hash, salt), rule.suppress)
    return tag_columns(masked, [c for c in rule.hash if c in masked.columns])


def pseudonymise_key(df: DataFrame, key: str = "patient_id", out: str = "patient_key") -> DataFrame:
    """Replace the key by its SHA-256 hex, keeping it first."""
    rest = [c for c in df.columns if c != key]
    return df.select(sha256_hex(F.col(key)).alias(out), *rest)


DEMOGRAPHICS = ("birth_date", "gender", "country", "race", "ethnicity")


def shared_demographics(summary: DataFrame) -> DataFrame:
    """For each row, how many have the same demographics, and how many if only the year of birth is known.

    1 means that the patient can be singled out without a name.  Nulls count as equal.  Groups are counted before they are
    joined back, so that a group of any size is combined within tasks first and Spark can split it in the join.
    """
    rows = summary.select("patient_id", *DEMOGRAPHICS, F.substring("birth_date", 1, 4).alias("birth_year"))
    for keys, name in ((DEMOGRAPHICS, "same_demographics"), (("birth_year", *DEMOGRAPHICS[1:]), "same_birth_year")):
        sizes = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias(name))
        match = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        rows = rows.join(sizes, match).drop(*[f"_{k}" for k in keys])
    return rows.select("patient_id", "same_demographics", "same_birth_year")


# What each level of a release tells of a patient, from fine to coarse.
RELEASE_LEVELS = (
    ("year", "gender", "country", "race", "ethnicity"),
    ("decade", "gender", "country", "race", "ethnicity"),
    ("decade", "gender", "country"),
    ("decade", "gender"),
)


def k_anonymous_levels(people: DataFrame, k: int) -> DataFrame:
    """The number of patients with each finest description, and the first level at which they can be released, or null.

    At each level, those are released whose description at least ``k`` of the patients left share.  Coarser descriptions
    follow from the finest, so only that table of counts is worked on, not the patients.
    """
    groups = people.groupBy(*RELEASE_LEVELS[0]).agg(F.count(F.lit(1)).alias("patients")).withColumns({
        "decade": F.concat(F.substring("year", 1, 3), F.lit("0s")), "level": F.lit(None).cast("int")})
    for level, keys in enumerate(RELEASE_LEVELS, 1):
        left = F.sum(F.when(F.col("level").isNull(), F.col("patients"))).over(Window.partitionBy(*keys))
        groups = groups.withColumn("level", F.coalesce("level", F.when(left >= k, level)))
    return groups


def k_anonymous_release(people: DataFrame, levels: DataFrame) -> DataFrame:
    """``people`` who can be released, each described as their level in ``levels`` allows; the others are withheld.

    ``people`` has ``year``, ``gender``, ``country``, ``race`` and ``ethnicity`` besides the columns to release as they are.
    """
    finest = RELEASE_LEVELS[0]
    released = levels.where(F.col("level").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in finest], "decade", "level")
    rows = people.join(released, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in finest]))

    def told(column: str) -> Column:
        return F.when(F.col("level").isin([n for n, keys in enumerate(RELEASE_LEVELS, 1) if column in keys]), F.col(column))

    return rows.select("level", F.coalesce(told("year"), told("decade")).alias("born"), *[told(c).alias(c) for c in finest[1:]],
                       *[c for c in people.columns if c not in finest])

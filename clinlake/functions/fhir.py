"""Column helpers for reading FHIR JSON with native Spark expressions.

Every helper maps Columns to a Column, so flattening stays inside the JVM and
Catalyst can prune and push down around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reference prefix removed from every FHIR reference before it is used as a key.
UUID_PREFIX = "urn:uuid:"
# Follows a document in the array that it is parsed in.
END = "end of document"


def wrapped_document(raw: Column | str) -> Column:
    """The text parsed as the only element of a JSON array (a variant), NULL if it does not parse.

    A last element that must follow the document directly shows whether other
    content trails it; duplicate keys break the variant parse.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f', "{END}"]')))


def materialise(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` plus column ``name`` computed once per row.

    The value is produced by a one-row generator, which the optimizer cannot
    inline into later expressions, so an expensive value (a JSON parse) used
    several times downstream is still computed once.
    """
    packed = F.struct(*[F.col(c) for c in df.columns], value.alias(name))
    return df.select(F.inline(F.array(packed)))


def with_wrapped(df: DataFrame, text: str, name: str = "_w") -> DataFrame:
    """``df`` plus its ``text`` column parsed once (``wrapped_document``) as column ``name``."""
    return materialise(df, name, wrapped_document(text))


def single_object(raw: Column | str, wrapped: Column) -> Column:
    """True when ``wrapped`` (see ``wrapped_document``) holds exactly one JSON object."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    last = F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == END, F.lit(False))
    return raw.rlike(r"^\s*\{") & last & F.try_variant_get(wrapped, "$[2]", "variant").isNull()


def json_object_ok(raw: Column | str) -> Column:
    """True when the text parses as exactly one JSON object.

    Truncated text, trailing garbage, duplicate keys and non-object values are
    all rejected.
    """
    return single_object(raw, wrapped_document(raw)).alias("json_ok")


def reference_id(ref: Column) -> Column:
    """FHIR reference text with every ``urn:uuid:`` removed; '' when missing."""
    return F.replace(F.coalesce(ref, F.lit("")), F.lit(UUID_PREFIX), F.lit(""))


def pick_coding(codings: Column, system_word: str, fallback_first: bool = False) -> Column:
    """First coding whose lower-cased system contains ``system_word``.

    With ``fallback_first`` the first coding of any system is used when none
    matches.  The result is a (system, code, display) struct or NULL.
    """
    match = F.get(
        F.filter(codings, lambda c: F.coalesce(F.lower(c["system"]).contains(system_word), F.lit(False))),
        0,
    )
    return F.coalesce(match, F.get(codings, 0)) if fallback_first else match


def first_coding(concept: Column) -> Column:
    """First coding of a CodeableConcept; NULL for an empty or missing list."""
    return F.get(concept["coding"], 0)


def first_concept_coding(concepts: Column) -> Column:
    """First coding of the first CodeableConcept in a list."""
    return first_coding(F.get(concepts, 0))


def lenient_double(text: Column) -> Column:
    """A JSON number or numeric string as double, otherwise NULL."""
    return F.when(text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), text.try_cast("double"))


def parse_instant(text: Column) -> Column:
    """ISO 8601 text as a UTC instant; offsets applied, date-only is midnight; NULL without a date."""
    return F.when(text.rlike(r"^\s*\d{4}(-|\s*$)"), F.try_to_timestamp(text))


def parse_written_date(text: Column) -> Column:
    """The calendar date as written (first ten characters), with no zone shift."""
    return F.substring(text, 1, 10).try_cast("date")

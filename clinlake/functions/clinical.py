"""Scalar clinical and reporting helpers (Column in, Column out)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Procedure display words that mark a surgical procedure.
SURGICAL_WORDS = ("surgery", "surgical", "operation", "excision", "repair", "replacement")
# Procedure display words that mark dialysis.
DIALYSIS_WORDS = ("dialysis", "hemodialysis", "haemodialysis")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def age_years(birth: Column, as_of: str | dt.date) -> Column:
    """Whole years from a ``yyyy-MM-dd`` birth date to ``as_of``; NULL otherwise."""
    born = F.try_to_date(birth, "yyyy-MM-dd")
    return F.floor(F.months_between(F.lit(as_date(as_of)), born) / 12).cast("int")


def los_hours(start: Column, end: Column) -> Column:
    """Stay length in hours from whole-second instants."""
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / 3600.0


def year_month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def matches_any(text: Column, words: tuple[str, ...]) -> Column:
    """Case-insensitive substring match against any word; NULL text is false."""
    low = F.lower(text)
    hit = F.lit(False)
    for word in words:
        hit = hit | low.contains(word)
    return F.coalesce(hit, F.lit(False))


def percent(numerator: Column, denominator: Column) -> Column:
    """round(n / d * 100, 2); NULL when the denominator is 0 or NULL."""
    return F.round(F.try_divide(numerator, denominator) * 100.0, 2)


def sha256_hex(value: Column) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 text; NULL stays NULL."""
    return F.sha2(value.cast("string"), 256)

"""Order-dependent operators that stay balanced when one key is huge.

A window partitioned by patient sends all of a patient's rows to one task.
One intensive-care patient can hold a large share of all observations, so
the operators here first range-partition on (key, order), which splits a hot
key across many slices, work inside each slice, and then stitch the slices of
one key together through a small per-(key, slice) table.

Range partitioning cannot split rows that are exact copies of each other, so
``sequence_within`` and ``shift_within`` first collapse copies into one row
with a count (combined map-side), order the distinct rows, and expand the
copies again at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import checkpointed

SLICE = "_slice"
COPIES = "_copies"
CHUNK = 100_000


def _ranged(df: DataFrame, keys: list[str], order: list[Column], cuts: int | None = None) -> DataFrame:
    """Range-partition by (keys, order) and tag each row with its slice number.

    Slice numbers grow with the sort order, so the slices of one key are
    consecutive and ordered.  The result is stored: range boundaries come from
    a sample, so two evaluations could cut the same rows differently.

    That sample goes to the driver.  ``cuts`` limits it to the first so many columns of ``order``, for an order that
    ends in long texts; rows that are equal in those columns then share a slice.
    """
    return checkpointed(df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], *order[:cuts]).withColumn(
        SLICE, F.spark_partition_id()
    ))


def _renamed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Give the join side fresh key names so both sides of a self-join stay distinct."""
    return df.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys + [SLICE])],
                     *[c for c in df.columns if c not in keys and c != SLICE])


def _key_match(left: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(F.col(f"_r{i}")) for i, k in enumerate(keys + [SLICE])])


def _sequence_distinct(df: DataFrame, keys: list[str], order: list[Column], out: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... within each key in ``order`` (rows assumed distinct)."""
    ranged = _ranged(df, keys, order)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(SLICE, *keys).orderBy(*order)))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = _renamed(
        ranged.groupBy(*keys, SLICE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n"),
        keys,
    )
    joined = local.join(offsets, _key_match(local, keys))
    return joined.select(
        *[local[c] for c in df.columns], (F.col("_offset") + local["_local"]).cast("int").alias(out)
    )


def _shift_distinct(df: DataFrame, keys: list[str], order: list[Column], cols: list[str],
                    direction: int = -1, prefix: str = "_prev_", cuts: int | None = None) -> DataFrame:
    """Attach the previous (``direction=-1``) or next (``+1``) row's ``cols`` within each key.

    New columns are named ``prefix + col``.  Inside a slice this is ``lag`` or
    ``lead``; the row at a slice edge takes its neighbour from the nearest
    slice of the same key.
    """
    ranged = _ranged(df, keys, order, cuts)
    w = Window.partitionBy(SLICE, *keys).orderBy(*order)
    shift = F.lag if direction < 0 else F.lead
    edge_pos = F.lit(1) if direction < 0 else F.col("_cnt")
    local = ranged.select(
        "*",
        *[shift(c).over(w).alias(prefix + c) for c in cols],
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(SLICE, *keys)).alias("_cnt"),
    )
    # The row each slice hands to its neighbour: its last row going forward,
    # its first row going backward.
    hand_over = local.where(F.col("_pos") == (F.col("_cnt") if direction < 0 else F.lit(1))).select(
        *keys, SLICE, F.struct(*[F.col(c) for c in cols]).alias("_edge")
    )
    neighbour = Window.partitionBy(*keys).orderBy(SLICE)
    carried = _renamed(
        hand_over.select(
            *keys, SLICE, (F.lag if direction < 0 else F.lead)("_edge").over(neighbour).alias("_carry")
        ),
        keys,
    )
    joined = local.join(carried, _key_match(local, keys), "left")
    at_edge = local["_pos"] == edge_pos
    return joined.select(
        *[local[c] for c in df.columns],
        *[F.when(at_edge, F.col("_carry")[c]).otherwise(local[prefix + c]).alias(prefix + c) for c in cols],
    )


def running_sum_within(df: DataFrame, keys: list[str], order: list[Column], value: str,
                       out: str, cuts: int | None = None) -> DataFrame:
    """Cumulative sum of ``value`` within each key in ``order`` (current row included)."""
    ranged = _ranged(df, keys, order, cuts)
    w = Window.partitionBy(SLICE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(w))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = _renamed(
        ranged.groupBy(*keys, SLICE)
        .agg(F.sum(value).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n"),
        keys,
    )
    joined = local.join(offsets, _key_match(local, keys))
    return joined.select(*[local[c] for c in df.columns], (F.col("_offset") + local["_local"]).alias(out))


def collapse_copies(df: DataFrame) -> DataFrame:
    """Exact copies as one row with their number in ``_copies`` (a combining aggregation)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, index: str, chunk: int = CHUNK) -> DataFrame:
    """One row per copy again, numbered 1..``_copies`` in ``index``.

    Numbers are made ``chunk`` at a time, so no row holds a long list of them.
    """
    begins = F.explode(F.sequence(F.lit(1), F.col(COPIES), F.lit(chunk)))
    return df.withColumn("_from", begins).withColumn(index, F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_from") + chunk - 1, F.col(COPIES))))).drop("_from")


def sequence_within(df: DataFrame, keys: list[str], order: list[Column], out: str = "seq",
                    rows_distinct: bool = False) -> DataFrame:
    """Number rows 1, 2, ... within each key in ``order``; exact copies get consecutive numbers.

    ``rows_distinct`` skips the copy collapse when the caller knows no two rows are equal.
    """
    if rows_distinct:
        return _sequence_distinct(df, keys, order, out)
    cols = df.columns
    counted = running_sum_within(collapse_copies(df), keys, order, COPIES, "_upto")
    expanded = expand_copies(counted, "_k")
    return expanded.select(*cols, (F.col("_upto") - F.col(COPIES) + F.col("_k")).cast("int").alias(out))


def shift_within(df: DataFrame, keys: list[str], order: list[Column], cols: list[str],
                 direction: int = -1, prefix: str = "_prev_", rows_distinct: bool = False,
                 cuts: int | None = None) -> DataFrame:
    """Attach the previous (``direction=-1``) or next (``+1``) row's ``cols`` within each key.

    New columns are named ``prefix + col``.  The neighbour of a copy inside a
    group of exact copies is another copy, so only the first (or last) copy
    takes its neighbour from the adjacent distinct row.  ``rows_distinct``
    skips the copy collapse when the caller knows no two rows are equal.  ``cuts``: see ``_ranged``.
    """
    if rows_distinct:
        return _shift_distinct(df, keys, order, cols, direction, prefix, cuts)
    base = df.columns
    shifted = _shift_distinct(collapse_copies(df), keys, order, cols, direction, prefix, cuts)
    expanded = expand_copies(shifted, "_k")
    edge = (F.col("_k") == 1) if direction < 0 else (F.col("_k") == F.col(COPIES))
    return expanded.select(
        *base, *[F.when(edge, F.col(prefix + c)).otherwise(F.col(c)).alias(prefix + c) for c in cols]
    )


def as_of_within(facts: DataFrame, moments: DataFrame, keys: list[str], time: str, sums: list[str],
                 lasts: list[str] | None = None) -> DataFrame:
    """``moments`` with what was known of their key by then: totals of ``sums`` and latest non-null ``lasts``.

    ``facts`` has at most one row per key and time.  Facts at the very time of a moment count, unless its
    boolean column ``before`` is true.  Facts and moments are sorted together once, so no pairs of them are made.
    """
    lasts = lasts or []
    own = [c for c in moments.columns if c not in (*keys, time)]
    marked = moments.select(*keys, time, F.when(F.col("before"), -1).otherwise(1).alias("_side"),
                            F.struct(*own).alias("_moment"))
    events = facts.select(*keys, time, F.lit(0).alias("_side"), *sums, *lasts)
    order = [F.col(time).asc_nulls_first(), F.col("_side").asc()]
    ranged = _ranged(events.unionByName(marked, allowMissingColumns=True), keys, order)
    upto = Window.partitionBy(SLICE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(*keys, time, SLICE, "_moment", *[F.sum(c).over(upto).alias(c) for c in sums],
                          *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in lasts]).where("_moment is not null")
    place = F.struct(time, "_side")
    ends = ranged.groupBy(*keys, SLICE).agg(*[F.sum(c).alias(c) for c in sums], *[
        F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in lasts])
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = _renamed(ends.select(*keys, SLICE, *[F.sum(c).over(before).alias(f"_before_{c}") for c in sums],
                                   *[F.last(c, ignorenulls=True).over(before).alias(f"_before_{c}") for c in lasts]), keys)
    joined = local.join(carried, _key_match(local, keys), "left")
    zero = F.lit(0)
    return joined.select(
        *[local[k] for k in keys], local[time], "_moment.*",
        *[(F.coalesce(local[c], zero) + F.coalesce(F.col(f"_before_{c}"), zero)).alias(c) for c in sums],
        *[F.coalesce(local[c], F.col(f"_before_{c}")).alias(c) for c in lasts])

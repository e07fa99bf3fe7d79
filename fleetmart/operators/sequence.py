"""Ordered scans per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(aircraft)`` sends every row of an aircraft to one
task, so an aircraft holding a third of all flights would make one task read a
third of the table.  These operators partition by ``(key, time bucket)``
instead.  Each bucket is scanned locally; what a bucket needs from earlier
buckets (a running total, a running maximum, the last row) comes from a small
per-bucket summary with one row per key and bucket, scanned per key, and joined
back.  The summary grows with the time span, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.time import MICROS_PER_DAY


def bucket_of(order_value: Column, width: int = MICROS_PER_DAY) -> Column:
    """Bucket number of a numeric order value (e.g. microseconds) of width ``width``."""
    return F.floor(order_value / F.lit(width)).cast("long")


_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    specs: Sequence[tuple[str, str, str, bool]],
    *,
    bucket: str,
) -> DataFrame:
    """Several independent running aggregates in one scan.

    Each spec ``(value, how, name, strict)`` adds ``name``: the ``how`` (sum,
    max or min) of ``value`` over rows of the same ``keys`` whose numeric
    ``order`` is below (``strict``) or at most the row's own.  All specs share
    one sort per (key, bucket) and one per-bucket summary.

    ``bucket`` is a column that is non-decreasing in ``order`` (see
    :func:`bucket_of`).  Keys must be non-null.  A sum over no rows is 0, a
    max or min over no rows is null.
    """
    keys = list(keys)
    base = Window.partitionBy(*keys, bucket).orderBy(order)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    local_cols, summary_cols, offset_cols = [], [], []
    for i, (value, how, _, strict) in enumerate(specs):
        agg = _AGGS[how]
        frame = base.rangeBetween(Window.unboundedPreceding, -1 if strict else Window.currentRow)
        local_cols.append(agg(F.col(value)).over(frame).alias(f"_loc{i}"))
        summary_cols.append(agg(F.col(value)).alias(f"_b{i}"))
        offset_cols.append(agg(F.col(f"_b{i}")).over(before).alias(f"_off{i}"))
    per_bucket = df.groupBy(*keys, bucket).agg(*summary_cols)
    offsets = per_bucket.select(*keys, bucket, *offset_cols)
    out = df.select("*", *local_cols).join(offsets, on=[*keys, bucket], how="left")
    for i, (_, how, name, _) in enumerate(specs):
        loc, off = F.col(f"_loc{i}"), F.col(f"_off{i}")
        if how == "sum":
            combined = F.coalesce(loc, F.lit(0)) + F.coalesce(off, F.lit(0))
        elif how == "max":
            combined = F.greatest(loc, off)
        else:
            combined = F.least(loc, off)
        out = out.withColumn(name, combined)
    return out.drop(*[f"_loc{i}" for i in range(len(specs))], *[f"_off{i}" for i in range(len(specs))])


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    how: str,
    name: str,
    *,
    strict: bool,
    bucket: str,
) -> DataFrame:
    """Add ``name``: the sum, max or min of ``value`` over rows of the same ``keys``
    whose numeric ``order`` is below (``strict``) or at most the row's own.
    See :func:`running_aggregates`."""
    return running_aggregates(df, keys, order, [(value, how, name, strict)], bucket=bucket)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *,
    bucket: str,
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value of the row just before
    in ``order`` (ascending, nulls first) among rows of the same ``keys``.

    ``bucket`` must be non-decreasing in ``order``.  The first row of a key gets
    nulls; ``_has_previous`` tells that apart from a previous row holding null.
    """
    keys, order, values = list(keys), list(order), list(values)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    local_w = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    follows = F.lag(F.lit(True), 1, False).over(local_w)
    final = ~F.lead(F.lit(True), 1, False).over(local_w)
    scanned = df.select(
        "*", *[F.lag(v).over(local_w).alias(f"_lag_{v}") for v in values], follows.alias("_follows"), final.alias("_final")
    )
    # The last row of each bucket comes from the same scan, so whole rows are shuffled only
    # once, provided that ``df`` is already filtered to rows with keys.
    last_in_bucket = scanned.where("_final").select(*keys, bucket, packed.alias("_last_v"))
    carry = last_in_bucket.select(
        *keys, bucket, F.lag("_last_v").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_carry")
    )
    out = scanned.join(carry, on=[*keys, bucket], how="left")
    return out.select(
        *df.columns,
        *[F.when(F.col("_follows"), F.col(f"_lag_{v}")).otherwise(F.col(f"_carry.{v}")).alias(prefix + v) for v in values],
        (F.col("_follows") | F.col("_carry").isNotNull()).alias("_has_previous"),
    )

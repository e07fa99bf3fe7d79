"""Keeping one row per key and measuring key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (nulls form one key): the row that sorts first by ``order``.

    ``order`` defaults to the remaining columns in table order, compared
    ascending with nulls first, so the survivor never depends on read order.
    The choice is a ``min`` over a struct, which Spark pre-aggregates before the
    shuffle: a key holding a large share of the rows costs one small partial
    result per task, never one oversized group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    tail = [c for c in rest if c not in order]
    packed = F.struct(*[F.col(c) for c in order + tail])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"_best.{k}").alias(k) for k in df.columns])


#: Rows without a key are ordered in so many groups.
UNKEYED_GROUPS = 64


def flag_first(df: DataFrame, key: str, name: str) -> DataFrame:
    """All rows of ``df`` with ``name``: whether :func:`keep_first` keeps this row of its ``key``.

    Whole rows are shuffled once.  Rows without a key may be a large share of a table, so
    they are ordered in several groups, and only the one that sorts first of all is kept.
    """
    row = F.struct(*df.columns)
    least = df.where(F.col(key).isNull()).agg(F.min(row).alias("_least"))
    group = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(UNKEYED_GROUPS)))
    ordered = Window.partitionBy(key, group).orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])
    placed = df.withColumn("_place", F.row_number().over(ordered)).crossJoin(least)
    first = (F.col("_place") == 1) & (F.col(key).isNotNull() | (row == F.col("_least")))
    return placed.select(*df.columns, first.alias(name))


def keep_latest(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``, the last by ``order`` and then by the other columns.
    Rows without a key all stay."""
    tail = [c for c in df.columns if c != key and c not in order]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order, *tail)).alias("_best"))
    latest = best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])
    return latest.union(df.where(F.col(key).isNull()))


def surplus_rows(df: DataFrame, key: str) -> DataFrame:
    """One row: ``rows`` and ``surplus_rows`` = rows minus distinct keys (nulls are one key)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )

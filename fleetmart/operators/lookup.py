"""Lookup enrichment and foreign-key checks.

Joins are left to Catalyst and adaptive execution: a lookup or dimension is
broadcast only when its measured size at run time is under the broadcast
threshold, and shuffled otherwise, so no side is broadcast on trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(keys: DataFrame, key: str, lookup: DataFrame, lookup_key: str, columns: Sequence[str]) -> DataFrame:
    """Left join ``keys`` to ``lookup`` on ``key <=> lookup_key`` (null matches null).

    Every matching lookup row yields a row; unmatched keys keep one row with
    null attributes.  ``_matched`` tells the two apart.
    """
    right = lookup.select(
        F.col(lookup_key).alias("_lk"), *[F.col(c) for c in columns], F.lit(True).alias("_matched")
    )
    joined = keys.join(right, keys[key].eqNullSafe(right["_lk"]), "left")
    return joined.drop("_lk").withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))


def lookup_misses(enriched: DataFrame, key: str, attribute: str) -> DataFrame:
    """Distinct keys with no match, or with any match whose ``attribute`` is null."""
    missing = (~F.col("_matched")) | F.col(attribute).isNull()
    return enriched.groupBy(key).agg(F.max(missing).alias("_miss")).where("_miss").select(key)


def first_failed_key(fact: DataFrame, checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Tag each fact row with the first foreign key it breaks.

    ``checks`` is an ordered list of ``(fact column, parent table, parent key)``.
    Adds ``failed_column``: the first fact column whose value is absent from its
    parent (compared exactly), or null when all are present.  Parents are
    reduced to their distinct keys first, so duplicate parents never multiply
    fact rows.
    """
    out = fact
    flags: list[tuple[str, Column]] = []
    for i, (column, parent, parent_key) in enumerate(checks):
        flag = f"_fk{i}"
        keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
        out = out.join(keys.withColumn(flag, F.lit(True)), on=column, how="left")
        flags.append((column, F.col(flag)))
    failed = F.lit(None).cast("string")
    for column, flag in reversed(flags):
        failed = F.when(flag.isNull(), F.lit(column)).otherwise(failed)
    cols = [c for c in fact.columns]
    return out.select(*cols, failed.alias("failed_column"))

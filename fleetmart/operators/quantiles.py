"""Exact medians per group without holding a group's values in one buffer.

Values are first counted per (group, value), which Spark combines per task,
so repeated values cost nothing; cumulative counts over the distinct values
of each group then locate the middle ranks.  The work per group is bounded by
its distinct values and sorts spill to disk, where an aggregate holding all of
a group's values would have to fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median", count_name: str | None = None) -> DataFrame:
    """One row per group with ``name``: the median of non-null ``value`` (the mean
    of the two middle values when the count is even).  With ``count_name`` the
    number of values is returned too."""
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    cum = counts.withColumn("_cum", F.sum("_c").over(ordered)).withColumn("_n", F.sum("_c").over(whole))
    lower_rank = F.floor((F.col("_n") + 1) / 2)
    upper_rank = F.floor(F.col("_n") / 2) + 1
    agg = cum.groupBy(*groups).agg(
        F.min(F.when(F.col("_cum") >= lower_rank, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= upper_rank, F.col(value))).alias("_hi"),
        F.first("_n").alias("_n"),
    )
    cols = [*groups, ((F.col("_lo") + F.col("_hi")) / 2).alias(name)]
    if count_name:
        cols.append(F.col("_n").cast("long").alias(count_name))
    return agg.select(*cols)

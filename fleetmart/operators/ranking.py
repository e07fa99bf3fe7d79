"""Top-k per group with ties at the boundary kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, groups: Sequence[str], value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose competition rank (1 + rows with a strictly larger ``value``)
    within ``groups`` is at most ``k``.  ``df`` should already be aggregated to
    one row per ranked entity, so a group holds entities, not raw rows."""
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)

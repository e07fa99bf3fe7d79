"""Dense calendars between two bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi", name: str = "ID") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive of a one-row bounds frame;
    no rows when a bound is null or ``lo`` is after ``hi``."""
    valid = bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    return valid.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias(name))

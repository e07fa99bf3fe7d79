"""Fitting measures to the widths of the target columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_measure(value: Column, cap: int) -> Column:
    """Null as 0, rounded half to even, capped above at ``cap``, as int.

    There is no lower cap: negative values pass through for the audit to see.
    """
    return F.least(F.bround(F.coalesce(value, F.lit(0)), 0), F.lit(cap)).cast("int")

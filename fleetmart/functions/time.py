"""Time arithmetic on ``timestamp_ntz`` columns.

Timestamps carry no zone.  Differences are taken by subtracting the values
(a day-time interval) and reading the interval as exact microseconds, which is
independent of the session time zone and of daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(end: Column | str, start: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` as a bigint (null if either is)."""
    interval = (_col(end) - _col(start)).cast("interval second")
    return (interval.cast("decimal(20,6)") * F.lit(MICROS_PER_SECOND)).cast("long")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return micros_between(ts, F.expr(_EPOCH))


def hours_between(end: Column | str, start: Column | str) -> Column:
    return micros_between(end, start) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(end: Column | str, start: Column | str) -> Column:
    return micros_between(end, start) / F.lit(float(MICROS_PER_MINUTE))


def plus_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` shifted by a whole number of seconds; null when either is null."""
    return _col(ts) + _col(seconds).cast("long") * F.expr("INTERVAL '1' SECOND")


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp (its floor to midnight)."""
    return _col(ts).cast("date")


def ceil_day(ts: Column | str) -> Column:
    """The day of ``ts`` if it is exactly midnight, otherwise the following day."""
    c = _col(ts)
    d = c.cast("date")
    return F.when(c == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))


def month_id(c: Column | str) -> Column:
    """``yyyy-MM`` month key of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")

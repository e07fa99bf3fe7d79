"""Column expressions against plain Python on generated values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetmart.functions.codes import flight_id_date, flight_id_part
from fleetmart.functions.time import ceil_day, epoch_micros, micros_between, plus_seconds

TIMES = st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2060, 12, 31))


def python_ddmmyy(text: str | None) -> date | None:
    if text is None or len(text) < 6 or not text[:6].isascii() or not text[:6].isdigit():
        return None
    dd, mm, yy = int(text[0:2]), int(text[2:4]), int(text[4:6])
    year = 1900 + yy if yy >= 69 else 2000 + yy
    try:
        return date(year, mm, dd)
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(TIMES, TIMES, st.integers(-10**7, 10**7)), min_size=1, max_size=30))
def test_time_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, s long")
    out = df.select(
        micros_between("a", "b").alias("d"), epoch_micros("a").alias("e"), plus_seconds("a", "s").alias("p"), ceil_day("a").alias("c")
    ).collect()
    for (a, b, s), r in zip(rows, out):
        assert r["d"] == (a - b) // timedelta(microseconds=1)
        assert r["e"] == (a - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert r["p"] == a + timedelta(seconds=s)
        midnight = a.replace(hour=0, minute=0, second=0, microsecond=0)
        assert r["c"] == (a.date() if a == midnight else a.date() + timedelta(days=1))


PREFIXES = st.one_of(
    st.text(alphabet="0123456789", min_size=6, max_size=6),
    st.text(min_size=0, max_size=8),
    st.none(),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(PREFIXES, st.text(alphabet="ABC-", max_size=12)), min_size=1, max_size=30))
def test_flight_id_date_and_parts(spark, pairs):
    ids = [None if p is None else p + rest for p, rest in pairs]
    df = spark.createDataFrame([(i,) for i in ids], "fid string")
    out = df.select(flight_id_date(F.col("fid")).alias("d"), flight_id_part(F.col("fid"), 1).alias("p1")).collect()
    for fid, r in zip(ids, out):
        assert r["d"] == python_ddmmyy(fid)
        parts = None if fid is None else fid.split("-")
        assert r["p1"] == (parts[1] if parts is not None and len(parts) > 1 else None)


ROWS = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", None]), st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "é"]))),
    min_size=1, max_size=25,
)


def python_first(rows):
    """First row per key by the remaining columns, nulls first, text by code point."""
    def sort_key(r):
        return tuple((v is not None, v if v is not None else 0) if i == 1 else (v is not None, v or "") for i, v in enumerate(r[1:], 1))

    out = {}
    for r in rows:
        if r[0] not in out or sort_key(r) < sort_key(out[r[0]]):
            out[r[0]] = r
    return sorted(out.values(), key=str)


@settings(max_examples=20, deadline=None)
@given(ROWS)
def test_keep_first_matches_python(spark, rows):
    from fleetmart.operators.dedup import keep_first, surplus_rows

    df = spark.createDataFrame(rows, "k string, n int, s string")
    got = sorted((tuple(r) for r in keep_first(df, ["k"]).collect()), key=str)
    assert got == python_first(rows)
    s = surplus_rows(df, "k").first()
    assert (s["rows"], s["surplus_rows"]) == (len(rows), len(rows) - len({r[0] for r in rows}))

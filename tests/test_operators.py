"""Generic operators against brute-force Python on small random inputs.

Buckets are made narrow so that values carried across buckets are exercised.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetmart.operators.dedup import flag_first, keep_first, surplus_rows
from fleetmart.operators.ranking import top_k_with_ties
from fleetmart.operators.sequence import bucket_of, previous_row, running_aggregate
from fleetmart.plans import rules

T0 = datetime(2025, 1, 1)


def random_points(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["A", "B", "C"])
        order = rng.randint(0, 50)  # many ties
        value = rng.choice([None, rng.randint(-5, 20)])
        rows.append((key, order, value, i))
    return rows


def test_running_aggregate_matches_brute_force(spark):
    rows = random_points(1)
    df = spark.createDataFrame(rows, "k string, o long, v long, i long").withColumn("b", bucket_of(F.col("o"), 7))
    for how in ("sum", "max", "min"):
        for strict in (True, False):
            got = {r["i"]: r["x"] for r in running_aggregate(df, ["k"], "o", "v", how, "x", strict=strict, bucket="b").collect()}
            for k, o, _, i in rows:
                vals = [v for kk, oo, v, _ in rows if kk == k and (oo < o if strict else oo <= o) and v is not None]
                if how == "sum":
                    want = sum(vals)
                else:
                    want = (max if how == "max" else min)(vals) if vals else None
                assert got[i] == want, (how, strict, i)


def test_previous_row_matches_sorted_neighbour(spark):
    rows = random_points(2)
    df = spark.createDataFrame(rows, "k string, o long, v long, i long").withColumn("b", bucket_of(F.col("o"), 5))
    out = previous_row(df, ["k"], ["o", "i"], ["v", "i"], bucket="b").collect()
    got = {r["i"]: (r["previous_i"], r["_has_previous"]) for r in out}
    for key in "ABC":
        seq = sorted((o, i) for k, o, _, i in rows if k == key)
        for j, (_, i) in enumerate(seq):
            assert got[i] == ((seq[j - 1][1], True) if j else (None, False))


def test_previous_row_shuffles_whole_rows_once(spark):
    df = spark.createDataFrame(random_points(2), "k string, o long, v long, i long").withColumn("b", bucket_of(F.col("o"), 5))
    out = previous_row(df.where("k IS NOT NULL"), ["k"], ["o", "v", "i"], ["v"], bucket="b")
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final
    whole = [line for line in final.splitlines() if " Exchange hashpartitioning(k#" in line and ", b#" in line]
    assert len(whole) <= 2  # the rows, and the summary with one row per bucket


def random_intervals(seed: int, n: int = 120):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        start = T0 + timedelta(minutes=rng.randint(0, 5 * 24 * 60))
        length = rng.choice([0, -30, 10, 60, 600, 1440, 3000])
        out.append((rng.choice(["A", "B"]), start, start + timedelta(minutes=length), i))
    return out


def test_keep_first_and_surplus(spark):
    rows = [("x", 2, None), ("x", 1, "b"), ("x", 1, None), (None, 5, "a"), (None, 4, "z"), ("y", 1, "a"), ("y", 1, "a")]
    df = spark.createDataFrame(rows, "k string, a int, b string")
    assert {r["k"]: (r["a"], r["b"]) for r in keep_first(df, ["k"]).collect()} == {"x": (1, None), None: (4, "z"), "y": (1, "a")}
    s = surplus_rows(df, "k").first()
    assert (s["rows"], s["surplus_rows"]) == (7, 4)


def test_flag_first_marks_the_kept_row(spark):
    rows = [("x", 2, None), ("x", 1, "b"), ("x", 1, None), (None, 5, "a"), (None, 4, "z"), (None, 4, "z"), (None, 4, None), ("y", 1, "a"), ("y", 1, "a")]
    df = spark.createDataFrame(rows, "k string, a int, b string")
    flagged = flag_first(df, "k", "first")
    key = lambda row: str(tuple(row))
    assert sorted(map(key, flagged.drop("first").collect())) == sorted(map(key, df.collect()))
    assert sorted(map(key, flagged.where("first").drop("first").collect())) == sorted(map(key, keep_first(df, ["k"]).collect()))


def test_repeated_keys_are_tagged_with_one_shuffle_of_the_rows(spark):
    df = spark.createDataFrame([("x", 2), ("x", 1), (None, 5)], "workpackageid string, a int")
    tagged = rules.validate_all({"workpackages": df, **{t: df.limit(0) for t in set(rules.RULE_TABLE.values()) - {"workpackages"}}}).tagged["workpackages"]
    assert tagged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r["a"], r["rule"]) for r in tagged.collect()} == {(2, "BR1"), (1, None), (5, None)}


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("m", "a", 5), ("m", "b", 5), ("m", "c", 4), ("m", "d", 1)], "g string, e string, v long")
    got = sorted((r["e"], r["rank"]) for r in top_k_with_ties(df, ["g"], "v", 2).collect())
    assert got == [("a", 1), ("b", 1)]
    got3 = sorted((r["e"], r["rank"]) for r in top_k_with_ties(df, ["g"], "v", 3).collect())
    assert got3 == [("a", 1), ("b", 1), ("c", 3)]


def test_exact_median_matches_statistics(spark):
    import statistics

    from fleetmart.operators.quantiles import exact_median

    rng = random.Random(9)
    rows = [(rng.choice("AB"), rng.choice([None, float(rng.randint(0, 9))])) for _ in range(101)] + [("C", 1.0), ("C", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["m"], r["n"]) for r in exact_median(df, ["g"], "v", "m", "n").collect()}
    for g in "ABC":
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (statistics.median(vals), len(vals))


def test_running_aggregates_in_one_scan_match_single_ones(spark):
    from fleetmart.operators.sequence import running_aggregates

    rows = random_points(11)
    df = spark.createDataFrame(rows, "k string, o long, v long, i long").withColumn("b", bucket_of(F.col("o"), 4))
    specs = [("v", "sum", "s_strict", True), ("v", "max", "m_incl", False), ("v", "min", "n_strict", True)]
    fused = {r["i"]: (r["s_strict"], r["m_incl"], r["n_strict"]) for r in running_aggregates(df, ["k"], "o", specs, bucket="b").collect()}
    for value, how, name, strict in specs:
        single = {r["i"]: r[name] for r in running_aggregate(df, ["k"], "o", value, how, name, strict=strict, bucket="b").collect()}
        idx = [s[2] for s in specs].index(name)
        assert all(fused[i][idx] == single[i] for i in single)


def test_a_corrected_flight_counts_as_last_reported(spark):
    from fleetmart.operators.dedup import keep_latest

    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "w"), ("a", None, "z"), (None, 1, "x"), (None, 1, "x"), ("b", None, None)], "id string, at int, code string")
    assert sorted(map(tuple, keep_latest(rows, "id", ["at"]).collect()), key=str) == sorted(
        [("a", 2, "w"), ("b", None, None), (None, 1, "x"), (None, 1, "x")], key=str)

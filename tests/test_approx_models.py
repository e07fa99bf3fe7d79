"""Approximate summaries, sampling and models, held to their accuracy bounds
against exact answers computed from the same tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetmart import jobs
from fleetmart.functions.time import minutes_between, month_id
from fleetmart.plans import approx, models
from fleetmart.sources.tables import read_source


def test_distinct_aircraft_estimate(spark, sf001):
    flights = read_source(spark, sf001, "flights")
    exact = {
        (r[0], r[1]): r[2]
        for r in flights.where(F.col("departureairport").isNotNull() & F.col("aircraftregistration").isNotNull())
        .groupBy("departureairport", month_id("scheduleddeparture")).agg(F.countDistinct("aircraftregistration")).collect()
    }
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_aircraft_per_airport(spark, sf001).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_delay_percentiles_rank_error(spark, sf001):
    flights = read_source(spark, sf001, "flights")
    legs = flights.where(
        F.col("delaycode").isNotNull() & F.col("actualdeparture").isNotNull()
        & F.col("departureairport").isNotNull() & F.col("arrivalairport").isNotNull()
    ).select("departureairport", "arrivalairport", minutes_between("actualdeparture", "scheduleddeparture").alias("d"))
    values = {}
    for r in legs.collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in jobs.approx_delay_percentiles(spark, sf001).collect():
        vals = sorted(values[(r[0], r[1])])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_frequent_delay_codes(spark, sf001):
    flights = read_source(spark, sf001, "flights").where(F.col("delaycode").isNotNull())
    per = {(r[0], r[1]): r[2] for r in flights.groupBy(month_id("scheduleddeparture"), "delaycode").count().collect()}
    months = {}
    for (m, _), c in per.items():
        months[m] = months.get(m, 0) + c
    got = {(r[0], r[1]): r[2] for r in jobs.approx_frequent_delay_codes(spark, sf001).collect()}
    for key, c in per.items():
        m = months[key[0]]
        if c >= 0.05 * m:
            assert key in got
        if c < 0.04 * m:
            assert key not in got
    for key, est in got.items():
        assert abs(est - per[key]) <= 0.005 * months[key[0]]


def test_sample_rate_per_aircraft_and_seed(spark, sf001):
    flights = read_source(spark, sf001, "flights").where(F.col("aircraftregistration").isNotNull())
    sizes = {r[0]: r[1] for r in flights.groupBy("aircraftregistration").count().collect()}
    a = jobs.sample_flights_per_aircraft(spark, sf001)
    kept = {r[0]: r[1] for r in a.groupBy("aircraftregistration").count().collect()}
    for reg, n in sizes.items():
        k = kept.get(reg, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    b = jobs.sample_flights_per_aircraft(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(flights).count() == 0


def auc(scored, label_rows):
    pairs = sorted(zip(scored, label_rows))
    pos = sum(label_rows)
    neg = len(label_rows) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(p[1] for p in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_delay_model_quality(spark, sf001):
    out = jobs.delay_risk_model(spark, sf001)
    flights = read_source(spark, sf001, "flights").where(F.col("scheduleddeparture") >= F.lit("2025-11-01").cast("timestamp_ntz"))
    assert out.count() == flights.count()
    labels = [r[0] for r in flights.select(F.col("delaycode").isNotNull().cast("int")).collect()]
    probs = [r["p_delay"] for r in out.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    key = ["flightid", "scheduleddeparture"]
    truth = flights.groupBy(*key).agg(F.max(F.col("delaycode").isNotNull().cast("int")).alias("y"))
    pairs = [(r["p_delay"], r["y"]) for r in out.join(truth, key).collect()]
    if sum(labels) >= 100:
        assert auc([p for p, _ in pairs], [y for _, y in pairs]) >= 0.58


def test_cancellation_model_quality(spark, sf001):
    out = jobs.cancellation_risk_model(spark, sf001)
    flights = read_source(spark, sf001, "flights").where(F.col("cancelled").isNotNull() & (F.dayofmonth("scheduleddeparture") > 20))
    assert out.count() == flights.count()
    rows = flights.select(F.col("cancelled").cast("int").alias("y")).collect()
    probs = out.select("p_cancel").collect()
    assert all(0.0 <= r[0] <= 1.0 for r in probs)
    if sum(r[0] for r in rows) >= 100:
        key = ["flightid", "scheduleddeparture"]
        truth = flights.groupBy(*key).agg(F.max(F.col("cancelled").cast("int")).alias("y"))
        joined = out.join(truth, key)
        pairs = [(r["p_cancel"], r["y"]) for r in joined.collect()]
        assert auc([p for p, _ in pairs], [y for _, y in pairs]) >= 0.58


def test_forecast_error(spark, sf001):
    out = {r[0]: r[1] for r in jobs.flight_hours_forecast(spark, sf001).collect()}
    daily = jobs.daily_flight_kpis(spark, sf001)
    dec = {r[0]: r[1] for r in daily.where(F.col("timeID") >= F.lit("2025-12-01").cast("date"))
           .where(F.col("timeID") <= F.lit("2025-12-31").cast("date")).groupBy("aircraftID").agg(F.sum("flightHours")).collect()}
    history = {r[0] for r in daily.where(F.col("timeID") < F.lit("2025-12-01").cast("date")).select("aircraftID").distinct().collect()}
    assert set(out) == history
    assert all(v >= 0 for v in out.values())
    err = sum(abs(out[a] - dec.get(a, 0.0)) for a in out)
    total = sum(abs(dec.get(a, 0.0)) for a in out)
    assert err <= 0.4 * total


def test_usage_clusters(spark, sf001):
    out = jobs.aircraft_usage_clusters(spark, sf001)
    regs = read_source(spark, sf001, "flights").where(F.col("aircraftregistration").isNotNull()).select("aircraftregistration")
    regs = regs.union(read_source(spark, sf001, "maintenanceevents").where(F.col("aircraftregistration").isNotNull()).select("aircraftregistration")).distinct()
    assert out.count() == regs.count() == out.select("aircraftregistration").distinct().count()
    assert out.select("cluster").distinct().count() > 1


def test_sample_does_not_depend_on_file_splits(spark, sf0001):
    flights = read_source(spark, sf0001, "flights")
    a = approx.sample_flights_per_aircraft(flights, 0.1)
    b = approx.sample_flights_per_aircraft(flights.repartition(7), 0.1)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_copies_of_a_row_are_sampled_independently(spark, sf0001):
    one = read_source(spark, sf0001, "flights").where("aircraftregistration IS NOT NULL").limit(1)
    copies = one.crossJoin(spark.range(10_000)).drop("id")
    assert 800 < approx.sample_flights_per_aircraft(copies, 0.1).count() < 1200


def test_forecast_remembers_an_aircraft_idle_since_september(spark, sf0001):
    flights = read_source(spark, sf0001, "flights").where("aircraftregistration IS NOT NULL")
    early = flights.where("scheduleddeparture < TIMESTAMP_NTZ'2025-09-01'")
    hours = models.flight_hours_forecast(early).agg({"forecast_hours": "max"}).first()[0]
    assert hours > 0

"""Approximate summaries and sampling over flights.

Sketch-based aggregates merge partial results per task, so they cost one
pass and a small shuffle however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.time import minutes_between, month_id


def approx_distinct_aircraft_per_airport(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft departing each airport per month."""
    f = flights.where(F.col("departureairport").isNotNull() & F.col("aircraftregistration").isNotNull())
    return f.groupBy("departureairport", month_id("scheduleddeparture").alias("monthID")).agg(
        F.approx_count_distinct("aircraftregistration", rsd).alias("approx_aircraft")
    )


def approx_delay_percentiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per route
    (rank error at most n / ``accuracy``), with the exact leg count."""
    f = flights.where(
        F.col("delaycode").isNotNull() & F.col("actualdeparture").isNotNull()
        & F.col("departureairport").isNotNull() & F.col("arrivalairport").isNotNull()
    ).select("departureairport", "arrivalairport", minutes_between("actualdeparture", "scheduleddeparture").alias("delay"))
    agg = f.groupBy("departureairport", "arrivalairport").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("_p")
    )
    return agg.select(
        "departureairport", "arrivalairport", "n",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"),
    )


def approx_frequent_delay_codes(flights: DataFrame, share: float = 0.05) -> DataFrame:
    """Delay codes holding at least ``share`` of a month's delayed legs.

    Counting per (month, code) is combined per task before the shuffle, so the
    counts come out exact at the cost of one aggregation; the month totals
    are derived from those counts rather than from a second scan.
    """
    f = flights.where(F.col("delaycode").isNotNull())
    per = f.groupBy(month_id("scheduleddeparture").alias("monthID"), "delaycode").agg(F.count(F.lit(1)).alias("est_count"))
    months = per.groupBy("monthID").agg(F.sum("est_count").alias("_m"))
    return per.join(months, "monthID").where(F.col("est_count") >= F.lit(share) * F.col("_m")).select(
        "monthID", "delaycode", "est_count"
    )


def sample_flights_per_aircraft(flights: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Independent Bernoulli sample of each aircraft's flights at ``fraction``.

    Every row is kept with the same probability, so busy and quiet aircraft
    are sampled at the same rate.  A hash of the seed, the row and its number among
    equal rows decides, so the same seed gives the same rows however the files are
    split, and exact copies of a row are kept independently.  Equal rows are counted,
    not gathered, so many copies cost one row per task.
    """
    columns = flights.columns
    counted = flights.where(F.col("aircraftregistration").isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    share = F.pmod(F.xxhash64(F.lit(seed), *columns, "_copy"), F.lit(1 << 40))
    return numbered.where(share < int(fraction * (1 << 40))).select(*columns)

"""Per-flight and per-event measures and their daily and monthly totals.

A whole flight leg belongs to the day of its scheduled departure and a whole
maintenance event to the day it starts; nothing is split at midnight.
Durations are summed as integer microseconds and divided once, so exact
halves round the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.codes import SCHEDULED_KINDS, UNSCHEDULED_KINDS
from fleetmart.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, day_of, micros_between, month_id

FLIGHT_MEASURES = ["flightHours", "flightCycles", "delays", "delayedMinutes", "cancellations"]
MAINTENANCE_MEASURES = ["scheduledOutOfService", "unScheduledOutOfService"]


def flight_measures(flights: DataFrame) -> DataFrame:
    """Adds the per-leg measures.

    - ``flight_us``: actual block time in microseconds, 0 when a time is missing
      (may be negative);
    - ``flightCycles``: 0 for a cancelled leg, else 1 (an unknown flag counts as flown);
    - ``cancellations``: 1 for a cancelled leg;
    - ``delays``: 1 when a delay code is present, even an empty one;
    - ``delay_us``: departure delay when a code is present, else 0; null when
      there is a code but no actual departure.
    """
    cancelled = F.coalesce(F.col("cancelled"), F.lit(False))
    has_code = F.col("delaycode").isNotNull()
    return flights.withColumns(
        {
            "flight_us": F.coalesce(micros_between("actualarrival", "actualdeparture"), F.lit(0)),
            "flightCycles": F.when(cancelled, 0).otherwise(1),
            "cancellations": F.when(cancelled, 1).otherwise(0),
            "delays": F.when(has_code, 1).otherwise(0),
            "delay_us": F.when(has_code, micros_between("actualdeparture", "scheduleddeparture")).otherwise(F.lit(0)),
        }
    )


def flight_hours(flights: DataFrame) -> DataFrame:
    """Adds ``flightHours`` per leg (0 when an actual time is missing)."""
    return flight_measures(flights).withColumn("flightHours", F.col("flight_us") / F.lit(float(MICROS_PER_HOUR)))


def daily_flight_kpis(flights: DataFrame) -> DataFrame:
    """Per aircraft and scheduled-departure day: sums of flight hours, cycles,
    delays, delayed minutes and cancellations, unrounded.

    Repeated rows count each time; legs without a registration are left out.
    """
    m = flight_measures(flights.where(F.col("aircraftregistration").isNotNull()))
    return m.groupBy(
        F.col("aircraftregistration").alias("aircraftID"), day_of("scheduleddeparture").alias("timeID")
    ).agg(
        (F.sum("flight_us") / F.lit(float(MICROS_PER_HOUR))).alias("flightHours"),
        F.sum("flightCycles").cast("long").alias("flightCycles"),
        F.sum("delays").cast("long").alias("delays"),
        (F.coalesce(F.sum("delay_us"), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))).alias("delayedMinutes"),
        F.sum("cancellations").cast("long").alias("cancellations"),
    )


def maintenance_flags(events: DataFrame) -> DataFrame:
    """Adds 0/1 flags for scheduled and unscheduled out-of-service kinds."""
    return events.withColumns(
        {
            "scheduledOutOfService": F.when(F.col("kind").isin(*SCHEDULED_KINDS), 1).otherwise(0),
            "unScheduledOutOfService": F.when(F.col("kind").isin(*UNSCHEDULED_KINDS), 1).otherwise(0),
        }
    )


def daily_maintenance_kpis(events: DataFrame) -> DataFrame:
    """Per aircraft and start day: counts of scheduled and unscheduled events.

    Duration plays no part; kinds outside both lists still create the row.
    """
    m = maintenance_flags(events.where(F.col("aircraftregistration").isNotNull()))
    return m.groupBy(
        F.col("aircraftregistration").alias("aircraftID"), day_of("starttime").alias("timeID")
    ).agg(
        F.sum("scheduledOutOfService").cast("long").alias("scheduledOutOfService"),
        F.sum("unScheduledOutOfService").cast("long").alias("unScheduledOutOfService"),
    )


def daily_utilization(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Flight and maintenance day totals side by side per (aircraftID, timeID);
    a side without activity that day contributes zeros."""
    f = daily_flight_kpis(flights)
    m = daily_maintenance_kpis(events)
    joined = f.join(m, ["aircraftID", "timeID"], "full")
    zeros = {c: 0 for c in FLIGHT_MEASURES + MAINTENANCE_MEASURES}
    return joined.fillna(zeros).select(
        "aircraftID", "timeID", *FLIGHT_MEASURES, *MAINTENANCE_MEASURES
    )


def monthly_logbook_counts(logbook: DataFrame) -> DataFrame:
    """Logbook entries per aircraft, reporting month and reporter, before any
    key check or cap; rows missing any of the three are left out."""
    keyed = logbook.select(
        F.col("aircraftregistration").alias("aircraftID"),
        month_id("reportingdate").alias("monthID"),
        F.col("reporteurid").alias("personID"),
    ).dropna()
    return keyed.groupBy("aircraftID", "monthID", "personID").agg(F.count(F.lit(1)).alias("counter"))

"""Reliability of the fleet: cancellations that follow each other, delays by technical
cause, and interruptions and defect reports per aircraft model.

A flight that was sent more than once counts once, as ``dedup_flights`` keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.codes import plain_code
from fleetmart.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, day_of, month_id
from fleetmart.operators.dedup import keep_first
from fleetmart.plans.kpis import flight_measures
from fleetmart.plans.warehouse import aircraft_dimension


def _legs(flights: DataFrame) -> DataFrame:
    return keep_first(flights.where(F.col("flightid").isNotNull()), ["flightid"])


def cancellation_cascade(flights: DataFrame) -> DataFrame:
    """Cancelled legs per departure airport and month, and how many of them are followed by
    another cancelled leg of the same aircraft on the same day."""
    legs = _legs(flights).where(F.col("aircraftregistration").isNotNull()).select(
        plain_code("aircraftregistration").alias("aircraft"), plain_code("departureairport").alias("departureairport"),
        "scheduleddeparture", "flightid", F.coalesce("cancelled", F.lit(False)).alias("cancelled"))
    # One aircraft's day is a handful of legs, so no window grows with the table.
    day = Window.partitionBy("aircraft", day_of("scheduleddeparture")).orderBy("scheduleddeparture", "flightid")
    legs = legs.withColumn("next_cancelled", F.lead("cancelled", 1, False).over(day))
    return legs.where("cancelled AND departureairport IS NOT NULL").groupBy(
        "departureairport", month_id("scheduleddeparture").alias("monthID")).agg(
        F.count(F.lit(1)).alias("cancelled_legs"), F.count_if("next_cancelled").alias("cascades"),
    ).withColumn("cascade_share", F.col("cascades") / F.col("cancelled_legs"))


def technical_delay_attribution(interruptions: DataFrame, events: DataFrame, flights: DataFrame) -> DataFrame:
    """Delays and cancellations of the flights that maintenance events interrupted, per month,
    event kind and MEL category, with their share of all the month's delay.

    A flight counts once in each group that interrupted it.  Interruptions by an unknown
    event count under null kind and null category.
    """
    legs = flight_measures(_legs(flights)).select(
        "flightid", month_id("scheduleddeparture").alias("monthID"), "cancellations", "delay_us")
    causes = keep_first(events, ["maintenanceid"]).select("maintenanceid", "kind", "mel", F.lit(True).alias("known"))
    links = interruptions.select("maintenanceid", "flightid").distinct().join(legs, "flightid").join(causes, "maintenanceid", "left")
    group = ["monthID", "kind", "mel"]
    zero = F.lit(0).cast("long")
    interrupted = links.select(*group, "flightid", "cancellations", "delay_us").distinct().select(
        *group, zero.alias("events"), F.lit(1).alias("flights"), "cancellations", "delay_us")
    causing = links.where("known").select(*group, "maintenanceid").distinct().select(
        *group, F.lit(1).alias("events"), zero.alias("flights"), zero.alias("cancellations"), zero.alias("delay_us"))
    minutes = lambda micros: F.coalesce(F.sum(micros), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))
    summed = interrupted.union(causing).groupBy(*group).agg(
        F.sum("events").alias("events"), F.sum("flights").alias("flights"), F.sum("cancellations").alias("cancelled"),
        minutes("delay_us").alias("delayed_minutes"))
    months = legs.groupBy("monthID").agg(minutes("delay_us").alias("all_minutes"))
    share = F.try_divide("delayed_minutes", "all_minutes")
    return summed.join(months, "monthID").select(*group, "events", "flights", "cancelled", "delayed_minutes", share.alias("delay_share"))


def fleet_reliability_report(
    flights: DataFrame, interruptions: DataFrame, logbook: DataFrame, aircraft_lookup: DataFrame
) -> DataFrame:
    """Per aircraft model and month: the share of legs without an operation interruption, and
    pilot and maintenance reports per 100 hours flown.

    Legs and reports are summed per aircraft before they meet the models.  An aircraft that
    the lookup lists under two models counts under both.
    """
    held = interruptions.select("flightid").distinct().withColumn("held", F.lit(1))
    legs = flight_measures(_legs(flights)).join(held, "flightid", "left").groupBy(
        F.col("aircraftregistration").alias("ID"), month_id("scheduleddeparture").alias("monthID")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("flight_us").alias("flight_us"), F.count("held").alias("interrupted"))
    of_class = lambda name: F.count_if(F.col("reporteurclass") == name)
    reports = logbook.where(F.col("reportingdate").isNotNull()).distinct().groupBy(
        F.col("aircraftregistration").alias("ID"), month_id("reportingdate").alias("monthID")).agg(
        of_class("PIREP").alias("pilot_reports"), of_class("MAREP").alias("maintenance_reports"))
    counts = ["legs", "flight_us", "interrupted", "pilot_reports", "maintenance_reports"]
    models = aircraft_dimension(flights, logbook, aircraft_lookup).distinct()
    total = legs.unionByName(reports, allowMissingColumns=True).join(models, "ID").groupBy("manufacturer", "model", "monthID").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    total = total.withColumn("flight_hours", F.col("flight_us") / F.lit(float(MICROS_PER_HOUR)))
    rate = F.lit(100.0) * (F.col("pilot_reports") + F.col("maintenance_reports")) / F.when(F.col("flight_us") > 0, F.col("flight_hours"))
    return total.select(
        "manufacturer", "model", "monthID", "legs", "flight_hours", "interrupted",
        (F.lit(1.0) - F.try_divide("interrupted", "legs")).alias("reliability"),
        "pilot_reports", "maintenance_reports", rate.alias("reports_per_100_hours"))

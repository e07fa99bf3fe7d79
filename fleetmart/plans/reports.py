"""Operational and management reports over the sources and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, day_of, micros_between, minutes_between, month_id
from fleetmart.operators.dedup import keep_latest, surplus_rows
from fleetmart.operators.quantiles import exact_median
from fleetmart.operators.ranking import top_k_with_ties
from fleetmart.plans.kpis import flight_measures



def _cancelled():
    """True for a cancelled leg; an unknown flag counts as flown."""
    return F.coalesce(F.col("cancelled"), F.lit(False))


def on_time_performance_by_route(flights: DataFrame) -> DataFrame:
    """Per route and month: legs, cancellations, delayed legs and the mean
    departure delay of delayed legs that departed."""
    f = flights.where(F.col("departureairport").isNotNull() & F.col("arrivalairport").isNotNull())
    delay = F.when(F.col("delaycode").isNotNull(), micros_between("actualdeparture", "scheduleddeparture"))
    # Mean as an exact integer sum over a count, divided once.
    mean_us = F.sum(delay).cast("double") / F.count(delay)
    return f.groupBy("departureairport", "arrivalairport", month_id("scheduleddeparture").alias("monthID")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_cancelled()).alias("cancelled"),
        F.count_if(F.col("delaycode").isNotNull()).alias("delayed"),
        (mean_us / F.lit(float(MICROS_PER_MINUTE))).alias("avg_delay_minutes"),
    )


def delay_code_breakdown(flights: DataFrame) -> DataFrame:
    """Per delay code (as recorded) and month: legs, cancellations and total delay minutes."""
    f = flights.where(F.col("delaycode").isNotNull())
    return f.groupBy("delaycode", month_id("scheduleddeparture").alias("monthID")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_cancelled()).alias("cancelled"),
        (F.coalesce(F.sum(micros_between("actualdeparture", "scheduleddeparture")), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))).alias(
            "delay_minutes"
        ),
    )


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Scheduled departures and arrivals per airport and day, cancelled legs excluded.

    Both sides are pre-aggregated before they are combined, so the final
    aggregation sees one row per airport, day and side.
    """
    flown = flights.where(~_cancelled())
    dep = flown.where(F.col("departureairport").isNotNull()).groupBy(
        F.col("departureairport").alias("airport"), day_of("scheduleddeparture").alias("day")
    ).agg(F.count(F.lit(1)).alias("departures"), F.lit(0).cast("long").alias("arrivals"))
    arr = flown.where(F.col("arrivalairport").isNotNull()).groupBy(
        F.col("arrivalairport").alias("airport"), day_of("scheduledarrival").alias("day")
    ).agg(F.lit(0).cast("long").alias("departures"), F.count(F.lit(1)).alias("arrivals"))
    return dep.unionByName(arr).groupBy("airport", "day").agg(
        F.sum("departures").cast("long").alias("departures"), F.sum("arrivals").cast("long").alias("arrivals")
    )


# Maintenance kinds with their own pivot column; anything else is 'other'.
KIND_COLUMNS = {
    "Maintenance": "maintenance",
    "Revision": "revision",
    "Delay": "delay",
    "AircraftOnGround": "aircraft_on_ground",
    "Safety": "safety",
}


def maintenance_kind_pivot(events: DataFrame) -> DataFrame:
    """Monthly event counts per aircraft, one column per kind plus ``other``."""
    e = events.where(F.col("aircraftregistration").isNotNull())
    known = F.col("kind").isin(*KIND_COLUMNS)
    return e.groupBy("aircraftregistration", month_id("starttime").alias("monthID")).agg(
        *[F.count_if(F.col("kind") == k).alias(name) for k, name in KIND_COLUMNS.items()],
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
    )


def logbook_by_reporter_airport(logbook: DataFrame, personnel_lookup: DataFrame) -> DataFrame:
    """Monthly logbook reports and distinct reporters per reporters' home airport.

    Reports are counted per reporter and month before the lookup, so a busy
    reporter is one row of the join per month.
    """
    reports = logbook.where(F.col("reportingdate").isNotNull()).groupBy(
        "reporteurid", month_id("reportingdate").alias("monthID")
    ).agg(F.count(F.lit(1)).alias("_n"))
    home = personnel_lookup.select(F.col("reporteurid").alias("_rid"), F.col("airport"))
    joined = reports.join(home, reports["reporteurid"] == home["_rid"], "left")
    return joined.groupBy(F.coalesce(F.col("airport"), F.lit("UNK")).alias("airport"), "monthID").agg(
        F.sum("_n").alias("reports"), F.countDistinct("reporteurid").alias("reporters")
    )


def top_reporters_per_month(logbook: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active reporters of each month, ties at the boundary kept."""
    per = logbook.where(F.col("reporteurid").isNotNull() & F.col("reportingdate").isNotNull()).groupBy(
        month_id("reportingdate").alias("monthID"), "reporteurid"
    ).agg(F.count(F.lit(1)).alias("reports"))
    return top_k_with_ties(per, ["monthID"], "reports", k).select("monthID", "reporteurid", "reports", F.col("rank").cast("int"))


def top_delayed_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` aircraft with the most delayed minutes in each month, ties kept.

    Monthly minutes are the exact sum of the legs' delays in microseconds,
    divided once, which is the sum of the daily values without float drift.
    """
    legs = flight_measures(flights.where(F.col("aircraftregistration").isNotNull()))
    per = legs.groupBy(
        month_id(day_of("scheduleddeparture")).alias("monthID"), F.col("aircraftregistration").alias("aircraftID")
    ).agg((F.coalesce(F.sum("delay_us"), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))).alias("delayed_minutes"))
    return top_k_with_ties(per, ["monthID"], "delayed_minutes", k).select(
        "monthID", "aircraftID", "delayed_minutes", F.col("rank").cast("int")
    )


def cumulative_flight_hours(flights: DataFrame) -> DataFrame:
    """Running total of daily flight hours per aircraft.

    The window runs over daily totals, one row per aircraft and day, so an
    aircraft's partition is bounded by the calendar, not by its flights.
    Totals are carried as integer microseconds and divided once.
    """
    legs = flight_measures(flights.where(F.col("aircraftregistration").isNotNull()))
    daily = legs.groupBy(
        F.col("aircraftregistration").alias("aircraftID"), day_of("scheduleddeparture").alias("timeID")
    ).agg(F.sum("flight_us").alias("_us"))
    w = Window.partitionBy("aircraftID").orderBy("timeID").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hour = F.lit(float(MICROS_PER_HOUR))
    return daily.select(
        "aircraftID", "timeID", (F.col("_us") / hour).alias("flightHours"), (F.sum("_us").over(w) / hour).alias("cumulative_hours")
    )


def _fact_by_fleet(fact: DataFrame, aircraft_dim: DataFrame) -> DataFrame:
    dim = aircraft_dim.select(F.col("ID").alias("aircraftID"), "manufacturer", "model")
    return fact.join(dim, "aircraftID").withColumn("monthID", month_id("timeID"))


def monthly_fleet_utilization(fact: DataFrame, aircraft_dim: DataFrame) -> DataFrame:
    """Monthly utilization and out-of-service totals per manufacturer and model."""
    j = _fact_by_fleet(fact, aircraft_dim)
    def s(c: str):
        return F.sum(c).cast("long")

    return j.groupBy("manufacturer", "model", "monthID").agg(
        F.countDistinct("aircraftID").alias("aircraft"),
        s("flightHours").alias("flight_hours"),
        s("flightCycles").alias("flight_cycles"),
        s("delays").alias("delays"),
        s("delayedMinutes").alias("delayed_minutes"),
        s("cancellations").alias("cancellations"),
        s("scheduledOutOfService").alias("scheduled_out"),
        s("unScheduledOutOfService").alias("unscheduled_out"),
    )


def utilization_rollup(fact: DataFrame, aircraft_dim: DataFrame) -> DataFrame:
    """Totals for every prefix of manufacturer > model > month, with ``level``
    the number of grouped columns (3 down to 0 for the grand total)."""
    j = _fact_by_fleet(fact, aircraft_dim)
    level = 3 - (F.grouping("manufacturer") + F.grouping("model") + F.grouping("monthID"))
    return j.rollup("manufacturer", "model", "monthID").agg(
        level.cast("int").alias("level"),
        F.sum("flightHours").cast("long").alias("flight_hours"),
        F.sum("flightCycles").cast("long").alias("flight_cycles"),
        F.sum("delays").cast("long").alias("delays"),
        F.sum("cancellations").cast("long").alias("cancellations"),
    )


# Identifiers the business rules require to be unique, per table.
UNIQUE_IDENTIFIERS = [
    ("workpackages", "workpackageid"),
    ("workorders", "workorderid"),
    ("maintenanceevents", "maintenanceid"),
    ("attachments", "file"),
    ("flights", "flightid"),
]


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and surplus rows (rows minus distinct keys) per unique identifier."""
    parts = [
        surplus_rows(tables[t], key).select(F.lit(t).alias("table_name"), F.lit(key).alias("key_column"), "rows", "surplus_rows")
        for t, key in UNIQUE_IDENTIFIERS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reporter_class_conflicts(logbook: DataFrame) -> DataFrame:
    """Reporters filing under two or more classes, with the classes and row count."""
    lb = logbook.where(F.col("reporteurid").isNotNull() & F.col("reporteurclass").isNotNull())
    per = lb.groupBy("reporteurid", "reporteurclass").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("reporteurid")
        .agg(F.sort_array(F.collect_list("reporteurclass")).alias("classes"), F.sum("n").cast("long").alias("rows"))
        .where(F.size("classes") >= 2)
    )


def lookup_duplicate_registrations(aircraft_lookup: DataFrame) -> DataFrame:
    """Registrations on two or more lookup lines, with their distinct models."""
    return (
        aircraft_lookup.groupBy("aircraft_reg_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sort_array(F.collect_set("aircraft_model")).alias("models"))
        .where(F.col("lines") >= 2)
    )


def slot_flight_reconciliation(slots: DataFrame, flights: DataFrame) -> DataFrame:
    """Planned slots without a flown leg and legs without a slot.

    Both tables are grouped together once; what only one of them holds has a
    single ``side``.
    """
    cols = ["aircraftregistration", "scheduleddeparture", "scheduledarrival"]
    both = slots.select(*cols, F.lit(True).alias("_slot")).unionByName(flights.select(*cols, F.lit(False).alias("_slot")))
    sides = both.groupBy(*cols).agg(F.min("_slot").alias("_all_slots"), F.max("_slot").alias("_any_slot"))
    side = F.when(F.col("_any_slot"), "slot_only").otherwise("flight_only")
    return sides.where(F.col("_all_slots") == F.col("_any_slot")).select(*cols, side.alias("side"))


def work_order_package_integrity(workorders: DataFrame, workpackages: DataFrame) -> DataFrame:
    """Work orders pointing at a work package that does not exist."""
    packages = workpackages.select(F.col("workpackageid").alias("workpackage")).distinct()
    return workorders.where(F.col("workpackage").isNotNull()).join(packages, "workpackage", "left_anti").select(
        "workorderid", "workpackage", "kind"
    )


def attachment_orphans(attachments: DataFrame, events: DataFrame) -> DataFrame:
    """Attachments whose event is missing or names no maintenance event."""
    ids = events.select(F.col("maintenanceid").alias("event")).where(F.col("event").isNotNull()).distinct()
    return attachments.join(ids, "event", "left_anti").select("file", "event")


def block_time_outliers(flights: DataFrame, min_legs: int = 20, threshold: float = 3.0) -> DataFrame:
    """Legs whose block time is more than ``threshold`` median absolute
    deviations from their route's median (routes with ``min_legs`` or more).

    Medians are exact and computed from per-route value counts, so a route
    carrying a large share of all legs never has to fit in one buffer.
    """
    route = ["departureairport", "arrivalairport"]
    legs = flights.where(
        F.col("actualdeparture").isNotNull() & F.col("actualarrival").isNotNull()
        & F.col("departureairport").isNotNull() & F.col("arrivalairport").isNotNull()
    ).select("flightid", *route, minutes_between("actualarrival", "actualdeparture").alias("block_minutes"))
    med = exact_median(legs, route, "block_minutes", "route_median", "_n").where(F.col("_n") >= min_legs).drop("_n")
    with_med = legs.join(med, route)
    deviation = with_med.select(*route, F.abs(F.col("block_minutes") - F.col("route_median")).alias("_dev"))
    mad = exact_median(deviation, route, "_dev", "route_mad")
    scored = with_med.join(mad, route)
    dev = F.abs(F.col("block_minutes") - F.col("route_median"))
    return scored.where(dev > F.lit(threshold) * F.col("route_mad")).select(
        "flightid", *route, "block_minutes", "route_median", "route_mad"
    )


def reporter_workload_by_airport(logbook: DataFrame, personnel_lookup: DataFrame, flights: DataFrame) -> DataFrame:
    """Logbook reports per hundred departures, per home airport and month.

    Reports are attributed to the reporters' home airports as in
    :func:`logbook_by_reporter_airport` (unknown airports left out);
    departures are flown legs leaving that airport in the month, corrected ones
    once.  One row per airport and month with both reports and departures.
    """
    reports = logbook_by_reporter_airport(logbook, personnel_lookup).where(F.col("airport") != "UNK")
    latest = keep_latest(flights, "flightid", ["actualarrival", "actualdeparture"])
    deps = latest.where(~_cancelled() & F.col("departureairport").isNotNull()).groupBy(
        F.col("departureairport").alias("airport"), month_id("scheduleddeparture").alias("monthID")
    ).agg(F.count(F.lit(1)).alias("departures"))
    j = reports.join(deps, ["airport", "monthID"])
    return j.select(
        "airport", "monthID", "reports", "departures",
        (F.col("reports") * F.lit(100.0) / F.col("departures")).alias("reports_per_100_departures"),
    )

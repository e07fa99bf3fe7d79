"""Planning figures for maintenance: open defects and the load of each station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.codes import plain_code
from fleetmart.functions.time import plus_seconds
from fleetmart.operators.intervals import covered_micros_by_day


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def open_defect_backlog(logbook: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Logbook orders still open at each month's end, per aircraft, with their age in days.

    An order opens on its first report and closes when it is carried out.  Orders are first
    counted by the months in which they opened and closed, and only these counts are
    listed month by month, so the work grows with the months and not with the
    orders open in them.
    """
    orders = logbook.where("aircraftregistration IS NOT NULL AND reportingdate IS NOT NULL").groupBy(
        "workorderid", "aircraftregistration").agg(F.min("reportingdate").alias("reported"))
    closed = work_orders.groupBy("workorderid", "aircraftregistration").agg(F.min("executiondate").alias("closed"))
    spans = orders.join(closed, ["workorderid", "aircraftregistration"], "left").select(
        "aircraftregistration", "reported", _month_number("reported").alias("opened_in"), _month_number("closed").alias("closed_in"))
    cohorts = spans.groupBy("aircraftregistration", "opened_in", "closed_in").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.unix_date("reported")).alias("days"), F.min("reported").alias("first"))
    last = orders.agg(_month_number(F.max("reported"))).scalar()
    until = F.least(F.coalesce(F.col("closed_in") - 1, last), last)
    months = cohorts.withColumn("until", until).where("until >= opened_in").select(
        "aircraftregistration", "n", "days", "first", F.explode(F.sequence("opened_in", "until")).alias("month"))
    month_end = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
    summed = months.groupBy("aircraftregistration", "month").agg(
        F.sum("n").alias("open_orders"), F.sum("days").alias("days"), F.min("first").alias("first")).withColumn("end", month_end)
    return summed.select(
        "aircraftregistration", F.date_format("end", "yyyy-MM").alias("monthID"), "open_orders",
        ((F.col("open_orders") * F.unix_date("end") - F.col("days")) / F.col("open_orders")).alias("mean_age_days"),
        F.date_diff("end", "first").alias("oldest_age_days"),
    )


def _week(moment: Column | str) -> Column:
    """The Monday of a moment's week."""
    return F.date_trunc("week", moment).cast("date")


def based_aircraft(flights: DataFrame, last_week: Column) -> DataFrame:
    """``airport``, ``week_start`` and ``based_aircraft``: aircraft whose last arrival before
    the week's end was there, for every week from an aircraft's first arrival to ``last_week``."""
    arrivals = flights.where(~F.coalesce("cancelled", F.lit(False))).select(
        plain_code("aircraftregistration").alias("aircraft"), plain_code("arrivalairport").alias("airport"), "scheduledarrival",
    ).dropna()
    # The latest arrival of each week, the smallest airport among equal times.
    latest = F.max(F.struct("scheduledarrival")).alias("latest")
    times = arrivals.groupBy("aircraft", _week("scheduledarrival").alias("week"), "airport").agg(latest)
    weekly = times.groupBy("aircraft", "week").agg(F.max("latest").alias("latest"), F.collect_list(F.struct("latest", "airport")).alias("all"))
    here = F.array_min(F.transform(F.filter("all", lambda a: a["latest"] == F.col("latest")), lambda a: a["airport"]))
    following = F.lead("week").over(Window.partitionBy("aircraft").orderBy("week"))
    stays = weekly.select(here.alias("airport"), "week", F.coalesce(F.date_sub(following, 7), last_week).alias("until"))
    weeks = F.explode(F.sequence("week", "until", F.expr("INTERVAL 7 DAYS")))
    return stays.where("until >= week").select("airport", weeks.alias("week_start")).groupBy("airport", "week_start").agg(
        F.count(F.lit(1)).alias("based_aircraft"))


def station_maintenance_load(events: DataFrame, flights: DataFrame) -> DataFrame:
    """Weekly events and downtime at each airport against the aircraft based there.

    Airports and registrations are compared in upper case without outer spaces, and
    repeated events count once.  Overlapping events of an aircraft at one airport
    count their minutes once, in the week in which they fall.
    """
    held = events.withColumns({"airport": plain_code("airport"), "aircraftregistration": plain_code("aircraftregistration")})
    held = held.dropna(subset=["airport", "aircraftregistration"]).distinct()
    started = held.groupBy("airport", _week("starttime").alias("week_start")).agg(F.count(F.lit(1)).alias("events"))
    down = held.where("duration > 0").withColumn("end", plus_seconds("starttime", "duration"))
    minutes = covered_micros_by_day(down, ["airport", "aircraftregistration"], "starttime", "end").groupBy(
        "airport", _week("day").alias("week_start")).agg((F.sum("covered_us") / F.lit(60_000_000.0)).alias("downtime_minutes"))
    load = started.join(minutes, ["airport", "week_start"], "full").fillna(0, ["events", "downtime_minutes"])
    # The last week that an event reaches, from the events themselves.
    last_week = held.agg(F.max(_week(F.greatest("starttime", plus_seconds("starttime", "duration"))))).scalar()
    based = based_aircraft(flights, last_week)
    per_aircraft = F.col("downtime_minutes") / F.when(F.col("based_aircraft") > 0, F.col("based_aircraft"))
    return load.join(based, ["airport", "week_start"], "left").fillna(0, ["based_aircraft"]).select(
        "airport", "week_start", "events", "downtime_minutes", "based_aircraft", per_aircraft.alias("minutes_per_aircraft"))

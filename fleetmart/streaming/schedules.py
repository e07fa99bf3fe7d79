"""Double-booked aircraft from a stream of flights.

The stream keeps each aircraft's schedule, one list of legs per day, in its checkpointed
state.  A leg that arrives changes one day: the findings within that day are worked out
again and replace the stored ones, so those that a late leg overturns disappear.  Neighbours
on different days are compared when the findings are read, from the first and last
leg of each day.  The busiest aircraft is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, StructField, StructType, TimestampNTZType

from fleetmart import schemas
from fleetmart.functions.time import day_of, epoch_micros
from fleetmart.sources.keyed import KeyedTable
from fleetmart.streaming.jobs import MAX_FILES, finish, read_stream, start

REG = "aircraftregistration"
PREVIOUS = StructField("previous_arrival", TimestampNTZType())
#: Legs of an aircraft follow each other by departure, ties by the other columns.
LEG = StructType([schemas.FLIGHTS["scheduleddeparture"], *(f for f in schemas.FLIGHTS if f.name not in (REG, "scheduleddeparture"))])


def _days_table(sink: str) -> KeyedTable:
    """One row per aircraft and day."""
    columns = StructType([
        schemas.FLIGHTS[REG], StructField("day", DateType()), StructField("first", LEG),
        StructField("last_arrival", TimestampNTZType()), StructField("findings", ArrayType(StructType([*LEG, PREVIOUS]))),
    ])
    return KeyedTable(sink, columns, (REG, "day"), "date_format(day, 'yyyy-MM')")


def _overlaps(legs: Column) -> Column:
    """Legs that depart before the one just before them has arrived, with its arrival."""
    def with_previous(leg: Column, i: Column) -> Column:
        return leg.withField(PREVIOUS.name, F.get(legs, i - 1)["scheduledarrival"])

    return F.filter(F.transform(legs, with_previous), lambda leg: leg["scheduleddeparture"] < leg[PREVIOUS.name])


def schedule_days(flights: DataFrame, forget_after: str | None = None) -> DataFrame:
    """Each aircraft's days with their first leg, last arrival and overlapping legs."""
    at = F.timestamp_micros(epoch_micros("scheduleddeparture"))
    legs = flights.where(F.col(REG).isNotNull()).select(REG, at.alias("at"), F.struct(*LEG.names).alias("leg"))
    if forget_after is not None:
        legs = legs.withWatermark("at", forget_after)
    days = legs.groupBy(REG, F.window("at", "1 day")).agg(F.collect_list("leg").alias("legs"))
    days = days.select(REG, F.sort_array("legs").alias("legs"))
    return days.select(
        REG, day_of(F.get("legs", F.lit(0))["scheduleddeparture"]).alias("day"), F.get("legs", F.lit(0)).alias("first"),
        F.get("legs", F.size("legs") - 1)["scheduledarrival"].alias("last_arrival"), _overlaps(F.col("legs")).alias("findings"))


def run_overlapping_slots(
    spark: SparkSession, flights_folder: str, sink: str, checkpoint: str, forget_after: str | None = None,
    available_now: bool = True, max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Keep the double bookings at ``sink`` up to date; read them with :func:`read_overlapping_slots`.

    No leg is too late by default.  With ``forget_after``, such as ``"30 days"``, a day leaves the
    state once the latest departure seen is that far past it.  Its findings stay as they are,
    and legs that arrive for it afterwards are left out.
    """
    flights = read_stream(spark, flights_folder, schemas.FLIGHTS, max_files)
    query = start(schedule_days(flights, forget_after), _days_table(sink), checkpoint, "update", available_now)
    finish(query, available_now)
    return query


def read_overlapping_slots(spark: SparkSession, sink: str) -> DataFrame:
    """Every leg that departs before the aircraft's leg just before it arrives, with
    ``previous_arrival``."""
    days = _days_table(sink).read(spark)
    before = F.lag("last_arrival").over(Window.partitionBy(REG).orderBy("day"))
    first = days.select(REG, F.col("first").withField(PREVIOUS.name, before).alias("leg"))
    first = first.where(F.col("leg.scheduleddeparture") < F.col(f"leg.{PREVIOUS.name}"))
    found = days.select(REG, F.explode("findings").alias("leg")).union(first)
    return found.select(REG, "leg.*").select(*schemas.FLIGHTS.names, PREVIOUS.name)

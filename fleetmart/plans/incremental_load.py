"""Keeping the warehouse up to date from successive batches of source rows.

Each run takes only the source rows between the last run's mark and its own cut-off.
What it learns from them is kept under the run's number, and later runs read
that instead of the sources:

* ``members``: aircraft and reporters not seen before;
* ``spans``: the first and last day of activity;
* ``totals``: unrounded sums per fact key;
* ``waiting``: the queue of fact rows whose dimension members are missing, with their
  unrounded sums and the key they fail.  Every run tries them again.

The four dimensions are derived from the members, the spans and the lookups, which
come whole each time.  The facts are keyed tables: a run sums up all totals of the keys
it touched, checks them and those waiting against the dimensions, and updates the
rows that pass.  After each run all tables equal what a full rebuild from the rows taken
so far would give.

The marks are written last.  A run that stopped before that is repeated under
the same number and replaces what it left.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from fleetmart import schemas
from fleetmart.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, day_of, month_id
from fleetmart.operators.calendar import day_spine
from fleetmart.operators.lookup import first_failed_key
from fleetmart.plans import warehouse
from fleetmart.plans.kpis import flight_measures, maintenance_flags, monthly_logbook_counts
from fleetmart.sources.keyed import KeyedTable
from fleetmart.sources.staging import Zone, read_stage, stage

#: The column that dates the rows of each source.
DATED_BY = {"flights": "scheduleddeparture", "maintenanceevents": "starttime", "technicallogbookorders": "reportingdate"}
DIMENSIONS = ["AircraftDimension", "Months", "TemporalDimension", "PeopleDimension"]

UTILIZATION_TOTALS = (
    "aircraftID string, timeID date, flight_us long, flightCycles long, delays long, delay_us long, cancellations long, "
    "scheduledOutOfService long, unScheduledOutOfService long"
)
LOGBOOK_TOTALS = "aircraftID string, monthID string, personID string, counter long"


@dataclass(frozen=True)
class Fact:
    """A fact table: its keys, the month of a row, its totals and the dimensions it refers to."""

    keys: tuple[str, ...]
    month: str
    totals: str
    parents: tuple[tuple[str, str], ...]


FACTS = {
    "AircraftUtilization": Fact(
        ("aircraftID", "timeID"), "date_format(timeID, 'yyyy-MM')", UTILIZATION_TOTALS,
        (("aircraftID", "AircraftDimension"), ("timeID", "TemporalDimension"))),
    "LogBookReporting": Fact(
        ("aircraftID", "monthID", "personID"), "monthID", LOGBOOK_TOTALS,
        (("aircraftID", "AircraftDimension"), ("monthID", "Months"), ("personID", "PeopleDimension"))),
}


@dataclass(frozen=True)
class IncrementalWarehouse:
    """A warehouse under ``root`` and what its runs have learned."""

    root: str

    def zone(self, name: str) -> Zone:
        return Zone(f"{self.root.rstrip('/')}/{name}")

    def fact(self, table: str) -> KeyedTable:
        return KeyedTable(self.zone("warehouse").path(table), schemas.WAREHOUSE[table], FACTS[table].keys, FACTS[table].month)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A warehouse table as the last run left it."""
        return self.fact(table).read(spark) if table in FACTS else read_stage(spark, self.zone("warehouse"), table)

    def learned(self, spark: SparkSession, name: str, columns: str, up_to: int) -> DataFrame:
        """What runs up to number ``up_to`` have kept as ``name``, with their ``run``."""
        schema = StructType.fromDDL(f"{columns}, run int")
        return read_stage(spark, self.zone("learned"), name, schema, declared=True).where(F.col("run") <= up_to)

    def keep(self, df: DataFrame, name: str, run: int, *parts: str) -> None:
        """Store what run ``run`` has learned, replacing what it left before."""
        df.write.mode("overwrite").partitionBy(*parts).parquet(f"{self.zone('learned').path(name)}/run={run}")


# ------------------------------------------------------------ marks


def read_marks(spark: SparkSession, store: IncrementalWarehouse) -> tuple[int, dict[str, datetime]]:
    """The number of the last completed run, 0 before the first, and the mark it set per source."""
    runs = read_stage(spark, store.zone("learned"), "marks", StructType.fromDDL("table_name string, mark timestamp_ntz, run int"), declared=True)
    last = runs.agg(F.max("run")).first()[0]
    return (last or 0), {r.table_name: r.mark for r in runs.where(F.col("run") == last).collect()} if last else {}


def _moment(rows: DataFrame, column: str, value: datetime) -> Column:
    """``value`` as a literal of the column's own type, so that the scan can use it.

    A day lies before a moment when it begins before it."""
    if rows.schema[column].dataType == DateType():
        return F.lit(value.date() + timedelta(days=value.time() != datetime.min.time()))
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def take_batch(rows: DataFrame, column: str, mark: datetime | None, cutoff: datetime | None) -> tuple[DataFrame, datetime | None]:
    """The rows from ``mark`` up to ``cutoff`` and the next mark.

    Without a cut-off the next mark lies just behind the latest row, so rows that
    arrive meanwhile wait.  Undated rows belong to the first batch.
    """
    undated = F.col(column).isNull()
    if mark is not None:
        rows = rows.where(F.col(column) >= _moment(rows, column, mark))
    if cutoff is None:
        latest = rows.agg(F.max(column)).first()[0]
        if isinstance(latest, datetime):
            cutoff = latest + timedelta(microseconds=1)
        elif isinstance(latest, date):
            cutoff = datetime.combine(latest, datetime.min.time()) + timedelta(days=1)
        else:
            return rows, mark
    elif mark is not None:
        cutoff = max(mark, cutoff)
    before = F.col(column) < _moment(rows, column, cutoff)
    return rows.where(before if mark is not None else before | undated), cutoff


# ------------------------------------------------------------ dimensions


def _update_dimensions(spark: SparkSession, store: IncrementalWarehouse, run: int, batch: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add the batch's members and days, and store the dimensions derived from all of them."""
    flights, events, logbook = (batch[name] for name in DATED_BY)

    def all_members(name: str, columns: str, seen: DataFrame) -> DataFrame:
        known = store.learned(spark, name, columns, run - 1).drop("run")
        store.keep(seen.distinct().exceptAll(known), name, run)
        return store.learned(spark, name, columns, run).drop("run")

    registrations = flights.select("aircraftregistration").union(logbook.select("aircraftregistration"))
    aircraft = all_members("members/aircraft", "aircraftregistration string", registrations)
    people = all_members("members/people", "reporteurclass string, reporteurid string", logbook.select("reporteurclass", "reporteurid"))
    store.keep(warehouse.date_bounds(flights, events, logbook), "spans", run)
    span = store.learned(spark, "spans", "lo date, hi date", run).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = day_spine(span).select("ID", month_id("ID").alias("monthID"))

    target = store.zone("warehouse")
    stage(warehouse.aircraft_dimension(aircraft, aircraft, lookups["aircraft_lookup"]), target, "AircraftDimension")
    stage(warehouse.people_dimension(people, lookups["personnel_lookup"]), target, "PeopleDimension")
    stage(days, target, "TemporalDimension")
    stage(warehouse.months_dimension(read_stage(spark, target, "TemporalDimension")), target, "Months")
    return {name: read_stage(spark, target, name) for name in DIMENSIONS}


# ------------------------------------------------------------ facts


def utilization_totals(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Sums per aircraft and day in whole microseconds and counts, which add up exactly."""
    flown = flight_measures(flights).select(F.col("aircraftregistration").alias("aircraftID"), day_of("scheduleddeparture").alias("timeID"), "*")
    maintained = maintenance_flags(events).select(F.col("aircraftregistration").alias("aircraftID"), day_of("starttime").alias("timeID"), "*")
    names = StructType.fromDDL(UTILIZATION_TOTALS).names
    rows = [df.select(*[c for c in names if c in df.columns]) for df in (flown, maintained)]
    both = rows[0].unionByName(rows[1], allowMissingColumns=True).where(F.col("aircraftID").isNotNull())
    return both.groupBy("aircraftID", "timeID").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names[2:]])


def _measured(table: str, totals: DataFrame) -> DataFrame:
    """Totals as the fact's columns, rounded and capped."""
    if table == "LogBookReporting":
        return warehouse.fit_logbook(totals)
    hours, minutes = F.col("flight_us") / F.lit(float(MICROS_PER_HOUR)), F.col("delay_us") / F.lit(float(MICROS_PER_MINUTE))
    return warehouse.fit_utilization(totals.withColumns({"flightHours": hours, "delayedMinutes": minutes}))


def _update_fact(spark: SparkSession, store: IncrementalWarehouse, run: int, table: str, new: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Keep the batch's totals, and bring all keys that it or the queue holds up to date."""
    fact, keys = FACTS[table], list(FACTS[table].keys)
    columns = [f.name for f in StructType.fromDDL(fact.totals).fields]
    store.keep(new.withColumn("month", F.expr(fact.month)), f"totals/{table}", run, "month")

    log = store.learned(spark, f"totals/{table}", f"{fact.totals}, month string", run)
    own = log.where(F.col("run") == run)
    months = [r.month for r in own.select("month").distinct().collect()]
    touched = own.select(*keys)
    earlier = log.where(F.col("month").isin(months)).join(touched, keys, "left_semi")
    summed = earlier.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns if c not in keys])
    queue = store.learned(spark, f"waiting/{table}", f"{fact.totals}, failed_column string", run - 1).where(F.col("run") == run - 1)
    tried = summed.select(*columns).union(queue.join(touched, keys, "left_anti").select(*columns))

    checked = first_failed_key(tried, [(column, dims[parent], "ID") for column, parent in fact.parents])
    stage(checked, store.zone("learned"), f"checked/{table}")
    checked = read_stage(spark, store.zone("learned"), f"checked/{table}")
    store.keep(checked.where(F.col("failed_column").isNotNull()), f"waiting/{table}", run)
    store.fact(table).upsert(_measured(table, checked.where(F.col("failed_column").isNull())))


# ------------------------------------------------------------ the run


def load_increment(spark: SparkSession, sources: dict[str, DataFrame], store: IncrementalWarehouse, cutoff: datetime | None = None) -> int:
    """Bring the warehouse up to date with the rows dated before ``cutoff``, all if it
    is None.  ``sources`` holds the three dated tables and both lookups.  Returns the
    run's number."""
    last, marks = read_marks(spark, store)
    run = last + 1
    batch, following = {}, {}
    for name, column in DATED_BY.items():
        batch[name], following[name] = take_batch(sources[name], column, marks.get(name), cutoff)
    dims = _update_dimensions(spark, store, run, batch, sources)
    _update_fact(spark, store, run, "AircraftUtilization", utilization_totals(batch["flights"], batch["maintenanceevents"]), dims)
    _update_fact(spark, store, run, "LogBookReporting", monthly_logbook_counts(batch["technicallogbookorders"]), dims)
    rows = [(name, mark.isoformat(sep=" ")) for name, mark in following.items() if mark is not None]
    stored = spark.createDataFrame(rows, "table_name string, mark string").select("table_name", F.col("mark").cast("timestamp_ntz").alias("mark"))
    store.keep(stored, "marks", run)
    return run


def table_totals(spark: SparkSession, store: IncrementalWarehouse, run: int) -> DataFrame:
    """Per warehouse table: ``run``, ``table_name``, its ``rows``, and as ``total`` the flights
    or logbook entries that a fact counts."""
    summed = {"AircraftUtilization": F.sum("flightCycles"), "LogBookReporting": F.sum("counter")}
    parts = [
        store.read(spark, table).agg(F.count(F.lit(1)).alias("rows"), summed.get(table, F.lit(None)).cast("long").alias("total"))
        .select(F.lit(run).alias("run"), F.lit(table).alias("table_name"), "rows", "total")
        for table in schemas.LOAD_ORDER
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out

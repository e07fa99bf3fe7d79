"""Star-schema builders: four dimensions, two facts, their rejects and audits.

Dimensions keep the quirks of their sources on purpose (a registration listed
twice in the lookup gives two rows, a reporter filing under two classes gives
two rows); :func:`audit_constraints` reports what the target would refuse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart import schemas
from fleetmart.functions.codes import role_of_class
from fleetmart.functions.time import ceil_day, month_id, plus_seconds
from fleetmart.operators.calendar import day_spine
from fleetmart.operators.lookup import enrich, first_failed_key, lookup_misses
from fleetmart.operators.measures import fit_measure
from fleetmart.plans.kpis import daily_utilization, monthly_logbook_counts

UNKNOWN = "UNK"

# ---------------------------------------------------------------- dimensions


def aircraft_candidates(flights: DataFrame, logbook: DataFrame) -> DataFrame:
    """Distinct registrations of flights and the logbook (null once if present)."""
    reg = F.col("aircraftregistration").alias("ID")
    return flights.select(reg).union(logbook.select(reg)).distinct()


def _aircraft_matches(flights: DataFrame, logbook: DataFrame, aircraft_lookup: DataFrame) -> DataFrame:
    return enrich(
        aircraft_candidates(flights, logbook), "ID", aircraft_lookup, "aircraft_reg_code", ["aircraft_model", "manufacturer"]
    )


def aircraft_dimension(flights: DataFrame, logbook: DataFrame, aircraft_lookup: DataFrame) -> DataFrame:
    """Every registration seen in flights or the logbook, one row per matching
    lookup line, with model and manufacturer or ``UNK``."""
    m = _aircraft_matches(flights, logbook, aircraft_lookup)
    return m.select(
        "ID",
        F.coalesce("aircraft_model", F.lit(UNKNOWN)).alias("model"),
        F.coalesce("manufacturer", F.lit(UNKNOWN)).alias("manufacturer"),
    )


def aircraft_lookup_misses(flights: DataFrame, logbook: DataFrame, aircraft_lookup: DataFrame) -> DataFrame:
    """Registrations whose manufacturer could not be found in the lookup."""
    return lookup_misses(_aircraft_matches(flights, logbook, aircraft_lookup), "ID", "manufacturer")


def _people_matches(logbook: DataFrame, personnel_lookup: DataFrame) -> DataFrame:
    members = logbook.select("reporteurclass", "reporteurid").distinct()
    return enrich(members, "reporteurid", personnel_lookup, "reporteurid", ["airport"])


def people_dimension(logbook: DataFrame, personnel_lookup: DataFrame) -> DataFrame:
    """Each (class, reporter) of the logbook with home airport (or ``UNK``) and
    role ``P`` or ``M`` (null for other classes)."""
    m = _people_matches(logbook, personnel_lookup)
    return m.select(
        F.col("reporteurid").alias("ID"),
        F.coalesce("airport", F.lit(UNKNOWN)).alias("airport"),
        role_of_class(F.col("reporteurclass")).alias("role"),
    )


def personnel_lookup_misses(logbook: DataFrame, personnel_lookup: DataFrame) -> DataFrame:
    """Reporters whose home airport could not be found in the personnel lookup."""
    return lookup_misses(_people_matches(logbook, personnel_lookup), "reporteurid", "airport")


def date_bounds(flights: DataFrame, events: DataFrame, logbook: DataFrame) -> DataFrame:
    """First and last day needed to cover all activity (one row ``lo``, ``hi``).

    ``lo`` floors the earliest report, event start or departure; ``hi`` ceils
    the latest report, event end or arrival to the next midnight.  One
    aggregate per table, so each is scanned once for only the columns it needs.
    """
    ts = "timestamp_ntz"
    f = flights.agg(
        F.least(F.min("scheduleddeparture"), F.min("actualdeparture")).alias("lo"),
        F.greatest(F.max("scheduledarrival"), F.max("actualarrival")).alias("hi"),
    )
    e = events.agg(
        F.min("starttime").alias("lo"), F.max(plus_seconds("starttime", "duration")).alias("hi")
    )
    lg = logbook.agg(
        F.min("reportingdate").cast(ts).alias("lo"), F.max("reportingdate").cast(ts).alias("hi")
    )
    both = f.unionByName(e).unionByName(lg).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return both.select(F.col("lo").cast("date").alias("lo"), ceil_day("hi").alias("hi"))


def temporal_dimension(flights: DataFrame, events: DataFrame, logbook: DataFrame) -> DataFrame:
    """Dense calendar of days (``ID``) with their ``yyyy-MM`` month."""
    days = day_spine(date_bounds(flights, events, logbook))
    return days.select("ID", month_id("ID").alias("monthID"))


def months_dimension(temporal: DataFrame) -> DataFrame:
    """Distinct months of the calendar with their year."""
    return temporal.select(F.col("monthID").alias("ID")).distinct().select(
        "ID", F.substring("ID", 1, 4).cast("int").alias("y")
    )


# ---------------------------------------------------------------- facts

UTILIZATION_MEASURES = [
    "scheduledOutOfService",
    "unScheduledOutOfService",
    "flightHours",
    "flightCycles",
    "delays",
    "delayedMinutes",
    "cancellations",
]


def utilization_checked(
    flights: DataFrame, events: DataFrame, aircraft_dim: DataFrame, temporal_dim: DataFrame
) -> DataFrame:
    """Aircraft-day totals before rounding, tagged with their first failing key."""
    daily = daily_utilization(flights, events)
    return first_failed_key(daily, [("aircraftID", aircraft_dim, "ID"), ("timeID", temporal_dim, "ID")])


def fit_utilization(kept: DataFrame, *extra: str) -> DataFrame:
    """The fact's columns with fitted measures, and ``extra`` ones as they are."""
    caps = schemas.MEASURE_CAPS["AircraftUtilization"]
    return kept.select("aircraftID", "timeID", *[fit_measure(F.col(c), caps[c]).alias(c) for c in UTILIZATION_MEASURES], *extra)


def aircraft_utilization_fact(checked: DataFrame) -> DataFrame:
    """Kept aircraft-day rows, rounded half to even and capped to the target widths."""
    return fit_utilization(checked.where(F.col("failed_column").isNull()))


def utilization_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("failed_column").isNotNull()).select("aircraftID", "timeID", "failed_column")


def logbook_checked(logbook: DataFrame, aircraft_dim: DataFrame, months_dim: DataFrame, people_dim: DataFrame) -> DataFrame:
    """Monthly logbook counts tagged with their first failing key."""
    return first_failed_key(
        monthly_logbook_counts(logbook),
        [("aircraftID", aircraft_dim, "ID"), ("monthID", months_dim, "ID"), ("personID", people_dim, "ID")],
    )


def logbook_reporting_fact(checked: DataFrame) -> DataFrame:
    return fit_logbook(checked.where(F.col("failed_column").isNull()))


def fit_logbook(kept: DataFrame, *extra: str) -> DataFrame:
    """The fact's columns with the fitted count, and ``extra`` ones as they are."""
    cap = schemas.MEASURE_CAPS["LogBookReporting"]["counter"]
    return kept.select("aircraftID", "monthID", "personID", fit_measure(F.col("counter"), cap).alias("counter"), *extra)


def logbook_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("failed_column").isNotNull()).select(
        "aircraftID", "monthID", "personID", "counter", "failed_column"
    )


def overflow_report(utilization_checked_rows: DataFrame | None, logbook_checked_rows: DataFrame | None) -> DataFrame:
    """Rows above each measure's cap among rows that passed the key checks,
    before capping (flight hours after rounding, delayed minutes before).
    Either fact may be omitted; its measures are then left out."""
    parts = []
    if utilization_checked_rows is not None:
        u = utilization_checked_rows.where(F.col("failed_column").isNull())
        caps = schemas.MEASURE_CAPS["AircraftUtilization"]
        tested = {c: F.col(c) for c in UTILIZATION_MEASURES}
        tested["flightHours"] = F.bround(F.col("flightHours"), 0)
        u_counts = u.agg(*[F.count_if(tested[c] > caps[c]).alias(c) for c in UTILIZATION_MEASURES])
        stack = ", ".join(f"'{c}', {caps[c]}, `{c}`" for c in UTILIZATION_MEASURES)
        parts.append(u_counts.selectExpr(f"stack({len(UTILIZATION_MEASURES)}, {stack}) as (measure, cap, rows_over)"))
    if logbook_checked_rows is not None:
        lcap = schemas.MEASURE_CAPS["LogBookReporting"]["counter"]
        parts.append(
            logbook_checked_rows.where(F.col("failed_column").isNull()).agg(
                F.lit("counter").alias("measure"), F.lit(lcap).alias("cap"), F.count_if(F.col("counter") > lcap).alias("rows_over")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("measure", F.col("cap").cast("int"), F.col("rows_over").cast("long"))


# ---------------------------------------------------------------- the star


@dataclass
class StarSchema:
    """The six warehouse tables plus the rows set aside while building them."""

    tables: dict[str, DataFrame]
    utilization_rejects: DataFrame
    logbook_rejects: DataFrame
    overflow: DataFrame
    aircraft_misses: DataFrame
    personnel_misses: DataFrame


def build_star(sources: dict[str, DataFrame]) -> StarSchema:
    """All six warehouse tables from the five source tables they need."""
    flights = sources["flights"]
    events = sources["maintenanceevents"]
    logbook = sources["technicallogbookorders"]
    aircraft = aircraft_dimension(flights, logbook, sources["aircraft_lookup"])
    people = people_dimension(logbook, sources["personnel_lookup"])
    temporal = temporal_dimension(flights, events, logbook)
    months = months_dimension(temporal)
    u_checked = utilization_checked(flights, events, aircraft, temporal)
    l_checked = logbook_checked(logbook, aircraft, months, people)
    tables = {
        "AircraftDimension": aircraft,
        "Months": months,
        "TemporalDimension": temporal,
        "PeopleDimension": people,
        "AircraftUtilization": aircraft_utilization_fact(u_checked),
        "LogBookReporting": logbook_reporting_fact(l_checked),
    }
    return StarSchema(
        tables=tables,
        utilization_rejects=utilization_rejects(u_checked),
        logbook_rejects=logbook_rejects(l_checked),
        overflow=overflow_report(u_checked, l_checked),
        aircraft_misses=aircraft_lookup_misses(flights, logbook, sources["aircraft_lookup"]),
        personnel_misses=personnel_lookup_misses(logbook, sources["personnel_lookup"]),
    )


# ---------------------------------------------------------------- audit


def _pk_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    nulls = df.where(any_null).agg(F.count(F.lit(1)).alias("v"))
    dup = (
        df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
    )
    return nulls.unionByName(dup).agg(F.sum("v").cast("long").alias("violations"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of the target's keys, references, not-null, check and
    width constraints, one row per (table_name, constraint_name), zeros included."""
    parts: list[DataFrame] = []

    def row(table: str, constraint: str, counts: DataFrame) -> None:
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"), "violations"))

    for table in schemas.LOAD_ORDER:
        row(table, "pk", _pk_violations(tables[table], schemas.PRIMARY_KEYS[table]))
    for child, column, parent in schemas.FOREIGN_KEYS:
        parent_keys = tables[parent].select(F.col("ID").alias(column)).where(F.col(column).isNotNull()).distinct()
        orphans = tables[child].where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")
        row(child, f"fk_{column}", orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")))
    for table in schemas.LOAD_ORDER:
        df = tables[table]
        checks: list[tuple[str, object]] = []
        for c in schemas.NOT_NULL.get(table, []):
            checks.append((f"not_null_{c}", F.col(c).isNull()))
        if table == "PeopleDimension":
            checks.append(("check_role", F.col("role").isNotNull() & ~F.col("role").isin(*schemas.ROLES)))
        for c, width in schemas.WIDTHS.get(table, {}).items():
            checks.append((f"width_{c}", F.length(F.col(c).cast("string")) > width))
        for c, cap in schemas.MEASURE_CAPS.get(table, {}).items():
            checks.append((f"range_{c}", F.abs(F.col(c)) > cap))
        if not checks:
            continue
        counts = df.agg(*[F.count_if(pred).cast("long").alias(name) for name, pred in checks])
        stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
        parts.append(
            counts.selectExpr(f"stack({len(checks)}, {stack}) as (constraint_name, violations)").select(
                F.lit(table).alias("table_name"), "constraint_name", "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Business rules over the raw sources and the chained validation run.

Each row rule is a violation predicate that is never null (``coalesce`` to
false), so the rows a rule rejects and the rows it keeps always add up to its
input.  Uniqueness rules keep the row that sorts first, so the survivor does
not depend on read order.  BR8 repairs rows instead of dropping them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.codes import FLIGHT_ID_PATTERN, MEL_CATEGORIES, REPORTER_CLASSES, flight_id_date, flight_id_part
from fleetmart.functions.time import epoch_micros
from fleetmart.operators.dedup import flag_first
from fleetmart.operators.sequence import bucket_of, previous_row

HOUR = 3600
DAY = 24 * HOUR
# Duration limits in seconds per maintenance kind: (lower, upper); None is open.
DURATION_LIMITS = {
    "BR10a": ("Maintenance", None, DAY),
    "BR10b": ("Delay", None, HOUR),
    "BR10c": ("AircraftOnGround", HOUR, DAY),
    "BR10d": ("Revision", DAY, 31 * DAY),
}


def _never_null(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


# ------------------------------------------------------------------ row predicates


def bad_reporter_class(df: DataFrame) -> Column:
    """BR5: class missing or not exactly PIREP or MAREP."""
    c = F.col("reporteurclass")
    return _never_null(c.isNull() | ~c.isin(*REPORTER_CLASSES))


def bad_mel_category(df: DataFrame) -> Column:
    """BR6: MEL category present but not exactly A, B, C or D."""
    c = F.col("mel")
    return _never_null(c.isNotNull() & ~c.isin(*MEL_CATEGORIES))


def missing_airport(df: DataFrame) -> Column:
    """BR7: maintenance event without an airport."""
    return F.col("airport").isNull()


def duration_breach(rule: str) -> Callable[[DataFrame], Column]:
    kind, low, high = DURATION_LIMITS[rule]

    def pred(df: DataFrame) -> Column:
        d = F.col("duration")
        out = F.lit(False)
        if low is not None:
            out = out | (d < low)
        if high is not None:
            out = out | (d > high)
        return _never_null((F.col("kind") == kind) & out)

    pred.__doc__ = f"{rule}: a '{kind}' event outside its duration limits."
    return pred


def bad_flight_id(df: DataFrame) -> Column:
    """BR12: id missing or not in the date-origin-destination-number-registration format."""
    c = F.col("flightid")
    return _never_null(c.isNull() | ~c.rlike(FLIGHT_ID_PATTERN))


def arrival_not_after_departure(df: DataFrame) -> Column:
    """BR13: scheduled arrival at or before scheduled departure."""
    return _never_null(F.col("scheduledarrival") <= F.col("scheduleddeparture"))


def actual_arrival_not_after_departure(df: DataFrame) -> Column:
    """BR18: recorded arrival at or before recorded departure (rows missing a time pass)."""
    return _never_null(F.col("actualarrival") <= F.col("actualdeparture"))


def longer_than_a_day(df: DataFrame) -> Column:
    """BR14: scheduled to last more than 24 hours (exactly 24 passes)."""
    return _never_null((F.col("scheduledarrival") - F.col("scheduleddeparture")) > F.expr("INTERVAL '24' HOUR"))


def airports_disagree_with_id(df: DataFrame) -> Column:
    """BR17: an airport differs from the one encoded in the id (nulls violate)."""
    dep_ok = F.coalesce(F.col("departureairport") == flight_id_part(F.col("flightid"), 1), F.lit(False))
    arr_ok = F.coalesce(F.col("arrivalairport") == flight_id_part(F.col("flightid"), 2), F.lit(False))
    return ~(dep_ok & arr_ok)


ROW_RULES: dict[str, tuple[str, Callable[[DataFrame], Column]]] = {
    "BR5": ("technicallogbookorders", bad_reporter_class),
    "BR6": ("maintenanceevents", bad_mel_category),
    "BR7": ("maintenanceevents", missing_airport),
    "BR10a": ("maintenanceevents", duration_breach("BR10a")),
    "BR10b": ("maintenanceevents", duration_breach("BR10b")),
    "BR10c": ("maintenanceevents", duration_breach("BR10c")),
    "BR10d": ("maintenanceevents", duration_breach("BR10d")),
    "BR12": ("flights", bad_flight_id),
    "BR13": ("flights", arrival_not_after_departure),
    "BR18": ("flights", actual_arrival_not_after_departure),
    "BR14": ("flights", longer_than_a_day),
    "BR17": ("flights", airports_disagree_with_id),
}

# Flight rules a single row can be checked against on its own.
FLIGHT_ROW_RULES = ["BR12", "BR13", "BR14", "BR17", "BR18"]


def violations(df: DataFrame, rule: str) -> DataFrame:
    """Rows of ``df`` breaking row rule ``rule``, unchanged."""
    return df.where(ROW_RULES[rule][1](df))


def maintenance_duration_violations(events: DataFrame) -> DataFrame:
    """BR10a-d: events outside the duration limits of their kind, with the rule id."""
    rule = F.lit(None).cast("string")
    for r in reversed(list(DURATION_LIMITS)):
        rule = F.when(ROW_RULES[r][1](events), F.lit(r)).otherwise(rule)
    return events.withColumn("rule", rule).where(F.col("rule").isNotNull())


def bad_value_counts(df: DataFrame, rule: str, column: str) -> DataFrame:
    """Distinct offending values of ``column`` under ``rule`` with their row counts."""
    return violations(df, rule).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ cross-row rules


def repair_interruption_dates(interruptions: DataFrame) -> DataFrame:
    """BR8: align each departure with the date in its flight id.

    Adds ``date_status``: ``ok`` when the departure falls on the encoded day,
    ``repaired`` when it was replaced by that day at midnight, ``unparsable``
    when the id holds no valid date (the departure is kept).
    """
    encoded = flight_id_date(F.col("flightid"))
    same_day = _never_null(F.col("departure").cast("date") == encoded)
    status = F.when(encoded.isNull(), "unparsable").when(same_day, "ok").otherwise("repaired")
    departure = F.when(status == "repaired", encoded.cast("timestamp_ntz")).otherwise(F.col("departure"))
    return interruptions.withColumn("date_status", status).withColumn("departure", departure).select(
        *interruptions.columns, "date_status"
    )


def interruption_failures(interruptions: DataFrame, flights: DataFrame) -> DataFrame:
    """BR9: tag each interruption ``missing_flight`` (no flight with its id),
    ``not_delayed`` (no matching flight carries a delay code) or null (valid).

    Flights are first reduced to one row per id, so repeated flights never
    multiply interruptions.
    """
    status = flights.where(F.col("flightid").isNotNull()).groupBy("flightid").agg(
        F.max(F.col("delaycode").isNotNull()).alias("_delayed")
    )
    joined = interruptions.join(status, "flightid", "left")
    failure = F.when(F.col("_delayed").isNull(), "missing_flight").when(~F.col("_delayed"), "not_delayed")
    return joined.select(*interruptions.columns, failure.alias("failure"))


def slot_overlap_flags(flights: DataFrame) -> DataFrame:
    """Every row with ``previous_arrival`` (the scheduled arrival of the row just
    before it for the same aircraft) and ``overlaps_previous`` (BR16).

    Rows are ordered per aircraft by scheduled departure, ties by the other
    columns; only neighbours are compared.  The scan is split by departure day
    so a very busy aircraft is spread over many tasks.  Rows without an
    aircraft never violate.
    """
    cols = flights.columns
    keyed = flights.where(F.col("aircraftregistration").isNotNull()).withColumn(
        "_bkt", bucket_of(epoch_micros("scheduleddeparture"))
    )
    order = ["scheduleddeparture"] + [c for c in cols if c not in ("aircraftregistration", "scheduleddeparture")]
    prev = previous_row(keyed, ["aircraftregistration"], order, ["scheduledarrival"], bucket="_bkt")
    flagged = prev.select(
        *cols,
        F.col("previous_scheduledarrival").alias("previous_arrival"),
        _never_null(F.col("scheduleddeparture") < F.col("previous_scheduledarrival")).alias("overlaps_previous"),
    )
    unkeyed = flights.where(F.col("aircraftregistration").isNull()).select(
        *cols, F.lit(None).cast("timestamp_ntz").alias("previous_arrival"), F.lit(False).alias("overlaps_previous")
    )
    return flagged.unionByName(unkeyed)


def overlapping_slots(flights: DataFrame) -> DataFrame:
    """BR16: rows departing before the previous slot of the same aircraft
    arrives, with ``previous_arrival``."""
    cols = flights.columns
    keyed = flights.where(F.col("aircraftregistration").isNotNull())
    return slot_overlap_flags(keyed).where("overlaps_previous").select(*cols, "previous_arrival")


UNIQUE_KEYS = {
    "BR1": ("workpackages", "workpackageid"),
    "BR2": ("workorders", "workorderid"),
    "BR3": ("maintenanceevents", "maintenanceid"),
    "BR4": ("attachments", "file"),
    "BR11": ("flights", "flightid"),
}

SEVERITY_WARNING = {"BR10a", "BR10b", "BR10c", "BR10d", "BR17"}

# Order in which the chained run applies the rules.
RULE_ORDER = [
    "BR1", "BR2", "BR3", "BR4", "BR11", "BR5", "BR6", "BR7", "BR8", "BR9a", "BR9b",
    "BR10a", "BR10b", "BR10c", "BR10d", "BR12", "BR13", "BR18", "BR14", "BR16", "BR17",
]

RULE_TABLE = {
    **{r: t for r, (t, _) in UNIQUE_KEYS.items()},
    **{r: t for r, (t, _) in ROW_RULES.items()},
    "BR8": "operationinterruption",
    "BR9a": "operationinterruption",
    "BR9b": "operationinterruption",
    "BR16": "flights",
}

RULE_COLUMNS = {
    "BR1": ["workpackageid"], "BR2": ["workorderid"], "BR3": ["maintenanceid"], "BR4": ["file"],
    "BR11": ["flightid"], "BR5": ["reporteurclass"], "BR6": ["mel"], "BR7": ["airport"],
    "BR8": ["flightid", "departure"], "BR9a": ["flightid"], "BR9b": ["flightid"],
    "BR10a": ["kind", "duration"], "BR10b": ["kind", "duration"], "BR10c": ["kind", "duration"],
    "BR10d": ["kind", "duration"], "BR12": ["flightid"],
    "BR13": ["scheduleddeparture", "scheduledarrival"], "BR18": ["actualdeparture", "actualarrival"],
    "BR14": ["scheduleddeparture", "scheduledarrival"],
    "BR16": ["aircraftregistration", "scheduleddeparture", "scheduledarrival"],
    "BR17": ["flightid", "departureairport", "arrivalairport"],
}


@dataclass
class Validation:
    """Outcome of the chained run: tables tagged with the rule that dropped each
    row (``rule`` null for survivors), and the per-rule report."""

    tagged: dict[str, DataFrame]
    report: DataFrame

    def clean(self, table: str) -> DataFrame:
        df = self.tagged[table]
        return df.where(F.col("rule").isNull()).drop("rule")

    def rejected(self, table: str) -> DataFrame:
        return self.tagged[table].where(F.col("rule").isNotNull())


def first_failing(df: DataFrame, rule_ids: list[str]) -> Column:
    """The first of ``rule_ids`` (row rules, in order) the row breaks, or null.

    Applying row rules one after another, each to the survivors of the last,
    drops a row under the first rule it breaks, so one pass can tag them all.
    """
    tag = F.lit(None).cast("string")
    for r in reversed(rule_ids):
        tag = F.when(ROW_RULES[r][1](df), F.lit(r)).otherwise(tag)
    return tag


def _unique_tagged(df: DataFrame, key: str, rule: str) -> DataFrame:
    """``df`` with ``rule`` set on every row but the first per key."""
    return flag_first(df, key, "_first").select(*df.columns, F.when(~F.col("_first"), F.lit(rule)).alias("rule"))


def _then(tagged: DataFrame, rule_col: Column) -> DataFrame:
    """Tag survivors of ``tagged`` with ``rule_col`` (rows already tagged keep theirs)."""
    return tagged.withColumn("rule", F.coalesce(F.col("rule"), rule_col))


def validate_all(tables: dict[str, DataFrame], materialize: Callable[[DataFrame, str], DataFrame] | None = None) -> Validation:
    """Apply the rules in :data:`RULE_ORDER`, each to the survivors of the last.

    ``tables`` maps source names to frames (missing tables may be empty
    frames).  A rule whose table or columns are absent is reported
    ``skipped``.  Row rules are evaluated together as first-failing tags;
    uniqueness, BR9 and BR16 see exactly the survivors the order gives them.
    ``materialize`` may stage a tagged table and return it read back, so each
    table's chain is computed once however many outputs read it.
    """
    spark = next(iter(tables.values())).sparkSession
    mat = materialize or (lambda df, name: df)
    status = {r: "applied" for r in RULE_ORDER}

    def usable(rule: str) -> bool:
        table = RULE_TABLE[rule]
        ok = table in tables and all(c in tables[table].columns for c in RULE_COLUMNS[rule])
        if not ok:
            status[rule] = "skipped"
        return ok

    def untagged(table: str) -> DataFrame:
        return tables[table].withColumn("rule", F.lit(None).cast("string"))

    tagged: dict[str, DataFrame] = {}
    for rule in ("BR1", "BR2", "BR3", "BR4", "BR11"):
        table, key = UNIQUE_KEYS[rule]
        tagged[table] = _unique_tagged(tables[table], key, rule) if usable(rule) else untagged(table)
    for table in ("workpackages", "workorders", "attachments"):
        tagged[table] = mat(tagged[table], table)
    flights_unique = mat(tagged["flights"], "flights_unique")
    survivors_br11 = flights_unique.where(F.col("rule").isNull()).drop("rule")

    lb = untagged("technicallogbookorders")
    if usable("BR5"):
        lb = _then(lb, first_failing(lb, ["BR5"]))
    tagged["technicallogbookorders"] = lb  # row rules only: cheaper to judge again than to store

    me = tagged["maintenanceevents"]
    me_rules = [r for r in ("BR6", "BR7", "BR10a", "BR10b", "BR10c", "BR10d") if usable(r)]
    tagged["maintenanceevents"] = mat(_then(me, first_failing(me, me_rules)), "maintenanceevents")

    oi = untagged("operationinterruption")
    if usable("BR8"):
        oi = repair_interruption_dates(oi.drop("rule")).withColumn("rule", F.lit(None).cast("string"))
    if usable("BR9a") and usable("BR9b"):
        failed = interruption_failures(oi.drop("rule"), survivors_br11)
        tag = F.when(F.col("failure") == "missing_flight", "BR9a").when(F.col("failure") == "not_delayed", "BR9b")
        oi = failed.withColumn("rule", tag).drop("failure")
    oi = mat(oi, "operationinterruption")
    repaired = oi.agg(F.count_if(F.col("date_status") == "repaired").alias("violations")) if "date_status" in oi.columns else None
    tagged["operationinterruption"] = oi.drop("date_status")

    fl = flights_unique
    fl_rules = [r for r in ("BR12", "BR13", "BR18", "BR14") if usable(r)]
    fl = _then(fl, first_failing(fl, fl_rules))
    if usable("BR16"):
        alive = fl.where(F.col("rule").isNull()).drop("rule")
        flagged = slot_overlap_flags(alive).select(
            *alive.columns, F.when(F.col("overlaps_previous"), F.lit("BR16")).alias("rule")
        )
        fl = fl.where(F.col("rule").isNotNull()).unionByName(flagged)
    if usable("BR17"):
        fl = _then(fl, first_failing(fl, ["BR17"]))
    tagged["flights"] = mat(fl, "flights")

    counts = None
    for table, df in tagged.items():
        c = df.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
        counts = c if counts is None else counts.unionByName(c)
    if repaired is not None:
        counts = counts.unionByName(repaired.select(F.lit("BR8").alias("rule"), "violations"))
    rows = [(r, RULE_TABLE[r], "warning" if r in SEVERITY_WARNING else "error", status[r]) for r in RULE_ORDER]
    listed = spark.createDataFrame(rows, "rule string, table_name string, severity string, status string")
    report = listed.join(counts, "rule", "left").select(
        "rule", "table_name", "severity", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"), "status"
    )
    return Validation(tagged=tagged, report=report)

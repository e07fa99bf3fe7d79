"""Airline codes, code domains and flight-id parsing.

A flight id reads ``ddMMyy-DEP-ARR-NNNN-XX-XXX``: departure date, origin,
destination, flight number and the aircraft registration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value format of a flight id; \A and \z anchor the full string.
FLIGHT_ID_PATTERN = r"\A[0-9]{6}-[A-Z]{3}-[A-Z]{3}-[0-9]{4}-[A-Z]{2}-[A-Z]{3}\z"

# Maintenance kinds that put an aircraft out of service as planned work ...
SCHEDULED_KINDS = ("Maintenance", "Revision")
# ... and as unplanned work.
UNSCHEDULED_KINDS = ("Delay", "AircraftOnGround", "Safety")

# Minimum-equipment-list categories allowed on a maintenance event.
MEL_CATEGORIES = ("A", "B", "C", "D")

# Reporter classes of the technical logbook: pilot and maintenance reports.
REPORTER_CLASSES = ("PIREP", "MAREP")

# Two-digit years at or above this pivot belong to the 1900s.
CENTURY_PIVOT = 69


def role_of_class(reporter_class: Column) -> Column:
    """People-dimension role: ``M`` for MAREP, ``P`` for PIREP, null otherwise."""
    return F.when(reporter_class == "MAREP", F.lit("M")).when(reporter_class == "PIREP", F.lit("P"))


def flight_id_part(flight_id: Column, index: int) -> Column:
    """Part ``index`` (from 0) of the id split on '-', null when missing."""
    return F.get(F.split(flight_id, "-"), index)


def flight_id_date(flight_id: Column) -> Column:
    """Date encoded by the first six characters (``ddMMyy``), null when invalid."""
    prefix = F.substring(flight_id, 1, 6)
    yy = F.substring(prefix, 5, 2).cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.substring(prefix, 3, 2),
        F.substring(prefix, 1, 2),
    )
    return F.when(prefix.rlike(r"\A[0-9]{6}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def plain_code(column: Column | str) -> Column:
    """A registration or airport in upper case without surrounding spaces."""
    return F.upper(F.trim(column))

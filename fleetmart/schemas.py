"""Declared schemas of the source tables and the warehouse tables.

Sources are read with these schemas rather than inferred ones, so a drifting
extract fails loudly instead of silently changing types.  Warehouse constraints
(keys, references, widths, caps) are kept as data so the audit and the fact
builders share one definition.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FLIGHTS = _schema(
    ("aircraftregistration", StringType()),
    ("scheduleddeparture", TimestampNTZType()),
    ("scheduledarrival", TimestampNTZType()),
    ("flightid", StringType()),
    ("departureairport", StringType()),
    ("arrivalairport", StringType()),
    ("actualdeparture", TimestampNTZType()),
    ("actualarrival", TimestampNTZType()),
    ("cancelled", BooleanType()),
    ("delaycode", StringType()),
)

SLOTS = _schema(
    ("aircraftregistration", StringType()),
    ("scheduleddeparture", TimestampNTZType()),
    ("scheduledarrival", TimestampNTZType()),
)

# duration is the event length in whole seconds.
MAINTENANCE_EVENTS = _schema(
    ("maintenanceid", StringType()),
    ("aircraftregistration", StringType()),
    ("airport", StringType()),
    ("starttime", TimestampNTZType()),
    ("duration", LongType()),
    ("kind", StringType()),
    ("mel", StringType()),
)

OPERATION_INTERRUPTION = _schema(
    ("maintenanceid", StringType()),
    ("flightid", StringType()),
    ("departure", TimestampNTZType()),
)

LOGBOOK = _schema(
    ("workorderid", LongType()),
    ("aircraftregistration", StringType()),
    ("reporteurclass", StringType()),
    ("reporteurid", StringType()),
    ("reportingdate", DateType()),
)

WORK_ORDERS = _schema(
    ("workorderid", LongType()),
    ("aircraftregistration", StringType()),
    ("executiondate", DateType()),
    ("executionplace", StringType()),
    ("workpackage", LongType()),
    ("kind", StringType()),
)

WORK_PACKAGES = _schema(
    ("workpackageid", LongType()),
    ("executiondate", DateType()),
    ("executionplace", StringType()),
)

ATTACHMENTS = _schema(("file", StringType()), ("event", StringType()))

# Lookups arrive as CSV text, so every column stays a string.
AIRCRAFT_LOOKUP = _schema(
    ("aircraft_reg_code", StringType()),
    ("manufacturer_serial_number", StringType()),
    ("aircraft_model", StringType()),
    ("manufacturer", StringType()),
)

PERSONNEL_LOOKUP = _schema(("reporteurid", StringType()), ("airport", StringType()))

SOURCES: dict[str, StructType] = {
    "flights": FLIGHTS,
    "slots": SLOTS,
    "maintenanceevents": MAINTENANCE_EVENTS,
    "operationinterruption": OPERATION_INTERRUPTION,
    "technicallogbookorders": LOGBOOK,
    "workorders": WORK_ORDERS,
    "workpackages": WORK_PACKAGES,
    "attachments": ATTACHMENTS,
    "aircraft_lookup": AIRCRAFT_LOOKUP,
    "personnel_lookup": PERSONNEL_LOOKUP,
}

# Columns a source may lack; rules on them are then skipped.
OPTIONAL_COLUMNS = {"maintenanceevents": {"airport", "mel"}}

FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields]
MAINTENANCE_COLUMNS = [f.name for f in MAINTENANCE_EVENTS.fields]

# ---------------------------------------------------------------- warehouse

MONTHS = _schema(("ID", StringType()), ("y", IntegerType()))
TEMPORAL_DIMENSION = _schema(("ID", DateType()), ("monthID", StringType()))
AIRCRAFT_DIMENSION = _schema(("ID", StringType()), ("model", StringType()), ("manufacturer", StringType()))
PEOPLE_DIMENSION = _schema(("ID", StringType()), ("airport", StringType()), ("role", StringType()))
AIRCRAFT_UTILIZATION = _schema(
    ("aircraftID", StringType()),
    ("timeID", DateType()),
    ("scheduledOutOfService", IntegerType()),
    ("unScheduledOutOfService", IntegerType()),
    ("flightHours", IntegerType()),
    ("flightCycles", IntegerType()),
    ("delays", IntegerType()),
    ("delayedMinutes", IntegerType()),
    ("cancellations", IntegerType()),
)
LOGBOOK_REPORTING = _schema(
    ("aircraftID", StringType()),
    ("monthID", StringType()),
    ("personID", StringType()),
    ("counter", IntegerType()),
)

WAREHOUSE: dict[str, StructType] = {
    "AircraftDimension": AIRCRAFT_DIMENSION,
    "Months": MONTHS,
    "TemporalDimension": TEMPORAL_DIMENSION,
    "PeopleDimension": PEOPLE_DIMENSION,
    "AircraftUtilization": AIRCRAFT_UTILIZATION,
    "LogBookReporting": LOGBOOK_REPORTING,
}

# Parents before children: the order a loader must follow.
LOAD_ORDER = [
    "AircraftDimension",
    "Months",
    "TemporalDimension",
    "PeopleDimension",
    "AircraftUtilization",
    "LogBookReporting",
]

PRIMARY_KEYS: dict[str, list[str]] = {
    "Months": ["ID"],
    "TemporalDimension": ["ID"],
    "AircraftDimension": ["ID"],
    "PeopleDimension": ["ID"],
    "AircraftUtilization": ["aircraftID", "timeID"],
    "LogBookReporting": ["aircraftID", "monthID", "personID"],
}

# (child table, child column, parent table); the parent column is its key "ID".
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("TemporalDimension", "monthID", "Months"),
    ("AircraftUtilization", "aircraftID", "AircraftDimension"),
    ("AircraftUtilization", "timeID", "TemporalDimension"),
    ("LogBookReporting", "aircraftID", "AircraftDimension"),
    ("LogBookReporting", "monthID", "Months"),
    ("LogBookReporting", "personID", "PeopleDimension"),
]

NOT_NULL: dict[str, list[str]] = {
    "Months": ["y"],
    "TemporalDimension": ["monthID"],
    "AircraftDimension": ["model", "manufacturer"],
    "PeopleDimension": ["role"],
    "LogBookReporting": ["counter"],
}

# Text widths of the target columns.
WIDTHS: dict[str, dict[str, int]] = {
    "Months": {"ID": 7},
    "TemporalDimension": {"monthID": 7},
    "AircraftDimension": {"ID": 6, "model": 100, "manufacturer": 100},
    "PeopleDimension": {"ID": 6, "airport": 3, "role": 1},
    "AircraftUtilization": {"aircraftID": 6},
    "LogBookReporting": {"aircraftID": 6, "monthID": 7, "personID": 6},
}

# Upper bounds of the fact measures (two digits, three for delayed minutes).
MEASURE_CAPS: dict[str, dict[str, int]] = {
    "AircraftUtilization": {
        "scheduledOutOfService": 99,
        "unScheduledOutOfService": 99,
        "flightHours": 99,
        "flightCycles": 99,
        "delays": 99,
        "delayedMinutes": 999,
        "cancellations": 99,
    },
    "LogBookReporting": {"counter": 99},
}

ROLES = ("P", "M")

STRING_ARRAY = ArrayType(StringType())

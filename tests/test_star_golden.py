"""A small worked example of the star schema, checked row by row.

The flights, events, logbook and lookups below are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from fleetmart import schemas
from fleetmart.plans import warehouse


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def star(spark):
    flights = spark.createDataFrame(
        [
            ("XY-AAA", ts("2024-01-31 08:00"), ts("2024-01-31 09:30"), "f1", "BCN", "MAD", ts("2024-01-31 08:00"), ts("2024-01-31 09:30"), False, None),
            ("XY-AAA", ts("2024-01-31 23:30"), ts("2024-02-01 00:30"), "f2", "BCN", "MAD", ts("2024-02-01 00:10:30"), ts("2024-02-01 01:10:30"), False, "93"),
            ("XY-AAA", ts("2024-02-01 10:00"), ts("2024-02-01 11:00"), "f3", "BCN", "MAD", None, None, True, "41"),
            ("XY-BBB", ts("2024-01-31 01:00"), ts("2024-01-31 04:30"), "f4", "BCN", "MAD", ts("2024-01-31 21:00"), ts("2024-02-01 00:30"), False, "93"),
            ("XY-BBB", ts("2024-02-01 12:00"), ts("2024-02-01 13:00"), "f5", "BCN", "MAD", ts("2024-02-01 11:55"), ts("2024-02-01 12:55"), None, "93"),
        ],
        schemas.FLIGHTS,
    )
    events = spark.createDataFrame(
        [
            ("M1", "XY-AAA", "BCN", ts("2024-01-31 12:00"), 2 * 3600, "Maintenance", None),
            ("M2", "XY-AAA", "BCN", ts("2024-02-02 06:00"), 3 * 86400, "Revision", None),
            ("M3", "XY-BBB", "BCN", ts("2024-01-31 02:00"), 1800, "Delay", None),
            ("M4", "XY-ZZZ", "BCN", ts("2024-02-01 09:00"), 5 * 3600, "AircraftOnGround", None),
        ],
        schemas.MAINTENANCE_EVENTS,
    )
    logbook = spark.createDataFrame(
        [
            (1, "XY-AAA", "PIREP", "100001", date(2024, 1, 30)),
            (2, "XY-AAA", "PIREP", "100001", date(2024, 1, 31)),
            (3, "XY-CCC", "MAREP", "100002", date(2024, 2, 1)),
        ],
        schemas.LOGBOOK,
    )
    aircraft = spark.createDataFrame([("XY-AAA", "1", "737", "Boeing"), ("XY-BBB", "2", "A340", "Airbus")], schemas.AIRCRAFT_LOOKUP)
    people = spark.createDataFrame([("100002", "BCN")], schemas.PERSONNEL_LOOKUP)
    return warehouse.build_star(
        {"flights": flights, "maintenanceevents": events, "technicallogbookorders": logbook, "aircraft_lookup": aircraft, "personnel_lookup": people}
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_utilization(star):
    d = date
    assert rows(star.tables["AircraftUtilization"]) == [
        ("XY-AAA", d(2024, 1, 31), 1, 0, 2, 2, 1, 40, 0),
        ("XY-AAA", d(2024, 2, 1), 0, 0, 0, 0, 1, 0, 1),
        ("XY-AAA", d(2024, 2, 2), 1, 0, 0, 0, 0, 0, 0),
        ("XY-BBB", d(2024, 1, 31), 0, 1, 4, 1, 1, 999, 0),
        ("XY-BBB", d(2024, 2, 1), 0, 0, 1, 1, 1, -5, 0),
    ]
    assert rows(star.utilization_rejects) == [("XY-ZZZ", date(2024, 2, 1), "aircraftID")]


def test_dimensions(star):
    assert rows(star.tables["AircraftDimension"]) == [("XY-AAA", "737", "Boeing"), ("XY-BBB", "A340", "Airbus"), ("XY-CCC", "UNK", "UNK")]
    assert rows(star.tables["PeopleDimension"]) == [("100001", "UNK", "P"), ("100002", "BCN", "M")]
    days = rows(star.tables["TemporalDimension"])
    assert len(days) == 8 and days[0][0] == date(2024, 1, 30) and days[-1][0] == date(2024, 2, 6)
    assert rows(star.tables["Months"]) == [("2024-01", 2024), ("2024-02", 2024)]
    assert rows(star.tables["LogBookReporting"]) == [("XY-AAA", "2024-01", "100001", 2), ("XY-CCC", "2024-02", "100002", 1)]
    assert rows(star.aircraft_misses) == [("XY-CCC",)]
    assert rows(star.personnel_misses) == [("100001",)]


def test_overflow_and_audit(star):
    over = dict((r["measure"], r["rows_over"]) for r in star.overflow.collect())
    assert over["delayedMinutes"] == 1 and sum(over.values()) == 1
    audit = {(r["table_name"], r["constraint_name"]): r["violations"] for r in warehouse.audit_constraints(star.tables).collect()}
    assert audit[("AircraftDimension", "pk")] == 0
    assert audit[("AircraftDimension", "width_ID")] == 0
    assert audit[("Months", "width_ID")] == 0
    assert sum(audit.values()) == 0
    assert len(audit) == 39


def test_audit_reports_broken_rows(spark):
    tables = {
        "Months": spark.createDataFrame([("2024-01", 2024), ("2024-01", None)], schemas.MONTHS),
        "TemporalDimension": spark.createDataFrame([(date(2024, 1, 1), "2024-01"), (date(2024, 1, 2), "2024-13")], schemas.TEMPORAL_DIMENSION),
        "AircraftDimension": spark.createDataFrame([("XY-AAA", "737", "Boeing"), ("XY-AAA", "A3", None), (None, "x" * 101, "B")], schemas.AIRCRAFT_DIMENSION),
        "PeopleDimension": spark.createDataFrame([("1000011", "BCNX", "Q"), ("100002", "BCN", None)], schemas.PEOPLE_DIMENSION),
        "AircraftUtilization": spark.createDataFrame(
            [("XY-AAA", date(2024, 1, 1), 0, 0, -120, 1, 1, -1200, 0), ("XY-QQQ", date(2024, 3, 1), 0, 0, 1, 1, 1, 1, 0)], schemas.AIRCRAFT_UTILIZATION),
        "LogBookReporting": spark.createDataFrame([("XY-AAA", "2024-01", "100002", None)], schemas.LOGBOOK_REPORTING),
    }
    a = {(r["table_name"], r["constraint_name"]): r["violations"] for r in warehouse.audit_constraints(tables).collect()}
    assert a[("Months", "pk")] == 1 and a[("Months", "not_null_y")] == 1
    assert a[("TemporalDimension", "fk_monthID")] == 1
    assert a[("AircraftDimension", "pk")] == 2
    assert a[("AircraftDimension", "width_model")] == 1 and a[("AircraftDimension", "not_null_manufacturer")] == 1
    assert a[("PeopleDimension", "check_role")] == 1 and a[("PeopleDimension", "not_null_role")] == 1
    assert a[("PeopleDimension", "width_ID")] == 1 and a[("PeopleDimension", "width_airport")] == 1
    assert a[("AircraftUtilization", "fk_aircraftID")] == 1 and a[("AircraftUtilization", "fk_timeID")] == 1
    assert a[("AircraftUtilization", "range_flightHours")] == 1 and a[("AircraftUtilization", "range_delayedMinutes")] == 1
    assert a[("LogBookReporting", "not_null_counter")] == 1

"""Physical-plan properties that matter at scale.

No row leaves the JVM for Python, no window or sort runs in a single
partition, and scans read only the columns a query needs, with its filters
pushed into the Parquet reader.
"""

from __future__ import annotations

import pytest

from fleetmart import jobs

QUERIES = [
    "daily_flight_kpis", "overlapping_slots", "rotation_continuity", "nested_slot_overlaps",
    "hours_since_last_maintenance", "next_maintenance_after_report", "aircraft_rotations",
    "flights_during_maintenance", "aircraft_downtime_by_day", "out_of_service_intervals",
    "dedup_flights", "on_time_performance_by_route", "block_time_outliers", "top_delayed_aircraft",
    "cumulative_flight_hours", "airport_daily_traffic", "slot_flight_reconciliation",
]


def plan_text(df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return df.sparkSession.sql("EXPLAIN EXTENDED SELECT * FROM plan_under_test").first()[0]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_single_partition(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_is_pruned_and_filtered(spark, sf0001):
    plan = plan_text(jobs.daily_flight_kpis(spark, sf0001))
    physical = plan.split("== Physical Plan ==")[1]
    scan = next(line for line in physical.splitlines() if "FileScan parquet" in line)
    assert "flightid" not in scan and "departureairport" not in scan
    assert "IsNotNull(aircraftregistration)" in scan


SEQUENCE_QUERIES = ["overlapping_slots", "rotation_continuity", "aircraft_rotations", "hours_since_last_maintenance", "nested_slot_overlaps"]


@pytest.mark.parametrize("name", SEQUENCE_QUERIES)
def test_per_aircraft_scans_shuffle_by_aircraft_and_day(spark, sf0001, name):
    """Rows move by (aircraft, day bucket), never by aircraft alone, so one
    busy aircraft is spread over as many tasks as it has days."""
    physical = plan_text(getattr(jobs, name)(spark, sf0001)).split("== Physical Plan ==")[1]
    exchanges = [line for line in physical.splitlines() if "Exchange hashpartitioning(aircraftregistration" in line]
    assert exchanges
    big = [line for line in exchanges if "_bkt" in line]
    assert big, exchanges

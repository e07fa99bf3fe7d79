"""Deliveries with drifting columns."""

from __future__ import annotations

from datetime import datetime

from fleetmart.sources.deliveries import DeliveryZone

COLUMNS = "maintenanceid string, aircraftregistration string, airport string, starttime timestamp_ntz, duration long, kind string, mel string"
ROW = ("ME1", "QA-BCD", "LIS", datetime(2025, 1, 2, 3), 60, "Delay", "A")


def test_deliveries_are_matched_by_name_and_staged_once(spark, scratch):
    zone = DeliveryZone(scratch)
    event = spark.createDataFrame([ROW, ROW], COLUMNS)
    receive = lambda df, name: zone.receive(df, "maintenanceevents", name)
    assert zone.read(spark, "maintenanceevents").count() == 0
    assert receive(event.drop("airport", "mel"), "a") == "staged"
    assert receive(event.select(*[event[c].alias(c.upper()) for c in reversed(event.columns)]).selectExpr("*", "1 AS remark"), "b") == "staged"
    assert receive(event.withColumnRenamed("starttime", "begin"), "c") == "refused"
    assert zone.read(spark, "maintenanceevents").count() == 4
    assert receive(event, "c") == "staged"
    assert receive(event, "c") == receive(event, "a") == "repeated"
    bare = (*ROW[:2], None, *ROW[3:6], None)
    assert sorted(map(tuple, zone.read(spark, "maintenanceevents").collect()), key=str) == sorted([bare, bare, ROW, ROW, ROW, ROW], key=str)
    report = {(r.delivery, r.outcome): (r.missing, r.absent, r.unknown) for r in zone.attempts(spark).collect()}
    assert report["a", "staged"] == ([], ["airport", "mel"], [])
    assert report["b", "staged"] == ([], [], ["remark"])
    assert report["c", "refused"] == (["starttime"], [], ["begin"])


def test_a_column_given_twice_is_refused(spark, scratch):
    event = spark.createDataFrame([ROW], COLUMNS)
    twice = event.toDF(*event.columns[:-1], "Kind")
    assert DeliveryZone(scratch).receive(twice, "maintenanceevents", "a") == "refused"

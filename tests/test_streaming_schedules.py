"""Double bookings found in a stream equal those of the whole table, whatever the
order of arrival.  The flights are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from fleetmart import schemas
from fleetmart.plans.rules import overlapping_slots
from fleetmart.streaming.schedules import read_overlapping_slots, run_overlapping_slots


def leg(reg, start, hours, number, code=None):
    departure = datetime(2025, 3, 30) + timedelta(hours=start)
    return (reg, departure, departure + timedelta(hours=hours), number, "BCN", None, None, None, None, code)


def land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.FLIGHTS).coalesce(1).write.mode("append").parquet(folder)


def found(df):
    return sorted((tuple(r) for r in df.select(*schemas.FLIGHTS.names, "previous_arrival").collect()), key=str)


def test_late_legs_correct_and_withdraw_findings(spark, scratch):
    flights, sink, checkpoint = f"{scratch}/flights", f"{scratch}/sink", f"{scratch}/checkpoint"
    early = [leg("QA-AAA", 8, 6, "a"), leg("QA-AAA", 12, 1, "c"), leg("QA-AAA", 22, 5, "d"), leg("QA-AAA", 25, 1, "e")]
    land(spark, early, flights)
    run_overlapping_slots(spark, flights, sink, checkpoint)
    assert [r[3] for r in found(read_overlapping_slots(spark, sink))] == ["c", "e"]
    late = [leg("QA-AAA", 9, 2, "b"), leg("QA-AAA", 23, 1, "f")]  # each comes between two others
    land(spark, late, flights)
    run_overlapping_slots(spark, flights, sink, checkpoint)
    assert sorted(r[3] for r in found(read_overlapping_slots(spark, sink))) == ["b", "f"]


def test_any_order_gives_the_result_of_the_whole_table(spark, scratch):
    pick = random.Random(2)
    rows = [leg(pick.choice(["QA-AAA", "QA-AAA", "QA-BBB", None]), pick.randrange(-60, 120) / 2, pick.randrange(-1, 9),
                pick.choice(["1", "2", None]), pick.choice([None, "93"])) for _ in range(300)]
    rows += rows[:40]
    flights, sink, checkpoint = f"{scratch}/flights", f"{scratch}/sink", f"{scratch}/checkpoint"
    for part in range(3):
        land(spark, rows[part::3], flights)
        run_overlapping_slots(spark, flights, sink, checkpoint)
    want = found(overlapping_slots(spark.createDataFrame(rows, schemas.FLIGHTS)))
    assert len(want) > 50 and found(read_overlapping_slots(spark, sink)) == want


def test_old_days_are_forgotten_only_with_a_limit(spark, scratch):
    flights, sink, checkpoint = f"{scratch}/flights", f"{scratch}/sink", f"{scratch}/checkpoint"
    steps = [[leg("QA-AAA", 1, 3, "a"), leg("QA-AAA", 2, 1, "b")], [leg("QA-AAA", 24 * 9, 1, "c")], [leg("QA-AAA", 1.5, 1, "late")]]
    for rows in steps:
        land(spark, rows, flights)
        query = run_overlapping_slots(spark, flights, sink, checkpoint, forget_after="3 days")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert [r[3] for r in found(read_overlapping_slots(spark, sink))] == ["b"]

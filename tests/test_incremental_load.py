"""Incremental loads against full rebuilds from the same rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetmart import schemas
from fleetmart.plans import incremental_load, warehouse
from fleetmart.plans.incremental_load import DATED_BY, IncrementalWarehouse, load_increment
from fleetmart.sources.keyed import KeyedTable
from fleetmart.sources.tables import read_sources
from tests.test_etl import same_rows

SOURCES = [*DATED_BY, "aircraft_lookup", "personnel_lookup"]


def up_to(sources, cutoff):
    """The rows that loads up to ``cutoff`` should have taken."""
    if cutoff is None:
        return sources
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return sources | {n: sources[n].where((F.col(c) < limit) | F.col(c).isNull()) for n, c in DATED_BY.items()}


def assert_equals_rebuild(spark, store, sources):
    rebuilt = warehouse.build_star(sources)
    for table in schemas.LOAD_ORDER:
        assert same_rows(store.read(spark, table), rebuilt.tables[table]), table


def test_every_run_equals_a_full_rebuild(spark, sf0001, scratch, monkeypatch):
    sources = read_sources(spark, sf0001, SOURCES)
    # An aircraft is maintained before it flies: its day waits until it appears.
    early = spark.createDataFrame([("ME-early", "QA-NEW", "LIS", "2025-01-05 10:00:00", 60, "Maintenance", "A")],
                                  "maintenanceid string, aircraftregistration string, airport string, starttime string, duration long, kind string, mel string")
    events = sources["maintenanceevents"]
    sources["maintenanceevents"] = events.unionByName(early.withColumn("starttime", F.col("starttime").cast("timestamp_ntz")))
    late = sources["flights"].where(F.col("scheduleddeparture") >= F.lit("2025-05-01").cast("timestamp_ntz")).limit(1)
    sources["flights"] = sources["flights"].unionByName(late.withColumn("aircraftregistration", F.lit("QA-NEW")))
    store = IncrementalWarehouse(scratch)
    new_day = lambda: store.read(spark, "AircraftUtilization").where("aircraftID = 'QA-NEW' AND timeID = '2025-01-05'").count()

    # The second cut-off lies inside a day, so that day's rows come in two batches.
    load_increment(spark, sources, store, datetime(2025, 4, 1))
    assert_equals_rebuild(spark, store, up_to(sources, datetime(2025, 4, 1)))
    assert new_day() == 0
    # A run that stops before it stores its marks is repeated and adds nothing twice.
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental_load, "_measured", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_increment(spark, sources, store, datetime(2025, 8, 16, 13, 30))
    assert load_increment(spark, sources, store, datetime(2025, 8, 16, 13, 30)) == 2
    assert_equals_rebuild(spark, store, up_to(sources, datetime(2025, 8, 16, 13, 30)))
    assert new_day() == 1
    for _ in range(2):
        load_increment(spark, sources, store)
        assert_equals_rebuild(spark, store, sources)


def test_a_run_reads_no_earlier_rows(spark, sf0001, capsys):
    sources = read_sources(spark, sf0001, SOURCES)
    for name, column in DATED_BY.items():
        rows, _ = incremental_load.take_batch(sources[name], column, datetime(2025, 6, 1), datetime(2025, 7, 1))
        rows.select(column).explain("formatted")
        plan = capsys.readouterr().out
        assert f"GreaterThanOrEqual({column},2025-06-01" in plan and f"LessThan({column},2025-07-01" in plan
        assert rows.where(F.col(column) < "2025-06-01").count() == 0


def test_keyed_table_replaces_and_inserts(spark, scratch):
    frame = lambda rows: spark.createDataFrame(rows, "id string, n long")
    table = KeyedTable(f"{scratch}/keyed", frame([]).schema, ("id",), "substring(id, 1, 1)")
    assert table.read(spark).count() == 0
    table.upsert(frame([("a1", 1), ("a2", 2), ("b1", 3)]))
    table.upsert(frame([]))
    for _ in range(2):
        table.upsert(frame([("a2", 20), ("c1", 4)]))
        assert sorted(map(tuple, table.read(spark).collect())) == [("a1", 1), ("a2", 20), ("b1", 3), ("c1", 4)]

"""ETL phases: round trips, reruns, resumption, increments and upserts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetmart import jobs, schemas
from fleetmart.plans import etl, increments, warehouse
from fleetmart.sources.catalog import ParquetSource, folder_catalog
from fleetmart.sources.staging import read_stage
from fleetmart.sources.tables import read_source, read_sources
from fleetmart.sources.warehouse_target import ParquetTarget


def same_rows(a, b) -> bool:
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def source(sf0001):
    return sf0001


def test_extract_round_trip_and_rerun(spark, source, scratch):
    layout = etl.RunLayout(scratch)
    first = {r["table_name"]: r["rows"] for r in etl.extract_sources(spark, source, layout).collect()}
    again = {r["table_name"]: r["rows"] for r in etl.extract_sources(spark, source, layout).collect()}
    assert first == again
    for name in schemas.SOURCES:
        src = read_source(spark, source, name)
        assert first[name] == src.count()
        assert same_rows(read_stage(spark, layout.raw, name), src)


def test_build_load_refresh(spark, source, scratch):
    layout = etl.RunLayout(scratch)
    etl.extract_sources(spark, source, layout, etl.STAR_INPUTS)
    built = {r["table_name"]: r["rows"] for r in etl.build_star_schema(spark, layout).collect()}
    snapshot = {t: read_stage(spark, layout.transformed, t).collect() for t in schemas.LOAD_ORDER}
    rebuilt = {r["table_name"]: r["rows"] for r in etl.build_star_schema(spark, layout).collect()}
    assert built == rebuilt
    for t in schemas.LOAD_ORDER:
        assert sorted(map(tuple, snapshot[t]), key=str) == sorted(map(tuple, read_stage(spark, layout.transformed, t).collect()), key=str)
    rejects = spark.read.option("header", True).csv(f"{layout.rejects_folder}/AircraftUtilization_aircraftID_errors")
    assert rejects.columns == ["aircraftID", "timeID", "failed_column"]

    loaded = {r["table_name"]: r["rows_loaded"] for r in etl.load_warehouse(spark, layout).collect()}
    assert loaded == built
    etl.load_warehouse(spark, layout)
    for t in schemas.LOAD_ORDER:
        target = layout.warehouse.read(spark, t)
        assert target.count() == 2 * built[t]
        assert all(c == c.upper() for c in target.columns)
    for _ in range(2):
        refreshed = {r["table_name"]: r["rows"] for r in etl.refresh_warehouse(spark, layout).collect()}
        assert refreshed == built


def test_resume_equals_uninterrupted_run(spark, source, scratch):
    straight = etl.RunLayout(f"{scratch}/straight")
    resumed = etl.RunLayout(f"{scratch}/resumed")
    a = sorted(tuple(r) for r in etl.run_etl(spark, source, straight, validate_sources=True).collect())
    etl.extract_sources(spark, source, resumed)
    etl.validate(spark, resumed)
    # A transform that stopped part way: one staged table is half written.
    read_stage(spark, resumed.raw, "flights").limit(3).write.mode("overwrite").parquet(resumed.transformed.path("AircraftUtilization"))
    b = sorted(tuple(r) for r in etl.run_etl(spark, source, resumed, validate_sources=True, start_phase="transform").collect())
    assert a == b
    for t in schemas.LOAD_ORDER:
        assert same_rows(read_stage(spark, straight.transformed, t), read_stage(spark, resumed.transformed, t))


def test_validated_run_feeds_clean_tables(spark, source, scratch):
    layout = etl.RunLayout(scratch)
    out = etl.run_etl(spark, source, layout, validate_sources=True)
    assert {r["table_name"] for r in out.collect()} == set(schemas.LOAD_ORDER)
    clean = read_stage(spark, layout.clean, "flights")
    raw = read_stage(spark, layout.raw, "flights")
    rejected = read_stage(spark, layout.rejected, "flights")
    assert clean.count() + rejected.count() == raw.count()
    assert clean.where(F.col("flightid").isNull()).count() == 0


def test_incremental_extract_equals_source(spark, source, scratch):
    flights = read_source(spark, source, "flights")
    staged, marks = f"{scratch}/staged", f"{scratch}/marks"
    for cutoff in (datetime(2025, 4, 1), datetime(2025, 8, 1), None):
        increments.extract_increment(spark, flights, staged, marks, cutoff=cutoff)
    once = increments.read_increments(spark, staged, schemas.FLIGHT_COLUMNS)
    assert same_rows(once, flights)
    increments.extract_increment(spark, flights, staged, marks, cutoff=None)
    assert increments.read_increments(spark, staged, schemas.FLIGHT_COLUMNS).count() == flights.count()


def test_increment_rerun_before_mark_moves_replaces_its_batch(spark, source, scratch, monkeypatch):
    """A run that wrote its batch but stopped before storing the mark is rerun
    from the same mark and replaces that batch."""
    flights = read_source(spark, source, "flights")
    staged, marks = f"{scratch}/staged", f"{scratch}/marks"
    increments.extract_increment(spark, flights, staged, marks, cutoff=datetime(2025, 4, 1))
    with monkeypatch.context() as stopped:
        stopped.setattr(increments, "write_mark", lambda *args: None)
        increments.extract_increment(spark, flights, staged, marks, cutoff=datetime(2025, 8, 1))
    increments.extract_increment(spark, flights, staged, marks, cutoff=datetime(2025, 8, 1))
    before = flights.where(F.col("scheduleddeparture") < F.lit("2025-08-01").cast("timestamp_ntz"))
    assert same_rows(increments.read_increments(spark, staged, schemas.FLIGHT_COLUMNS), before)


def test_upsert_equals_full_rebuild(spark, source):
    merged = jobs.daily_utilization_upsert(spark, source)
    src = read_sources(spark, source, ["flights", "maintenanceevents", "technicallogbookorders", "aircraft_lookup", "personnel_lookup"])
    full = warehouse.build_star(src).tables["AircraftUtilization"]
    assert same_rows(merged, full)


def test_repeated_increments_in_any_order_stage_nothing_twice(spark, source, scratch):
    flights = read_source(spark, source, "flights")
    staged, marks = f"{scratch}/staged", f"{scratch}/marks"
    for cutoff in (datetime(2025, 4, 1), datetime(2025, 8, 1), datetime(2025, 4, 1), None, datetime(2025, 8, 1), None):
        increments.extract_increment(spark, flights, staged, marks, cutoff=cutoff)
    assert same_rows(increments.read_increments(spark, staged, schemas.FLIGHT_COLUMNS), flights)


@pytest.mark.parametrize("start_phase", ["validate", "transform", "load"])
def test_resuming_without_the_earlier_phases_leaves_the_target_alone(spark, scratch, start_phase):
    target = ParquetTarget(f"{scratch}/warehouse")
    month = spark.createDataFrame([("2025-01", "2025")], "ID string, yearID string")
    target.write(month, "Months", "append")
    with pytest.raises(RuntimeError, match="not completed"):
        etl.run_etl(spark, f"{scratch}/none", etl.RunLayout(f"{scratch}/empty"), target=target, start_phase=start_phase)
    assert target.read(spark, "Months").count() == 1


def test_resuming_a_validated_run_needs_the_validation(spark, source, scratch):
    layout = etl.RunLayout(scratch)
    etl.extract_sources(spark, source, layout)
    with pytest.raises(RuntimeError, match="validate"):
        etl.run_etl(spark, source, layout, validate_sources=True, start_phase="transform")


def test_a_run_cannot_pass_an_interrupted_one(spark, source, scratch):
    """A second run that stops while it replaces the sources leaves nothing to resume from."""
    layout = etl.RunLayout(scratch)
    whole = folder_catalog(source)
    etl.run_etl(spark, whole, layout)
    with pytest.raises(AnalysisException):
        etl.run_etl(spark, whole | {"slots": ParquetSource(f"{scratch}/nothing")}, layout)
    for phase in ("transform", "load"):
        with pytest.raises(etl.PhaseNotCompleted):
            etl.run_etl(spark, whole, layout, start_phase=phase)
    etl.run_etl(spark, whole, layout, end_phase="extract")
    with pytest.raises(etl.PhaseNotCompleted, match="transform"):
        etl.run_etl(spark, whole, layout, start_phase="load")
    etl.run_etl(spark, whole, layout, start_phase="transform")
    etl.run_etl(spark, whole, layout, start_phase="load")


def test_a_clean_audit_loads_the_same_from_every_start(spark, source, scratch, monkeypatch):
    """With an audit that finds nothing, the tables are loaded whatever phase a run starts at."""
    def nothing_wrong(spark, layout):
        return spark.createDataFrame([("Months", "pk", 0)], "table_name string, constraint_name string, violations long")

    monkeypatch.setattr(etl, "audit", nothing_wrong)
    layout = etl.RunLayout(scratch)
    for phase in ("extract", "transform", "load"):
        assert all(r.loaded for r in etl.run_etl(spark, source, layout, start_phase=phase).collect())
        for table in schemas.LOAD_ORDER:
            staged = read_stage(spark, layout.transformed, table)
            assert same_rows(layout.warehouse.read(spark, table).toDF(*staged.columns), staged)

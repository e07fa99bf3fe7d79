"""Runnable jobs: each takes a session and the folder holding the source
tables, and returns its result as a DataFrame.

Jobs that stage or load tables do so in a fresh folder under the shared
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart import schemas
from fleetmart.operators.dedup import keep_first
from fleetmart.plans import (
    approx, conformed_load, etl, incremental_load, increments, kpis, maintenance, models, network, operations, reliability, reports, rules, warehouse,
)
from fleetmart.plans.etl import RunLayout
from fleetmart.session import new_run_folder
from fleetmart.sources.staging import read_stage, stage
from fleetmart.sources.tables import read_source, read_sources


def _src(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, folder, n) for n in names]


# ------------------------------------------------------------ daily and monthly totals


def daily_flight_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return kpis.daily_flight_kpis(flights)


def daily_maintenance_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    (events,) = _src(spark, source_dir, "maintenanceevents")
    return kpis.daily_maintenance_kpis(events)


def monthly_logbook_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    (logbook,) = _src(spark, source_dir, "technicallogbookorders")
    return kpis.monthly_logbook_counts(logbook)


# ------------------------------------------------------------ dimensions


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, events, logbook = _src(spark, source_dir, "flights", "maintenanceevents", "technicallogbookorders")
    return warehouse.date_bounds(flights, events, logbook)


def _staged(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    """Stage ``df`` as ``table`` in a fresh run folder and return it read back."""
    layout = _layout(spark, job)
    stage(df, layout.transformed, table)
    return read_stage(spark, layout.transformed, table)


def temporal_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages and returns TemporalDimension."""
    flights, events, logbook = _src(spark, source_dir, "flights", "maintenanceevents", "technicallogbookorders")
    return _staged(spark, warehouse.temporal_dimension(flights, events, logbook), "temporal_dimension", "TemporalDimension")


def months_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages and returns Months."""
    flights, events, logbook = _src(spark, source_dir, "flights", "maintenanceevents", "technicallogbookorders")
    months = warehouse.months_dimension(warehouse.temporal_dimension(flights, events, logbook))
    return _staged(spark, months, "months_dimension", "Months")


def aircraft_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages and returns AircraftDimension."""
    flights, logbook, lookup = _src(spark, source_dir, "flights", "technicallogbookorders", "aircraft_lookup")
    return _staged(spark, warehouse.aircraft_dimension(flights, logbook, lookup), "aircraft_dimension", "AircraftDimension")


def aircraft_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, logbook, lookup = _src(spark, source_dir, "flights", "technicallogbookorders", "aircraft_lookup")
    return warehouse.aircraft_lookup_misses(flights, logbook, lookup)


def people_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages and returns PeopleDimension."""
    logbook, lookup = _src(spark, source_dir, "technicallogbookorders", "personnel_lookup")
    return _staged(spark, warehouse.people_dimension(logbook, lookup), "people_dimension", "PeopleDimension")


def personnel_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    logbook, lookup = _src(spark, source_dir, "technicallogbookorders", "personnel_lookup")
    return warehouse.personnel_lookup_misses(logbook, lookup)


# ------------------------------------------------------------ facts


def _layout(spark: SparkSession, job: str):
    return RunLayout(new_run_folder(spark, job))


def _built(spark: SparkSession, source_dir: str, job: str):
    """Build the whole star from the sources in a fresh run folder; returns the layout."""
    layout = _layout(spark, job)
    etl.extract_sources(spark, source_dir, layout, etl.STAR_INPUTS)
    etl.build_star_schema(spark, layout)
    return layout


STAR_SOURCES = ["flights", "maintenanceevents", "technicallogbookorders", "aircraft_lookup", "personnel_lookup"]


def _utilization_run(spark: SparkSession, source_dir: str, job: str) -> RunLayout:
    """Stage the aircraft and day dimensions and the utilization fact with its
    rejects and overflow report, reading the sources directly."""
    layout = _layout(spark, job)
    src = read_sources(spark, source_dir, STAR_SOURCES)
    dims = etl.stage_dimensions(spark, layout, src, ["AircraftDimension", "TemporalDimension"])
    checked = etl.stage_utilization(spark, layout, src, dims)
    etl.stage_overflow(layout, checked, None)
    checked.unpersist()
    return layout


def _logbook_run(spark: SparkSession, source_dir: str, job: str) -> RunLayout:
    layout = _layout(spark, job)
    src = read_sources(spark, source_dir, STAR_SOURCES)
    dims = etl.stage_dimensions(spark, layout, src, ["AircraftDimension", "PeopleDimension", "Months"])
    checked = etl.stage_logbook(spark, layout, src, dims)
    etl.stage_overflow(layout, None, checked)
    checked.unpersist()
    return layout


def aircraft_utilization_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages AircraftUtilization (with rejects and overflow report) and returns it."""
    layout = _utilization_run(spark, source_dir, "aircraft_utilization_fact")
    return read_stage(spark, layout.transformed, "AircraftUtilization")


def logbook_reporting_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _logbook_run(spark, source_dir, "logbook_reporting_fact")
    return read_stage(spark, layout.transformed, "LogBookReporting")


def utilization_fk_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _utilization_run(spark, source_dir, "utilization_fk_rejects")
    return read_stage(spark, layout.reports, "utilization_fk_rejects")


def logbook_fk_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _logbook_run(spark, source_dir, "logbook_fk_rejects")
    return read_stage(spark, layout.reports, "logbook_fk_rejects")


def overflow_report(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _layout(spark, "overflow_report")
    src = read_sources(spark, source_dir, STAR_SOURCES)
    dims = etl.stage_dimensions(spark, layout, src)
    u_checked = etl.stage_utilization(spark, layout, src, dims)
    l_checked = etl.stage_logbook(spark, layout, src, dims)
    etl.stage_overflow(layout, u_checked, l_checked)
    u_checked.unpersist()
    l_checked.unpersist()
    return read_stage(spark, layout.reports, "overflow")


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _layout(spark, "audit_constraints")
    src = read_sources(spark, source_dir, STAR_SOURCES)
    dims = etl.stage_dimensions(spark, layout, src)
    etl.stage_utilization(spark, layout, src, dims).unpersist()
    etl.stage_logbook(spark, layout, src, dims).unpersist()
    return etl.audit(spark, layout)


# ------------------------------------------------------------ ETL phases


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl.extract_sources(spark, source_dir, _layout(spark, "extract_sources"))


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _layout(spark, "build_star_schema")
    etl.extract_sources(spark, source_dir, layout, etl.STAR_INPUTS)
    return etl.build_star_schema(spark, layout)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _built(spark, source_dir, "load_warehouse")
    return etl.load_warehouse(spark, layout)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _built(spark, source_dir, "refresh_warehouse")
    return etl.refresh_warehouse(spark, layout)


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl.run_etl(spark, source_dir, _layout(spark, "run_etl"))


def resume_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resumes a run that stopped inside the transform phase: extraction is
    reused from the staged raw zone and the transform is rerun from its start."""

    layout = _layout(spark, "resume_etl")
    etl.extract_sources(spark, source_dir, layout)
    return etl.run_etl(spark, source_dir, layout, start_phase="transform")


def validate_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates the sources as read, writing clean and rejected tables and the report."""
    layout = _layout(spark, "validate_all")
    return etl.validate(spark, layout, source_dir).select("rule", "table_name", "severity", "violations")


def incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages flights in four runs (cut-offs 2025-04-01, 2025-08-01, none, and
    the last run repeated) and returns the staged table."""


    layout = _layout(spark, "incremental_extract")
    staged, marks = f"{layout.root}/staged/flights", f"{layout.root}/marks"
    (flights,) = _src(spark, source_dir, "flights")
    for cutoff in (datetime(2025, 4, 1), datetime(2025, 8, 1), None, None):
        increments.extract_increment(spark, flights, staged, marks, cutoff=cutoff)
    return increments.read_increments(spark, staged, schemas.FLIGHT_COLUMNS)


def load_conformed_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads a warehouse that meets every constraint and counts what was quarantined."""
    return conformed_load.load_conformed(spark, source_dir, _layout(spark, "load_conformed_warehouse"))


def incremental_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads a warehouse in three runs (cut-offs 2025-04-01, 2025-08-16, none) and
    returns the rows and totals of its tables after each."""
    store = incremental_load.IncrementalWarehouse(new_run_folder(spark, "incremental_warehouse_load"))
    sources = read_sources(spark, source_dir, STAR_SOURCES)
    for cutoff in (datetime(2025, 4, 1), datetime(2025, 8, 16), None):
        run = incremental_load.load_increment(spark, sources, store, cutoff)
        stage(incremental_load.table_totals(spark, store, run), store.zone("reports"), f"after={run}")
    return spark.read.parquet(store.zone("reports").root).drop("after")


def daily_utilization_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the fact from rows before 2025-07-01, then merges the rest as a
    late batch (twice, to show the merge is idempotent)."""

    names = ["flights", "maintenanceevents", "technicallogbookorders", "aircraft_lookup", "personnel_lookup"]
    src = read_sources(spark, source_dir, names)
    flights, events, logbook = src["flights"], src["maintenanceevents"], src["technicallogbookorders"]
    layout = _layout(spark, "daily_utilization_upsert")
    cut = "2025-07-01"
    early_f = flights.where(flights.scheduleddeparture < F.lit(cut).cast("timestamp_ntz"))
    early_e = events.where(events.starttime < F.lit(cut).cast("timestamp_ntz"))
    late_f = flights.where(flights.scheduleddeparture >= F.lit(cut).cast("timestamp_ntz"))
    late_e = events.where(events.starttime >= F.lit(cut).cast("timestamp_ntz"))
    stage(warehouse.aircraft_dimension(flights, logbook, src["aircraft_lookup"]), layout.transformed, "AircraftDimension")
    stage(warehouse.temporal_dimension(flights, events, logbook), layout.transformed, "TemporalDimension")
    aircraft = read_stage(spark, layout.transformed, "AircraftDimension")
    temporal = read_stage(spark, layout.transformed, "TemporalDimension")
    stage(warehouse.aircraft_utilization_fact(warehouse.utilization_checked(early_f, early_e, aircraft, temporal)), layout.transformed, "v0")
    current = read_stage(spark, layout.transformed, "v0")
    for version in ("v1", "v2"):
        merged = increments.upsert_utilization(current, flights, events, late_f, late_e, aircraft, temporal)
        stage(merged, layout.transformed, version)
        current = read_stage(spark, layout.transformed, version)
    return current


# ------------------------------------------------------------ rules applied alone


def _rule_rows(spark: SparkSession, source_dir: str, table: str, rule: str) -> DataFrame:
    (df,) = _src(spark, source_dir, table)
    return rules.violations(df, rule)


def _domain_rule(spark: SparkSession, source_dir: str, table: str, rule: str, column: str, job: str) -> DataFrame:
    """Rows breaking a domain rule; the distinct bad values with their row
    counts are staged as the run's ``reports/bad_values`` table."""
    (df,) = _src(spark, source_dir, table)
    layout = _layout(spark, job)
    stage(rules.bad_value_counts(df, rule, column), layout.reports, "bad_values")
    return rules.violations(df, rule)


def reporter_class_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return _domain_rule(spark, source_dir, "technicallogbookorders", "BR5", "reporteurclass", "reporter_class_domain")


def mel_category_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return _domain_rule(spark, source_dir, "maintenanceevents", "BR6", "mel", "mel_category_domain")


def maintenance_airport_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule_rows(spark, source_dir, "maintenanceevents", "BR7")


def maintenance_duration_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    (events,) = _src(spark, source_dir, "maintenanceevents")
    return rules.maintenance_duration_violations(events)


def flight_id_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule_rows(spark, source_dir, "flights", "BR12")


def scheduled_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule_rows(spark, source_dir, "flights", "BR13")


def max_flight_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule_rows(spark, source_dir, "flights", "BR14")


def airports_match_flight_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule_rows(spark, source_dir, "flights", "BR17")


def actual_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule_rows(spark, source_dir, "flights", "BR18")


def repair_interruption_date(spark: SparkSession, source_dir: str) -> DataFrame:
    (oi,) = _src(spark, source_dir, "operationinterruption")
    return rules.repair_interruption_dates(oi)


def interruption_needs_delayed_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    oi, flights = _src(spark, source_dir, "operationinterruption", "flights")
    return rules.interruption_failures(oi, flights).where(F.col("failure").isNotNull())


def overlapping_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return rules.overlapping_slots(flights)


def dedup_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return keep_first(flights, ["flightid"])


def dedup_maintenance_events(spark: SparkSession, source_dir: str) -> DataFrame:
    (events,) = _src(spark, source_dir, "maintenanceevents")
    return keep_first(events, ["maintenanceid"])


# ------------------------------------------------------------ data-quality reports


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["workpackages", "workorders", "maintenanceevents", "attachments", "flights"]
    return reports.duplicate_key_report(read_sources(spark, source_dir, names))


def reporter_class_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    (logbook,) = _src(spark, source_dir, "technicallogbookorders")
    return reports.reporter_class_conflicts(logbook)


def lookup_duplicate_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    (lookup,) = _src(spark, source_dir, "aircraft_lookup")
    return reports.lookup_duplicate_registrations(lookup)


def slot_flight_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    slots, flights = _src(spark, source_dir, "slots", "flights")
    return reports.slot_flight_reconciliation(slots, flights)


def work_order_package_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    wo, wp = _src(spark, source_dir, "workorders", "workpackages")
    return reports.work_order_package_integrity(wo, wp)


def attachment_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    att, events = _src(spark, source_dir, "attachments", "maintenanceevents")
    return reports.attachment_orphans(att, events)


# ------------------------------------------------------------ operational reports


def on_time_performance_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return reports.on_time_performance_by_route(flights)


def delay_code_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return reports.delay_code_breakdown(flights)


def airport_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return reports.airport_daily_traffic(flights)


def maintenance_kind_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    (events,) = _src(spark, source_dir, "maintenanceevents")
    return reports.maintenance_kind_pivot(events)


def logbook_by_reporter_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    logbook, people = _src(spark, source_dir, "technicallogbookorders", "personnel_lookup")
    return reports.logbook_by_reporter_airport(logbook, people)


def top_reporters_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    (logbook,) = _src(spark, source_dir, "technicallogbookorders")
    return reports.top_reporters_per_month(logbook)


def top_delayed_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return reports.top_delayed_aircraft(flights)


def cumulative_flight_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return reports.cumulative_flight_hours(flights)


def block_time_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return reports.block_time_outliers(flights)


def _fact_and_aircraft(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    layout = _utilization_run(spark, source_dir, job)
    return read_stage(spark, layout.transformed, "AircraftUtilization"), read_stage(spark, layout.transformed, "AircraftDimension")


def monthly_fleet_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, aircraft = _fact_and_aircraft(spark, source_dir, "monthly_fleet_utilization")
    return reports.monthly_fleet_utilization(fact, aircraft)


def utilization_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, aircraft = _fact_and_aircraft(spark, source_dir, "utilization_rollup")
    return reports.utilization_rollup(fact, aircraft)


# ------------------------------------------------------------ sequences and intervals


def aircraft_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return operations.aircraft_rotations(flights)


def rotation_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return operations.rotation_continuity(flights)


def turnaround_times(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return operations.turnaround_times(flights)


def nested_slot_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return operations.nested_slot_overlaps(flights)


def flights_during_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, events = _src(spark, source_dir, "flights", "maintenanceevents")
    return operations.flights_during_maintenance(flights, events)


def out_of_service_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    (events,) = _src(spark, source_dir, "maintenanceevents")
    return operations.out_of_service_intervals(events)


def aircraft_downtime_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    (events,) = _src(spark, source_dir, "maintenanceevents")
    return operations.aircraft_downtime_by_day(events)


def hours_since_last_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, events = _src(spark, source_dir, "flights", "maintenanceevents")
    return operations.hours_since_last_maintenance(flights, events)


def next_maintenance_after_report(spark: SparkSession, source_dir: str) -> DataFrame:
    logbook, events = _src(spark, source_dir, "technicallogbookorders", "maintenanceevents")
    return operations.next_maintenance_after_report(logbook, events)


# ------------------------------------------------------------ route network


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return network.route_network_components(flights)


def airport_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return network.airport_rank(flights)


def min_hops_between_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return network.min_hops_between_airports(flights)


# ------------------------------------------------------------ approximate summaries


def approx_distinct_aircraft_per_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return approx.approx_distinct_aircraft_per_airport(flights)


def approx_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return approx.approx_delay_percentiles(flights)


def approx_frequent_delay_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return approx.approx_frequent_delay_codes(flights)


def sample_flights_per_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return approx.sample_flights_per_aircraft(flights)


# ------------------------------------------------------------ models


def delay_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return models.delay_risk_model(flights, f"{_layout(spark, 'delay_risk_model').root}/model")


def cancellation_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return models.cancellation_risk_model(flights, f"{_layout(spark, 'cancellation_risk_model').root}/model")


def flight_hours_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return models.flight_hours_forecast(flights)


def aircraft_usage_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, events = _src(spark, source_dir, "flights", "maintenanceevents")
    return models.aircraft_usage_clusters(flights, events)


# ------------------------------------------------------------ further operational measures


def delay_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return operations.delay_propagation(flights)


def fleet_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    flights, events = _src(spark, source_dir, "flights", "maintenanceevents")
    return operations.fleet_availability(flights, events)


def reporter_workload_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    logbook, people, flights = _src(spark, source_dir, "technicallogbookorders", "personnel_lookup", "flights")
    return reports.reporter_workload_by_airport(logbook, people, flights)


# ------------------------------------------------------------ maintenance planning


def open_defect_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    logbook, work_orders = _src(spark, source_dir, "technicallogbookorders", "workorders")
    return maintenance.open_defect_backlog(logbook, work_orders)


def station_maintenance_load(spark: SparkSession, source_dir: str) -> DataFrame:
    events, flights = _src(spark, source_dir, "maintenanceevents", "flights")
    return maintenance.station_maintenance_load(events, flights)


# ------------------------------------------------------------ reliability


def cancellation_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    (flights,) = _src(spark, source_dir, "flights")
    return reliability.cancellation_cascade(flights)


def technical_delay_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    interruptions, events, flights = _src(spark, source_dir, "operationinterruption", "maintenanceevents", "flights")
    return reliability.technical_delay_attribution(interruptions, events, flights)


def fleet_reliability_report(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["flights", "operationinterruption", "technicallogbookorders", "aircraft_lookup"]
    return reliability.fleet_reliability_report(*_src(spark, source_dir, *names))

"""The ETL phases: extract, validate, transform (build the star), audit, load.

Phases hand data to each other only through staged Parquet tables under one
run folder, so any phase can be rerun or resumed from the tables the earlier
phases left.  Every write replaces its target table, so rerunning a phase
never duplicates rows; only :func:`load_warehouse` appends, by design.

Layout of a run folder::

    raw/<source>            sources as extracted
    clean/<source>          sources that passed validation
    rejected/<source>       rows rejected by validation, tagged with the rule
    transformed/<Table>     the six warehouse tables
    rejects/<Table>_<col>_errors   foreign-key rejects as headed CSV
    reports/<name>          validation, overflow, lookup-miss and audit reports
    warehouse/<TABLE>       default Parquet warehouse target
    phases                  which phases are complete, and on which inputs
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart import schemas
from fleetmart.plans import rules, warehouse
from fleetmart.plans.ledger import PHASES, PhaseLedger
from fleetmart.sources.catalog import conform, folder_catalog, read_declared
from fleetmart.sources.staging import Zone, read_stage, stage, stage_counted, write_rejects
from fleetmart.sources.warehouse_target import ParquetTarget

STAR_INPUTS = ["flights", "maintenanceevents", "technicallogbookorders", "aircraft_lookup", "personnel_lookup"]
VALIDATED = ["flights", "maintenanceevents", "operationinterruption", "technicallogbookorders", "workorders", "workpackages", "attachments"]


class PhaseNotCompleted(RuntimeError):
    """A run was to start behind a phase that is unfinished or out of date."""


@dataclass(frozen=True)
class RunLayout:
    """Folders of one ETL run under ``root``."""

    root: str

    def zone(self, name: str) -> Zone:
        return Zone(f"{self.root.rstrip('/')}/{name}")

    @property
    def raw(self) -> Zone:
        return self.zone("raw")

    @property
    def clean(self) -> Zone:
        return self.zone("clean")

    @property
    def rejected(self) -> Zone:
        return self.zone("rejected")

    @property
    def transformed(self) -> Zone:
        return self.zone("transformed")

    @property
    def reports(self) -> Zone:
        return self.zone("reports")

    @property
    def scratch(self) -> Zone:
        return self.zone("scratch")

    @property
    def rejects_folder(self) -> str:
        return f"{self.root.rstrip('/')}/rejects"

    @property
    def ledger(self) -> PhaseLedger:
        return PhaseLedger(Zone(self.root))

    @property
    def warehouse(self) -> ParquetTarget:
        return ParquetTarget(f"{self.root.rstrip('/')}/warehouse")


def _counts(spark: SparkSession, zone: Zone, tables: list[str], label: str = "rows") -> DataFrame:
    parts = [
        read_stage(spark, zone, t, {**schemas.SOURCES, **schemas.WAREHOUSE}[t]).agg(F.count(F.lit(1)).alias(label)).select(F.lit(t).alias("table_name"), label)
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_table(spark: SparkSession, rows: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(rows.items()), "table_name string, rows long")


# ------------------------------------------------------------------ extract


def extract_sources(spark: SparkSession, sources, layout: RunLayout, names: list[str] | None = None) -> DataFrame:
    """Stage each source, read with its declared schema, unchanged into the raw
    zone (replacing earlier copies).  Returns table_name and rows staged.

    ``sources`` is a folder of ``<name>.parquet`` tables or a catalog mapping
    names to Parquet, delimited-text or database locations
    (:mod:`fleetmart.sources.catalog`).
    """
    catalog = folder_catalog(sources) if isinstance(sources, str) else dict(sources)
    names = names or [n for n in schemas.SOURCES if n in catalog]
    started = layout.ledger.begin(spark, "extract")
    rows = {name: stage_counted(read_declared(spark, name, catalog[name]), layout.raw, name) for name in names}
    layout.ledger.complete(spark, started)
    return _as_table(spark, rows)


def read_zone(spark: SparkSession, zone: Zone, names: list[str], suffix: str = "") -> dict[str, DataFrame]:
    """Sources stored in ``zone`` as ``<name><suffix>``.  A missing table reads as
    an empty one, and a column that a table lacks stays absent."""
    return {n: conform(read_stage(spark, zone, n + suffix, schemas.SOURCES[n]), n, any_absent=True) for n in names}


# ------------------------------------------------------------------ validate


def validate(spark: SparkSession, layout: RunLayout, source_dir: str | None = None) -> DataFrame:
    """Run the chained business rules over the raw zone (or, given
    ``source_dir``, over the sources read directly).

    Writes clean tables (the lookups are copied unchanged), the rejected rows
    of each table tagged with their rule, the rule report and the distinct bad
    values of the domain rules with their counts.  Missing source tables read
    as empty, and rules on columns that a table lacks are skipped.
    The tagged rows of a table are staged once in a scratch zone and both its
    clean and rejected outputs read that copy, except for the logbook, whose rows
    are judged one by one and need no copy.
    """
    started = layout.ledger.begin(spark, "validate", "extract" if source_dir is None else None)
    zone, suffix = (layout.raw, "") if source_dir is None else (Zone(source_dir), ".parquet")
    raw = read_zone(spark, zone, VALIDATED, suffix)
    copied = read_zone(spark, zone, ["aircraft_lookup", "personnel_lookup"], suffix)

    def materialize(df: DataFrame, name: str) -> DataFrame:
        stage(df, layout.scratch, f"validated_{name}")
        return read_stage(spark, layout.scratch, f"validated_{name}")

    outcome = rules.validate_all(raw, materialize)
    for name in VALIDATED:
        stage(outcome.clean(name), layout.clean, name)
        stage(outcome.rejected(name), layout.rejected, name)
    for name, df in copied.items():
        stage(df, layout.clean, name)
    stage(outcome.report, layout.reports, "validation")
    for rule, table, column in (("BR5", "technicallogbookorders", "reporteurclass"), ("BR6", "maintenanceevents", "mel")):
        rejected = read_stage(spark, layout.rejected, table)
        if column in rejected.columns:
            bad = rejected.where(F.col("rule") == rule).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            stage(bad, layout.reports, f"bad_values_{rule}")
    layout.ledger.complete(spark, started)
    return read_stage(spark, layout.reports, "validation")


# ------------------------------------------------------------------ transform


def stage_dimensions(spark: SparkSession, layout: RunLayout, src: dict[str, DataFrame], names=None, rows: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Stage the requested dimensions (all four by default) and return them read back.
    The rows of each are noted in ``rows``."""
    rows = {} if rows is None else rows
    names = set(names or ["AircraftDimension", "PeopleDimension", "TemporalDimension", "Months"])
    flights, events, logbook = src["flights"], src["maintenanceevents"], src["technicallogbookorders"]
    out = layout.transformed
    if "AircraftDimension" in names:
        rows["AircraftDimension"] = stage_counted(warehouse.aircraft_dimension(flights, logbook, src["aircraft_lookup"]), out, "AircraftDimension")
    if "PeopleDimension" in names:
        rows["PeopleDimension"] = stage_counted(warehouse.people_dimension(logbook, src["personnel_lookup"]), out, "PeopleDimension")
    if names & {"TemporalDimension", "Months"}:
        rows["TemporalDimension"] = stage_counted(warehouse.temporal_dimension(flights, events, logbook), out, "TemporalDimension")
    if "Months" in names:
        rows["Months"] = stage_counted(warehouse.months_dimension(read_stage(spark, out, "TemporalDimension")), out, "Months")
    present = [n for n in ["AircraftDimension", "PeopleDimension", "TemporalDimension", "Months"]
               if n in names or (n == "TemporalDimension" and "Months" in names)]
    return {n: read_stage(spark, out, n) for n in present}


def stage_utilization(
    spark: SparkSession, layout: RunLayout, src: dict[str, DataFrame], dims: dict[str, DataFrame], rows: dict[str, int] | None = None
) -> DataFrame:
    """Stage AircraftUtilization, its key rejects (CSV per failed column) and
    its overflow counts; returns the key-checked rows before rounding."""
    checked = warehouse.utilization_checked(
        src["flights"], src["maintenanceevents"], dims["AircraftDimension"], dims["TemporalDimension"]
    ).persist()
    written = stage_counted(warehouse.aircraft_utilization_fact(checked), layout.transformed, "AircraftUtilization")
    if rows is not None:
        rows["AircraftUtilization"] = written
    rejects = warehouse.utilization_rejects(checked)
    stage(rejects, layout.reports, "utilization_fk_rejects")
    staged_rejects = read_stage(spark, layout.reports, "utilization_fk_rejects")
    for column in ("aircraftID", "timeID"):
        write_rejects(staged_rejects.where(F.col("failed_column") == column), layout.rejects_folder, f"AircraftUtilization_{column}_errors")
    return checked


def stage_logbook(
    spark: SparkSession, layout: RunLayout, src: dict[str, DataFrame], dims: dict[str, DataFrame], rows: dict[str, int] | None = None
) -> DataFrame:
    """Stage LogBookReporting and its key rejects; returns the checked rows."""
    checked = warehouse.logbook_checked(
        src["technicallogbookorders"], dims["AircraftDimension"], dims["Months"], dims["PeopleDimension"]
    ).persist()
    written = stage_counted(warehouse.logbook_reporting_fact(checked), layout.transformed, "LogBookReporting")
    if rows is not None:
        rows["LogBookReporting"] = written
    stage(warehouse.logbook_rejects(checked), layout.reports, "logbook_fk_rejects")
    staged_rejects = read_stage(spark, layout.reports, "logbook_fk_rejects")
    for column in ("aircraftID", "monthID", "personID"):
        write_rejects(staged_rejects.where(F.col("failed_column") == column), layout.rejects_folder, f"LogBookReporting_{column}_errors")
    return checked


def stage_overflow(layout: RunLayout, u_checked: DataFrame | None, l_checked: DataFrame | None) -> None:
    stage(warehouse.overflow_report(u_checked, l_checked), layout.reports, "overflow")


def build_star_schema(spark: SparkSession, layout: RunLayout, source_zone: Zone | None = None) -> DataFrame:
    """Build and stage the six warehouse tables from staged sources.

    Dimensions are staged first and read back, so the facts join against
    the stored dimensions instead of recomputing them.  The key-checked
    aircraft-day and logbook rows are computed once (kept in memory, and
    recomputed from their inputs if an executor is lost) and feed the facts,
    their rejects and the overflow report.  A missing input raises.  Returns table_name and rows.
    """
    src = {name: read_stage(spark, source_zone or layout.raw, name) for name in STAR_INPUTS}
    started = layout.ledger.begin(spark, "transform", "validate" if source_zone == layout.clean else "extract")
    rows: dict[str, int] = {}
    dims = stage_dimensions(spark, layout, src, rows=rows)
    u_checked = stage_utilization(spark, layout, src, dims, rows)
    l_checked = stage_logbook(spark, layout, src, dims, rows)
    stage_overflow(layout, u_checked, l_checked)
    u_checked.unpersist()
    l_checked.unpersist()
    flights, logbook = src["flights"], src["technicallogbookorders"]
    stage(warehouse.aircraft_lookup_misses(flights, logbook, src["aircraft_lookup"]), layout.reports, "aircraft_lookup_misses")
    stage(warehouse.personnel_lookup_misses(logbook, src["personnel_lookup"]), layout.reports, "personnel_lookup_misses")
    layout.ledger.complete(spark, started)
    return _as_table(spark, {table: rows[table] for table in schemas.LOAD_ORDER})


def staged_star(spark: SparkSession, layout: RunLayout) -> dict[str, DataFrame]:
    return {t: read_stage(spark, layout.transformed, t) for t in schemas.LOAD_ORDER}


def audit(spark: SparkSession, layout: RunLayout) -> DataFrame:
    """Audit the staged warehouse tables; stages and returns the report."""
    stage(warehouse.audit_constraints(staged_star(spark, layout)), layout.reports, "audit")
    return read_stage(spark, layout.reports, "audit")


# ------------------------------------------------------------------ load


def load_warehouse(spark: SparkSession, layout: RunLayout, target=None) -> DataFrame:
    """Append the staged tables to the target, parents first, upper-case
    column names.  Each table commits on its own.  Returns table_name and
    rows_loaded."""
    target = target or layout.warehouse
    star = staged_star(spark, layout)
    for table in schemas.LOAD_ORDER:
        target.write(star[table], table, "append")
    return _counts(spark, layout.transformed, schemas.LOAD_ORDER, "rows_loaded")


def refresh_warehouse(spark: SparkSession, layout: RunLayout, target=None) -> DataFrame:
    """Replace the targets' contents with the staged tables: empty them
    children first, then load parents first.  Running it twice leaves the
    same targets.  Returns table_name and the target's rows after the run."""
    target = target or layout.warehouse
    star = staged_star(spark, layout)
    started = layout.ledger.begin(spark, "load", "transform")
    for table in reversed(schemas.LOAD_ORDER):
        target.empty(spark, table, star[table].schema)
    for table in schemas.LOAD_ORDER:
        target.write(star[table], table, "append")
    layout.ledger.complete(spark, started)
    parts = [
        target.read(spark, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in schemas.LOAD_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ the run


def run_etl(
    spark: SparkSession,
    sources,
    layout: RunLayout,
    validate_sources: bool = False,
    target=None,
    start_phase: str = "extract",
    end_phase: str = "load",
) -> DataFrame:
    """Extract, optionally validate, transform, audit and load.

    ``sources`` is a folder of Parquet tables or a source catalog.
    ``start_phase`` skips the phases before it and reuses what they staged;
    the phase it names is rerun from its start, replacing partial output.
    The run is refused before anything is written if a skipped phase is not complete
    on what is staged now, see :mod:`fleetmart.plans.ledger`.  ``end_phase`` is the
    last one to run.
    Loading is skipped when the audit finds any violation.  Returns
    table_name, rows (staged) and loaded per warehouse table.
    """
    first, last = PHASES.index(start_phase), PHASES.index(end_phase)
    missing = layout.ledger.missing(spark, start_phase, validate_sources)
    if missing:
        raise PhaseNotCompleted(f"cannot start at {start_phase}: not completed under {layout.root}: {', '.join(missing)}")
    runs = lambda phase: first <= PHASES.index(phase) <= last
    if runs("extract"):
        extract_sources(spark, sources, layout)
    if validate_sources and runs("validate"):
        validate(spark, layout)
    rows = None
    if runs("transform"):
        rows = build_star_schema(spark, layout, layout.clean if validate_sources else layout.raw)
    clean_audit = False
    if runs("load"):
        report = audit(spark, layout)
        clean_audit = (report.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0] or 0) == 0
        if clean_audit:
            refresh_warehouse(spark, layout, target)
    if rows is None:
        rows = _counts(spark, layout.transformed, schemas.LOAD_ORDER)
    return rows.withColumn("loaded", F.lit(bool(clean_audit)))

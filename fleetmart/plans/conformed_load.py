"""Loading a warehouse that meets every constraint of its target.

The sources are validated first and the six tables are built from the clean rows.
Rows that the target would refuse go to quarantine, each with the first constraint that
it breaks.  Dimensions come first, so facts are checked against the rows that stay.
Only when the audit of what remains finds nothing are the target's contents replaced,
all six tables in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart import schemas
from fleetmart.plans import etl, warehouse
from fleetmart.plans.etl import RunLayout
from fleetmart.sources.staging import read_stage, stage
from fleetmart.sources.warehouse_target import VersionedTarget


class AuditFailed(RuntimeError):
    """Tables that were to be loaded still break a constraint."""


def _first_broken(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check that holds, null if none does."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in checks], F.lit(None).cast("string"))


def dimension_constraints(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with ``constraint``, the first one a row breaks.

    A key that is null, a missing value, an unknown role and text that is too long count
    on their own.  Among the other rows with one ID the first by all columns stays
    and the rest break ``pk``.
    """
    checks = [("pk", F.col("ID").isNull())]
    checks += [(f"not_null_{c}", F.col(c).isNull()) for c in schemas.NOT_NULL.get(table, [])]
    if table == "PeopleDimension":
        checks.append(("check_role", ~F.col("role").isin(*schemas.ROLES)))
    checks += [(f"width_{c}", F.length(c) > width) for c, width in schemas.WIDTHS.get(table, {}).items()]
    alone = rows.withColumn("constraint", _first_broken(checks))
    same = Window.partitionBy("ID", F.col("constraint").isNull()).orderBy(*schemas.WAREHOUSE[table].names)
    return alone.withColumn("_place", F.row_number().over(same)).select(
        *rows.columns, F.when(F.col("constraint").isNull() & (F.col("_place") > 1), F.lit("pk")).otherwise(F.col("constraint")).alias("constraint"))


def fact_constraints(fitted: DataFrame, table: str) -> DataFrame:
    """Fitted fact rows with ``constraint``: the key in ``failed_column``, or the measure out of range."""
    over = _first_broken([(f"range_{c}", F.abs(F.col(c)) > cap) for c, cap in schemas.MEASURE_CAPS[table].items()])
    return fitted.withColumn("constraint", F.coalesce(F.concat(F.lit("fk_"), "failed_column"), over)).drop("failed_column")


def load_conformed(spark: SparkSession, source_dir: str, layout: RunLayout, target: VersionedTarget | None = None) -> DataFrame:
    """Validate the sources, build and constrain the six tables, audit and load them.

    Quarantined rows are staged under ``quarantine/<Table>`` of the run folder.  A missing
    input or a failed audit raises before the target is touched.  Returns per table:
    ``table_name``, ``rows`` in the target and ``quarantined``.
    """
    target = target or VersionedTarget(layout.zone("conformed").root)
    etl.validate(spark, layout, source_dir)
    src = {name: read_stage(spark, layout.clean, name) for name in etl.STAR_INPUTS}
    flights, events, logbook = (src[name] for name in ("flights", "maintenanceevents", "technicallogbookorders"))
    judged, quarantine = layout.zone("judged"), layout.zone("quarantine")

    def settle(rows: DataFrame, table: str) -> DataFrame:
        """Store the rows of ``table`` with their verdict, then apart; returns those that stay."""
        stage(rows, judged, table)
        rows = read_stage(spark, judged, table)
        stage(rows.where(F.col("constraint").isNotNull()), quarantine, table)
        stage(rows.where(F.col("constraint").isNull()).drop("constraint"), layout.transformed, table)
        return read_stage(spark, layout.transformed, table)

    def dimension(rows: DataFrame, table: str) -> DataFrame:
        return settle(dimension_constraints(rows, table), table)

    aircraft = dimension(warehouse.aircraft_dimension(flights, logbook, src["aircraft_lookup"]), "AircraftDimension")
    people = dimension(warehouse.people_dimension(logbook, src["personnel_lookup"]), "PeopleDimension")
    days = dimension(warehouse.temporal_dimension(flights, events, logbook), "TemporalDimension")
    months = dimension(warehouse.months_dimension(days), "Months")
    flown = warehouse.utilization_checked(flights, events, aircraft, days)
    reported = warehouse.logbook_checked(logbook, aircraft, months, people)
    settle(fact_constraints(warehouse.fit_utilization(flown, "failed_column"), "AircraftUtilization"), "AircraftUtilization")
    settle(fact_constraints(warehouse.fit_logbook(reported, "failed_column"), "LogBookReporting"), "LogBookReporting")

    broken = etl.audit(spark, layout).where("violations > 0").limit(5).collect()
    if broken:
        raise AuditFailed(", ".join(f"{r.table_name}.{r.constraint_name}" for r in broken))
    target.replace(spark, {table: read_stage(spark, layout.transformed, table) for table in schemas.LOAD_ORDER})

    parts = [
        target.read(spark, table).select(F.lit(table).alias("table_name"), F.lit(1).alias("rows"), F.lit(0).alias("quarantined"))
        .union(read_stage(spark, quarantine, table).select(F.lit(table), F.lit(0), F.lit(1)))
        .groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("quarantined").alias("quarantined"))
        for table in schemas.LOAD_ORDER
    ]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.union(part)
    return counts

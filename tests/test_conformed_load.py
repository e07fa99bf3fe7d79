"""Constrained loads: what is quarantined, what is loaded and when nothing is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetmart import schemas
from fleetmart.plans import conformed_load, warehouse
from fleetmart.plans.conformed_load import dimension_constraints, load_conformed
from fleetmart.plans.etl import RunLayout
from fleetmart.sources.staging import read_stage
from tests.test_etl import same_rows


def test_rows_that_break_constraints(spark):
    rows = [("700001", "LIS", "P"), ("700001", "LIS", "M"), ("700001", "LIS", None), ("700001", "LIS", "M"), (None, "LIS", "P"),
            ("7000021", "LIS", "P"), ("700003", "LISB", "P"), ("700004", "LIS", "X"), ("700005", "LIS", "P")]
    judged = dimension_constraints(spark.createDataFrame(rows, schemas.PEOPLE_DIMENSION), "PeopleDimension")
    assert sorted(map(tuple, judged.collect()), key=str) == sorted([
        ("700001", "LIS", "M", None), ("700001", "LIS", "M", "pk"), ("700001", "LIS", "P", "pk"), ("700001", "LIS", None, "not_null_role"),
        (None, "LIS", "P", "pk"), ("7000021", "LIS", "P", "width_ID"), ("700003", "LISB", "P", "width_airport"),
        ("700004", "LIS", "X", "check_role"), ("700005", "LIS", "P", None)], key=str)


def test_loaded_and_quarantined_rows_are_all_that_were_built(spark, sf0001, scratch):
    layout = RunLayout(scratch)
    counts = {r.table_name: r for r in load_conformed(spark, sf0001, layout).collect()}
    built = warehouse.build_star({n: read_stage(spark, layout.clean, n) for n in conformed_load.etl.STAR_INPUTS})
    rejected = {"AircraftUtilization": built.utilization_rejects.count(), "LogBookReporting": built.logbook_rejects.count()}
    for table in schemas.LOAD_ORDER:
        assert counts[table].rows + counts[table].quarantined == built.tables[table].count() + rejected.get(table, 0), table
    target = conformed_load.VersionedTarget(layout.zone("conformed").root)
    loaded = {t: target.read(spark, t).toDF(*schemas.WAREHOUSE[t].names) for t in schemas.LOAD_ORDER}
    assert warehouse.audit_constraints(loaded).where("violations > 0").count() == 0
    assert read_stage(spark, layout.zone("quarantine"), "AircraftDimension").where(F.col("constraint").isNull()).count() == 0

    again = {r.table_name: r for r in load_conformed(spark, sf0001, layout).collect()}
    assert again == counts
    for table, rows in loaded.items():
        assert same_rows(rows, target.read(spark, table).toDF(*rows.columns))


def test_a_failed_audit_leaves_the_target_alone(spark, sf0001, scratch, monkeypatch):
    target = conformed_load.VersionedTarget(f"{scratch}/target")
    months = spark.createDataFrame([("2025-01", 2025)], schemas.MONTHS)
    target.replace(spark, {"Months": months})
    monkeypatch.setattr(conformed_load, "dimension_constraints", lambda rows, table: rows.withColumn("constraint", F.lit(None).cast("string")))
    with pytest.raises(conformed_load.AuditFailed, match="AircraftDimension.pk"):
        load_conformed(spark, sf0001, RunLayout(f"{scratch}/run"), target)
    assert target.read(spark, "Months").count() == 1

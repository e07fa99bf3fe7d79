"""Delimited-text extraction and optional tables."""

from __future__ import annotations

from pyspark.sql.utils import AnalysisException

from fleetmart import schemas
from fleetmart.plans import etl
from fleetmart.sources.external import extract_csv
from fleetmart.sources.staging import Zone, read_stage, stage_counted
from fleetmart.sources.tables import read_source


def test_csv_by_header_with_separator_and_crlf(spark, scratch):
    path = f"{scratch}/personnel.csv"
    with open(path, "w", newline="") as f:
        f.write("airport;reporteurid;extra\r\nBCN;100001;x\r\nNA;100002;y\r\n;100003;z\r\n")
    df = extract_csv(spark, path, ["reporteurid", "airport"], sep=";")
    assert df.columns == ["reporteurid", "airport"]
    assert sorted(tuple(r) for r in df.collect()) == [("100001", "BCN"), ("100002", "NA"), ("100003", None)]
    nulls = extract_csv(spark, path, ["reporteurid", "airport"], sep=";", null_values=["NA"])
    assert sorted(tuple(r) for r in nulls.collect())[1] == ("100002", None)


def test_missing_tables_read_as_empty(spark, scratch):
    empty = read_source(spark, scratch, "workpackages", optional=True)
    assert empty.count() == 0 and empty.schema == schemas.WORK_PACKAGES
    try:
        read_source(spark, scratch, "workpackages")
        raise AssertionError("a required table must exist")
    except AnalysisException:
        pass
    assert read_stage(spark, Zone(scratch), "flights", schemas.FLIGHTS).count() == 0


def test_validation_over_a_folder_with_missing_tables(spark, sf0001, scratch):
    import shutil

    folder = f"{scratch}/partial"
    shutil.copytree(sf0001, folder, ignore=shutil.ignore_patterns("workpackages.parquet", "attachments.parquet"))
    layout = etl.RunLayout(f"{scratch}/run")
    report = {r["rule"]: r["violations"] for r in etl.validate(spark, layout, folder).collect()}
    assert report["BR1"] == 0 and report["BR4"] == 0 and report["BR11"] > 0
    bad = read_stage(spark, layout.reports, "bad_values_BR6")
    assert bad.count() > 0 and set(bad.columns) == {"mel", "rows"}


def test_extract_from_a_mixed_catalog(spark, sf0001, scratch):
    """Lookups arriving as CSV text (made up for the test) are staged with the declared columns."""
    from fleetmart.sources.catalog import CsvSource, folder_catalog

    aircraft_csv = f"{scratch}/aircraft.csv"
    with open(aircraft_csv, "w", newline="") as f:
        f.write("aircraft_reg_code,manufacturer_serial_number,aircraft_model,manufacturer\r\n"
                "QA-AAA,MSN1,737,Boeing\r\nQA-BBB,MSN2,A350 XWB,Airbus\r\nQA-CCC,MSN3,NA,Airbus\r\n")
    people_csv = f"{scratch}/people.csv"
    with open(people_csv, "w", newline="") as f:
        f.write("reporteurid;airport\r\n100001;BCN\r\n100002;\r\n")
    catalog = folder_catalog(sf0001)
    catalog["aircraft_lookup"] = CsvSource(aircraft_csv)
    catalog["personnel_lookup"] = CsvSource(people_csv, sep=";")
    layout = etl.RunLayout(f"{scratch}/run")
    counts = {r["table_name"]: r["rows"] for r in etl.extract_sources(spark, catalog, layout).collect()}
    assert counts["aircraft_lookup"] == 3 and counts["personnel_lookup"] == 2
    staged = read_stage(spark, layout.raw, "aircraft_lookup")
    assert staged.schema == schemas.AIRCRAFT_LOOKUP
    assert sorted(r["aircraft_model"] for r in staged.collect()) == ["737", "A350 XWB", "NA"]
    assert read_stage(spark, layout.raw, "flights").count() == read_source(spark, sf0001, "flights").count()


def test_rows_are_counted_while_they_are_written(spark, scratch):
    zone = Zone(scratch)
    for name, rows in {"some": spark.range(1000).repartition(7), "none": spark.range(0), "left_out": spark.range(9).where("id > 9")}.items():
        assert stage_counted(rows, zone, name) == spark.read.parquet(zone.path(name)).count()

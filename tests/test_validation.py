"""The chained validation run against a rule-by-rule reference, plus rule edge cases."""

from __future__ import annotations

from datetime import date, datetime

import os

import pytest
from pyspark.sql import functions as F

from fleetmart import schemas
from fleetmart.operators.dedup import keep_first
from fleetmart.plans import etl, rules
from fleetmart.sources.catalog import ParquetSource, read_declared
from fleetmart.sources.staging import read_stage
from fleetmart.sources.tables import read_sources


def sequential_reference(tables):
    """Applies each rule alone to the survivors of the previous one, literally."""
    cur = dict(tables)
    counts = {}
    for rule in rules.RULE_ORDER:
        table = rules.RULE_TABLE[rule]
        df = cur[table]
        if rule in rules.UNIQUE_KEYS:
            kept = keep_first(df, [rules.UNIQUE_KEYS[rule][1]])
            counts[rule] = df.count() - kept.count()
        elif rule in rules.ROW_RULES:
            kept = df.where(~rules.ROW_RULES[rule][1](df))
            counts[rule] = df.count() - kept.count()
        elif rule == "BR8":
            repaired = rules.repair_interruption_dates(df)
            counts[rule] = repaired.where(F.col("date_status") == "repaired").count()
            kept = repaired.drop("date_status")
        elif rule == "BR9a":
            tagged = rules.interruption_failures(df, cur["flights"])
            kept = tagged.where(F.col("failure").isNull() | (F.col("failure") != "missing_flight")).drop("failure")
            counts[rule] = df.count() - kept.count()
        elif rule == "BR9b":
            tagged = rules.interruption_failures(df, cur["flights_after_br11"])
            kept = tagged.where(F.col("failure").isNull()).drop("failure")
            counts[rule] = df.count() - kept.count()
        elif rule == "BR16":
            hits = rules.overlapping_slots(df).drop("previous_arrival")
            kept = df.exceptAll(hits)
            counts[rule] = hits.count()
        cur[table] = kept.cache()
        if rule == "BR11":
            cur["flights_after_br11"] = cur["flights"]
    return cur, counts


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_chain_matches_rule_by_rule(spark, folder):
    names = ["flights", "maintenanceevents", "operationinterruption", "technicallogbookorders",
             "workorders", "workpackages", "attachments"]
    src = read_sources(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}", names)
    outcome = rules.validate_all(src)
    report = {r["rule"]: r["violations"] for r in outcome.report.collect()}
    expected_clean, expected_counts = sequential_reference(src)
    assert report == expected_counts
    for table in ["flights", "maintenanceevents", "operationinterruption", "technicallogbookorders", "workorders", "workpackages", "attachments"]:
        clean = outcome.clean(table)
        rejected = outcome.rejected(table)
        assert clean.count() + rejected.count() == src[table].count()
        assert clean.exceptAll(expected_clean[table].select(*clean.columns)).count() == 0
        assert expected_clean[table].select(*clean.columns).exceptAll(clean).count() == 0


def test_missing_table_and_column_are_skipped(spark):
    flights = spark.createDataFrame([], schemas.FLIGHTS)
    events = spark.createDataFrame([("M1", "QA-AAA", None, datetime(2025, 1, 1), 10, "Delay")],
                                   "maintenanceid string, aircraftregistration string, airport string, starttime timestamp_ntz, duration bigint, kind string")
    tables = {"flights": flights, "maintenanceevents": events}
    for t in ["operationinterruption", "technicallogbookorders", "workorders", "workpackages", "attachments"]:
        tables[t] = spark.createDataFrame([], schemas.SOURCES[t])
    outcome = rules.validate_all(tables)
    status = {r["rule"]: r["status"] for r in outcome.report.collect()}
    assert status["BR6"] == "skipped"
    assert status["BR7"] == "applied"
    assert outcome.rejected("maintenanceevents").select("rule").collect()[0][0] == "BR7"


def test_files_without_optional_columns_keep_their_events(spark, scratch):
    folder = f"{scratch}/sources"
    rows = [(f"M{i}", "QA-AAA", datetime(2025, 1, 1), 10, "Delay") for i in range(3)]
    events = spark.createDataFrame(rows, "maintenanceid string, aircraftregistration string, starttime timestamp_ntz, duration bigint, kind string")
    events.write.parquet(f"{folder}/maintenanceevents.parquet")
    layout = etl.RunLayout(f"{scratch}/run")
    status = {r["rule"]: r["status"] for r in etl.validate(spark, layout, folder).collect()}
    assert (status["BR3"], status["BR6"], status["BR7"]) == ("applied", "skipped", "skipped")
    assert read_stage(spark, layout.clean, "maintenanceevents").count() == 3
    assert set(read_declared(spark, "maintenanceevents", ParquetSource(f"{folder}/maintenanceevents.parquet")).columns) == set(events.columns)
    events.drop("kind").write.parquet(f"{scratch}/no_kind")
    with pytest.raises(ValueError, match="kind"):
        read_declared(spark, "maintenanceevents", ParquetSource(f"{scratch}/no_kind"))


def _flights(spark, rows):
    return spark.createDataFrame(rows, schemas.FLIGHTS)


def ts(s):
    return datetime.fromisoformat(s)


def test_row_rule_boundaries(spark):
    base = ("QA-AAA", ts("2025-01-01 08:00"), ts("2025-01-01 09:00"), "010125-BCN-MAD-0001-QA-AAA", "BCN", "MAD",
            ts("2025-01-01 08:00"), ts("2025-01-01 09:00"), False, None)
    equal_sched = base[:2] + (ts("2025-01-01 08:00"),) + base[3:]
    exactly_day = base[:2] + (ts("2025-01-02 08:00"),) + base[3:]
    over_day = base[:2] + (ts("2025-01-02 08:00:01"),) + base[3:]
    equal_actual = base[:7] + (ts("2025-01-01 08:00"),) + base[8:]
    null_id = base[:3] + (None,) + base[4:]
    lower_id = base[:3] + ("010125-bcn-MAD-0001-QA-AAA",) + base[4:]
    tail_id = base[:3] + ("010125-BCN-MAD-0001-QA-AAA extra text",) + base[4:]
    two_parts = base[:3] + ("010125-BCN",) + base[4:]
    df = _flights(spark, [base, equal_sched, exactly_day, over_day, equal_actual, null_id, lower_id, tail_id, two_parts])
    assert len(rules.violations(df, "BR13").collect()) == 1
    assert len(rules.violations(df, "BR14").collect()) == 1
    assert len(rules.violations(df, "BR18").collect()) == 1
    assert {r["flightid"] for r in rules.violations(df, "BR12").collect()} == {None, "010125-bcn-MAD-0001-QA-AAA", "010125-BCN-MAD-0001-QA-AAA extra text", "010125-BCN"}
    assert {r["flightid"] for r in rules.violations(df, "BR17").collect()} == {None, "010125-bcn-MAD-0001-QA-AAA", "010125-BCN"}


def test_domain_rules_and_nulls(spark):
    lb = spark.createDataFrame(
        [(1, "QA-AAA", "PIREP", "100001", date(2025, 1, 1)), (2, "QA-AAA", None, "100001", None),
         (3, "QA-AAA", "pirep", "100001", None), (4, "QA-AAA", "MAREP", "100002", None)], schemas.LOGBOOK)
    assert sorted(r["workorderid"] for r in rules.violations(lb, "BR5").collect()) == [2, 3]
    me = spark.createDataFrame(
        [("M1", "QA-AAA", "BCN", ts("2025-01-01 00:00"), 86400, "Maintenance", None),
         ("M2", "QA-AAA", None, ts("2025-01-01 00:00"), 86401, "Maintenance", "b"),
         ("M3", "QA-AAA", "", ts("2025-01-01 00:00"), None, "Revision", " C"),
         ("M4", "QA-AAA", "BCN", ts("2025-01-01 00:00"), 3600, "AircraftOnGround", "A"),
         ("M5", "QA-AAA", "BCN", ts("2025-01-01 00:00"), 3599, "AircraftOnGround", "D"),
         ("M6", "QA-AAA", "BCN", ts("2025-01-01 00:00"), 99999999, "Safety", "X"),
         ("M7", "QA-AAA", "BCN", ts("2025-01-01 00:00"), 2678401, "Revision", "C")], schemas.MAINTENANCE_EVENTS)
    assert sorted(r["maintenanceid"] for r in rules.violations(me, "BR6").collect()) == ["M2", "M3", "M6"]
    assert [r["maintenanceid"] for r in rules.violations(me, "BR7").collect()] == ["M2"]
    got = {(r["maintenanceid"], r["rule"]) for r in rules.maintenance_duration_violations(me).collect()}
    assert got == {("M2", "BR10a"), ("M5", "BR10c"), ("M7", "BR10d")}


def test_interruption_date_repair(spark):
    oi = spark.createDataFrame(
        [("M1", "010169-BCN-MAD-0001-QA-AAA", ts("2025-01-01 10:00")),
         ("M2", "310224-BCN-MAD-0001-QA-AAA", ts("2024-02-01 10:00")),
         ("M3", "150325-BCN-MAD-0001-QA-AAA", ts("2025-03-15 23:59")),
         ("M4", "150325-BCN-MAD-0001-QA-AAA", None),
         ("M5", "15032", ts("2025-03-15 10:00"))], schemas.OPERATION_INTERRUPTION)
    out = {r["maintenanceid"]: (r["departure"], r["date_status"]) for r in rules.repair_interruption_dates(oi).collect()}
    assert out["M1"] == (ts("1969-01-01 00:00"), "repaired")
    assert out["M2"] == (ts("2024-02-01 10:00"), "unparsable")
    assert out["M3"] == (ts("2025-03-15 23:59"), "ok")
    assert out["M4"] == (ts("2025-03-15 00:00"), "repaired")
    assert out["M5"] == (ts("2025-03-15 10:00"), "unparsable")


def test_overlapping_slots_only_neighbours(spark):
    def mk(fid, d, a):
        return ("QA-AAA", ts(d), ts(a), fid, "BCN", "MAD", None, None, False, None)

    rows = [
        mk("A", "2025-01-01 08:00", "2025-01-01 09:00"),
        mk("B", "2025-01-01 09:00", "2025-01-01 10:00"),
        mk("C", "2025-01-02 08:00", "2025-01-02 14:00"),
        mk("D", "2025-01-02 09:00", "2025-01-02 10:00"),
        mk("E", "2025-01-02 11:00", "2025-01-02 12:00"),
        (None, ts("2025-01-02 09:00"), ts("2025-01-02 10:00"), "F", None, None, None, None, None, None),
    ]
    hits = rules.overlapping_slots(_flights(spark, rows)).collect()
    assert [(r["flightid"], r["previous_arrival"]) for r in hits] == [("D", ts("2025-01-02 14:00"))]

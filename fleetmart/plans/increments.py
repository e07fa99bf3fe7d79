"""Incremental staging and merging of late batches into the daily fact.

Both keep reruns harmless: an increment is written under its own batch
partition, replaced rather than appended when a run repeats, and the
high-water mark moves only after the batch is written.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from fleetmart.functions.time import day_of
from fleetmart.plans import warehouse

def _ntz(value: datetime):
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


MARK_SCHEMA = StructType([StructField("table_name", StringType()), StructField("mark", TimestampNTZType())])


def read_mark(spark: SparkSession, marks_path: str, table: str) -> datetime | None:
    """The stored high-water mark of ``table``: rows before it are staged."""
    try:
        marks = spark.read.schema(MARK_SCHEMA).parquet(marks_path).where(F.col("table_name") == table)
        return marks.agg(F.max("mark")).first()[0]
    except AnalysisException:
        return None


def write_mark(spark: SparkSession, marks_path: str, table: str, mark: datetime) -> None:
    """Add a mark; the highest one counts, so a crash here never loses the earlier ones."""
    marks = spark.createDataFrame([(table, mark.isoformat(sep=" "))], "table_name string, mark string").select(
        "table_name", F.col("mark").cast("timestamp_ntz").alias("mark")
    )
    marks.coalesce(1).write.mode("append").parquet(marks_path)


def extract_increment(
    spark: SparkSession,
    source: DataFrame,
    staged_path: str,
    marks_path: str,
    table: str = "flights",
    column: str = "scheduleddeparture",
    cutoff: datetime | None = None,
) -> None:
    """Stage the rows of ``source`` with ``column`` at or after the stored mark
    and before ``cutoff`` (no upper bound without one), then store the new mark.

    The increment goes to the partition ``_batch=<mark>`` of the staged table,
    replaced if that batch was written before, so a repeated or resumed run
    never stages a row twice.  Without a cut-off the new mark is just past the
    latest value staged, and rows that arrive meanwhile wait for the next run.  A
    cut-off at or before the mark stages nothing: the mark never moves back.
    """
    mark = read_mark(spark, marks_path, table)
    if mark is not None and cutoff is not None and cutoff <= mark:
        return
    rows = source
    if mark is not None:
        rows = rows.where(F.col(column) >= _ntz(mark))
    if cutoff is not None:
        rows = rows.where(F.col(column) < _ntz(cutoff))
        new_mark = cutoff
    else:
        latest = rows.agg(F.max(column)).first()[0]
        if latest is None:
            return
        new_mark = latest + timedelta(microseconds=1)
        rows = rows.where(F.col(column) < _ntz(new_mark))
    label = "start" if mark is None else mark.isoformat()
    (
        rows.withColumn("_batch", F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(staged_path)
    )
    write_mark(spark, marks_path, table, new_mark)


def read_increments(spark: SparkSession, staged_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(staged_path).select(*columns)


def touched_days(flights: DataFrame, events: DataFrame) -> DataFrame:
    """(aircraftID, timeID) keys a batch of flights and events contributes to."""
    f = flights.where(F.col("aircraftregistration").isNotNull()).select(
        F.col("aircraftregistration").alias("aircraftID"), day_of("scheduleddeparture").alias("timeID")
    )
    e = events.where(F.col("aircraftregistration").isNotNull()).select(
        F.col("aircraftregistration").alias("aircraftID"), day_of("starttime").alias("timeID")
    )
    return f.union(e).distinct()


def upsert_utilization(
    existing: DataFrame,
    all_flights: DataFrame,
    all_events: DataFrame,
    batch_flights: DataFrame,
    batch_events: DataFrame,
    aircraft_dim: DataFrame,
    temporal_dim: DataFrame,
) -> DataFrame:
    """Merge a batch into an existing utilization fact by (aircraftID, timeID).

    Keys the batch touches are recomputed from all their rows (earlier rows
    and the batch), new keys are inserted and every other row is kept.  Only
    the touched keys are re-aggregated: the sources are semi-joined to them
    first.  Merging the same batch again yields the same fact.
    """
    keys = touched_days(batch_flights, batch_events)
    f_keys = keys.select(F.col("aircraftID").alias("aircraftregistration"), F.col("timeID").alias("_day"))
    f = all_flights.withColumn("_day", day_of("scheduleddeparture")).join(f_keys, ["aircraftregistration", "_day"], "left_semi").drop("_day")
    e = all_events.withColumn("_day", day_of("starttime")).join(f_keys, ["aircraftregistration", "_day"], "left_semi").drop("_day")
    fresh = warehouse.aircraft_utilization_fact(warehouse.utilization_checked(f, e, aircraft_dim, temporal_dim))
    kept = existing.join(keys, ["aircraftID", "timeID"], "left_anti")
    return kept.unionByName(fresh)

"""Staging deliveries whose columns change from one to the next.

A source arrives as deliveries, each a table of its own.  Columns are matched by name,
whatever their case or order; an optional one that is absent becomes null, an
unknown one is left out, and a delivery that lacks a required one is refused before
any of its rows is staged.  Each accepted delivery is one partition of the staged
table.  A ledger lists every attempt, so that a delivery is staged once however often
it is sent, and a refused one can be sent again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetmart import schemas
from fleetmart.sources.staging import Zone, read_stage

ATTEMPTS = "delivery string, source string, outcome string, missing array<string>, absent array<string>, unknown array<string>"


@dataclass(frozen=True)
class ColumnMatch:
    """How a delivery's columns meet the declared ones of its source.

    ``missing`` are required columns that it lacks or has twice, ``absent`` optional ones."""

    found: dict[str, str]
    missing: list[str]
    absent: list[str]
    unknown: list[str]


def match_columns(columns: list[str], declared: StructType, optional: set[str]) -> ColumnMatch:
    """Match ``columns`` to the declared ones by name, ignoring case."""
    times = Counter(c.lower() for c in columns)
    by_name = {c.lower(): c for c in columns if times[c.lower()] == 1}
    names = {f.name.lower(): f.name for f in declared.fields}
    found = {name: by_name[low] for low, name in names.items() if low in by_name}
    lacking = [name for name in names.values() if name not in found]
    clashing = {names[low] for low, n in times.items() if low in names and n > 1}
    return ColumnMatch(
        found,
        missing=[name for name in lacking if name not in optional or name in clashing],
        absent=[name for name in lacking if name in optional and name not in clashing],
        unknown=[c for c in columns if c.lower() not in names],
    )


@dataclass(frozen=True)
class DeliveryZone:
    """Staged deliveries under ``root``, one table per source, and the ledger of attempts."""

    root: str

    def attempts(self, spark: SparkSession) -> DataFrame:
        """Every attempt with its outcome (``staged``, ``refused`` or ``repeated``) and column report."""
        return read_stage(spark, Zone(self.root), "attempts", StructType.fromDDL(ATTEMPTS))

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """All staged rows of ``source``."""
        declared = schemas.SOURCES[source]
        stored = StructType([*declared.fields, StructField("_delivery", StringType())])
        return read_stage(spark, Zone(self.root), source, stored, declared=True).select(*declared.names)

    def receive(self, delivered: DataFrame, source: str, delivery: str) -> str:
        """Stage one delivery of ``source``, named ``delivery``, and return the outcome.

        The attempt is noted after its rows are staged.  One that stopped in between
        is simply sent again and replaces what it left.
        """
        spark = delivered.sparkSession
        match = match_columns(delivered.columns, schemas.SOURCES[source], schemas.OPTIONAL_COLUMNS.get(source, set()))
        same = (F.col("delivery") == delivery) & (F.col("source") == source) & (F.col("outcome") == "staged")
        if self.attempts(spark).where(same).limit(1).count():
            outcome = "repeated"
        elif match.missing:
            outcome = "refused"
        else:
            outcome = "staged"
            rows = delivered.select(*[
                (F.col(f"`{match.found[f.name]}`") if f.name in match.found else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schemas.SOURCES[source].fields
            ])
            rows.withColumn("_delivery", F.lit(delivery)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "_delivery").parquet(Zone(self.root).path(source))
        noted = spark.createDataFrame([(delivery, source, outcome, match.missing, match.absent, match.unknown)], ATTEMPTS)
        noted.coalesce(1).write.mode("append").parquet(Zone(self.root).path("attempts"))
        return outcome

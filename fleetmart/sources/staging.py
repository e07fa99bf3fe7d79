"""Staging zones: Parquet tables that phases hand to each other.

A zone is one folder per table under a root (raw, clean, rejected,
transformed).  Writes replace the earlier copy, so reruns never double rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Zone:
    """A staging zone rooted at ``root``, e.g. ``<run>/raw``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def stage(df: DataFrame, zone: Zone, table: str) -> str:
    """Write ``df`` as table ``table`` of ``zone``, replacing any earlier copy."""
    path = zone.path(table)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def stage_counted(df: DataFrame, zone: Zone, table: str) -> int:
    """Like :func:`stage`; returns the rows, counted while they are written."""
    seen = Observation()
    stage(df.observe(seen, F.count(F.lit(1)).alias("rows")), zone, table)
    return seen.get.get("rows", 0)


def read_stage(
    spark: SparkSession, zone: Zone, table: str, schema: StructType | None = None, declared: bool = False
) -> DataFrame:
    """Read a staged table with the columns it has; with ``schema`` a missing
    table reads as an empty one of that schema.  With ``declared`` an existing
    one is read with that schema too, partition columns included."""
    try:
        reader = spark.read.schema(schema) if declared and schema is not None else spark.read
        return reader.parquet(zone.path(table))
    except AnalysisException as exc:
        if schema is not None and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_rejects(df: DataFrame, folder: str, name: str) -> str:
    """Write rejected rows as headed CSV under ``folder/name``, replacing old rejects."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").option("header", True).csv(path)
    return path

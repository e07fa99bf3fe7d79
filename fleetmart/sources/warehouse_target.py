"""Warehouse targets: where the loader appends or replaces the six tables.

The default target is a folder of Parquet tables; a JDBC target writes to a
database through Spark's JDBC writer in batches.  Column names are written in
upper case, as the target tables declare them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fleetmart.sources.staging import Zone, read_stage


def uppercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


@dataclass(frozen=True)
class ParquetTarget:
    """Warehouse tables as Parquet folders under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table.upper()}"

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        uppercase_columns(df).write.mode(mode).parquet(self.path(table))

    def empty(self, spark: SparkSession, table: str, schema: StructType) -> None:
        """Replace the table's contents with no rows, keeping its columns."""
        self.write(spark.createDataFrame([], schema), table, "overwrite")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def exists(self, spark: SparkSession, table: str) -> bool:
        try:
            spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False


@dataclass(frozen=True)
class VersionedTarget:
    """Warehouse tables whose contents are replaced together.

    New contents are written beside the current ones.  Readers see them once all six
    tables are complete and the switch, one row in ``switches``, is written.
    """

    root: str

    def _switches(self, spark: SparkSession) -> DataFrame:
        return read_stage(spark, Zone(self.root), "switches", StructType.fromDDL("number long, contents string"))

    def current(self, spark: SparkSession) -> ParquetTarget | None:
        """The contents in force, None before the first switch."""
        last = self._switches(spark).agg(F.max(F.struct("number", "contents")).alias("last")).select("last.*").first()
        return None if last.contents is None else ParquetTarget(f"{self.root.rstrip('/')}/{last.contents}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        contents = self.current(spark)
        if contents is None:
            raise LookupError(f"no contents under {self.root} yet")
        return contents.read(spark, table)

    def replace(self, spark: SparkSession, tables: dict[str, DataFrame]) -> None:
        """Write ``tables`` in the given order, parents first, and switch to them."""
        contents = f"contents-{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            ParquetTarget(f"{self.root.rstrip('/')}/{contents}").write(rows, name, "errorifexists")
        number = self._switches(spark).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        spark.createDataFrame([(number, contents)], "number long, contents string").coalesce(1).write.mode("append").parquet(
            Zone(self.root).path("switches"))


@dataclass(frozen=True)
class JdbcTarget:
    """Warehouse tables in a database reached over JDBC.

    Appends go through Spark's JDBC writer, one transaction per partition, in
    batches of ``batch_size`` rows.  Emptying uses ``TRUNCATE`` through an
    overwrite with ``truncate=true``.  Some databases refuse to truncate a
    table that a foreign key references, even when its children are empty:
    disable those constraints there, or empty the tables with ``DELETE`` before
    loading.
    """

    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 1000

    def _opts(self) -> dict:
        return {"batchsize": str(self.batch_size), **self.properties}

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        uppercase_columns(df).write.mode(mode).options(**self._opts()).jdbc(self.url, table.upper())

    def empty(self, spark: SparkSession, table: str, schema: StructType) -> None:
        empty = spark.createDataFrame([], schema)
        uppercase_columns(empty).write.mode("overwrite").option("truncate", "true").options(**self._opts()).jdbc(
            self.url, table.upper()
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.options(**self.properties).jdbc(self.url, table.upper())

    def exists(self, spark: SparkSession, table: str) -> bool:
        try:
            self.read(spark, table).schema
            return True
        except Exception:
            return False

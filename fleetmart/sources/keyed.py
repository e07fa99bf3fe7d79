"""Stored tables that are updated by key.

A table holds one row per key, in partitions that depend on the key alone.  An
update reads and rewrites only the partitions that its rows fall into, and Spark
moves the new partitions into place when all of them are written.  Rows carry
whole values, not differences, so a repeated update changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetmart.sources.staging import Zone, read_stage


@dataclass(frozen=True)
class KeyedTable:
    """Table at ``path`` with one row per ``keys`` (never null).

    ``part`` is an SQL expression over the keys that names a row's partition, for
    example its month.  Its values are listed in the driver program, so it should have
    thousands of them at most.
    """

    path: str
    schema: StructType
    keys: tuple[str, ...]
    part: str

    def _stored(self, spark: SparkSession) -> DataFrame:
        folder, name = self.path.rstrip("/").rsplit("/", 1)
        return read_stage(spark, Zone(folder), name, StructType([*self.schema.fields, StructField("_part", StringType())]), declared=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows; none before the first update."""
        return self._stored(spark).drop("_part")

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing stored rows with the same keys.

        ``rows`` is read several times: store it first if it is costly.
        """
        placed = rows.select(*self.schema.names, F.expr(self.part).cast("string").alias("_part"))
        touched = [r[0] for r in placed.select("_part").distinct().collect()]
        if not touched:
            return
        stored = self._stored(rows.sparkSession).where(F.col("_part").isin(touched))
        kept = stored.join(placed.select(*self.keys), list(self.keys), "left_anti")
        merged = kept.select(*placed.columns).union(placed).hint("rebalance", "_part")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(self.path)

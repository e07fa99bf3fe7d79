"""Extracting from databases over JDBC and from delimited text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def extract_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Run ``query`` on a source database and return its result.

    With a numeric ``partition_column`` and bounds, executors read
    ``num_partitions`` ranges in parallel instead of one connection reading
    everything.  With ``schema`` the result is cast to the declared types.
    """
    opts = {"url": url, **(properties or {})}
    if partition_column is None:
        opts["query"] = query
    else:
        opts.update(
            {
                "dbtable": f"({query}) src",
                "partitionColumn": partition_column,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(num_partitions),
            }
        )
    df = spark.read.format("jdbc").options(**opts).load()
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def extract_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    null_values: Sequence[str] = (),
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a headed delimited file, keep ``columns`` (default all) by name, all as text.

    Columns are bound by header name, not position, and nothing is inferred;
    ``null_values`` lists the tokens that mean missing (none by default, so
    ``NA`` stays text).
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding).option("inferSchema", False)
    df = reader.csv(path)
    columns = columns or df.columns
    df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    for token in null_values:
        df = df.select(*[F.when(F.col(c) == token, F.lit(None)).otherwise(F.col(c)).alias(c) for c in columns])
    return df

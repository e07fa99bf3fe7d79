"""Where each source table comes from: Parquet, delimited text or a database.

A catalog maps source names to locations.  Whatever the location, the table
is conformed to its declared schema (columns selected by name and cast), so
later phases never see a drifting extract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart import schemas
from fleetmart.sources.external import extract_csv, extract_jdbc


@dataclass(frozen=True)
class ParquetSource:
    path: str


@dataclass(frozen=True)
class CsvSource:
    """A headed delimited file; columns are matched by header name."""

    path: str
    sep: str = ","
    null_values: tuple[str, ...] = ()


@dataclass(frozen=True)
class JdbcSource:
    """A query on a source database, optionally read in parallel ranges of a
    numeric column."""

    url: str
    query: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def conform(df: DataFrame, name: str, any_absent: bool = False) -> DataFrame:
    """Select the declared columns of source ``name`` by name (case-insensitive)
    and cast them to the declared types.

    Optional columns that the source lacks stay absent; any other missing
    column raises, unless ``any_absent`` lets all of them be missing."""
    by_lower = {c.lower(): c for c in df.columns}
    optional = schemas.OPTIONAL_COLUMNS.get(name, set())
    cols = []
    for f in schemas.SOURCES[name].fields:
        if f.name.lower() not in by_lower:
            if any_absent or f.name in optional:
                continue
            raise ValueError(f"source {name} lacks column {f.name}")
        cols.append(F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, name: str, source) -> DataFrame:
    """Read source ``name`` from its location, conformed to its declared schema."""
    if isinstance(source, ParquetSource):
        return conform(spark.read.parquet(source.path), name)
    if isinstance(source, CsvSource):
        return conform(extract_csv(spark, source.path, None, source.sep, source.null_values), name)
    if isinstance(source, JdbcSource):
        df = extract_jdbc(
            spark, source.url, source.query, source.properties, source.partition_column,
            source.lower_bound, source.upper_bound, source.num_partitions,
        )
        return conform(df, name)
    raise TypeError(f"unknown source location for {name}: {source!r}")


def folder_catalog(folder: str) -> dict[str, ParquetSource]:
    """Every source as ``<folder>/<name>.parquet``."""
    return {n: ParquetSource(f"{folder.rstrip('/')}/{n}.parquet") for n in schemas.SOURCES}

"""Source tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from fleetmart import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str, optional: bool = False) -> DataFrame:
    """Read source ``name`` from ``folder`` with its declared schema.

    With ``optional`` a missing table reads as an empty frame of that schema,
    so rules over it report nothing instead of failing the run.
    """
    schema = schemas.SOURCES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(folder, name))
    except AnalysisException as exc:
        if optional and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_sources(spark: SparkSession, folder: str, names=None, optional: bool = False) -> dict[str, DataFrame]:
    names = list(names or schemas.SOURCES)
    return {n: read_source(spark, folder, n, optional=optional) for n in names}

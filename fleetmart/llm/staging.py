"""Working tables of the text operators, kept in the session's shared folder.

Writing an intermediate result and reading it back cuts the lineage: a lost
executor costs one task, not the whole job, and each expensive step runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.session import new_run_folder


def stage(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet into a fresh shared folder and read back."""
    spark = frame.sparkSession
    path = new_run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

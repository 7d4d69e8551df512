"""Raw export tables stored as one Parquet dataset per table under a root folder.

Every column is text exactly as exported.  Readers are lazy: Spark prunes the
columns a plan does not use and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table under ``root`` (``{root}/{name}.parquet``)."""
    return spark.read.parquet(table_path(root, name))

"""Stored tables over JDBC: filtered reads pushed to the database, appends by column name.

Reads split the table by ``predicates`` (one partition per predicate, e.g. one
per year) so executors fetch in parallel and each filter runs in the database.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc(spark: SparkSession, url: str, table: str, where: str | None = None,
              predicates: Sequence[str] | None = None,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """A stored table, optionally filtered in the database and split by ``predicates``."""
    props = dict(properties or {})
    source = f"(SELECT * FROM {table} WHERE {where}) t" if where else table
    if predicates:
        return spark.read.jdbc(url, source, predicates=list(predicates), properties=props)
    return spark.read.jdbc(url, source, properties=props)


def year_predicates(years: Sequence[int], column: str = "appraisal_yr") -> list[str]:
    """One read partition per year."""
    return [f"{column} = {int(y)}" for y in years]


def append_table(df: DataFrame, url: str, table: str,
                 properties: Mapping[str, str] | None = None) -> int:
    """Append ``df`` to a stored table, matching columns by name; returns rows written.

    The row count is observed during the write itself, not by a second pass.
    """
    from pyspark.sql import Observation

    props = dict(properties or {})
    spark = df.sparkSession
    try:
        target = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t",
                                 properties=props).columns
    except Exception:  # the table does not exist yet: it is created from df
        target = None
    if target is not None:
        by_lower = {c.lower(): c for c in df.columns}
        columns = [F.col(by_lower[c.lower()]).alias(c) if c.lower() in by_lower
                         else F.lit(None).alias(c) for c in target]
        df = df.select(*columns)
    seen = Observation("append")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").jdbc(
        url, table, properties=props)
    return int(seen.get["rows"])

"""How far the values of one column occur in another, estimated for many pairs at once.

Of each column's different values a fixed number is drawn, those with the smallest hashes, and looked
up among all values of the other side.  The share found estimates the true one equally well
whether the other column is smaller or much larger, unlike sketches of both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxroll.operators.value_types import least_hashed
from taxroll.session import run_dir

#: Values drawn per column.  The standard error of a share is 0.008 at most.
DRAWN = 4096


def hashed_values(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``(column, value)``: hashes of the different values of each column, blank ones left out."""
    cells = F.array(*[F.struct(F.lit(name).alias("column"), text.alias("text")) for name, text in columns.items()])
    return (df.select(F.explode(cells).alias("c")).where((F.trim("c.text") != "") & (F.col("c.text") != "NaN"))
            .select("c.column", F.xxhash64("c.text").alias("value")).distinct())


def value_shares(left: DataFrame, right: DataFrame, drawn: int = DRAWN) -> tuple[DataFrame, DataFrame]:
    """Shares of each left column's values found in each right one, and the other way round.

    Both inputs are distinct ``(column, value)``.  The results are ``(own, other, share)`` for pairs
    with a value in common and ``(own, NULL, 0)`` for each column with values.
    """
    spark, work = left.sparkSession, run_dir(left.sparkSession, "column_values")
    sides = []
    for name, df in (("left", left), ("right", right)):
        df.write.parquet(f"{work}/{name}")
        sides.append(spark.read.schema(df.schema).parquet(f"{work}/{name}"))

    def shares(own: DataFrame, other: DataFrame) -> DataFrame:
        sample = least_hashed(own, ["column"], "value", drawn).withColumnRenamed("column", "own")
        size = sample.groupBy("own").agg(F.count("*").alias("size"))
        found = (sample.join(other.withColumnRenamed("column", "other"), "value")
                 .groupBy("own", "other").agg(F.count("*").alias("found")))
        return (found.join(size, "own").select("own", "other", (F.col("found") / F.col("size")).alias("share"))
                .unionByName(size.select("own", F.lit(None).cast("string").alias("other"), F.lit(0.0).alias("share"))))

    return shares(*sides), shares(*sides[::-1])

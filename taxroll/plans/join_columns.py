"""Which attribute of the parcel layer identifies parcels in the roll."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.operators.containment import hashed_values, value_shares
from taxroll.plans.parcels import features, json_string
from taxroll.sources.tables import read_raw


def attribute_values(layer: DataFrame) -> DataFrame:
    """``(column, text)`` of every attribute: the text of JSON strings, other values as written."""
    return (layer.select(F.explode("properties").alias("p"))
            .select(F.col("p.key").alias("column"),
                    F.when(F.trim("p.value") != "null", F.coalesce(json_string(F.col("p.value")), F.trim("p.value")))
                    .alias("text")))


def find_join_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute beside every core-table column: how far the values of each occur in the other.

    Shares are estimates within 0.05; see :mod:`taxroll.operators.containment`.  An attribute that
    identifies parcels stands out with two shares near 1.
    """
    attributes = attribute_values(features(spark, root))
    known = (attributes.where((F.trim("text") != "") & (F.col("text") != "NaN"))
             .select("column", F.xxhash64("text").alias("value")).distinct())
    tables = {t: read_raw(spark, root, t) for t in specs.CORE_ORDER}
    columns = reduce(DataFrame.unionByName, [
        hashed_values(df, {f"{t}.{c}": F.col(c) for c in df.columns}) for t, df in tables.items()])
    inside, around = value_shares(known, columns)

    names = F.array(*[F.lit(f"{t}.{c}") for t, df in tables.items() for c in df.columns])
    pairs = attributes.select(F.col("column").alias("attribute")).distinct().withColumn("column", F.explode(names))

    def share(shares: DataFrame, own: str, other: str, name: str) -> DataFrame:
        """``name`` for every pair: 0 without common values, NULL without values of its own."""
        of_pairs = shares.where("other IS NOT NULL").select(
            F.col("own").alias(own), F.col("other").alias(other), F.col("share").alias(name))
        some = shares.where("other IS NULL").select(F.col("own").alias(own), F.col("share").alias("_none"))
        return (pairs.join(of_pairs, ["attribute", "column"], "left").join(some, own, "left")
                .select("attribute", "column", F.coalesce(name, "_none").alias(name)))

    return (share(inside, "attribute", "column", "attribute_in_column")
            .join(share(around, "column", "attribute", "column_in_attribute"), ["attribute", "column"])
            .select("attribute", F.substring_index("column", ".", 1).alias("table_name"),
                    F.substring_index("column", ".", -1).alias("column_name"),
                    "attribute_in_column", "column_in_attribute"))

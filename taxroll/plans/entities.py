"""Owner entity groups: accounts that belong to one owner, linked transitively.

Two accounts of a year are linked when their normalised owner names are equal
and not empty, or when their mailing keys (normalised street line and the
first five characters of the ZIP code) are equal.  Groups are the connected
components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.functions.cleaning import norm_name
from taxroll.operators.graph import connected_components
from taxroll.plans.core import clean_account_info

A = "account_num"


def mailing_key(line: str = "owner_address_line3", zipcode: str = "owner_zipcode"):
    street = norm_name(line)
    return F.when(street != "", F.concat(street, F.lit(" "),
                                         F.substring(F.coalesce(F.col(zipcode), F.lit("")), 1,
                                                     5)))


def owner_entity_groups(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Per account of ``year``: its group (smallest account_num in it) and the group's size."""
    info = clean_account_info(spark, root).where(F.col("appraisal_yr") == year)
    name = norm_name("owner_name1")
    links = info.select(F.col(A).alias("node"),
                        F.when(name != "", F.concat(F.lit("n:"), name)).alias("k1"),
                        F.concat(F.lit("m:"), mailing_key()).alias("k2"))
    edges = links.select("node", F.explode(F.array("k1", "k2")).alias("key")).dropna()
    groups = connected_components(info.select(F.col(A).alias("node")), edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, "component")
            .select(F.col("node").alias(A), F.col("component").alias("group_id"),
                    F.col("group_size").cast("bigint")))

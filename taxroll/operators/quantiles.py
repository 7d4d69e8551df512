"""Exact percentiles per group, however large a group is.

Values are counted first, so repeated ones are combined before they are
shuffled.  The counts are dealt out by ranges of (group, value): a large group
spreads over many tasks.  The counts of whole ranges, added up in order, tell
each range how many values lie before it, and the ranges that hold the wanted
ranks give the values there.

Results interpolate linearly between the two ranks around ``1 + q * (n - 1)``,
the continuous definition that Spark's ``percentile`` uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxroll.session import shared_dir


def percentile_columns(qs: Sequence[float]) -> list[str]:
    return [f"p{i}" for i in range(len(qs))]


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """``groups`` plus ``p0, p1, ...`` (doubles): the exact ``qs`` percentiles of ``value``.

    NULL values are ignored; a group whose values are all NULL is absent.
    """
    shared_dir(df.sparkSession)
    # one struct key: NULL group values then match each other in joins
    counts = (df.select(F.struct(*groups).alias("_k"), F.col(value).cast("double").alias("_v"))
              .where("_v IS NOT NULL").groupBy("_k", "_v").agg(F.count("*").alias("_c"))
              .repartitionByRange("_k", "_v").withColumn("_range", F.spark_partition_id())
              .checkpoint())  # the ranges must stay as they are from here on
    in_order = Window.partitionBy("_k").orderBy("_first")
    ranges = (counts.groupBy("_k", "_range").agg(F.sum("_c").alias("_size"), F.min("_v").alias("_first"))
              .select("_k", "_range", (F.sum("_size").over(in_order) - F.col("_size")).alias("_before"),
                      F.sum("_size").over(Window.partitionBy("_k")).alias("_n")))
    last = F.col("_before") + F.sum("_c").over(Window.partitionBy("_k", "_range").orderBy("_v"))
    ranked = counts.join(ranges, ["_k", "_range"]).withColumn("_last", last)

    found = []
    for i, q in enumerate(qs):
        place = F.lit(1.0) + F.lit(float(q)) * (F.col("_n") - 1)
        for name, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            here = (F.col("_last") - F.col("_c") < rank) & (rank <= F.col("_last"))
            found.append(F.max(F.when(here, F.col("_v"))).alias(f"{name}{i}"))
        found.append(F.max(place - F.floor(place)).alias(f"part{i}"))
    return ranked.groupBy("_k").agg(*found).select(
        *[F.col("_k")[g].alias(g) for g in groups],
        *[(F.col(f"low{i}") + F.col(f"part{i}") * (F.col(f"high{i}") - F.col(f"low{i}"))).alias(name)
          for i, name in enumerate(percentile_columns(qs))])


def with_percentiles(aggregated: DataFrame, df: DataFrame, groups: Sequence[str], value: str,
                     qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """``aggregated`` (one row per group) with the exact percentiles of ``value`` added.

    Groups match NULL to NULL, so a NULL group (e.g. no neighbourhood) keeps
    its percentiles; a group without values gets NULL.
    """
    groups = list(groups)
    p = exact_percentiles(df, groups, value, qs)
    p = p.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                 *[F.col(c).alias(n) for c, n in zip(percentile_columns(qs), names)])
    cond = None
    for i, g in enumerate(groups):
        c = aggregated[g].eqNullSafe(p[f"_g{i}"])
        cond = c if cond is None else cond & c
    return aggregated.join(p, cond, "left").drop(*[f"_g{i}" for i in range(len(groups))])

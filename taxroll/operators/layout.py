"""Layouts of stored tables that let joins and searches move and read little data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary digits per column on the curve: each column is cut into 64 parts of equal size.
DIGITS = 6


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int, sort_by: Sequence[str]) -> None:
    """Store ``df`` as table ``name`` in ``buckets`` files by ``key``.

    Tables with one key and one number of buckets join on it without a shuffle.
    """
    (df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(*sort_by).saveAsTable(name))


def open_bucketed(spark: SparkSession, name: str, path: str, key: str, buckets: int, sort_by: Sequence[str]) -> DataFrame:
    """A table that :func:`write_bucketed` stored earlier, made known to this session by its folder."""
    columns = spark.read.parquet(path).schema.toDDL() if not spark.catalog.tableExists(name) else ""
    if columns:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) "
                  f"SORTED BY ({', '.join(sort_by)}) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def curve_position(df: DataFrame, columns: Sequence[str]) -> Column:
    """A row's place on a Z-order curve through ``columns``: near places hold near values in all of them.

    Columns count by rank, so skewed values spread evenly.  A missing value comes first.
    """
    parts = 1 << DIGITS
    cuts = df.agg(*[F.percentile_approx(c, [i / parts for i in range(1, parts)], 1000).alias(c) for c in columns]).first()
    place = F.lit(0).cast("bigint")
    for number, c in enumerate(columns):
        found = F.array(*[F.lit(v) for v in cuts[c] or []]).cast("array<double>")
        rank = F.coalesce(F.size(F.filter(found, lambda cut: cut < F.col(c).cast("double"))), F.lit(0))
        for digit in range(DIGITS):
            bit = F.shiftright(rank, digit).bitwiseAND(F.lit(1)).cast("bigint")
            place = place + F.shiftleft(bit, digit * len(columns) + number)
    return place


def write_on_curve(df: DataFrame, path: str, columns: Sequence[str], files: int) -> None:
    """Store ``df`` in files that each cover a small range of every column of ``columns``.

    Parquet keeps the ranges, so a search on any of them skips most files and row groups.
    """
    (df.withColumn("_place", curve_position(df, columns)).repartitionByRange(files, "_place")
     .sortWithinPartitions("_place").drop("_place").write.mode("overwrite").parquet(path))


def file_ranges(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``(file, rows, ranges)`` of the files under ``path``; ``ranges`` has the least and largest
    value of each column."""
    ranges = [F.struct(F.lit(c).alias("column"), F.min(c).cast("double").alias("least"),
                       F.max(c).cast("double").alias("largest")) for c in columns]
    return (spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.count("*").alias("rows"), F.array(*ranges).alias("ranges")))


def within(ranges: dict[str, tuple]) -> Column:
    """The rows whose columns lie in the given ranges, ends included."""
    return reduce(lambda a, b: a & b, [F.col(c).between(*ends) for c, ends in ranges.items()])

"""Length and variety of every column, kept up to date as years arrive.

Each year of a table leaves one small summary per column: counts, the longest value and a sketch of
its different values.  Sketches merge, so a new year costs a scan of that year only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.functions.cleaning import lenient_int
from taxroll.session import run_dir
from taxroll.sources.tables import read_raw
from taxroll.store import run_concurrently

Y = specs.YEAR
SUMMARY = ("column_name string, total_values bigint, max_length int, sketch binary, table_name string, "
           "appraisal_yr int")
#: Registers per sketch, as a power of two.  The standard error of a distinct count is below 1%.
SKETCH_SIZE = 14


def summarise(rows: DataFrame) -> DataFrame:
    """A summary per year and column of one table's raw rows, in one pass over them."""
    def summary(c: str) -> Column:
        return F.struct(F.lit(c).alias("column_name"), F.count(c).alias("total_values"),
                        F.max(F.length(c)).alias("max_length"),
                        F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_SIZE).alias("sketch"))

    return (rows.groupBy(lenient_int(Y).alias("_year")).agg(F.array(*map(summary, rows.columns)).alias("s"))
            .where("_year IS NOT NULL").select(F.explode("s").alias("s"), "_year").select("s.*", F.col("_year").alias(Y)))


class YearlyProfile:
    """Stored summaries under ``path``, one folder per table and year."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, table: str, rows: DataFrame) -> None:
        """Summarise the years in ``rows``; those that were there before are replaced."""
        (summarise(rows).withColumn("table_name", F.lit(table)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("table_name", Y).parquet(self.path))

    def to_date(self) -> DataFrame:
        """Per table, column and year: values, longest and different values up to that year."""
        stored = self.spark.read.schema(SUMMARY).parquet(self.path)
        years = stored.groupBy("table_name").agg(F.collect_set(Y).alias("years"))
        return (stored.join(years, "table_name")
                .withColumn("until", F.explode(F.filter("years", lambda y: y >= F.col(Y))))
                .groupBy("table_name", "column_name", F.col("until").alias(Y))
                .agg(F.sum("total_values").alias("total_values"), F.max("max_length").alias("max_length"),
                     F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values")))


def profile_by_year(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The profile of all columns of the core tables by year.

    The newest year arrives after the others: it is read alone and joins their stored summaries.
    """
    profile = YearlyProfile(spark, path or run_dir(spark, "yearly_profile"))
    year = lenient_int(Y)

    def load(table: str) -> None:
        rows = read_raw(spark, root, table)
        newest = rows.agg(F.max(year)).first()[0]
        if newest is not None:
            profile.add(table, rows.where(year < newest))
            profile.add(table, rows.where(year == newest))

    run_concurrently([lambda t=t: load(t) for t in specs.CORE_ORDER], max_workers=3)
    return profile.to_date()

"""What the columns of delivered CSV files hold, before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.operators.value_types import common_type, least_hashed
from taxroll.plans.export_files import FILES
from taxroll.sources.csv_texts import table_files, value_counts
from taxroll.sources.tables import read_raw

SAMPLES = 5


def csv_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the core tables' files: its one type over all years, how full it is, samples."""
    return describe_columns(table_files(read_raw(spark, root, FILES), [*specs.CORE_ORDER, *specs.EXEMPTION_KEYS]))


def describe_columns(files: DataFrame) -> DataFrame:
    """The same for any ``files`` from :func:`taxroll.sources.csv_texts.table_files`.

    Values are counted where their file lies, so only different ones are moved and typed.
    """
    column = ["table_name", "column_name"]
    filled = F.trim("value") != ""
    values = (value_counts(files).withColumn("value", F.when(filled, F.col("value")))
              .groupBy(*column, "value").agg(F.sum("records").alias("records"), F.sum("files").alias("files")))
    known = F.col("value").isNotNull()
    samples = (least_hashed(values.where(known).select(*column, "value"), column, "value", SAMPLES)
               .groupBy(*column).agg(F.array_sort(F.collect_list("value")).alias("samples")))
    return (values.groupBy(*column).agg(
                common_type(F.col("value")).alias("column_type"), F.sum("files").alias("files"),
                F.coalesce(F.sum(F.when(known, F.col("records"))), F.lit(0)).alias("filled"),
                F.coalesce(F.sum(F.when(~known, F.col("records"))), F.lit(0)).alias("missing"))
            .join(samples, column, "left")
            .select(*column, "column_type", "files", "filled", "missing",
                    F.coalesce("samples", F.array().cast("array<string>")).alias("samples")))

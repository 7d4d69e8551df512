"""What the corpus operators share: scratch tables, label splits and plain column access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.session import run_dir
from taxroll.sources.tables import read_raw

__all__ = ["held_out", "learnable", "read_raw", "stored", "unused_name"]


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation of ``df``.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from (false without an id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learnable(doc_id: Column) -> Column:
    """True for documents that a model may learn from; one without an id teaches nothing."""
    return doc_id.isNotNull() & ~held_out(doc_id)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

"""Yearly CSV export files, loaded into the fourteen typed core tables as they arrive.

The records of each batch are kept beside the store, by year.  The years that a batch touches are
rebuilt from all kept records, so neither the order of files nor their split into batches matters,
and a batch that is replayed after a stop takes its own earlier place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.functions import cleaning as fx
from taxroll.plans.core import dedup_core
from taxroll.plans.export_files import FILES, table_columns
from taxroll.session import run_dir, shared_dir
from taxroll.sources.csv_texts import parse_table, table_files
from taxroll.store import TableStore, run_concurrently
from taxroll.streaming.upserts import raw_stream

Y = specs.YEAR
RECORD_YEAR = "_year"


def table_spec(table: str, columns: list[str]) -> specs.TableSpec:
    return specs.CORE_TABLES.get(table) or specs.exemption_spec(table, columns)


def load_batch(store: TableStore, files: DataFrame, table: str, columns: list[str], batch: str) -> None:
    """Keeps the records of one table's new files and rebuilds the years that they touch."""
    records = parse_table(files.where(F.col("table_name") == table), columns).withColumn(RECORD_YEAR, fx.lenient_int(Y))
    kept = store.path(f"_records/{table}")
    records.write.mode("overwrite").partitionBy(RECORD_YEAR).parquet(f"{kept}/batch={batch}")
    reader = store.spark.read.schema(records.schema)
    years = [r[0] for r in reader.parquet(f"{kept}/batch={batch}").select(RECORD_YEAR).distinct().collect()]
    known = [y for y in years if y is not None]
    touched = F.col(RECORD_YEAR).isin(known) | (F.col(RECORD_YEAR).isNull() & F.lit(None in years))
    rows = dedup_core(reader.parquet(kept).where(touched).select(*columns), table_spec(table, columns))
    store.replace_years(table, rows.checkpoint(), known)


def load_counts(store: TableStore, tables: dict[str, list[str]]) -> DataFrame:
    """Records read, distinct keys kept and duplicates removed per table and year."""
    def counts(table: str, folder: str, year: str, kind: str) -> DataFrame:
        stored = store.read(folder, f"`{year}` int")
        return stored.groupBy(F.col(year).alias(Y)).count().select(
            F.lit(table).alias("table_name"), Y, F.lit(kind).alias("kind"), "count")

    parts = [part for t in tables for part in (counts(t, f"_records/{t}", RECORD_YEAR, "read"),
                                               counts(t, t, Y, "kept"))]
    read, kept = (F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0)) for kind in ("read", "kept"))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", Y)
            .agg(read.alias("rows_read"), kept.alias("rows_kept"), (read - kept).alias("duplicates_removed")))


def load_export_files(spark: SparkSession, root: str, store_root: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Loads the files that arrived since the last run with ``checkpoint``; returns the store's counts.

    A row belongs to the year in its own column, whatever its folder says.  Rows without a parent stay.
    """
    tables = table_columns(spark, root)
    store = TableStore(spark, store_root)
    shared_dir(spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        files = table_files(batch, list(tables))
        run_concurrently([lambda t=t, c=c: load_batch(store, files, t, c, f"{query}-{batch_id}")
                          for t, c in tables.items()])

    (raw_stream(spark, root, FILES, files_per_batch).writeStream.foreachBatch(each)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return load_counts(store, tables)


def stream_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Streams all export files into a new store and returns its counts."""
    base = run_dir(spark, "export_files_stream")
    return load_export_files(spark, root, f"{base}/store", f"{base}/checkpoint")

"""Incremental ingestion of yearly CSV export folders.

A file stream over the export root lists only new files (Spark's checkpoint
remembers every file already seen), so a run after no new export reads
nothing.  The records of each export folder are kept beside the store, by the
year that they name, which need not be the folder's.  A batch reads the folders of
its new files again and rebuilds exactly the table-years that their records name,
and those of child tables, whose parents may have changed.  Rows without a parent are set
aside with the rejects.  Only the file list and the years reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxroll import specs
from taxroll.functions import cleaning as fx
from taxroll.functions.columns import align_schema
from taxroll.plans.core import LOAD_LEVELS, dedup_core, write_loaded_years
from taxroll.sources.csv_exports import folder_year, scan_yearly_exports
from taxroll.store import TableStore, run_concurrently

log = logging.getLogger(__name__)
Y = specs.YEAR
RECORD_YEAR = "_year"
BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length bigint, "
                      "content binary")


def descendants(table: str) -> list[str]:
    out = []
    for child, parent in specs.RELATIONS:
        if parent == table:
            out += [child, *descendants(child)]
    return out


def keep_records(spark: SparkSession, export_root: str, store: TableStore, table: str, folder: int) -> set[int]:
    """Keeps the raw rows of a table's files in the folders of one year; returns the years they name."""
    raw = align_schema(scan_yearly_exports(spark, export_root, table, folder), specs.RAW_COLUMNS[table])
    path = f"{store.path(f'_records/{table}')}/folder={folder}"
    raw.withColumn(RECORD_YEAR, fx.lenient_int(Y)).write.mode("overwrite").partitionBy(RECORD_YEAR).parquet(path)
    years = spark.read.schema(f"{RECORD_YEAR} int").parquet(path).distinct().collect()
    return {r[0] for r in years if r[0] is not None}


def rebuild_years(spark: SparkSession, store: TableStore, table: str, years: set[int]) -> None:
    """Replaces ``years`` of a table, and its rejects without a year, from all kept records."""
    spec = specs.CORE_TABLES[table]
    schema = ", ".join(f"`{c}` string" for c in specs.RAW_COLUMNS[table]) + f", folder int, {RECORD_YEAR} int"
    records = store.read(f"_records/{table}", schema)
    rows = records.where(F.col(RECORD_YEAR).isin(years) | F.col(RECORD_YEAR).isNull()).select(*specs.RAW_COLUMNS[table])
    parent = store.read(spec.parent, _schema(spark, spec.parent)) if spec.parent else None
    write_loaded_years(store, spec, dedup_core(rows, spec), parent)


def _schema(spark: SparkSession, table: str):
    spec = specs.CORE_TABLES[table]
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in specs.RAW_COLUMNS[table]))
    return dedup_core(empty, spec).schema


def ingest_new_files(spark: SparkSession, export_root: str, store_root: str, checkpoint: str,
                     tables=specs.CORE_ORDER) -> StreamingQuery:
    """Process the export files that arrived since the last run; returns the finished query."""
    store = TableStore(spark, store_root)
    listing = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.[cC][sS][vV]").load(export_root)
               .select("path", "length"))

    def each(batch: DataFrame, batch_id: int) -> None:
        files = (batch.where(F.col("length") > 0)
                 .select(folder_year(F.col("path")).alias("year"),
                         F.lower(F.regexp_extract("path", r"/([^/]+)\.[cC][sS][vV]$", 1))
                         .alias("stem"))
                 .where(F.col("year").isNotNull() & F.col("stem").isin(*tables))
                 .distinct().collect())
        touched: dict[str, set[int]] = {}
        kept = run_concurrently([lambda r=r: (r.stem, keep_records(spark, export_root, store, r.stem, r.year))
                                 for r in files])
        for table, years in kept:
            for t in (table, *descendants(table)):
                touched.setdefault(t, set()).update(years)
        log.info("batch %s rebuilds %s", batch_id, touched)
        for level in LOAD_LEVELS:
            run_concurrently([lambda t=t: rebuild_years(spark, store, t, touched[t])
                              for t in level if t in touched and t in tables])

    q = (listing.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q

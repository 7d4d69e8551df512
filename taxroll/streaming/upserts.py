"""Incremental loads with Structured Streaming.

Raw export files are read as a file stream; each micro-batch is cleaned with
the same rules as the batch loads and merged into a year-partitioned Parquet
store inside ``foreachBatch``:

* only the year partitions a batch touches are read and rewritten (dynamic
  partition overwrite);
* the merge keeps, per key, the row the batch load would keep (priority, then
  the least raw text in file order), so the result does not depend on batch
  boundaries or arrival order;
* every batch's rows are kept beside the store, and the years it touches are
  rebuilt from all kept rows, never from the store itself: a stop while a year
  is being overwritten loses nothing, and a replayed batch (Spark's checkpoint
  guarantees it is replayed, never skipped) takes its own earlier place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxroll import specs
from taxroll.functions import cleaning as fx
from taxroll.operators.dedup import keep_first_per_key
from taxroll.plans import notices as nt
from taxroll.plans import protests as pr
from taxroll.plans import sqlparts as sq
from taxroll.plans.core import core_typed_column
from taxroll.session import run_dir, shared_dir
from taxroll.store import TableStore

RAW = "_raw"
PRIORITY = "_priority"


def raw_stream(spark: SparkSession, root: str, table: str,
               files_per_batch: int | None = None) -> DataFrame:
    """The raw files of ``table`` under ``root`` as a file stream, all new files in one batch
    unless ``files_per_batch`` limits them.

    ``{root}/{table}.parquet`` may be a single file or a folder of files.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def with_raw(batch: DataFrame, raw_columns: Sequence[str]) -> list[Column]:
    """The raw text of every column, kept beside the typed values to rank later rows."""
    return [F.col(c).alias(f"{RAW}_{c}") for c in raw_columns]


def merge_order(raw_columns: Sequence[str]) -> list[Column]:
    return [F.col(PRIORITY).desc(), *[F.col(f"{RAW}_{c}").asc_nulls_last() for c in raw_columns]]


def merge_into(store: TableStore, table: str, staged: DataFrame, keys: Sequence[str],
               raw_columns: Sequence[str], year_column: str, batch: str) -> None:
    """Upsert ``staged`` (typed columns, ``_priority`` and ``_raw``) into ``table`` by ``keys``.

    ``batch`` names the batch, the same when it is replayed.
    """
    spark = staged.sparkSession
    kept = store.path(f"_batches/{table}")
    (staged.write.mode("overwrite").partitionBy(year_column).parquet(f"{kept}/batch={batch}"))
    every = spark.read.schema(staged.schema).parquet(kept)
    years = [r[0] for r in every.where(F.col("batch") == batch).select(year_column).distinct().collect()]
    if not years:
        return
    combined = every.where(F.col(year_column).isin(years)).select(*staged.columns)
    shared_dir(spark)
    winners = keep_first_per_key(combined, list(keys), merge_order(raw_columns)).checkpoint(
        eager=True)
    store.replace_years(table, winners, years, year_column=year_column,
                        sort_by=("account_num",))


def run_upsert(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], store: TableStore,
               table: str, keys: Sequence[str], raw_columns: Sequence[str], year_column: str,
               checkpoint: str, rejects: Callable[[DataFrame, int], None] | None = None
               ) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        staged = prepare(batch)
        if rejects is not None:
            rejects(staged, batch_id)
        staged = staged.dropna(subset=list(keys))
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_into(store, table, staged, keys, raw_columns, year_column, f"{query}-{batch_id}")

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# --- account values -------------------------------------------------------------

VALUE_COLUMNS = ["account_num", "appraisal_yr", "tot_val", "land_val", "impr_val"]


def prepare_account_values(batch: DataFrame) -> DataFrame:
    spec = specs.ACCOUNT_APPRL_YEAR
    raw_cols = specs.RAW_COLUMNS["account_apprl_year"]
    return batch.select(*[core_typed_column(spec, c).alias(c) for c in raw_cols],
                        F.lit(0).alias(PRIORITY), *with_raw(batch, raw_cols))


def account_values_upsert(spark: SparkSession, root: str, store_root: str,
                          checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep a typed account-value store upserted by (account_num, appraisal_yr) from a stream."""
    store = TableStore(spark, store_root)
    q = run_upsert(raw_stream(spark, root, "account_apprl_year", files_per_batch),
                   prepare_account_values, store, "account_apprl_year",
                   ["account_num", "appraisal_yr"], specs.RAW_COLUMNS["account_apprl_year"],
                   "appraisal_yr", checkpoint)
    q.awaitTermination()
    return store.read("account_apprl_year").select(*VALUE_COLUMNS)


def stream_account_values_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the account-value export into an upserted typed table and return it."""
    base = run_dir(spark, "account_values_stream")
    return account_values_upsert(spark, root, f"{base}/store", f"{base}/checkpoint")


# --- protests -------------------------------------------------------------------

def prepare_protests(batch: DataFrame) -> DataFrame:
    raw_cols = specs.RAW_COLUMNS["appraisal_review_board"]
    typed = [pr.protest_typed_column(c).alias(c) for c in raw_cols if c != "source_file"]
    return batch.select(*typed, pr.is_current().alias("active"),
                        pr.is_current().cast("int").alias(PRIORITY), *with_raw(batch, raw_cols))


def protest_upsert(spark: SparkSession, root: str, store_root: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Keep the protest table upserted from a stream; current rows beat archived ones.

    Rows with a missing key part are rejected per batch into ``_rejects``.
    """
    store = TableStore(spark, store_root)

    def rejects(staged: DataFrame, batch_id: int) -> None:
        bad = staged.where(F.col("protest_yr").isNull() | F.col("account_num").isNull())
        record = F.to_json(F.struct(*[F.col(f"{RAW}_{c}").alias(c)
                                      for c in specs.RAW_COLUMNS[pr.TABLE]]))
        bad.select(F.lit(batch_id).alias("batch_id"), record.alias("record")) \
            .write.mode("overwrite").parquet(f"{store.root}/_rejects/batch_id={batch_id}")

    q = run_upsert(raw_stream(spark, root, pr.TABLE, files_per_batch), prepare_protests, store,
                   pr.TABLE, pr.KEY, specs.RAW_COLUMNS[pr.TABLE], "protest_yr", checkpoint,
                   rejects)
    q.awaitTermination()
    return store.read(pr.TABLE).select(*pr.LOADED_COLUMNS)


def stream_protest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the protest feed into an upserted protest table and return it."""
    base = run_dir(spark, "protest_stream")
    return protest_upsert(spark, root, f"{base}/store", f"{base}/checkpoint")


# --- notices --------------------------------------------------------------------

def notice_files(spark: SparkSession, root: str, store_root: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Ingest notice rows as they arrive, rebuilding only the (year, type) partitions touched.

    Each batch's raw rows land under ``_landing/batch_id=N`` (overwritten on a
    replay), partitioned by year and notice type; every touched (year, type)
    is then rebuilt from all rows landed so far and written with a dynamic
    partition overwrite.
    """
    store_root = store_root.rstrip("/")
    landing = f"{store_root}/_landing"
    table = f"{store_root}/{nt.TABLE}"

    def each(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("*", nt.notice_typed_column(specs.YEAR).alias("_year"),
                             nt.notice_type().alias("_type"))
        (keyed.write.mode("overwrite").partitionBy("_year", "_type")
         .parquet(f"{landing}/batch_id={batch_id}"))
        touched = [(r[0], r[1]) for r in keyed.select("_year", "_type").distinct().collect()]
        touched = [t for t in touched if t[0] is not None]
        if not touched:
            return
        seen = spark.read.parquet(landing)
        cond = None
        for y, t in touched:
            c = (F.col("_year") == y) & (F.col("_type") == t)
            cond = c if cond is None else cond | c
        raw = seen.where(cond).select(*specs.RAW_COLUMNS[nt.TABLE])
        rebuilt = nt.type_notices(nt.dedup_notices(raw))
        (rebuilt.repartition(specs.YEAR, "property_type", specs.ACCOUNT)
         .sortWithinPartitions(specs.ACCOUNT).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(specs.YEAR, "property_type").parquet(table))

    q = (raw_stream(spark, root, nt.TABLE, files_per_batch).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table).select(*nt.LOADED_COLUMNS)


def stream_notice_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the notice exports into the notice table, rebuilding touched partitions only."""
    base = run_dir(spark, "notice_stream")
    return notice_files(spark, root, f"{base}/store", f"{base}/checkpoint")


# --- weekly receipts ---------------------------------------------------------------

def weekly_receipts(spark: SparkSession, root: str, store_root: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Distinct protest keys received per week (Monday to Sunday), late rows included.

    No watermark: a row that arrives weeks late still updates its week.  The
    state holds one entry per (week, key) seen, and the complete result is
    rewritten to the store after every batch.
    """
    stream = raw_stream(spark, root, pr.TABLE, files_per_batch)
    received = fx.timestamp_micros("protest_rcvd_dt")
    keys = stream.select(F.to_date(F.date_trunc("week", received)).alias("week_start"),
                         *pr.raw_key_columns()).where(F.col("week_start").isNotNull())
    counts = (keys.dropDuplicates(["week_start", "protest_yr", specs.ACCOUNT])
              .groupBy("week_start").agg(F.count(F.lit(1)).alias("protests")))
    target = f"{store_root.rstrip('/')}/weekly_protest_receipts"

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.select("week_start", F.col("protests").cast("bigint")).write.mode("overwrite") \
            .parquet(target)

    q = (counts.writeStream.outputMode("complete").foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(target)


def weekly_protest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Protests received per week, counted from the protest feed read as a stream."""
    base = run_dir(spark, "weekly_receipts")
    return weekly_receipts(spark, root, f"{base}/store", f"{base}/checkpoint")


# Reference SQL (DuckDB) for the stream results: the batch loads' results.
STREAM_ACCOUNT_VALUES_UPSERT_SQL = f"""
SELECT account_num, appraisal_yr, tot_val, land_val, impr_val
FROM ({sq.core_dedup("account_apprl_year")})
WHERE account_num IS NOT NULL AND appraisal_yr IS NOT NULL
"""

STREAM_PROTEST_UPSERT_SQL = pr.LOAD_PROTESTS_SQL

STREAM_NOTICE_FILES_SQL = nt.LOAD_NOTICES_SQL

WEEKLY_PROTEST_RECEIPTS_SQL = f"""
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start,
       count(DISTINCT struct_pack(y := y, a := a)) AS protests
FROM (SELECT {sq.timestamp_micros('protest_rcvd_dt')} AS ts,
             {sq.lenient_int(sq.feed_null('protest_yr'))} AS y, {sq.feed_null('account_num')} AS a
      FROM appraisal_review_board)
WHERE ts IS NOT NULL GROUP BY 1
"""

"""Notice load and notice analyses.

Notices arrive as one export per year and notice type (``RES_COM`` for real
property, ``BPP`` for business personal property), named in ``source_file``.
The load types all 94 export columns in one projection and keeps one row per
``(appraisal_yr, account_num, property_type)``: the least raw row.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.functions import cleaning as fx
from taxroll.operators.dedup import keep_least_per_key
from taxroll.plans import sqlparts as sq
from taxroll.session import run_dir
from taxroll.sources.tables import read_raw
from taxroll.store import TableStore, run_concurrently, stored_table

log = logging.getLogger(__name__)

TABLE = "appraisal_notices"
SPEC = specs.APPRAISAL_NOTICES
KEY = [specs.YEAR, specs.ACCOUNT, "property_type"]
NOTICE_TYPE_PATTERN = r"(RES_COM|BPP)_[^/]*$"

LOADED_COLUMNS = ["appraisal_yr", "account_num", "property_type", "tot_val", "appraised_val",
                  "hearings_start_date", "protest_deadline_date", "homestead_ind",
                  "county_hs_amt", "city_hs_amt", "isd_disabled_amt"]


def notice_type(source_file: str | Column = "source_file") -> Column:
    """``RES_COM`` or ``BPP``: the prefix of the export's file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, NOTICE_TYPE_PATTERN, 1)


def notice_typed_column(c: str) -> Column:
    t = SPEC.type_of(c)
    if t == "int":
        return fx.lenient_int(fx.null_tokens(c, fx.FEED_NULL_TOKENS))
    if t == "money":
        return fx.feed_money(c)
    if t == "notice_date":
        return fx.notice_date(c)
    v = fx.null_tokens(c, fx.FEED_NULL_TOKENS)
    return fx.cut(v, SPEC.widths[c]) if c in SPEC.widths else v


def type_notices(raw: DataFrame) -> DataFrame:
    cols = [c for c in raw.columns if c != "source_file"]
    return raw.select(*[notice_typed_column(c).alias(c) for c in cols],
                      notice_type().alias("property_type"))


def raw_key_columns() -> list[Column]:
    return [notice_typed_column(specs.YEAR).alias(specs.YEAR),
            fx.null_tokens(specs.ACCOUNT, fx.FEED_NULL_TOKENS).alias(specs.ACCOUNT),
            notice_type().alias("property_type")]


def dedup_notices(raw: DataFrame) -> DataFrame:
    return keep_least_per_key(raw, raw_key_columns(), raw.columns)


def loaded_notices(spark: SparkSession, root: str) -> DataFrame:
    """The notice table as the load stores it: typed, one row per year, account and type.

    Read as it is where ``root`` is the folder of a load.
    """
    return stored_table(spark, root, TABLE, type_notices) or type_notices(dedup_notices(read_raw(spark, root, TABLE)))


def load_notices(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every notice export file on its own into a year-partitioned typed table.

    The raw rows are staged once, split by file.  Each file is then read and
    deduplicated in its own job; a failing file is logged and skipped without
    stopping the others.  What the good files keep is deduplicated together,
    since a key can occur in two files, and written by year.  Notices per year and
    type are logged.  Returns the stored rows' main columns.
    """
    raw = read_raw(spark, root, TABLE)
    work = run_dir(spark, "notice_files")
    raw.withColumn("_file", F.col("source_file")).write.partitionBy("_file").parquet(f"{work}/staged")
    staged = spark.read.schema(f"{raw._jdf.schema().toDDL()}, _file STRING").parquet(f"{work}/staged")

    def load(number: int, path: str) -> str | None:
        try:
            part = staged.where(F.col("_file") == path).drop("_file")
            dedup_notices(part).write.parquet(f"{work}/loaded/{number}")
            return f"{work}/loaded/{number}"
        except Exception as exc:  # one bad export must not stop the others
            log.warning("notice export %s skipped: %s", path, exc)

    files = sorted(r[0] for r in staged.select("_file").distinct().collect())
    loaded = run_concurrently([lambda n=n, path=path: load(n, path) for n, path in enumerate(files)])
    good = [path for path in loaded if path]
    kept = spark.read.schema(raw.schema).parquet(*good) if good else raw.limit(0)
    stamp = F.localtimestamp()
    table = (type_notices(dedup_notices(kept))
             .withColumn("created_at", stamp).withColumn("updated_at", stamp))
    store = TableStore(spark, store_root or run_dir(spark, "notices"))
    store.write(TABLE, table)
    stored = store.read(TABLE, table.schema)
    for r in stored.groupBy(specs.YEAR, "property_type").count().orderBy(specs.YEAR, "property_type").collect():
        log.info("notices %s %s: %s", r[0], r[1], r[2])
    return stored.select(*LOADED_COLUMNS)


def notice_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loaded notices per appraisal year and notice type."""
    return loaded_notices(spark, root).groupBy(specs.YEAR, "property_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("notices"))


def exemption_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per year: loaded notices and those carrying a county homestead or disabled amount."""
    return loaded_notices(spark, root).groupBy(specs.YEAR).agg(
        F.count(F.lit(1)).cast("bigint").alias("notices"),
        F.count("county_hs_amt").cast("bigint").alias("with_county_hs"),
        F.count("county_disabled_amt").cast("bigint").alias("with_county_disabled"))


def exemption_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Count and total per year, taxing entity and exemption type over the 80 amounts.

    One wide aggregation per year computes all 160 measures with map-side
    partial aggregation; the single row per year is then unpivoted.
    """
    notices = loaded_notices(spark, root)
    cols = list(specs.NOTICE_AMOUNTS)
    wide = notices.groupBy(specs.YEAR).agg(
        *[F.count(c).alias(f"n_{c}") for c in cols],
        *[F.sum(c).alias(f"s_{c}") for c in cols])
    stacked = wide.select(specs.YEAR, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("with_amount"),
                 F.col(f"s_{c}").cast("decimal(25,2)").alias("total_amount"))
        for c in cols])).alias("m"))
    column = F.col("m.column")
    return stacked.select(
        specs.YEAR,
        F.substring_index(column, "_", 1).alias("entity"),
        F.regexp_extract(column, r"^[^_]+_(.*)_amt$", 1).alias("exemption_type"),
        F.col("m.with_amount").cast("bigint").alias("with_amount"),
        F.col("m.total_amount").alias("total_amount"))


def property_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean noticed value per year and notice type."""
    return (loaded_notices(spark, root).groupBy(specs.YEAR, "property_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("notices"),
                 F.sum("tot_val").cast("decimal(25,2)").alias("total_value"),
                 F.avg("tot_val").cast("double").alias("mean_value")))


def notice_load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept (distinct keys) and removed as duplicates per year and type."""
    k = read_raw(spark, root, TABLE).select(*raw_key_columns())
    return (k.groupBy(specs.YEAR, "property_type")
            .agg(F.count(F.lit(1)).alias("rows_read"),
                 F.count_distinct(F.struct(specs.ACCOUNT)).alias("rows_kept"))
            .select(specs.YEAR, "property_type", F.col("rows_read").cast("bigint"),
                    F.col("rows_kept").cast("bigint"),
                    (F.col("rows_read") - F.col("rows_kept")).cast("bigint")
                    .alias("duplicates_removed")))


# Plain money text: optional minus, digits, optionally a point with one or two digits.
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the raw notice feed in one pass."""
    from taxroll.operators.profile import column_profile as profile
    value = F.col("value")
    return profile(read_raw(spark, root, TABLE), {
        "money_count": value.rlike(MONEY_TEXT),
        "date_count": fx.us_date(value).isNotNull(),
    })


# Reference SQL (DuckDB) for the notice queries.
LOADED_NOTICES = f"({sq.loaded_notices_body()})"

LOAD_NOTICES_SQL = f"SELECT {', '.join(LOADED_COLUMNS)} FROM {LOADED_NOTICES}"

NOTICE_RECORD_COUNTS_SQL = (f"SELECT appraisal_yr, property_type, count(*) AS notices "
                            f"FROM {LOADED_NOTICES} GROUP BY ALL")

EXEMPTION_AVAILABILITY_SQL = f"""
SELECT appraisal_yr, count(*) AS notices, count(county_hs_amt) AS with_county_hs,
       count(county_disabled_amt) AS with_county_disabled
FROM {LOADED_NOTICES} GROUP BY appraisal_yr
"""

EXEMPTION_BREAKDOWN_SQL = "\nUNION ALL\n".join(
    f"SELECT appraisal_yr, '{c.split('_', 1)[0]}' AS entity, "
    f"'{c.split('_', 1)[1][:-4]}' AS exemption_type, count({c}) AS with_amount, "
    f"sum({c}) AS total_amount FROM {LOADED_NOTICES} GROUP BY appraisal_yr"
    for c in specs.NOTICE_AMOUNTS)

PROPERTY_TYPE_SUMMARY_SQL = f"""
SELECT appraisal_yr, property_type, count(*) AS notices, sum(tot_val) AS total_value,
       avg(tot_val)::DOUBLE AS mean_value
FROM {LOADED_NOTICES} GROUP BY ALL
"""

NOTICE_LOAD_METRICS_SQL = f"""
SELECT y AS appraisal_yr, t AS property_type, count(*) AS rows_read,
       count(DISTINCT struct_pack(a := a)) AS rows_kept,
       count(*) - count(DISTINCT struct_pack(a := a)) AS duplicates_removed
FROM (SELECT {sq.lenient_int(sq.feed_null('appraisal_yr'))} AS y,
             {sq.feed_null('account_num')} AS a, {sq.notice_type_expr()} AS t
      FROM appraisal_notices)
GROUP BY ALL
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {sq.q(c)} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {sq.q(c)} = '') AS empty_count, "
    f"count(DISTINCT {sq.q(c)}) AS distinct_count, "
    f"count(*) FILTER (WHERE regexp_matches({sq.q(c)}, '{MONEY_TEXT}')) AS money_count, "
    f"count(*) FILTER (WHERE ({sq.us_date(sq.q(c))}) IS NOT NULL) AS date_count "
    f"FROM appraisal_notices"
    for c in specs.RAW_COLUMNS[TABLE])

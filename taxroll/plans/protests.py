"""Protest load and protest analyses.

The protest feed stacks two exports: the current file and the archive.  The
load types every column in one projection, checks key parts before anything is
written, and keeps one row per ``(protest_yr, account_num)``: a current row
beats an archived one, and within a feed the least raw row wins.  Analyses run
over that loaded table.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.functions import cleaning as fx
from taxroll.operators.dedup import keep_least_per_key, top_duplicate_keys
from taxroll.operators.quantiles import with_percentiles
from taxroll.plans import sqlparts as sq
from taxroll.sources.tables import read_raw
from taxroll.store import stored_table

log = logging.getLogger(__name__)

TABLE = "appraisal_review_board"
SPEC = specs.APPRAISAL_REVIEW_BOARD
KEY = ["protest_yr", specs.ACCOUNT]
CURRENT_SUFFIX = "_current.csv"

LOADED_COLUMNS = ["protest_yr", "account_num", "active", "protest_rcvd_dt", "resolved_dt",
                  "hearing_dt", "notified_val", "new_val", "panel_val", "auth_tax_rep_id",
                  "taxpayer_rep_id", "mail_name", "final_order_comment"]


class MissingProtestKey(Exception):
    pass


def is_current(source_file: str | Column = "source_file") -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return c.endswith(CURRENT_SUFFIX)


def protest_typed_column(c: str) -> Column:
    t = SPEC.type_of(c)
    if t == "int":
        return fx.lenient_int(fx.null_tokens(c, fx.FEED_NULL_TOKENS))
    if t == "ts":
        return fx.timestamp_micros(c)
    if t == "date":
        return fx.prefix_date(c)
    if t == "money":
        return fx.feed_money(c)
    v = fx.null_tokens(c, fx.FEED_NULL_TOKENS)
    return fx.cut(v, SPEC.widths[c]) if c in SPEC.widths else v


def raw_key_columns() -> list[Column]:
    """Key parts as the load reads them: year an integer, account exact (feed NULLs applied)."""
    return [protest_typed_column("protest_yr").alias("protest_yr"),
            fx.null_tokens(specs.ACCOUNT, fx.FEED_NULL_TOKENS).alias(specs.ACCOUNT)]


def type_protests(raw: DataFrame) -> DataFrame:
    """Every column typed by the protest rules, plus ``active`` for current-feed rows."""
    cols = [c for c in raw.columns if c != "source_file"]
    return raw.select(*[protest_typed_column(c).alias(c) for c in cols],
                      is_current().alias("active"))


def dedup_protests(raw: DataFrame) -> DataFrame:
    """One row per key: current beats archived, then the least raw row in file order."""
    keys = [protest_typed_column("protest_yr"), fx.null_tokens(specs.ACCOUNT,
                                                                fx.FEED_NULL_TOKENS)]
    return keep_least_per_key(raw, keys, raw.columns, priority=[is_current().desc()])


def loaded_protests(spark: SparkSession, root: str) -> DataFrame:
    """The protest table as the load stores it: typed, one row per key.

    Read as it is where ``root`` is the folder of a load.
    """
    return stored_table(spark, root, TABLE, type_protests) or type_protests(dedup_protests(read_raw(spark, root, TABLE)))


def null_key_counts(raw: DataFrame) -> DataFrame:
    """total_rows, null_protest_yr, null_account_num over raw rows, before deduplication."""
    k = raw.select(*raw_key_columns())
    return k.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                 F.count_if(F.col("protest_yr").isNull()).cast("bigint").alias("null_protest_yr"),
                 F.count_if(F.col(specs.ACCOUNT).isNull()).cast("bigint")
                 .alias("null_account_num"))


def null_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Protest rows whose key parts are missing, counted before deduplication."""
    return null_key_counts(read_raw(spark, root, TABLE))


def load_protests(spark: SparkSession, root: str, store_root: str | None = None,
                  now: str | None = None) -> DataFrame:
    """Merge both protest feeds into one typed table and write it.

    Stops with :class:`MissingProtestKey` before writing when any raw row has a
    missing key part.  Writes the table partitioned by protest year with
    ``created_at``/``updated_at`` set to the load time, and returns the stored
    rows' main columns.  Repeated keys are logged per year and feed.
    """
    from taxroll.session import run_dir
    from taxroll.store import TableStore

    raw = read_raw(spark, root, TABLE)
    check = null_key_counts(raw).first()
    if check.null_protest_yr or check.null_account_num:
        raise MissingProtestKey(f"{check.null_protest_yr} rows without protest_yr, "
                                f"{check.null_account_num} without account_num")
    for r in duplicate_protest_sources(spark, root).orderBy("protest_yr", "active").collect():
        log.info("protests %s, %s feed: %s rows with repeated keys", r.protest_yr,
                 "current" if r.active else "archived", r.duplicate_records)
    stamp = F.lit(now).cast("timestamp_ntz") if now else F.localtimestamp()
    table = (type_protests(dedup_protests(raw))
             .withColumn("created_at", stamp).withColumn("updated_at", stamp))
    store = TableStore(spark, store_root or run_dir(spark, "protests"))
    store.write(TABLE, table, year_column="protest_yr")
    return store.read(TABLE).select(*LOADED_COLUMNS)


def protest_keys(raw: DataFrame) -> DataFrame:
    return raw.select(*raw_key_columns(), is_current().alias("active"))


def duplicate_protest_sources(spark: SparkSession, root: str) -> DataFrame:
    """For keys occurring more than once across both feeds: their rows by year and feed.

    Rows are first counted per (key, feed) -- a map-side combine -- so the
    per-key total is a window over at most two rows per key.
    """
    per_feed = (protest_keys(read_raw(spark, root, TABLE)).dropna(subset=KEY)
                .groupBy(*KEY, "active").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy(*KEY))
    return (per_feed.withColumn("total", total).where(F.col("total") > 1)
            .groupBy("protest_yr", "active")
            .agg(F.sum("n").cast("bigint").alias("duplicate_records")))


def duplicates_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per protest year: keys repeating across the feeds and the rows they hold."""
    counts = (protest_keys(read_raw(spark, root, TABLE)).dropna(subset=KEY)
              .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    return counts.groupBy("protest_yr").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_duplicate_accounts"),
        F.sum("n").cast("bigint").alias("total_duplicate_records"))


def top_protest_duplicates(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most repeated protest keys across both raw feeds."""
    keys = protest_keys(read_raw(spark, root, TABLE)).select(*KEY)
    return top_duplicate_keys(keys, KEY, k).select(
        "protest_yr", specs.ACCOUNT, F.col("occurrences").cast("bigint"))


# Stored widths of protest text columns, to size them against the data.
PROTEST_STORED_WIDTHS = {"mail_name": 500, "mail_city": 500, "mail_state_cd": 20,
                         "mail_zipcode": 20, "cert_mail_num": 50, "auth_tax_rep_id": 50,
                         "final_order_comment": 500, "acct_type": 10, "name": 500}


def width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw protest values longer than their stored column widths, per column."""
    from taxroll.operators.profile import width_violations as wv
    return wv(read_raw(spark, root, TABLE), PROTEST_STORED_WIDTHS)


def protest_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loaded protests per feed after current rows override archived ones."""
    return loaded_protests(spark, root).groupBy("active").agg(
        F.count(F.lit(1)).cast("bigint").alias("protests"))


def completeness(spark: SparkSession, root: str) -> DataFrame:
    """Loaded protests beside how many have a year, an account and a notified value."""
    p = loaded_protests(spark, root)
    return p.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                  F.count("protest_yr").cast("bigint").alias("with_year"),
                  F.count(specs.ACCOUNT).cast("bigint").alias("with_account"),
                  F.count("notified_val").cast("bigint").alias("with_value"))


def year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Range and number of protest years in the loaded table."""
    p = loaded_protests(spark, root)
    return p.agg(F.min("protest_yr").cast("int").alias("min_year"),
                 F.max("protest_yr").cast("int").alias("max_year"),
                 F.count_distinct("protest_yr").cast("bigint").alias("unique_years"))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A repeatable preview: the ``n`` rows with the smallest (protest_yr, account_num)."""
    return (loaded_protests(spark, root).orderBy("protest_yr", specs.ACCOUNT).limit(n)
            .select("protest_yr", specs.ACCOUNT, "active", "notified_val", "panel_val"))


def protest_load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and removed as duplicates per feed and protest year."""
    raw = read_raw(spark, root, TABLE)
    feed = F.when(is_current(), "current").otherwise("archive")
    read = (raw.select(feed.alias("feed"), raw_key_columns()[0])
            .groupBy("feed", "protest_yr").agg(F.count(F.lit(1)).alias("rows_read")))
    kept = (loaded_protests(spark, root)
            .select(F.when(F.col("active"), "current").otherwise("archive").alias("feed"),
                    "protest_yr")
            .groupBy("feed", "protest_yr").agg(F.count(F.lit(1)).alias("rows_kept")))
    return (read.join(kept, ["feed", "protest_yr"], "left")
            .select("feed", "protest_yr", F.col("rows_read").cast("bigint"),
                    F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
                    (F.col("rows_read") - F.coalesce("rows_kept", F.lit(0))).cast("bigint")
                    .alias("duplicates_removed")))


def final_value() -> Column:
    """A protest's final value: the panel value, else the new value, else the notified value."""
    return F.coalesce("panel_val", "new_val", "notified_val")


def reduction() -> Column:
    """Notified value minus the final value; NULL when the notified value is NULL."""
    return F.col("notified_val") - final_value()


def protest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per protest year: share of protests with a reduction, total and mean reduction."""
    p = loaded_protests(spark, root).withColumn("reduction", reduction())
    return (p.groupBy("protest_yr")
            .agg(F.count(F.lit(1)).alias("protests"),
                 F.count_if(F.col("reduction") > 0).alias("reduced"),
                 F.sum("reduction").alias("total_reduction"),
                 F.avg("reduction").alias("mean_reduction"))
            .select("protest_yr", F.col("protests").cast("bigint"),
                    F.col("reduced").cast("bigint"),
                    (F.col("reduced") / F.col("protests")).cast("double").alias("share_reduced"),
                    F.col("total_reduction").cast("decimal(25,2)"),
                    F.col("mean_reduction").cast("double")))


def representative_performance(spark: SparkSession, root: str) -> DataFrame:
    """Protest outcomes per tax representative and year, dense-ranked by reduction won."""
    p = (loaded_protests(spark, root).where(F.col("auth_tax_rep_id").isNotNull())
         .withColumn("reduction", reduction()))
    agg = (p.groupBy("protest_yr", "auth_tax_rep_id")
           .agg(F.count(F.lit(1)).alias("protests"),
                F.count_if(F.col("reduction") > 0).alias("reduced"),
                F.coalesce(F.sum("reduction"), F.lit(0)).cast("decimal(25,2)")
                .alias("total_reduction")))
    rank = F.dense_rank().over(Window.partitionBy("protest_yr")
                               .orderBy(F.col("total_reduction").desc()))
    return agg.select("protest_yr", "auth_tax_rep_id", F.col("protests").cast("bigint"),
                      F.col("reduced").cast("bigint"),
                      (F.col("reduced") / F.col("protests")).cast("double")
                      .alias("share_reduced"),
                      "total_reduction", rank.cast("int").alias("rank_in_year"))


def protest_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Per protest year: median and 90th-percentile days to hearing and to resolution."""
    p = loaded_protests(spark, root)
    rcvd = F.to_date("protest_rcvd_dt")
    d = p.select("protest_yr", "resolved_dt",
                 F.datediff("hearing_dt", rcvd).alias("hearing_days"),
                 F.datediff(F.to_date("resolved_dt"), rcvd).alias("resolve_days"))
    agg = d.groupBy("protest_yr").agg(
        F.count_if(F.col("resolved_dt").isNull()).cast("bigint").alias("open_protests"))
    agg = with_percentiles(agg, d, ["protest_yr"], "hearing_days", [0.5, 0.9],
                           ["median_hearing_days", "p90_hearing_days"])
    agg = with_percentiles(agg, d, ["protest_yr"], "resolve_days", [0.5, 0.9],
                           ["median_resolve_days", "p90_resolve_days"])
    return agg.select("protest_yr", "median_hearing_days", "p90_hearing_days",
                      "median_resolve_days", "p90_resolve_days", "open_protests")


def protest_panel_workload(spark: SparkSession, root: str) -> DataFrame:
    """Hearings per day and review panel, with how many had an agent."""
    p = loaded_protests(spark, root).where(F.col("hearing_dt").isNotNull())
    panel = F.trim("arb_panel")
    return (p.select("hearing_dt", F.when(panel != "", panel).alias("arb_panel"),
                     "auth_tax_rep_id")
            .groupBy("hearing_dt", "arb_panel")
            .agg(F.count(F.lit(1)).cast("bigint").alias("hearings"),
                 F.count("auth_tax_rep_id").cast("bigint").alias("with_agent")))


def agent_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per year: the busiest representative (ties to the smallest id) and its share.

    Rows are counted per (year, agent) first, so the hot agent that files a
    large share of protests is a single pre-aggregated row per map task.
    """
    p = loaded_protests(spark, root)
    per_agent = (p.groupBy("protest_yr", "auth_tax_rep_id").agg(F.count(F.lit(1)).alias("n")))
    per_year = per_agent.groupBy("protest_yr").agg(
        F.sum("n").alias("protests"),
        F.sum(F.when(F.col("auth_tax_rep_id").isNotNull(), F.col("n"))).alias("agent_protests"))
    best = (per_agent.where(F.col("auth_tax_rep_id").isNotNull())
            .withColumn("_r", F.row_number().over(
                Window.partitionBy("protest_yr").orderBy(F.col("n").desc(),
                                                         F.col("auth_tax_rep_id").asc())))
            .where("_r = 1").select("protest_yr", F.col("auth_tax_rep_id").alias("top_agent"),
                                    F.col("n").alias("top_agent_protests")))
    return (per_year.join(best, "protest_yr", "left")
            .select("protest_yr", F.col("protests").cast("bigint"),
                    F.coalesce("agent_protests", F.lit(0)).cast("bigint").alias("agent_protests"),
                    "top_agent",
                    F.coalesce("top_agent_protests", F.lit(0)).cast("bigint")
                    .alias("top_agent_protests"),
                    (F.coalesce("top_agent_protests", F.lit(0)) / F.col("protests"))
                    .cast("double").alias("top_agent_share")))


# Reference SQL (DuckDB) for the protest queries.
LOADED_PROTESTS = f"({sq.loaded_protests_body()})"
_RAW_KEYS = (f"(SELECT {sq.lenient_int(sq.feed_null('protest_yr'))} AS protest_yr, "
             f"{sq.feed_null('account_num')} AS account_num, "
             f"ends_with(source_file, '_current.csv') AS active FROM appraisal_review_board)")

LOAD_PROTESTS_SQL = f"SELECT {', '.join(LOADED_COLUMNS)} FROM {LOADED_PROTESTS}"

NULL_KEY_CHECK_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE protest_yr IS NULL) AS null_protest_yr,
       count(*) FILTER (WHERE account_num IS NULL) AS null_account_num
FROM {_RAW_KEYS}
"""

DUPLICATE_PROTEST_SOURCES_SQL = f"""
WITH k AS (SELECT * FROM {_RAW_KEYS} WHERE protest_yr IS NOT NULL AND account_num IS NOT NULL),
d AS (SELECT protest_yr, account_num FROM k GROUP BY ALL HAVING count(*) > 1)
SELECT k.protest_yr, k.active, count(*) AS duplicate_records
FROM k JOIN d USING (protest_yr, account_num) GROUP BY ALL
"""

DUPLICATES_BY_YEAR_SQL = f"""
SELECT protest_yr, count(*) AS num_duplicate_accounts, sum(n) AS total_duplicate_records
FROM (SELECT protest_yr, account_num, count(*) AS n FROM {_RAW_KEYS}
      WHERE protest_yr IS NOT NULL AND account_num IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1)
GROUP BY protest_yr
"""

TOP_DUPLICATE_KEYS_SQL = f"""
SELECT protest_yr, account_num, count(*) AS occurrences FROM {_RAW_KEYS}
WHERE protest_yr IS NOT NULL AND account_num IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
ORDER BY occurrences DESC, protest_yr, account_num LIMIT 20
"""

WIDTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {w} AS width, count(*) FILTER (WHERE length({c}) > {w}) "
    f"AS rows_over, max(length({c})) AS max_length FROM appraisal_review_board"
    for c, w in PROTEST_STORED_WIDTHS.items())

PROTEST_RECORD_COUNTS_SQL = f"SELECT active, count(*) AS protests FROM {LOADED_PROTESTS} GROUP BY 1"

COMPLETENESS_SQL = f"""
SELECT count(*) AS total_rows, count(protest_yr) AS with_year, count(account_num) AS with_account,
       count(notified_val) AS with_value FROM {LOADED_PROTESTS}
"""

YEAR_COVERAGE_SQL = f"""
SELECT min(protest_yr) AS min_year, max(protest_yr) AS max_year,
       count(DISTINCT protest_yr) AS unique_years FROM {LOADED_PROTESTS}
"""

PREVIEW_ROWS_SQL = f"""
SELECT protest_yr, account_num, active, notified_val, panel_val FROM {LOADED_PROTESTS}
ORDER BY protest_yr, account_num LIMIT 5
"""

PROTEST_LOAD_METRICS_SQL = f"""
WITH r AS (SELECT CASE WHEN ends_with(source_file, '_current.csv') THEN 'current'
                       ELSE 'archive' END AS feed,
                  {sq.lenient_int(sq.feed_null('protest_yr'))} AS protest_yr, count(*) AS rows_read
           FROM appraisal_review_board GROUP BY ALL),
k AS (SELECT CASE WHEN active THEN 'current' ELSE 'archive' END AS feed, protest_yr,
             count(*) AS rows_kept FROM {LOADED_PROTESTS} GROUP BY ALL)
SELECT r.feed, r.protest_yr, rows_read, coalesce(rows_kept, 0) AS rows_kept,
       rows_read - coalesce(rows_kept, 0) AS duplicates_removed
FROM r LEFT JOIN k ON r.feed = k.feed AND r.protest_yr IS NOT DISTINCT FROM k.protest_yr
"""

_WITH_REDUCTION = (f"(SELECT *, notified_val - coalesce(panel_val, new_val, notified_val) "
                   f"AS reduction FROM {LOADED_PROTESTS})")

PROTEST_OUTCOMES_SQL = f"""
SELECT protest_yr, count(*) AS protests, count(*) FILTER (WHERE reduction > 0) AS reduced,
       count(*) FILTER (WHERE reduction > 0) / count(*) AS share_reduced,
       sum(reduction) AS total_reduction, avg(reduction)::DOUBLE AS mean_reduction
FROM {_WITH_REDUCTION} GROUP BY protest_yr
"""

REPRESENTATIVE_PERFORMANCE_SQL = f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY protest_yr ORDER BY total_reduction DESC) AS INT)
       AS rank_in_year
FROM (SELECT protest_yr, auth_tax_rep_id, count(*) AS protests,
             count(*) FILTER (WHERE reduction > 0) AS reduced,
             count(*) FILTER (WHERE reduction > 0) / count(*) AS share_reduced,
             coalesce(sum(reduction), 0) AS total_reduction
      FROM {_WITH_REDUCTION} WHERE auth_tax_rep_id IS NOT NULL GROUP BY ALL)
"""

PROTEST_TIMELINES_SQL = f"""
SELECT protest_yr,
       quantile_cont(hd, 0.5) AS median_hearing_days, quantile_cont(hd, 0.9) AS p90_hearing_days,
       quantile_cont(rd, 0.5) AS median_resolve_days, quantile_cont(rd, 0.9) AS p90_resolve_days,
       count(*) FILTER (WHERE resolved_dt IS NULL) AS open_protests
FROM (SELECT protest_yr, resolved_dt,
             hearing_dt - CAST(protest_rcvd_dt AS DATE) AS hd,
             CAST(resolved_dt AS DATE) - CAST(protest_rcvd_dt AS DATE) AS rd
      FROM {LOADED_PROTESTS})
GROUP BY protest_yr
"""

PROTEST_PANEL_WORKLOAD_SQL = f"""
SELECT hearing_dt, CASE WHEN trim(arb_panel) <> '' THEN trim(arb_panel) END AS arb_panel,
       count(*) AS hearings, count(auth_tax_rep_id) AS with_agent
FROM {LOADED_PROTESTS} WHERE hearing_dt IS NOT NULL GROUP BY ALL
"""

AGENT_CONCENTRATION_SQL = f"""
WITH a AS (SELECT protest_yr, auth_tax_rep_id, count(*) AS n FROM {LOADED_PROTESTS} GROUP BY ALL),
y AS (SELECT protest_yr, sum(n) AS protests,
             coalesce(sum(n) FILTER (WHERE auth_tax_rep_id IS NOT NULL), 0) AS agent_protests
      FROM a GROUP BY 1),
t AS (SELECT protest_yr, auth_tax_rep_id AS top_agent, n AS top_agent_protests FROM a
      WHERE auth_tax_rep_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY protest_yr ORDER BY n DESC, auth_tax_rep_id) = 1)
SELECT y.protest_yr, protests, agent_protests, top_agent,
       coalesce(top_agent_protests, 0) AS top_agent_protests,
       coalesce(top_agent_protests, 0) / protests AS top_agent_share
FROM y LEFT JOIN t USING (protest_yr)
"""

"""Integrity jobs over the raw core exports: audit, repair, gate, cascade, purge, reload.

All of them work on raw rows (repeated rows count each time) with the year read
as an integer, and write their results to a year-partitioned store under the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.operators import integrity as ig
from taxroll.operators.joins import growing
from taxroll.plans import sqlparts as sq
from taxroll.session import run_dir, shared_dir
from taxroll.sources.tables import read_raw
from taxroll.store import TableStore, run_concurrently

A, Y = specs.ACCOUNT, specs.YEAR


def raw_core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine raw core tables with the year read as an integer."""
    return {t: ig.with_int_year(read_raw(spark, root, t)) for t in specs.CORE_ORDER}


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Child rows lacking their direct parent, per relation (all eight, zeros included)."""
    return ig.orphan_counts(raw_core(spark, root))


def _as_records(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(Y).alias("appraisal_yr"),
                     F.to_json(F.struct(*df.columns),
                               {"ignoreNullFields": "false"}).alias("record"))


def _write_split(store: TableStore, kept: dict[str, DataFrame],
                 rejected: dict[str, DataFrame]) -> DataFrame:
    """Write kept rows per table and one quarantine table; return kept and rejected counts."""
    quarantine = ig._union([_as_records(rejected[t], t) for t in specs.CORE_ORDER])
    run_concurrently(
        [lambda t=t: store.write(t, kept[t]) for t in specs.CORE_ORDER]
        + [lambda: quarantine.write.mode("overwrite").partitionBy("table_name")
           .parquet(store.path("_quarantine"))])
    rows = ig._union(
        [store.read(t, kept[t].schema).select(F.lit(t).alias("table_name"), F.lit(1).alias("k"),
                                              F.lit(0).alias("r")) for t in specs.CORE_ORDER]
        + [store.read("_quarantine", quarantine.schema).select("table_name", F.lit(0).alias("k"),
                                            F.lit(1).alias("r"))])
    names = store.spark.createDataFrame([(t,) for t in specs.CORE_ORDER], "table_name string")
    counts = rows.groupBy("table_name").agg(F.sum("k").alias("rows_kept"),
                                            F.sum("r").alias("rows_rejected"))
    return (names.join(counts, "table_name", "left")
            .select("table_name",
                    F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")))


def remove_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Delete parentless rows in one pass, parents first; rejects go to a quarantine table.

    Writes the kept rows per table and a quarantine table of rejected rows
    (table name and the row as JSON), then reports kept and rejected counts.
    """
    store = TableStore(spark, run_dir(spark, "remove_orphans"))
    kept, rejected = ig.remove_orphans(raw_core(spark, root))
    return _write_split(store, kept, rejected)


def remove_orphans_to_fixpoint(spark: SparkSession, root: str) -> DataFrame:
    """Repeat one-level orphan deletion against the surviving parents until nothing changes.

    A round looks at the tables whose parents lost rows in the round before, since only their rows
    can have become orphans; the first round looks at all.  It stores the rows that survive, so each
    plan stays one join long and every row is computed once.
    """
    work = run_dir(spark, "surviving_rows")
    raw = raw_core(spark, root)
    current = dict(raw)
    rows = {t: df.count() for t, df in raw.items()}
    shrunk, number = set(specs.CORE_ORDER), 0
    while shrunk:
        found = {}
        for table in (t for t in specs.CORE_ORDER if specs.CORE_TABLES[t].parent in shrunk):
            left = ig.with_parent(current[table], current[specs.CORE_TABLES[table].parent], table)
            left.write.parquet(f"{work}/{number}/{table}")
            found[table] = spark.read.schema(left.schema).parquet(f"{work}/{number}/{table}")
        counts = {t: df.count() for t, df in found.items()}
        shrunk = {t for t, n in counts.items() if n < rows[t]}
        current |= found
        rows |= counts
        number += 1
    names = spark.createDataFrame([(t,) for t in specs.CORE_ORDER], "table_name string")
    parts = [current[t].agg(F.count(F.lit(1)).alias("rows_kept"))
             .select(F.lit(t).alias("table_name"), "rows_kept") for t in specs.CORE_ORDER]
    read = [raw[t].agg(F.count(F.lit(1)).alias("rows_read"))
            .select(F.lit(t).alias("table_name"), "rows_read") for t in specs.CORE_ORDER]
    kept = ig._union(parts)
    total = ig._union(read)
    return (names.join(kept, "table_name").join(total, "table_name")
            .select("table_name", F.col("rows_kept").cast("bigint"),
                    (F.col("rows_read") - F.col("rows_kept")).cast("bigint")
                    .alias("rows_rejected")))


def check_foreign_keys_new_rows(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Gate a new year's batch: violations per relation, checking the batch's rows only.

    The batch is the raw child rows of ``year``; parents are all raw
    ``account_info`` and ``taxable_object`` rows.  A batch is written with
    :func:`append_batch`, which refuses it when any count is above zero.
    """
    raw = raw_core(spark, root)
    batch = {t: raw[t].where(F.col(Y) == year)
             for t in (*specs.ACCOUNT_LEVEL_CHILDREN, *specs.DETAIL_CHILDREN)}
    # Parents are all their raw rows, so the batch's own bridge rows are among them.
    parents = {"account_info": raw["account_info"], "taxable_object": raw["taxable_object"]}
    return ig.check_foreign_keys(batch, parents, mode="new_rows")


def append_batch(store: TableStore, batch: dict[str, DataFrame], current: dict[str, DataFrame],
                 check: bool = True) -> None:
    """Add a batch of new rows (by table) to the store, parents first.

    ``current`` has the present rows of all core tables.  While checking, the batch is refused
    as a whole, before anything is written, when one of its rows has no parent there or in the
    batch itself.
    """
    if check:
        rows = {t: batch.get(t, current[t].limit(0)) for t in specs.CORE_ORDER}
        ig.gate(ig.check_foreign_keys(rows, current))
    for table in specs.CORE_ORDER:
        if table in batch:
            store.append(table, batch[table])


# The account-years deleted by the cascade example: the manufactured-home
# community account in its first three years.
CASCADE_ACCOUNT_YEARS = (("99000000000000100", 2019), ("99000000000000100", 2020),
                         ("99000000000000100", 2021))


def cascade_delete_accounts(spark: SparkSession, root: str,
                            account_years=CASCADE_ACCOUNT_YEARS) -> DataFrame:
    """Delete account-years with all their children and grandchildren; rows removed per table.

    The remaining rows of each table are written back to the store.
    """
    raw = raw_core(spark, root)
    doomed = spark.createDataFrame(list(account_years), f"{A} string, {Y} int")
    remaining = ig.cascade_delete(raw, doomed)
    store = TableStore(spark, run_dir(spark, "cascade_delete"))
    run_concurrently([lambda t=t: store.write(t, remaining[t]) for t in specs.CORE_ORDER])
    before = ig._union([raw[t].select(F.lit(t).alias("table_name"), F.lit(1).alias("d"))
                        for t in specs.CORE_ORDER])
    after = ig._union([store.read(t, raw[t].schema)
                       .select(F.lit(t).alias("table_name"), F.lit(-1).alias("d"))
                       for t in specs.CORE_ORDER])
    return (before.unionByName(after).groupBy("table_name")
            .agg(F.sum("d").cast("bigint").alias("rows_removed")))


def purge_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Delete one appraisal year from every core table, children first; rows removed per table.

    The raw rows are stored partitioned by year, then the year is removed from
    each stored table (children before parents) and the counts are taken from
    the store before and after.
    """
    store = TableStore(spark, run_dir(spark, "purge_year"))
    raw = raw_core(spark, root)
    run_concurrently([lambda t=t: store.write(t, raw[t]) for t in specs.CORE_ORDER])

    def rows() -> DataFrame:
        return ig._union([store.read(t, raw[t].schema).agg(F.count("*").alias("n"))
                          .select(F.lit(t).alias("table_name"), "n") for t in specs.CORE_ORDER])

    before = rows().checkpoint()
    for t in reversed(specs.CORE_ORDER):
        store.empty_year(t, raw[t].drop(Y).schema, year)
    return (before.join(rows().withColumnRenamed("n", "after"), "table_name")
            .select("table_name", (F.col("n") - F.col("after")).alias("rows_removed")))


def purge_store(spark: SparkSession, store_root: str, year: int | None = None,
                tables=specs.CORE_ORDER) -> DataFrame:
    """Remove one year (or every row) from stored core tables, children first.

    Rows removed per table are counted before anything is removed.  Notices
    and protests live elsewhere and stay.
    """
    store = TableStore(spark, store_root)
    before = ig._union([
        store.read(t).where(F.col(Y) == year if year is not None else F.lit(True))
        .select(F.lit(t).alias("table_name")) for t in tables]).groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_removed")).collect()
    for t in reversed(list(tables)):
        if year is None:
            schema = store.read(t).schema
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(store.path(t))
        else:
            store.purge_year(t, year)
    return spark.createDataFrame([(r.table_name, r.rows_removed) for r in before],
                                 "table_name string, rows_removed bigint")


def property_details(spark: SparkSession, root: str) -> DataFrame:
    """Raw residential detail rows whose bridge key exists, as the dossier shows them.

    A semi join: a detail row appears once however often its bridge row
    repeats, and repeated detail rows stay repeated.
    """
    detail = read_raw(spark, root, "res_detail")
    bridge = read_raw(spark, root, "taxable_object")
    return (detail.join(growing(bridge.select(A, Y, "tax_obj_id")), [A, Y, "tax_obj_id"], "left_semi")
            .select(A, Y, "tax_obj_id", "bldg_class_desc", "yr_built", "tot_living_area_sf",
                    "num_bedrooms"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary keys of additional improvements occurring more than once in the raw export."""
    from taxroll.operators.dedup import duplicate_keys as dups
    return dups(read_raw(spark, root, "res_addl"), [A, Y, "tax_obj_id", "seq_num"])


# Columns whose text length and variety size the owner and legal columns.
PROFILED_TEXT_COLUMNS = ("owner_name1", "owner_name2", "owner_city", "full_street_name",
                         "legal1", "legal2", "legal3", "legal4", "legal5")


def string_length_profile(spark: SparkSession, root: str,
                          columns=PROFILED_TEXT_COLUMNS) -> DataFrame:
    """Per column: longest value in characters, exact distinct values and non-NULL rows."""
    from taxroll.operators.profile import string_length_profile as profile
    return profile(read_raw(spark, root, "account_info"), list(columns))


# Reference SQL (DuckDB) for the integrity reports.
def _rel_exists(child: str, parent: str, alias: str = "c") -> str:
    cond = " AND ".join(
        f"{sq.lenient_int('p.appraisal_yr')} = {sq.lenient_int(alias + '.appraisal_yr')}"
        if k == Y else f"p.{k} = {alias}.{k}" for k in specs.CORE_TABLES[child].parent_key)
    return f"EXISTS (SELECT 1 FROM {parent} p WHERE {cond})"


ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}->{p}' AS relation, count(*) AS orphan_rows FROM {c} c "
    f"WHERE NOT {_rel_exists(c, p)}" for c, p in specs.RELATIONS)

CHECK_FOREIGN_KEYS_NEW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}->{p}' AS relation, count(*) AS violations FROM {c} c "
    f"WHERE {sq.lenient_int('c.appraisal_yr')} = 2025 AND NOT {_rel_exists(c, p)}"
    for c, p in specs.RELATIONS)

_KEPT_BRIDGE = (f"(SELECT * FROM taxable_object b WHERE "
                f"{_rel_exists('taxable_object', 'account_info', 'b')})")

REMOVE_ORPHANS_SQL = "\nUNION ALL\n".join(
    ["SELECT 'account_info' AS table_name, count(*) AS rows_kept, 0 AS rows_rejected "
     "FROM account_info"]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {_rel_exists(c, 'account_info')}), "
       f"count(*) FILTER (WHERE NOT {_rel_exists(c, 'account_info')}) FROM {c} c"
       for c in specs.ACCOUNT_LEVEL_CHILDREN]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {_rel_exists(c, _KEPT_BRIDGE)}), "
       f"count(*) FILTER (WHERE NOT {_rel_exists(c, _KEPT_BRIDGE)}) FROM {c} c"
       for c in specs.DETAIL_CHILDREN])

REMOVE_ORPHANS_TO_FIXPOINT_SQL = REMOVE_ORPHANS_SQL

_DOOMED = ("(account_num = '99000000000000100' AND "
           f"{sq.lenient_int('appraisal_yr')} IN (2019, 2020, 2021))")
_DOOMED_BRIDGE = f"(SELECT * FROM taxable_object WHERE {_DOOMED})"

CASCADE_DELETE_ACCOUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) AS rows_removed FROM {t} WHERE {_DOOMED}"
     for t in ("account_info", *specs.ACCOUNT_LEVEL_CHILDREN)]
    + [f"SELECT '{t}', count(*) FROM {t} c WHERE EXISTS (SELECT 1 FROM {_DOOMED_BRIDGE} b "
       f"WHERE b.account_num = c.account_num AND b.tax_obj_id = c.tax_obj_id AND "
       f"{sq.lenient_int('b.appraisal_yr')} = {sq.lenient_int('c.appraisal_yr')})"
       for t in specs.DETAIL_CHILDREN])

PURGE_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE {sq.lenient_int('appraisal_yr')} = 2019)"
    f" AS rows_removed FROM {t}" for t in specs.CORE_ORDER)

PROPERTY_DETAILS_SQL = """
SELECT account_num, appraisal_yr, tax_obj_id, bldg_class_desc, yr_built, tot_living_area_sf,
       num_bedrooms
FROM res_detail d
WHERE EXISTS (SELECT 1 FROM taxable_object b WHERE b.account_num = d.account_num
              AND b.appraisal_yr = d.appraisal_yr AND b.tax_obj_id = d.tax_obj_id)
"""

DUPLICATE_KEYS_SQL = """
SELECT account_num, appraisal_yr, tax_obj_id, seq_num, count(*) AS occurrences
FROM res_addl GROUP BY ALL HAVING count(*) > 1
"""

STRING_LENGTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, max(length({c})) AS max_length, "
    f"count(DISTINCT {c}) AS distinct_values, count({c}) AS total_rows FROM account_info"
    for c in PROFILED_TEXT_COLUMNS)


def replace_year(spark: SparkSession, root: str, year: int = 2023,
                 emptied: tuple[str, ...] = ("land",)) -> DataFrame:
    """Reload one year of the core store from new exports; other years stay.

    The store is first built by the core load from all raw rows.  The new
    exports of ``year`` are the raw rows of that year, except for the tables in
    ``emptied``, whose new export is empty.  The new batch is cleaned and
    checked (keys and parents) before anything is written; then every table's
    ``year`` partition is replaced, including tables whose new year is empty.
    The reload runs twice to show that a rerun gives the same store.
    """
    from taxroll.plans.core import CoreTables, write_core_store

    store = TableStore(spark, run_dir(spark, "replace_year"))
    write_core_store(CoreTables(spark, root), store)
    raw = {t: read_raw(spark, root, t) for t in specs.CORE_ORDER}
    for _ in range(2):
        new = {t: (df.limit(0) if t in emptied else
                   df.where(sq_year_is(year))) for t, df in raw.items()}
        reload_year(spark, store, new, year)
    parts = [store.read(t).groupBy(Y).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(t).alias("table_name"), F.col(Y).cast("int").alias(Y), "rows")
             for t in specs.CORE_ORDER]
    return ig._union(parts)


def sq_year_is(year: int):
    from taxroll.functions.cleaning import lenient_int
    return lenient_int(Y) == year


class BatchRejected(Exception):
    pass


def reload_year(spark: SparkSession, store: TableStore, new_raw: dict[str, DataFrame],
                year: int) -> None:
    """Clean a year's new raw exports, validate them, then replace that year in the store.

    Validation happens before any write: every kept row's year must be
    ``year`` and its parent must be among the new batch's kept parents.
    """
    from taxroll.plans.core import dedup_core

    from taxroll.plans.core import LOAD_LEVELS

    shared_dir(spark)
    kept: dict[str, DataFrame] = {}

    def clean(t: str) -> DataFrame:
        spec = specs.CORE_TABLES[t]
        df = dedup_core(new_raw[t], spec).dropna(subset=list(spec.key))
        if spec.parent:
            df = df.join(growing(kept[spec.parent].select(*spec.parent_key)), list(spec.parent_key),
                         "left_semi")
        return df.checkpoint(eager=True)

    for level in LOAD_LEVELS:
        kept.update(zip(level, run_concurrently([lambda t=t: clean(t) for t in level])))
    wrong = sum(run_concurrently([lambda t=t: kept[t].where(F.col(Y) != year).count()
                                  for t in specs.CORE_ORDER]))
    if wrong:
        raise BatchRejected(f"{wrong} rows of the batch are not of year {year}")
    for level in LOAD_LEVELS:
        run_concurrently([lambda t=t: store.replace_years(t, kept[t], [year]) for t in level])


REPLACE_YEAR_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, appraisal_yr, count(*) AS rows
FROM (WITH {sq.core_loaded_ctes((t,))} SELECT * FROM {t}_kept)
WHERE appraisal_yr IS NOT NULL {"AND appraisal_yr <> 2023" if t == "land" else ""}
GROUP BY ALL""" for t in specs.CORE_ORDER)

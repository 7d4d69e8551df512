"""Core roll load: nine raw exports to typed, deduplicated, referentially clean tables.

Plan per table: one ``select`` types every column (derived from its
``TableSpec``), one window keeps the least raw row per key, and joins keep
rows whose parent survived, parents first.  Keys are
``(account_num, appraisal_yr, ...)`` everywhere, so the joins shuffle on the
same columns and Spark reuses the partitioning between stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxroll import specs
from taxroll.functions import cleaning as fx
from taxroll.operators.dedup import keep_least_per_key
from taxroll.operators.joins import growing, with_parents
from taxroll.plans import sqlparts as sq
from taxroll.session import run_dir, shared_dir
from taxroll.sources.tables import read_raw
from taxroll.store import TableStore, run_concurrently, stored_table

A, Y = specs.ACCOUNT, specs.YEAR


def core_typed_column(spec: specs.TableSpec, c: str) -> Column:
    """The typed value of raw column ``c`` under the core rules."""
    t = spec.type_of(c)
    if t == "int":
        return fx.lenient_int(c)
    if t.startswith("dec:"):
        return fx.exact_decimal(c, int(t[4:]))
    if t == "date":
        return fx.us_date(c)
    if c in spec.widths:
        return fx.cut(c, spec.widths[c])
    return F.col(c)


def core_key_columns(spec: specs.TableSpec) -> list[Column]:
    """Key parts as the load compares them: integers typed, text exact."""
    return [fx.lenient_int(k) if spec.type_of(k) == "int" else F.col(k) for k in spec.key]


def type_core(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    return df.select(*[core_typed_column(spec, c).alias(c) for c in df.columns])


def dedup_core(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Typed table with one row per key; the least raw row (file order, NULL last) wins."""
    raw_cols = list(raw.columns)
    return type_core(keep_least_per_key(raw, core_key_columns(spec), raw_cols), spec)


def clean_account_info(spark: SparkSession, root: str) -> DataFrame:
    """Owner and address rows, typed, one per (account_num, appraisal_yr).

    The least raw row of a repeated key wins; text keeps case, spaces and
    accents except the load's width cuts.
    """
    return CoreTables(spark, root).deduped("account_info")


def clean_account_values(spark: SparkSession, root: str) -> DataFrame:
    """Account values, typed, one per (account_num, appraisal_yr) present in account_info."""
    core = CoreTables(spark, root)
    if stored := core.stored("account_apprl_year"):
        return stored
    values = core.deduped("account_apprl_year")
    accounts = read_raw(spark, root, "account_info").select(A, fx.lenient_int(Y).alias(Y))
    return with_parents(values, accounts)


def clean_account_values_report(spark: SparkSession, root: str,
                                store_root: str | None = None) -> DataFrame:
    """Writes the clean account values by year and returns the stored rows' main columns."""
    values = clean_account_values(spark, root)
    store = TableStore(spark, store_root or run_dir(spark, "account_values"))
    store.write("account_apprl_year", values)
    return store.read("account_apprl_year", values.schema).select(
        A, Y, "reval_yr", "impr_val", "land_val", "tot_val", "prev_mkt_val", "hmstd_cap_val",
        "taxpayer_rep", "division_cd")


def clean_account_info_report(spark: SparkSession, root: str) -> DataFrame:
    return clean_account_info(spark, root).select(
        A, Y, "division_cd", "owner_name1", "exclude_owner", "owner_state", "owner_zipcode",
        "full_street_name", "property_city", "nbhd_cd", "deed_txfr_date", "gis_parcel_id")


def drop_null_keys(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    return df.dropna(subset=list(spec.key))


class CoreTables:
    """The nine core tables as the load keeps them, built lazily from raw exports.

    Where ``root`` is the folder of a load instead, its tables are read as they are, and nothing is
    deduplicated or checked again.

    ``deduped(t)`` is typed with one row per key; ``kept(t)`` additionally has
    its parent among the kept rows of the parent table.  A table is only planned
    when a query asks for it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._deduped: dict[str, DataFrame] = {}
        self._kept: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.root, table)

    def stored(self, table: str) -> DataFrame | None:
        """The loaded table; None where ``root`` holds its raw export."""
        return stored_table(self.spark, self.root, table, lambda raw: type_core(raw, specs.CORE_TABLES[table]))

    def deduped(self, table: str) -> DataFrame:
        if table not in self._deduped:
            self._deduped[table] = self.stored(table) or dedup_core(self.raw(table), specs.CORE_TABLES[table])
        return self._deduped[table]

    def kept(self, table: str) -> DataFrame:
        if table not in self._kept:
            spec = specs.CORE_TABLES[table]
            if stored := self.stored(table):  # parent keys first, as the join below leaves them
                df = stored.select(*spec.parent_key, *(c for c in stored.columns if c not in spec.parent_key))
            else:
                df = drop_null_keys(self.deduped(table), spec)
            if spec.parent and not stored:
                df = with_parents(df, self.keys(spec.parent).select(*spec.parent_key))
            self._kept[table] = df
        return self._kept[table]

    def keys(self, table: str) -> DataFrame:
        """Typed keys of the kept rows, repeats included, for semi joins.

        Deduplication removes rows but no key, so a scan of the raw key columns is enough.
        """
        spec = specs.CORE_TABLES[table]
        keys = drop_null_keys(self.raw(table).select(*[core_typed_column(spec, k).alias(k) for k in spec.key]), spec)
        if spec.parent:
            keys = keys.join(growing(self.keys(spec.parent).select(*spec.parent_key)), list(spec.parent_key), "left_semi")
        return keys



def count_loads(store: TableStore, tables: dict[str, tuple[DataFrame, StructType]]) -> DataFrame:
    """rows_read, duplicates_removed, orphans_rejected and rows_kept per table and year.

    ``tables`` has each table's raw rows and stored schema.  Covers the years of the raw rows,
    an unreadable year as NULL.  Counted from a one-column scan of the raw rows and from the
    written store: the kept and rejected rows of a year together are its distinct keys, so
    nothing is deduplicated twice.
    """
    def rows(df: DataFrame, table: str, kind: str) -> DataFrame:
        return df.groupBy(Y).count().select(F.lit(table).alias("table_name"), F.col(Y).cast("int").alias(Y),
                                            F.lit(kind).alias("kind"), "count")

    counts = None
    for table, (raw, schema) in tables.items():
        for part in (rows(raw.select(fx.lenient_int(Y).alias(Y)), table, "read"),
                     rows(store.read(table, schema), table, "kept"),
                     rows(store.read(f"_rejects/{table}", schema), table, "rejected")):
            counts = part if counts is None else counts.unionByName(part)

    def n(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0))

    return (counts.groupBy("table_name", Y)
            .agg(n("read").alias("rows_read"),
                 (n("read") - n("kept") - n("rejected")).alias("duplicates_removed"),
                 n("rejected").alias("orphans_rejected"), n("kept").alias("rows_kept"))
            .where("rows_read > 0"))


def load_counts(core: CoreTables, store: TableStore) -> DataFrame:
    """The load counts of the nine core tables."""
    return count_loads(store, {t: (core.raw(t), core.deduped(t).schema) for t in specs.CORE_ORDER})


class ExportCoreTables(CoreTables):
    """The core tables read from yearly CSV export folders instead of Parquet snapshots."""

    def __init__(self, spark: SparkSession, root: str, year: int | None = None):
        self.spark = spark
        self.root = root
        self.year = year
        self._deduped = {}
        self._kept = {}
        self._raw: dict[str, DataFrame] = {}

    def stored(self, table: str) -> None:
        return None

    def raw(self, table: str) -> DataFrame:
        from taxroll.functions.columns import align_schema
        from taxroll.sources.csv_exports import scan_yearly_exports

        if table not in self._raw:
            try:
                raw = scan_yearly_exports(self.spark, self.root, table, self.year)
            except FileNotFoundError:
                raw = self.spark.createDataFrame(
                    [], ", ".join(f"`{c}` string" for c in specs.RAW_COLUMNS[table]))
            self._raw[table] = align_schema(raw, specs.RAW_COLUMNS[table])
        return self._raw[table]

    def exemptions(self, table: str) -> DataFrame | None:
        """Raw rows of an exemption table in the columns of its files; None without a file."""
        from taxroll.sources.csv_exports import scan_yearly_exports

        try:
            return scan_yearly_exports(self.spark, self.root, table, self.year).drop("_source_file")
        except FileNotFoundError:
            return None


# Write order of the core load: each level's tables only depend on earlier levels.
LOAD_LEVELS = (("account_info",), specs.ACCOUNT_LEVEL_CHILDREN, specs.DETAIL_CHILDREN)


def write_loaded_years(store: TableStore, spec: specs.TableSpec, rows: DataFrame,
                       parent: DataFrame | None) -> None:
    """Store ``rows`` (one per key) by year, those without a parent or a whole key as rejects.

    Only the years that occur in ``rows`` are replaced; the store's other years stay.  One
    join marks the orphans.  The marked rows are checkpointed in the shared folder, from where
    they are written to the table and to its rejects.
    """
    shared_dir(store.spark)
    columns = rows.columns
    if parent is not None:
        known = parent.select(*spec.parent_key).distinct().withColumn("_kept", F.lit(True))
        rows = rows.join(growing(known), list(spec.parent_key), "left").select(*columns, "_kept")
    else:
        rows = rows.withColumn("_kept", F.lit(True))
    for key in spec.key:
        rows = rows.withColumn("_kept", F.coalesce("_kept", F.lit(False)) & F.col(key).isNotNull())
    marked = rows.checkpoint()
    years = [r[0] for r in marked.select(Y).distinct().collect() if r[0] is not None]
    store.replace_years(spec.name, marked.where("_kept").drop("_kept"), years)
    store.replace_years(f"_rejects/{spec.name}", marked.where("NOT _kept").drop("_kept"), years)


def write_core_store(core: CoreTables, store: TableStore) -> None:
    """Write kept rows per table, parents before children, and set orphans aside.

    A child is checked against its parent's rows as written, so the parent's plan is not
    recomputed.  The tables of one level are written concurrently.
    """
    def load(table: str) -> None:
        spec = specs.CORE_TABLES[table]
        parent = store.read(spec.parent, core.deduped(spec.parent).schema) if spec.parent else None
        write_loaded_years(store, spec, core.deduped(table), parent)

    for level in LOAD_LEVELS:
        run_concurrently([lambda t=t: load(t) for t in level])


def load_core_from_exports(spark: SparkSession, export_root: str, store_root: str,
                           year: int | None = None) -> DataFrame:
    """The core load straight from yearly CSV export folders (all years, or one).

    Loads the nine core tables, and those of the five exemption tables that have files.
    """
    store = TableStore(spark, store_root)
    core = ExportCoreTables(spark, export_root, year)
    write_core_store(core, store)
    tables = {t: (core.raw(t), core.deduped(t).schema) for t in specs.CORE_ORDER}
    owners = store.read("account_info", tables["account_info"][1])
    for table in specs.EXEMPTION_KEYS:
        raw = core.exemptions(table)
        if raw is not None:
            spec = specs.exemption_spec(table, raw.columns)
            rows = dedup_core(raw, spec)
            write_loaded_years(store, spec, rows, owners)
            tables[table] = raw, rows.schema
    return count_loads(store, tables)


def load_core_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the nine core exports into a year-partitioned typed store.

    Each table keeps one row per key, then orphans (a missing parent among the
    parent's kept rows, or a NULL key part) are set aside in ``_rejects``.
    Tables are written parents first.  A rerun into the same store replaces the years
    of the exports and leaves all others.  Returns the load counts per table and year.
    """
    store = TableStore(spark, store_root or run_dir(spark, "core_store"))
    core = CoreTables(spark, root)
    write_core_store(core, store)
    return load_counts(core, store)


# Reference SQL (DuckDB) stating what the cleaning reports return.
CLEAN_ACCOUNT_VALUES_SQL = f"""
SELECT account_num, appraisal_yr, reval_yr, impr_val, land_val, tot_val, prev_mkt_val,
       hmstd_cap_val, taxpayer_rep, division_cd
FROM ({sq.clean_account_values_body()})
"""

CLEAN_ACCOUNT_INFO_SQL = f"""
SELECT account_num, appraisal_yr, division_cd, owner_name1, exclude_owner, owner_state,
       owner_zipcode, full_street_name, property_city, nbhd_cd, deed_txfr_date, gis_parcel_id
FROM ({sq.CLEAN_ACCOUNT_INFO_BODY})
"""

LOAD_CORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r.y AS appraisal_yr, r.rows_read,
       r.rows_read - r.distinct_keys AS duplicates_removed,
       r.distinct_keys - coalesce(k.n, 0) AS orphans_rejected, coalesce(k.n, 0) AS rows_kept
FROM (SELECT y, count(*) AS rows_read, count(DISTINCT (k)) AS distinct_keys
      FROM (SELECT {sq.lenient_int('appraisal_yr')} AS y,
                   struct_pack({', '.join(f'k{i} := {e}' for i, e in
                                          enumerate(sq.core_key_exprs(specs.CORE_TABLES[t])))})
                   AS k FROM {t}) GROUP BY y) r
LEFT JOIN (WITH {sq.core_loaded_ctes((t,))}
           SELECT appraisal_yr AS y, count(*) AS n FROM {t}_kept GROUP BY 1) k
  ON r.y IS NOT DISTINCT FROM k.y"""
    for t in specs.CORE_ORDER)

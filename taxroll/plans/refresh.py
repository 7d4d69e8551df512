"""A new delivery of one year replaces that year in all fourteen core tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.functions.cleaning import lenient_int
from taxroll.operators.joins import growing
from taxroll.plans.core import CoreTables, dedup_core, write_core_store
from taxroll.plans.exemptions import load_exemption_tables, raw_exemptions
from taxroll.plans.integrity import BatchRejected
from taxroll.session import run_dir, shared_dir
from taxroll.store import TableStore, run_concurrently

A, Y = specs.ACCOUNT, specs.YEAR
#: Parents before children; the tables of one level don't depend on each other.
LEVELS = (("account_info",), (*specs.ACCOUNT_LEVEL_CHILDREN, *specs.EXEMPTION_KEYS), specs.DETAIL_CHILDREN)
TABLES = tuple(t for level in LEVELS for t in level)


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw rows of all fourteen tables."""
    core = CoreTables(spark, root)
    return {t: raw_exemptions(spark, root, t) if t in specs.EXEMPTION_KEYS else core.raw(t) for t in TABLES}


def spec_of(table: str, raw: DataFrame) -> specs.TableSpec:
    return specs.exemption_spec(table, raw.columns) if table in specs.EXEMPTION_KEYS else specs.CORE_TABLES[table]


def marked_delivery(delivery: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Typed rows, one per key, with ``_kept``: a whole key, and a parent kept in the delivery itself."""
    marked: dict[str, DataFrame] = {}

    def mark(table: str) -> DataFrame:
        spec = spec_of(table, delivery[table])
        rows = dedup_core(delivery[table], spec)
        whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key])
        if spec.parent:
            parents = marked[spec.parent].where("_kept").select(*spec.parent_key, F.lit(True).alias("_parent"))
            rows = rows.join(growing(parents), list(spec.parent_key), "left").select(*rows.columns, "_parent")
            whole = whole & F.col("_parent").isNotNull()
        return rows.withColumn("_kept", whole).drop("_parent").checkpoint()

    for level in LEVELS:
        marked.update(zip(level, run_concurrently([lambda t=t: mark(t) for t in level])))
    return marked


def check_delivery(marked: Mapping[str, DataFrame], year: int) -> None:
    """Refuse a delivery with rows of other years, or kept rows that break one of the thirteen relations."""
    checks = []
    for table, rows in marked.items():
        kept, spec = rows.where("_kept"), spec_of(table, rows)
        broken = kept.where(F.col(Y) != year).select(F.lit(f"{table}: other year").alias("fault"))
        if spec.parent:
            parents = marked[spec.parent].where("_kept").select(*spec.parent_key)
            broken = broken.unionByName(kept.join(growing(parents), list(spec.parent_key), "left_anti")
                                        .select(F.lit(f"{table}: no parent in {spec.parent}").alias("fault")))
        checks.append(broken)
    faults = reduce(DataFrame.unionByName, checks).groupBy("fault").count().collect()
    if faults:
        raise BatchRejected("; ".join(f"{r['fault']} ({r['count']} rows)" for r in faults))


def replace_store_year(store: TableStore, delivery: Mapping[str, DataFrame], year: int) -> None:
    """Replace ``year`` of all fourteen stored tables by the raw rows of ``delivery``.

    Orphans and rows without a whole key go to ``_rejects/{table}``.  Everything is cleaned and
    checked before the first write, an empty export empties its year, and other years stay.  The
    same delivery can be loaded again after a failure, with the same result.
    """
    shared_dir(store.spark)
    marked = marked_delivery(delivery)
    check_delivery(marked, year)
    stamp = F.localtimestamp()

    def write(table: str) -> None:
        rows = marked[table]
        if table in specs.EXEMPTION_KEYS:
            rows = rows.withColumn("created_at", stamp).withColumn("updated_at", stamp)
        store.replace_years(f"_rejects/{table}", rows.where("NOT _kept").drop("_kept"), [year])
        store.replace_years(table, rows.where("_kept").drop("_kept"), [year])

    for level in LEVELS:
        run_concurrently([lambda t=t: write(t) for t in level])


def refresh_year(spark: SparkSession, root: str, year: int = 2023, store_root: str | None = None) -> DataFrame:
    """Load all fourteen tables, replace ``year`` by a new delivery, and report the rows per table.

    The delivery is the year's raw rows, except that ``account_info`` lacks business personal
    property and ``total_exemption`` is empty.
    """
    store = TableStore(spark, store_root or run_dir(spark, "refresh_year"))
    write_core_store(CoreTables(spark, root), store)
    load_exemption_tables(spark, root, store.root).count()
    delivery = {t: rows.where(lenient_int(Y) == year) for t, rows in raw_tables(spark, root).items()}
    delivery["account_info"] = delivery["account_info"].where("division_cd IS NULL OR division_cd <> 'BPP'")
    delivery["total_exemption"] = delivery["total_exemption"].limit(0)

    def rows(path: str, kind: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            store.read(path.format(t), f"{A} string, {Y} int").select(F.lit(t).alias("table_name"), Y,
                                                                     F.lit(kind).alias("kind")) for t in TABLES])

    before = rows("{}", "before").where(F.col(Y) == year).groupBy("table_name", Y, "kind").count().checkpoint()
    replace_store_year(store, delivery, year)
    after = rows("{}", "after").unionByName(rows("_rejects/{}", "rejected")).groupBy("table_name", Y, "kind").count()

    def total(kind: str, of_year: bool = True):
        chosen = (F.col("kind") == kind) & ((F.col(Y) == year) if of_year else (F.col(Y) != year))
        return F.coalesce(F.sum(F.when(chosen, F.col("count"))), F.lit(0))

    names = spark.createDataFrame([(t,) for t in TABLES], "table_name string")
    return (names.join(before.unionByName(after), "table_name", "left").groupBy("table_name")
            .agg(total("before").alias("rows_before"), total("after").alias("rows_after"),
                 total("rejected").alias("orphans_rejected"), total("after", of_year=False).alias("other_rows")))

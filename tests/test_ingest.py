"""Incremental CSV ingestion: new year folders are loaded; a run with nothing new reads nothing."""

import os
import tempfile

import pyarrow.parquet as pq

from compare import assert_same_rows
from taxroll import specs
from taxroll.plans.core import CoreTables, load_core_from_exports
from taxroll.plans.integrity import purge_store
from taxroll.store import TableStore
from taxroll.streaming.exports import ingest_new_files

TABLES = ("account_info", "account_apprl_year", "taxable_object", "res_detail")


def export_year(raw_root, out_root, year, as_read_root, tables=TABLES):
    """Write one year of the raw tables as a CSV export folder with upper-case headers.

    CSV cannot tell an empty text from a missing one, so the same rows are also
    written to ``as_read_root`` with empty texts as NULL: what a reader sees.
    """
    folder = os.path.join(out_root, f"ROLL{year}_CURRENT")
    os.makedirs(folder, exist_ok=True)
    os.makedirs(as_read_root, exist_ok=True)
    for t in tables:
        df = pq.read_table(f"{raw_root}/{t}.parquet").to_pandas()
        df = df[df["appraisal_yr"] == str(year)]
        upper = df.copy()
        upper.columns = [c.upper() for c in df.columns]
        upper.to_csv(os.path.join(folder, f"{t.upper()}.CSV"), index=False)
        part = df.replace({"": None})
        folder_seen = os.path.join(as_read_root, f"{t}.parquet")
        os.makedirs(folder_seen, exist_ok=True)
        part.to_parquet(os.path.join(folder_seen, f"{year}.parquet"), index=False)


def test_new_years_loaded_and_rerun_reads_nothing(spark, root):
    scratch = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    exports, store_root, ck, seen = (os.path.join(scratch, p)
                                     for p in ("exports", "store", "ck", "seen"))
    export_year(root, exports, 2024, seen)
    first = ingest_new_files(spark, exports, store_root, ck, TABLES)
    assert sum(p["numInputRows"] for p in first.recentProgress) == len(TABLES)
    export_year(root, exports, 2025, seen)
    ingest_new_files(spark, exports, store_root, ck, TABLES)
    third = ingest_new_files(spark, exports, store_root, ck, TABLES)
    assert sum(p["numInputRows"] for p in third.recentProgress) == 0
    store = TableStore(spark, store_root)
    core = CoreTables(spark, seen)
    for t in TABLES:
        want = core.kept(t)
        got = store.read(t).select(*want.columns)
        assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_core_load_from_csv_exports_then_purge(spark, root):
    scratch = tempfile.mkdtemp(prefix="run-csvload-", dir="/tmp")
    exports, store_root, seen = (os.path.join(scratch, p) for p in ("exports", "store", "seen"))
    for year in (2024, 2025):
        export_year(root, exports, year, seen, specs.CORE_ORDER)
    counts = {(r.table_name, r.appraisal_yr): r for r in
              load_core_from_exports(spark, exports, store_root).collect()}
    store = TableStore(spark, store_root)
    core = CoreTables(spark, seen)
    for t in specs.CORE_ORDER:
        want = core.kept(t)
        assert_same_rows(store.read(t).select(*want.columns), [tuple(r) for r in want.collect()])
        for year in (2024, 2025):
            assert counts[(t, year)].rows_kept == want.where(f"appraisal_yr = {year}").count()
    removed = {r.table_name: r.rows_removed for r in
               purge_store(spark, store_root, 2024).collect()}
    assert removed["land"] == core.kept("land").where("appraisal_yr = 2024").count()
    assert store.read("land").where("appraisal_yr = 2024").count() == 0
    assert store.read("land").where("appraisal_yr = 2025").count() > 0
    purge_store(spark, store_root)
    assert all(store.read(t).count() == 0 for t in specs.CORE_ORDER)


def test_rows_of_another_year_and_orphans_are_kept(spark, tmp_path):
    # made-up exports: the 2025 folder corrects a 2024 row and holds a value without an owner
    def write(folder, table, text):
        (tmp_path / "exports" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "exports" / folder / f"{table}.csv").write_text(text)

    def load():
        ingest_new_files(spark, str(tmp_path / "exports"), str(tmp_path / "store"), str(tmp_path / "ck"), TABLES)

    write("ROLL2024", "account_info", "account_num,appraisal_yr\nA,2024\n")
    write("ROLL2024", "account_apprl_year", "account_num,appraisal_yr,tot_val\nA,2024,5\nB,2024,7\n")
    load()
    store = TableStore(spark, str(tmp_path / "store"))
    assert [r.account_num for r in store.read("_rejects/account_apprl_year").collect()] == ["B"]
    write("ROLL2025", "account_info", "account_num,appraisal_yr\nB,2024\nA,2025\n")
    load()
    for table, key in (("account_info", ["A2024", "A2025", "B2024"]), ("account_apprl_year", ["A2024", "B2024"])):
        assert sorted(f"{r.account_num}{r.appraisal_yr}" for r in store.read(table).collect()) == key
    assert store.read("_rejects/account_apprl_year").count() == 0


def test_exemption_exports_load_with_the_core_tables(spark, tmp_path):
    # made-up exports: the second account has no owner row
    folder = tmp_path / "exports" / "ROLL2024"
    folder.mkdir(parents=True)
    (folder / "ACCOUNT_INFO.CSV").write_text("account_num,appraisal_yr\nA,2024\n")
    (folder / "TOTAL_EXEMPTION.CSV").write_text("account_num,appraisal_yr\nA,2024\nA,2024\nB,2024\n")
    counts = load_core_from_exports(spark, str(tmp_path / "exports"), str(tmp_path / "store")).collect()
    assert {tuple(r) for r in counts} == {("account_info", 2024, 1, 0, 0, 1), ("total_exemption", 2024, 3, 1, 1, 1)}

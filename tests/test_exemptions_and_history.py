"""Exemption tables, account periods and agents' outcomes, on a few made-up rows and the test tables."""

from decimal import Decimal

import pytest

from taxroll import specs
from taxroll.plans import analytics, core, integrity
from taxroll.operators.integrity import ForeignKeyViolation
from taxroll.store import TableStore


def owner(account, year, **more):
    return {"account_num": account, "appraisal_yr": year, **more}


def feed(table, *rows):
    return [{"table_name": table, table: row} for row in rows]


def test_account_history(spark, small):
    years = [("2019", "Ann", "N1"), ("2020", "ANN ", "N1"), ("2021", "Bob", "N1"), ("2022", "Ann", "N1"), ("2024", "Ann", "N1"),
             ("2025", "Ann", None)]
    path = small(account_info=[owner("A", y, owner_name1=n, nbhd_cd=c) for y, n, c in years] + [owner("B", "2024"), owner("B", "?")])
    found = {(r.account_num, r.from_year, r.to_year, r.owner, r.is_current)
             for r in analytics.account_history(spark, path).collect()}
    assert found == {("A", 2019, 2020, "ANN", False), ("A", 2021, 2021, "BOB", False), ("A", 2022, 2022, "ANN", False),
                     ("A", 2024, 2024, "ANN", False), ("A", 2025, 2025, "ANN", True), ("B", 2024, 2024, None, False)}


def test_agents_outcomes(spark, small):
    def protest(account, agent, notified, panel):
        return {"account_num": account, "protest_yr": "2024", "auth_tax_rep_id": agent, "notified_val": notified,
                "panel_val": panel, "source_file": "x_archive.csv"}

    path = small(account_info=[owner("A", "2024", nbhd_cd="N"), owner("B", "2024", nbhd_cd=""), owner("D", "2024", nbhd_cd=" ")],
                 appraisal_review_board=[protest("A", "t1", "$1,000.00", "900"), protest("B", "t1", "5", "6"),
                                         protest("C", "t1", "", "6"), protest("D", "t1", "7", ""), protest("E", "NULL", "7", "1")])
    found = {tuple(r) for r in analytics.protest_agent_outcomes_by_nbhd(spark, path).collect()}
    assert found == {("t1", "N", 1, 1, 1.0, Decimal("100.00")), ("t1", None, 2, 0, 0.0, Decimal("-1.00")),
                     ("t1", " ", 1, 0, 0.0, Decimal("0.00"))}


def test_core_load_leaves_other_years_and_rejects_unreadable_ones(spark, small, tmp_path):
    empty = {t: [] for t in specs.CORE_ORDER}
    store = str(tmp_path / "store")
    path = small(**{**empty, "account_info": [owner("A", y) for y in ("2023", "2024")],
                    "land": [owner("A", "2023", section_num="1"), owner("A", "20x", section_num="1")]})
    counts = {tuple(r) for r in core.load_core_tables(spark, path, store).collect()}
    assert ("land", None, 1, 0, 1, 0) in counts and ("land", 2023, 1, 0, 0, 1) in counts
    small(account_info=[owner("A", "2024", owner_name1="New")], land=[owner("A", "2024", section_num="2")])
    core.load_core_tables(spark, path, store)
    assert {(r.appraisal_yr, r.owner_name1) for r in spark.read.parquet(f"{store}/account_info").collect()} == {
        (2023, None), (2024, "New")}
    assert {r.section_num for r in spark.read.parquet(f"{store}/land").collect()} == {1, 2}


def test_integrity_jobs_with_nothing_to_remove(spark, small, tmp_path):
    tables = {t: [] for t in specs.CORE_ORDER} | {"account_info": [owner("A", "2024")], "land": [owner("A", "2024")]}
    path = small(**tables)
    removed = {r.table_name: tuple(r)[1:] for r in integrity.remove_orphans(spark, path).collect()}
    assert removed["land"] == (1, 0) and removed["res_addl"] == (0, 0) and len(removed) == 9
    assert {tuple(r) for r in integrity.purge_year(spark, path, 2024).collect()} == {
        (t, len(rows)) for t, rows in tables.items()}
    raw, store = integrity.raw_core(spark, path), TableStore(spark, str(tmp_path / "gate"))
    lost = spark.createDataFrame([("Z", 2024)], "account_num string, appraisal_yr int")
    orphan = lost.join(raw["land"].limit(0).drop("account_num", "appraisal_yr"), how="left").select(raw["land"].columns)
    with pytest.raises(ForeignKeyViolation):
        integrity.append_batch(store, {"land": orphan}, raw)
    integrity.append_batch(store, {"land": raw["land"]}, raw)
    assert store.read("land").count() == 1

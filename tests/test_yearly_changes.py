"""Year refreshes, the change feed, tax relief and value under protest, on a few made-up rows."""

from decimal import Decimal

import pytest

from taxroll import specs
from taxroll.plans import appeals, changes, refresh
from taxroll.plans.integrity import BatchRejected
from taxroll.store import TableStore


def row(account, year, **more):
    return {"account_num": account, "appraisal_yr": year, **more}


def feed(table, *rows):
    return [{"table_name": table, table: r} for r in rows]


@pytest.fixture()
def roll(small):
    """Writes the given core tables and exemption rows; all other tables are empty."""
    return lambda **tables: small(**({t: [] for t in (*specs.CORE_ORDER, "exemption_exports")} | tables))


def test_a_delivery_replaces_its_year_in_all_tables(spark, roll, tmp_path):
    years = ("2022", "2023")
    path = roll(
        account_info=[row(a, y, division_cd=d) for y in years for a, d in (("A", "RES"), ("B", "BPP"), ("C", None))],
        taxable_object=[row(a, y, tax_obj_id=f"{a}1") for y in years for a in "AB"],
        res_addl=[row(a, y, tax_obj_id=f"{a}1", seq_num=str(n)) for y in years for a in "AB" for n in (1, 2, 2)],
        exemption_exports=feed("total_exemption", row("A", "2023"), row("A", "2022"))
        + feed("account_tif", row("B", "2023"), row("C", "2023"), row("A", "2022")))
    store = str(tmp_path / "store")
    found = {r.table_name: tuple(r)[1:] for r in refresh.refresh_year(spark, path, 2023, store).collect()}
    assert found == {t: (0, 0, 0, 0) for t in refresh.TABLES} | {
        "account_info": (3, 2, 0, 3), "taxable_object": (2, 1, 1, 2), "res_addl": (4, 2, 2, 4),
        "total_exemption": (1, 0, 0, 1), "account_tif": (2, 1, 1, 1)}

    tables = TableStore(spark, store)
    delivery = refresh.raw_tables(spark, path)
    of_year = {t: df.where("appraisal_yr = '2023'") for t, df in delivery.items()}
    for _ in range(2):  # loading a delivery again changes nothing
        refresh.replace_store_year(tables, of_year, 2023)
        assert {t: tables.read(t).count() for t in ("account_info", "res_addl", "total_exemption", "account_tif")} == {
            "account_info": 6, "res_addl": 8, "total_exemption": 2, "account_tif": 3}
    with pytest.raises(BatchRejected, match="land: other year"):
        late = spark.createDataFrame([tuple("A" if c == "account_num" else "2022" if c == "appraisal_yr" else "1"
                                            for c in delivery["land"].columns)], delivery["land"].schema)
        refresh.replace_store_year(tables, delivery | {"land": late}, 2023)


def test_changes_from_year_to_year(spark, roll):
    path = roll(
        account_info=[row("A", "2020", owner_name1="ANN", biz_name=""), row("A", "2021", owner_name1="ANN", biz_name="  "),
                      row("A", "2022", owner_name1="Ann", owner_city="X"), row("B", "2021"), row("C", "2020"),
                      row("C", "2022"), row("A", "2024")],
        land=[row("A", "2020", section_num="1", val_amt="5.0"), row("A", "2021", section_num="1", val_amt="5.00"),
              row("A", "2021", section_num="2"), row("A", "2022", section_num="2", val_amt="1")],
        exemption_exports=feed("applied_std_exempt", row("A", "2021", owner_seq_num="1"), row("A", "2022", owner_seq_num="2")))
    found = {tuple(r)[:5] + (tuple(r.changed_columns),) for r in changes.roll_change_feed(spark, path).collect()}
    assert found == {
        ("account_info", 2021, "B", "", "added", ()), ("account_info", 2021, "C", "", "removed", ()),
        ("account_info", 2022, "A", "", "changed", ("owner_city", "owner_name1")),
        ("account_info", 2022, "B", "", "removed", ()), ("account_info", 2022, "C", "", "added", ()),
        ("land", 2021, "A", "2", "added", ()), ("land", 2022, "A", "1", "removed", ()),
        ("land", 2022, "A", "2", "changed", ("val_amt",)),
        ("applied_std_exempt", 2022, "A", "1", "removed", ()), ("applied_std_exempt", 2022, "A", "2", "added", ())}


def test_value_that_protests_may_take(spark, roll, small):
    def protest(account, year, notified, panel=None, resolved=None):
        return {"account_num": account, "protest_yr": year, "notified_val": notified, "panel_val": panel,
                "resolved_dt": resolved, "source_file": "x_archive.csv"}

    done = "2025-06-01 00:00:00.000"
    path = roll(account_info=[row(a, y, division_cd=d) for y in ("2024", "2025") for a, d in (("A", "RES"), ("B", "COM"), ("C", ""))],
                account_apprl_year=[row(a, "2025", city_juris_desc=" TOWN ", isd_juris_desc="") for a in "ABC"])
    small(appraisal_review_board=[
        protest("A", "2024", "100", "80", done), protest("B", "2025", "100"), protest("A", "2025", "50"),
        protest("C", "2025", "0"), protest("C", "2024", "10", "5", done), protest("X", "2025", "70")])
    found = appeals.value_under_protest(spark, path).collect()
    assert [tuple(r) for r in found] == [("city", "TOWN", 2, Decimal(150), pytest.approx(140.0))]

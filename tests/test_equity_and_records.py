"""Similar homes and an account's records, on a few made-up rows."""

import json
from taxroll.plans import equity


def rows_of(account, year="2025", **more):
    return {"account_num": account, "appraisal_yr": year, **more}


def test_homes_compare_with_similar_ones(spark, small):
    homes = {"A": ("1000", "100000"), "B": ("1499", "299800"), "C": ("1500", "1500"), "D": ("1200", None), "E": ("1100", "0")}
    detail = [rows_of(a, tax_obj_id="1", bldg_class_desc="X", yr_built="1990", tot_living_area_sf=sf) for a, (sf, _) in homes.items()]
    path = small(account_info=[rows_of(a, nbhd_cd="N") for a in [*homes, "F"]],
                 account_apprl_year=[rows_of(a, tot_val=v) for a, (_, v) in homes.items()] + [rows_of("F", tot_val="5")],
                 taxable_object=[rows_of(a, tax_obj_id="1") for a in [*homes, "F"]] + [rows_of("F", tax_obj_id="2")],
                 res_detail=detail + [{**detail[0], "account_num": "F", "tax_obj_id": o} for o in "12"])
    assert {tuple(r) for r in equity.equity_comparables(spark, path).collect()} == {
        ("A", 100.0, 3, 100.0, 1.0), ("B", 200.0, 3, 100.0, 2.0), ("E", 0.0, 3, 100.0, 0.0), ("C", 1.0, 1, 1.0, 1.0)}

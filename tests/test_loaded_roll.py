"""Analyses over the folder of a load give what they give over the raw exports."""

import pytest

from taxroll.plans import core


def test_raw_exports_come_first(spark, small, tmp_path):
    root = small(account_info=[{"account_num": "A", "appraisal_yr": "2025"}])
    core.CoreTables(spark, root).deduped("account_info").limit(0).write.parquet(f"{root}/account_info")
    assert core.clean_account_info(spark, root).count() == 1

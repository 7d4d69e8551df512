"""Streams give the batch result whatever the batch boundaries, and survive a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from taxroll.plans import notices, protests
from taxroll.plans.core import dedup_core
from taxroll import specs
from taxroll.sources.tables import read_raw
from taxroll.streaming import upserts


def split_table(src_root, table, dest_root, pieces, reverse=False, only=None):
    """Write the raw table as ``pieces`` files under ``dest_root/{table}.parquet/``."""
    t = pq.read_table(f"{src_root}/{table}.parquet")
    folder = os.path.join(dest_root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // pieces)
    order = list(range(pieces))
    if reverse:
        order.reverse()
    for n, i in enumerate(order):
        if only is not None and n not in only:
            continue
        # file names sort in arrival order, so the stream takes them in that order
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{n:03d}.parquet"))
    return dest_root


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")


def test_account_values_upsert_any_batches_and_restart(spark, root, scratch):
    src = os.path.join(scratch, "src")
    split_table(root, "account_apprl_year", src, 4, reverse=True, only={0, 1})
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    upserts.account_values_upsert(spark, src, store, ck)
    split_table(root, "account_apprl_year", src, 4, reverse=True, only={2, 3})
    got = upserts.account_values_upsert(spark, src, store, ck)
    want = (dedup_core(read_raw(spark, root, "account_apprl_year"), specs.ACCOUNT_APPRL_YEAR)
            .dropna(subset=["account_num", "appraisal_yr"]).select(*upserts.VALUE_COLUMNS))
    assert_same_rows(got, [tuple(r) for r in want.collect()])
    # a third run finds no new file and leaves the table as it is
    again = upserts.account_values_upsert(spark, src, store, ck)
    assert_same_rows(again, [tuple(r) for r in want.collect()])


def test_protest_upsert_current_wins_even_when_first(spark, root, scratch):
    src = split_table(root, "appraisal_review_board", os.path.join(scratch, "src"), 5,
                      reverse=True)
    got = upserts.protest_upsert(spark, src, os.path.join(scratch, "store"),
                                 os.path.join(scratch, "ck"))
    want = protests.loaded_protests(spark, root).select(*protests.LOADED_COLUMNS)
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_notice_files_rebuild_touched_partitions(spark, root, scratch):
    src = split_table(root, "appraisal_notices", os.path.join(scratch, "src"), 3)
    got = upserts.notice_files(spark, src, os.path.join(scratch, "store"),
                               os.path.join(scratch, "ck"))
    want = notices.loaded_notices(spark, root).select(*notices.LOADED_COLUMNS)
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_weekly_receipts_count_late_rows(spark, root, duck, scratch):
    src = split_table(root, "appraisal_review_board", os.path.join(scratch, "src"), 4,
                      reverse=True)
    got = upserts.weekly_receipts(spark, src, os.path.join(scratch, "store"),
                                  os.path.join(scratch, "ck"))
    assert_same_rows(got, duck.execute(upserts.WEEKLY_PROTEST_RECEIPTS_SQL).fetchall())

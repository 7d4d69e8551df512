"""Yearly CSV exports: file routing, header groups, folder years, escapes and header drift."""

import os
import tempfile

import pytest

from taxroll.sources import csv_exports as cx


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture(scope="module")
def exports():
    # made-up export folders with the layouts and mistakes the loader must handle
    root = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    write(root, "ROLL2024_CURRENT/LAND.CSV",
          'ACCOUNT_NUM,SECTION_NUM,ZONING\n00000000000000012,1,"R-1, single"\n')
    write(root, "ROLL2025_CURRENT/Land.csv",
          'ZONING,ACCOUNT_NUM,SECTION_NUM,APPRAISAL_YR\n"line\nbreak",00000000000000034,2,2026\n')
    write(root, "ROLL2025_CURRENT/old_land.csv", "ACCOUNT_NUM,SECTION_NUM,ZONING\nX,9,BAD\n")
    write(root, "ROLL2023_CURRENT/LAND.CSV", "")
    write(root, "misc/LAND.CSV", "ACCOUNT_NUM,SECTION_NUM,ZONING\nY,9,NOYEAR\n")
    write(root, "esc/2024/NOTE.csv", 'ID,TEXT\n1,"a \\"b\\" c"\n')
    write(root, "esc/2025/NOTE.csv", 'ID,TEXT\n2,"a ""b"" c"\n')
    return root


def test_only_exact_non_empty_files_in_year_folders(spark, exports):
    df = cx.scan_yearly_exports(spark, exports, "land")
    rows = {r.account_num: r for r in df.collect()}
    assert set(rows) == {"00000000000000012", "00000000000000034"}
    # values land in the right columns although the headers differ in order
    assert rows["00000000000000012"].zoning == "R-1, single"
    assert rows["00000000000000034"].zoning == "line\nbreak"
    # the folder's year fills a missing year column; a file's own year wins
    assert rows["00000000000000012"].appraisal_yr == "2024"
    assert rows["00000000000000034"].appraisal_yr == "2026"


def test_both_escape_styles_read_the_same(spark, exports):
    df = cx.scan_yearly_exports(spark, exports, "note", year_column="appraisal_yr")
    assert sorted(r.text for r in df.collect()) == ['a "b" c', 'a "b" c']


def test_leading_zeros_kept_by_inferred_read(spark, exports):
    df = cx.scan_csv_inferred(spark, [os.path.join(exports, "ROLL2024_CURRENT/LAND.CSV")],
                              keep_text=("account_num",))
    assert df.first()["ACCOUNT_NUM"] == "00000000000000012"


def test_header_drift(spark, exports):
    out = {r.path.rsplit("/", 2)[-2]: r for r in
           cx.header_drift(spark, exports, {"land": ["account_num", "section_num", "zoning"]})
           .collect()}
    assert out["ROLL2024_CURRENT"].status == "identical"
    assert out["ROLL2025_CURRENT"].status == "different"
    assert out["ROLL2025_CURRENT"].extra_columns == ["appraisal_yr"]

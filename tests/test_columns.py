"""Header normalisation, year defaults, schema alignment and feed stacking."""

from taxroll.functions import columns as cols


def test_normalize_styles(spark):
    df = spark.createDataFrame([("1", "2", "3")], "`Account Num` string, `LAND-VAL` string, "
                                                  "`PROTEST_YR` string")
    assert cols.normalize_columns(df, "core").columns == ["account_num", "land_val", "protest_yr"]
    assert cols.normalize_columns(df, "notices").columns == ["account num", "land-val",
                                                              "protest_yr"]
    # the protest map renames known export headers and leaves unknown ones alone
    assert cols.normalize_columns(df, "protests").columns == ["Account Num", "LAND-VAL",
                                                               "protest_yr"]
    assert len(cols.protest_header_map()) == 58


def test_default_year_only_when_absent(spark):
    df = spark.createDataFrame([("a",)], "x string")
    assert cols.default_year(df, 2024).first().appraisal_yr == 2024
    with_year = spark.createDataFrame([("a", "2026")], "x string, appraisal_yr string")
    assert cols.default_year(with_year, 2024).first().appraisal_yr == "2026"


def test_align_and_union(spark):
    current = spark.createDataFrame([("1", "x")], "account_num string, mail_name string")
    archive = spark.createDataFrame([("2", "y", "z")],
                                    "account_num string, name string, extra string")
    aligned = cols.align_schema(archive, ["account_num", "mail_name", "name"])
    assert aligned.columns == ["account_num", "mail_name", "name"]
    both = cols.union_feeds(cols.tag_source(current, "active", True),
                            cols.tag_source(aligned, "active", False))
    rows = sorted(both.collect(), key=lambda r: r.account_num)
    assert rows[0].name is None and rows[1].mail_name is None and rows[1].active is False
    audited = cols.add_audit_columns(current, "2026-01-01 00:00:00").first()
    assert audited.created_at == audited.updated_at

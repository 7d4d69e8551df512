"""Value cases of the cleaning rules, on rows built here (including odd ones)."""

import datetime as dt
from decimal import Decimal

import pytest

from taxroll.functions import cleaning as fx


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def results(spark, values, rule):
    return [r[0] for r in one_column(spark, values).select(rule("v")).collect()]


def test_lenient_int(spark):
    got = results(spark, ["2024", " 7 ", "2.5", "1e3", "99999999999", "", " ", None, "-3.9", "x"],
                  fx.lenient_int)
    assert got == [2024, 7, 2, None, None, None, None, None, -3, None]


def test_exact_decimal_core_money(spark):
    got = results(spark, ["0.00", "1.005", "1,234", "125000.00", "", " ", "12345678901234.00"],
                  fx.exact_decimal)
    assert got == [Decimal("0.00"), Decimal("1.01"), None, Decimal("125000.00"), None, None, None]


def test_feed_money(spark):
    got = results(spark, ["$1,234.50", "0.00", "$0.00", "(500)", "-12.5", "N/A", "1.2.3", "NULL",
                          "", None], fx.feed_money)
    assert got == [Decimal("1234.50"), None, Decimal("0.00"), Decimal("500.00"),
                   Decimal("-12.50"), None, None, None, None, None]


def test_us_dates(spark):
    got = results(spark, ["05/09/2025", "5/9/2025", "01/01/1900", "2/30/2025", "", "5/9/25"],
                  fx.us_date)
    assert got == [dt.date(2025, 5, 9), dt.date(2025, 5, 9), dt.date(1900, 1, 1), None, None,
                   None]


def test_notice_dates_drop_placeholder(spark):
    got = results(spark, ["1/1/1900", "2/30/2025", "1900-01-01", "12/31/2024", "NULL"],
                  fx.notice_date)
    assert got == [None, None, None, dt.date(2024, 12, 31), None]


def test_prefix_dates(spark):
    got = results(spark, ["2024-06-03 00:00:00.000", "1900-01-01 00:00:00", "NULL", ""],
                  fx.prefix_date)
    assert got == [dt.date(2024, 6, 3), None, None, None]


def test_timestamps_cut_to_micros(spark):
    got = results(spark, ["2024-05-01 10:00:00.123456789", "2024-05-01 10:00:00",
                          "1900-01-01 00:00:00.000", "NULL", "garbage"], fx.timestamp_micros)
    assert got == [dt.datetime(2024, 5, 1, 10, 0, 0, 123456), dt.datetime(2024, 5, 1, 10),
                   None, None, None]


def test_norm_name(spark):
    got = results(spark, ["  smith   john  ", "MÜLLER  ANA", "", None], fx.norm_name)
    assert got == ["SMITH JOHN", "MÜLLER ANA", "", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rules_ignore_ansi_setting(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert results(spark, ["2.5", "abc"], fx.lenient_int) == [2, None]
        assert results(spark, ["abc"], fx.exact_decimal) == [None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")

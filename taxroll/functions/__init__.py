"""Column expressions for the cleaning rules.

All rules are built from native Spark expressions (``try_cast``, ``rlike``,
``regexp_replace``, ``try_to_date``) so they stay inside whole-stage code
generation and never call Python per row.  None of them depends on the
session's ANSI setting.
"""

from taxroll.functions.cleaning import (
    blank_to_null,
    cut,
    exact_decimal,
    feed_money,
    lenient_int,
    norm_name,
    notice_date,
    null_tokens,
    prefix_date,
    timestamp_micros,
    us_date,
)

__all__ = [
    "blank_to_null", "cut", "exact_decimal", "feed_money", "lenient_int", "norm_name",
    "notice_date", "null_tokens", "prefix_date", "timestamp_micros", "us_date",
]

"""Cleaning rules as Spark column expressions.

Three feeds follow different rules:

* core tables: ``''`` and a single space mean missing in typed columns; money
  is exact decimal text rounded half up; dates are ``M/d/yyyy``.
* notices and protests: ``''`` and the text ``NULL`` mean missing; money keeps
  only digits, ``.`` and ``-`` and the exact text ``0.00`` means none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Placeholder texts that stand for a missing value, per feed.
CORE_NULL_TOKENS = ("", " ")
FEED_NULL_TOKENS = ("", "NULL")

INT_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
PLACEHOLDER_DATE = "1900-01-01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: tuple[str, ...]) -> Column:
    """NULL where the text equals one of ``tokens`` exactly (case and spaces count)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def blank_to_null(c: str | Column) -> Column:
    """Core rule: ``''`` and one space become NULL."""
    return null_tokens(c, CORE_NULL_TOKENS)


def cut(c: str | Column, width: int) -> Column:
    """Keep the leading ``width`` characters."""
    return F.substring(_col(c), 1, width)


def lenient_int(c: str | Column) -> Column:
    """Text to INT: trimmed, a trailing fraction cut (``'2.5'`` gives 2), else NULL.

    Overflow and any other text (``'1e3'``) give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_TEXT),
                  F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def exact_decimal(c: str | Column, precision: int = 15) -> Column:
    """Core money: plain decimal text to ``DECIMAL(p,2)``, rounded half up.

    Nothing is stripped, so ``'1,234.50'`` is NULL; overflow is NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(DecimalType(precision, 2)))


def feed_money(c: str | Column, precision: int = 15) -> Column:
    """Notice and protest money.

    ``''``, ``'NULL'`` and exactly ``'0.00'`` are NULL; otherwise every character
    but digits, ``.`` and ``-`` is dropped and the rest read as ``DECIMAL(p,2)``
    (``'$1,234.50'`` is 1234.50, ``'$0.00'`` is 0.00), NULL when that fails.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"[^0-9.\-]", "")
    return F.when(~c.isin("", "NULL", "0.00"),
                  F.when(stripped.rlike(DECIMAL_TEXT),
                         stripped.try_cast(DecimalType(precision, 2))))


def us_date(c: str | Column) -> Column:
    """``M/d/yyyy``, padded or not; impossible dates and other text are NULL."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_TEXT), F.try_to_date(c, "M/d/yyyy"))


def _drop_placeholder(d: Column) -> Column:
    return F.when(F.to_date(d) != F.lit(PLACEHOLDER_DATE).cast("date"), d)


def notice_date(c: str | Column) -> Column:
    """Notice dates: as :func:`us_date`, and 1 January 1900 is NULL."""
    return _drop_placeholder(us_date(c))


def prefix_date(c: str | Column) -> Column:
    """Protest dates: the first ten characters as ``yyyy-MM-dd``; 1900-01-01 is NULL."""
    head = F.substring(_col(c), 1, 10)
    return _drop_placeholder(F.when(head.rlike(ISO_DATE_TEXT),
                                    F.try_to_date(head, "yyyy-MM-dd")))


def timestamp_micros(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f...]`` to TIMESTAMP_NTZ, the fraction cut to microseconds.

    Any value dated 1900-01-01 is NULL.
    """
    c = _col(c)
    parsed = F.when(c.rlike(TIMESTAMP_TEXT), F.substring(c, 1, 26).try_cast("timestamp_ntz"))
    return _drop_placeholder(parsed)


def norm_name(c: str | Column) -> Column:
    """Names compared loosely: trimmed, upper-cased, inner runs of spaces collapsed."""
    return F.upper(F.trim(F.regexp_replace(_col(c), " +", " ")))


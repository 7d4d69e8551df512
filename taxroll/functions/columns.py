"""Whole-table column operations used by the loads: names, defaults, tags, alignment, audit."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxroll import specs


def protest_header_map() -> dict[str, str]:
    """Export header (upper case) to column name for the 58 protest export columns."""
    return {c.upper(): c for c in specs.RAW_COLUMNS["appraisal_review_board"]
            if c != "source_file"}


def normalize_columns(df: DataFrame, style: str = "core",
                      mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename headers in one projection.

    ``core``: lower case, spaces and hyphens to ``_``.  ``notices``: lower case
    only.  ``protests``: the protest header map (or ``mapping``); names it does
    not know are left alone.
    """
    if style == "core":
        names = [re.sub(r"[ \-]", "_", c.lower()) for c in df.columns]
    elif style == "notices":
        names = [c.lower() for c in df.columns]
    elif style == "protests":
        m = dict(mapping or protest_header_map())
        names = [m.get(c, c) for c in df.columns]
    else:
        raise ValueError(f"unknown header style {style!r}")
    return df.toDF(*names)


def default_year(df: DataFrame, year: int, column: str = specs.YEAR) -> DataFrame:
    """Add ``column`` with the folder's year only when the file has no such column."""
    return df if column in df.columns else df.withColumn(column, F.lit(int(year)).cast("int"))


def tag_source(df: DataFrame, column: str, value) -> DataFrame:
    """Mark the feed rows came from (e.g. ``active`` for current protests)."""
    return df.withColumn(column, F.lit(value))


def align_schema(df: DataFrame, columns: Sequence[str],
                 types: Mapping[str, str] | None = None) -> DataFrame:
    """Columns in ``columns`` order: missing ones as typed NULLs, unknown ones dropped."""
    types = dict(types or {})
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else
                       F.lit(None).cast(types.get(c, "string")).alias(c) for c in columns])


def add_audit_columns(df: DataFrame, now: str | Column | None = None) -> DataFrame:
    """``created_at`` and ``updated_at`` set to the load time (or the given time)."""
    stamp = (F.lit(now).cast("timestamp_ntz") if isinstance(now, str)
             else now if now is not None else F.localtimestamp())
    return df.withColumn("created_at", stamp).withColumn("updated_at", stamp)


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Stack feeds by column name, keeping duplicates; absent columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out

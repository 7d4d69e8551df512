"""Header drift: compare each export file's columns with a baseline header.

For exports already landed as tables, a file's header is the list of columns
that carry at least one value in that file (a column the file lacks is NULL
for all its rows).  One aggregation per table counts values per file and
column; the comparison itself is array arithmetic on one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.sources.tables import read_raw

DRIFT_TABLES = ("appraisal_review_board", "appraisal_notices")


def compare_headers(headers: DataFrame, baseline: Sequence[str], header: str = "header"
                    ) -> DataFrame:
    """Classify ``header`` arrays against ``baseline``: identical, reordered or different."""
    base = F.array(*[F.lit(c) for c in baseline])
    h = F.col(header)
    same_set = (F.size(F.array_except(h, base)) == 0) & (F.size(F.array_except(base, h)) == 0)
    status = F.when(h == base, "identical").when(same_set, "reordered").otherwise("different")
    mismatches = F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.size(h), F.lit(len(baseline))) - 1), F.lit(0),
        lambda acc, i: acc + F.when(~F.get(h, i).eqNullSafe(F.get(base, i)), 1).otherwise(0))
    return headers.select(
        "*", status.alias("status"), F.size(h).alias("header_columns"),
        F.array_except(base, h).alias("missing_columns"),
        F.array_except(h, base).alias("extra_columns"),
        mismatches.alias("position_mismatches"))


def present_columns(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Per value of ``by``: the columns (in table order) holding at least one non-NULL value."""
    counts = df.groupBy(by).agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)])
    names: list[Column] = [F.when(F.col(f"n{i}") > 0, F.lit(c)) for i, c in enumerate(columns)]
    return counts.select(by, F.filter(F.array(*names), lambda x: x.isNotNull()).alias("header"))


def schema_drift(spark: SparkSession, root: str, tables=DRIFT_TABLES) -> DataFrame:
    """Per export file of the protest and notice feeds: its header against the table baseline."""
    out = None
    for t in tables:
        cols = [c for c in specs.RAW_COLUMNS[t] if c != "source_file"]
        headers = present_columns(read_raw(spark, root, t), cols, "source_file")
        report = compare_headers(headers, cols).select(F.lit(t).alias("table_name"), "*")
        out = report if out is None else out.unionByName(report)
    return out.drop("header")

"""Data-quality profiles computed in one pass over a table.

Columns are unpivoted into ``(column_name, value)`` pairs so a single scan and
one shuffle keyed by ``(column_name, value)`` serve every column; exact distinct
counts are then a second, much smaller aggregation.  No column is profiled by a
scan of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every row and listed column, values cast to text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")


def string_length_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column over non-NULL values: max length (characters), distinct values, rows.

    A column with no non-NULL value gives (NULL, 0, 0).
    """
    return (unpivot_text(df, columns).groupBy("column_name")
            .agg(F.max(F.length("value")).cast("int").alias("max_length"),
                 F.count_distinct("value").cast("bigint").alias("distinct_values"),
                 F.count("value").cast("bigint").alias("total_rows")))


def column_profile(df: DataFrame, checks: Mapping[str, Column] | None = None) -> DataFrame:
    """Per column: rows, NULLs, exact empty strings, distinct values and counts of ``checks``.

    ``checks`` maps an output name to a boolean expression over the column
    ``value``; each becomes the count of values for which it holds.
    """
    checks = dict(checks or {})
    return (unpivot_text(df, df.columns).groupBy("column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                 F.count_if(F.col("value").isNull()).cast("bigint").alias("null_count"),
                 F.count_if(F.col("value") == "").cast("bigint").alias("empty_count"),
                 F.count_distinct("value").cast("bigint").alias("distinct_count"),
                 *[F.count_if(F.coalesce(expr, F.lit(False))).cast("bigint").alias(name)
                   for name, expr in checks.items()]))


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Per column: the proposed width, values longer than it, and the longest value."""
    cols = list(widths)
    w = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(widths[c]))])
    return (unpivot_text(df, cols).withColumn("width", w[F.col("column_name")])
            .groupBy("column_name", "width")
            .agg(F.count_if(F.length("value") > F.col("width")).cast("bigint").alias("rows_over"),
                 F.max(F.length("value")).cast("int").alias("max_length"))
            .select("column_name", F.col("width").cast("int"), "rows_over", "max_length"))

"""Joins between tables that both grow with the roll."""

from __future__ import annotations

from pyspark.sql import DataFrame


def growing(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that shuffles both sides, whatever size Spark expects.

    Spark takes the size of a few key columns from that of their compressed files.  The keys of
    millions of accounts then seem small enough to be collected in the driver and copied to every
    executor, and adaptive execution doesn't take that back, since it would add a shuffle.
    """
    return df.hint("merge")


def with_parents(rows: DataFrame, parents: DataFrame) -> DataFrame:
    """The rows whose key is in ``parents``, which holds nothing but keys, repeats included.

    Spark moves a semi join into each part of a union, such as deduplicated rows.  The few rows of
    repeated keys then get a join of their own, where one task sorts the keys of all parents.  An
    inner join with distinct keys stays above the union.
    """
    return rows.join(growing(parents.distinct()), parents.columns)

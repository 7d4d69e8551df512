"""Deduplication and duplicate reports.

One survivor per key is chosen by ``row_number() == 1`` over a window
partitioned by the key.  Spark plans this as a partial ``WindowGroupLimit``
before the shuffle and a final one after it, so a key repeated many times (a
hot key) is cut down to one row per map partition before it crosses the
network.  The order is total and repeatable: an optional priority first, then
the raw text columns in file order with NULL last, so reruns and different
partitionings pick the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column

_RANK = "__rank"
_KEY, _WORD, _BITS = "__key", "__word", "__bits"
#: Bits that stand for repeated keys in all executors.
SLOTS = 1 << 24


def _as_col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def least_row_order(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULL-last order over the given columns (the raw file order)."""
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first_per_key(df: DataFrame, keys: Sequence[ColumnLike],
                       order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL keys group together."""
    w = Window.partitionBy(*[_as_col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_least_per_key(df: DataFrame, keys: Sequence[ColumnLike],
                       raw_columns: Sequence[str] | None = None,
                       priority: Sequence[Column] = ()) -> DataFrame:
    """One row per key: highest ``priority`` first, then the least raw row in file order.

    Keys that may repeat are found by their hashes alone.  Only their rows are ranked, which takes
    every column; all other rows pass with the columns that the caller goes on to use.  What every
    executor must know of the repeated keys is one of ``SLOTS`` bits for each, 64 to a number.  A
    row that shares its bit with them by chance is ranked too, and stays: one in thirty beside half
    a million repeated keys.
    """
    raw_columns = list(raw_columns if raw_columns is not None else df.columns)
    key_hash = F.xxhash64(*[_as_col(k) for k in keys])
    place = F.pmod(key_hash, F.lit(SLOTS))
    word, bit = F.shiftright(_KEY, 6), F.expr(f"shiftleft(1L, cast({_KEY} & 63 AS int))")
    repeated = F.broadcast(df.groupBy(key_hash.alias(_KEY)).count().where("count > 1")
                           .select(F.pmod(_KEY, F.lit(SLOTS)).alias(_KEY))
                           .groupBy(word.alias(_WORD)).agg(F.bit_or(bit).alias(_BITS)))
    keyed = df.withColumn(_KEY, place).withColumn(_WORD, word)
    known = F.coalesce(F.col(_BITS).bitwiseAND(bit), F.lit(0)) != 0
    single = keyed.join(repeated, _WORD, "left").where(~known).select(df.columns)
    several = keyed.join(repeated, _WORD).where(known).select(df.columns)
    return single.unionByName(
        keep_first_per_key(several, keys, [*priority, *least_row_order(raw_columns)]))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences",
                   drop_null_keys: bool = False) -> DataFrame:
    """Keys occurring more than once with their row counts (partial counts map-side)."""
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def top_duplicate_keys(df: DataFrame, keys: Sequence[str], k: int = 20,
                       count_name: str = "occurrences") -> DataFrame:
    """The ``k`` most repeated keys, ties broken by the key ascending."""
    dups = duplicate_keys(df, keys, count_name, drop_null_keys=True)
    return dups.orderBy(F.col(count_name).desc(), *[F.col(c).asc() for c in keys]).limit(k)

"""Differences between one yearly roll and the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.plans.core import CoreTables
from taxroll.plans.exemptions import loaded_exemptions

A, Y = specs.ACCOUNT, specs.YEAR
NOT_COMPARED = {Y, "created_at", "updated_at"}


def record_key(key: tuple[str, ...]) -> Column:
    """The parts of a primary key besides account and year, the structure's id first."""
    return F.concat_ws("/", *sorted((k for k in key if k not in (A, Y)), key=lambda k: k != "tax_obj_id"))


def yearly_changes(rows: DataFrame, key: tuple[str, ...], years: set[int]) -> DataFrame:
    """Records added, removed or changed from each year to the next, where ``years`` has both.

    Each record's years stand side by side after one shuffle, so no year is joined with another.
    """
    types = dict(rows.dtypes)
    columns = sorted(set(rows.columns) - NOT_COMPARED - set(key))

    def value(c: str) -> Column:
        return F.when(F.trim(c) != "", F.col(c)) if types[c] == "string" else F.col(c)

    of_record = Window.partitionBy(A, "record_key").orderBy(Y)
    values = F.struct(F.col(Y), *[value(c).alias(c) for c in columns])
    beside = (rows.select(A, Y, record_key(key).alias("record_key"), values.alias("now"))
              .select(A, Y, "record_key", "now", F.lag("now").over(of_record).alias("before"),
                      F.lead(Y).over(of_record).alias("next")))
    differs = F.array_compact(F.array(*[F.when(~F.col("now")[c].eqNullSafe(F.col("before")[c]), F.lit(c))
                                        for c in columns]).cast("array<string>"))
    had_year = F.col(Y).isin([y + 1 for y in years])
    has_next = F.col(Y).isin([y - 1 for y in years])
    follows = F.coalesce(F.col("before")[Y] == F.col(Y) - 1, F.lit(False))
    none = F.array().cast("array<string>")

    def event(happens: Column, year: Column, change: str, columns: Column) -> Column:
        return F.when(happens, F.struct(year.alias(Y), F.lit(change).alias("change"), columns.alias("changed_columns")))

    events = F.array(event(~follows & had_year, F.col(Y), "added", none),
                     event(follows & (F.size(differs) > 0), F.col(Y), "changed", differs),
                     event(has_next & (F.coalesce("next", F.lit(0)) != F.col(Y) + 1), F.col(Y) + 1, "removed", none))
    return (beside.select(A, "record_key", F.explode(F.array_compact(events)).alias("e"))
            .select("e.appraisal_yr", A, "record_key", "e.change", "e.changed_columns"))


def roll_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the fourteen core tables that differs from the year before."""
    core = CoreTables(spark, root)
    tables = ({t: (core.kept(t), specs.CORE_TABLES[t].key) for t in specs.CORE_ORDER}
              | {t: (loaded_exemptions(spark, root, t), key) for t, key in specs.EXEMPTION_KEYS.items()})
    found = reduce(DataFrame.unionByName, [
        (core.keys(t) if t in specs.CORE_TABLES else rows).select(F.lit(t).alias("t"), Y).distinct()
        for t, (rows, _) in tables.items()]).collect()
    return reduce(DataFrame.unionByName, [
        yearly_changes(rows, key, {r[Y] for r in found if r["t"] == t}).select(F.lit(t).alias("table_name"), "*")
        for t, (rows, key) in tables.items()])

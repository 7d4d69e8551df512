"""Referential integrity between the core tables.

Every check is an equi-join on the relation's key written as ``left_semi`` (keep)
or ``left_anti`` (reject), which Spark runs as a hash or sort-merge join with no
row multiplication -- never the nested-loop join that a tuple ``NOT IN`` becomes.
Keys compare ``account_num`` and ``tax_obj_id`` as exact text and the year as an
integer; a NULL key part never matches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.functions.cleaning import lenient_int
from taxroll.operators.joins import growing


def relation_name(child: str, parent: str) -> str:
    return f"{child}->{parent}"


def with_int_year(raw: DataFrame, year_column: str = specs.YEAR) -> DataFrame:
    """Raw rows with the year read as an integer (other columns untouched)."""
    return raw.withColumn(year_column, lenient_int(year_column))


def parent_keys(parent: DataFrame, child: str) -> DataFrame:
    return growing(parent.select(*specs.CORE_TABLES[child].parent_key))


def orphans(child_df: DataFrame, parent_df: DataFrame, child: str) -> DataFrame:
    """Child rows with no parent row."""
    key = list(specs.CORE_TABLES[child].parent_key)
    return child_df.join(parent_keys(parent_df, child), key, "left_anti")


def with_parent(child_df: DataFrame, parent_df: DataFrame, child: str) -> DataFrame:
    """Child rows that have a parent row."""
    key = list(specs.CORE_TABLES[child].parent_key)
    return child_df.join(parent_keys(parent_df, child), key, "left_semi")


def orphan_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per relation, zeros included: child rows lacking their direct parent."""
    parts = []
    for child, parent in specs.RELATIONS:
        parts.append(orphans(tables[child], tables[parent], child)
                     .agg(F.count(F.lit(1)).alias("orphan_rows"))
                     .select(F.lit(relation_name(child, parent)).alias("relation"),
                             F.col("orphan_rows").cast("bigint")))
    return _union(parts)


def remove_orphans(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame],
                                                              dict[str, DataFrame]]:
    """One pass, parents first: (kept rows, rejected rows) per core table.

    A detail row whose bridge row exists but was itself rejected is rejected too,
    so the result has no orphans and running it again rejects nothing.
    """
    kept: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    for table in specs.CORE_ORDER:
        spec = specs.CORE_TABLES[table]
        df = tables[table]
        if spec.parent is None:
            kept[table] = df
            rejected[table] = df.limit(0)
        else:
            kept[table] = with_parent(df, kept[spec.parent], table)
            rejected[table] = orphans(df, kept[spec.parent], table)
    return kept, rejected


def check_foreign_keys(batch: Mapping[str, DataFrame], parents: Mapping[str, DataFrame],
                       mode: str = "new_rows") -> DataFrame:
    """Violations per relation for a batch about to be written.

    ``mode``: ``"new_rows"`` checks only the batch's child rows against the given
    parents; ``"all"`` checks every row of ``parents`` and ``batch`` together;
    ``"off"`` reports zero for every relation.
    """
    parts = []
    for child, parent in specs.RELATIONS:
        name = relation_name(child, parent)
        if mode == "off":
            parts.append(batch[child].limit(1).agg(F.lit(0).cast("bigint").alias("violations"))
                         .select(F.lit(name).alias("relation"), "violations"))
            continue
        rows = batch[child]
        if mode == "all" and child in parents:
            rows = rows.unionByName(parents[child])
        pool = parents[parent]
        if parent in batch:
            pool = pool.select(*specs.CORE_TABLES[child].parent_key).unionByName(
                batch[parent].select(*specs.CORE_TABLES[child].parent_key))
        parts.append(orphans(rows, pool, child).agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(name).alias("relation"),
                             F.col("violations").cast("bigint")))
    return _union(parts)


class ForeignKeyViolation(Exception):
    pass


def gate(violations: DataFrame) -> None:
    """Refuse the batch (raise) when any relation reports a violation."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        raise ForeignKeyViolation(", ".join(f"{r.relation}: {r.violations}" for r in bad))


def cascade_delete(tables: Mapping[str, DataFrame], doomed: DataFrame) -> dict[str, DataFrame]:
    """Remaining rows after deleting account-years and all their descendants.

    ``doomed`` holds ``(account_num, appraisal_yr)`` pairs.  Account-level rows
    of those pairs go; detail rows go when their bridge key equals a deleted
    ``taxable_object`` row.
    """
    key = [specs.ACCOUNT, specs.YEAR]
    doomed = doomed.select(*key).distinct()
    out: dict[str, DataFrame] = {}
    for table in ("account_info", *specs.ACCOUNT_LEVEL_CHILDREN):
        out[table] = tables[table].join(doomed, key, "left_anti")
    gone_bridges = (tables["taxable_object"].join(doomed, key, "left_semi")
                    .select(*key, "tax_obj_id").distinct())
    for table in specs.DETAIL_CHILDREN:
        out[table] = tables[table].join(gone_bridges, [*key, "tax_obj_id"], "left_anti")
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

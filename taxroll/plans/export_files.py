"""Jobs on yearly CSV exports that are kept as rows of ``csv_export_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.plans.exemptions import FEED
from taxroll.sources.csv_texts import parse_table, table_files
from taxroll.sources.tables import read_raw

FILES = "csv_export_files"


def table_columns(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The fourteen core tables and their columns in export order."""
    feed = read_raw(spark, root, FEED).schema
    return ({t: read_raw(spark, root, t).columns for t in specs.CORE_ORDER}
            | {t: feed[t].dataType.names for t in specs.EXEMPTION_KEYS})


def scan_csv_exports(spark: SparkSession, root: str, table: str = "res_addl") -> DataFrame:
    """All records of one core table's yearly files as text, with file and record id."""
    return parse_table(table_files(read_raw(spark, root, FILES), [table]), table_columns(spark, root)[table])


def csv_header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each export file's header against its table's columns: identical, reordered or different.

    Warns of exports whose columns moved, went missing or are new, before they are loaded.
    """
    tables = table_columns(spark, root)
    expected = F.create_map(*[x for t, columns in tables.items()
                              for x in (F.lit(t), F.array(*[F.lit(c) for c in columns]))])
    first_line = F.regexp_extract("content", r"^\uFEFF?([^\r\n]*)", 1)
    names = F.transform(F.split(first_line, ","), lambda n: F.regexp_replace(
        F.lower(F.regexp_replace(n, '^"|"$', "")), "[ -]", "_"))
    same = F.array_sort("header") == F.array_sort("expected")
    moved = F.size(F.filter(F.zip_with("header", "expected", lambda a, b: a != b), lambda differs: differs))
    return (table_files(read_raw(spark, root, FILES), list(tables))
            .select("path", "table_name", names.alias("header"), expected[F.col("table_name")].alias("expected"))
            .select(F.col("path").alias("source_file"), "table_name",
                    F.when(F.col("header") == F.col("expected"), "identical").when(same, "reordered")
                    .otherwise("different").alias("status"),
                    F.array_sort(F.array_except("expected", "header")).alias("missing_columns"),
                    F.array_sort(F.array_except("header", "expected")).alias("extra_columns"),
                    F.when(same, moved).otherwise(0).alias("moved_positions")))

"""A year-partitioned Parquet store for the typed roll tables.

Each table lives in ``{root}/{table}`` partitioned by its year column, with the
files of a year sorted by account so Parquet row-group statistics skip most of
a year when one account is looked up.  Years are replaced with Spark's dynamic
partition overwrite; a year whose new data is empty is overwritten with an
empty Parquet file, because a dynamic overwrite with no rows leaves the old
rows in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.session import path_exists
from taxroll.sources.tables import table_path


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema=None) -> DataFrame:
        """The stored table; with ``schema`` an empty or never-written table reads as no rows."""
        reader = self.spark.read
        if schema is None:
            return reader.parquet(self.path(table))
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return reader.schema(schema).parquet(self.path(table))

    def _writer(self, df: DataFrame, year_column: str, sort_by: Iterable[str]):
        sort_by = [c for c in sort_by if c in df.columns]
        # Hashing on (year, account) spreads every year over all tasks (by year
        # alone, a whole year would land in one task) and writes one file per
        # task and year; rows are sorted by account inside each file, so row
        # groups carry narrow min/max statistics for account lookups.
        out = df.repartition(year_column, *sort_by) if sort_by else df
        out = out.sortWithinPartitions(year_column, *sort_by)
        return out.write.partitionBy(year_column)

    def write(self, table: str, df: DataFrame, year_column: str = "appraisal_yr",
              sort_by: Iterable[str] = ("account_num",)) -> None:
        """Write the whole table, replacing whatever the path held."""
        self._writer(df, year_column, sort_by).mode("overwrite").parquet(self.path(table))

    def append(self, table: str, df: DataFrame, year_column: str = "appraisal_yr",
               sort_by: Iterable[str] = ("account_num",)) -> None:
        self._writer(df, year_column, sort_by).mode("append").parquet(self.path(table))

    def replace_years(self, table: str, df: DataFrame, years: Iterable[int],
                      year_column: str = "appraisal_yr",
                      sort_by: Iterable[str] = ("account_num",)) -> None:
        """Replace exactly ``years`` of ``table`` with the rows of ``df``; other years stay.

        Rows of ``df`` whose year is NULL (rejects only) replace the stored ones without a year.
        A listed year with no row in ``df`` ends up empty.
        """
        years = sorted(set(int(y) for y in years))
        df = df.where(F.col(year_column).isin(years) | F.col(year_column).isNull())
        present = {r[0] for r in df.select(year_column).distinct().collect()}
        (self._writer(df, year_column, sort_by).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(table)))
        for year in years:
            if year not in present:
                self.empty_year(table, df.drop(year_column).schema, year, year_column)

    def empty_year(self, table: str, schema, year: int, year_column: str = "appraisal_yr") -> None:
        """Overwrite one year partition with an empty file of the table's schema."""
        (self.spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.path(table)}/{year_column}={int(year)}"))

    def purge_year(self, table: str, year: int, year_column: str = "appraisal_yr") -> None:
        """Remove one year's rows from ``table``."""
        schema = self.read(table).drop(year_column).schema
        self.empty_year(table, schema, year, year_column)


def stored_table(spark: SparkSession, root: str, table: str,
                 typed: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The table as a load left it under ``root``; None where ``root`` has no such table, or its raw export.

    ``typed`` is the load's own step from raw to stored columns, applied to no rows for their types.
    """
    store = TableStore(spark, root)
    if not path_exists(spark, store.path(table)) or path_exists(spark, table_path(root, table)):
        return None
    raw = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in specs.RAW_COLUMNS[table]))
    schema = typed(raw).schema
    return store.read(table, schema).select(schema.names)


def stored_once(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """``tables`` written below ``path``, which must be new, and read from there.

    What is made from many tables then has a short plan, and computes none of them twice.  The
    driver holds the plans of two tables at a time.
    """
    def write(table: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{table}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{table}")

    found = run_concurrently([lambda t=t, df=df: write(t, df) for t, df in tables.items()], max_workers=2)
    return dict(zip(tables, found))


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark actions from several threads so their jobs share the cluster.

    Spark schedules jobs submitted from different threads side by side; for
    many small writes this hides each job's fixed start-up cost.  Results come
    back in task order and the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]

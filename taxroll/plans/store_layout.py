"""The stored core tables laid out for joins on account and for searches on several columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.operators import layout
from taxroll.operators.joins import growing
from taxroll.plans.core import CoreTables
from taxroll.session import run_dir
from taxroll.store import run_concurrently

A, Y = specs.ACCOUNT, specs.YEAR
SEARCHED = ("tot_val", "tot_living_area_sf", "yr_built")
SORT = (A, Y)
#: Rows of the largest table per bucket, and homes per file of the search table.
BUCKET_ROWS, FILE_ROWS = 500_000, 1_000_000


class AccountStore:
    """The core tables in buckets by account, and homes along a curve through what is searched for.

    ``name`` is the prefix of the tables in the session's catalog; ``path`` their folder.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.name = "roll_" + re.sub(r"\W", "_", self.path)[-60:]

    def write(self, table: str, rows: DataFrame) -> None:
        layout.write_bucketed(rows, f"{self.name}_{table}", f"{self.path}/{table}", A, self.buckets, SORT)

    def read(self, table: str) -> DataFrame:
        return layout.open_bucketed(self.spark, f"{self.name}_{table}", f"{self.path}/{table}", A, self.buckets, SORT)

    def homes(self) -> DataFrame:
        """One row per structure with its account's value, from the bucketed tables."""
        return self.read("res_detail").join(growing(self.read("account_apprl_year").select(A, Y, "tot_val")), [A, Y])

    def write_homes(self, file_rows: int = FILE_ROWS) -> None:
        """Store :meth:`homes` along the curve."""
        rows = self.read("res_detail").count()
        layout.write_on_curve(self.homes(), f"{self.path}/homes", SEARCHED, rows // file_rows + 1)

    def find_homes(self, **ranges: tuple) -> DataFrame:
        """Structures whose columns lie in ``ranges``, such as ``tot_val=(200_000, 250_000)``."""
        return self.spark.read.parquet(f"{self.path}/homes").where(layout.within(ranges))


def index_store(spark: SparkSession, root: str, path: str | None = None, buckets: int | None = None,
                file_rows: int = FILE_ROWS) -> DataFrame:
    """Lay out the core tables as an :class:`AccountStore` and describe its files.

    ``(table_name, file, rows, ranges)``: for homes with the range that each file covers of value,
    living area and year built, for the other tables with their years.
    """
    core = CoreTables(spark, root)
    largest = core.raw("res_addl").count()
    store = AccountStore(spark, path or run_dir(spark, "account_store"), buckets or largest // BUCKET_ROWS + 1)
    run_concurrently([lambda t=t: store.write(t, core.kept(t)) for t in specs.CORE_ORDER], max_workers=3)
    store.write_homes(file_rows)
    found = layout.file_ranges(spark, f"{store.path}/homes", SEARCHED).select(F.lit("homes").alias("table_name"), "*")
    for t in specs.CORE_ORDER:
        found = found.unionByName(layout.file_ranges(spark, f"{store.path}/{t}", [Y])
                                  .select(F.lit(t).alias("table_name"), "*"))
    return found

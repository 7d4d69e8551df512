"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from taxroll import specs


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="taxroll-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("taxroll-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.checkpoint.dir", checkpoints)
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for name in (*specs.ALL_RAW_TABLES, "parcel_features"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    yield con
    con.close()


@pytest.fixture()
def small(spark, tmp_path, root):
    """Writes made-up rows, given by column, as the raw tables of a roll."""
    def write(**tables):
        for table, rows in tables.items():
            schema = spark.read.parquet(f"{root}/{table}.parquet").schema
            data = [tuple(row.get(c) for c in schema.names) for row in rows]
            spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return write

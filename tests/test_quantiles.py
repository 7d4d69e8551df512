"""Exact percentiles of groups that spread over many tasks equal Spark's own."""

import random

import pytest
from pyspark.sql import functions as F

from taxroll.operators.quantiles import exact_percentiles


def test_percentiles_are_exact(spark):
    rng = random.Random(1)
    # generated values with repeats, NULL values and a NULL group
    rows = [(f"g{i % 7}" if i % 5 else None, float(rng.randint(0, 500)) if i % 13 else None)
            for i in range(5000)] + [("tiny", 5.0), ("tiny", 7.0), ("one", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {r.g: (r.a, r.b) for r in df.groupBy("g").agg(
        F.percentile("v", 0.5).alias("a"), F.percentile("v", 0.9).alias("b")).collect()}
    got = {r.g: (r.p0, r.p1) for r in
           exact_percentiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    assert got.keys() == want.keys()
    for k, (a, b) in want.items():
        assert got[k][0] == pytest.approx(a) and got[k][1] == pytest.approx(b)

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxroll.llm.whitening import embedding_components, principal_axes, whiten


def by_full_covariance(vectors):
    """Distinct count, exact deviations, and absolute whitened values from one matrix of all rows."""
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    return n, ((n * x - sums) ** 2).sum(axis=1), np.abs((x - sums / n) @ axes / np.sqrt(values)), values / values.sum()


def test_embeddings_match_the_full_covariance(spark, root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    n, deviations, white, _ = by_full_covariance([v for _, v in rows])
    found = embedding_components(spark, root).toPandas().sort_values(["vec_id", "component"])
    order = np.argsort([i for i, _ in rows])
    assert (found["n"] == n).all() and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    assert (found["deviation"].to_numpy().reshape(-1, 16) == deviations[order][:, None]).all()
    np.testing.assert_allclose(np.abs(found["whitened"].to_numpy()).reshape(-1, 16), white[order], atol=1e-8)


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(200, 20)) * np.logspace(0, -7, 20),   # very unlike variances
    np.diag([5.0] * 5 + [3.0] * 4 + [0.0] * 3),                                # equal ones, and none
    np.random.default_rng(2).normal(size=(6, 20)),                             # fewer rows than entries
    np.outer(np.arange(9.0), np.arange(5.0)), np.arange(4.0)[:, None]])
def test_axes_agree_with_a_singular_value_decomposition(rows):
    squares, axes, total = principal_axes(rows, 16)
    values = np.linalg.svd(rows, compute_uv=False)
    kept = min(16, int((values > 1e-12 * values[0]).sum()))
    np.testing.assert_allclose(squares, values[:kept] ** 2, rtol=1e-9)
    np.testing.assert_allclose(axes.T @ axes, np.eye(kept), atol=1e-11)
    np.testing.assert_allclose(rows.T @ (rows @ axes), axes * squares, atol=1e-12 * values[0] ** 2)
    assert total == pytest.approx((values ** 2).sum())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.5]), (4, []), (5, None), (6, [None, 1.0]), (7, [math.nan, 1.0]),
            (8, [math.inf, 0.0]), (None, [3.0, -1.0]), (1, [1.0, 2.0]), (9, [1e300, 0.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, whole_numbers int")
    found = whiten(vectors).collect()
    assert sorted((r.vec_id or 0) for r in found) == [0, 1, 1, 2, 3, 4, 9]
    assert all(r.whitened.n == 5 for r in found)  # equal vectors count once, short ones go on with zeros
    assert all(r.whitened.deviation is None for r in found if r.vec_id == 9)  # more than 64 bits
    assert whiten(vectors.limit(0)).collect() == []
    equal = whiten(vectors.where("vec_id <= 2")).select("vec_id", F.col("whitened").isNull().alias("none")).collect()
    assert len(equal) == 3 and all(r.none for r in equal)

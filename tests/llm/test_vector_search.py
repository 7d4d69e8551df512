import math

import numpy as np
from pyspark.sql import functions as F

from taxroll.llm import vector_search
from taxroll.llm.vector_search import BitSlicedBlock, similar_vectors, top_matches


def best_by_brute_force(rows, asks, k):
    usable = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return {(q, rank, i, score) for q in usable if asks(q) for rank, (score, i) in enumerate(sorted(
        ((sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q),
        key=lambda x: (-x[0], x[1]))[:k], 1)}


def test_embeddings_match_a_full_search(spark, root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    found = {tuple(r) for r in similar_vectors(spark, root).collect()}
    assert found == best_by_brute_force(rows, lambda q: q % 50 == 0, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, -1.0]), (1, [1.0, -1.0]), (2, [1.0, -1.0]), (3, [0.5]), (4, []), (5, None), (6, [None, 1.0]),
            (7, [math.nan, 1.0]), (8, [math.inf, 0.0]), (9, [-3.0, 2.0]), (None, [9.0, 9.0]), (10, [0.0, 0.001])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    for k in (1, 3, 50):
        found = {tuple(r) for r in top_matches(vectors.union(vectors.limit(2)), F.col("vec_id") < 100, k).collect()}
        assert found == best_by_brute_force(rows, lambda q: True, k)
    assert top_matches(vectors.limit(0), F.lit(True), 3).collect() == []


def test_large_components_take_part(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 3)
    rows = [(i, [float(x), float(y)]) for i, (x, y) in enumerate(
        [(1, 2), (300_000, -1), (-4e9, 0.5), (2, 2), (0.001, -0.001), (262_144, 3), (1e6, 1e6), (-7, 1), (3, 0), (1, 2)])]
    found = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), 4).collect()
    want = best_by_brute_force(rows, lambda q: True, 4)
    assert {tuple(r) for r in found} == {(q, r, i, s if abs(s) < 1 << 63 else None) for q, r, i, s in want}


def test_scores_read_back_from_the_slices():
    rng = np.random.default_rng(3)
    matrix, query = rng.integers(-3000, 200, (130, 9)), rng.integers(-500, 900, 9)
    found = BitSlicedBlock(matrix).top(query, 130, np.arange(130), -1)
    assert sorted(found) == list(enumerate((matrix @ query).tolist()))

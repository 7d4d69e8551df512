import numpy as np

from taxroll.llm.common import read_raw
from taxroll.llm.quality import (FactorisationMachine, document_quality, keep_good_texts, text_features,
                                 train_quality_model)


def test_linear_time_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    model = FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 4)))
    x = rng.normal(size=6)
    pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert np.isclose(model.score(x[None])[0], 1 / (1 + np.exp(-(0.3 + x @ model.weights + pairs))))


def test_held_out_accuracy(spark, root):
    labels = {r.doc_id: r.quality for r in read_raw(spark, root, "labels").collect()}
    found = [r for r in document_quality(spark, root).collect() if r.held_out and labels.get(r.doc_id) is not None]
    good = [r.predicted for r in found if labels[r.doc_id] == 1]
    poor = [r.predicted for r in found if labels[r.doc_id] == 0]
    assert np.mean(good) > 0.95 and np.mean(poor) < 0.2


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (None, "", 0), (2, "x" * 500_000, 0), (2, "a b", 0), (2, "a b", 0)],
                                 "doc_id long, text string, quality_score int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = train_quality_model(docs, labels)
    kept = keep_good_texts(docs, model)
    assert kept.columns == docs.columns and kept.count() == 5  # nothing speaks against any text
    assert keep_good_texts(docs.limit(0), model).count() == 0
    assert np.isfinite(text_features("\n")).all() and np.isfinite(text_features("é!")).all()

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def test_stages_in_turn(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema.names == docs.schema.names
        assert 0.7 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


def test_stages_take_odd_rows(spark, root):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = [(1, None, None, None, None), (None, "", None, "a", 0), (2, "x y z", "en", None, 5), (2, "x y z", "en", None, 5)]
    for rows in ([], odd):
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, spark.createDataFrame(rows, schema), root).collect()

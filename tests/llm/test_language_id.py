import math
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw
from taxroll.llm.language_id import ORDER, document_languages, predicted_language, sequences, train_language_model


def plain_code_length(training, text):
    """Bits of a text byte by byte, with the tree as dictionaries."""
    tree = {}
    for t in training:
        data = b" " * ORDER + t.encode()
        for at in range(ORDER, len(data)):
            for order in range(ORDER + 1):
                tree.setdefault(data[at - order:at], Counter())[data[at]] += 1
    bits, data = 0.0, b" " * ORDER + text.encode()
    for at in range(ORDER, len(data)):
        for order in range(ORDER, -1, -1):
            after = tree.get(data[at - order:at])
            if after and data[at] in after:
                bits += math.log2((after.total() + len(after)) / after[data[at]])
                break
            if after:
                bits += math.log2((after.total() + len(after)) / len(after))
        else:
            bits += 8
    return bits


def test_code_lengths_of_whole_texts_match_a_plain_version(spark):
    training = {"de": ["der die und schön", "die Katze", None], "en": ["the and of thing", "The cat, 12"]}
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang, ts in training.items() for t in ts * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    used = {lang: [t or "" for i, t, of in rows if of == lang and crc32(str(i).encode()) % 4 != 2] for lang in training}
    languages, trees = train_language_model(docs)
    for text in ("the cat und der", "schön", "日本 x", "The cat, 12 " * 50, ""):
        for lang, tree in zip(languages, trees):
            assert np.isclose(tree.bits(sequences(text)).sum(), plain_code_length(used[lang], text), rtol=1e-5)


def test_languages_of_one_three_byte_script_are_told_apart(spark):
    """Made-up texts: both languages use the same letters, in other orders."""
    letters = [chr(c) for c in range(0x915, 0x92D)]
    random = Random(5)
    words = {lang: ["".join(random.choices(letters, k=4)) for _ in range(60)] for lang in ("hi", "mr")}

    def text(lang, n):
        return " ".join(random.choices(words[lang], k=n))

    docs = spark.createDataFrame([(i, text(lang, 60), lang) for i, lang in enumerate(["hi", "mr"] * 60)],
                                 "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(text(lang, 5), lang) for lang in ("hi", "mr") for _ in range(50)], "text string, lang string")
    found = asked.select("lang", predicted_language(F.col("text"), *train_language_model(docs)).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred for r in found)


def test_held_out_accuracy(spark, root):
    langs = {r.doc_id: r.lang for r in read_raw(spark, root, "documents").collect()}
    found = [r for r in document_languages(spark, root).collect() if r.held_out]
    assert len(found) > 100 and np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, "der die und schön " * 9, "de") for i in range(20)] + [(i, "the and of thing " * 9, "en") for i in range(20, 40)]
        + [(40, None, "de"), (None, "le la", "fr"), (41, "x", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert model[0] == ["de", "en"]
    texts = spark.createDataFrame([("und schön",), ("The thing",), (None,), ("",), ("123 !?",), ("日本",), ("the " * 200_000,)],
                                  "text string")
    found = {r.text: r.lang_pred for r in texts.select("text", predicted_language(F.col("text"), *model).alias("p"))
             .select("text", "p.*").collect()}
    assert found["und schön"] == "de" and found["The thing"] == found["the " * 200_000] == "en"
    assert found[None] == found[""] == found["123 !?"] == "und" and found["日本"] in ("de", "en")
    nothing = train_language_model(docs.limit(0))
    assert {r[0].lang_pred for r in texts.select(predicted_language(F.col("text"), *nothing)).collect()} == {"und"}

import math
import re
from collections import Counter

import numpy as np

from taxroll.llm import ranked_search
from taxroll.llm.ranked_search import BlockedPostings, benchmark_rankings, ranked_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def by_full_scan(docs, items, k):
    """The best documents of each item, after scoring all of them."""
    def terms(text):
        return Counter(TERMS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))

    counted = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in docs if i is not None) if c]
    total, having = sum(n for _, _, n in counted), Counter(t for _, c, _ in counted for t in c)
    wanted, found = {}, set()
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for i, c, n in counted:
            m = 50 + 50 * n * len(counted) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * having[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in own & c.keys()), i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)}
    return found


def test_benchmark_items_match_a_full_scan(spark, root):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in benchmark_rankings(spark, root).collect()} == by_full_scan(docs, items, 50)


def test_odd_texts_and_ties(spark, monkeypatch):
    docs = [(5, "red roof"), (4, "Red ROOF!"), (3, "red"), (2, None), (1, ""), (None, "red roof"), (6, "--- ..."),
            (7, "école 12 red " * 50_000), (8, "ÉCOLE École"), (9, "wall"), (10, "door"), (11, "gate"), (5, "red roof")]
    items = [(1, "the red roof, red"), (1, "école"), (2, None), (3, "nothing known"), (None, "red"), (4, "12")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    for k in (1, 2, 50):
        assert {tuple(r) for r in ranked_documents(table, asked, k).collect()} == by_full_scan(docs, items, k)
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 10)
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", 2)
    assert {tuple(r) for r in ranked_documents(table, asked, 3).collect()} == by_full_scan(docs, items, 3)
    assert ranked_documents(table.limit(0), asked, 3).collect() == []
    assert ranked_documents(table, asked.limit(0), 3).collect() == []


def test_blocks_are_skipped_but_no_good_document_is():
    rng = np.random.default_rng(4)
    topics = rng.random((8, 60)) < 0.2  # similar documents share a topic's terms
    weights = np.where(topics[rng.integers(0, 8, 1500)], rng.integers(1, 1000, (1500, 60)), 0).astype(np.int32)
    postings = BlockedPostings(weights)
    for block, (start, end) in enumerate(zip(postings.starts, postings.starts[1:])):
        largest = postings.weights[postings.rows[start:end]].max(axis=0)
        assert (postings.summaries[block] == -(-largest // 16)).all()
    wanted, factors = np.flatnonzero(topics[3]), np.full(topics[3].sum(), 7)
    scores = weights[:, wanted].astype(int) @ factors
    least = int(np.sort(scores)[-10])
    rows, found = postings.best(wanted, factors, 10, least)
    assert sorted(rows) == list(np.flatnonzero(scores >= least)) and (found == scores[rows]).all()
    bounds = 16 * postings.summaries[:, wanted].astype(int) @ factors
    assert (bounds < least).any()
